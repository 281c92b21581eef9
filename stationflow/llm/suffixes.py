"""Long common prefixes of suffixes, from a Burrows-Wheeler transform on numpy arrays."""

from __future__ import annotations

import numpy as np

def suffix_order(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Suffix starts in the order of their first ``depth`` symbols at least.

    Symbols count up from 0.  Sort keys hold as many symbols as fit into 63
    bits, then the ranks of two or three neighbouring prefixes, so that the
    sorted length at least doubles each time.
    """
    n = len(symbols)
    bits = max(1, int(symbols.max()).bit_length())
    joined, step = 63 // bits, 1
    ranks, length = symbols, joined
    while True:
        padded = np.append(ranks, np.zeros(joined * step, dtype=np.int64))
        keys = padded[:n].copy()
        for i in range(1, joined):
            keys <<= bits
            keys |= padded[i * step:i * step + n]
        order = np.argsort(keys)
        keys = keys[order]
        ranks = np.empty(n, dtype=np.int64)
        ranks[order] = np.cumsum(np.append(True, keys[1:] != keys[:-1]))
        if length >= depth or ranks[order[-1]] == n:
            return order
        bits = n.bit_length()
        joined, step = 3 if bits <= 21 else 2, length
        length *= joined


def common_prefix_groups(data: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in sorted order, and the number of the group that shares ``least`` bytes.

    Threshold-bounded interval expansion: a boundary between two suffixes
    with a common prefix of ``length`` bytes is extended backward through
    the transform by each byte that stands before them, which gives the
    boundaries of common prefixes one byte longer.  Lengths come up in
    increasing order, each boundary once, and the search stops at ``least``:
    boundaries that are still open then have longer common prefixes.
    """
    used = np.zeros(257, dtype=np.int64)
    used[1:][data] = 1
    symbols = np.append(np.cumsum(used)[1:][data], 0)
    n = len(symbols)
    order = suffix_order(symbols, least + 1)
    place = np.empty(n, dtype=np.int64)
    place[order] = np.arange(n)
    # The suffix one byte longer than the one in each place, and the last
    # earlier place with the same byte before it.
    longer = place[order - 1]
    before = np.full(n, -1)
    shorter = place[(order + 1) % n]
    same = np.flatnonzero(symbols[order[1:]] == symbols[order[:-1]]) + 1
    before[shorter[same]] = shorter[same - 1]
    closed = np.zeros(n + 1, dtype=bool)
    closed[[0, n]] = True
    new = np.array([0])
    for _ in range(least):
        bounds = np.flatnonzero(closed)
        width = bounds[np.searchsorted(bounds, new, side="right")] - new
        start = np.repeat(new, width)
        inside = start + np.arange(len(start)) - np.repeat(np.cumsum(width) - width, width)
        reached = longer[inside[before[inside] < start]]
        new = np.sort(reached[~closed[reached]])
        closed[new] = True
        if not len(new):
            break
    return order, np.cumsum(closed[:n])
