"""Byte-pair merging of many short byte strings at once, on numpy arrays."""

from __future__ import annotations

import json

import numpy as np

_SHIFT = np.int64(20)


def _byte_letters() -> list[str]:
    """The letter that byte-level vocabularies write for each byte value.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the letters from code point 256 on, in order.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class RankMerger:
    """Merges all sequences of a batch in step, each by its own lowest-ranked pair.

    A sequence is a run of symbols in one flat array, with a parallel array
    of owners.  In each round every sequence finds its lowest-ranked adjacent
    pair and joins all its occurrences, left to right.  A pair that appears
    through a merge always ranks after that merge, so the result is the one
    that merging occurrence by occurrence gives.
    """

    def __init__(self, tokenizer_json: str):
        model = json.loads(tokenizer_json)["model"]
        vocab = model["vocab"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        left = np.array([vocab[a] for a, _ in pairs], dtype=np.int64)
        right = np.array([vocab[b] for _, b in pairs], dtype=np.int64)
        keys = left << _SHIFT | right
        self._order = np.argsort(keys)
        self._keys = keys[self._order]
        self._joined = np.array([vocab[a + b] for a, b in pairs], dtype=np.int64)
        self._none = len(pairs)
        self._bytes = np.array([vocab[c] for c in _byte_letters()], dtype=np.int64)
        # Ranks of all pairs of single bytes, which every sequence starts from.
        self._byte_pairs = self._ranks(np.repeat(self._bytes, 256), np.tile(self._bytes, 256))

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << _SHIFT | right
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where(self._keys[at] == keys, self._order[at], self._none)

    def counts(self, strings: list[bytes]) -> np.ndarray:
        """The number of symbols that remain of each string (none for an empty one)."""
        lengths = np.array([len(s) for s in strings], dtype=np.int64)
        result = lengths.copy()
        data = np.frombuffer(b"".join(strings), dtype=np.uint8).astype(np.int64)
        owner = np.repeat(np.arange(len(strings)), lengths)
        symbols = self._bytes[data]
        # rank[i] belongs to the pair of symbols i and i + 1 of one sequence.
        rank = np.full(len(symbols), self._none)
        rank[:-1] = np.where(owner[:-1] == owner[1:], self._byte_pairs[data[:-1] << 8 | data[1:]], self._none)
        while len(symbols):
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            lowest = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.append(first, len(owner))))
            # Sequences without a mergeable pair are finished and leave the arrays.
            keep = lowest < self._none
            at = np.flatnonzero((rank == lowest) & keep)
            if not len(at):
                break
            # In a run such as "aaa" the pairs overlap: every second one counts.
            run = np.flatnonzero(np.diff(at, prepend=-2) != 1)
            place = np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))
            at = at[place % 2 == 0]
            symbols[at] = self._joined[rank[at]]
            keep[at + 1] = False
            result -= np.bincount(owner[at], minlength=len(result))
            moved = (np.cumsum(keep) - 1)[at]
            symbols, owner, rank = symbols[keep], owner[keep], rank[keep]
            # Only the pairs on either side of a merged symbol have changed.
            changed = np.concatenate([moved, moved[moved > 0] - 1])
            nxt = np.minimum(changed + 1, len(symbols) - 1)
            joined = (nxt > changed) & (owner[changed] == owner[nxt])
            rank[changed] = self._none
            changed, nxt = changed[joined], nxt[joined]
            rank[changed] = self._ranks(symbols[changed], symbols[nxt])
        return result
