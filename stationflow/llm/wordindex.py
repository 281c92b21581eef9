"""An FM-index over the words of many texts, on numpy arrays."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from stationflow.llm.suffixes import suffix_order

_SPACE, _BREAK = 32, 10
# Capital letters become small ones, tabs spaces, and signs that end a piece line feeds.
_SIGNS = ".,;:!?\n\x0b\x0c\r"
_PLAIN = bytes.maketrans(f"{string.ascii_uppercase}\t{_SIGNS}".encode(), f"{string.ascii_lowercase} {chr(_BREAK) * len(_SIGNS)}".encode())


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts in lower case, and the number of the piece that each stands in.

    Every text has to end with a sign that ends a piece.
    """
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int32)[texts.offset:texts.offset + len(texts) + 1]
    signs = np.frombuffer(bytes(texts.buffers()[2][offsets[0]:offsets[-1]]).translate(_PLAIN), dtype=np.uint8)
    inside = (signs != _SPACE) & (signs != _BREAK)
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    bounds = np.append(0, np.cumsum(ends - starts)).astype(np.int32)
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(signs[inside].tobytes()))
    return words, np.cumsum(signs == _BREAK)[starts]


class WordIndex:
    """The sorted suffixes of a word sequence, and steps from each to the next longer and shorter one.

    A phrase is an interval of sorted suffixes, and its length the number of
    times that the phrase occurs.
    """

    def __init__(self, texts: pa.Array, depth: int):
        words, pieces = split_words(texts)
        coded = words.dictionary_encode()
        self.words = coded.dictionary
        # Symbol 0 stands between pieces and at the end, so that no phrase crosses them.
        shift = np.append(0, np.cumsum(np.diff(pieces) != 0))[:len(pieces)]
        self.symbols = np.zeros(len(pieces) + int(shift[-1]) + depth + 1 if len(pieces) else 1, dtype=np.int64)
        self.symbols[np.arange(len(pieces)) + shift] = coded.indices.to_numpy().astype(np.int64) + 1
        self.order = suffix_order(self.symbols, depth)
        self._place = np.empty(len(self.order), dtype=np.int64)
        self._place[self.order] = np.arange(len(self.order))
        first = self.symbols[self.order]
        self._starts = np.append(True, first[1:] != first[:-1])
        self.intervals = np.flatnonzero(self._starts)
        self._interval_of = np.cumsum(self._starts) - 1
        self.length = 1

    def extend(self) -> tuple[np.ndarray, np.ndarray]:
        """Make all phrases one word longer, and name the two shorter intervals that each came from.

        A phrase extends its end by a word on the left and its beginning by
        one on the right: backward search keeps the order of suffixes, so a
        new interval starts where the first word or the interval of the rest
        changes.
        """
        rest = self._interval_of[self._place[(self.order + 1) % len(self.order)]]
        starts = self._starts.copy()
        starts[1:] |= rest[1:] != rest[:-1]
        intervals = np.flatnonzero(starts)
        left, right = self._interval_of[intervals], rest[intervals]
        self.intervals, self._interval_of = intervals, np.cumsum(starts) - 1
        self.length += 1
        return left, right

    def counts(self) -> np.ndarray:
        return np.diff(self.intervals, append=len(self.order))

    def phrases(self, chosen: np.ndarray | None = None) -> np.ndarray:
        """The words of each interval, as rows of symbols; those with a 0 are no phrases."""
        at = self.order[self.intervals if chosen is None else self.intervals[chosen]]
        return self.symbols[(at[:, None] + np.arange(self.length)) % len(self.symbols)]
