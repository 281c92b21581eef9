"""Documents packed into training sequences by a grouping genetic algorithm."""

from __future__ import annotations

import math
import os
import unicodedata
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.llm.batches import map_texts, stored

# Closes every document.
END_ID = 0

# Pieces that one population packs, about; islands that evolve on the same pieces.
GROUP_PIECES, ISLANDS = 4096, 2

# Crossovers per epoch, and the share of bins that one of them injects.
CROSSOVERS, INJECTED = 24, 0.05

# Of each group's bins, the emptiest one in so many is packed again with those of other groups.
REOPENED = 8

# Strings whose ids a worker remembers from one batch to the next.
REMEMBERED = 600_000

# Text tokenized at a time: the more, the more often a word repeats within it.
TOKENIZED_BYTES = 12 << 20

# Signs that often end a word; the tokenizer never joins them with letters.
_SIGNS = ",.!?;:*$&%#"


def _parts(word: str) -> tuple[str, str]:
    """A plain word in lower case, which is all that the tokenizer sees, and the signs after it."""
    core = word.rstrip(_SIGNS)
    # Only letters are safe to cut after and to change; capital sigma has two small forms.
    # A last letter that the tokenizer spells as a letter and a mark joins the sign after it.
    if not core.isalpha() or "\u03a3" in core or not unicodedata.normalize("NFC", core).lower()[-1:].isalpha():
        return word, ""
    return core.lower(), word[len(core):]


class _WordIds:
    """Token ids of words, each encoded once by the tokenizer and kept in one flat table."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._forget()

    def _forget(self) -> None:
        self._at: dict[str, int] = {}
        self._ids, self._ends = np.zeros(0, dtype="<u4"), np.zeros(1, dtype=np.int64)

    def _add(self, words: list[str], ids: np.ndarray, sizes: np.ndarray) -> None:
        self._at.update(zip(words, range(len(self._ends) - 1, len(self._ends) - 1 + len(words)), strict=True))
        self._ids = np.append(self._ids, ids)
        self._ends = np.append(self._ends, self._ends[-1] + np.cumsum(sizes))

    def find(self, words: list[str]) -> np.ndarray:
        """Places of the words in the table; new ones are encoded first."""
        if len(self._at) > REMEMBERED:
            self._forget()
        new = [(word, *_parts(word)) for word in words if word not in self._at]
        parts = [part for part in dict.fromkeys(chain.from_iterable(n[1:] for n in new)) if part not in self._at]
        encoded = [e.ids for e in self._tokenizer.encode_batch_fast(parts, add_special_tokens=False)]
        self._add(parts, np.fromiter(chain.from_iterable(encoded), dtype="<u4"), np.fromiter(map(len, encoded), dtype=np.int64))
        joined = [n for n in new if n[0] not in self._at]
        halves = np.array([(self._at[core], self._at[signs]) for _, core, signs in joined], dtype=np.int64).reshape(-1, 2)
        self._add([n[0] for n in joined], self.ids(halves.ravel()), (self._ends[halves + 1] - self._ends[halves]).sum(axis=1))
        return np.fromiter(map(self._at.__getitem__, words), dtype=np.int64, count=len(words))

    def ids(self, places: np.ndarray) -> np.ndarray:
        """The ids of several words, one after the other."""
        first = self._ends[places]
        sizes = self._ends[places + 1] - first
        return self._ids[np.arange(sizes.sum()) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)]


# Tasks that run in one worker after the other share what it has learned.
_word_ids = lru_cache(maxsize=1)(_WordIds)


def _piece_reader(tokenizer_json: str, length: int, with_ids: bool) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
    """A function from texts to their pieces of at most ``length`` ids."""
    table = _word_ids(tokenizer_json)

    def ids_of(texts: pa.Array) -> Iterator[np.ndarray]:
        # No token crosses white space, so texts are put together from their words.
        split = pc.split_pattern(pc.replace_substring(texts.fill_null(""), "\n", " "), " ")
        words = split.flatten().dictionary_encode()
        at = table.find(words.dictionary.to_numpy(zero_copy_only=False).tolist())[words.indices.to_numpy()]
        offsets = split.offsets.to_numpy() - split.offsets[0].as_py()
        for a, b in zip(offsets, offsets[1:], strict=False):
            yield np.append(table.ids(at[a:b]), np.uint32(END_ID))

    def read(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for key, ids in zip(batch.column("id").to_pylist(), ids_of(batch.column("text")), strict=True):
            for number, start in enumerate(range(0, len(ids), length)):
                part = ids[start:start + length]
                rows.append((key, number, start, len(part), zlib.crc32(part.tobytes()), part if with_ids else None))
        keys, numbers, starts, lengths, sums, parts = zip(*rows, strict=True) if rows else [()] * 6
        columns = [pa.array(keys, batch.column("id").type), pa.array(numbers, pa.int32()), pa.array(starts, pa.int64()),
                   pa.array(lengths, pa.int64()), pa.array(sums, pa.int64())]
        names = ["id", "piece", "start", "length", "ids_crc32"]
        if with_ids:
            columns, names = [*columns, pa.array(parts, pa.list_(pa.int32()))], [*names, "ids"]
        return pa.record_batch(columns, names=names)

    return read


def best_fit(items: np.ndarray, lengths: np.ndarray, bins: np.ndarray, fill: list[int], capacity: int) -> None:
    """Put ``items``, in order, each into the fullest bin that still takes it, or a new one."""
    by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_ = 0  # bit s is set while a bin has s free places
    for number, used in enumerate(fill):
        if used < capacity:
            by_space[capacity - used].append(number)
            open_ |= 1 << capacity - used
    for item, need in zip(items.tolist(), lengths[items].tolist(), strict=True):
        fitting = open_ >> need
        if fitting:
            space = need + (fitting & -fitting).bit_length() - 1
            number = by_space[space].pop()
            if not by_space[space]:
                open_ ^= 1 << space
        else:
            space, number = capacity, len(fill)
            fill.append(0)
        bins[item] = number
        fill[number] += need
        if space > need:
            by_space[space - need].append(number)
            open_ |= 1 << space - need


def fill_bins(lengths: np.ndarray, capacity: int, random: np.random.Generator) -> np.ndarray:
    """Fill one bin after the other: the longest piece left, then one or two that use up its room exactly.

    Where none do, the longest that fits goes in and the search goes on.
    Several pairs can fit exactly, and chance picks one, so that every call
    gives another packing with many full bins.
    """
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]
    for item, length in enumerate(lengths.tolist()):
        waiting[length].append(item)
    there = np.array([bool(items) for items in waiting])
    bins, number, longest = np.empty(len(lengths), dtype=np.int64), 0, capacity

    def take(length: int) -> int:
        bins[waiting[length].pop()] = number
        there[length] = bool(waiting[length])
        return length

    while there[:longest + 1].any():
        while not there[longest]:
            longest -= 1
        room = capacity - take(longest)
        while room:
            half = room // 2
            pairs = np.flatnonzero(there[1:half + 1] & there[room - half:room][::-1]) + 1
            if there[room]:
                room -= take(room)
            elif len(pairs) and (one := int(random.choice(pairs))) and (2 * one != room or len(waiting[one]) > 1):
                room -= take(one) + take(room - one)
            elif len(fitting := np.flatnonzero(there[:room + 1])):
                room -= take(int(fitting[-1]))
            else:
                break
        number += 1
    return bins


def _fitness(bins: np.ndarray, lengths: np.ndarray) -> tuple[int, float]:
    """Fewer bins first, then fuller full ones."""
    fill = np.bincount(bins, lengths)
    return -len(fill), float((fill ** 2).sum())


def crossover(mother: np.ndarray, father: np.ndarray, lengths: np.ndarray, capacity: int, random: np.random.Generator) -> np.ndarray:
    """Inject whole bins of ``father`` into ``mother``, the fullest ones first.

    Of equally full bins, chance picks some.  Bins of the mother that hold an injected piece are dissolved, and their
    other pieces are placed again by best fit, the longest first.
    """
    fill = np.bincount(father, lengths)
    chosen = np.zeros(len(fill), dtype=bool)
    chosen[np.argsort(-fill - random.random(len(fill)))[:max(1, int(len(fill) * INJECTED))]] = True
    injected = chosen[father]
    dissolved = np.zeros(mother.max() + 1, dtype=bool)
    dissolved[mother[injected]] = True
    loose = dissolved[mother] & ~injected
    keys = np.where(injected, father + len(dissolved), mother)
    child = np.full(len(lengths), -1)
    fixed = ~loose
    _, child[fixed] = np.unique(keys[fixed], return_inverse=True)
    items = np.flatnonzero(loose)
    best_fit(items[np.argsort(-lengths[items])], lengths, child, np.bincount(child[fixed], lengths[fixed]).astype(int).tolist(), capacity)
    return child


def evolve(lengths: np.ndarray, population: list[np.ndarray], capacity: int, seed: int) -> np.ndarray:
    """The best packing after an epoch; without a population, one is made by best fit and by filling bins."""
    random = np.random.default_rng(seed)
    population = list(population)
    least = math.ceil(int(lengths.sum()) / capacity)
    if not population:
        bins, fill = np.empty(len(lengths), dtype=np.int64), []
        best_fit(np.argsort(-lengths), lengths, bins, fill, capacity)
        population.append(bins)
    while len(population) < 3 and min(bins.max() for bins in population) + 1 > least:
        population.append(fill_bins(lengths, capacity, random))
    for _ in range(CROSSOVERS):
        population.sort(key=lambda bins: _fitness(bins, lengths), reverse=True)
        if population[0].max() + 1 <= least:
            break
        mother, father = random.choice(len(population), 2, replace=False)
        child = crossover(population[mother], population[father], lengths, capacity, random)
        if _fitness(child, lengths) > _fitness(population[-1], lengths):
            population[-1] = child
    return max(population, key=lambda bins: _fitness(bins, lengths))


def _settle(pieces: DataFrame, groups: int, level: int, capacity: int) -> DataFrame:
    """Pack each group of pieces: islands evolve apart, then their elites meet."""
    dealt = pieces.select("item", "length", F.pmod(F.xxhash64("item", F.lit(level)), F.lit(groups)).alias("group"),
                          F.explode(F.array(*[F.lit(i) for i in range(ISLANDS)])).alias("island"))

    def apart(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("item", ignore_index=True)
        return rows.assign(bin=evolve(rows["length"].to_numpy(), [], capacity, int(key[1])))

    def together(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        elites = [own.sort_values("item", ignore_index=True) for _, own in rows.groupby("island")]
        out = elites[0][["item", "length", "group"]]
        out = out.assign(bin=evolve(out["length"].to_numpy(), [e["bin"].to_numpy() for e in elites], capacity, ISLANDS))
        by_bin = out.groupby("bin")["length"]
        fill = by_bin.sum()
        last = groups == 1
        again = set() if last else set(fill[fill < capacity].nsmallest(len(fill) // REOPENED + 1).index)
        return out.assign(offset=by_bin.cumsum() - out["length"], again=out["bin"].isin(again),
                          sequence_id=(level << 56) + out["group"] * (1 << 20) + out["bin"]).drop(columns=["group", "bin"])

    elites = dealt.groupBy("group", "island").applyInPandas(apart, "item bigint, length bigint, group bigint, island int, bin bigint")
    return elites.groupBy("group").applyInPandas(together, "item bigint, length bigint, offset bigint, again boolean, sequence_id bigint")


def place_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """``sequence_id`` and ``offset`` for every piece (``item``, ``length``).

    Pieces are dealt to groups of bounded size.  Each group keeps its
    well-filled sequences; the pieces of its emptiest ones move on to be
    packed with those of other groups, until one group is left.
    """
    placed, level = None, 0
    while True:
        groups = math.ceil(pieces.count() / GROUP_PIECES) or 1
        packed = stored(_settle(pieces, groups, level, capacity), "packed")
        kept = packed.where("NOT again").select("item", "sequence_id", "offset")
        placed = kept if placed is None else placed.unionByName(kept)
        if groups == 1:
            return placed
        pieces, level = packed.where("again").select("item", "length"), level + 1


def pack_documents(docs: DataFrame, tokenizer_json: str, length: int, with_ids: bool = False, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """Tokenize whole texts and pack them into few sequences of at most ``length`` ids.

    Every document ends with id 0.  Only documents longer than a sequence
    are cut.  The packing is a grouping genetic algorithm: crossover injects
    whole well-filled sequences, dissolves those that now hold a piece
    twice, and places displaced pieces by best fit; islands evolve apart on
    the same pieces and exchange their elites.

    One row per piece: the id, ``piece``, ``start`` and ``length`` in its
    document, ``ids_crc32``, ``sequence_id`` and the gapless ``offset``
    there; ``with_ids`` adds the ids themselves.  A null or empty text is
    one piece with the closing id alone; a null id stays null; repeated rows
    are packed each; other columns are ignored; an empty table gives an
    empty result.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = f"id {texts.schema['id'].dataType.simpleString()}, piece int, start bigint, length bigint, ids_crc32 bigint"
    read = map_texts(texts, lambda: _piece_reader(tokenizer_json, length, with_ids), schema + ", ids array<int>" * with_ids,
                     max_bytes=TOKENIZED_BYTES)
    # Written with their numbers: these must not change when a task runs again.
    pieces = stored(read.withColumn("item", F.monotonically_increasing_id()), "pieces")
    placed = place_pieces(pieces.select("item", "length"), length)
    return pieces.join(placed, "item").drop("item").withColumnRenamed("id", id_column)
