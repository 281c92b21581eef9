"""Long passages that documents share, removed byte by byte."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.llm.batches import map_texts, stored
from stationflow.llm.suffixes import common_prefix_groups

# Bytes by which equal passages are first brought together; shorter than any passage.
GRAM = 40

# Bytes of segments that one task sorts at a time, about; it needs 70 times as much memory.
SORTED_BYTES = 1 << 19

# Different segments with one key from which their passages are compared one by one.
CROWDED = 10_000

# Bytes hashed at a time; places within them fit the low bits of a hash.
_BLOCK, _PLACE_BITS = 1 << 20, 21
_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)


class _Hashes:
    """Hash of any part of a block of bytes, from its running polynomial."""

    power = np.cumprod(np.full(_BLOCK * 2, _BASE, dtype=np.uint64))
    inverse = np.cumprod(np.full(_BLOCK * 2, pow(_BASE, -1, 1 << 64), dtype=np.uint64))

    def __init__(self, data: np.ndarray):
        terms = (data.astype(np.uint64) + np.uint64(1)) * self.power[:len(data)]
        self.sums = np.append(np.uint64(0), np.cumsum(terms))

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return self.mixed((self.sums[end] - self.sums[start]) * self.inverse[start])

    def all(self, size: int) -> np.ndarray:
        """Hashes of all runs of ``size`` bytes."""
        last = len(self.sums) - size
        return self.mixed((self.sums[size:] - self.sums[:last]) * self.inverse[:last])

    @staticmethod
    def mixed(h: np.ndarray) -> np.ndarray:
        h = (h ^ h >> np.uint64(32)) * _MIX
        return h ^ h >> np.uint64(32)


def segments(data: np.ndarray, ends: np.ndarray, least: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Cut the passages of ``least`` bytes of several texts into runs with one key.

    ``data`` holds the texts one after the other, each up to its end.  The key
    of a passage is its smallest hash of ``GRAM`` bytes, so equal passages
    have equal keys; neighbouring passages that take it from the same place
    form one segment.  Yields blocks of ``key``, ``mark`` (hash of the
    segment's bytes), ``start`` in ``data`` and number of ``passages``.
    """
    width = least - GRAM + 1
    low = np.uint64((1 << _PLACE_BITS) - 1)
    begins = np.append(0, ends[:-1])
    for block in range(0, len(data) - least + 1, _BLOCK):
        part = data[block:block + _BLOCK + least - 1]
        hashes = _Hashes(part)
        grams = hashes.all(GRAM)
        smallest, done = (grams & ~low) | np.arange(len(grams), dtype=np.uint64), 1
        while done < width:
            step = min(done, width - done)
            smallest = np.minimum(smallest[:-step], smallest[step:])
            done += step
        # A segment ends where its text no longer holds a whole passage.
        text = np.searchsorted(ends, np.arange(len(smallest)) + block, side="right") if len(ends) > 1 else np.zeros(len(smallest), dtype=np.int64)
        inside = np.arange(len(smallest)) + block + least <= ends[text]
        changed = np.append(True, (smallest[1:] != smallest[:-1]) | (text[1:] != text[:-1]) | (inside[1:] != inside[:-1]))
        start = np.flatnonzero(changed)
        passages = np.diff(np.append(start, len(smallest)))
        start, passages = start[inside[start]], passages[inside[start]]
        key = grams[(smallest[start] & low).astype(np.int64)]
        mark = hashes.of(start, start + passages + least - 1)
        own = text[start]
        yield key.view(np.int64), mark.view(np.int64), own, start + block - begins[own], passages


def _segment_rows(texts: DataFrame, least: int) -> DataFrame:
    """Keys and places of all segments of all texts."""
    def make():
        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            texts = batch.column("data").to_pylist()
            ends = np.cumsum([len(t) for t in texts])
            found = list(segments(np.frombuffer(b"".join(texts), dtype=np.uint8), ends, least))
            key, mark, own, start, passages = (np.concatenate(c) for c in zip(*found, strict=True)) if found else [np.zeros(0, dtype=np.int64)] * 5
            at = pa.array(own)
            return pa.record_batch([pa.array(key), pa.array(mark), batch.column("id").take(at), batch.column("check").take(at),
                                    pa.array(start.astype(np.int32)), pa.array(passages.astype(np.int32))],
                                   names=["key", "mark", "id", "check", "start", "passages"])
        return apply
    return map_texts(texts, make, "key bigint, mark bigint, id bigint, check bigint, start int, passages int", column="data")


def _cut(texts: DataFrame, wanted: DataFrame, least: int) -> DataFrame:
    """The bytes of one copy of each segment."""
    parts = wanted.groupBy(F.col("id").alias("own"), F.col("check").alias("sum")).agg(
        F.collect_list(F.struct("key", "mark", "copies", "crowded", "start", "passages")).alias("parts"))
    joined = texts.join(parts, F.col("id").eqNullSafe(F.col("own")) & (F.col("check") == F.col("sum")))
    one = joined.select("data", F.explode("parts").alias("p"))
    return one.select("p.key", "p.mark", "p.copies", "p.crowded",
                      F.substring("data", F.col("p.start") + 1, F.col("p.passages") + least - 1).alias("segment")).distinct()


def _runs(flags: np.ndarray) -> list[dict]:
    """First and last place of each run of set flags."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]])))
    return [{"first": int(a), "last": int(b) - 1} for a, b in zip(edges[::2], edges[1::2], strict=True)]


def _sorted_segments(parts: DataFrame, least: int) -> DataFrame:
    """Which passages of the segments occur again, by sorting all suffixes of a bucket."""
    size = parts.agg(F.coalesce(F.sum(F.length("segment")), F.lit(0))).first()[0]
    buckets = math.ceil(size / SORTED_BYTES) or 1

    def find(rows: pd.DataFrame) -> pd.DataFrame:
        data = np.frombuffer(b"".join(rows["segment"]), dtype=np.uint8)
        ends = np.cumsum(rows["segment"].str.len().to_numpy())
        order, group = common_prefix_groups(data, least)
        owner = np.minimum(np.searchsorted(ends, order, side="right"), len(ends) - 1)
        whole = order + least <= ends[owner]
        # A segment counts as often as the corpus has it.
        seen = np.bincount(group, np.where(whole, rows["copies"].to_numpy()[owner], 0))
        again = np.zeros(len(order), dtype=bool)
        again[order] = whole & (seen[group] > 1)
        return rows[["key", "mark"]].assign(runs=[_runs(again[a:b]) for a, b in zip(np.append(0, ends[:-1]), ends, strict=True)])
    dealt = parts.withColumn("bucket", F.pmod(F.xxhash64("key"), F.lit(buckets)))
    return dealt.groupBy("bucket").applyInPandas(find, "key bigint, mark bigint, runs array<struct<first:int,last:int>>")


def _single_passages(parts: DataFrame, least: int) -> DataFrame:
    """The same for keys with very many segments: passages are dealt out one by one."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, mark, copies, segment in zip(*(batch.column(c).to_pylist() for c in ("key", "mark", "copies", "segment")), strict=True):
                passage = _Hashes(np.frombuffer(segment, dtype=np.uint8)).all(least).view(np.int64)
                n = len(passage)
                yield pa.record_batch([pa.array(np.full(n, key)), pa.array(np.full(n, mark)), pa.array(np.full(n, copies)),
                                       pa.array(passage), pa.array(np.arange(n, dtype=np.int32))],
                                      names=["key", "mark", "copies", "passage", "place"])
    rows = parts.select("key", "mark", "copies", "segment").mapInArrow(split, "key bigint, mark bigint, copies bigint, passage bigint, place int")
    again = rows.groupBy("key", "passage").agg(F.sum("copies").alias("n")).where("n > 1").select("key", "passage")
    return rows.join(again, ["key", "passage"]).groupBy("key", "mark").agg(
        F.collect_list(F.struct(F.col("place").alias("first"), F.col("place").alias("last"))).alias("runs"))


def _remove(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Texts without the bytes in their spans."""
    joined = texts.join(spans, F.col("id").eqNullSafe(F.col("own")) & (F.col("check") == F.col("sum")), "left").select(
        "id", "data", "spans")
    merged = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def make():
        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            kept, removed = [], []
            for data, spans in zip(batch.column("data").to_pylist(), batch.column("spans").to_pylist(), strict=True):
                runs: list[dict] = []
                for span in sorted(spans or [], key=lambda s: s["start"]):
                    if runs and span["start"] <= runs[-1]["end"]:
                        runs[-1]["end"] = max(runs[-1]["end"], span["end"])
                    else:
                        runs.append(dict(span))
                edges = [0, *(e for r in runs for e in (r["start"], r["end"])), len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
                removed.append(runs)
            return pa.record_batch([batch.column("id"), pa.array([len(d) for d in batch.column("data").to_pylist()], pa.int64()),
                                    pa.array(removed, merged), pa.array(kept, pa.binary())], names=["id", "n_bytes", "removed", "kept"])
        return apply
    return map_texts(joined, make, "id bigint, n_bytes bigint, removed array<struct<start:bigint,end:bigint>>, kept binary", column="data")


def remove_repeats(docs: DataFrame, least: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every text without the bytes of passages that start anywhere else too.

    A passage is any string of ``least`` UTF-8 bytes within one text; all
    its occurrences go, the first one included.  Passages are brought
    together by their smallest hash of a few bytes, and only those with
    company go on, one copy of each segment.  There the suffixes are sorted
    and breadth-first extension on the Burrows-Wheeler transform finds the
    common prefixes of at least that length.  Keys with very many different
    segments are split into single passages, which are compared by hash.

    One row per input row: the id, ``n_bytes``, ``removed`` (spans of bytes,
    end exclusive) and ``kept`` (the remaining bytes).  A null text is
    empty; a text shorter than a passage stays whole; repeated rows are
    repeats of each other; a null id stays null; other columns are ignored.
    """
    if least <= GRAM:
        raise ValueError(f"passages must be longer than {GRAM} bytes")
    data = F.coalesce(F.col(text_column), F.lit("")).cast("binary")
    texts = docs.select(F.col(id_column).cast("long").alias("id"), data.alias("data"), F.crc32(data).alias("check"))
    rows = _segment_rows(texts, least)
    # Written, the keys are a plain table, whose joins Spark can split where a key is hot.
    common = stored(rows.groupBy("key").count().where("count > 1").select("key"), "common")
    shared = stored(rows.join(common, "key", "left_semi"), "shared")
    distinct = shared.groupBy("key", "mark").agg(
        F.count("*").alias("copies"), *[F.first(c).alias(c) for c in ("id", "check", "start", "passages")])
    distinct = stored(distinct, "distinct")
    crowds = stored(distinct.groupBy("key").count().where(F.col("count") > CROWDED).select("key", F.lit(True).alias("crowd")), "crowds")
    wanted = distinct.join(crowds, "key", "left").withColumn("crowded", F.coalesce("crowd", F.lit(False)))
    parts = stored(_cut(texts, wanted, least), "segments")
    found = _sorted_segments(parts.where("NOT crowded"), least).unionByName(_single_passages(parts.where("crowded"), least))
    places = shared.join(found, ["key", "mark"]).select("id", "check", "start", F.explode("runs").alias("run"))
    spans = places.groupBy(F.col("id").alias("own"), F.col("check").alias("sum")).agg(F.collect_list(F.struct(
        (F.col("start") + F.col("run.first")).cast("long").alias("start"),
        (F.col("start") + F.col("run.last") + least).cast("long").alias("end"))).alias("spans"))
    return _remove(texts, spans).withColumnRenamed("id", id_column)
