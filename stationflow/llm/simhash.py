"""Near copies by SimHash: fingerprints within a few bits of each other."""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stationflow.llm.batches import map_texts, spare_name, stored
from stationflow.llm.components import components, local_roots

# Spark's seed for XXH64; any fixed seed would do.
SEED = 42

# Variants that one group holds in memory at a time (8 bytes each, a few copies).
CELL_VARIANTS = 4_000_000


def _fingerprint(text: str | None, words: int) -> int:
    """SimHash over runs of ``words`` words; ASCII case and white space do not count."""
    from xxhash import xxh64_digest

    parts = (text or "").encode("utf-8").lower().split()
    if not parts:
        return 0
    runs = zip(*(parts[i:] for i in range(words)), strict=False) if len(parts) > words else [parts]
    digests = b"".join([xxh64_digest(b" ".join(run), SEED) for run in runs])
    bits = np.unpackbits(np.frombuffer(digests, dtype=np.uint8)).reshape(-1, 64)
    ones = bits.sum(axis=0, dtype=np.int64) * 2 > len(bits)
    return int.from_bytes(np.packbits(ones).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, words: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id``, a hash ``text_hash`` and the 64-bit ``fingerprint`` of every whole text."""
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.xxhash64(text_column).alias("text_hash"), F.col(text_column).alias("text"))

    def make():
        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            marks = [_fingerprint(text, words) for text in batch.column("text").to_pylist()]
            return pa.record_batch([batch.column("id"), batch.column("text_hash"), pa.array(marks, pa.int64())],
                                   names=["id", "text_hash", "fingerprint"])
        return apply
    return map_texts(texts, make, "id bigint, text_hash bigint, fingerprint bigint")


def _masks(bits: int, radius: int) -> list[np.ndarray]:
    """For each weight up to ``radius``, the numbers of ``bits`` bits with that many ones."""
    return [np.array([sum(1 << i for i in ones) for ones in combinations(range(bits), weight)], dtype=np.uint64)
            for weight in range(radius + 1)]


def _collisions(cell: int, marks: np.ndarray, ids: np.ndarray, cell_bits: int, radius: int) -> pd.DataFrame:
    """Links between fingerprints whose balls meet in one cell of the variants."""
    rest = np.uint64(64 - cell_bits)
    low_masks = _masks(64 - cell_bits, radius)
    # What the ball spends on reaching the cell's leading bits is missing for the others.
    spent = np.bitwise_count((marks >> rest if cell_bits else np.zeros_like(marks)) ^ np.uint64(cell))
    low = marks & np.uint64((1 << int(rest)) - 1)
    variants, owners = [], []
    for used in range(radius + 1):
        at = np.flatnonzero(spent == used)
        masks = np.concatenate(low_masks[:radius - used + 1])
        variants.append((low[at, None] ^ masks[None, :]).ravel())
        owners.append(np.repeat(at, len(masks)))
    variant, owner = np.concatenate(variants), np.concatenate(owners)
    order = np.argsort(variant)
    variant, owner = variant[order], owner[order]
    same = np.flatnonzero(variant[1:] == variant[:-1])
    # Neighbours in a run of equal variants are linked; the run is a chain.
    a, b = ids[owner[same]], ids[owner[same + 1]]
    if not len(a):
        return pd.DataFrame({"a": [], "b": []}, dtype="int64")
    near = np.bitwise_count(marks[owner[same]] ^ marks[owner[same + 1]]) <= 2 * radius
    nodes, roots = local_roots(a[near], b[near])
    return pd.DataFrame({"a": nodes, "b": roots})


def near_links(marks: DataFrame, max_bits: int) -> DataFrame:
    """Links that connect all fingerprints at most ``max_bits`` (even) bits apart.

    Ball hashing that meets in the middle: each fingerprint stands for all
    its variants within half the distance, and two fingerprints are near
    exactly when they share a variant.  Variants are dealt by their leading
    bits: a fingerprint is sent to each cell that its ball reaches, and the
    cell writes out the variants it holds, so the expansion is never
    shuffled.  The number of cells follows the number of fingerprints.

    ``marks`` has distinct ``fingerprint`` values with an ``id`` each.  The
    links keep connectedness: every task reduces what it finds to one link
    per node.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even: each side of a pair covers half of it")
    radius = max_bits // 2
    ball = sum(math.comb(64, k) for k in range(radius + 1))
    cell_bits = min(24, max(0, math.ceil(math.log2(max(1, marks.count() * ball / CELL_VARIANTS)))))
    reach = [int(m) for part in _masks(cell_bits, radius) for m in part]
    lead = F.shiftrightunsigned("fingerprint", 64 - cell_bits) if cell_bits else F.lit(0).cast("long")
    dealt = marks.select("id", "fingerprint", F.explode(F.array([lead.bitwiseXOR(F.lit(m).cast("long")) for m in reach])).alias("cell"))

    def collide(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return _collisions(int(key[0]), rows["fingerprint"].to_numpy().view(np.uint64), rows["id"].to_numpy(), cell_bits, radius)
    return dealt.groupBy("cell").applyInPandas(collide, "a bigint, b bigint")


def _grouped(docs: DataFrame, words: int, max_bits: int, id_column: str, text_column: str) -> DataFrame:
    """Fingerprints with their ``group``, and ``first``: the smallest id and text hash in it."""
    marks = stored(fingerprints(docs, words, id_column, text_column), "fingerprints")
    # Groups join fingerprints, not ids: an id with two texts does not tie their groups together.
    distinct = marks.where("id IS NOT NULL").groupBy("fingerprint").agg(F.min(F.struct("id", "text_hash")).alias("first"))
    groups = components(near_links(distinct.select("fingerprint", F.col("fingerprint").alias("id")), max_bits))
    named = distinct.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
        F.col("fingerprint").alias("mark"), F.coalesce("component", "fingerprint").alias("group"), "first")
    firsts = named.groupBy("group").agg(F.min("first").alias("first"))
    return marks.join(named.drop("first").join(firsts, "group"), (F.col("fingerprint") == F.col("mark")) & F.col("id").isNotNull(), "left")


def near_copies(docs: DataFrame, words: int, max_bits: int, id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """SimHash fingerprint and group of near copies of every document.

    A fingerprint covers the whole text in runs of ``words`` words, repeats
    included; documents link when their fingerprints differ in at most
    ``max_bits`` bits, and ``component_id`` is the smallest id reachable by
    links.  Equal fingerprints are one node of the search, so large groups
    of copies cost no more than one text.

    One row per input row, other columns ignored.  A null or empty text has
    fingerprint zero and links like any other.  A row without id keeps its
    fingerprint, joins no group and has a null component.  Repeated rows
    share their group, and different texts with one id may be in different
    groups; an empty table gives an empty result.
    """
    return _grouped(docs, words, max_bits, id_column, text_column).select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("first.id").alias("component_id"))


def drop_near_copies(docs: DataFrame, words: int, max_bits: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One document of each group of near copies, with all its columns: the one with the smallest id.

    Texts are told apart by id and hash, so an id that stands for several
    different texts keeps one of each group.  Of repeated rows, one stays.
    Rows without id all stay.
    """
    id_key, text_key, number = spare_name(docs, "id_key"), spare_name(docs, "text_key"), spare_name(docs, "number")
    keyed = docs.withColumn(id_key, F.col(id_column).cast("long")).withColumn(text_key, F.xxhash64(text_column))
    copies = _grouped(docs, words, max_bits, id_column, text_column).where(F.struct("id", "text_hash") != F.col("first")).select(
        F.col("id").alias(id_key), F.col("text_hash").alias(text_key)).distinct()
    single = keyed.join(copies, [id_key, text_key], "left_anti")
    # Rows without id are each on their own, so that none drops out as a repeat.
    alone = F.when(F.col(id_column).isNull(), F.monotonically_increasing_id())
    repeats = Window.partitionBy(id_key, text_key, alone).orderBy(id_key)
    return single.withColumn(number, F.row_number().over(repeats)).where(F.col(number) == 1).select(docs.columns)
