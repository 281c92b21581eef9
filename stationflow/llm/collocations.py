"""Phrases whose words stand together far more often than apart."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.llm.batches import sliced, stored
from stationflow.llm.wordindex import WordIndex
from stationflow.operators.ranking import top_k

# Text that one index covers.
SHARD_BYTES = 8 << 20

# Bits of the filter that tells tasks which phrases are rare everywhere: 16 MB at most, whatever the corpus holds.
_FILTER_BITS = 27

# Seed of Spark's xxhash64, and the turn that words of a phrase take against each other.
_SEED, _TURN = 42, 13

# Highest score: all occurrences of both parts are in the phrase.
_SCALE = 2_000_000


def _turned(value: Column, places: int) -> Column:
    return value if places == 0 else F.shiftleft(value, places).bitwiseOR(F.shiftrightunsigned(value, 64 - places))


def _frequent_filter(frequent: DataFrame, length: int) -> np.ndarray:
    """A bit set in which the bit of every frequent phrase is set; rare ones share one by chance only."""
    words = F.split("phrase", " ")
    mixed = F.xxhash64("lang")
    for i in range(length):
        mixed = mixed.bitwiseXOR(_turned(F.xxhash64(words[i]), _TURN * i))
    bit = mixed.bitwiseAND(F.lit((1 << _FILTER_BITS) - 1))
    within = F.element_at(F.array(*[F.lit(1 << i) for i in range(8)]), bit.bitwiseAND(F.lit(7)).cast("int") + 1)
    cells = frequent.select(F.shiftright(bit, 3).alias("cell"), within.alias("bit"))
    rows = cells.groupBy("cell").agg(F.bit_or("bit").alias("bits")).toArrow()
    out = np.zeros(1 << _FILTER_BITS - 3, dtype=np.uint8)
    out[rows["cell"].to_numpy()] = rows["bits"].to_numpy()
    return out


def _passes(index: WordIndex, lang: str, bits: np.ndarray) -> np.ndarray:
    """Whether each phrase of the index may be frequent."""
    hashes = np.array([0, *(xxhash.xxh64_intdigest(w.as_py().encode(), _SEED) for w in index.words)], dtype=np.uint64)
    phrases = index.phrases()
    mixed = np.full(len(phrases), xxhash.xxh64_intdigest(lang.encode(), _SEED), dtype=np.uint64)
    for i in range(index.length):
        value, places = hashes[phrases[:, i]], np.uint64(_TURN * i)
        mixed ^= value << places | value >> np.uint64(64) - places if i else value
    bit = (mixed & np.uint64((1 << _FILTER_BITS) - 1)).astype(np.int64)
    return (bits[bit >> 3] >> (bit & 7).astype(np.uint8) & 1).astype(bool) & (phrases != 0).all(axis=1)


def _shard_phrases(texts: pa.Array, lang: str, length: int, bits: np.ndarray | None) -> pa.RecordBatch:
    """Phrases of ``length`` words and their counts, without those whose beginning or end is rare everywhere."""
    index = WordIndex(texts, length)
    while index.length < length - 1:
        index.extend()
    if bits is None:
        chosen = np.flatnonzero(index.phrases()[:, 0])
    else:
        passes = _passes(index, lang, bits)
        left, right = index.extend()
        chosen = np.flatnonzero(passes[left] & passes[right])
    words = index.phrases(chosen) - 1
    columns = [index.words.take(pa.array(words[:, i])) for i in range(length)]
    phrases = pc.binary_join_element_wise(*columns, " ") if length > 1 else columns[0]
    counts = index.counts()[chosen]
    return pa.record_batch([pa.array([lang] * len(chosen), pa.string()), phrases, pa.array(counts, pa.int64())], names=["lang", "phrase", "f"])


def count_phrases(texts: DataFrame, length: int, bits: Broadcast | None) -> DataFrame:
    """Exact counts of all phrases of ``length`` words that may be frequent: indexes of shards, summed."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, max_bytes=SHARD_BYTES):
            for lang in pc.unique(batch.column("lang")).to_pylist():
                own = batch.column("text").filter(pc.equal(batch.column("lang"), lang))
                yield _shard_phrases(own, lang, length, bits and bits.value)
    parts = texts.mapInArrow(run, "lang string, phrase string, f bigint")
    return parts.groupBy("lang", "phrase").agg(F.sum("f").alias("f"))


def _scored(phrases: DataFrame, length: int) -> DataFrame:
    """Phrases of two words or more with the counts and score of their weakest cut."""
    words = F.split("phrase", " ")
    cuts = phrases.where("words > 1").select(
        "lang", "phrase", "words", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")).select(
        "*", F.array_join(F.slice(words, F.lit(1), F.col("k")), " ").alias("first"),
        F.array_join(F.slice(words, F.col("k") + 1, F.lit(length)), " ").alias("rest"))
    for part, count in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(part), F.col("f").alias(count)), ["lang", part])
    # Whole numbers of 38 digits, since the product can pass 64 bits.
    score = F.expr(f"(cast(a AS decimal(20,0)) * {_SCALE}) div (cast(l AS decimal(20,0)) + r)")
    return cuts.groupBy("lang", "phrase", "words", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")) \
        .select("lang", "phrase", "words", "a", "cut.l", "cut.r", "cut.score")


def _covered(candidates: DataFrame, length: int) -> DataFrame:
    """The largest count of a longer candidate around each shorter phrase."""
    words = F.split("phrase", " ")
    spans = [(start, size) for size in range(2, length) for start in range(length - size + 1)]
    parts = F.array_compact(F.array(*[
        F.when(F.col("words") >= F.greatest(F.lit(start + size), F.lit(size + 1)), F.array_join(F.slice(words, start + 1, size), " "))
        for start, size in spans]))
    return candidates.select("lang", F.explode(parts).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("around"))


def mine_collocations(docs: DataFrame, longest: int = 4, least: int = 30, share: int = 80, best: int = 2000,
                      text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """The phrases of each language that hold together best.

    Texts are cut into pieces at punctuation and line breaks, and pieces
    into words at white space; letters A to Z count as small.  A phrase has
    2 to ``longest`` words of one piece and occurs ``least`` times or more.
    For every way to cut it in two, the score is 2,000,000 x its count over
    the sum of its parts' counts, rounded down; the lowest score counts.  A
    phrase is left out when a longer one around it occurs in at least
    ``share`` percent of its places.

    Each shard of texts gets an FM-index over its words, whose intervals are
    extended on both sides to the wanted length; their sizes are summed
    across shards.  Phrases are counted by length, and longer ones only
    where both shorter ones inside are frequent.

    Returns ``lang``, ``rank`` (from 1, up to ``best``), ``phrase``, ``a``
    (its count), ``l`` and ``r`` (those of its parts), ``n`` (all words of
    the language) and ``score``; equal scores are ordered by count, then by
    the phrase's bytes.  Null texts are empty and a null language is
    ``und``; repeated rows count each; other columns are ignored; an empty
    table gives an empty result.
    """
    context = docs.sparkSession.sparkContext
    texts = docs.select(F.concat(F.coalesce(text_column, F.lit("")), F.lit("\n")).alias("text"), F.coalesce(lang_column, F.lit("und")).alias("lang"))
    bits, levels, totals = None, [], None
    for length in range(1, longest + 1):
        counted = count_phrases(texts, length, bits)
        if length == 1:
            counted = stored(counted, "words")
            totals = counted.groupBy("lang").agg(F.sum("f").alias("n"))
        frequent = stored(counted.where(F.col("f") >= least).withColumn("words", F.lit(length)), "phrases")
        levels.append(frequent)
        if length < longest:
            bits = context.broadcast(_frequent_filter(frequent, length))
    phrases = levels[0]
    for level in levels[1:]:
        phrases = phrases.unionByName(level)
    scored = stored(_scored(phrases, longest), "scored")
    around = _covered(scored, longest)
    kept = scored.join(around, ["lang", "phrase"], "left").where(
        F.col("around").isNull() | (F.col("around").cast("decimal(20,0)") * 100 < F.col("a").cast("decimal(20,0)") * share))
    top = top_k(kept, ["lang"], [F.col("score").desc(), F.col("a").desc(), F.col("phrase")], best, salt_on=["phrase"])
    return top.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
