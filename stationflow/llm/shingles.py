"""Word shingles and MinHash as column expressions, without Python on the executors."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.llm.batches import stored

# Words per shingle, and the share of a passage's shingles that makes a match.
SHINGLE_WORDS, SIMILARITY = 5, 0.8


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def shingle_hashes(text: Column, size: int = SHINGLE_WORDS) -> Column:
    """Hashes of all runs of ``size`` words, in order of place.

    Case and signs between words do not count.  A text with fewer words has
    one hash for all of them, a text without words (or null) has none.
    """
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")

    def runs(hashed: Column) -> Column:
        run = F.transform(F.sequence(F.lit(0), F.size(hashed) - size),
                          lambda i: F.xxhash64(*[F.get(hashed, i + k) for k in range(size)]))
        short = F.when(F.size(hashed) > 0, F.array(F.xxhash64(hashed))).otherwise(F.array().cast("array<bigint>"))
        return F.when(F.size(hashed) >= size, run).otherwise(short)
    return let(F.transform(words, lambda w: F.xxhash64(w)), runs)


def sketch(shingles: Column, bands: int) -> Column:
    """For each band, the shingle with the smallest hash under it: ``band``, ``low``, ``shingle``."""
    return F.transform(F.sequence(F.lit(0), F.lit(bands - 1)), lambda band: F.array_min(F.transform(
        shingles, lambda s: F.struct(F.xxhash64(s, band).alias("low"), band.alias("band"), s.alias("shingle")))))


def lowest_nearby(around: Column, start: Column, place: Column, band: Column, low: Column, width: Column) -> Column:
    """Whether ``low`` is the MinHash under ``band`` of a window that covers ``place``.

    Windows are ``width`` shingles long and start at every quarter of that.
    ``around`` has the shingles of the text from place ``start`` on.
    """
    step = F.greatest(F.lit(1), F.floor(width / 4)).cast("int")
    first = F.greatest(F.lit(0), F.floor((place - width) / step) + 1).cast("int")
    return F.exists(F.sequence(first, F.floor(place / step).cast("int")), lambda k: F.array_min(F.transform(
        F.slice(around, k * step - start + 1, width), lambda s: F.xxhash64(s, band))) == low)


def containment(part: Column, whole: Column) -> Column:
    """Share of the distinct shingles of ``part`` that ``whole`` holds as well."""
    return F.size(F.array_intersect(whole, part)) / F.size(F.array_distinct(part))


def find_passages(texts: DataFrame, passages: DataFrame, bands: int, similarity: float) -> DataFrame:
    """Pairs of a text and a passage whose shingles it holds to ``similarity`` or more.

    ``texts`` has ``id`` and ``text``; ``passages`` has ``passage``, its
    shingles ``part`` and the ``width`` of the windows it is compared with,
    and is small enough to be sent to all executors.

    A passage is retrieved when a window of the text has the same MinHash in
    one of ``bands``.  That can only be where the text holds the passage's
    own smallest shingle, so windows are hashed around these places alone.
    Each pair retrieved is verified once by exact containment, however often
    the text repeats the passage; ``held`` has the shingles of the passage
    that (one of) the texts holds.  Only texts with such places are written
    and shuffled, as hashes; all others stay where they are.
    """
    lows = passages.select("passage", "width", F.inline(sketch(F.col("part"), bands)))
    keys = [row[0] for row in lows.select("shingle").distinct().collect()]
    reach = passages.agg(F.max("width")).first()[0] or 1
    # Behind an explode, the hashes of a text are computed once and not once per use.
    hashed = texts.select("id", F.explode(F.array(shingle_hashes(F.col("text")))).alias("whole"))
    touched = stored(hashed.where(F.exists("whole", lambda s: s.isin(keys))).withColumn("row", F.monotonically_increasing_id()), "touched")

    marked = F.filter(F.transform("whole", lambda s, i: F.struct(s.alias("shingle"), i.alias("place"))), lambda p: p["shingle"].isin(keys))
    nearby = F.transform(marked, lambda p: let(F.greatest(F.lit(0), p["place"] - reach), lambda start: F.struct(
        p["shingle"].alias("shingle"), p["place"].alias("place"), start.alias("start"),
        F.slice("whole", start + 1, 2 * reach + 1).alias("around"))))
    places = touched.select("row", F.inline(nearby))
    retrieved = places.join(F.broadcast(lows), "shingle").where(lowest_nearby(
        F.col("around"), F.col("start"), F.col("place"), F.col("band"), F.col("low"), F.col("width"))).select("row", "passage").distinct()

    checked = touched.join(retrieved, "row").join(F.broadcast(passages), "passage")
    return checked.select("id", "passage", containment(F.col("part"), F.col("whole")).alias("containment"),
                          F.array_intersect("part", "whole").alias("held")).where(
        F.col("containment") >= similarity).groupBy("id", "passage").agg(F.max("containment").alias("containment"), F.first("held").alias("held"))
