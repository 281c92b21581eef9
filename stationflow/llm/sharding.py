"""Documents dealt to shards of nearly equal size, equal texts together."""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.llm.batches import stored
from stationflow.operators.ranking import bucketed_rank, uniform_key

# Bytes that a record takes beside its text.
RECORD_BYTES = 8

# Small groups travel in so many bundles for each shard.
BUNDLES = 1024

# monotonically_increasing_id counts rows within a task below this bit, tasks above it.
_TASK_BIT = 33


def least_loaded(sizes: list[tuple[str, int]], shards: int) -> list[tuple[str, int]]:
    """Units (``unit``, ``size``) with their shards: the largest first, each to the least loaded shard."""
    loads = [(0, shard) for shard in range(shards)]
    out = []
    for unit, size in sorted(sizes, key=lambda u: (-u[1], u[0])):
        load, shard = loads[0]
        heapq.heapreplace(loads, (load + size, shard))
        out.append((unit, shard))
    return out


def _units(rows: DataFrame, bundles: int) -> DataFrame:
    """``rows`` with the ``unit`` each travels in: its own group if that is large, else a bundle.

    A group is large from the mean size of a bundle on, so there are fewer
    large groups than bundles.  Bundles get smaller and smaller, so that the
    last ones even out what the others left uneven.
    """
    total = rows.agg(F.sum("size")).first()[0] or 0
    groups = rows.groupBy("key").agg(F.sum("size").alias("group_size"))
    large = groups.where(F.col("group_size") * bundles > F.lit(total).cast("decimal(38,0)")).select(F.col("key").alias("large"))
    bundle = F.floor((1 - F.sqrt(uniform_key([F.col("key")], 1))) * bundles)
    return rows.join(F.broadcast(large), F.col("key") == F.col("large"), "left").withColumn(
        "unit", F.coalesce(F.concat(F.lit("group "), "large"), F.concat(F.lit("bundle "), bundle))).drop("large")


def assign_shards(docs: DataFrame, shards: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Deal whole texts to ``shards`` shards by longest-processing-time scheduling.

    Equal texts form a group that stays together.  Groups, sorted by size, go
    to the least loaded shard through a heap; small ones are bundled first,
    so that the heap holds at most 2,048 units a shard however many documents
    there are.  Shards differ by about the smallest unit, unless one group is
    larger than an even share: it then fills a shard alone.

    Returns the id, ``size`` (bytes of text and record), ``text_crc32``,
    ``shard`` (from 0) and ``slot``, a gapless number from 0 in the shard.
    Null texts are empty and equal to each other; null ids and repeated rows
    take slots like others; further columns are ignored; an empty table gives
    an empty result.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    # Two texts with one key would only travel together.
    rows = stored(docs.select(F.col(id_column).alias("id"), (F.octet_length(text) + F.lit(RECORD_BYTES)).cast("long").alias("size"),
                              F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("key"),
                              F.monotonically_increasing_id().alias("place")), "sized")
    placed = _units(rows, BUNDLES * shards)
    sizes = [(r["unit"], r["load"]) for r in placed.groupBy("unit").agg(F.sum("size").alias("load")).collect()]
    plan = docs.sparkSession.createDataFrame(least_loaded(sizes, shards), "unit string, shard int")
    dealt = placed.join(F.broadcast(plan), "unit").select("id", "size", "text_crc32", "shard", "place")
    numbered = bucketed_rank(dealt, ["shard"], F.shiftright("place", _TASK_BIT), [F.col("place")])
    return numbered.select(F.col("id").alias(id_column), "size", "text_crc32", "shard", (F.col("_rank") - 1).alias("slot"))
