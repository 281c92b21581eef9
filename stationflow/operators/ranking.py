"""Per-key selection and ranking that split hot keys across tasks.

A station can hold a large share of all rows, so nothing here sends a whole
station (or any unbounded group) to one task:

* ``first_by`` picks one row per key with a partial aggregate, combined on
  the map side before the shuffle.
* ``top_k`` ranks within salted sub-groups first and then ranks at most
  ``salts * k`` survivors per group.
* ``bucketed_rank`` numbers rows within a group exactly by counting bucket
  sizes, adding running offsets and numbering inside each bucket only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F



def first_by(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    columns: Sequence[str] | None = None,
    largest: bool = False,
    many_keys: bool = False,
) -> DataFrame:
    """One row per ``keys``: the one with the smallest (or largest) ``order`` tuple.

    ``order`` should end in a unique column so the choice is deterministic.
    Returns ``keys`` followed by ``columns`` (default: all other columns).
    Partial results are combined before the shuffle; with ``many_keys``, where
    a key has few rows and that would save nothing, rows are shuffled first
    and sorted once.
    """
    columns = [c for c in (columns or df.columns) if c not in keys]
    picker = F.max_by if largest else F.min_by
    row = F.struct(*[F.col(c) for c in columns])
    rows = df.repartition(*keys) if many_keys else df
    return (
        rows.groupBy(*keys)
        .agg(picker(row, F.struct(*order)).alias("_row"))
        .select(*keys, *[F.col("_row")[c].alias(c) for c in columns])
    )


def top_k(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
    salt_on: Sequence[str] | None = None,
    salts: int = 64,
) -> DataFrame:
    """The first ``k`` rows of each group by ``order``, numbered 1..k in ``rank_col``.

    Rows are first ranked inside ``salts`` sub-groups (hash of ``salt_on``),
    keeping ``k`` of each; the final ranking sees at most ``salts * k`` rows
    per group, however large the group is.
    """
    salt_cols = [F.col(c) for c in (salt_on or df.columns)]
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*salt_cols), F.lit(salts)))
    local = Window.partitionBy(*group, "_salt").orderBy(*order)
    survivors = salted.withColumn("_r", F.row_number().over(local)).where(F.col("_r") <= k)
    final = Window.partitionBy(*group).orderBy(*order)
    return (
        survivors.withColumn(rank_col, F.row_number().over(final))
        .where(F.col(rank_col) <= k)
        .drop("_salt", "_r")
    )


def bucketed_rank(
    df: DataFrame,
    group: Sequence[str],
    bucket: Column,
    order: Sequence[Column],
    rank_col: str = "_rank",
    keep_below: Column | None = None,
) -> DataFrame:
    """Exact 1-based rank of each row within ``group`` by (``bucket``, ``order``).

    ``bucket`` must not decrease along ``order`` and should keep buckets to a
    size one task can sort.  Bucket sizes are counted, turned into running
    offsets on the small bucket table, and rows are numbered inside their
    bucket only.  ``keep_below``, a column of the joined offsets table (for
    example a per-group quota), drops whole buckets that start past it before
    any row is numbered.
    """
    with_bucket = df.withColumn("_bucket", bucket)
    sizes = with_bucket.groupBy(*group, "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    running = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(running), F.lit(0))).drop("_size")
    joined = with_bucket.join(offsets, [*group, "_bucket"])
    if keep_below is not None:
        joined = joined.where(F.col("_offset") < keep_below)
    inner = Window.partitionBy(*group, "_bucket").orderBy(*order)
    return joined.withColumn(rank_col, F.col("_offset") + F.row_number().over(inner)).drop("_bucket", "_offset")


def uniform_key(columns: Sequence[Column], seed: int) -> Column:
    """A deterministic pseudo-random number in [0, 1) per row, from a hash of ``columns``."""
    h = F.xxhash64(F.lit(seed), *columns)
    return (F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(1 << 53)))
