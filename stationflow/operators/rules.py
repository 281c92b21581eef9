"""The store's table rules as DataFrame operators.

A relational store checks NOT NULL, length, primary-key and foreign-key rules
one row at a time and stops on the first failure.  Here the rules run over a
whole table or micro-batch and every row gets the list of rules it breaks,
so good rows load and bad rows go to a rejects output.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.schemas import STORE_TABLES


def rule_list(rules: Iterable[tuple[str, Column]]) -> Column:
    """ARRAY<STRING> of the names of the rules whose condition is true, in order."""
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))


def not_null_rules(columns: Sequence[str]) -> list[tuple[str, Column]]:
    return [(f"{c}_not_null", F.col(c).isNull()) for c in columns]


def length_rules(lengths: Mapping[str, tuple[str, int]]) -> list[tuple[str, Column]]:
    """``<column>_length`` rules; limits count characters, or UTF-8 bytes for text."""
    out = []
    for c, (unit, limit) in lengths.items():
        size = F.octet_length(c) if unit == "bytes" else F.char_length(c)
        out.append((f"{c}_length", F.coalesce(size > F.lit(limit), F.lit(False))))
    return out


def table_rules(table: str) -> tuple[list[tuple[str, Column]], dict[str, str]]:
    """Row-local rules of a store table and its foreign keys (column -> parent table)."""
    spec = STORE_TABLES[table]
    required = [c for c, _, req in spec["columns"] if req]
    return not_null_rules(required) + length_rules(spec["lengths"]), dict(spec["parents"])


def with_key_flag(df: DataFrame, column: str, keys: DataFrame, flag: str, key: str = "id") -> DataFrame:
    """Add boolean ``flag``: ``column`` equals some ``keys.key`` (NULL column gives NULL).

    The key side is reduced to distinct values and broadcast when small, so the
    left join never multiplies rows and the large side is not shuffled.
    """
    distinct = keys.select(F.col(key).alias("_key")).where(F.col("_key").isNotNull()).distinct()
    distinct = distinct.withColumn("_found", F.lit(True))
    joined = df.join(distinct, df[column] == F.col("_key"), "left")
    return joined.withColumn(
        flag, F.when(F.col(column).isNull(), F.lit(None)).otherwise(F.coalesce(F.col("_found"), F.lit(False)))
    ).drop("_key", "_found")


def foreign_key_rule(column: str, flag: str) -> tuple[str, Column]:
    return (f"{column}_foreign_key", F.col(column).isNotNull() & ~F.col(flag))


def repeated_ids(df: DataFrame, key: str = "id") -> DataFrame:
    """Values of ``key`` carried by more than one row (exact repeats included)."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > 1).select(key)


def check_primary_key(df: DataFrame, existing: DataFrame | None = None, key: str = "id") -> DataFrame:
    """Values of ``key`` that break the primary key: on several rows of ``df``, or in ``existing`` already.

    Stored ids grow over time, so each stored file covers a range of them.
    Only the range of the new ids is looked up, and other files are skipped.
    """
    repeated = repeated_ids(df, key)
    if existing is None:
        return repeated
    low, high = df.agg(F.min(key), F.max(key)).first()
    near = existing.where(F.col(key).between(F.lit(low), F.lit(high))).select(key)
    return repeated.unionByName(df.select(key).join(near, key, "left_semi")).distinct()


def conform_table(df: DataFrame, table: str) -> DataFrame:
    """Rows in the column order and types of a store table; missing columns are NULL."""
    spec = STORE_TABLES[table]
    cols = [("id", "bigint")] + [(c, t.simpleString()) for c, t, _ in spec["columns"]]
    present = set(df.columns)
    return df.select(
        *[(F.col(c).cast(t) if c in present else F.lit(None).cast(t)).alias(c) for c, t in cols]
    )
