"""The readings store as folders of Parquet tables: appended rows, new ids and rejects."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationflow.operators.rules import conform_table
from stationflow.schemas import MEASURE_COLUMNS
from stationflow.session import run_folder
from stationflow.sinks.files import by_record_date, with_record_date
from stationflow.sources import paths
from stationflow.sources.tables import table_path

# monotonically_increasing_id counts rows within a task below this bit, tasks above it.
_TASK_BIT = 33


def append_rows(rows: DataFrame, store: str, table: str) -> None:
    """Append rows to a store table, in its columns and types; readings go to a folder for each record date."""
    conformed, path = conform_table(rows, table), table_path(store, table)
    if table == "weather_data":
        by_record_date(with_record_date(conformed)).write.mode("append").partitionBy("record_date").parquet(path)
    else:
        conformed.write.mode("append").parquet(path)


def stored_rows(spark: SparkSession, store: str, table: str) -> DataFrame | None:
    """What earlier runs appended to a store table, if any did."""
    path = table_path(store, table)
    return spark.read.parquet(path) if paths.exists(spark, path) else None


def record_dates(readings: DataFrame) -> list[dt.date]:
    """The dates that readings fall on: at most one value for each day of the calendar."""
    return [r[0] for r in readings.select(F.to_date("record_time")).distinct().collect() if r[0]]


def on_dates(stored: DataFrame, dates: Sequence[dt.date]) -> DataFrame:
    """Stored readings of the given record dates.

    Of a table with a folder for each date, only theirs are read; of others,
    only the parts whose times lie between the first and the last.
    """
    if not dates:
        return stored.limit(0)
    first, after = min(dates), max(dates) + dt.timedelta(days=1)
    time = F.col("record_time")
    near = stored.where((time >= F.lit(str(first)).cast("timestamp_ntz")) & (time < F.lit(str(after)).cast("timestamp_ntz")))
    return near.where(F.col("record_date").isin(list(dates))) if "record_date" in stored.columns else near


def correct_readings(corrections: DataFrame, store: str, work: str) -> None:
    """Write corrected measurements over the stored readings with the same ids.

    Only the record dates of ``corrections`` are read.  Their readings are
    written below ``work`` first and then take the place of those dates, so a
    run that failed can be repeated.  Ids that the store lacks change nothing.
    """
    spark = corrections.sparkSession
    stored, dates = stored_rows(spark, store, "weather_data"), record_dates(corrections)
    if stored is None or not dates:
        return
    new = corrections.select("id", F.struct(*MEASURE_COLUMNS).alias("_new"))
    values = {c: F.when(F.col("_new").isNotNull(), F.col(f"_new.{c}")).otherwise(F.col(c)) for c in MEASURE_COLUMNS}
    staged = run_folder(work, "corrected")
    on_dates(stored, dates).join(new, "id", "left").withColumns(values).select(stored.columns).write.parquet(staged)
    by_record_date(spark.read.parquet(staged)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy("record_date").parquet(table_path(store, "weather_data"))


def write_rejects(checked: DataFrame, path: str) -> None:
    """Rows that break a rule, with the names of the rules in ``rules``."""
    checked.where(F.size("rules") > 0).write.mode("append").parquet(path)


def with_new_ids(rows: DataFrame, start_after: int, order: Sequence[str], work: str) -> DataFrame:
    """``rows`` with an ``id`` counting up from ``start_after`` + 1 in ``order``.

    The rows are written once below ``work``, cut into ranges of ``order``;
    each task numbers its own range, and one row per task gives the offsets.
    """
    path = run_folder(work, "numbered")
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    ranged.withColumn("_place", F.monotonically_increasing_id()).write.parquet(path)
    placed = rows.sparkSession.read.parquet(path).withColumn("_task", F.shiftright("_place", _TASK_BIT))
    earlier = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("_task").count().select("_task", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_offset"))
    number = F.col("_offset") + F.col("_place").bitwiseAND(F.lit((1 << _TASK_BIT) - 1)) + F.lit(start_after + 1)
    return placed.join(F.broadcast(offsets), "_task").withColumn("id", number).drop("_task", "_place", "_offset")
