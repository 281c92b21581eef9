"""File sinks: the raw archive, readings files and the quarantine.

The archive is a date-partitioned set of JSON lines, one object per record
with its archive key as a column.  Like an object store, ``merge_archive``
replaces a key in place: it rewrites the dates that a batch touches.  Streams
append to a log instead, and ``latest_archive`` resolves each key of a log to
the message with the latest fetch time (ties to the larger response id).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.operators.ranking import first_by
from stationflow.session import run_folder
from stationflow.sources import paths

ARCHIVE_COLUMNS = ["archive_key", "response_id", "station_id", "record_time", "fetched_at", "message"]

# Tasks, and so files, that write one record date.
_FILES = 4


def _dated(messages: DataFrame) -> DataFrame:
    return messages.select(*ARCHIVE_COLUMNS, F.to_date(F.substring("record_time", 1, 10)).alias("record_date"))


def write_archive(messages: DataFrame, root: str, mode: str = "append") -> None:
    """Append stamped messages to the archive, partitioned by record date."""
    _dated(messages).write.mode(mode).partitionBy("record_date").json(root)


def merge_archive(messages: DataFrame, root: str, work: str) -> None:
    """Write messages to the archive in place: one object per key, the later fetch wins.

    A key holds its record time, so only the dates of the new messages can
    change.  Their objects, old and new, are written below ``work`` first and
    then take the place of those dates; other dates are neither read nor
    written.  The same messages again change nothing, so a run that failed
    can be repeated.  Messages without a key have no place in an archive.
    """
    spark = messages.sparkSession
    new = _dated(messages.where(F.col("archive_key").isNotNull()))
    # At most one value for each day of the calendar.
    dates = [r[0] for r in new.select("record_date").distinct().collect()]
    if paths.exists(spark, root):
        new = new.unionByName(read_archive(spark, root).where(F.col("record_date").isin(dates)))
    staged = run_folder(work, "archive")
    write_archive(latest_objects(new), staged)
    objects = read_archive(spark, staged)
    objects.repartition("record_date", F.pmod(F.xxhash64("archive_key"), F.lit(_FILES))) \
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("record_date").json(root)


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    schema = ("archive_key STRING, response_id BIGINT, station_id BIGINT, record_time STRING, "
              "fetched_at TIMESTAMP, message STRING, record_date DATE")
    return spark.read.schema(schema).json(root)


def latest_archive(spark: SparkSession, root: str) -> DataFrame:
    """One object per archive key: the latest fetch wins, ties to the larger response id."""
    return latest_objects(read_archive(spark, root))


def latest_objects(messages: DataFrame) -> DataFrame:
    """One archive object per key: the latest fetch wins, ties to the larger response id."""
    return first_by(messages.select(*ARCHIVE_COLUMNS), ["archive_key"], [F.col("fetched_at"), F.col("response_id")], largest=True)


def write_archive_objects(spark: SparkSession, log: str, path: str) -> None:
    """Write the archive that a log of archived batches adds up to, one object per key."""
    write_archive(latest_archive(spark, log), path)


def with_record_date(readings: DataFrame) -> DataFrame:
    return readings.withColumn("record_date", F.to_date("record_time"))


def by_record_date(readings: DataFrame, files: int = _FILES) -> DataFrame:
    """Readings dealt so that each date is written by at most ``files`` tasks."""
    salt = F.pmod(F.xxhash64("station_id", "record_time"), F.lit(files))
    return readings.repartition("record_date", salt)


def write_quarantine(dropped: DataFrame, path: str, mode: str = "append") -> None:
    """Dropped messages with their raw bytes and reason, partitioned by reason."""
    dropped.write.mode(mode).partitionBy("reason").parquet(path)
