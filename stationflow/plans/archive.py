"""Jobs over the raw archive of observation objects."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.operators.collect import encode_value
from stationflow.operators.readings import text_readings
from stationflow.plans.topic import topic_to_readings
from stationflow.session import work_dir
from stationflow.sinks.topic import publish_files
from stationflow.sources.tables import read_table, spread

PAIR = ["station_id", "record_time"]


def archive(spark: SparkSession, root: str) -> DataFrame:
    return spread(read_table(spark, root, "archive_objects"), keys=("object_key",))


def replay_archive_to_readings(spark: SparkSession, root: str) -> DataFrame:
    """Typed readings rebuilt from archive bodies with the topic path's parsing and casts."""
    return text_readings(archive(spark, root), "body", keep=("object_key",))


def archive_topic_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """(station, record_time) pairs inside the archive's time span found on only one side.

    Only stations with archive readings take part.  The archive's distinct
    pairs are written once; the span's two bounds are a single aggregate row
    of them, read to build the topic filter.
    """
    path = f"{work_dir(spark, 'archive_pairs')}/pairs"
    replay_archive_to_readings(spark, root).where(F.col("station_id").isNotNull()).select(*PAIR).distinct().write.parquet(path)
    a = spark.read.parquet(path)
    bounds = a.agg(F.min("record_time").alias("lo"), F.max("record_time").alias("hi")).first()
    t = topic_to_readings(spark, root).where(F.col("station_id").isNotNull()).select(*PAIR)
    if bounds is None or bounds["lo"] is None:
        return a.limit(0).select(*PAIR, F.lit(True).alias("in_archive"), F.lit(False).alias("in_topic"))
    t = t.where(F.col("record_time").between(*[F.lit(str(b)).cast("timestamp_ntz") for b in bounds]))
    stations = a.select("station_id").distinct()
    t = t.join(stations, "station_id", "left_semi").distinct()
    a = a.withColumn("in_archive", F.lit(True))
    t = t.withColumn("in_topic", F.lit(True))
    both = a.join(t, PAIR, "full_outer")
    return both.select(
        *PAIR,
        F.coalesce("in_archive", F.lit(False)).alias("in_archive"),
        F.coalesce("in_topic", F.lit(False)).alias("in_topic"),
    ).where(F.col("in_archive") != F.col("in_topic"))


def missing_on_topic(objects: DataFrame, readings: DataFrame) -> DataFrame:
    """Archive objects with a station whose station and time none of ``readings`` has: ``object_key`` and ``message``."""
    replayed = text_readings(objects, "body", keep=("object_key", "body")).where(F.col("station_id").isNotNull())
    on_topic = readings.where(F.col("station_id").isNotNull()).select(*PAIR).distinct()
    # Spark takes columns read from messages for far smaller than they are and would broadcast the whole topic's pairs.
    return replayed.join(on_topic.hint("merge"), PAIR, "left_anti").select("object_key", F.col("body").alias("message"))


def republish_missing_observations(spark: SparkSession, root: str, work: str | None = None,
                                   publish: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """Publish the archive objects whose reading never reached the topic; returns keys and values.

    ``publish`` sends a DataFrame's ``message`` texts to a topic; without it,
    values go to a folder in the form of a topic export.
    """
    work = work or work_dir(spark, "republish")
    missing_on_topic(archive(spark, root), topic_to_readings(spark, root)).write.parquet(f"{work}/messages")
    messages = spark.read.parquet(f"{work}/messages")
    if publish:
        publish(messages)
    else:
        publish_files(messages, f"{work}/topic")
    return messages.select("object_key", encode_value(F.col("message")).alias("value"))
