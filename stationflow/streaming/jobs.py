"""Streaming jobs run over a tables folder until the input is drained.

Each job starts its stream with a fresh checkpoint under the session's
checkpoint folder, processes everything available, stops, and returns a
batch read of what its sink holds.  The same ``start_*`` functions run
continuously in production with a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.schemas import READING_COLUMNS
from stationflow.session import work_dir
from stationflow.sinks.files import write_archive_objects
from stationflow.sources.tables import stream_table, table_path
from stationflow.streaming.collect import archive_to, publish_to_files, start_collect_observations
from stationflow.streaming.conditions import current_conditions, start_city_hourly_conditions
from stationflow.streaming.runner import latest_rows, newest_batch, read_batches, run_to_end
from stationflow.streaming.topic import (
    start_dedupe_messages,
    start_hourly_window_counts,
    start_late_arrival_monitor,
    start_latest_conditions,
    start_topic_to_readings,
    start_validate_readings,
    start_write_readings_files,
    topic_stream,
)
from stationflow.sources.tables import read_table

VALIDATION_COLUMNS = ["partition", "offset", "station_id", "record_time", "winddir16point", "icon_url", "rules"]


def _topic(spark: SparkSession, root: str, work: str) -> DataFrame:
    return topic_stream(spark, table_path(root, "topic_records"), f"{work}/checkpoint", starting="earliest",
                        min_partitions=spark.sparkContext.defaultParallelism)


def stream_topic_to_readings(spark: SparkSession, root: str) -> DataFrame:
    """The whole topic streamed into the readings files; returns the appended readings."""
    work = work_dir(spark, "stream_topic_to_readings")
    run_to_end(start_topic_to_readings(_topic(spark, root, work), f"{work}/readings", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/readings").select(*READING_COLUMNS)


def write_readings_files(spark: SparkSession, root: str) -> DataFrame:
    """The topic's readings written as Parquet partitioned by record_date; returns the folder's rows."""
    work = work_dir(spark, "write_readings_files")
    run_to_end(start_write_readings_files(_topic(spark, root, work), f"{work}/readings", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/readings").select("record_date", *READING_COLUMNS)


def stream_validate_readings(spark: SparkSession, root: str) -> DataFrame:
    """The topic validated as a stream; returns accepted and rejected rows together."""
    work = work_dir(spark, "stream_validate_readings")
    stations = read_table(spark, root, "weather_stations")
    run_to_end(start_validate_readings(_topic(spark, root, work), stations, f"{work}/accepted",
                                       f"{work}/rejected", f"{work}/checkpoint"))
    accepted = read_batches(spark, f"{work}/accepted").withColumn("rules", F.array().cast("array<string>"))
    rejected = read_batches(spark, f"{work}/rejected")
    return accepted.select(*VALIDATION_COLUMNS).unionByName(rejected.select(*VALIDATION_COLUMNS))


def stream_dedupe_messages(spark: SparkSession, root: str) -> DataFrame:
    """The topic's readings with each (station_id, record_time) emitted once."""
    work = work_dir(spark, "stream_dedupe_messages")
    run_to_end(start_dedupe_messages(_topic(spark, root, work), f"{work}/readings", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/readings")


def stream_latest_conditions(spark: SparkSession, root: str) -> DataFrame:
    """The latest reading per station after streaming the whole topic."""
    work = work_dir(spark, "stream_latest_conditions")
    run_to_end(start_latest_conditions(_topic(spark, root, work), f"{work}/latest", f"{work}/checkpoint"))
    return newest_batch(spark, f"{work}/latest").select(
        "station_id", "record_time", "partition", "offset", "temp_c", "pressure", "precipMM", "icon_url")


def stream_late_arrival_monitor(spark: SparkSession, root: str) -> DataFrame:
    """Readings, late readings and worst delay per arrival hour after streaming the topic."""
    work = work_dir(spark, "stream_late_arrival_monitor")
    run_to_end(start_late_arrival_monitor(_topic(spark, root, work), f"{work}/hours", f"{work}/checkpoint"))
    return newest_batch(spark, f"{work}/hours").select(
        "arrival_hour", "readings", "late", "max_delay_seconds")


def stream_hourly_window_counts(spark: SparkSession, root: str) -> DataFrame:
    """Readings per station and one-hour event-time window after streaming the topic."""
    work = work_dir(spark, "stream_hourly_window_counts")
    run_to_end(start_hourly_window_counts(_topic(spark, root, work), f"{work}/windows", f"{work}/checkpoint"))
    return latest_rows(spark, f"{work}/windows", ["station_id", "window_start", "window_end"])


def stream_city_hourly_conditions(spark: SparkSession, root: str) -> DataFrame:
    """The weather of every city and hour after streaming the topic, each reading counted once."""
    work = work_dir(spark, "stream_city_hourly_conditions")
    run_to_end(start_city_hourly_conditions(_topic(spark, root, work), read_table(spark, root, "weather_stations"),
                                            read_table(spark, root, "cities"), f"{work}/hours", f"{work}/checkpoint"))
    return current_conditions(spark, f"{work}/hours")


def stream_collect_observations(spark: SparkSession, root: str) -> DataFrame:
    """The fetch log streamed into messages, archive and topic; returns the emitted messages."""
    work = work_dir(spark, "stream_collect_observations")
    responses = stream_table(spark, root, "provider_responses")
    run_to_end(start_collect_observations(spark, responses, f"{work}/messages",
                                          [archive_to(f"{work}/archive_log"), publish_to_files(f"{work}/topic")], f"{work}/checkpoint"))
    write_archive_objects(spark, f"{work}/archive_log", f"{work}/archive")
    return read_batches(spark, f"{work}/messages").select(
        "response_id", "station_id", "record_time", "archive_key", "message")
