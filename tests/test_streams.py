"""Streams equal their batch jobs and survive restarts on their checkpoints."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stationflow.functions.time import hour_of, ntz_instant, utc_hour
from stationflow.operators.locations import with_locations
from stationflow.operators.ranking import first_by
from stationflow.operators.readings import topic_readings
from stationflow.plans import locations, store, topic
from stationflow.sources.tables import read_table
from stationflow.streaming.collect import deliver
from stationflow.streaming.conditions import current_conditions, start_city_hourly_conditions, summed_hours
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
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import data_root

ROOT = os.path.join(data_root(), "sf0.01")


def _split_table(name: str, order: str, parts: int) -> tuple[str, list[str]]:
    """The table cut into ``parts`` files by ``order``, written to a fresh folder (files kept aside)."""
    table = pq.read_table(os.path.join(ROOT, f"{name}.parquet")).to_pandas()
    table = table.sort_values(order, kind="stable").reset_index(drop=True)
    staging = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    files = []
    size = -(-len(table) // parts)
    for i in range(parts):
        path = os.path.join(staging, f"part-{i:03d}.parquet")
        pq.write_table(pa.Table.from_pandas(table.iloc[i * size:(i + 1) * size], preserve_index=False), path)
        files.append(path)
    return staging, files


def _link(files, folder):
    os.makedirs(folder, exist_ok=True)
    for f in files:
        os.link(f, os.path.join(folder, os.path.basename(f)))


def test_topic_stream_restarts(spark):
    staging, files = _split_table("topic_records", "timestamp", 4)
    source = os.path.join(staging, "topic")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    ck, out = f"{work}/ck", f"{work}/out"
    _link(files[:2], source)
    run_to_end(start_topic_to_readings(topic_stream(spark, source, ck, starting="earliest"), out, ck))
    _link(files[2:], source)
    run_to_end(start_topic_to_readings(topic_stream(spark, source, ck, starting="earliest",
                                                    max_files_per_trigger=1), out, ck))
    run_to_end(start_topic_to_readings(topic_stream(spark, source, ck), out, ck))
    got = spark.read.parquet(out)
    want = topic.topic_to_readings(spark, ROOT)
    assert_same_rows(spark_rows(got.select(*want.columns)), spark_rows(want), "stream restarts")


def test_latest_offsets_skip_existing(spark):
    staging, files = _split_table("topic_records", "timestamp", 2)
    source = os.path.join(staging, "topic")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    ck, out = f"{work}/ck", f"{work}/out"
    _link(files[:1], source)
    run_to_end(start_topic_to_readings(topic_stream(spark, source, ck), out, ck))
    assert spark.read.parquet(out).count() == 0
    _link(files[1:], source)
    run_to_end(start_topic_to_readings(topic_stream(spark, source, ck), out, ck))
    second = spark.read.parquet(files[1])
    assert spark.read.parquet(out).count() == topic_readings(second).count()


def test_stateful_streams_across_batches(spark):
    staging, files = _split_table("topic_records", "timestamp", 3)
    source = os.path.join(staging, "topic")
    _link(files, source)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")

    stream = topic_stream(spark, source, f"{work}/d_ck", starting="earliest", max_files_per_trigger=1)
    run_to_end(start_dedupe_messages(stream, f"{work}/dedupe", f"{work}/d_ck"))
    got = spark.read.parquet(f"{work}/dedupe")
    assert got.count() == got.select("station_id", "record_time").distinct().count()
    pairs = topic.topic_to_readings(spark, ROOT).select("station_id", "record_time").distinct()
    assert got.count() == pairs.count()

    stream = topic_stream(spark, source, f"{work}/l_ck", starting="earliest", max_files_per_trigger=1)
    run_to_end(start_latest_conditions(stream, f"{work}/latest", f"{work}/l_ck"))
    latest = newest_batch(spark, f"{work}/latest")
    assert latest.count() == latest.select("station_id").distinct().count()
    readings = topic.positioned_readings(spark, ROOT).where(F.col("station_id").isNotNull())
    want = first_by(readings, ["station_id"], [F.col("record_time"), F.col("partition"), F.col("offset")],
                    columns=["record_time", "partition", "offset", "temp_c", "pressure", "precipMM", "icon_url"],
                    largest=True)
    assert_same_rows(spark_rows(latest.select(*want.columns)), spark_rows(want), "latest")

    stations = read_table(spark, ROOT, "weather_stations")
    stream = topic_stream(spark, source, f"{work}/v_ck", starting="earliest", max_files_per_trigger=1)
    run_to_end(start_validate_readings(stream, stations, f"{work}/acc", f"{work}/rej", f"{work}/v_ck"))
    cols = ["partition", "offset", "station_id", "record_time", "winddir16point", "icon_url", "rules"]
    got = read_batches(spark, f"{work}/acc").withColumn("rules", F.array().cast("array<string>")).select(*cols) \
        .unionByName(read_batches(spark, f"{work}/rej").select(*cols))
    assert_same_rows(spark_rows(got), spark_rows(store.validate_readings(spark, ROOT)), "validate stream")


def test_late_monitor_reads_partitions_at_their_own_speed(spark):
    """One file per topic partition and one file per batch: no reading may count as too late."""
    table = pq.read_table(os.path.join(ROOT, "topic_records.parquet")).to_pandas()
    source, work = tempfile.mkdtemp(prefix="run-", dir="/tmp"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for partition, rows in table.groupby("partition"):
        pq.write_table(pa.Table.from_pandas(rows, preserve_index=False), os.path.join(source, f"part-{partition:03d}.parquet"))
    stream = topic_stream(spark, source, f"{work}/ck", starting="earliest", max_files_per_trigger=1)
    run_to_end(start_late_arrival_monitor(stream, f"{work}/hours", f"{work}/ck"))
    delayed = topic.with_delay(topic.positioned_readings(spark, ROOT, extra=("timestamp",)))
    want = delayed.groupBy(utc_hour(F.col("timestamp")).alias("arrival_hour")).agg(
        F.count("*").alias("readings"), F.count_if(F.col("delay_seconds") > 3600).alias("late"), F.max("delay_seconds").alias("max_delay_seconds"))
    assert_same_rows(spark_rows(newest_batch(spark, f"{work}/hours").select(*want.columns)), spark_rows(want), "late monitor")


def test_hourly_windows_and_dated_files(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(ROOT, "topic_records.parquet")
    run_to_end(start_hourly_window_counts(topic_stream(spark, path, f"{work}/w_ck", starting="earliest"), f"{work}/windows", f"{work}/w_ck"))
    got = latest_rows(spark, f"{work}/windows", ["station_id", "window_start", "window_end"])
    readings = topic.topic_to_readings(spark, ROOT)
    # A single batch has no watermark yet, so every reading with a station counts, open windows included.
    want = readings.where("station_id IS NOT NULL").groupBy("station_id", utc_hour(ntz_instant(F.col("record_time"))).alias("window_start")).agg(
        F.count("*").alias("readings"))
    assert_same_rows(spark_rows(got.select(*want.columns)), spark_rows(want), "windows")
    run_to_end(start_write_readings_files(topic_stream(spark, path, f"{work}/f_ck", starting="earliest"), f"{work}/files", f"{work}/f_ck"))
    files = spark.read.parquet(f"{work}/files")
    assert files.where("record_date <> to_date(record_time)").count() == 0
    assert_same_rows(spark_rows(files.select(*readings.columns)), spark_rows(readings), "dated files")


def test_city_conditions_do_not_depend_on_batches(spark):
    """Later messages come first, so that copies which count for less have to be corrected, also after a restart."""
    staging, files = _split_table("topic_records", "timestamp", 4)
    source, work = os.path.join(staging, "topic"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    stations, cities = (read_table(spark, ROOT, name) for name in ("weather_stations", "cities"))
    for part in (files[2:], files[:2], files[:0]):
        _link(part, source)
        stream = topic_stream(spark, source, f"{work}/ck", starting="earliest", max_files_per_trigger=1)
        run_to_end(start_city_hourly_conditions(stream, stations, cities, f"{work}/hours", f"{work}/ck"))
    got = current_conditions(spark, f"{work}/hours")
    located = with_locations(topic.dedupe_readings(spark, ROOT), locations.chain(spark, ROOT).select("station_id", "city_id", "city_name"))
    want = located.where("city_id IS NOT NULL").groupBy("city_id", hour_of(F.col("record_time")).alias("hour")).agg(
        F.first("city_name").alias("city_name"), F.countDistinct("station_id").alias("stations"), F.count("*").alias("readings"),
        F.avg("temp_c").alias("avg_temp_c"), F.avg("pressure").alias("avg_pressure"), F.max("windspeed_kmph").alias("max_wind_kmph"))
    assert_same_rows(spark_rows(got.select(*want.columns)), spark_rows(want), "city conditions")


def test_city_hour_counts_the_first_copy(spark):
    """Copies of one reading count once, with the values of the copy that the topic holds first."""
    seen = [(1, 60, 0, 9, 5.0, 1000.0, 3.0), (1, 60, 0, 2, 1.0, None, 2.0), (1, 60, 1, 1, 9.0, 1.0, 99.0), (2, 60, 1, 5, 4.0, 990.0, None)]
    rows = spark.createDataFrame([(7, None, "Town", seen)], "city_id bigint, hour timestamp_ntz, city_name string, seen array<struct<station_id:int, "
                                 "second:bigint, partition:int, offset:bigint, temp_c:double, pressure:float, wind:float>>")
    assert [tuple(r) for r in summed_hours(rows).collect()] == [(7, None, "Town", 2, 2, 2.5, 990.0, 2.0)]


def test_every_output_is_tried(spark):
    seen = []

    def broken(messages, batch):
        raise OSError("archive is down")
    with pytest.raises(ExceptionGroup, match="did not reach"):
        deliver(spark.range(3), 7, [broken, lambda messages, batch: seen.append((messages.count(), batch))])
    assert seen == [(3, 7)]
