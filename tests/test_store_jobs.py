"""Loading jobs: ids, insert-if-absent, messages and sampling."""

from __future__ import annotations

import json
import os
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F
from stationflow.plans import archive, history, store, topic
from stationflow.schemas import DIMENSION_TABLES
from stationflow.sinks.store import append_rows, on_dates, record_dates, stored_rows
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import data_root

ROOT = os.path.join(data_root(), "sf0.01")


def test_load_readings_appends_with_new_ids(spark, tmp_path):
    work = str(tmp_path)
    loaded = store.load_readings(spark, ROOT, work)
    checked = store.validated_readings(spark, ROOT)
    accepted = checked.where(F.size("rules") == 0)
    start = spark.read.parquet(f"{ROOT}/weather_data.parquet").agg(F.max("id")).first()[0]
    assert sorted(r[0] for r in loaded.select("id").collect()) == list(range(start + 1, start + 1 + accepted.count()))
    by_time = [r["record_time"] for r in loaded.orderBy("id").collect()]
    assert by_time == sorted(by_time)
    appended = spark.read.parquet(f"{work}/store/weather_data.parquet")
    assert_same_rows(spark_rows(appended.select(*loaded.columns)), spark_rows(loaded), "appended")
    rejects = spark.read.parquet(f"{work}/rejects")
    assert_same_rows(spark_rows(rejects.select("partition", "offset", "rules")),
                     spark_rows(checked.where(F.size("rules") > 0).select("partition", "offset", "rules")), "rejects")


def test_merge_twice_adds_nothing(spark, tmp_path):
    new = store.merge_new_readings(spark, ROOT, str(tmp_path))
    assert new.count() == new.select("station_id", "record_time").distinct().count() > 0
    assert store.merge_new_readings(spark, ROOT, str(tmp_path)).count() == 0
    assert spark.read.parquet(f"{tmp_path}/store/weather_data.parquet").count() == new.count()


def test_merge_with_large_stored_station_ids(spark, tmp_path):
    folder = tmp_path / "tables"
    folder.mkdir()
    weather = spark.read.parquet(f"{ROOT}/weather_data.parquet").limit(5)
    weather.withColumn("station_id", F.lit(5_000_000_000)).write.parquet(str(folder / "weather_data.parquet"))
    for name in ("topic_records", "weather_stations"):
        os.symlink(f"{ROOT}/{name}.parquet", folder / f"{name}.parquet")
    assert store.merge_new_readings(spark, str(folder)).count() > 0


def test_written_outputs(spark, tmp_path):
    quarantined = topic.quarantine_bad_messages(spark, ROOT, str(tmp_path))
    raw = spark.read.parquet(f"{tmp_path}/quarantine")
    source = spark.read.parquet(f"{ROOT}/topic_records.parquet")
    assert raw.join(source.withColumnRenamed("value", "sent"), ["topic", "partition", "offset"]).where("value <=> sent").count() == quarantined.count()
    sent = archive.republish_missing_observations(spark, ROOT, str(tmp_path))
    assert_same_rows(spark_rows(spark.read.parquet(f"{tmp_path}/topic").select("value")), spark_rows(sent.select("value")), "republished")
    broken = store.validate_dimensions(spark, ROOT, str(tmp_path))
    for name in DIMENSION_TABLES:
        kept = spark.read.parquet(f"{tmp_path}/store/{name}.parquet")
        rejected = spark.read.parquet(f"{tmp_path}/rejects/{name}")
        assert kept.count() + rejected.count() == spark.read.parquet(f"{ROOT}/{name}.parquet").count()
        assert rejected.select("id").distinct().count() == broken.where(F.col("table_name") == name).select("id").distinct().count()


def test_stratified_sample(spark):
    sample = history.sample_readings_per_station(spark, ROOT, seed=1)
    other = history.sample_readings_per_station(spark, ROOT, seed=2)
    counts = spark.read.parquet(f"{ROOT}/weather_data.parquet").groupBy("station_id").count().collect()
    got = {r["station_id"]: r["count"] for r in sample.groupBy("station_id").count().collect()}
    assert got == {r["station_id"]: max(1, int(0.01 * r["count"])) for r in counts}
    assert sample.select("id").distinct().count() == sample.count()
    ids_a = {r["id"] for r in sample.select("id").collect()}
    ids_b = {r["id"] for r in other.select("id").collect()}
    assert ids_a != ids_b


def later_responses(spark, folder, hours):
    """Tables whose responses were fetched ``hours`` later, or carry other bodies when 0, made up for the test."""
    folder.mkdir()
    rows = spark.read.parquet(f"{ROOT}/provider_responses.parquet")
    moved = rows.withColumn("response_id", F.col("response_id") + 1_000_000).withColumn("body", F.replace("body", F.lit('"temp_C"'), F.lit('"temp_c"')))
    for name in ("requested_at", "fetched_at"):
        moved = moved.withColumn(name, F.col(name) + F.make_dt_interval(hours=F.lit(hours)))
    moved.write.parquet(str(folder / "provider_responses.parquet"))
    for name in ("weather_stations", "weather_data"):
        os.symlink(f"{ROOT}/{name}.parquet", folder / f"{name}.parquet")
    return str(folder)


def test_merge_reads_only_the_dates_of_new_readings(spark, tmp_path):
    weather = spark.read.parquet(f"{ROOT}/weather_data.parquet")
    append_rows(weather, str(tmp_path), "weather_data")
    stored = stored_rows(spark, str(tmp_path), "weather_data")
    new = weather.where("to_date(record_time) IN (DATE'2024-12-02', DATE'2024-12-05')")
    plan = store.not_stored(new, stored)._jdf.queryExecution().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*record_date#\d+ IN \([^)]*2024-12-0[25]", plan)
    assert store.not_stored(new, stored).count() == 0
    assert on_dates(stored, record_dates(new)).count() == new.count() and len(on_dates(stored, record_dates(new)).inputFiles()) > 0
