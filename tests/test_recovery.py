"""Recovery, ingestion, location loading and the models: laws that their results keep."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from stationflow.operators.series import trailing_window_stats
from stationflow.plans import archive, history, locations, recovery, store
from stationflow.sources.tables import read_table
from tests import message_rules as ref
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import data_root

ROOT = os.path.join(data_root(), "sf0.01")
PAIR = ["station_id", "record_time"]


def linked_tables(folder, *names):
    for name in names:
        os.symlink(f"{ROOT}/{name}.parquet", os.path.join(folder, f"{name}.parquet"))


def test_archive_coverage(spark):
    replay = archive.replay_archive_to_readings(spark, ROOT).where("station_id IS NOT NULL").toPandas()
    got = recovery.archive_replay_coverage(spark, ROOT).toPandas().set_index(["station_id", "day"])
    for (station, day), rows in replay.groupby([replay["station_id"], replay["record_time"].dt.date]):
        assert tuple(got.loc[(station, day)]) == (rows["record_time"].dt.hour.nunique(), rows["record_time"].nunique(), len(rows))
    assert got["objects"].sum() == len(replay)


def test_dropped_fields(spark):
    got = {(r["station_id"], r["record_time"]): r for r in recovery.recover_dropped_fields(spark, ROOT).collect()}
    want = {}
    topic = read_table(spark, ROOT, "topic_records").orderBy("partition", "offset").collect()
    objects = read_table(spark, ROOT, "archive_objects").orderBy("object_key").collect()
    for text in [ref.decode(r["value"]) for r in topic] + [r["body"] for r in objects]:
        message = ref.load_object(text)
        reading = ref.reading(message)
        if reading["station_id"] is not None and reading["record_time"] is not None:
            want.setdefault((reading["station_id"], reading["record_time"]), message)
    assert set(got) == set(want)
    for pair, message in want.items():
        assert got[pair]["observation_time"] == message.get("observation_time") and got[pair]["weather_code"] == message.get("weatherCode")
        assert got[pair]["humidity"] == ref.lenient_int(message.get("humidity"), "smallint")


def test_rebuilt_history_replaces_the_store(spark, tmp_path):
    first = recovery.rebuild_reading_history(spark, ROOT, str(tmp_path / "work"))
    sources = {r["source"]: r["count"] for r in first.groupBy("source").count().collect()}
    assert first.select(*PAIR).distinct().count() == first.count() == first.select("id").distinct().count() and set(sources) == {"store", "topic", "archive"}
    tables = tmp_path / "tables"
    tables.mkdir()
    os.symlink(tmp_path / "work/store/weather_data.parquet", tables / "weather_data.parquet")
    linked_tables(tables, "topic_records", "archive_objects", "weather_stations")
    again = recovery.rebuild_reading_history(spark, str(tables))
    assert again.where("source <> 'store'").count() == 0
    assert_same_rows(spark_rows(again.drop("source")), spark_rows(first.drop("source")), "second run")


def test_location_tables_keep_every_rule(spark, tmp_path):
    first = store.load_location_tables(spark, ROOT, str(tmp_path))
    tables = {name: read_table(spark, f"{tmp_path}/store", name) for name in store.LOCATION_TABLES}
    assert store.broken_rules(store.checked_dimensions(tables)).count() == 0
    assert_same_rows(spark_rows(store.load_location_tables(spark, ROOT, str(tmp_path))), spark_rows(first), "second load")


def test_rolling_mean_of_a_busy_station(spark):
    """A reading every two seconds: each value enters and leaves a running sum instead of being read again for every row."""
    start = F.lit("2025-01-01 00:00:00").cast("timestamp_ntz")
    rows = spark.range(60_000).select("id", F.lit(1).alias("station_id"), (start + F.make_dt_interval(secs=F.col("id") * 2)).alias("record_time"),
                                      F.when(F.col("id") % 10 > 0, F.col("id") % 7).cast("smallint").alias("temp_c"))
    got = trailing_window_stats(rows, "temp_c", 86400, "n", "mean")
    assert "specifiedwindowframe(RangeFrame, unboundedpreceding$(), currentrow$())" in got._jdf.queryExecution().analyzed().toString()
    found = {r["id"]: (r["n"], r["mean"]) for r in got.where("id IN (0, 1, 43199, 43200, 43201, 59999)").collect()}
    for i, pair in found.items():
        values = [j % 7 for j in range(max(0, i - 43199), i + 1) if j % 10]
        assert pair == (len(values), sum(values) / len(values) if values else None)
    assert len(found) == 6


def test_quantiles_and_names(spark):
    weather = read_table(spark, ROOT, "weather_data").where("temp_c IS NOT NULL").toPandas()
    for r in history.approx_temperature_quantiles(spark, ROOT).collect():
        values = weather.loc[weather["station_id"] == r["station_id"], "temp_c"].to_numpy()
        for share, value in ((0.1, r["p10"]), (0.5, r["p50"]), (0.9, r["p90"])):
            assert (values < value).mean() - 0.001 <= share <= (values <= value).mean() + 0.001
    names = [r["city_name"] for r in locations.match_location_names(spark, ROOT).collect()]
    assert names and all(locations.match_location_names(spark, ROOT, name).count() == len(names) for name in names)
    cities = spark.createDataFrame([(1, 5, "Hà Nội"), (2, 5, "\tha noi "), (3, 6, "HA NOI"), (4, 5, "Hanoi"), (5, 5, None)],
                                   "id BIGINT, country_id BIGINT, city_name STRING")
    folder = os.path.join(store.work_dir(spark, "cities"))
    cities.write.parquet(f"{folder}/cities.parquet")
    assert [tuple(r) for r in locations.duplicate_location_names(spark, folder).collect()] == [(5, 1, 2)]
