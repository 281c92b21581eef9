"""Store rules on small rows built here, odd rows included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from stationflow.operators.rules import check_primary_key, conform_table, repeated_ids, rule_list, table_rules, with_key_flag
from stationflow.operators.ranking import bucketed_rank, top_k
from stationflow.plans.store import broken_rules, checked_dimensions
from stationflow.sinks.store import with_new_ids


def test_dimension_rules(spark):
    continents = spark.createDataFrame([(1, "Aurelia"), (1, "Aurelia"), (2, None), (3, "x" * 256)],
                                       "id BIGINT, continent STRING")
    countries = spark.createDataFrame([(10, 1, "A", "AA"), (11, 9, "B", "TOO-LONG-CODE"), (12, None, None, None)],
                                      "id BIGINT, continent_id BIGINT, country_name STRING, iso_code STRING")
    cities = spark.createDataFrame([(100, 10, "C")], "id BIGINT, country_id BIGINT, city_name STRING")
    stations = spark.createDataFrame([(5, "S", 100, None), (6, "T", 999, "y" * 51)],
                                     "id BIGINT, station_name STRING, city_id BIGINT, station_type STRING")
    ops = spark.createDataFrame([(1, 5, "INSTALL", dt.date(2024, 1, 1), None, "é" * 40000)],
                                "id BIGINT, station_id BIGINT, operation_type STRING, operation_date DATE, "
                                "provider_name STRING, note STRING")
    got = {tuple(r) for r in broken_rules(checked_dimensions(dict(
        continents=continents, countries=countries, cities=cities, weather_stations=stations,
        station_operation=ops))).collect()}
    assert got == {
        ("continents", 1, "id_unique"), ("continents", 2, "continent_not_null"), ("continents", 3, "continent_length"),
        ("countries", 11, "iso_code_length"), ("countries", 11, "continent_id_foreign_key"),
        ("countries", 12, "continent_id_not_null"), ("countries", 12, "country_name_not_null"),
        ("countries", 12, "iso_code_not_null"),
        ("weather_stations", 6, "city_id_foreign_key"), ("weather_stations", 6, "station_type_length"),
        ("station_operation", 1, "note_length"),
    }


def test_conform_and_flags(spark):
    df = spark.createDataFrame([(1, "x")], "id INT, continent STRING")
    out = conform_table(df.withColumn("extra", F.lit(1)), "countries")
    assert out.columns == ["id", "continent_id", "country_name", "iso_code"]
    assert out.first()["country_name"] is None
    keys = spark.createDataFrame([(1,), (1,), (None,)], "id BIGINT")
    rows = spark.createDataFrame([(1,), (2,), (None,)], "k BIGINT")
    flags = {r["k"]: r["f"] for r in with_key_flag(rows, "k", keys, "f").collect()}
    assert flags == {1: True, 2: False, None: None}
    assert [r["id"] for r in repeated_ids(keys.where("id IS NOT NULL")).collect()] == [1]
    rules, parents = table_rules("weather_stations")
    assert [n for n, _ in rules] == ["station_name_not_null", "city_id_not_null", "station_name_length",
                                     "station_type_length"]
    assert parents == {"city_id": "cities"}
    empty = spark.createDataFrame([(None,)], "x STRING").select(rule_list([("never", F.lit(False))]).alias("r"))
    assert empty.first()["r"] == []


def test_ranks_and_ids(spark, tmp_path):
    rows = [(i % 3, i, dt.datetime(2025, 1, 1, 0, i % 7, i % 60)) for i in range(200)]
    df = spark.createDataFrame(rows, "g INT, v INT, t TIMESTAMP_NTZ")
    ranked = bucketed_rank(df, ["g"], F.floor(F.col("v") / 17), [F.col("v")], rank_col="r")
    for g in range(3):
        values = sorted(r["v"] for r in ranked.where(F.col("g") == g).collect())
        got = {r["v"]: r["r"] for r in ranked.where(F.col("g") == g).collect()}
        assert [got[v] for v in values] == list(range(1, len(values) + 1))
    top = top_k(df, ["g"], [F.col("v").desc()], 2, salts=4)
    assert {(r["g"], r["rank"], r["v"]) for r in top.collect()} == {(0, 1, 198), (0, 2, 195), (1, 1, 199),
                                                                     (1, 2, 196), (2, 1, 197), (2, 2, 194)}
    with_pos = df.withColumn("partition", F.lit(0)).withColumn("offset", F.col("v").cast("bigint")) \
        .withColumnRenamed("t", "record_time")
    ids = with_new_ids(with_pos, 1000, ["record_time", "partition", "offset"], str(tmp_path)).collect()
    order = sorted(ids, key=lambda r: (r["record_time"], r["partition"], r["offset"]))
    assert [r["id"] for r in order] == list(range(1001, 1201))


def test_primary_key_against_stored_ids(spark, tmp_path):
    for first in (0, 1000, 2000):
        spark.range(first, first + 1000, 1, 1).write.mode("append").parquet(str(tmp_path / "stored"))
    stored = spark.read.parquet(str(tmp_path / "stored"))
    new = spark.createDataFrame([(1500,), (2999,), (3000,), (3001,), (3001,), (None,)], "id BIGINT")
    assert {r[0] for r in check_primary_key(new, stored).collect()} == {1500, 2999, 3001}
    assert {r[0] for r in check_primary_key(new).collect()} == {3001}
    plan = check_primary_key(new, stored)._jdf.queryExecution().toString()
    assert "GreaterThanOrEqual(id,1500)" in plan and "LessThanOrEqual(id,3001)" in plan
