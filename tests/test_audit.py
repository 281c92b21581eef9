"""Jobs that compare messages, archive, store and forecasts, against plain statements of their rules."""

from __future__ import annotations

import datetime as dt
import math
import os
import unicodedata
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from stationflow.operators.shapes import message_shapes
from stationflow.plans import audit, forecasts, locations, topic
from stationflow.schemas import MEASURE_COLUMNS
from stationflow.sinks.store import stored_rows
from stationflow.sources.tables import read_table, table_path
from tests import message_rules as ref
from tests.conftest import data_root

ROOT = os.path.join(data_root(), "sf0.01")
FOLDERS = pytest.mark.parametrize("folder", ["sf0.01", "odd"])


def collected(spark, root, name):
    return [r.asDict() for r in read_table(spark, root, name).collect()]


def json_types(value, path, found):
    kinds = ((dict, "object"), (list, "array"), (str, "string"), (bool, "boolean"), ((int, float), "number"))
    name = next((kind for types, kind in kinds if isinstance(value, types)), "null")
    if path:
        found.add((path, name))
    for key, child in (value.items() if name == "object" else [("[]", v) for v in value] if name == "array" else ()):
        json_types(child, path + key if name == "array" else f"{path}.{key}" if path else key, found)


@FOLDERS
def test_schema_history(spark, folder):
    root = os.path.join(data_root(), folder)
    want = defaultdict(int)
    for r in read_table(spark, root, "topic_records").select("value", F.unix_seconds("timestamp").alias("t")).collect():
        found = set()
        if (message := ref.load_object(ref.decode(r["value"]))) is not None:
            json_types(message, "", found)
        for key in found:
            want[(dt.date(1970, 1, 1) + dt.timedelta(days=r["t"] // 86400), *key)] += 1
    got = {(r["day"], r["path"], r["value_type"]): r["messages"] for r in topic.provider_schema_history(spark, root).collect()}
    assert got == dict(want)


def test_schema_history_of_nested_and_changing_values(spark, tmp_path):
    values = ['{"a":1,"a":"x","b":[[{"c":null}],{"c":[true,{"d":{"e":{"f":2}}}]}]}', '{"a":2.5,"b":{}}', '{"a.b":1,"a":{"b":2}}', '[{"a":1}]', '{"a":1} x', None]
    rows = spark.createDataFrame([("t", 0, i, dt.datetime(2025, 1, 1), v and v.encode()) for i, v in enumerate(values)],
                                 "topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, value BINARY")
    rows.write.parquet(table_path(str(tmp_path), "topic_records"))
    want = defaultdict(int)
    for value in values[:3]:
        found = set()
        json_types(ref.load_object(value), "", found)
        for key in found:
            want[key] += 1
    got = {(r["path"], r["value_type"]): r["messages"] for r in topic.provider_schema_history(spark, str(tmp_path)).collect()}
    assert got == dict(want) and got["b[].c[].d.e.f", "number"] == 1


def test_schema_of_a_wide_message(spark, tmp_path):
    """Thousands of keys, which are not compared pair by pair."""
    keys = [f"k:{i}" for i in range(5000)]
    rows = spark.range(1).select(F.lit("{" + ",".join(f'"{k}":[1]' for k in keys) + "}").alias("text"))
    got = message_shapes(rows.select(F.lit(1).alias("day"), F.parse_json("text").alias("value")), "value", ["day"], str(tmp_path))
    assert {tuple(r) for r in got.select("path", "value_type", "messages").collect()} == {(k + end, kind, 1) for k in keys for end, kind in (("", "array"), ("[]", "number"))}


def sent_readings(spark, root):
    """Readings of each station and time, in topic order, with their positions."""
    out = defaultdict(list)
    for r in sorted(collected(spark, root, "topic_records"), key=lambda r: (r["partition"], r["offset"])):
        reading = ref.reading(ref.load_object(ref.decode(r["value"])))
        if reading["station_id"] is not None and reading["record_time"] is not None:
            out[reading["station_id"], reading["record_time"]].append((r, reading))
    return out


def measures(row):
    return tuple(None if isinstance(row[c], float) and math.isnan(row[c]) else row[c] for c in MEASURE_COLUMNS)


@FOLDERS
def test_corrections(spark, folder):
    root = os.path.join(data_root(), folder)
    sent, want = sent_readings(spark, root), {}
    for row in collected(spark, root, "weather_data_recent"):
        copies = sent.get((row["station_id"], row["record_time"]), [])
        if copies and measures(row) not in [measures(reading) for _, reading in copies]:
            message, first = copies[0]
            differing = [c for c, a, b in zip(MEASURE_COLUMNS, measures(row), measures(first)) if a != b]
            want[row["id"]] = (message["partition"], message["offset"], differing, measures(first))
    got = {r["id"]: (r["partition"], r["offset"], r["differing"], measures(r)) for r in audit.stored_reading_corrections(spark, root).collect()}
    assert got == want and (want or folder == "odd")


@FOLDERS
def test_applied_corrections(spark, tmp_path, folder):
    """The store ends up as the export with exactly the corrected values, and a second run changes nothing."""
    root, work = os.path.join(data_root(), folder), str(tmp_path)
    want = {r["id"]: measures(r) for r in collected(spark, root, "weather_data_recent")}
    found = {r["id"]: measures(r) for r in audit.stored_reading_corrections(spark, root).collect()}
    got = {r["id"]: measures(r) for r in audit.apply_reading_corrections(spark, root, work).collect()}
    assert got == found
    for _ in range(2):
        stored = stored_rows(spark, f"{work}/store", "weather_data").collect()
        assert {r["id"]: measures(r) for r in stored} == want | found and len(stored) == len(want)
        assert audit.apply_reading_corrections(spark, root, work).count() == 0


def test_corrections_compare_rows_only_on_differing_days(spark):
    sent = topic.dedupe_readings(spark, ROOT).where("station_id IS NOT NULL").withColumn("station_id", F.col("station_id").cast("bigint"))
    stored = sent.drop("partition", "offset").withColumn("id", F.monotonically_increasing_id())
    assert audit.corrections(stored, sent).count() == 0 == audit.differing_days(stored, sent).count()
    victim = stored.where("temp_c IS NOT NULL AND temp_f IS NULL OR temp_c <> temp_f").first()
    damaged = (F.col("station_id") == victim["station_id"]) & (F.col("record_time") == F.lit(victim["record_time"]).cast("timestamp_ntz"))
    swapped = stored.withColumns({a: F.when(damaged, F.col(b)).otherwise(F.col(a)) for a, b in (("temp_c", "temp_f"), ("temp_f", "temp_c"))})
    assert [(r["station_id"], r["day"]) for r in audit.differing_days(swapped, sent).collect()] == [(victim["station_id"], victim["record_time"].date())]
    assert [(r["record_time"], r["temp_c"], r["differing"]) for r in audit.corrections(swapped, sent).collect()] == \
        [(victim["record_time"], victim["temp_c"], ["temp_c", "temp_f"])]


@FOLDERS
def test_restored_export(spark, tmp_path, folder):
    root = os.path.join(data_root(), folder)
    got = {r["id"]: (r["outcome"], r["rules"]) for r in audit.restore_exported_readings(spark, root, str(tmp_path)).collect()}
    held = {r["id"]: r for r in collected(spark, root, "weather_data")}
    stations = {r["id"] for r in collected(spark, root, "weather_stations")}
    want = {}
    for row in collected(spark, root, "weather_data_recent"):
        same = row["id"] in held and all(measures(row)[i] == v for i, v in enumerate(measures(held[row["id"]]))) \
            and all(row[c] == held[row["id"]][c] for c in ("station_id", "record_time"))
        rules = [] if same else ["id_unique"] * (row["id"] in held) + ["winddir16point_length"] * (len(row["winddir16point"] or "") > 5) \
            + ["icon_url_length"] * (len(row["icon_url"] or "") > 255) + ["station_id_foreign_key"] * (row["station_id"] not in stations)
        want[row["id"]] = ("present" if same else "rejected" if rules else "restored", rules)
    assert got == want
    again = {r["id"]: r["outcome"] for r in audit.restore_exported_readings(spark, root, str(tmp_path)).collect()}
    assert again == {i: "present" if outcome == "restored" else outcome for i, (outcome, _) in want.items()}


def test_forecasts_are_not_joined_by_broadcast(spark):
    """Readings of the whole topic don't fit in the memory of the driver."""
    got = forecasts.forecast_verification(spark, os.path.join(data_root(), "sf0.001"))
    assert "Broadcast" not in got._jdf.queryExecution().executedPlan().toString()


@FOLDERS
def test_merged_locations(spark, tmp_path, folder):
    root = os.path.join(data_root(), folder)

    def folded(name):
        letters = unicodedata.normalize("NFD", name.strip()).casefold().replace("đ", "d")
        return "".join(c for c in letters if not unicodedata.combining(c))
    want, above = set(), {}
    for table, parent in locations.PARENTS.items():
        rows, kept = {}, {}
        for r in collected(spark, root, table):
            name, up = r[locations.NAME_COLUMNS[table]], r[parent] if parent else None
            order = (name is None, (name or "").encode(), up is None, up or 0)
            if r["id"] not in rows or order < rows[r["id"]][0]:
                rows[r["id"]] = (order, name, above.get(up, up))
        for i, (_, name, up) in sorted(rows.items()):
            place = (folded(name), up) if name is not None and (up is not None or not parent) and table != "weather_stations" else i
            want.add((table, i, kept.setdefault(place, i), up))
        above = {i: k for t, i, k, _ in want if t == table}
    got = locations.merge_duplicate_locations(spark, root, str(tmp_path))
    assert {tuple(r) for r in got.collect()} == want
    merged = next(tmp_path.glob("merged-*"))
    again = locations.merge_duplicate_locations(spark, str(merged))
    assert again.where("id <> kept_id").count() == 0 and again.count() == got.where("id = kept_id").count()


