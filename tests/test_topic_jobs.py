"""Topic jobs against a row-by-row Python statement of the message rules, over whole test tables."""

from __future__ import annotations

import json
import math
import os
from collections import Counter, defaultdict

import pandas as pd
import pytest

from stationflow.plans import archive, topic
from tests import message_rules as ref
from tests.compare import assert_same_rows, rows_of, spark_rows
from tests.conftest import data_root

READING_COLS = ["station_id", "record_time", "temp_c", "temp_f", "windspeed_kmph", "windspeed_mile",
                "winddir_degree", "winddir16point", "precipMM", "pressure", "visibility", "cloud_cover",
                "uv_index", "icon_url"]

FOLDERS = ["sf0.01", "odd"]


def _records(folder):
    return pd.read_parquet(os.path.join(data_root(), folder, "topic_records.parquet")).to_dict("records")


def _expected_readings(records):
    out = []
    for r in records:
        obj = ref.load_object(ref.decode(r["value"]))
        row = ref.reading(obj)
        if row["record_time"] is not None:
            row.update(partition=r["partition"], offset=r["offset"], timestamp=r["timestamp"])
            out.append(row)
    return out


@pytest.fixture(scope="module", params=FOLDERS)
def case(request):
    folder = request.param
    records = _records(folder)
    return os.path.join(data_root(), folder), records, _expected_readings(records)


def test_quarantine_reasons(spark, case):
    root, records, _ = case
    df = topic.quarantine_bad_messages(spark, root)
    expected = [dict(topic=r["topic"], partition=r["partition"], offset=r["offset"], reason=ref.drop_reason(r["value"]))
                for r in records]
    expected = [e for e in expected if e["reason"] is not None]
    assert_same_rows(spark_rows(df), rows_of(expected, df.columns, 6), "quarantine")


def test_cast_failures(spark, case):
    root, records, _ = case
    pairs = [("station_id", "station_id"), ("temp_c", "temp_C"), ("temp_f", "temp_F"),
             ("windspeed_kmph", "windspeedKmph"), ("windspeed_mile", "windspeedMiles"),
             ("winddir_degree", "winddirDegree"), ("precipMM", "precipMM"), ("pressure", "pressure"),
             ("visibility", "visibility"), ("cloud_cover", "cloudcover"), ("uv_index", "uvIndex")]
    counts = Counter({name: 0 for name, _ in pairs})
    for r in records:
        obj = ref.load_object(ref.decode(r["value"]))
        row = ref.reading(obj)
        if row["record_time"] is None:
            continue
        for name, field in pairs:
            if obj.get(field) is not None and row[name] is None:
                counts[name] += 1
    df = topic.cast_failure_report(spark, root)
    assert dict((r["column_name"], r["failures"]) for r in df.collect()) == dict(counts)


def test_unknown_keys(spark, case):
    root, records, _ = case
    counts = Counter()
    for r in records:
        text = ref.decode(r["value"])
        if text is None:
            continue
        try:
            pairs = json.loads(text, object_pairs_hook=lambda p: p)
        except ValueError:
            continue
        if not isinstance(pairs, list):
            continue
        for key in {k for k, _ in pairs} - ref.DECLARED:
            counts[key] += 1
    df = topic.unknown_message_keys(spark, root)
    assert dict((r["key_name"], r["messages"]) for r in df.collect()) == dict(counts)


def test_dedupe_readings(spark, case):
    root, _, expected = case
    best = {}
    for e in expected:
        k = (e["station_id"], e["record_time"])
        if k not in best or (e["partition"], e["offset"]) < (best[k]["partition"], best[k]["offset"]):
            best[k] = e
    df = topic.dedupe_readings(spark, root)
    assert_same_rows(spark_rows(df), rows_of(list(best.values()), df.columns, 6), "dedupe")


def _delay(e):
    ts = pd.Timestamp(e["timestamp"]).tz_convert("UTC").tz_localize(None)
    return math.floor((ts - pd.Timestamp(e["record_time"])).total_seconds())


def test_late_arrivals_and_latency(spark, case):
    root, _, expected = case
    late = [{**e, "delay_seconds": _delay(e)} for e in expected]
    want = [e for e in late if e["delay_seconds"] > 3600]
    df = topic.late_arrivals(spark, root)
    assert_same_rows(spark_rows(df), rows_of(want, df.columns, 6), "late_arrivals")
    per = defaultdict(list)
    for e in late:
        if e["station_id"] is not None:
            per[e["station_id"]].append(e["delay_seconds"])
    rows = []
    for sid, ds in per.items():
        ds.sort()
        n = len(ds)
        rows.append(dict(station_id=sid, messages=n, median_delay=ds[math.ceil(0.5 * n) - 1],
                         p95_delay=ds[math.ceil(0.95 * n) - 1]))
    df = topic.delivery_latency_by_station(spark, root)
    assert_same_rows(spark_rows(df), rows_of(rows, df.columns, 6), "latency")


def test_top_stations_and_distinct_days(spark, case):
    root, _, expected = case
    c = Counter(e["station_id"] for e in expected if e["station_id"] is not None)
    top = sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    got = [(r["rank"], r["station_id"], r["readings"]) for r in topic.top_reporting_stations(spark, root).collect()]
    assert sorted(got) == [(i + 1, s, n) for i, (s, n) in enumerate(top)]
    days = defaultdict(set)
    for e in expected:
        if e["station_id"] is not None:
            days[e["record_time"].date()].add(e["station_id"])
    est = {r["day"]: r["stations"] for r in topic.approx_distinct_stations_daily(spark, root).collect()}
    assert set(est) == set(days)
    for day, ids in days.items():
        exact = len(ids)
        assert est[day] == exact if exact < 20 else abs(est[day] - exact) <= 0.05 * exact


def test_replay_from_time(spark, case):
    root, records, _ = case
    start = pd.Timestamp("2025-02-01 00:00:00", tz="UTC")
    chosen = [r for r in records if pd.Timestamp(r["timestamp"]) >= start]
    want = _expected_readings(chosen)
    df = topic.replay_topic_from_time(spark, root)
    assert_same_rows(spark_rows(df), rows_of(want, df.columns, 6), "replay_from_time")


def test_archive_replay_and_reconciliation(spark, case):
    root, _, expected = case
    objs = pd.read_parquet(os.path.join(root, "archive_objects.parquet")).to_dict("records")
    replay = []
    for o in objs:
        row = ref.reading(ref.load_object(o["body"]))
        if row["record_time"] is not None:
            replay.append({**row, "object_key": o["object_key"], "body": o["body"]})
    df = archive.replay_archive_to_readings(spark, root)
    assert_same_rows(spark_rows(df), rows_of(replay, df.columns, 6), "replay_archive")

    a_pairs = {(r["station_id"], r["record_time"]) for r in replay if r["station_id"] is not None}
    t_pairs = {(e["station_id"], e["record_time"]) for e in expected if e["station_id"] is not None}
    if a_pairs:
        lo = min(t for _, t in a_pairs)
        hi = max(t for _, t in a_pairs)
        stations = {s for s, _ in a_pairs}
        t_in = {p for p in t_pairs if lo <= p[1] <= hi and p[0] in stations}
        want = [dict(station_id=s, record_time=t, in_archive=(s, t) in a_pairs, in_topic=(s, t) in t_in)
                for s, t in a_pairs ^ t_in]
    else:
        want = []
    for zone in ("UTC", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            df = archive.archive_topic_reconciliation(spark, root)
            assert_same_rows(spark_rows(df), rows_of(want, df.columns, 6), f"reconciliation in {zone}")
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")

    missing = [dict(object_key=r["object_key"], value=r["body"].encode("utf-8")) for r in replay
               if r["station_id"] is not None and (r["station_id"], r["record_time"]) not in t_pairs]
    df = archive.republish_missing_observations(spark, root)
    assert_same_rows(spark_rows(df), rows_of(missing, df.columns, 6), "republish")


def test_missing_observations_are_not_found_by_broadcast(spark):
    """The pairs of the whole topic don't fit in the memory of the driver."""
    root = os.path.join(data_root(), "sf0.001")
    got = archive.missing_on_topic(archive.archive(spark, root), topic.topic_to_readings(spark, root))
    assert "Broadcast" not in got._jdf.queryExecution().executedPlan().toString()
