"""Column functions on edge cases, in UTC and in a zone with daylight saving."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stationflow.functions.casts import decimal_number, lenient_integer, parse_record_time
from stationflow.functions.names import folded_name
from stationflow.operators.readings import text_readings
from stationflow.plans.topic import quarantined_messages
from tests import message_rules as ref

INTEGER_CASES = [
    (" 28 ", 28), ("+5", 5), ("28.7", 28), ("-0.9", 0), (".5", 0), ("32767.9", 32767), ("5.", 5),
    ("1e2", None), ("0x10", None), ("32768", None), ("", None), ("abc", None), ("1.2x", None), (".", None),
    ("-", None), ("N/A", None), ("40000", None), ("-32768", -32768), (None, None),
]

TIME_CASES = [
    ("2025-06-10 03:29:00", dt.datetime(2025, 6, 10, 3, 29)),
    ("2025-03-09 02:30:00", dt.datetime(2025, 3, 9, 2, 30)),
    ("2025-06-10T03:29:00", None), ("2025-06-10", None), ("2025-02-30 00:00:00", None),
    ("2025-06-10 24:00:00", None), ("2025-6-1 3:2:1", None), (" 2025-06-10 03:29:00", None),
    ("2025-06-10 03:29:00.5", None), ("2025-06-10 03:29:00\n", None), (None, None),
]


def test_lenient_integer(spark):
    df = spark.createDataFrame([(t,) for t, _ in INTEGER_CASES], "t STRING")
    got = [r[0] for r in df.select(lenient_integer(F.col("t"), "smallint")).collect()]
    assert got == [want for _, want in INTEGER_CASES]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_record_time(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(t,) for t, _ in TIME_CASES], "t STRING")
        got = [r[0] for r in df.select(parse_record_time(F.col("t")).cast("string")).collect()]
        assert got == [None if w is None else w.strftime("%Y-%m-%d %H:%M:%S") for _, w in TIME_CASES]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_decimal_number(spark):
    cases = [(" 0.7 ", 0.7), ("1000.0", 1000.0), ("1e2", None), ("NaN", None), ("Infinity", None), ("-", None),
             ("", None), ("1.", 1.0), (".5", 0.5), ("+5", 5.0), ("1,5", None)]
    df = spark.createDataFrame([(t,) for t, _ in cases], "t STRING")
    got = [r[0] for r in df.select(decimal_number(F.col("t"))).collect()]
    assert [None if g is None else round(g, 5) for g in got] == [w for _, w in cases]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet=" +-.0123456789e\t", max_size=8), min_size=1, max_size=40))
def test_lenient_integer_matches_plain_statement(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t STRING")
    got = [r[0] for r in df.select(lenient_integer(F.col("t"), "int")).collect()]
    assert got == [ref.lenient_int(t, "int") for t in texts]


def test_folded_names(spark):
    df = spark.createDataFrame([("Hà Nội",), ("ĐÀ NẴNG",), (" ha noi",), (None,)], "n STRING")
    rows = df.select(
        (folded_name(F.col("n")) == folded_name(F.lit("ha noi"))).alias("a"),
        (folded_name(F.col("n")) == folded_name(F.lit("da nang"))).alias("b"),
        (folded_name(F.col("n"), trim=True) == folded_name(F.lit("HA NOI"))).alias("c"),
    ).collect()
    assert [tuple(r) for r in rows] == [(True, False, True), (False, True, False), (False, False, True),
                                         (None, None, None)]


def test_names_of_different_length_differ(spark):
    pairs = [("Stra\u00dfe", "Strasse", False), ("a\u200bb", "ab", False), ("\tHue\n", "hue", True), ("e\u0301a", "EA", True), ("A-B", "AB", False)]
    df = spark.createDataFrame(pairs, "a STRING, b STRING, same BOOLEAN")
    got = df.select(folded_name(F.col("a"), trim=True) == folded_name(F.col("b"), trim=True)).collect()
    assert [r[0] for r in got] == [same for *_, same in pairs]


GOOD = '{"station_id":5,"record_time":"2025-01-01 00:00:00","weatherIconUrl":[{"value":"a"}]}'
MESSAGES = [
    (GOOD, (5, "a")), (f" {GOOD}\n", (5, "a")), (GOOD + " xyz", None), (GOOD + GOOD, None), (f"{GOOD},{GOOD}", None),
    (f"{GOOD}],[{GOOD}", None), (GOOD.replace('"', "'"), None), (GOOD[:-2], None), (f"[{GOOD}]", None), ("null", None),
    (GOOD.replace("5,", '5,"station_id":"x",'), (None, "a")), (GOOD.replace("5,", '"x","station_id":7,'), (7, "a")),
    (GOOD.replace("5,", '"5",'), (None, "a")), (GOOD.replace("5,", "5.0,"), (None, "a")), (GOOD.replace("5,", "99999999999,"), (None, "a")),
    (GOOD.replace("}]", "},5]"), (5, "a")), (GOOD.replace("}]", '}],"weatherIconUrl":[]'), (5, None)),
    (GOOD.replace('"a"', '"a","value":"b"'), (5, "b")),
]


def test_messages_are_exactly_one_object(spark):
    df = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(MESSAGES)], "i INT, text STRING")
    got = {r["i"]: (r["station_id"], r["icon_url"]) for r in text_readings(df, "text", keep=("i",)).collect()}
    assert [got.get(i) for i in range(len(MESSAGES))] == [want for _, want in MESSAGES]
    records = df.select(F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.col("i").alias("offset"), F.encode("text", "UTF-8").alias("value"))
    dropped = {r["offset"]: r["reason"] for r in quarantined_messages(records).collect()}
    assert dropped == {i: "malformed_json" for i, (_, want) in enumerate(MESSAGES) if want is None}


def test_text_that_closes_the_list_itself(spark):
    """A valid message with more text behind it is no message, however that text looks."""
    good = '{"station_id":1,"record_time":"2025-01-01 00:00:00"}'
    texts = [good, good + ',{"_end":"."}] ', good + ',"_end"] ', good + "]", good + ',{"_end":"."}]}']
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i INT, t STRING")
    assert [r["i"] for r in text_readings(rows, "t", keep=("i",)).collect()] == [0]
