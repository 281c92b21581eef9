"""A plain-Python statement of how one topic message becomes a reading.

It is deliberately simple and slow: the tests run it row by row over small
tables and compare its results with the Spark jobs.
"""

from __future__ import annotations

import datetime as dt
import json
import re

import numpy as np

BLANK = "[\\x00-\\x20\\x7f]"
INTEGER = re.compile(rf"^{BLANK}*([+-]?)(?=\.?[0-9])([0-9]*)(?:\.[0-9]*)?{BLANK}*\Z")
DECIMAL = re.compile(rf"^{BLANK}*[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+){BLANK}*\Z")
TIME = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\Z")

LIMITS = {"smallint": 32767, "int": 2147483647}

DECLARED = {
    "observation_time", "temp_C", "temp_F", "weatherCode", "weatherIconUrl", "weatherDesc", "windspeedMiles",
    "windspeedKmph", "winddirDegree", "winddir16Point", "precipMM", "precipInches", "humidity", "visibility",
    "visibilityMiles", "pressure", "pressureInches", "cloudcover", "FeelsLikeC", "FeelsLikeF", "uvIndex",
    "station_id", "record_time",
}


def decode(value):
    if value is None:
        return None
    try:
        return bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return None


def load_object(text):
    if text is None:
        return None
    try:
        obj = json.loads(text)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def as_text(v):
    if v is None or isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v, separators=(",", ":"))


def lenient_int(text, kind):
    if text is None:
        return None
    m = INTEGER.match(text)
    if not m:
        return None
    n = int(m.group(1) + "0" + m.group(2))
    limit = LIMITS[kind]
    return n if -limit - 1 <= n <= limit else None


def decimal(text):
    if text is None or not DECIMAL.match(text):
        return None
    return float(np.float32(float(text.strip("".join(chr(c) for c in list(range(0, 33)) + [127])))))


def record_time(v):
    if not isinstance(v, str) or not TIME.match(v):
        return None
    try:
        return dt.datetime.strptime(v, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def station(v):
    if isinstance(v, int) and not isinstance(v, bool) and -2**31 <= v < 2**31:
        return v
    return None


def icon(v):
    if isinstance(v, list) and v and isinstance(v[0], dict):
        return as_text(v[0].get("value"))
    return None


def reading(obj):
    """The 14 reading columns of a parsed message (None fields when obj is None)."""
    obj = obj or {}

    def t(key):
        return as_text(obj.get(key))

    return {
        "station_id": station(obj.get("station_id")),
        "record_time": record_time(obj.get("record_time")),
        "temp_c": lenient_int(t("temp_C"), "smallint"),
        "temp_f": lenient_int(t("temp_F"), "smallint"),
        "windspeed_kmph": decimal(t("windspeedKmph")),
        "windspeed_mile": decimal(t("windspeedMiles")),
        "winddir_degree": lenient_int(t("winddirDegree"), "smallint"),
        "winddir16point": t("winddir16Point"),
        "precipMM": decimal(t("precipMM")),
        "pressure": decimal(t("pressure")),
        "visibility": decimal(t("visibility")),
        "cloud_cover": lenient_int(t("cloudcover"), "int"),
        "uv_index": lenient_int(t("uvIndex"), "int"),
        "icon_url": icon(obj.get("weatherIconUrl")),
    }


def drop_reason(value):
    """Why the readings job drops a message, or None when it becomes a reading."""
    if value is None:
        return "null_value"
    text = decode(value)
    if text is None:
        return "invalid_utf8"
    obj = load_object(text)
    if obj is None:
        return "malformed_json"
    rt = obj.get("record_time")
    if rt is None:
        return "missing_record_time"
    if record_time(rt) is None:
        return "bad_record_time"
    return None
