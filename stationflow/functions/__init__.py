"""Column expressions shared by the operators; all run inside the JVM."""

from stationflow.functions.casts import decimal_number, lenient_integer, parse_record_time
from stationflow.functions.json import is_json_object, utf8_text
from stationflow.functions.names import folded_name
from stationflow.functions.time import (
    epoch_seconds,
    hour_of,
    ntz_instant,
    utc_date,
    utc_hour,
    utc_seconds_wall_clock,
    utc_wall_clock,
)

__all__ = [
    "decimal_number", "lenient_integer", "parse_record_time", "is_json_object", "utf8_text",
    "folded_name", "epoch_seconds", "hour_of", "ntz_instant", "utc_date", "utc_hour", "utc_wall_clock",
]
