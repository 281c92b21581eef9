"""Time helpers that give the same answer in every session time zone.

Readings carry TIMESTAMP_NTZ wall clocks in UTC; the topic and fetch log carry
TIMESTAMP instants.  Spark's ``date_trunc`` and casts between the two follow
the session zone, so these helpers go through epoch arithmetic instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_NTZ = "timestamp_ntz'1970-01-01 00:00:00'"


def hour_of(ntz: Column) -> Column:
    """A TIMESTAMP_NTZ truncated to its hour, still TIMESTAMP_NTZ."""
    return F.make_timestamp_ntz(F.year(ntz), F.month(ntz), F.dayofmonth(ntz), F.hour(ntz), F.lit(0), F.lit(0))


def epoch_seconds(ntz: Column) -> Column:
    """Seconds since the epoch of a UTC wall clock (whole seconds, rounded down)."""
    return F.unix_timestamp(ntz)


def ntz_instant(ntz: Column) -> Column:
    """A UTC wall clock read as a TIMESTAMP instant (whole seconds)."""
    return F.timestamp_seconds(F.unix_timestamp(ntz))


def _epoch_plus_micros(micros: Column) -> Column:
    day_us = 86_400_000_000
    days = F.floor(micros / F.lit(day_us))
    rest = (micros - days * F.lit(day_us)).cast("decimal(18,0)") / F.lit(1_000_000).cast("decimal(18,0)")
    interval = F.make_dt_interval(days.cast("int"), F.lit(0), F.lit(0), rest.cast("decimal(18,6)"))
    return F.expr(_EPOCH_NTZ) + interval


def utc_seconds_wall_clock(ts: Column) -> Column:
    """A TIMESTAMP instant as its UTC wall clock cut to whole seconds, TIMESTAMP_NTZ."""
    return _epoch_plus_micros(F.unix_seconds(ts) * F.lit(1_000_000))


def utc_wall_clock(ts: Column) -> Column:
    """A TIMESTAMP instant as its UTC wall clock, TIMESTAMP_NTZ, microseconds kept."""
    return _epoch_plus_micros(F.unix_micros(ts))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a TIMESTAMP instant."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """A TIMESTAMP instant truncated to its UTC hour, as a TIMESTAMP."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / F.lit(3600)) * F.lit(3600))
