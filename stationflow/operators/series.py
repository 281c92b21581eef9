"""Per-station time series over stored readings.

Station histories are ordered in time, but one station can hold a large share
of all rows, so no operator here sorts a whole station in one task.  Work is
split into (station, day) buckets; where a computation reaches across a day
boundary, either the previous day's rows are copied in as a halo (bounded
look-back) or a small per-day summary table is stitched (unbounded look-back).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationflow.functions.time import epoch_seconds, hour_of
from stationflow.operators.ranking import first_by


def unique_readings(weather: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One stored reading per (station_id, record_time): the one with the smallest id.

    ``columns`` names the other columns to keep (default: all); naming them
    lets the scan read only those, since the aggregate's row struct is opaque
    to column pruning.
    """
    if columns is not None:
        weather = weather.select("station_id", "record_time", "id", *[c for c in columns if c != "id"])
    return first_by(weather, ["station_id", "record_time"], [F.col("id")], many_keys=True)


def hourly_series(weather: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per (station_id, hour): the row with the smallest record_time in that hour, then smallest id."""
    if columns is not None:
        weather = weather.select("station_id", "record_time", "id", *[c for c in columns if c != "id"])
    with_hour = weather.withColumn("hour", hour_of(F.col("record_time")))
    return first_by(with_hour, ["station_id", "hour"], [F.col("record_time"), F.col("id")], many_keys=True)


def trailing_window_stats(
    readings: DataFrame,
    value_col: str,
    seconds: int,
    count_col: str,
    mean_col: str,
) -> DataFrame:
    """Per reading: count and mean of non-NULL ``value_col`` of the same station
    with record_time in (t - seconds, t].

    Each value enters a running sum at its own time and leaves it ``seconds``
    later, so the work grows with the rows and not with the rows in a window.
    Sums run inside (station, day); values of the day before enter ahead of
    the day's first second (``seconds`` must not exceed one day).  Times are
    whole seconds and values whole numbers, whose sums are exact.
    """
    if seconds > 86400:
        raise ValueError("look-back longer than one day needs more days before")
    day = F.floor(F.col("_sec") / F.lit(86400))
    timed = readings.withColumn("_sec", epoch_seconds(F.col("record_time"))).withColumn("_bucket", day)
    own = timed.withColumn("_sign", F.lit(1)).withColumn("_own", F.lit(True))
    empty = [F.lit(None).cast(t).alias(c) for c, t in readings.dtypes if c not in ("station_id", value_col)]
    leaving = F.col("_sec") + F.lit(seconds)
    next_day = (F.col("_bucket") + 1) * 86400
    steps = F.array(
        F.struct(leaving.alias("_at"), F.floor(leaving / F.lit(86400)).alias("_in"), F.lit(-1).alias("_sign")),
        F.when(leaving >= next_day, F.struct((next_day - 1).alias("_at"), (F.col("_bucket") + 1).alias("_in"), F.lit(1).alias("_sign"))))
    others = timed.where(F.col(value_col).isNotNull()).select("station_id", value_col, F.inline(F.array_compact(steps))) \
        .select("station_id", value_col, *empty, F.col("_at").alias("_sec"), F.col("_in").alias("_bucket"), "_sign", F.lit(False).alias("_own"))
    w = Window.partitionBy("station_id", "_bucket").orderBy("_sec").rangeBetween(Window.unboundedPreceding, 0)
    count = F.sum(F.when(F.col(value_col).isNotNull(), F.col("_sign")).otherwise(0)).over(w)
    total = F.sum(F.col(value_col).cast("bigint") * F.col("_sign")).over(w)
    return (
        own.unionByName(others)
        .withColumn(count_col, count)
        .withColumn(mean_col, F.when(F.col(count_col) > 0, total.cast("double") / F.col(count_col)))
        .where(F.col("_own"))
        .drop("_bucket", "_own", "_sec", "_sign")
    )


def consecutive_gaps(times: DataFrame, key: str, time_col: str) -> DataFrame:
    """Every pair of consecutive distinct times per ``key``: (key, before, after).

    Pairs inside a day come from a window over (key, day); the pair that spans
    from one day with data to the next is found on the per-day first/last
    summary, which has one row per key and day.
    """
    distinct = times.select(key, time_col).where(F.col(time_col).isNotNull()).distinct()
    with_day = distinct.withColumn("_day", F.to_date(time_col))
    inside = Window.partitionBy(key, "_day").orderBy(time_col)
    within = with_day.select(
        key, F.lag(time_col).over(inside).alias("before"), F.col(time_col).alias("after")
    ).where(F.col("before").isNotNull())
    daily = with_day.groupBy(key, "_day").agg(F.min(time_col).alias("_first"), F.max(time_col).alias("_last"))
    across_w = Window.partitionBy(key).orderBy("_day")
    across = daily.select(
        key, F.lag("_last").over(across_w).alias("before"), F.col("_first").alias("after")
    ).where(F.col("before").isNotNull())
    return within.unionByName(across)


def consecutive_runs(hours: DataFrame, key: str, hour_col: str, value_col: str) -> DataFrame:
    """Maximal runs of consecutive hours per ``key``: start, end, length and value sum.

    Runs are first found inside (key, day) with the row-number trick; a local
    run that starts at midnight right after a local run ending at 23:00 the day
    before continues it, and runs are numbered on the small local-run table.
    """
    h = hours.select(key, hour_col, value_col).withColumn("_day", F.to_date(hour_col))
    h = h.withColumn("_h", F.floor(epoch_seconds(F.col(hour_col)) / F.lit(3600)))
    inside = Window.partitionBy(key, "_day").orderBy("_h")
    h = h.withColumn("_island", F.col("_h") - F.row_number().over(inside))
    local = h.groupBy(key, "_day", "_island").agg(
        F.min("_h").alias("_start"), F.max("_h").alias("_end"), F.count(F.lit(1)).alias("_n"),
        F.sum(F.col(value_col).cast("double")).alias("_sum"),
        F.min(hour_col).alias("start_hour"), F.max(hour_col).alias("end_hour"),
    )
    prev_ends = local.select(key, (F.col("_end") + F.lit(1)).alias("_start"), F.lit(True).alias("_continues"))
    flagged = local.join(prev_ends, [key, "_start"], "left").fillna(False, ["_continues"])
    order = Window.partitionBy(key).orderBy("_start").rowsBetween(Window.unboundedPreceding, 0)
    numbered = flagged.withColumn("_run", F.sum(F.when(F.col("_continues"), 0).otherwise(1)).over(order))
    return numbered.groupBy(key, "_run").agg(
        F.min("start_hour").alias("start_hour"), F.max("end_hour").alias("end_hour"),
        F.sum("_n").cast("int").alias("hours"), F.sum("_sum").alias("total"),
    ).drop("_run")
