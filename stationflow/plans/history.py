"""Analytics over the stored readings history (``weather_data``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationflow.functions.time import epoch_seconds, hour_of
from stationflow.operators.ranking import bucketed_rank, first_by, uniform_key
from stationflow.operators.series import (
    consecutive_gaps,
    consecutive_runs,
    hourly_series,
    trailing_window_stats,
    unique_readings,
)
from stationflow.schemas import MEASURE_COLUMNS
from stationflow.sources.tables import read_table


def weather(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "weather_data")


def daily_station_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per station and day: readings, temperature range and mean, precipitation total, top wind."""
    u = unique_readings(weather(spark, root), ["temp_c", "precipMM", "windspeed_kmph"])
    return u.groupBy("station_id", F.to_date("record_time").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("temp_c").alias("min_temp_c"),
        F.max("temp_c").alias("max_temp_c"),
        F.avg(F.col("temp_c").cast("double")).alias("avg_temp_c"),
        F.sum(F.col("precipMM").cast("double")).alias("total_precip_mm"),
        F.max("windspeed_kmph").alias("max_wind_kmph"),
    )


def degree_days_daily(spark: SparkSession, root: str, base_c: float = 18.0) -> DataFrame:
    """Heating and cooling degree days per station and day against ``base_c``."""
    u = unique_readings(weather(spark, root), ["temp_c"]).where(F.col("temp_c").isNotNull())
    daily = u.groupBy("station_id", F.to_date("record_time").alias("day")).agg(
        F.avg(F.col("temp_c").cast("double")).alias("mean_temp_c"))
    base = F.lit(float(base_c))
    return daily.select(
        "station_id", "day", "mean_temp_c",
        F.greatest(F.lit(0.0), base - F.col("mean_temp_c")).alias("heating_degree_days"),
        F.greatest(F.lit(0.0), F.col("mean_temp_c") - base).alias("cooling_degree_days"),
    )


def station_hourly_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per station and day: distinct hours holding a reading and distinct record times."""
    w = weather(spark, root).select("station_id", "record_time").distinct()
    return w.groupBy("station_id", F.to_date("record_time").alias("day")).agg(
        F.countDistinct(F.hour("record_time")).cast("int").alias("hours_covered"),
        F.count(F.lit(1)).alias("readings"),
    )


def latest_reading_per_station(spark: SparkSession, root: str) -> DataFrame:
    """Each station's reading with the largest record_time, then the largest id."""
    cols = ["id", "record_time", "temp_c", "temp_f", "precipMM", "pressure", "icon_url"]
    w = weather(spark, root).select("station_id", *cols)
    return first_by(w, ["station_id"], [F.col("record_time"), F.col("id")], columns=cols, largest=True)


def history_reading_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """(station_id, record_time) pairs stored more than once, with their ids and whether copies agree."""
    w = weather(spark, root)
    return w.groupBy("station_id", "record_time").agg(
        F.array_sort(F.collect_list("id")).alias("ids"),
        F.count(F.lit(1)).alias("copies"),
        (F.countDistinct(F.struct(*MEASURE_COLUMNS)) == 1).alias("identical"),
    ).where(F.col("copies") > 1)


def temperature_unit_mismatch(spark: SparkSession, root: str, tolerance_f: float = 2.0) -> DataFrame:
    """Readings whose Fahrenheit value is more than ``tolerance_f`` from the Celsius value converted."""
    w = weather(spark, root).where(F.col("temp_c").isNotNull() & F.col("temp_f").isNotNull())
    gap = F.col("temp_f").cast("double") - (F.col("temp_c").cast("double") * F.lit(1.8) + F.lit(32.0))
    return w.select("id", "station_id", "record_time", "temp_c", "temp_f", gap.alias("gap_f")) \
        .where(F.abs("gap_f") > F.lit(tolerance_f))


FIELD_COLUMNS = ["temp_c", "temp_f", "windspeed_kmph", "windspeed_mile", "winddir_degree", "winddir16point",
                 "precipMM", "pressure", "visibility", "cloud_cover", "uv_index", "icon_url"]


def field_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Per station and measurement column: the share of stored rows where it is present."""
    w = weather(spark, root)
    counts = w.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("rows"), *[F.count(c).alias(c) for c in FIELD_COLUMNS])
    stack = ", ".join(f"'{c}', `{c}`" for c in FIELD_COLUMNS)
    long = counts.select("station_id", "rows", F.expr(f"stack({len(FIELD_COLUMNS)}, {stack}) AS (column_name, filled)"))
    return long.select("station_id", "column_name", "rows",
                       (F.col("filled").cast("double") / F.col("rows")).alias("filled_share"))


def wind_direction_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Each station's wind rose: readings per stored direction and their share of the station."""
    u = unique_readings(weather(spark, root), ["winddir16point"])
    counts = u.groupBy("station_id", "winddir16point").agg(F.count(F.lit(1)).alias("readings"))
    total = F.sum("readings").over(Window.partitionBy("station_id"))
    return counts.withColumn("share", F.col("readings") / total)


def rolling_24h_temperature(spark: SparkSession, root: str) -> DataFrame:
    """Per stored reading: count and mean of its station's temperatures in the preceding 24 hours."""
    u = unique_readings(weather(spark, root), ["temp_c"]).select("id", "station_id", "record_time", "temp_c")
    stats = trailing_window_stats(u, "temp_c", 86400, "readings_24h", "avg_temp_c_24h")
    return stats.select("id", "station_id", "record_time", "readings_24h", "avg_temp_c_24h")


def series(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    return hourly_series(weather(spark, root), columns)


def pressure_tendency_3h(spark: SparkSession, root: str) -> DataFrame:
    """Three-hour pressure change per station and hour on the hourly series."""
    s = series(spark, root, ["pressure"]).where(F.col("pressure").isNotNull()).select("station_id", "hour", "pressure")
    earlier = s.select("station_id", (F.col("hour") + F.expr("INTERVAL 3 HOURS")).alias("hour"),
                       F.col("pressure").alias("_p3"))
    return s.join(earlier, ["station_id", "hour"]).select(
        "station_id", "hour", "pressure",
        (F.col("pressure").cast("double") - F.col("_p3").cast("double")).alias("pressure_change"))


def interpolate_missing_hours(spark: SparkSession, root: str) -> DataFrame:
    """Single missing hours whose neighbours both have a temperature, filled with their mean."""
    s = series(spark, root, ["temp_c"])
    hours = s.select("station_id", "hour")
    t = s.where(F.col("temp_c").isNotNull()).select("station_id", "hour", "temp_c")
    before = t.select("station_id", (F.col("hour") + F.expr("INTERVAL 1 HOUR")).alias("hour"),
                      F.col("temp_c").alias("_before"))
    after = t.select("station_id", (F.col("hour") - F.expr("INTERVAL 1 HOUR")).alias("hour"),
                     F.col("temp_c").alias("_after"))
    gaps = before.join(after, ["station_id", "hour"]).join(hours, ["station_id", "hour"], "left_anti")
    return gaps.select("station_id", "hour",
                       ((F.col("_before").cast("double") + F.col("_after").cast("double")) / 2).alias("filled_temp_c"))


def precipitation_events(spark: SparkSession, root: str) -> DataFrame:
    """Maximal runs of consecutive wet hours per station, with length and total precipitation."""
    wet = series(spark, root, ["precipMM"]).where(F.col("precipMM") > 0).select("station_id", "hour", "precipMM")
    runs = consecutive_runs(wet, "station_id", "hour", "precipMM")
    return runs.select("station_id", "start_hour", "end_hour", "hours", F.col("total").alias("total_precip_mm"))


def station_outages(spark: SparkSession, root: str, gap_s: int = 5400) -> DataFrame:
    """Gaps of more than ``gap_s`` seconds between consecutive distinct record times of a station."""
    pairs = consecutive_gaps(weather(spark, root), "station_id", "record_time")
    gap = epoch_seconds(F.col("after")) - epoch_seconds(F.col("before"))
    return pairs.select(
        "station_id", F.col("before").alias("last_before"), F.col("after").alias("first_after"),
        gap.alias("gap_seconds"),
    ).where(F.col("gap_seconds") > gap_s)


def backfill_requests(spark: SparkSession, root: str) -> DataFrame:
    """Every hour between a station's first and last stored hour that holds no reading.

    The span is expanded day by day, then hour by hour inside each day, so no
    single row carries a whole station's span; the occupied hours are removed
    with an anti join on (station, hour).
    """
    hours = weather(spark, root).select("station_id", hour_of(F.col("record_time")).alias("hour")).distinct()
    span = hours.groupBy("station_id").agg(F.min("hour").alias("_lo"), F.max("hour").alias("_hi"))
    days = span.select("station_id", "_lo", "_hi",
                       F.explode(F.sequence(F.to_date("_lo"), F.to_date("_hi"))).alias("_day"))
    day_start = F.col("_day").cast("timestamp_ntz")
    first = F.greatest(day_start, F.col("_lo"))
    last = F.least(day_start + F.expr("INTERVAL 23 HOURS"), F.col("_hi"))
    every = days.select("station_id", F.explode(F.sequence(first, last, F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    return every.join(hours, ["station_id", "hour"], "left_anti").select(
        "station_id", F.col("hour").alias("missing_hour"))


def temperature_anomalies(spark: SparkSession, root: str, z_limit: float = 3.0) -> DataFrame:
    """Readings more than ``z_limit`` population deviations from their station's same-hour mean."""
    u = unique_readings(weather(spark, root), ["temp_c"]).where(F.col("temp_c").isNotNull()) \
        .select("id", "station_id", "record_time", "temp_c", F.hour("record_time").alias("_hod"))
    stats = u.groupBy("station_id", "_hod").agg(
        F.avg(F.col("temp_c").cast("double")).alias("_mean"),
        F.stddev_pop(F.col("temp_c").cast("double")).alias("_sd"))
    z = (F.col("temp_c").cast("double") - F.col("_mean")) / F.col("_sd")
    return u.join(stats, ["station_id", "_hod"]).where(F.col("_sd") > 0) \
        .select("id", "station_id", "record_time", "temp_c", z.alias("z")).where(F.abs("z") > F.lit(z_limit))


def approx_temperature_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Per station: 10th, 50th and 90th temperature percentiles from mergeable quantile sketches.

    ``accuracy`` bounds the rank error at ``n / accuracy``; the sketches
    combine partial results, so a busy station is summarised across tasks.
    """
    w = weather(spark, root).where(F.col("temp_c").isNotNull())
    q = F.percentile_approx(F.col("temp_c").cast("double"), [0.1, 0.5, 0.9], accuracy)
    agg = w.groupBy("station_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("station_id", "n", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"),
                      F.col("_q")[2].alias("p90"))


def sample_readings_per_station(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 17,
                                bucket_rows: int = 100_000) -> DataFrame:
    """Exactly ``max(1, floor(fraction * n))`` uniformly chosen rows per station.

    Each row gets a seeded hash-based uniform key.  A station's keys are split
    into buckets of about ``bucket_rows`` rows; bucket counts give exact rank
    offsets, buckets past the station's quota are dropped unread, and only
    the remaining buckets are numbered.
    """
    cols = ["id", "station_id", "record_time", "temp_c", "precipMM", "pressure"]
    w = weather(spark, root).select(*cols).withColumn("_u", uniform_key([F.col("id")], seed))
    sizes = w.groupBy("station_id").agg(F.count(F.lit(1)).alias("_n"))
    quota = sizes.select(
        "station_id",
        F.greatest(F.lit(1), F.floor(F.col("_n") * F.lit(fraction))).alias("_quota"),
        F.greatest(F.lit(1), F.ceil(F.col("_n") / F.lit(bucket_rows))).alias("_buckets"),
    )
    keyed = w.join(quota, "station_id")
    ranked = bucketed_rank(keyed, ["station_id"], F.floor(F.col("_u") * F.col("_buckets")),
                           [F.col("_u"), F.col("id")], keep_below=F.col("_quota"))
    return ranked.where(F.col("_rank") <= F.col("_quota")).select(*cols)
