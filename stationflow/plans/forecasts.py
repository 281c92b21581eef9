"""The provider's forecasts, which come with every response, held against later readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.functions.casts import decimal_number, lenient_integer
from stationflow.functions.time import hour_of
from stationflow.operators.collect import PARSED, first_condition, with_parsed_body
from stationflow.operators.ranking import first_by
from stationflow.plans.collector import responses
from stationflow.plans.topic import dedupe_readings

# Reading column -> forecast key.
ELEMENTS = {"temp_c": "tempC", "windspeed_kmph": "windspeedKmph", "cloud_cover": "cloudcover"}

# Times of a day's forecasts: the UTC hour times 100.
FORECAST_TIMES = [str(hour * 100) for hour in range(0, 24, 3)]


def forecasts(responses_df: DataFrame) -> DataFrame:
    """Every forecast of good responses for a time after its fetch: ``forecast_for`` and a column per element."""
    good = with_parsed_body(responses_df.dropDuplicates(["response_id"]).where("status_code = 200")) \
        .where(first_condition(F.col(PARSED)).isNotNull())
    days = good.select("station_id", "fetched_at", F.explode(F.try_variant_get(F.col(PARSED), "$.data.weather", "array<variant>")).alias("_day"))
    hours = days.select("station_id", "fetched_at", F.try_variant_get("_day", "$.date", "string").alias("_date"),
                        F.explode(F.try_variant_get("_day", "$.hourly", "array<variant>")).alias("_hour"))
    text = {name: F.try_variant_get("_hour", f"$.{key}", "string") for name, key in (ELEMENTS | {"_time": "time"}).items()}
    read = hours.select("station_id", "fetched_at", F.when(F.col("_date").rlike(r"^\d{4}-\d{2}-\d{2}\z"), F.col("_date").try_cast("date")).alias("_date"),
                        text["_time"].alias("_time"), lenient_integer(text["temp_c"], "smallint").alias("temp_c"),
                        decimal_number(text["windspeed_kmph"]).alias("windspeed_kmph"), lenient_integer(text["cloud_cover"], "int").alias("cloud_cover"))
    valid = read.where(F.col("_date").isNotNull() & F.col("_time").isin(*FORECAST_TIMES))
    hour = (F.col("_time").cast("int") / 100).cast("int")
    timed = valid.withColumn("forecast_for", F.make_timestamp_ntz(F.year("_date"), F.month("_date"), F.day("_date"), hour, F.lit(0), F.lit(0)))
    lead = F.unix_timestamp("forecast_for") * 1_000_000 - F.unix_micros("fetched_at")
    return timed.where(lead > 0).withColumn("lead_hours", F.ceil(lead / 3_600_000_000).cast("int")).drop("_date", "_time", "fetched_at")


def forecast_verification(spark: SparkSession, root: str) -> DataFrame:
    """How far forecasts were off, per station, element and hours ahead.

    A forecast is held against the first reading in its hour.
    """
    predicted = forecasts(responses(spark, root))
    readings = dedupe_readings(spark, root).where(F.col("station_id").isNotNull()).select(
        F.col("station_id").cast("bigint").alias("station_id"), hour_of(F.col("record_time")).alias("forecast_for"), "record_time",
        *[F.col(c).alias(f"_{c}") for c in ELEMENTS])
    observed = first_by(readings, ["station_id", "forecast_for"], [F.col("record_time")], many_keys=True)
    errors = F.array(*[F.struct(F.lit(c).alias("element"), (F.col(c).cast("double") - F.col(f"_{c}").cast("double")).alias("error")) for c in ELEMENTS])
    # Spark takes columns read from messages for far smaller than they are and would broadcast all readings.
    rows = predicted.join(observed.hint("merge"), ["station_id", "forecast_for"]).select("station_id", "lead_hours", F.inline(errors)).where("error IS NOT NULL")
    return rows.groupBy("station_id", "element", "lead_hours").agg(
        F.count("*").alias("forecasts"), F.avg("error").alias("mean_error"), F.avg(F.abs("error")).alias("mean_abs_error"))
