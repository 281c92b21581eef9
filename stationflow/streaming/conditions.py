"""Each city's weather per hour, kept up to date from the topic stream.

An observation can reach the topic several times, and a copy that counts for
less may come first.  An aggregate of values cannot take such a copy back, so
the state of a city's hour holds its readings, and every change is summed up
anew.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stationflow.functions.time import hour_of
from stationflow.operators.locations import resolve_ids
from stationflow.operators.readings import topic_readings
from stationflow.session import RECOMMENDED_CONF
from stationflow.streaming.runner import latest_rows, start, write_batch

CITY_HOUR = ["city_id", "hour"]
# The order counts: readings sort by station and time, then by their place on the topic.
_READING = ["station_id", "second", "partition", "offset", "temp_c", "pressure", "wind"]


def _mean(readings: str, field: str) -> Column:
    present = F.filter(F.transform(readings, lambda r: r[field].cast("double")), lambda v: v.isNotNull())
    return F.when(F.size(present) > 0, F.aggregate(present, F.lit(0.0), lambda total, v: total + v) / F.size(present))


def summed_hours(hours: DataFrame) -> DataFrame:
    """The weather of each city and hour from its ``seen`` readings: per station and time, the one that the topic holds first."""
    # Generators keep the steps apart, so that each hour is sorted once.
    rows = hours.select(*CITY_HOUR, "city_name", F.inline(F.array(F.struct(F.array_sort("seen").alias("seen")))))

    def first(reading: Column, place: Column) -> Column:
        before = F.get("seen", place - 1)
        return (place == 0) | (reading["station_id"] != before["station_id"]) | (reading["second"] != before["second"])
    rows = rows.select(*CITY_HOUR, "city_name", F.inline(F.array(F.struct(F.filter("seen", first).alias("kept")))))
    return rows.select(
        *CITY_HOUR, "city_name", F.size(F.array_distinct("kept.station_id")).cast("bigint").alias("stations"), F.size("kept").cast("bigint").alias("readings"),
        _mean("kept", "temp_c").alias("avg_temp_c"), _mean("kept", "pressure").alias("avg_pressure"), F.array_max("kept.wind").alias("max_wind_kmph"))


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started meanwhile keep their state in RocksDB, so that it can outgrow memory."""
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name, None)
    spark.conf.set(name, RECOMMENDED_CONF[name])
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def start_city_hourly_conditions(
    records: DataFrame, stations: DataFrame, cities: DataFrame, log_path: str, checkpoint: str, trigger: str | None = "availableNow",
) -> StreamingQuery:
    """Log the hours that each micro-batch changed; ``current_conditions`` reads the table that results.

    A reading counts in its hour however late it comes, so state is never
    dropped: one small row for each message.
    """
    home = resolve_ids(stations, "station_name").select(F.col("id").alias("_station"), "city_id") \
        .join(resolve_ids(cities, "city_name").select(F.col("id").alias("city_id"), "city_name"), "city_id", "left") \
        .where(F.col("city_id").isNotNull())
    readings = topic_readings(records, keep=("partition", "offset"))
    rows = readings.join(home, F.col("station_id") == F.col("_station")).select(
        "city_id", hour_of(F.col("record_time")).alias("hour"), "city_name", "station_id", F.unix_timestamp("record_time").alias("second"),
        "partition", "offset", F.col("temp_c").cast("double").alias("temp_c"), "pressure", F.col("windspeed_kmph").alias("wind"))
    hours = rows.groupBy(*CITY_HOUR).agg(F.max("city_name").alias("city_name"), F.collect_set(F.struct(*_READING)).alias("seen"))

    def log(changed: DataFrame, batch_id: int) -> None:
        write_batch(summed_hours(changed), log_path, batch_id)
    with _state_on_disk(records.sparkSession):
        return start(hours.writeStream.outputMode("update").foreachBatch(log), checkpoint, trigger)


def current_conditions(spark: SparkSession, log_path: str) -> DataFrame:
    """The latest row of every city and hour in the log."""
    return latest_rows(spark, log_path, CITY_HOUR)
