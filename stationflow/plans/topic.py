"""Jobs over the raw observation topic (Kafka-shaped records)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationflow.functions.casts import parse_record_time
from stationflow.functions.json import is_json_object, last_key_wins, sole_object, sole_value, utf8_text
from stationflow.functions.time import epoch_seconds, utc_date
from stationflow.operators.readings import MESSAGE, decode_value, parse_message, reading_columns, topic_readings
from stationflow.operators.ranking import first_by
from stationflow.operators.shapes import message_shapes, value_type
from stationflow.schemas import MESSAGE_FIELDS, READING_COLUMNS, READING_SOURCES
from stationflow.session import work_dir
from stationflow.sinks.files import write_quarantine
from stationflow.sources.tables import read_table, spread

POSITION = ["partition", "offset"]

# Reading columns that a cast can null out, with the message field each reads.
CAST_COLUMNS = [
    (name, field) for name, field, kind in READING_SOURCES
    if kind in ("int_json", "smallint", "int", "float")
]


def records(spark: SparkSession, root: str) -> DataFrame:
    """Topic records spread over the cluster's cores before their values are parsed."""
    return spread(read_table(spark, root, "topic_records"), keys=("partition", "offset"))


def topic_to_readings(spark: SparkSession, root: str) -> DataFrame:
    """Every topic message as one typed 14-column reading; untimed messages dropped."""
    return topic_readings(records(spark, root))


def positioned_readings(spark: SparkSession, root: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Readings with their message's partition and offset (and ``extra`` record columns)."""
    return topic_readings(records(spark, root), keep=(*POSITION, *extra))


def with_delay(readings: DataFrame) -> DataFrame:
    """Add delay_seconds: broker timestamp minus record_time read as UTC, rounded down."""
    return readings.withColumn(
        "delay_seconds", F.unix_seconds(F.col("timestamp")) - epoch_seconds(F.col("record_time"))
    )


def late_arrivals(spark: SparkSession, root: str, threshold_s: int = 3600) -> DataFrame:
    """Readings that reached the topic more than ``threshold_s`` after their record time."""
    r = with_delay(positioned_readings(spark, root, extra=("timestamp",)))
    return r.where(F.col("delay_seconds") > threshold_s).select(
        "partition", "offset", "station_id", "record_time", "timestamp", "delay_seconds")


def delivery_latency_by_station(spark: SparkSession, root: str) -> DataFrame:
    """Per station: reading count and nearest-rank median and 95th percentile of the delay.

    ``percentile_disc`` keeps a count per distinct delay and merges partial
    counts across tasks, so a busy station is not sorted in one task.
    """
    r = with_delay(positioned_readings(spark, root, extra=("timestamp",))).where(F.col("station_id").isNotNull())
    return r.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY delay_seconds)").cast("bigint").alias("median_delay"),
        F.expr("percentile_disc(0.95) WITHIN GROUP (ORDER BY delay_seconds)").cast("bigint").alias("p95_delay"),
    )


def top_reporting_stations(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` stations with the most readings on the topic, ties to the smaller id."""
    counts = topic_to_readings(spark, root).where(F.col("station_id").isNotNull()) \
        .groupBy("station_id").agg(F.count(F.lit(1)).alias("readings"))
    top = counts.orderBy(F.col("readings").desc(), F.col("station_id")).limit(k)
    w = Window.orderBy(F.col("readings").desc(), F.col("station_id"))
    return top.select(F.row_number().over(w).alias("rank"), "station_id", "readings")


def topic_partition_progress(spark: SparkSession, root: str) -> DataFrame:
    """Per (topic, partition): rows, offset range, skipped offsets, NULL values and time range."""
    return read_table(spark, root, "topic_records").groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.sum(F.when(F.col("value").isNull(), 1).otherwise(0)).cast("bigint").alias("null_values"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    ).select(
        "topic", "partition", "records", "min_offset", "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")).alias("missing_offsets"),
        "null_values", "first_timestamp", "last_timestamp",
    )


def duplicate_messages(spark: SparkSession, root: str) -> DataFrame:
    """Groups of byte-identical values published more than once.

    Values are grouped by their SHA-256 digest, so the topic is read once and
    the shuffle carries digests, not bodies.
    """
    rec = read_table(spark, root, "topic_records").where(F.col("value").isNotNull())
    groups = rec.groupBy(F.sha2("value", 256).alias("_digest")).agg(
        F.min(F.struct("partition", "offset")).alias("_first"),
        F.count(F.lit(1)).alias("copies"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    ).where(F.col("copies") > 1)
    return groups.select(
        F.col("_first.partition").alias("first_partition"), F.col("_first.offset").alias("first_offset"),
        "copies", "first_seen", "last_seen",
    )


def dedupe_readings(spark: SparkSession, root: str) -> DataFrame:
    """One reading per (station_id, record_time): the one with the smallest (partition, offset)."""
    r = positioned_readings(spark, root)
    kept = first_by(r, ["station_id", "record_time"], [F.col("partition"), F.col("offset")], many_keys=True)
    return kept.select("station_id", "record_time", *POSITION, *READING_COLUMNS[2:])


def replay_topic_from_time(spark: SparkSession, root: str, start: str = "2025-02-01 00:00:00+00:00") -> DataFrame:
    """Readings of every message that arrived at or after ``start``, in every partition.

    The filter on the arrival time reaches the scan, so older values are
    never read.  Against a live broker, start each partition at
    ``offsets_from_time`` instead.
    """
    arrived = read_table(spark, root, "topic_records").where(F.col("timestamp") >= F.lit(start).cast("timestamp"))
    return topic_readings(spread(arrived, keys=("partition", "offset")), keep=POSITION)


def approx_distinct_stations_daily(spark: SparkSession, root: str, lg_k: int = 14) -> DataFrame:
    """Estimated distinct reporting stations per record date, from mergeable HLL sketches.

    Sketches are small and mergeable, so daily sketches can also be kept and
    unioned over longer spans; below a few thousand distinct values the
    sketch counts exactly.
    """
    r = topic_to_readings(spark, root).where(F.col("station_id").isNotNull())
    return r.groupBy(F.to_date("record_time").alias("day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("station_id", lg_k)).alias("stations"))


def _message_columns(records_df: DataFrame, extra_schema: T.StructType | None = None) -> DataFrame:
    text = decode_value(F.col("value"))
    parts = [F.col(c) for c in ("topic", *POSITION, "value")]
    row = [parse_message(text).alias(MESSAGE)]
    if extra_schema is not None:
        row.append(sole_object(text, extra_schema).alias("_present"))
    return records_df.select(*parts, F.inline(F.array(F.struct(*row))))


def cast_failure_report(spark: SparkSession, root: str) -> DataFrame:
    """Per cast column: readings whose source field held a non-NULL JSON value that the cast lost."""
    presence = T.StructType([T.StructField(field, T.StringType()) for _, field in CAST_COLUMNS])
    m = _message_columns(records(spark, root), presence)
    typed = m.select(F.col("_present"), *reading_columns(F.col(MESSAGE))).where(F.col("record_time").isNotNull())
    counts = typed.agg(*[
        F.sum(F.when(F.col(f"_present.{field}").isNotNull() & F.col(name).isNull(), 1).otherwise(0))
        .cast("bigint").alias(name)
        for name, field in CAST_COLUMNS
    ])
    stack = ", ".join(f"'{name}', `{name}`" for name, _ in CAST_COLUMNS)
    return counts.select(F.expr(f"stack({len(CAST_COLUMNS)}, {stack}) AS (column_name, failures)"))


def unknown_message_keys(spark: SparkSession, root: str) -> DataFrame:
    """Top-level message keys outside the declared schema, with the messages carrying each."""
    text = utf8_text(F.col("value"))
    keys = F.when(is_json_object(text), F.json_object_keys(text))
    unknown = F.filter(F.array_distinct(keys), lambda k: ~k.isin(*MESSAGE_FIELDS))
    return (
        records(spark, root).select(F.explode(unknown).alias("key_name"))
        .groupBy("key_name").agg(F.count(F.lit(1)).alias("messages"))
    )


def provider_schema_history(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Per day of arrival: the paths and value types that messages carry at every depth, with the messages that have each.

    A new row dates a change of the provider's schema; a type that fades out
    beside a new one shows how fast it spread.
    """
    rows = records(spark, root)
    with last_key_wins(spark):
        parsed = rows.select(utc_date(F.col("timestamp")).alias("day"), sole_value(utf8_text(F.col("value"))).alias(MESSAGE))
    objects = parsed.where(value_type(F.col(MESSAGE)) == "object")
    return message_shapes(objects, MESSAGE, ["day"], work or work_dir(spark, "provider_schema_history"))


def quarantined_messages(records_df: DataFrame) -> DataFrame:
    """Messages the readings job drops, with their raw bytes and the first reason that applies."""
    text = decode_value(F.col("value"))
    with_checks = records_df.select(
        "topic", *POSITION, "value",
        F.inline(F.array(F.struct(
            text.isNotNull().alias("_utf8"),
            parse_message(text).alias(MESSAGE),
        ))),
    )
    rt = F.col(f"{MESSAGE}.record_time")
    dropped = with_checks.where(parse_record_time(rt).isNull())
    reason = (
        F.when(F.col("value").isNull(), "null_value")
        .when(~F.col("_utf8"), "invalid_utf8")
        .when(F.col(MESSAGE).isNull(), "malformed_json")
        .when(rt.isNull(), "missing_record_time")
        .otherwise("bad_record_time")
    )
    return dropped.select("topic", *POSITION, "value", reason.alias("reason"))


def quarantine_bad_messages(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Write every dropped message with its bytes to the quarantine; returns positions and reasons."""
    path = f"{work or work_dir(spark, 'quarantine')}/quarantine"
    write_quarantine(quarantined_messages(records(spark, root)), path)
    return spark.read.parquet(path).select("topic", *POSITION, "reason")
