"""Streaming jobs over the observation topic."""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stationflow.functions.time import ntz_instant, utc_hour
from stationflow.operators.readings import topic_readings
from stationflow.plans.store import check_readings
from stationflow.schemas import READING_COLUMNS
from stationflow.sinks.files import by_record_date, with_record_date
from stationflow.sinks.jdbc import append_jdbc
from stationflow.sources import paths
from stationflow.sources.topic import read_topic_records
from stationflow.streaming.runner import batch_writer, start, write_batch

STARTING_FILE = "starting_offsets.json"


def resolve_starting_offsets(
    spark: SparkSession,
    topic_path: str,
    checkpoint: str,
    starting: str | Mapping[tuple[str, int], int] = "latest",
) -> dict[str, int]:
    """Per ``topic:partition`` start offsets, fixed at the first start and kept in the checkpoint.

    ``"earliest"`` starts every partition at its beginning; ``"latest"`` at the
    offset after the last one present at first start; a mapping gives
    explicit offsets.  Partitions absent from the result start at their
    beginning, as a consumer does for partitions that appear later.  On a
    restart the stored offsets are used and ``starting`` is ignored.
    """
    marker = f"{checkpoint.rstrip('/')}/{STARTING_FILE}"
    stored = paths.read_text(spark, marker)
    if stored is not None:
        return json.loads(stored)
    if starting == "earliest":
        resolved: dict[str, int] = {}
    elif starting == "latest":
        ends = (
            spark.read.parquet(topic_path).groupBy("topic", "partition")
            .agg((F.max("offset") + 1).alias("next")).collect()
        )
        resolved = {f"{r['topic']}:{r['partition']}": int(r["next"]) for r in ends}
    else:
        resolved = {f"{t}:{p}": int(o) for (t, p), o in dict(starting).items()}
    paths.write_text(spark, marker, json.dumps(resolved))
    return json.loads(paths.read_text(spark, marker) or "{}")


def topic_stream(
    spark: SparkSession,
    topic_path: str,
    checkpoint: str,
    starting: str | Mapping[tuple[str, int], int] = "latest",
    max_files_per_trigger: int | None = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """The topic records folder as a stream, from the resolved starting offsets.

    ``min_partitions`` spreads each micro-batch over that many tasks by a
    hash of (partition, offset), for topics stored as a few large files.
    For a Kafka topic use ``sources.topic.read_kafka_topic`` instead; it gives
    the same columns, splits partitions with ``min_partitions`` and keeps
    the offsets in the checkpoint itself.
    """
    records = read_topic_records(spark, topic_path, stream=True, max_files_per_trigger=max_files_per_trigger)
    if min_partitions:
        records = records.repartition(min_partitions, "partition", "offset")
    starts = resolve_starting_offsets(spark, topic_path, checkpoint, starting)
    if not starts:
        return records
    lookup = F.create_map(*[x for k, v in starts.items() for x in (F.lit(k), F.lit(v))])
    begin = F.element_at(lookup, F.concat_ws(":", "topic", F.col("partition").cast("string")))
    return records.where(begin.isNull() | (F.col("offset") >= begin))


def start_topic_to_readings(
    records: DataFrame, sink_path: str, checkpoint: str, trigger: str | None = "availableNow",
) -> StreamingQuery:
    """Append every micro-batch's readings to a Parquet folder; Spark's file sink
    commits each batch once, so restarts neither lose nor repeat rows."""
    readings = topic_readings(records)
    return start(readings.writeStream.format("parquet").option("path", sink_path).outputMode("append"),
                 checkpoint, trigger)


def start_write_readings_files(
    records: DataFrame, sink_path: str, checkpoint: str, trigger: str | None = "availableNow",
) -> StreamingQuery:
    """Readings with their record date, appended as Parquet partitioned by record_date."""
    readings = by_record_date(with_record_date(topic_readings(records)).select("record_date", *READING_COLUMNS))
    writer = readings.writeStream.format("parquet").option("path", sink_path).partitionBy("record_date")
    return start(writer.outputMode("append"), checkpoint, trigger)


def start_validate_readings(
    records: DataFrame,
    stations: DataFrame,
    accepted_path: str,
    rejected_path: str,
    checkpoint: str,
    trigger: str | None = "availableNow",
) -> StreamingQuery:
    """Validate each micro-batch against the static station table.

    Accepted readings and rejected readings (with rule names) go to two
    outputs, each batch in its own folder, so a bad row never stops the
    stream and a replayed batch overwrites exactly its own output.
    """
    readings = topic_readings(records, keep=("partition", "offset"))
    station_ids = stations.select("id").where(F.col("id").isNotNull()).distinct()

    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = check_readings(batch, station_ids).persist()
        try:
            write_batch(checked.where(F.size("rules") == 0).drop("rules"), accepted_path, batch_id)
            write_batch(checked.where(F.size("rules") > 0), rejected_path, batch_id)
        finally:
            checked.unpersist()

    return start(readings.writeStream.foreachBatch(handle), checkpoint, trigger)


def start_dedupe_messages(
    records: DataFrame,
    sink_path: str,
    checkpoint: str,
    trigger: str | None = "availableNow",
    state_horizon: str | None = None,
) -> StreamingQuery:
    """Emit each (station_id, record_time) once; emitted pairs live in the checkpoint's state.

    Without ``state_horizon`` every pair is remembered (exact, state grows
    with distinct pairs; use the RocksDB state store).  With a horizon such
    as ``"7 days"`` pairs older than the event-time watermark are forgotten
    and readings later than the horizon are dropped.
    """
    readings = topic_readings(records).select(
        "station_id", "record_time", "temp_c", "temp_f", "pressure", "precipMM")
    if state_horizon:
        readings = readings.withColumn("_event", ntz_instant(F.col("record_time"))) \
            .withWatermark("_event", state_horizon) \
            .dropDuplicatesWithinWatermark(["station_id", "record_time"]).drop("_event")
    else:
        readings = readings.dropDuplicates(["station_id", "record_time"])
    return start(readings.writeStream.format("parquet").option("path", sink_path).outputMode("append"),
                 checkpoint, trigger)


def start_latest_conditions(
    records: DataFrame, log_path: str, checkpoint: str, trigger: str | None = "availableNow",
) -> StreamingQuery:
    """Keep each station's latest reading as streaming aggregate state.

    The newest reading wins by (record_time, partition, offset), so a late
    message never replaces a newer one.  Each batch writes the whole table,
    one row per station; ``newest_batch`` reads it.
    """
    readings = topic_readings(records, keep=("partition", "offset")).where(F.col("station_id").isNotNull())
    cols = ["record_time", "partition", "offset", "temp_c", "pressure", "precipMM", "icon_url"]
    latest = readings.groupBy("station_id").agg(
        F.max_by(F.struct(*cols), F.struct("record_time", "partition", "offset")).alias("_r")
    ).select("station_id", *[F.col(f"_r.{c}").alias(c) for c in cols])
    return start(latest.writeStream.outputMode("complete").foreachBatch(batch_writer(log_path)), checkpoint, trigger)


def start_late_arrival_monitor(
    records: DataFrame,
    log_path: str,
    checkpoint: str,
    threshold_s: int = 3600,
    trigger: str | None = "availableNow",
) -> StreamingQuery:
    """Per UTC arrival hour: readings, late readings and the largest delay.

    Every reading counts, in whatever batch it comes: partitions of a topic
    are read at different speeds, so there is no watermark.  State is one row
    per hour; each batch writes the whole table, which ``newest_batch`` reads.
    """
    readings = topic_readings(records, keep=("timestamp",))
    delay = F.unix_seconds(F.col("timestamp")) - F.unix_timestamp(F.col("record_time"))
    hours = readings.select(utc_hour(F.col("timestamp")).alias("arrival_hour"), delay.alias("delay")).groupBy("arrival_hour").agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum(F.when(F.col("delay") > threshold_s, 1).otherwise(0)).cast("bigint").alias("late"),
        F.max("delay").alias("max_delay_seconds"))
    return start(hours.writeStream.outputMode("complete").foreachBatch(batch_writer(log_path)), checkpoint, trigger)


def start_hourly_window_counts(
    records: DataFrame,
    sink_path: str,
    checkpoint: str,
    lateness: str = "2 hours",
    trigger: str | None = "availableNow",
) -> StreamingQuery:
    """Readings per station in one-hour event-time windows.

    Event time is the reading's record_time; the watermark trails the newest
    event time by ``lateness``, and readings older than the watermark are
    discarded.  Each batch logs the windows it changed, open ones included;
    ``latest_rows`` gives the current counts.
    """
    readings = topic_readings(records).where(F.col("station_id").isNotNull())
    counts = (
        readings.withColumn("event_time", ntz_instant(F.col("record_time")))
        .withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "1 hour").alias("w"), "station_id")
        .agg(F.count(F.lit(1)).alias("readings"))
        .select("station_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                "readings")
    )
    return start(counts.writeStream.outputMode("update").foreachBatch(batch_writer(sink_path)), checkpoint, trigger)


def start_readings_to_jdbc(
    records: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str],
    checkpoint: str,
    trigger: str | None = None,
    batch_size: int = 1000,
    num_partitions: int | None = None,
) -> StreamingQuery:
    """Append every micro-batch's readings to a JDBC table until stopped.

    Delivery is at least once: a batch replayed after a failure between the
    insert and the checkpoint commit is inserted again.  Run
    ``merge_new_readings`` against the table, or use the Parquet sink, where
    exactly-once output matters.
    """
    readings = topic_readings(records)

    def handle(batch: DataFrame, _batch_id: int) -> None:
        append_jdbc(batch, url, table, properties, batch_size=batch_size, num_partitions=num_partitions)

    return start(readings.writeStream.outputMode("append").foreachBatch(handle), checkpoint, trigger)
