"""The observation topic, from Kafka or from a folder of Kafka-shaped records.

Both forms give the Kafka source's columns (key, value, topic, partition,
offset, timestamp, timestampType), so every transform downstream is shared.
The records form is what a topic export or a Kafka-to-Parquet archiver
writes; it also serves replays and tests where no broker exists.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.sources.tables import stream_path


# Where a first start begins: a name, a time, or an offset or time for each partition.
Start = str | dt.datetime | Mapping[int, int] | Mapping[int, dt.datetime]


def _milliseconds(time: dt.datetime) -> int:
    if time.tzinfo is None:
        raise ValueError("a start time needs a time zone")
    return int(time.timestamp() * 1000)


def start_options(topic: str, starting: Start) -> dict[str, str]:
    """The Kafka source's options for a first start.

    A time begins at the first record appended then or later.  Partitions
    without one begin at their end, instead of failing the query.
    """
    if isinstance(starting, str):
        return {"startingOffsets": starting}
    at_end = {"startingOffsetsByTimestampStrategy": "latest"}
    if isinstance(starting, dt.datetime):
        return {"startingTimestamp": str(_milliseconds(starting)), **at_end}
    if any(isinstance(value, dt.datetime) for value in starting.values()):
        return {"startingOffsetsByTimestamp": json.dumps({topic: {str(p): _milliseconds(t) for p, t in starting.items()}}), **at_end}
    return {"startingOffsets": json.dumps({topic: {str(p): int(o) for p, o in starting.items()}})}


def read_kafka_topic(
    spark: SparkSession,
    servers: str,
    topic: str,
    starting: Start = "latest",
    stream: bool = True,
    max_offsets_per_trigger: int | None = None,
    min_partitions: int | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Subscribe to one Kafka topic.

    ``starting`` is ``"latest"``, ``"earliest"``, a time, or a map of
    partition to offset or time; it only applies on a first start, a
    checkpoint takes precedence.
    ``max_offsets_per_trigger`` bounds a micro-batch and ``min_partitions``
    splits large partitions across more tasks.  Needs the Kafka connector on
    the classpath.
    """
    reader = spark.readStream if stream else spark.read
    reader = reader.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", topic)
    reader = reader.options(**start_options(topic, starting))
    if max_offsets_per_trigger and stream:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def read_topic_records(
    spark: SparkSession,
    path: str,
    stream: bool = False,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Kafka-shaped records stored as Parquet, as a batch or a stream."""
    schema = spark.read.parquet(path).schema
    if not stream:
        return spark.read.parquet(path)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(path))


def offsets_from_time(records: DataFrame, start) -> DataFrame:
    """Per (topic, partition), the first offset whose timestamp is at or after ``start``.

    This is how a consumer without a checkpoint seeks by time.  The result has
    one row per partition, so it stays small however large the topic is.
    """
    return (
        records.where(F.col("timestamp") >= F.lit(start).cast("timestamp"))
        .groupBy("topic", "partition")
        .agg(F.min("offset").alias("start_offset"))
    )
