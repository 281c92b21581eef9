"""Publishing messages to the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.operators.collect import encode_value


def publish_kafka(messages: DataFrame, servers: str, topic: str, message_col: str = "message") -> None:
    """Send each message as a keyless UTF-8 value (needs the Kafka connector)."""
    (
        messages.select(encode_value(F.col(message_col)).alias("value"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .save()
    )


def publish_files(messages: DataFrame, path: str, message_col: str = "message", mode: str = "append") -> None:
    """Write keyless topic values to Parquet, the form a topic export takes."""
    messages.select(F.lit(None).cast("binary").alias("key"), encode_value(F.col(message_col)).alias("value")) \
        .write.mode(mode).parquet(path)
