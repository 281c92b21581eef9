"""Collected messages on their way to the archive and the topic."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stationflow.operators.collect import observations
from stationflow.sinks.files import merge_archive, write_archive
from stationflow.sinks.topic import publish_files, publish_kafka
from stationflow.streaming.runner import batch_folder, start, write_batch

MESSAGE_COLUMNS = ["response_id", "station_id", "record_time", "archive_key", "message",
                   "city", "country", "fetched_at"]

# An output takes a batch of messages and the batch's number.
Output = Callable[[DataFrame, int], None]


def archive_to(path: str) -> Output:
    """Log each batch's archive objects; ``write_archive_objects`` makes one object per key of the log."""
    return lambda messages, batch: write_archive(messages, batch_folder(path, batch), mode="overwrite")


def archive_in_place(path: str, work: str) -> Output:
    """Keep one object per key in the archive: a later fetch takes the place of an earlier one."""
    return lambda messages, batch: merge_archive(messages, path, work)


def publish_to_files(path: str) -> Output:
    return lambda messages, batch: publish_files(messages, batch_folder(path, batch), mode="overwrite")


def publish_to_kafka(servers: str, topic: str) -> Output:
    return lambda messages, batch: publish_kafka(messages, servers, topic)


def deliver(messages: DataFrame, batch_id: int, outputs: Sequence[Output]) -> None:
    """Give the messages to every output; failures are raised after all were tried."""
    failures = []
    for output in outputs:
        try:
            output(messages, batch_id)
        except Exception as failure:
            failures.append(failure)
    if failures:
        raise ExceptionGroup("messages did not reach every output", failures)


def start_collect_observations(
    spark: SparkSession,
    responses: DataFrame,
    messages_path: str,
    outputs: Sequence[Output],
    checkpoint: str,
    trigger: str | None = "availableNow",
) -> StreamingQuery:
    """Turn each micro-batch of fetched responses into messages, then archive and publish them.

    Repeated log rows are dropped by ``response_id`` with streaming state, so
    a copy arriving in a later batch is not collected again.  Each batch's
    messages are computed once and written to their batch folder, which all
    ``outputs`` read, so they receive the same text.  A replayed batch
    overwrites its own files; on a broker its messages can appear twice.
    """
    distinct = responses.dropDuplicates(["response_id"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(observations(batch).select(*MESSAGE_COLUMNS), messages_path, batch_id)
        deliver(spark.read.parquet(batch_folder(messages_path, batch_id)), batch_id, outputs)

    return start(distinct.writeStream.foreachBatch(handle), checkpoint, trigger)
