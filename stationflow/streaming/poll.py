"""The hourly poller: a tick stream that fetches, collects, archives and publishes.

Each micro-batch is one poll of every station, however many ticks are
waiting, so an hour missed while the job was down is never back-filled.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stationflow.operators.collect import observations
from stationflow.sources.http import Transport, fetch_responses
from stationflow.streaming.collect import Output, deliver
from stationflow.streaming.runner import batch_folder, start, write_batch


def poll_once(
    spark: SparkSession,
    requests: DataFrame,
    transport: Transport,
    work: str,
    poll_id: int,
    outputs: Sequence[Output],
    **fetch_options,
) -> None:
    """Fetch every station once, then write the log and the messages and give them to the outputs.

    The fetch log is written first and everything else reads the written log,
    so each request is sent once and all outputs get identical text.
    """
    log_path = batch_folder(f"{work}/fetch_log", poll_id)
    fetch_responses(requests, transport, **fetch_options).write.mode("overwrite").parquet(log_path)
    fetched = spark.read.parquet(log_path)
    write_batch(observations(fetched), f"{work}/messages", poll_id)
    deliver(spark.read.parquet(batch_folder(f"{work}/messages", poll_id)), poll_id, outputs)


def start_poll_stations(
    spark: SparkSession,
    requests: DataFrame,
    transport: Transport,
    work: str,
    outputs: Sequence[Output],
    every: str = "1 hour",
    **fetch_options,
) -> StreamingQuery:
    """Poll all stations every ``every`` until stopped; the checkpoint keeps the poll count."""
    ticks = spark.readStream.format("rate").option("rowsPerSecond", "1").load()

    def handle(_batch: DataFrame, batch_id: int) -> None:
        poll_once(spark, requests, transport, work, batch_id, outputs, **fetch_options)

    return start(ticks.writeStream.foreachBatch(handle), f"{work}/checkpoint", trigger=every)


def wait_for_polls(query: StreamingQuery, polls: int, timeout_s: float = 600.0) -> None:
    """Block until ``polls`` micro-batches have completed, then stop the poller."""
    deadline = time.monotonic() + timeout_s
    try:
        while query.lastProgress is None or query.lastProgress["batchId"] + 1 < polls:
            if query.exception() is not None:
                raise RuntimeError(str(query.exception()))
            if time.monotonic() > deadline:
                raise TimeoutError(f"fewer than {polls} polls after {timeout_s} s")
            time.sleep(0.5)
    finally:
        query.stop()
