"""Running streams and per-batch sinks."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stationflow.operators.ranking import first_by

BATCH_COLUMN = "batch_id"


def start(
    writer,
    checkpoint: str,
    trigger: str | None = "availableNow",
    query_name: str | None = None,
) -> StreamingQuery:
    """Start a configured ``DataStreamWriter`` with a checkpoint.

    ``trigger`` is ``"availableNow"`` (process what is there, then stop),
    ``None`` (Spark's default, as soon as possible) or a processing interval
    such as ``"1 minute"``.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if trigger == "availableNow":
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish; re-raise its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(str(error))


def batch_folder(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/{BATCH_COLUMN}={batch_id}"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch to its own folder; a replay of the batch overwrites it."""
    df.write.mode("overwrite").parquet(batch_folder(path, batch_id))


def batch_writer(path: str) -> Callable[[DataFrame, int], None]:
    def handle(df: DataFrame, batch_id: int) -> None:
        write_batch(df, path, batch_id)
    return handle


def read_batches(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """All rows written by ``batch_writer``, with their ``batch_id``."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def newest_batch(spark: SparkSession, path: str) -> DataFrame:
    """The table behind a complete-mode stream: what its last batch wrote."""
    rows = read_batches(spark, path)
    last = rows.agg(F.max(BATCH_COLUMN)).first()[0]
    return rows.where(F.col(BATCH_COLUMN) == last).drop(BATCH_COLUMN)


def latest_rows(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The current table behind an update-mode change log: the last batch's row per key."""
    rows = read_batches(spark, path)
    columns = [c for c in rows.columns if c not in (*keys, BATCH_COLUMN)]
    return first_by(rows, list(keys), [F.col(BATCH_COLUMN)], columns=columns, largest=True)
