"""Arrow batches of bounded size, and tables shared between the steps of a job."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from stationflow.session import work_dir

# Text held by one call of a per-batch function; a longer single text stands alone.
SLICE_BYTES = 4 << 20


def sliced(batches: Iterable[pa.RecordBatch], column: str = "text", max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that hold about ``max_bytes`` of ``column`` each."""
    for batch in batches:
        mean = max(1, batch.column(column).nbytes // max(1, batch.num_rows))
        step = max(1, max_bytes // mean)
        for start in range(0, batch.num_rows, step):
            yield batch.slice(start, step)


def map_texts(df: DataFrame, make: Callable[[], Callable[[pa.RecordBatch], pa.RecordBatch]], schema: str | StructType,
              column: str = "text", max_bytes: int = SLICE_BYTES) -> DataFrame:
    """Apply a per-batch function to all rows of ``df``.

    ``make`` runs once per task and returns the function, so that models and
    vocabularies are set up on the executor and not for every batch.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = make()
        for batch in sliced(batches, column, max_bytes):
            yield apply(batch)
    return df.mapInArrow(run, schema)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once below the shared checkpoint folder and read back.

    Later steps read the files: work is not repeated when several branches
    use the table or when an executor is lost.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spare_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
