"""Appending readings to a relational table over JDBC."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from stationflow.schemas import READING_COLUMNS


def append_jdbc(
    readings: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    batch_size: int = 1000,
    num_partitions: int | None = None,
) -> None:
    """Append the 14 reading columns by name; the database assigns ids.

    ``num_partitions`` caps concurrent connections and ``batch_size`` sets rows
    per insert batch.  Credentials come from ``properties``.  Re-running a
    failed batch can insert rows twice: the table has no natural key, so use
    ``merge_new_readings`` first or the Parquet sink for exactly-once output.
    """
    df = readings.select(*READING_COLUMNS)
    if num_partitions:
        df = df.coalesce(num_partitions)
    props = {"batchsize": str(batch_size), **(properties or {})}
    df.write.jdbc(url, table, mode="append", properties=props)
