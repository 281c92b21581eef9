"""Named Parquet tables below a root folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` below ``root`` (a Parquet file or folder)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of one table; Spark prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(root, name))


def spread(df: DataFrame, keys: tuple[str, ...] = (), min_partitions: int | None = None) -> DataFrame:
    """``df`` spread over at least ``min_partitions`` tasks (default: the cluster's cores).

    A table stored as a few large row groups scans in a few tasks; before
    CPU-heavy per-row work (JSON parsing) such input is redistributed round
    robin, or by a hash of ``keys`` when given (deterministic on retry
    without sorting the rows first).  Inputs that already have enough
    splits, as a large topic or archive does, are returned unchanged and are
    not shuffled.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target, *keys) if keys else df.repartition(target)


def stream_path(path: str) -> str:
    """A path the file stream source accepts for ``path``.

    The stream source lists a folder; a single file is given as a glob that
    matches only that file, which keeps partition inference off the file.
    """
    if "://" not in path and os.path.isfile(path):
        head, tail = os.path.split(path)
        return f"{head}/{tail[:-1]}[{tail[-1]}]"
    return path


def stream_table(
    spark: SparkSession,
    root: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of one table's files, with the batch table's schema."""
    path = table_path(root, name)
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(path))
