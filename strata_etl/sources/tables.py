"""Batch and incremental reads of Parquet tables.

A table is a Parquet directory or a single Parquet file. Incremental reads
use Spark's file stream source, which remembers in its checkpoint which files
it has consumed; every run with ``availableNow`` reads exactly the files
appended since the previous run.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


# Spark skips files much older than the newest one it has read. Copied and late
# files keep old dates, so the limit is set beyond any file's age.
ANY_FILE_AGE = "36500d"


@dataclass(frozen=True)
class InputPaths:
    """Locations of the raw inputs of the layered job."""

    order_feed: str
    order_landing: str
    customer_feed: str
    run_events: str | None = None
    orders: str | None = None
    customer: str | None = None

    @classmethod
    def in_folder(cls, folder: str) -> InputPaths:
        """Inputs stored as ``<name>.parquet`` inside one folder."""

        def path(name: str) -> str:
            return os.path.join(folder, f"{name}.parquet")

        return cls(
            order_feed=path("order_feed"),
            order_landing=path("order_landing"),
            customer_feed=path("customer_feed"),
            run_events=path("run_events"),
            orders=path("orders"),
            customer=path("customer"),
        )


def read_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def stream_table(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a Parquet table as an append-only stream.

    Streaming file sources need a directory; a single-file table is streamed
    from its folder with a glob that admits only that file name. The schema is
    taken from the table once when not given, so later files cannot change it.
    """
    if schema is None:
        schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxFileAge", ANY_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_single_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _is_single_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def file_version(spark: SparkSession, path: str) -> tuple[int, int] | None:
    """Length and modification time of a single-file table, None for a folder or a missing path."""
    if not _is_single_file(spark, path):
        return None
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    status = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(hpath)
    return status.getLen(), status.getModificationTime()


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it is missing)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]
