"""Readers for the stored input tables, and tables that jobs store between passes.

A folder holds one Parquet table per name (``<folder>/<name>.parquet``, a
file or a folder of files).  Readers always pass the declared schema, so
column pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from roomtrace import schemas
from roomtrace.session import new_run_dir

#: Paths that `stored` has written inside a `temporary_tables` block.
_written: ContextVar[list[str] | None] = ContextVar("written", default=None)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def file_system(spark: SparkSession, path: str):
    """Hadoop's file system of ``path``, and the path as it takes it."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written once under the shared work folder and read from there.

    Later passes read typed columns instead of repeating the work before, also
    after the loss of an executor.
    """
    spark = rows.sparkSession
    path = new_run_dir(spark, name)
    if _written.get() is not None:
        _written.get().append(path)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that `stored` writes inside the block at its end.

    For streams, which would pile them up.  Results must be written by then.
    """
    token = _written.set([])
    try:
        yield
        for name in _written.get():
            fs, path = file_system(spark, name)
            fs.delete(path, True)
    finally:
        _written.reset(token)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of one input table with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one input table.

    The file source watches ``folder`` and picks up ``<name>.parquet`` (or,
    when that is a folder, files added to it).  ``max_files_per_trigger``
    bounds the size of each micro-batch.
    """
    path = table_path(folder, name)
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    fs, jpath = file_system(spark, path)
    if fs.exists(jpath) and fs.getFileStatus(jpath).isFile():
        # A single file: watch its folder and select the file by name.
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
    return reader.parquet(path)
