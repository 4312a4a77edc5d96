"""Exactly-once table writes from ``foreachBatch``.

Spark may run a micro-batch again after a failure, with the same batch id
and the same input.  ``append_batch`` writes a batch's rows into partition
``batch_id=N`` and replaces what an earlier attempt left there.  Tables
updated by key take the batch id as the number of their update (see
:mod:`roomtrace.sources.keyed`).  Errors are never caught, so a failing sink
fails the query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roomtrace.sources.tables import file_system

BATCH_ID = "batch_id"


def append_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows into ``path``, replacing an earlier attempt."""
    (df.withColumn(BATCH_ID, F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BATCH_ID).parquet(path))


def read_appended(spark: SparkSession, path: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """All rows appended to ``path`` or those of batches before ``before``, in ``schema``."""
    fs, jpath = file_system(spark, path)
    if not fs.exists(jpath):
        return spark.createDataFrame([], schema)
    fields = [f for f in schema.fields if f.name != BATCH_ID]
    rows = spark.read.schema(T.StructType([*fields, T.StructField(BATCH_ID, T.LongType())])).parquet(path)
    if before is not None:
        rows = rows.where(F.col(BATCH_ID) < before)
    return rows.select(*schema.fieldNames())
