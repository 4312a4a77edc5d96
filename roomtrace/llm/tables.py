"""Tables that jobs write between their passes, and bounded labelled samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtrace.session import new_run_dir

#: Bits of the bitmap by which `parted` tells keys apart.
FILTER_BITS = 1 << 26


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def saved(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written once under the shared work folder and read from there.

    Later passes read the table instead of repeating the work, also after the
    loss of an executor.
    """
    spark = rows.sparkSession
    path = new_run_dir(spark, name)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def parted(rows: DataFrame, key: str, wanted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` whose ``key`` is surely not in ``wanted``, and those whose key may be.

    Wide rows needn't be shuffled to find the few that a slim table names.  Hashed
    keys set bits of a bitmap of at most 8 MB, which every executor gets.  Keys that
    share a bit with a wanted one are among the second rows, so these need a join.
    """
    place = F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(FILTER_BITS))
    chunk, bit = F.shiftright(place, 15).alias("_chunk"), place.bitwiseAND(F.lit((1 << 15) - 1)).alias("_bit")
    bitmaps = saved(wanted.select(chunk, bit).groupBy("_chunk").agg(F.bitmap_construct_agg("_bit").alias("_bitmap")),
                    "key-bitmaps")
    byte = F.conv(F.hex(F.substring("_bitmap", (F.col("_bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = F.coalesce(F.getbit(byte, (F.col("_bit") % 8).cast("int")) == 1, F.lit(False))
    marked = rows.select("*", chunk, bit).join(F.broadcast(bitmaps), "_chunk", "left")
    return marked.where(~found).select(*rows.columns), marked.where(found).select(*rows.columns)


def share_of_id(doc_id: F.Column | str) -> F.Column:
    """A fixed pseudo-random number from 0 to 1 for each document id."""
    return F.pmod(F.xxhash64(F.col(doc_id) if isinstance(doc_id, str) else doc_id),
                  F.lit(1 << 30)) / float(1 << 30)


def sample_per_class(rows: DataFrame, label: str, per_class: int) -> DataFrame:
    """About ``per_class`` rows of each value of ``label``, by a hash of ``doc_id``.

    Classes with fewer rows stay whole.  Rows with a null label or id are left
    out, and a repeated (id, label) counts once.
    """
    rows = (rows.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
            .select("doc_id", label).distinct())
    sizes = rows.groupBy(label).agg(F.count("*").alias("class_size"))
    return (rows.join(sizes, label)
            .where(share_of_id("doc_id") * F.col("class_size") < per_class)
            .select("doc_id", label))
