"""Token ids in Parquet files that can be read in part.

Each row is one document with its ids as a list column.  Files hold ascending
ranges of ``doc_id``.  Ids are dictionary-encoded, lengths and positions
delta-encoded; row groups and pages have a set size, and the page index lets a
reader fetch the ids of a few documents or only the columns about them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomtrace.llm.pieces import SLICE_BYTES, encoder, flat, id_lists, with_end
from roomtrace.llm.text import frugal, slices

#: Bytes of a row group and of a page; settings of the Parquet writer.
FORMAT = {"parquet.block.size": str(64 << 20), "parquet.page.size": str(256 << 10),
          "parquet.writer.version": "PARQUET_2_0", "parquet.enable.dictionary": "true",
          "parquet.enable.dictionary#doc_id": "false", "parquet.enable.dictionary#n_tokens": "false",
          "parquet.enable.dictionary#start_in_part": "false", "compression": "zstd"}


def write_tokens(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Encode every whole text, append ``end_id``, and write ascending ``doc_id``.

    The files have ``doc_id``, ``part`` (number of the file in order),
    ``start_in_part`` (ids before the document in its file), ``n_tokens`` and
    ``ids``.  A null text has only the end id; rows without an id come first;
    rows that share an id are neighbours.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, part, before = encoder(definition, spaced=False), TaskContext.get().partitionId(), 0
        for batch in batches:
            for start, stop in slices(batch["text"], SLICE_BYTES):
                values, offsets = with_end(*own.encode(batch["text"][start:stop]), end_id)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][start:stop], pa.array(np.full(stop - start, part, np.int32)),
                     pa.array(before + offsets[:-1]), pa.array(np.diff(offsets)), id_lists(values, offsets)],
                    ["doc_id", "part", "start_in_part", "n_tokens", "ids"])
                before += int(offsets[-1])

    rows = docs.select("doc_id", "text").withColumn("spread", F.xxhash64("text"))
    (rows.repartitionByRange("doc_id", "spread").sortWithinPartitions("doc_id", "spread")
     .select("doc_id", "text")
     .mapInArrow(frugal(encode), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, part int, "
                         "start_in_part long, n_tokens long, ids array<int>")
     .write.options(**FORMAT).parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The files' rows with ``start``, the ids of all documents before each one."""
    rows = spark.read.parquet(path)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (rows.groupBy("part").agg(F.sum("n_tokens").alias("part_tokens"))
             .select("part", F.coalesce(F.sum("part_tokens").over(earlier), F.lit(0)).alias("before")))
    return (rows.join(F.broadcast(parts), "part")
            .select("doc_id", (F.col("before") + F.col("start_in_part")).alias("start"), "n_tokens", "ids"))


def with_checksum(tokens: DataFrame) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` of the ids as 32-bit integers."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, offsets = flat(batch["ids"])
            data = memoryview(np.ascontiguousarray(values, "<i4")).cast("B")
            sums = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(offsets[:-1], offsets[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["start"], batch["n_tokens"], pa.array(sums, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"])

    kind = tokens.schema["doc_id"].dataType.simpleString()
    return tokens.mapInArrow(frugal(check), f"doc_id {kind}, start long, n_tokens long, ids_crc32 long")
