"""Tables updated by key, stored in buckets of which an update rewrites only some.

A key's hash decides its bucket.  An update merges its rows with those of the
buckets they fall into and writes these buckets anew; the others stay as they
are.  It counts once a small file that lists every bucket's folder is in place,
so a reader sees all of an update or nothing.  Updates are numbered: one whose
number is already there is left out, so a streaming batch that runs again after
a failure changes nothing.

The process on the driver only lists and names folders, through Hadoop's
FileSystem, so that HDFS, S3 and local paths all work.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roomtrace.sources.tables import file_system

_BUCKET = "_bucket"

Merge = Callable[[DataFrame, DataFrame], DataFrame]


class KeyedTable:
    """A table with at most one row for each key (nulls are keys too).

    Rows are bucketed by ``bucket_by``, some of the keys or all.  ``buckets`` is
    fixed by the first update; choose it so that a bucket is a good load for one
    task.  The folders that this object writes are removed
    once ``keep`` later updates have replaced them, so a reader has that many
    updates' time to finish.  Folders of earlier runs are never removed here.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, keys: Sequence[str],
                 bucket_by: Sequence[str] | None = None, buckets: int = 32, keep: int = 3) -> None:
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema
        self.bucket_by = list(bucket_by or keys)
        self.buckets, self.keep = buckets, keep
        self._written: list[tuple[int, dict]] = []
        self._removable: set[str] = set()

    def numbers(self) -> list[int]:
        """Numbers of the updates that are still listed, ascending."""
        fs, path = file_system(self.spark, f"{self.root}/updates")
        if not fs.exists(path):
            return []
        names = [status.getPath().getName() for status in fs.listStatus(path)]
        return sorted(int(name) for name in names if name.isdigit())

    def read(self, before: int | None = None, near: DataFrame | None = None) -> DataFrame:
        """The newest rows, or those before update ``before``.

        With ``near``, only the buckets that its rows fall into are read.
        """
        state = self._state(before)
        folders = state["folders"]
        if near is not None:
            folders = {b: folders[b] for b in self._touched(near, state) if b in folders}
        return self._rows(folders.values())

    def merge(self, updates: DataFrame, number: int, merge: Merge) -> None:
        """Replace the buckets that ``updates`` fall into by ``merge(their rows, updates)``."""
        if number in self.numbers():
            return
        state = self._state(number)
        updates = updates.persist()
        touched = self._touched(updates, state)
        if touched:
            before = self._rows([state["folders"][b] for b in touched if b in state["folders"]])
            folder = f"rows/{number:012d}-{uuid.uuid4().hex[:8]}"
            (merge(before, updates).select(*self.schema.fieldNames())
             .withColumn(_BUCKET, self._bucket(state)).repartition(_BUCKET)
             .write.partitionBy(_BUCKET).parquet(f"{self.root}/{folder}"))
            new = {b: f"{folder}/{_BUCKET}={b}" for b in touched}
            self._commit(number, {"buckets": state["buckets"], "folders": state["folders"] | new})
            self._removable |= set(new.values())
            self._remove_replaced()
        updates.unpersist()

    def append_number(self) -> int:
        """The number for an update that comes after all others."""
        return max(self.numbers(), default=-1) + 1

    def _bucket(self, state: dict) -> Column:
        return F.pmod(F.xxhash64(*self.bucket_by), F.lit(state["buckets"])).cast("int")

    def _touched(self, rows: DataFrame, state: dict) -> list[str]:
        return [str(row[0]) for row in rows.select(self._bucket(state)).distinct().collect()]

    def _rows(self, folders: Iterable[str]) -> DataFrame:
        paths = [f"{self.root}/{folder}" for folder in folders]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _state(self, before: int | None) -> dict:
        numbers = [n for n in self.numbers() if before is None or n < before]
        if not numbers:
            return {"buckets": self.buckets, "folders": {}}
        fs, path = file_system(self.spark, f"{self.root}/updates/{numbers[-1]:012d}")
        stream = fs.open(path)
        try:
            return json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def _commit(self, number: int, state: dict) -> None:
        fs, path = file_system(self.spark, f"{self.root}/updates/{number:012d}")
        _, new = file_system(self.spark, f"{self.root}/updates/.{uuid.uuid4().hex}")
        stream = fs.create(new)
        stream.write(json.dumps(state).encode())
        stream.close()
        if not fs.rename(new, path):
            raise OSError(f"update {number} of {self.root} could not be put in place")
        self._written.append((number, state))

    def _remove_replaced(self) -> None:
        """Remove what this object wrote and neither the newest rows nor ``keep`` states before them use."""
        old, self._written = self._written[:-self.keep - 1], self._written[-self.keep - 1:]
        used = {folder for _, state in self._written for folder in state["folders"].values()}
        if old:
            for name in self._removable - used:
                fs, path = file_system(self.spark, f"{self.root}/{name}")
                fs.delete(path, True)
            self._removable &= used
            for number, _ in old:
                fs, path = file_system(self.spark, f"{self.root}/updates/{number:012d}")
                fs.delete(path, False)


def replace(keys: Sequence[str]) -> Merge:
    """Merge rule: a key's new row replaces its old one."""
    return lambda old, new: old.join(new.select(*keys), list(keys), "left_anti").unionByName(new)


def keep_latest(keys: Sequence[str], order: str) -> Merge:
    """Merge rule: of a key's rows, the one with the largest ``order`` stays."""
    def merge(old: DataFrame, new: DataFrame) -> DataFrame:
        both = old.unionByName(new)
        latest = F.max_by(F.struct(*[c for c in both.columns if c not in keys]), F.col(order))
        return both.groupBy(*keys).agg(latest.alias("_latest")).select(*keys, "_latest.*")
    return merge


def add(keys: Sequence[str], sums: Sequence[str]) -> Merge:
    """Merge rule: the columns ``sums`` of a key's rows are added."""
    return lambda old, new: (old.unionByName(new).groupBy(*keys)
                             .agg(*[F.sum(c).alias(c) for c in sums]))
