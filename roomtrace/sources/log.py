"""The room-keyed record log: read it, and append records to it.

Two back ends share one record shape (offset, partition, topic, key, value,
timestamp, timestamp_type, headers):

* a Kafka topic, through Spark's Kafka source and sink (the connector jar
  must be on the classpath; Spark's Kafka sink delivers at least once);
* a folder of Parquet files, for environments without a broker.  Every append,
  by a job or by a micro-batch, has a name and becomes one folder of the log
  in a single step.  An append whose name is already there is left out, so
  each is in the log once however often it runs.

In both, every record of one room goes to the same log partition, chosen
from the key, and each append's records lie there in order.  Every record has
a header that names its type, which typed consumers need to read the value.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtrace import schemas
from roomtrace.sources.tables import file_system

DEFAULT_TOPIC = "room-readings"

#: Header in which consumers look for the type of a record's value, and the type of readings.
TYPE_HEADER = "__TypeId__"
READING_TYPE = "org.example.telemetry.SensorData"


@dataclass(frozen=True)
class RoomLog:
    """Where the log lives.

    kind: "parquet" (``path`` is a folder) or "kafka" (``options`` holds at
    least ``kafka.bootstrap.servers``; ``topic`` is subscribed/written).
    partitions: log partitions of a Parquet log.
    """
    kind: str = "parquet"
    path: str | None = None
    topic: str = DEFAULT_TOPIC
    partitions: int = 6
    options: dict[str, str] = field(default_factory=dict)


def log_partition(key_col, partitions: int):
    """The log partition of a record: a stable hash of its key."""
    return F.pmod(F.xxhash64(key_col), F.lit(partitions)).cast("int")


def with_type_header(headers: Column) -> Column:
    """``headers`` with one type header, which comes last; null headers count as none."""
    kind = schemas.ROOM_LOG["headers"].dataType
    others = F.filter(headers, lambda h: ~h["key"].eqNullSafe(F.lit(TYPE_HEADER)))
    own = F.array(F.struct(F.lit(TYPE_HEADER).alias("key"), F.encode(F.lit(READING_TYPE), "UTF-8").alias("value")))
    return F.concat(F.coalesce(others, F.array().cast(kind)), own.cast(kind))


def log_exists(spark: SparkSession, log: RoomLog) -> bool:
    """Whether a Parquet log has its folder yet."""
    fs, path = file_system(spark, log.path)
    return fs.exists(path)


def read_log(spark: SparkSession, log: RoomLog) -> DataFrame:
    """The whole log as a batch DataFrame, from the earliest record."""
    if log.kind == "kafka":
        return (spark.read.format("kafka").options(**log.options)
                .option("subscribe", log.topic).option("startingOffsets", "earliest")
                .option("includeHeaders", "true").load()
                .select(*[c.name for c in schemas.ROOM_LOG.fields]))
    return (spark.read.schema(schemas.ROOM_LOG).parquet(log.path)
            .select(*schemas.ROOM_LOG.fieldNames()))


def stream_log(spark: SparkSession, log: RoomLog,
               max_records_per_trigger: int | None = None,
               min_partitions: int | None = None) -> DataFrame:
    """The log as a stream, starting at the earliest record when no
    checkpoint exists; a checkpoint resumes after the last read record.

    ``max_records_per_trigger`` bounds a micro-batch; ``min_partitions``
    splits a batch's offset ranges over at least that many tasks (Kafka)."""
    if log.kind == "kafka":
        reader = (spark.readStream.format("kafka").options(**log.options)
                  .option("subscribe", log.topic).option("startingOffsets", "earliest")
                  .option("includeHeaders", "true"))
        if max_records_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", max_records_per_trigger)
        if min_partitions:
            reader = reader.option("minPartitions", min_partitions)
        return reader.load().select(*[c.name for c in schemas.ROOM_LOG.fields])
    reader = spark.readStream.schema(schemas.ROOM_LOG)
    return reader.parquet(log.path).select(*[c.name for c in schemas.ROOM_LOG.fields])


def as_log_rows(records: DataFrame, log: RoomLog) -> DataFrame:
    """Keyed records (seq, key, value and perhaps headers) in the log's record shape.

    ``seq`` becomes the offset, so a room's records keep arrival order.
    """
    headers = F.col("headers") if "headers" in records.columns else F.lit(None).cast(
        schemas.ROOM_LOG["headers"].dataType)
    return records.select(
        F.col("seq").alias("offset"), log_partition(F.col("key"), log.partitions).alias("partition"),
        F.lit(log.topic).alias("topic"), "key", "value",
        F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestamp_type"),
        with_type_header(headers).alias("headers"))


def run_name(out: str) -> str:
    """A name for the append of the run that writes its tables to ``out``."""
    return uuid.uuid5(uuid.NAMESPACE_URL, out).hex


def append_to_log(records: DataFrame, log: RoomLog, name: str) -> None:
    """Append keyed records (seq, key, value and perhaps headers); errors fail the job.

    ``name`` identifies the append among all of the log.  ``records`` are read
    twice, so store them first if they take work to make.
    """
    rows = as_log_rows(records, log)
    if log.kind == "kafka":
        (rows.repartition("key").sortWithinPartitions("key", "offset").select("key", "value", "headers")
         .write.format("kafka").options(**log.options).option("includeHeaders", "true")
         .option("topic", log.topic).save())
        return
    spark = records.sparkSession
    fs, folder = file_system(spark, f"{log.path}/append={name}")
    if fs.exists(folder):
        return
    # Readers skip folders whose names start with an underscore.
    _, new = file_system(spark, f"{log.path}/_new-{uuid.uuid4().hex}")
    (rows.repartitionByRange("partition", "offset").sortWithinPartitions("partition", "offset")
     .write.parquet(new.toString()))
    if not fs.rename(new, folder):
        raise OSError(f"append {name} to {log.path} could not be put in place")
