"""Batch jobs that also write their side outputs.

Each job takes ``(spark, folder)`` plus optional output locations, writes
its tables (quarantine, exports, the room-keyed log, registries)
and returns its main result read back from the table it wrote.  Writing
the parsed input once and reading it back cuts the lineage, so the JSON
is parsed once however many outputs use it.  Output folders default to a
fresh folder under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roomtrace.operators import ingest, metrics, registry
from roomtrace.operators import routing as R
from roomtrace.session import new_run_dir
from roomtrace.sources.keyed import KeyedTable, keep_latest, replace
from roomtrace.sources.log import RoomLog, append_to_log, log_exists, read_log, run_name, with_type_header
from roomtrace.sources.tables import read_table


def _stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and read it back (a lineage cut that survives
    executor loss, unlike a local checkpoint)."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def measurement_intake(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Validate raw measurements, stamp accepted ones with their arrival time,
    export them as JSON lines and quarantine refused ones.

    Writes ``rejects`` (seq, sensor_id, received_at, reject_reason),
    ``readings_json`` (text, one JSON object per line) and ``readings``;
    returns the readings: seq, sensor_id, ts, value.
    """
    out = out or new_run_dir(spark, "measurement_intake")
    checked = _stage(ingest.validate_measurements(read_table(spark, folder, "measurements")),
                     f"{out}/checked")
    ingest.rejected(checked).drop("value").write.mode("overwrite").parquet(f"{out}/rejects")
    readings = _stage(R.stamp_measurements(ingest.accepted(checked)), f"{out}/readings")
    R.export_lines(readings).select("line").write.mode("overwrite").text(f"{out}/readings_json")
    return readings


def export_readings(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Stamped readings as JSON lines written to a text folder; returns seq, line."""
    out = out or new_run_dir(spark, "export_readings")
    readings = measurement_intake(spark, folder, out=f"{out}/intake")
    lines = _stage(R.export_lines(readings), f"{out}/lines_by_seq")
    lines.select("line").write.mode("overwrite").text(f"{out}/readings_json")
    return lines


def read_exported_readings(spark: SparkSession, path: str) -> DataFrame:
    """Read exported JSON lines back as readings (seq, sensor_id, ts, value,
    reject_reason) with the same rules as reading bodies."""
    lines = spark.read.schema("value string").text(path).withColumnRenamed("value", "body")
    parsed = lines.select(F.get_json_object("body", "$.seq").try_cast("bigint").alias("seq"),
                          "body", F.lit(None).cast("timestamp_ntz").alias("received_at"))
    return ingest.ingest_readings(parsed).drop("received_at")


def ingest_assignments(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Load assignment requests; those lacking a sensor or a room are written
    to ``rejected_assignments`` with reason ``missing_id``.  Returns the
    accepted requests: seq, sensor_id, room_id (ids exactly as sent)."""
    out = out or new_run_dir(spark, "ingest_assignments")
    checked = _stage(ingest.ingest_assignments(read_table(spark, folder, "assignments")),
                     f"{out}/checked")
    ingest.rejected(checked).write.mode("overwrite").parquet(f"{out}/rejected_assignments")
    return ingest.accepted(checked).select("seq", "sensor_id", "room_id")


def reading_routing(spark: SparkSession, folder: str, log: RoomLog | None = None,
                    out: str | None = None, name: str | None = None) -> DataFrame:
    """Parse reading bodies, route each reading to its sensor's room on
    arrival, drop unassigned readings and append room-keyed records to the log.

    Writes ``rejected_readings``, ``rejected_assignments``, ``dropped`` and
    ``routed``, and appends one log record per routed reading (all records
    of a room in one log partition) under ``name``, by default one for each
    ``out``; a run under a name that the log has adds nothing to it.  Returns
    the routed readings: seq, room_id, sensor_id, ts, value.
    """
    out = out or new_run_dir(spark, "reading_routing")
    log = log or RoomLog(path=f"{out}/room_log")
    parsed = _stage(ingest.ingest_readings(read_table(spark, folder, "reading_bodies")),
                    f"{out}/parsed_readings")
    ingest.rejected(parsed).write.mode("overwrite").parquet(f"{out}/rejected_readings")
    requests = ingest.ingest_assignments(read_table(spark, folder, "assignments"))
    ingest.rejected(requests).write.mode("overwrite").parquet(f"{out}/rejected_assignments")
    valid = ingest.valid_assignments(read_table(spark, folder, "assignments"))
    attached = _stage(R.attach_room(ingest.accepted(parsed).drop("received_at"), valid),
                      f"{out}/attached")
    R.dropped(attached, valid).write.mode("overwrite").parquet(f"{out}/dropped")
    routed = _stage(R.routed(attached), f"{out}/routed")
    append_to_log(R.key_by_room(routed), log, name or run_name(out))
    return routed


def measurement_room_averages(spark: SparkSession, folder: str, log: RoomLog | None = None,
                              out: str | None = None) -> DataFrame:
    """End to end: measurements stamped on arrival, routed to their sensor's
    room on arrival, logged by room and averaged per room.

    Writes the intake outputs, ``dropped`` and the room-keyed log records;
    returns room_id, avg_value, n_readings.
    """
    out = out or new_run_dir(spark, "measurement_room_averages")
    log = log or RoomLog(path=f"{out}/room_log")
    readings = measurement_intake(spark, folder, out=f"{out}/intake")
    valid = ingest.valid_assignments(read_table(spark, folder, "assignments"))
    attached = _stage(R.attach_room(readings, valid), f"{out}/attached")
    R.dropped(attached, valid).write.mode("overwrite").parquet(f"{out}/dropped")
    routed = R.routed(attached)
    append_to_log(R.key_by_room(routed), log, run_name(out))
    return metrics.room_means(routed, count_name="n_readings")


REGISTRY_SCHEMA = T.StructType([
    T.StructField("room_id", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("seq", T.LongType()),
])

CURRENT_SCHEMA = T.StructType([
    T.StructField("sensor_id", T.StringType()),
    T.StructField("room_id", T.StringType()),
    T.StructField("seq", T.LongType()),
])

ROOMS_NAMED_SCHEMA = T.StructType([T.StructField("room_id", T.StringType())])


def room_registry_sync(spark: SparkSession, folder: str, registry_root: str | None = None,
                       out: str | None = None) -> DataFrame:
    """Parse room bodies and merge them into the registry by id (insert or
    wholly replace; the body with the larger seq wins).

    Unreadable bodies go to ``quarantine``.  The registry is a keyed
    table (see :mod:`roomtrace.sources.keyed`) that later runs update;
    returns the new registry: room_id, description, seq.
    """
    out = out or new_run_dir(spark, "room_registry_sync")
    registry_root = registry_root or f"{out}/registry"
    parsed = _stage(ingest.ingest_rooms(read_table(spark, folder, "room_bodies")),
                    f"{out}/parsed_rooms")
    ingest.rejected(parsed).write.mode("overwrite").parquet(f"{out}/quarantine")
    table = KeyedTable(spark, registry_root, REGISTRY_SCHEMA, ["room_id"])
    table.merge(registry.room_registry(ingest.accepted(parsed)), table.append_number(),
                keep_latest(["room_id"], "seq"))
    return table.read()


def assignment_registry_sync(spark: SparkSession, folder: str, state_root: str | None = None,
                             out: str | None = None) -> DataFrame:
    """From assignment requests, keep each sensor's current room (merged by
    sensor id) and each room's current set of sensors, vacated rooms included.

    Refused requests go to ``rejected_assignments``; the current table,
    and the set of rooms ever named are keyed tables under ``state_root``.  Returns the membership: room_id, sensor_ids.
    """
    out = out or new_run_dir(spark, "assignment_registry_sync")
    state_root = state_root or f"{out}/state"
    requests = ingest.ingest_assignments(read_table(spark, folder, "assignments"))
    ingest.rejected(requests).write.mode("overwrite").parquet(f"{out}/rejected_assignments")
    valid = ingest.valid_assignments(read_table(spark, folder, "assignments"))

    current = KeyedTable(spark, f"{state_root}/current", CURRENT_SCHEMA, ["sensor_id"])
    current.merge(registry.current_assignments(valid), current.append_number(),
                  keep_latest(["sensor_id"], "seq"))
    named = KeyedTable(spark, f"{state_root}/rooms", ROOMS_NAMED_SCHEMA, ["room_id"])
    named.merge(valid.select("room_id").distinct(), named.append_number(), replace(["room_id"]))

    members = (current.read().groupBy("room_id")
               .agg(F.sort_array(F.collect_list("sensor_id")).alias("_ids")))
    membership = named.read().join(members, "room_id", "left").select(
        "room_id", F.coalesce("_ids", F.array().cast("array<string>")).alias("sensor_ids"))
    return _stage(membership, f"{out}/membership")


def republish_room_log(spark: SparkSession, folder: str, log: RoomLog | None = None,
                       out: str | None = None) -> DataFrame:
    """Copy the room-keyed log into a fresh one that a typed consumer can read to its end.

    Bad records go to ``quarantine`` with their reason; every other record is
    appended to ``log`` with its key, value and headers, the last of which names
    its type.  Returns the copied records with the partition and offset that they
    had: partition, offset, key, value, headers.
    """
    out = out or new_run_dir(spark, "republish_room_log")
    unpacked = _stage(ingest.unpack_room_log(read_table(spark, folder, "room_log"), keep=["headers"]),
                      f"{out}/unpacked")
    ingest.rejected(unpacked).select("partition", "offset", "log_time", "reject_reason", "raw_key", "raw_value",
                                     "headers").write.mode("overwrite").parquet(f"{out}/quarantine")
    records = ingest.accepted(unpacked).select(
        "partition", "offset", F.col("raw_key").alias("key"), F.col("raw_value").alias("value"),
        with_type_header(F.col("headers")).alias("headers"))
    append_to_log(records.withColumnRenamed("offset", "seq"), log or RoomLog(path=f"{out}/room_log"), run_name(out))
    return records


def backfill_dropped_readings(spark: SparkSession, folder: str, log: RoomLog | None = None,
                              out: str | None = None) -> DataFrame:
    """Credit readings that were dropped because their sensor had no room yet
    to the first room it was given, and append them to the log.

    A repair run after routing, which may be repeated: records are known by
    their ``seq``, and those that the log holds are not appended again.  (A Kafka
    log doesn't keep that number, so there each run appends.)  Returns all
    recovered readings: seq, room_id, sensor_id, ts, value.
    """
    out = out or new_run_dir(spark, "backfill_dropped_readings")
    log = log or RoomLog(path=f"{out}/room_log")
    readings = ingest.accepted(ingest.ingest_readings(read_table(spark, folder, "reading_bodies"))).drop("received_at")
    valid = ingest.valid_assignments(read_table(spark, folder, "assignments"))
    recovered = _stage(R.recovered(R.attach_room(readings, valid), valid), f"{out}/recovered")
    missing = recovered
    if log.kind == "parquet" and log_exists(spark, log):
        missing = recovered.join(read_log(spark, log).select(F.col("offset").alias("seq")), "seq", "left_anti")
    append_to_log(R.key_by_room(_stage(missing, f"{out}/appended")), log, f"backfill-{run_name(out)}")
    return recovered


def restated_room_averages(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every room's mean with late readings credited to the room their sensor
    was in when it measured, beside the mean as routed on arrival.

    Readings whose two rooms differ are written to ``moved_readings``.  Returns
    room_id, n_routed, routed_avg, n_restated, restated_avg.
    """
    out = out or new_run_dir(spark, "restated_room_averages")
    readings = ingest.accepted(ingest.ingest_readings(read_table(spark, folder, "reading_bodies")))
    valid = ingest.valid_assignments(read_table(spark, folder, "assignments"), keep=["received_at"])
    both = _stage(R.with_measured_room(R.attach_room(readings, valid.drop("received_at")), valid), f"{out}/readings")
    both.where(~F.col("room_id").eqNullSafe(F.col("measured_room"))).write.mode("overwrite").parquet(
        f"{out}/moved_readings")
    routed = metrics.room_means(R.routed(both), count_name="n_routed").withColumnRenamed("avg_value", "routed_avg")
    restated = metrics.room_means(both.where(F.col("measured_room").isNotNull()).select(
        F.col("measured_room").alias("room_id"), "value"), count_name="n_restated").withColumnRenamed(
        "avg_value", "restated_avg")
    none = F.lit(0).cast("long")
    return routed.join(restated, "room_id", "full").select(
        "room_id", F.coalesce("n_routed", none).alias("n_routed"), "routed_avg",
        F.coalesce("n_restated", none).alias("n_restated"), "restated_avg")
