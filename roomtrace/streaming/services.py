"""Streaming jobs: routing, registries, averages and look-ups kept current.

Every ``start_*`` function wires a query from input streams to its sinks
and returns the running ``StreamingQuery``; checkpoints (offsets plus
state) and output tables live under ``out``.  Restarting with the same
``out`` resumes where the last run stopped: nothing is lost, nothing is
counted twice.  The ``run_*`` functions take ``(spark, folder)``, run the
stream over a folder of input tables until it has consumed everything
available, and return the final result as a DataFrame read from the sink.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from roomtrace import schemas
from roomtrace.operators import ingest, lookups, metrics, registry
from roomtrace.operators import routing as R
from roomtrace.session import new_run_dir
from roomtrace.sources.keyed import KeyedTable, add, keep_latest
from roomtrace.sources.log import RoomLog, append_to_log, read_log, run_name, stream_log
from roomtrace.sources.tables import stored, stream_table, temporary_tables
from roomtrace.streaming import sinks

# How often the log consumer refreshes the averages.
REFRESH = "5 seconds"

# Files of each input that one micro-batch routes in turn.
FILES_IN_TURN = 256

ROUTED_SCHEMA = schemas.ROUTED
DROPPED_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("sensor_id", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()), T.StructField("value", T.DoubleType()),
    T.StructField("reason", T.StringType()),
])
TOTALS_SCHEMA = T.StructType([
    T.StructField("room_id", T.StringType()), T.StructField("total", T.DoubleType()),
    T.StructField("n", T.LongType()),
])
POLLS_SCHEMA = T.StructType([
    T.StructField("room_id", T.StringType()), T.StructField("poll", T.LongType()),
    T.StructField("total", T.DoubleType()), T.StructField("n", T.LongType()),
])
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
    T.StructField("log_time", T.TimestampType()), T.StructField("reject_reason", T.StringType()),
    T.StructField("raw_key", T.BinaryType()), T.StructField("raw_value", T.BinaryType()),
])
AUDIT_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()), T.StructField("n_records", T.LongType()),
])
CURRENT_SCHEMA = T.StructType([
    T.StructField("sensor_id", T.StringType()), T.StructField("room_id", T.StringType()),
    T.StructField("seq", T.LongType()),
])
MEMBERSHIP_SCHEMA = T.StructType([
    T.StructField("room_id", T.StringType()),
    T.StructField("sensor_ids", T.ArrayType(T.StringType())),
])
REGISTRY_SCHEMA = T.StructType([
    T.StructField("room_id", T.StringType()), T.StructField("description", T.StringType()),
    T.StructField("seq", T.LongType()),
])
READING_SCHEMA = schemas.READING
RUNNING_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
    T.StructField("room_id", T.StringType()), T.StructField("value", T.DoubleType()),
    T.StructField("n_so_far", T.LongType()), T.StructField("running_avg", T.DoubleType()),
])
HISTORY_SCHEMA = T.StructType([
    T.StructField("room_id", T.StringType()), T.StructField("offset", T.LongType()),
    T.StructField("partition", T.IntegerType()), T.StructField("value", T.DoubleType()),
])
SENSOR_LOOKUP_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("sensor_id", T.StringType()),
    T.StructField("room_id", T.StringType()),
])
AVERAGE_LOOKUP_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("room_id", T.StringType()),
    T.StructField("avg_value", T.DoubleType()), T.StructField("n_records", T.LongType()),
])


def _trigger(once: bool, refresh: str | None = None) -> dict:
    return {"availableNow": True} if once else {"processingTime": refresh or REFRESH}


def _finish(query: StreamingQuery, once: bool) -> None:
    """Wait until a query has consumed all available input, then stop it."""
    if once:
        query.awaitTermination()
    else:
        query.processAllAvailable()
        query.stop()
    if query.exception() is not None:
        raise query.exception()


def _totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("room_id").agg(F.sum("value").alias("total"), F.count(F.lit(1)).alias("n"))


def _totals_table(spark: SparkSession, out: str) -> KeyedTable:
    return KeyedTable(spark, f"{out}/totals", TOTALS_SCHEMA, ["room_id"])


def _averages(totals: DataFrame) -> DataFrame:
    return totals.select("room_id", (F.col("total") / F.col("n")).alias("avg_value"),
                         F.col("n").alias("n_records"))


def averages(spark: SparkSession, out: str) -> DataFrame:
    """room_id, avg_value and n_records as last kept by a service that writes to ``out``."""
    return _averages(_totals_table(spark, out).read())


# ------------------------------------------------------------------ input streams

def _together(streams: dict[str, DataFrame]) -> DataFrame:
    """One stream of the rows of all, each in a column named for its stream."""
    kinds = {name: rows.schema for name, rows in streams.items()}
    union = None
    for own, rows in streams.items():
        part = rows.select(*[(F.struct(*rows.columns) if name == own else F.lit(None).cast(kind)).alias(name)
                             for name, kind in kinds.items()])
        union = part if union is None else union.unionByName(part)
    return union


def _of(events: DataFrame, name: str) -> DataFrame:
    """The rows that came from one stream of `_together`."""
    return events.where(F.col(name).isNotNull()).select(f"{name}.*")


def _with_file(rows: DataFrame) -> DataFrame:
    """Add ``file``, which sorts as a stream takes its files."""
    return rows.withColumn("file", F.struct("_metadata.file_modification_time", "_metadata.file_path"))


def _with_turn(rows: DataFrame) -> DataFrame:
    """``turn`` in place of ``file``: the file's number among those that have rows, from 0."""
    turns = (rows.select("file").distinct()
             .withColumn("turn", F.row_number().over(Window.orderBy("file")) - 1))
    return rows.join(F.broadcast(turns), "file").drop("file")


def reading_stream(spark: SparkSession, folder: str, max_files: int | None = None,
                   with_file: bool = False) -> DataFrame:
    """Typed readings with reject reasons, as a stream."""
    bodies = stream_table(spark, folder, "reading_bodies", max_files)
    if with_file:
        return ingest.ingest_readings(_with_file(bodies), keep=["seq", "received_at", "file"])
    return ingest.ingest_readings(bodies)


def assignment_stream(spark: SparkSession, folder: str, max_files: int | None = None,
                      with_file: bool = False) -> DataFrame:
    """Valid assignments (seq, sensor_id, room_id), as a stream."""
    requests = stream_table(spark, folder, "assignments", max_files)
    if with_file:
        return ingest.valid_assignments(_with_file(requests), keep=["file"])
    return ingest.valid_assignments(requests)


def log_stream(spark: SparkSession, folder: str | None, max_files: int | None = None,
               log: RoomLog | None = None) -> DataFrame:
    """Room-log records as a stream, read from the earliest record: from
    ``log`` (a Kafka topic or a Parquet log folder) when given, else from
    the folder's ``room_log`` table."""
    if log is not None:
        return stream_log(spark, log)
    return stream_table(spark, folder, "room_log", max_files)


# ------------------------------------------------------------------ routing

def _start_routing(spark: SparkSession, folder: str, out: str, write: Callable[[DataFrame, int], None],
                   once: bool, max_files: int | None = None, in_turn: bool = False) -> StreamingQuery:
    """Give ``write`` every accepted reading with its room on arrival (null if none), batch by batch.

    Every sensor's room is stored in ``sensor_rooms`` under ``out`` and never
    expires.  A micro-batch starts from these rooms, is routed like a table, and
    leaves the new ones; run again after a failure, it starts from the same.

    With ``in_turn``, the files of a micro-batch are routed as if they had come one
    by one: the first of readings with the first of assignments, and so on.
    """
    events = _together({
        "reading": ingest.accepted(reading_stream(spark, folder, max_files, with_file=in_turn)).drop("received_at"),
        "move": assignment_stream(spark, folder, max_files, with_file=in_turn)})
    rooms = KeyedTable(spark, f"{out}/sensor_rooms", CURRENT_SCHEMA, ["sensor_id"])

    def process(batch: DataFrame, batch_id: int) -> None:
        with temporary_tables(spark):
            batch = stored(batch, "routing-batch")
            readings, moves = _of(batch, "reading"), _of(batch, "move")
            sensors = readings.select("sensor_id").unionByName(moves.select("sensor_id")).distinct()
            known = rooms.read(batch_id, near=sensors).join(sensors, "sensor_id", "left_semi")
            if in_turn:
                attached = R.attach_room_in_turns(_with_turn(readings), _with_turn(moves), known)
            else:
                attached = R.attach_room(readings, R.with_known_rooms(moves, known))
            write(stored(attached, "routed-batch"), batch_id)
            rooms.merge(registry.current_assignments(moves), batch_id, keep_latest(["sensor_id"], "seq"))

    return (events.writeStream.foreachBatch(process)
            .option("checkpointLocation", f"{out}/checkpoint/router")
            .trigger(**_trigger(once)).start())


def start_router(spark: SparkSession, folder: str, out: str, once: bool = True,
                 max_files: int | None = None, log: RoomLog | None = None,
                 in_turn: bool = False) -> StreamingQuery:
    """Route readings as they arrive, the files of a micro-batch together or ``in_turn``.

    Per micro-batch, writes ``routed`` and ``dropped`` under ``out`` and one
    room-keyed record per routed reading to the log (``log``, by default a
    Parquet log at ``out/room_log``); a batch that runs again adds nothing.
    """
    log = log or RoomLog(path=f"{out}/room_log")

    def write(attached: DataFrame, batch_id: int) -> None:
        routed = attached.where(F.col("room_id").isNotNull()).select(*ROUTED_SCHEMA.fieldNames())
        sinks.append_batch(routed, f"{out}/routed", batch_id)
        append_to_log(R.key_by_room(routed), log, f"{run_name(out)}-{batch_id:012d}")
        reason = F.when(F.col("sensor_id").isNull(), F.lit(R.NO_SENSOR_ID)) \
            .otherwise(F.lit(R.UNASSIGNED))
        sinks.append_batch(attached.where(F.col("room_id").isNull())
                           .select("seq", "sensor_id", "ts", "value", reason.alias("reason")),
                           f"{out}/dropped", batch_id)

    return _start_routing(spark, folder, out, write, once, max_files, in_turn)


def run_stream_attach_room(spark: SparkSession, folder: str, out: str | None = None,
                           max_files: int | None = None, in_turn: bool = False) -> DataFrame:
    """Routed readings (seq, room_id, sensor_id, ts, value) from the streaming router."""
    out = out or new_run_dir(spark, "stream_attach_room")
    _finish(start_router(spark, folder, out, max_files=max_files, in_turn=in_turn), once=True)
    return sinks.read_appended(spark, f"{out}/routed", ROUTED_SCHEMA)


def run_stream_attach_room_unordered(spark: SparkSession, folder: str,
                                     out: str | None = None) -> DataFrame:
    """Streaming router that takes one input file after the other, in whatever
    order they arrive: a reading gets the room of the newest assignment that
    had arrived when its file's turn came (an older, late assignment changes
    nothing).  A micro-batch routes many files in turn, as each has a fixed cost."""
    return run_stream_attach_room(spark, folder, out=out, max_files=FILES_IN_TURN, in_turn=True)


def run_stream_dropped_readings(spark: SparkSession, folder: str,
                                out: str | None = None) -> DataFrame:
    """Readings the streaming router dropped: seq, sensor_id, ts, value, reason."""
    out = out or new_run_dir(spark, "stream_dropped_readings")
    _finish(start_router(spark, folder, out), once=True)
    return sinks.read_appended(spark, f"{out}/dropped", DROPPED_SCHEMA)


def run_resume_reading_routing(spark: SparkSession, folder: str,
                               out: str | None = None) -> DataFrame:
    """Run the streaming router, stop it, and start it again from its
    checkpoint: the second run resumes from the stored sensor rooms and input
    positions, so the output holds every routed reading exactly once."""
    out = out or new_run_dir(spark, "resume_reading_routing")
    for _ in range(2):
        _finish(start_router(spark, folder, out), once=True)
    return sinks.read_appended(spark, f"{out}/routed", ROUTED_SCHEMA)


def run_stream_publish_room_log(spark: SparkSession, folder: str,
                                out: str | None = None) -> DataFrame:
    """Records the streaming router appended to the log: seq, key, value."""
    out = out or new_run_dir(spark, "stream_publish_room_log")
    log = RoomLog(path=f"{out}/room_log")
    _finish(start_router(spark, folder, out, log=log), once=True)
    return read_log(spark, log).select(F.col("offset").alias("seq"), "key", "value")


def start_routed_room_averages(spark: SparkSession, folder: str, out: str,
                               once: bool = True) -> StreamingQuery:
    """Route readings and keep every room's all-time mean."""
    table = _totals_table(spark, out)

    def write(attached: DataFrame, batch_id: int) -> None:
        table.merge(_totals(attached.where(F.col("room_id").isNotNull())), batch_id,
                    add(["room_id"], ["total", "n"]))

    return _start_routing(spark, folder, out, write, once)


def run_stream_routed_room_averages(spark: SparkSession, folder: str,
                                    out: str | None = None) -> DataFrame:
    """room_id, avg_value, n_readings kept by the streaming router."""
    out = out or new_run_dir(spark, "stream_routed_room_averages")
    _finish(start_routed_room_averages(spark, folder, out), once=True)
    return averages(spark, out).withColumnRenamed("n_records", "n_readings")


# ------------------------------------------------------------------ log consumer

def start_room_average_service(spark: SparkSession, folder: str, out: str,
                               once: bool = False, refresh: str = REFRESH,
        log: RoomLog | None = None) -> StreamingQuery:
    """Consume the room-keyed log from its start and keep every room's mean.

    Per micro-batch: the audit row (records read), the quarantine of bad
    records (with reason and raw bytes) and the per-room (total, count)
    table, to which the batch's totals are added.
    All three are keyed by batch id, so a replayed batch is written once.
    """
    raw, table = log_stream(spark, folder, log=log), _totals_table(spark, out)

    def write(batch: DataFrame, batch_id: int) -> None:
        unpacked = ingest.unpack_room_log(batch).persist()
        n = unpacked.count()
        if n:
            sinks.append_batch(spark.createDataFrame([(n,)], "n_records long"),
                               f"{out}/audit", batch_id)
        sinks.append_batch(ingest.rejected(unpacked).select(*QUARANTINE_SCHEMA.fieldNames()),
                           f"{out}/quarantine", batch_id)
        table.merge(_totals(ingest.accepted(unpacked)), batch_id, add(["room_id"], ["total", "n"]))
        unpacked.unpersist()

    return (raw.writeStream.foreachBatch(write)
            .option("checkpointLocation", f"{out}/checkpoint/consumer")
            .trigger(**_trigger(once, refresh)).start())


def room_average_service_tables(spark: SparkSession, out: str) -> dict[str, DataFrame]:
    """The service's tables: averages, quarantine and audit."""
    return {
        "averages": averages(spark, out),
        "quarantine": sinks.read_appended(spark, f"{out}/quarantine", QUARANTINE_SCHEMA),
        "audit": sinks.read_appended(spark, f"{out}/audit", AUDIT_SCHEMA),
    }


def run_room_average_service(spark: SparkSession, folder: str,
                             out: str | None = None) -> DataFrame:
    """Every room's all-time mean as kept by the 5-second log consumer."""
    out = out or new_run_dir(spark, "room_average_service")
    _finish(start_room_average_service(spark, folder, out), once=False)
    return room_average_service_tables(spark, out)["averages"]


def run_batch_record_counts(spark: SparkSession, folder: str,
                            out: str | None = None) -> DataFrame:
    """Records read per micro-batch of the log consumer: batch_id, n_records."""
    out = out or new_run_dir(spark, "batch_record_counts")
    _finish(start_room_average_service(spark, folder, out), once=False)
    return room_average_service_tables(spark, out)["audit"]


def run_stream_quarantine_room_log(spark: SparkSession, folder: str,
                                   out: str | None = None) -> DataFrame:
    """Bad log records diverted by the consumer, with reason and raw bytes."""
    out = out or new_run_dir(spark, "stream_quarantine_room_log")
    _finish(start_room_average_service(spark, folder, out), once=False)
    return room_average_service_tables(spark, out)["quarantine"]


def run_resume_room_averages(spark: SparkSession, folder: str,
                             out: str | None = None) -> DataFrame:
    """Incremental refresh: each run reads only records added since the last
    one (stored read positions) and adds them to the stored totals."""
    out = out or new_run_dir(spark, "resume_room_averages")
    for _ in range(2):
        _finish(start_room_average_service(spark, folder, out, once=True), once=True)
    return room_average_service_tables(spark, out)["averages"]


def start_stream_room_averages(spark: SparkSession, folder: str, out: str,
                               once: bool = False, refresh: str = REFRESH,
        log: RoomLog | None = None) -> StreamingQuery:
    """Keep every room's all-time mean from the log stream, and nothing else."""
    raw, table = log_stream(spark, folder, log=log), _totals_table(spark, out)

    def write(batch: DataFrame, batch_id: int) -> None:
        table.merge(_totals(ingest.log_records(batch)), batch_id, add(["room_id"], ["total", "n"]))

    return (raw.writeStream.foreachBatch(write)
            .option("checkpointLocation", f"{out}/checkpoint/averages")
            .trigger(**_trigger(once, refresh)).start())


def run_stream_room_averages(spark: SparkSession, folder: str,
                             out: str | None = None) -> DataFrame:
    out = out or new_run_dir(spark, "stream_room_averages")
    _finish(start_stream_room_averages(spark, folder, out), once=False)
    return averages(spark, out)


def start_stream_running_room_average(spark: SparkSession, folder: str, out: str,
                                      once: bool = True,
        log: RoomLog | None = None) -> StreamingQuery:
    """For every accepted log record, the room's count and mean right after it."""
    raw, table = log_stream(spark, folder, log=log), _totals_table(spark, out)

    def write(batch: DataFrame, batch_id: int) -> None:
        with temporary_tables(spark):
            records = stored(ingest.log_records(batch), "log-batch")
            known = table.read(batch_id, near=records).join(records.select("room_id").distinct(), "room_id",
                                                            "left_semi")
            running = metrics.running_means(records, ["offset", "partition"], known=known)
            sinks.append_batch(running.select(*RUNNING_SCHEMA.fieldNames()), f"{out}/running", batch_id)
            table.merge(_totals(records), batch_id, add(["room_id"], ["total", "n"]))

    return (raw.writeStream.foreachBatch(write)
            .option("checkpointLocation", f"{out}/checkpoint/running")
            .trigger(**_trigger(once)).start())


def run_stream_running_room_average(spark: SparkSession, folder: str,
                                    out: str | None = None) -> DataFrame:
    out = out or new_run_dir(spark, "stream_running_room_average")
    _finish(start_stream_running_room_average(spark, folder, out), once=True)
    return sinks.read_appended(spark, f"{out}/running", RUNNING_SCHEMA)


def start_stream_room_value_history(spark: SparkSession, folder: str, out: str,
                                    once: bool = True,
        log: RoomLog | None = None) -> StreamingQuery:
    """Append each accepted record's (room, offset, partition, value) to the
    history table; the table is the per-room state and survives restarts."""
    good = ingest.accepted(ingest.unpack_room_log(log_stream(spark, folder, log=log)))
    rows = good.select(*HISTORY_SCHEMA.fieldNames())

    def write(batch: DataFrame, batch_id: int) -> None:
        sinks.append_batch(batch, f"{out}/history", batch_id)

    return (rows.writeStream.foreachBatch(write)
            .option("checkpointLocation", f"{out}/checkpoint/history")
            .trigger(**_trigger(once)).start())


def run_stream_room_value_history(spark: SparkSession, folder: str,
                                  out: str | None = None) -> DataFrame:
    """Each room's values in log order, from the streamed history table."""
    out = out or new_run_dir(spark, "stream_room_value_history")
    _finish(start_stream_room_value_history(spark, folder, out), once=True)
    history = sinks.read_appended(spark, f"{out}/history", HISTORY_SCHEMA)
    return metrics.value_history(history, ["offset", "partition"])


# ------------------------------------------------------------------ registries

def start_stream_current_assignments(spark: SparkSession, folder: str, out: str,
                                     once: bool = True) -> StreamingQuery:
    """Keep each sensor's current room; a late, older assignment never wins."""
    table = KeyedTable(spark, f"{out}/current", CURRENT_SCHEMA, ["sensor_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        table.merge(registry.current_assignments(batch), batch_id, keep_latest(["sensor_id"], "seq"))

    return (assignment_stream(spark, folder).writeStream.foreachBatch(write)
            .option("checkpointLocation", f"{out}/checkpoint/current")
            .trigger(**_trigger(once)).start())


def run_stream_current_assignments(spark: SparkSession, folder: str,
                                   out: str | None = None) -> DataFrame:
    out = out or new_run_dir(spark, "stream_current_assignments")
    _finish(start_stream_current_assignments(spark, folder, out), once=True)
    return KeyedTable(spark, f"{out}/current", CURRENT_SCHEMA, ["sensor_id"]).read()


def start_stream_sensors_by_room(spark: SparkSession, folder: str, out: str,
                                 once: bool = True) -> StreamingQuery:
    """Keep each room's current sensors as assignments stream in.

    Per micro-batch, each sensor that moved leaves its old room's set and joins
    the new one's; a room stays when its last sensor has left.
    """
    valid = assignment_stream(spark, folder)
    current = KeyedTable(spark, f"{out}/current", CURRENT_SCHEMA, ["sensor_id"])
    members = KeyedTable(spark, f"{out}/membership", MEMBERSHIP_SCHEMA, ["room_id"])

    def change(old: DataFrame, new: DataFrame) -> DataFrame:
        none = F.array().cast("array<string>")
        stay = F.array_except(F.coalesce("sensor_ids", none), F.col("left"))
        return old.join(new, "room_id", "full").select("room_id", F.when(
            F.col("left").isNull(), F.col("sensor_ids")).otherwise(
            F.sort_array(F.array_union(stay, "joined"))).alias("sensor_ids"))

    def write(batch: DataFrame, batch_id: int) -> None:
        with temporary_tables(spark):
            moves = stored(batch, "moves-batch")
            latest = registry.current_assignments(moves)
            known = current.read(batch_id, near=latest).select(
                "sensor_id", F.col("room_id").alias("old"), F.col("seq").alias("since"))
            moved = stored(latest.join(known, "sensor_id", "left").where(
                F.col("since").isNull() | (F.col("seq") > F.col("since"))), "moved-batch")
            passed = moves.select("room_id", F.lit(None).cast("string").alias("out"),
                                  F.lit(None).cast("string").alias("in"))
            left = moved.where(F.col("old").isNotNull()).select(
                F.col("old").alias("room_id"), F.col("sensor_id").alias("out"), F.lit(None).cast("string").alias("in"))
            joined = moved.select("room_id", F.lit(None).cast("string").alias("out"), F.col("sensor_id").alias("in"))
            changes = (passed.unionByName(left).unionByName(joined).groupBy("room_id")
                       .agg(F.collect_set("out").alias("left"), F.collect_set("in").alias("joined")))
            members.merge(changes, batch_id, change)
            current.merge(latest, batch_id, keep_latest(["sensor_id"], "seq"))

    return (valid.writeStream.foreachBatch(write)
            .option("checkpointLocation", f"{out}/checkpoint/membership")
            .trigger(**_trigger(once)).start())


def run_stream_sensors_by_room(spark: SparkSession, folder: str,
                               out: str | None = None) -> DataFrame:
    out = out or new_run_dir(spark, "stream_sensors_by_room")
    _finish(start_stream_sensors_by_room(spark, folder, out), once=True)
    return KeyedTable(spark, f"{out}/membership", MEMBERSHIP_SCHEMA, ["room_id"]).read()


def start_stream_room_registry(spark: SparkSession, folder: str, out: str,
                               once: bool = True) -> StreamingQuery:
    """Keep the room registry current: unreadable bodies go to the
    quarantine, accepted ones insert or wholly replace their room by id."""
    bodies = stream_table(spark, folder, "room_bodies")
    table = KeyedTable(spark, f"{out}/registry", REGISTRY_SCHEMA, ["room_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = ingest.ingest_rooms(batch).persist()
        sinks.append_batch(ingest.rejected(parsed), f"{out}/quarantine", batch_id)
        updates = registry.room_registry(ingest.accepted(parsed))
        table.merge(updates, batch_id, keep_latest(["room_id"], "seq"))
        parsed.unpersist()

    return (bodies.writeStream.foreachBatch(write)
            .option("checkpointLocation", f"{out}/checkpoint/registry")
            .trigger(**_trigger(once)).start())


def run_stream_room_registry(spark: SparkSession, folder: str,
                             out: str | None = None) -> DataFrame:
    out = out or new_run_dir(spark, "stream_room_registry")
    _finish(start_stream_room_registry(spark, folder, out), once=True)
    return KeyedTable(spark, f"{out}/registry", REGISTRY_SCHEMA, ["room_id"]).read()


# ------------------------------------------------------------------ intake

def start_stream_measurement_intake(spark: SparkSession, folder: str, out: str,
                                    once: bool = True) -> StreamingQuery:
    """Validate and stamp measurements as they stream in.

    Requests are shipped at least once, and copies share their ``seq``: each is
    emitted once, even across micro-batches, whose state is the numbers seen.  Per batch the
    readings, their JSON lines and the refused rows are appended.
    """
    raw = stream_table(spark, folder, "measurements")
    checked = ingest.validate_measurements(raw, same=["seq"])

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        readings = R.stamp_measurements(ingest.accepted(batch))
        sinks.append_batch(readings, f"{out}/readings", batch_id)
        sinks.append_batch(R.export_lines(readings).select("line"), f"{out}/lines", batch_id)
        sinks.append_batch(ingest.rejected(batch).drop("value"), f"{out}/rejects", batch_id)
        batch.unpersist()

    return (checked.writeStream.foreachBatch(write)
            .option("checkpointLocation", f"{out}/checkpoint/intake")
            .trigger(**_trigger(once)).start())


def run_stream_measurement_intake(spark: SparkSession, folder: str,
                                  out: str | None = None) -> DataFrame:
    out = out or new_run_dir(spark, "stream_measurement_intake")
    _finish(start_stream_measurement_intake(spark, folder, out), once=True)
    return sinks.read_appended(spark, f"{out}/readings", READING_SCHEMA)


# ------------------------------------------------------------------ look-ups

def start_stream_sensor_room_lookups(spark: SparkSession, folder: str, out: str,
                                     once: bool = True) -> StreamingQuery:
    """Answer /roomForSensor requests as they stream in, against assignments
    streaming alongside: the room of the sensor's latest assignment with a
    smaller seq, else unknown."""
    events = _together({"ask": stream_table(spark, folder, "lookups"),
                        "move": assignment_stream(spark, folder)})
    rooms = KeyedTable(spark, f"{out}/sensor_rooms", CURRENT_SCHEMA, ["sensor_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        with temporary_tables(spark):
            batch = stored(batch, "lookup-batch")
            asks, moves = _of(batch, "ask"), _of(batch, "move")
            sensors = (lookups.requests(asks, schemas.ROOM_FOR_SENSOR_ENDPOINT)
                       .select(F.col("arg").alias("sensor_id")).unionByName(moves.select("sensor_id")).distinct())
            known = rooms.read(batch_id, near=sensors).join(sensors, "sensor_id", "left_semi")
            answers = lookups.room_for_sensor_at_request(asks, R.with_known_rooms(moves, known))
            sinks.append_batch(answers, f"{out}/answers", batch_id)
            rooms.merge(registry.current_assignments(moves), batch_id, keep_latest(["sensor_id"], "seq"))

    return (events.writeStream.foreachBatch(write)
            .option("checkpointLocation", f"{out}/checkpoint/sensor_lookups")
            .trigger(**_trigger(once)).start())


def run_stream_sensor_room_lookups(spark: SparkSession, folder: str,
                                   out: str | None = None) -> DataFrame:
    out = out or new_run_dir(spark, "stream_sensor_room_lookups")
    _finish(start_stream_sensor_room_lookups(spark, folder, out), once=True)
    return sinks.read_appended(spark, f"{out}/answers", SENSOR_LOOKUP_SCHEMA)


def start_stream_room_average_lookups(spark: SparkSession, folder: str, out: str,
                                      once: bool = True, refresh_seconds: int = 5,
                                      log: RoomLog | None = None) -> StreamingQuery:
    """Answer /average requests as they stream in from what a consumer polling
    every ``refresh_seconds`` had read when each was made.

    Every room's totals are kept by poll, so a request that comes in after
    newer records is answered without them.
    """
    events = _together({"ask": stream_table(spark, folder, "lookups"), "record": log_stream(spark, folder, log=log)})
    table = KeyedTable(spark, f"{out}/polls", POLLS_SCHEMA, ["room_id", "poll"], bucket_by=["room_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        with temporary_tables(spark):
            batch = stored(batch, "lookup-batch")
            polls = lookups.poll_totals(ingest.log_records(_of(batch, "record")), refresh_seconds)
            table.merge(polls, batch_id, add(["room_id", "poll"], ["total", "n"]))
            asks = _of(batch, "ask")
            rooms = (lookups.requests(asks, schemas.AVERAGE_ENDPOINT)
                     .select(F.col("arg").alias("room_id")).distinct())
            known = table.read(batch_id + 1, near=rooms).join(rooms, "room_id", "left_semi")
            sinks.append_batch(lookups.average_at_request(asks, known, refresh_seconds), f"{out}/answers", batch_id)

    return (events.writeStream.foreachBatch(write)
            .option("checkpointLocation", f"{out}/checkpoint/average_lookups")
            .trigger(**_trigger(once)).start())


def run_stream_room_average_lookups(spark: SparkSession, folder: str,
                                    out: str | None = None) -> DataFrame:
    out = out or new_run_dir(spark, "stream_room_average_lookups")
    _finish(start_stream_room_average_lookups(spark, folder, out), once=True)
    return sinks.read_appended(spark, f"{out}/answers", AVERAGE_LOOKUP_SCHEMA)
