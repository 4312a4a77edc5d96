"""Batch jobs over a folder of input tables.

Each job takes ``(spark, folder)`` and returns a lazy DataFrame; nothing is
collected.  Inputs are read with declared schemas, so Catalyst prunes
columns and pushes filters into the Parquet scans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtrace.operators import ingest, lookups, metrics, outliers, quality, registry
from roomtrace.operators import routing as R
from roomtrace.schemas import AVERAGE_ENDPOINT, ROOM_FOR_SENSOR_ENDPOINT
from roomtrace.sources.tables import read_table


# ---------------------------------------------------------------- inputs

def readings(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted JSON readings: seq, received_at, sensor_id, ts, value."""
    return ingest.accepted(ingest.ingest_readings(read_table(spark, folder, "reading_bodies")))


def valid_assignments(spark: SparkSession, folder: str) -> DataFrame:
    """Assignments naming both a sensor and a room: seq, sensor_id, room_id."""
    return ingest.valid_assignments(read_table(spark, folder, "assignments"))


def log_records(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted room-log records."""
    return ingest.log_records(read_table(spark, folder, "room_log"))


def registry_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The room registry built from accepted room bodies: room_id, description, seq."""
    rooms = ingest.accepted(ingest.ingest_rooms(read_table(spark, folder, "room_bodies")))
    return registry.room_registry(rooms)


def intake_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct accepted measurements stamped on arrival: seq, sensor_id, ts, value."""
    valid = ingest.accepted(ingest.validate_measurements(read_table(spark, folder, "measurements")))
    return R.stamp_measurements(valid)


def _attached(spark: SparkSession, folder: str) -> DataFrame:
    parsed = readings(spark, folder).drop("received_at")
    return R.attach_room(parsed, valid_assignments(spark, folder))


def routed_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings that had a room on arrival: seq, room_id, sensor_id, ts, value."""
    return R.routed(_attached(spark, folder))


# ---------------------------------------------------------------- loaders

def ingest_measurements(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct raw measurement, parsed, with its reject reason."""
    return (ingest.validate_measurements(read_table(spark, folder, "measurements"))
            .select("seq", "sensor_id", "value", "reject_reason"))


def ingest_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Every JSON reading body typed, with its reject reason."""
    return (ingest.ingest_readings(read_table(spark, folder, "reading_bodies"))
            .select("seq", "sensor_id", "ts", "value", "reject_reason"))


def ingest_assignments(spark: SparkSession, folder: str) -> DataFrame:
    """Assignment requests that name both a sensor and a room."""
    return valid_assignments(spark, folder)


def rejected_assignments(spark: SparkSession, folder: str) -> DataFrame:
    """Assignment requests lacking a sensor or a room, with the reason."""
    return ingest.rejected(ingest.ingest_assignments(read_table(spark, folder, "assignments")))


def ingest_rooms(spark: SparkSession, folder: str) -> DataFrame:
    """Every room body as a room record, with its reject reason."""
    return ingest.ingest_rooms(read_table(spark, folder, "room_bodies"))


def unpack_room_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every log record typed, with its reject reason."""
    return (ingest.unpack_room_log(read_table(spark, folder, "room_log"))
            .drop("raw_key", "raw_value"))


# ---------------------------------------------------------------- routing

def attach_room(spark: SparkSession, folder: str) -> DataFrame:
    """Every accepted reading with the room in force on arrival (or null)."""
    return _attached(spark, folder).select("seq", "sensor_id", "ts", "value", "room_id")


def dropped_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings that had no room on arrival, with why."""
    return R.dropped(_attached(spark, folder), valid_assignments(spark, folder)).select(
        "seq", "sensor_id", "ts", "value", "reason")


def unassigned_sensors(spark: SparkSession, folder: str) -> DataFrame:
    """Sensors with dropped readings: how many, and their first valid assignment."""
    valid = valid_assignments(spark, folder)
    lost = (R.dropped(_attached(spark, folder), valid)
            .where(F.col("sensor_id").isNotNull())
            .groupBy("sensor_id").agg(F.count(F.lit(1)).alias("n_dropped")))
    first = valid.groupBy("sensor_id").agg(F.min("seq").alias("first_assigned_seq"))
    return lost.join(first, "sensor_id", "left").select(
        "sensor_id", "n_dropped", "first_assigned_seq")


def key_by_room(spark: SparkSession, folder: str) -> DataFrame:
    """Routed readings as room-keyed log records (UTF-8 key and JSON value)."""
    return R.key_by_room(routed_readings(spark, folder))


def routed_room_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Mean reading per room, each reading in the room its sensor was in on arrival."""
    return metrics.room_means(routed_readings(spark, folder), count_name="n_readings")


def routed_room_value_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each room's routed values in arrival (seq) order."""
    return metrics.value_history(routed_readings(spark, folder), ["seq"],
                                 count_name="n_readings")


def routed_running_room_average(spark: SparkSession, folder: str) -> DataFrame:
    """Each room's running mean after every routed reading."""
    rows = routed_readings(spark, folder)
    return metrics.running_means(rows, ["seq"]).select(
        "seq", "room_id", "sensor_id", "value", "n_so_far", "running_avg")


def room_sensor_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Routed readings per (room, sensor): count and mean."""
    return metrics.room_means(routed_readings(spark, folder), ("room_id", "sensor_id"),
                              count_name="n_readings").select(
        "room_id", "sensor_id", "n_readings", "avg_value")


# ---------------------------------------------------------------- log metrics

def room_averages(spark: SparkSession, folder: str) -> DataFrame:
    """All-time mean per room over the whole room-keyed log."""
    return metrics.room_means(log_records(spark, folder))


def room_value_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each room's logged values ordered by offset, then partition."""
    return metrics.value_history(log_records(spark, folder), ["offset", "partition"])


def running_room_average(spark: SparkSession, folder: str) -> DataFrame:
    """The room's running mean right after each accepted log record."""
    return metrics.running_means(log_records(spark, folder), ["offset", "partition"]).select(
        "partition", "offset", "room_id", "value", "n_so_far", "running_avg")


def average_for_room(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of every room asked for in /average requests (null and 0 without data)."""
    keys = (lookups.requests(read_table(spark, folder, "lookups"), AVERAGE_ENDPOINT)
            .select(F.col("arg").alias("room_id")).distinct())
    return metrics.means_for_keys(keys, metrics.room_means(log_records(spark, folder)))


# ---------------------------------------------------------------- registry

def current_assignments(spark: SparkSession, folder: str) -> DataFrame:
    """Current room of every validly assigned sensor."""
    return registry.current_assignments(valid_assignments(spark, folder))


def room_for_sensor(spark: SparkSession, folder: str) -> DataFrame:
    """Current room of every sensor seen anywhere, or the text unknown."""
    assignments = read_table(spark, folder, "assignments")
    asked = lookups.requests(read_table(spark, folder, "lookups"), ROOM_FOR_SENSOR_ENDPOINT)
    sensors = (readings(spark, folder).select("sensor_id")
               .unionByName(assignments.select("sensor_id"))
               .unionByName(asked.select(F.col("arg").alias("sensor_id"))))
    current = registry.current_assignments(ingest.valid_assignments(assignments))
    return registry.room_for_sensor(sensors, current)


def _referenced_rooms(spark: SparkSession, folder: str) -> DataFrame:
    return (valid_assignments(spark, folder).select("room_id")
            .unionByName(log_records(spark, folder).select("room_id")))


def lookup_rooms(spark: SparkSession, folder: str) -> DataFrame:
    """Registry record of every room that assignments or the log refer to."""
    return registry.lookup_rooms(_referenced_rooms(spark, folder), registry_rows(spark, folder))


def unregistered_rooms(spark: SparkSession, folder: str) -> DataFrame:
    """Rooms in use (assignments or log) that the registry does not hold."""
    n_assign = (valid_assignments(spark, folder).groupBy("room_id")
                .agg(F.count(F.lit(1)).alias("n_assignments")))
    n_logged = (log_records(spark, folder).groupBy("room_id")
                .agg(F.count(F.lit(1)).alias("n_records")))
    known = registry_rows(spark, folder).where(F.col("room_id").isNotNull()).select("room_id")
    return (n_assign.join(n_logged, "room_id", "full")
            .join(known, "room_id", "left_anti")
            .select("room_id",
                    F.coalesce("n_assignments", F.lit(0).cast("long")).alias("n_assignments"),
                    F.coalesce("n_records", F.lit(0).cast("long")).alias("n_records")))


def rooms_without_data(spark: SparkSession, folder: str) -> DataFrame:
    """Registered rooms without any accepted log record."""
    logged = log_records(spark, folder).select("room_id").distinct()
    return (registry_rows(spark, folder).where(F.col("room_id").isNotNull())
            .join(logged, "room_id", "left_anti").select("room_id", "description"))


def room_average_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every known room: registry description beside its all-time mean and count."""
    reg = (registry_rows(spark, folder).where(F.col("room_id").isNotNull())
           .select("room_id", "description", F.lit(True).alias("_registered")))
    means = metrics.room_means(log_records(spark, folder))
    return reg.join(means, "room_id", "full").select(
        "room_id", F.coalesce("_registered", F.lit(False)).alias("registered"), "description",
        "avg_value", F.coalesce("n_records", F.lit(0).cast("long")).alias("n_records"))


def sensor_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid assignment that changes a sensor's room, with the room it left."""
    return registry.sensor_moves(valid_assignments(spark, folder))


def vacated_rooms(spark: SparkSession, folder: str) -> DataFrame:
    """Rooms that once held sensors but now hold none."""
    return registry.vacated_rooms(valid_assignments(spark, folder))


def sensors_by_room(spark: SparkSession, folder: str) -> DataFrame:
    """Each assigned room's current sensors (empty for a vacated room)."""
    return registry.sensors_by_room(valid_assignments(spark, folder))


def room_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Latest record of each room id."""
    return registry_rows(spark, folder)


# ---------------------------------------------------------------- monitoring

def reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Refused input rows per source table and reason."""
    parts = [
        ("measurements", ingest.validate_measurements(read_table(spark, folder, "measurements"))),
        ("reading_bodies", ingest.ingest_readings(read_table(spark, folder, "reading_bodies"))),
        ("assignments", ingest.ingest_assignments(read_table(spark, folder, "assignments"))),
        ("room_bodies", ingest.ingest_rooms(read_table(spark, folder, "room_bodies"))),
        ("room_log", ingest.unpack_room_log(read_table(spark, folder, "room_log"))),
    ]
    reasons = None
    for source, df in parts:
        one = ingest.rejected(df).select(F.lit(source).alias("source"),
                                         F.col(ingest.REASON).alias("reason"))
        reasons = one if reasons is None else reasons.unionByName(one)
    return reasons.groupBy("source", "reason").agg(F.count(F.lit(1)).alias("n_rows"))


def routed_vs_log_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per room: readings routed from bodies against records found in the log."""
    routed = metrics.room_means(routed_readings(spark, folder), count_name="n_routed") \
        .withColumnRenamed("avg_value", "routed_avg")
    logged = metrics.room_means(log_records(spark, folder), count_name="n_logged") \
        .withColumnRenamed("avg_value", "logged_avg")
    zero = F.lit(0).cast("long")
    both = routed.join(logged, "room_id", "full")
    n_routed = F.coalesce("n_routed", zero)
    n_logged = F.coalesce("n_logged", zero)
    return both.select("room_id", n_routed.alias("n_routed"), n_logged.alias("n_logged"),
                       (n_logged - n_routed).alias("difference"), "routed_avg", "logged_avg")


# ---------------------------------------------------------------- look-up services

def sensor_room_lookup_service(spark: SparkSession, folder: str) -> DataFrame:
    """Every /roomForSensor request answered as of its arrival."""
    return lookups.room_for_sensor_at_request(
        read_table(spark, folder, "lookups"), valid_assignments(spark, folder))


def room_average_lookup_service(spark: SparkSession, folder: str) -> DataFrame:
    """Every /average request answered from what a 5-second poller had read."""
    return lookups.room_average_at_request(
        read_table(spark, folder, "lookups"), log_records(spark, folder), refresh_seconds=5)


def measurement_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct accepted measurements stamped on arrival."""
    return intake_readings(spark, folder)


def measurement_room_means(spark: SparkSession, folder: str) -> DataFrame:
    """Stamped measurements routed to their sensor's room on arrival, averaged per room."""
    attached = R.attach_room(intake_readings(spark, folder), valid_assignments(spark, folder))
    return metrics.room_means(R.routed(attached), count_name="n_readings")


# ---------------------------------------------------------------- data quality

def reading_arrival_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor: how far reading event times lag arrival (late and ahead clocks)."""
    return quality.arrival_lag(readings(spark, folder))


def retried_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor: accepted reading bodies and how many were client retries."""
    bodies = read_table(spark, folder, "reading_bodies")
    return quality.retried_bodies(ingest.accepted(ingest.ingest_readings(bodies, keep=["body"])))


def log_producer_retries(spark: SparkSession, folder: str) -> DataFrame:
    """Per room: log records and how many repeat the previous record of their partition."""
    unpacked = ingest.unpack_room_log(read_table(spark, folder, "room_log")).select(
        "partition", "offset", "room_id", "raw_key", "raw_value")
    return quality.producer_retries(unpacked)


def sensor_silence(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor: readings, first and last arrival and the longest gap between
    consecutive readings, to find sensors that stopped or paused reporting."""
    return quality.arrival_gaps(readings(spark, folder))


def room_activity_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Routed readings per room and hour of arrival: count, sensors and mean."""
    attached = R.attach_room(readings(spark, folder), valid_assignments(spark, folder))
    return quality.hourly_activity(R.routed(attached))


def room_registry_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Every accepted room body that changes a room's description, with the
    text it replaced, for auditing registry edits."""
    rooms = ingest.accepted(ingest.ingest_rooms(read_table(spark, folder, "room_bodies")))
    return registry.description_changes(rooms)


def sensor_stints(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor, each stay in a room between moves: readings and mean,
    to compare a moved sensor's readings before and after each move."""
    moves = registry.sensor_moves(valid_assignments(spark, folder))
    return R.sensor_stints(readings(spark, folder), moves)


def room_occupancy_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Sensors in each room after every assignment that moves a sensor in or out."""
    return registry.occupancy_timeline(valid_assignments(spark, folder))


def room_data_gaps(spark: SparkSession, folder: str, least_seconds: int = 6 * 3600) -> DataFrame:
    """Periods in which a room held sensors but logged no reading, to find rooms that went quiet."""
    assignments, log = read_table(spark, folder, "assignments"), read_table(spark, folder, "room_log")
    latest = (assignments.select(lookups.ntz_micros(F.col("received_at")).alias("at"))
              .unionByName(log.select(F.unix_micros("timestamp").alias("at"))).agg(F.max("at")).first()[0])
    return quality.data_gaps(ingest.valid_assignments(assignments, keep=["received_at"]), ingest.log_records(log),
                             latest, least_seconds)


def outlier_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings far outside their sensor's usual range or not finite, with the
    room whose mean they distort, to find faulty sensors."""
    found = outliers.outliers(readings(spark, folder).where(F.col("sensor_id").isNotNull())
                              .select("seq", "sensor_id", "value"))
    return R.attach_room(found, valid_assignments(spark, folder)).select(
        "seq", "sensor_id", "room_id", "value", "score")


def id_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Sensor and room ids that differ only in letter case or outer white
    space, which silently lose readings or split a room's mean."""
    valid, none, one = valid_assignments(spark, folder), F.lit(0).cast("long"), F.lit(1).cast("long")

    def ids(rows: DataFrame, kind: str, column: str, assigned: Column, read: Column) -> DataFrame:
        return rows.where(F.col(column).isNotNull()).select(
            F.lit(kind).alias("kind"), F.col(column).alias("id"), assigned.alias("n_assignments"),
            read.alias("n_readings"))

    return quality.id_variants(
        ids(readings(spark, folder), "sensor", "sensor_id", none, one)
        .unionByName(ids(valid, "sensor", "sensor_id", one, none))
        .unionByName(ids(valid, "room", "room_id", one, none))
        .unionByName(ids(log_records(spark, folder), "room", "room_id", none, one))
        .unionByName(ids(registry_rows(spark, folder), "room", "room_id", none, none)))
