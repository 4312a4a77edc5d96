"""Give each reading the room its sensor was in when the reading arrived.

Arrival order is the ``seq`` column, shared by readings and assignments.
A reading belongs to the room of its sensor's latest valid assignment with
``seq`` not above its own (an assignment counts as earlier on a tie); its
event time plays no part, and a later move never changes an earlier
reading.  This is an as-of join, computed as one ordered scan per sensor
over the union of both inputs (see :mod:`roomtrace.operators.ordered`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomtrace.functions import encoding as E
from roomtrace.operators.ordered import forward_fill

# Dropped-reading reasons.
NO_SENSOR_ID = "no_sensor_id"
NOT_YET_ASSIGNED = "not_yet_assigned"
NEVER_ASSIGNED = "never_assigned"
UNASSIGNED = "unassigned"

# Order of the two event kinds at an equal seq: the assignment goes first.
_ASSIGNMENT, _READING = 0, 1


def attach_room(readings: DataFrame, assignments: DataFrame, at: str = "seq") -> DataFrame:
    """Add ``room_id`` to each reading: the room in force on arrival, or null.

    With another column ``at`` of both, the room in force at that time.

    ``readings`` has seq, sensor_id and any payload columns; ``assignments``
    are valid ones (seq, sensor_id, room_id).  Readings without a sensor id
    never get a room.
    """
    payload = [c for c in readings.columns if c not in ("seq", "sensor_id", "room_id")]
    own = {"seq", "sensor_id", at}
    reading_rows = readings.select(
        "seq", "sensor_id", *payload,
        F.lit(None).cast("string").alias("room_id"), F.lit(_READING).alias("_kind"))
    assignment_rows = assignments.select(
        "seq", "sensor_id",
        *[F.col(c) if c in own else F.lit(None).cast(readings.schema[c].dataType).alias(c) for c in payload],
        "room_id", F.lit(_ASSIGNMENT).alias("_kind"))
    events = reading_rows.where(F.col("sensor_id").isNotNull()).unionByName(assignment_rows)
    # room_id last: a deterministic order even if two assignments shared a seq.
    filled = forward_fill(events, ["sensor_id"], [at, "_kind", "seq", "room_id"],
                          value="room_id", out="_room")
    routed = (filled.where(F.col("_kind") == _READING)
              .select("seq", "sensor_id", *payload, F.col("_room").alias("room_id")))
    orphans = (readings.where(F.col("sensor_id").isNull())
               .select("seq", "sensor_id", *payload,
                       F.lit(None).cast("string").alias("room_id")))
    return routed.unionByName(orphans)


def with_known_rooms(assignments: DataFrame, known: DataFrame) -> DataFrame:
    """New assignments after the rooms that sensors are already in.

    known: sensor_id, room_id and the seq of the assignment that put it there.
    That room holds before anything new, and an assignment older than it
    changes nothing.  Both look-ups and routing take the result as assignments.
    """
    since = known.select("sensor_id", F.col("seq").alias("_since"))
    newer = (assignments.join(since, "sensor_id", "left")
             .where(F.col("_since").isNull() | (F.col("seq") > F.col("_since"))))
    first = known.select(F.lit(-(1 << 63)).cast("long").alias("seq"), "sensor_id", "room_id")
    return newer.select("seq", "sensor_id", "room_id").unionByName(first)


def attach_room_in_turns(readings: DataFrame, assignments: DataFrame, known: DataFrame) -> DataFrame:
    """Add ``room_id`` to readings that arrived in turns, each with the assignments of its turn.

    Both inputs have a number ``turn`` from 0.  The result is the same as if every turn
    were routed on its own from the rooms that the turns before it left: these hold before
    anything new, and an assignment older than the one behind them changes nothing.
    """
    first = known.select("seq", "sensor_id", "room_id", F.lit(-1).alias("turn"))
    moves = assignments.select("seq", "sensor_id", "room_id", "turn").unionByName(first)
    before = Window.partitionBy("sensor_id").orderBy("turn").rowsBetween(Window.unboundedPreceding, -1)
    since = (moves.groupBy("sensor_id", "turn").agg(F.max("seq").alias("_newest"))
             .select("sensor_id", "turn", F.max("_newest").over(before).alias("_since")))
    newer = (moves.join(since, ["sensor_id", "turn"])
             .where(F.col("_since").isNull() | (F.col("seq") > F.col("_since"))))
    place = F.struct("turn", "seq")
    return attach_room(readings.withColumn("_arrival", place).drop("turn"),
                       newer.select("seq", "sensor_id", "room_id", place.alias("_arrival")),
                       at="_arrival").drop("_arrival")


def routed(attached: DataFrame) -> DataFrame:
    """Readings that got a room: seq, room_id, sensor_id and the payload."""
    payload = [c for c in attached.columns if c not in ("seq", "sensor_id", "room_id")]
    return attached.where(F.col("room_id").isNotNull()).select(
        "seq", "room_id", "sensor_id", *payload)


def dropped(attached: DataFrame, assignments: DataFrame) -> DataFrame:
    """Readings without a room on arrival, with ``reason``.

    ``no_sensor_id`` when the reading names no sensor; ``not_yet_assigned``
    when the sensor is validly assigned later; ``never_assigned`` otherwise.
    """
    payload = [c for c in attached.columns if c not in ("seq", "sensor_id", "room_id")]
    first = assignments.groupBy("sensor_id").agg(F.min("seq").alias("_first_seq"))
    lost = attached.where(F.col("room_id").isNull()).drop("room_id")
    joined = lost.join(first, "sensor_id", "left")
    reason = (F.when(F.col("sensor_id").isNull(), F.lit(NO_SENSOR_ID))
              .when(F.col("_first_seq") > F.col("seq"), F.lit(NOT_YET_ASSIGNED))
              .otherwise(F.lit(NEVER_ASSIGNED)))
    return joined.select("seq", "sensor_id", *payload, reason.alias("reason"))


def recovered(attached: DataFrame, assignments: DataFrame) -> DataFrame:
    """Readings dropped because their sensor had no room yet, in the first room it was given.

    Output: seq, room_id, sensor_id and the payload.  Readings without a sensor
    id, or of sensors that were never assigned, stay dropped.
    """
    payload = [c for c in attached.columns if c not in ("seq", "sensor_id", "room_id")]
    first = assignments.groupBy("sensor_id").agg(F.min_by("room_id", F.struct("seq", "room_id")).alias("room_id"),
                                                 F.min("seq").alias("_first_seq"))
    return (attached.where(F.col("room_id").isNull()).drop("room_id").join(first, "sensor_id")
            .where(F.col("_first_seq") > F.col("seq")).select("seq", "room_id", "sensor_id", *payload))


def with_measured_room(attached: DataFrame, assignments: DataFrame) -> DataFrame:
    """Routed readings with ``measured_room``, where their sensor was when it measured.

    attached: with ts, received_at and room_id; assignments: with received_at.
    A reading without an event time, or with one after its arrival, counts as
    measured on arrival.
    """
    measured = F.when(F.col("ts") <= F.col("received_at"), F.col("ts")).otherwise(F.col("received_at"))
    rows = attached.withColumn("at", measured).withColumnRenamed("room_id", "routed_room")
    moves = assignments.withColumnRenamed("received_at", "at")
    return attach_room(rows, moves, at="at").drop("at").withColumnsRenamed(
        {"room_id": "measured_room", "routed_room": "room_id"})


def stamp_measurements(measurements: DataFrame, clock: Column | None = None) -> DataFrame:
    """Accepted measurements as readings: seq, sensor_id, ts, value.

    ``ts`` is the measurement's arrival time (``received_at``) unless another
    clock column is given, e.g. ``F.localtimestamp()`` for live requests.
    """
    ts = clock if clock is not None else F.col("received_at")
    return measurements.select("seq", "sensor_id", ts.alias("ts"), "value")


def key_by_room(routed_readings: DataFrame) -> DataFrame:
    """Routed readings as room-keyed log records: seq, key, value (bytes).

    key = room id as UTF-8; value = UTF-8 JSON of sensorId, timestamp (as the
    array [y, M, d, h, m, s, nanos], null when unknown) and value.
    """
    return routed_readings.select(
        "seq", E.utf8(F.col("room_id")).alias("key"),
        E.utf8(E.reading_payload(F.col("sensor_id"), F.col("ts"), F.col("value"))).alias("value"))


def export_lines(readings: DataFrame) -> DataFrame:
    """Readings as JSON lines: seq, line (seq, sensorId, ISO timestamp, value)."""
    return readings.select(
        "seq", E.export_line(F.col("seq"), F.col("sensor_id"), F.col("ts"),
                             F.col("value")).alias("line"))


def sensor_stints(readings: DataFrame, moves: DataFrame) -> DataFrame:
    """Per sensor, each stay in a room: from a move into the room until the
    next move, with the readings that arrived during it.

    readings: seq, sensor_id, value (accepted); moves: seq, sensor_id,
    to_room (valid assignments that change the sensor's room, see
    ``registry.sensor_moves``).  A repeat of the current room is not a move,
    so it does not start a new stay.  Output: sensor_id, room_id,
    since_seq (seq of the move), n_readings, avg_value; stays without
    readings are left out.
    """
    reading_rows = readings.where(F.col("sensor_id").isNotNull()).select(
        "seq", "sensor_id", "value", F.lit(None).cast("struct<room:string,since:bigint>")
        .alias("_stint"), F.lit(_READING).alias("_kind"))
    move_rows = moves.select(
        "seq", "sensor_id", F.lit(None).cast("double").alias("value"),
        F.struct(F.col("to_room").alias("room"), F.col("seq").alias("since")).alias("_stint"),
        F.lit(_ASSIGNMENT).alias("_kind"))
    filled = forward_fill(reading_rows.unionByName(move_rows), ["sensor_id"], ["seq", "_kind"],
                          value="_stint", out="_in")
    stays = filled.where((F.col("_kind") == _READING) & F.col("_in").isNotNull())
    return (stays.groupBy("sensor_id", F.col("_in.room").alias("room_id"),
                          F.col("_in.since").alias("since_seq"))
            .agg(F.count(F.lit(1)).alias("n_readings"), F.avg("value").alias("avg_value")))
