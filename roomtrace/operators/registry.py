"""Room registry and sensor-to-room membership, kept as latest-row-per-key tables.

The last write wins: a sensor is in the room of its valid assignment with
the largest ``seq`` (a repeat changes nothing, there is no unassign), and a
room record is wholly replaced by its body with the largest ``seq``, even
when that body has no description.  Each is a ``max_by`` aggregation, which
Spark runs as partial and final aggregates, so a hot key never gathers in
one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomtrace.operators.ordered import forward_fill, running_totals
from roomtrace.schemas import UNKNOWN_ROOM


def current_assignments(valid: DataFrame) -> DataFrame:
    """Current room of every validly assigned sensor: sensor_id, room_id, seq."""
    latest = F.max_by(F.struct("room_id", "seq"), F.struct("seq", "room_id"))
    return (valid.groupBy("sensor_id").agg(latest.alias("_w"))
            .select("sensor_id", "_w.room_id", "_w.seq"))


def sensors_by_room(valid: DataFrame) -> DataFrame:
    """Every room named by a valid assignment with its current sensors.

    sensor_ids is sorted by code point; a vacated room has an empty array.
    """
    current = current_assignments(valid)
    members = (current.groupBy("room_id")
               .agg(F.sort_array(F.collect_list("sensor_id")).alias("_ids")))
    rooms = valid.select("room_id").distinct()
    return (rooms.join(members, "room_id", "left")
            .select("room_id", F.coalesce("_ids", F.array().cast("array<string>"))
                    .alias("sensor_ids")))


def vacated_rooms(valid: DataFrame) -> DataFrame:
    """Rooms once assigned but now no sensor's current room: room_id, n_sensors_ever."""
    ever = valid.groupBy("room_id").agg(F.count_distinct("sensor_id").alias("n_sensors_ever"))
    occupied = current_assignments(valid).select("room_id").distinct()
    return ever.join(occupied, "room_id", "left_anti")


def sensor_moves(valid: DataFrame, order: Sequence[str] = ("seq",)) -> DataFrame:
    """Valid assignments that change a sensor's room: ``order``, sensor_id, from_room, to_room.

    Assignments take effect in the order of these columns.  A sensor's first assignment is a move from null; a repeat of the
    current room is not a move.
    """
    with_prev = forward_fill(valid, ["sensor_id"], [*order, "room_id"], value="room_id",
                             out="from_room", include_current=False)
    return (with_prev.where(~F.col("from_room").eqNullSafe(F.col("room_id")))
            .select(*order, "sensor_id", "from_room", F.col("room_id").alias("to_room")))


def room_registry(rooms: DataFrame) -> DataFrame:
    """Latest record of each room id among accepted room bodies.

    rooms: seq, room_id, description.  A null id is a key of its own; a
    null description in the latest body replaces earlier text.
    """
    latest = F.max_by(F.struct("description", "seq"), F.col("seq"))
    return (rooms.groupBy("room_id").agg(latest.alias("_w"))
            .select("room_id", "_w.description", "_w.seq"))


def room_for_sensor(sensors: DataFrame, current: DataFrame) -> DataFrame:
    """Current room of each sensor in ``sensors`` (sensor_id), else the text unknown."""
    return (sensors.select("sensor_id").where(F.col("sensor_id").isNotNull()).distinct()
            .join(current.select("sensor_id", "room_id"), "sensor_id", "left")
            .select("sensor_id", F.coalesce("room_id", F.lit(UNKNOWN_ROOM)).alias("room_id")))


def lookup_rooms(keys: DataFrame, registry: DataFrame) -> DataFrame:
    """Registry record of each room id in ``keys``: room_id, found, description.

    ``found`` tells a missing room from one whose description is null.
    """
    reg = registry.where(F.col("room_id").isNotNull()).select(
        "room_id", "description", F.lit(True).alias("_found"))
    return (keys.select("room_id").where(F.col("room_id").isNotNull()).distinct()
            .join(reg, "room_id", "left")
            .select("room_id", F.coalesce("_found", F.lit(False)).alias("found"),
                    "description"))


def description_changes(rooms: DataFrame) -> DataFrame:
    """Accepted room bodies that change their room's description.

    rooms: seq, room_id, description.  Per room id (null is an id of its
    own) in seq order, a body is a change when it is the room's first or
    its description differs from the body before it (null counts as a
    value).  Output: seq, room_id, from_description, to_description, is_new.
    """
    wrapped = rooms.withColumn("_d", F.struct(F.col("description").alias("text")))
    with_prev = forward_fill(wrapped, ["room_id"], ["seq"], value="_d", out="_prev",
                             include_current=False)
    changed = F.col("_prev").isNull() | ~F.col("_prev.text").eqNullSafe(F.col("description"))
    return with_prev.where(changed).select(
        "seq", "room_id", F.col("_prev.text").alias("from_description"),
        F.col("description").alias("to_description"), F.col("_prev").isNull().alias("is_new"))


def occupancy_timeline(valid: DataFrame) -> DataFrame:
    """Sensors in each room after every move that changes it.

    Each move (see :func:`sensor_moves`) adds one sensor to the room it
    enters and removes one from the room it leaves; a running sum per room
    in seq order gives the occupancy.  Output: room_id, seq, change (+1 or
    -1), n_sensors (after the change).
    """
    moves = sensor_moves(valid)
    entered = moves.select(F.col("to_room").alias("room_id"), "seq", F.lit(1).alias("change"))
    left = moves.where(F.col("from_room").isNotNull()).select(
        F.col("from_room").alias("room_id"), "seq", F.lit(-1).alias("change"))
    changes = entered.unionByName(left)
    totals = running_totals(changes, ["room_id"], ["seq"],
                            {"n_sensors": F.col("change").cast("long")})
    return totals.select("room_id", "seq", "change", "n_sensors")
