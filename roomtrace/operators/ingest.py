"""Load raw request and log tables into typed rows with reject reasons.

Each loader keeps every input row and adds ``reject_reason`` (null for an
accepted row), so one pass yields both the good rows and the quarantine;
``accepted`` and ``rejected`` split the result.  Ids are kept exactly as
sent: never trimmed, never case-folded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtrace.functions import parsing as P

REASON = "reject_reason"

# Reject reasons, in the order they are checked.
NULL_KEY = "null_key"
NULL_PAYLOAD = "null_payload"
MALFORMED_JSON = "malformed_json"
BAD_TIMESTAMP = "bad_timestamp"
BAD_VALUE = "bad_value"
MISSING_ID = "missing_id"


def parsed_once(df: DataFrame) -> DataFrame:
    """Pass rows through a one-row generator so later filters stay above it.

    Catalyst pushes a filter below a projection by inlining the projected
    expressions; on a parsed row that would copy the whole JSON parse into
    the filter once per reference.  A filter on a generator's output cannot
    move below the generator, so the parse runs once per row.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))


def accepted(df: DataFrame) -> DataFrame:
    """Rows without a reject reason, without the reason column."""
    return df.where(F.col(REASON).isNull()).drop(REASON)


def rejected(df: DataFrame) -> DataFrame:
    """Rows with a reject reason."""
    return df.where(F.col(REASON).isNotNull())


def validate_measurements(measurements: DataFrame, same: list[str] | None = None) -> DataFrame:
    """Raw measurements as seq, sensor_id, received_at, value, reject_reason.

    Rows that are equal in the columns ``same``, by default in all, are one measurement.  The value text is accepted
    when, ignoring surrounding white space, it reads as a number, NaN,
    Infinity, -Infinity or inf (any case).  Reasons: ``missing_id`` for a
    null id (checked first), else ``bad_value``.
    """
    distinct = measurements.select("seq", "id", "value", "received_at").dropDuplicates(same)
    ok = P.measurement_accepted(F.col("value"))
    reason = (F.when(F.col("id").isNull(), F.lit(MISSING_ID))
              .when(~ok, F.lit(BAD_VALUE)))
    return distinct.select(
        "seq", F.col("id").alias("sensor_id"), "received_at",
        F.when(reason.isNull(), P.measurement_value(F.col("value"))).alias("value"),
        reason.alias(REASON))


def _reading_fields(df: DataFrame, text: Column, keep: list[str],
                    extra_reasons: list[tuple[Column, str]]) -> DataFrame:
    """Parse a JSON reading held in ``text`` into sensor_id, ts, value, reason.

    ``extra_reasons`` are (condition, reason) checks that come before the
    JSON checks (for example a null log key).  The JSON is read once, in one
    pass, and each field is converted from its text.
    """
    pre = [c.alias(f"_pre{i}") for i, (c, _) in enumerate(extra_reasons)]
    pre_names = [f"_pre{i}" for i in range(len(pre))]
    staged = df.select(*keep, *pre, text.alias("_text"))
    staged = staged.select(*keep, *pre_names, "_text",
                           P.parse_json_object(F.col("_text"), P.READING_JSON).alias("_j"))
    raw = staged.select(
        *keep, *pre_names,
        F.col("_text").isNull().alias("_null"),
        P.is_json_object(F.col("_text"), F.col("_j")).alias("_obj"),
        F.col("_j.sensorId").alias("_sensor"), F.col("_j.timestamp").alias("_t"),
        P.timestamp_parts(F.col("_j.timestamp"), F.col("_text")).alias("_t_parts"),
        F.col("_j.value").alias("_v"))
    ts, ts_present = P.reading_timestamp(F.col("_t"), F.col("_t_parts"))
    value, value_bad = P.reading_value(F.col("_v"))
    typed = raw.select(
        *keep, *pre_names, "_null", "_obj", "_sensor",
        ts.alias("_ts"), ts_present.alias("_ts_present"), value.alias("_value"),
        value_bad.alias("_value_bad"))
    reason = None
    checks = [(F.col(f"_pre{i}"), name) for i, (_, name) in enumerate(extra_reasons)]
    checks += [(F.col("_null"), NULL_PAYLOAD), (~F.col("_obj"), MALFORMED_JSON),
               (F.col("_ts_present") & F.col("_ts").isNull(), BAD_TIMESTAMP),
               (F.col("_value_bad"), BAD_VALUE)]
    for cond, name in checks:
        reason = F.when(cond, F.lit(name)) if reason is None else reason.when(cond, F.lit(name))
    with_reason = parsed_once(typed.select("*", reason.alias(REASON)))
    ok = F.col(REASON).isNull()
    return with_reason.select(
        *keep,
        F.when(ok, F.col("_sensor")).alias("sensor_id"),
        F.when(ok, F.col("_ts")).alias("ts"),
        F.when(ok, F.col("_value")).alias("value"),
        REASON)


def ingest_readings(bodies: DataFrame, keep: Sequence[str] = ("seq", "received_at")) -> DataFrame:
    """JSON reading bodies as sensor_id, ts, value, reject_reason, after the columns to ``keep``.

    Reasons, first match: ``null_payload`` (null body), ``malformed_json``
    (not one JSON object), ``bad_timestamp``, ``bad_value``.  Rejected rows
    have null sensor_id, ts and value.
    """
    return _reading_fields(bodies, F.col("body"), list(keep), [])


def ingest_assignments(assignments: DataFrame) -> DataFrame:
    """Assignment requests as seq, sensor_id, room_id, received_at, reject_reason.

    A request lacking the room or the sensor is refused as ``missing_id``.
    Rooms are never checked against the registry.
    """
    reason = F.when(F.col("room_id").isNull() | F.col("sensor_id").isNull(),
                    F.lit(MISSING_ID))
    return assignments.select("seq", "sensor_id", "room_id", "received_at",
                              reason.alias(REASON))


def valid_assignments(assignments: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Assignments naming both a sensor and a room: seq, sensor_id, room_id and columns to ``keep``."""
    return (assignments.where(F.col("room_id").isNotNull() & F.col("sensor_id").isNotNull())
            .select("seq", "sensor_id", "room_id", *keep))


def ingest_rooms(bodies: DataFrame) -> DataFrame:
    """JSON room bodies as seq, room_id, description, reject_reason.

    No field is validated: a null or missing id or description is kept as
    null.  Reasons: ``null_payload`` for a null body or the JSON literal
    null, ``malformed_json`` when the body is not one JSON object.
    """
    staged = bodies.select("seq", "body",
                           P.parse_json_object(F.col("body"), P.ROOM_JSON).alias("_j"))
    reason = (F.when(F.col("body").isNull() | P.is_json_null(F.col("body")), F.lit(NULL_PAYLOAD))
              .when(~P.is_json_object(F.col("body"), F.col("_j")), F.lit(MALFORMED_JSON)))
    return parsed_once(staged.select(
        "seq",
        F.when(reason.isNull(), F.col("_j.id")).alias("room_id"),
        F.when(reason.isNull(), F.col("_j.description")).alias("description"),
        reason.alias(REASON)))


def unpack_room_log(log: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Room-keyed log records as partition, offset, log_time, room_id,
    sensor_id, ts, value, reject_reason, raw_key, raw_value and columns to ``keep``.

    The room comes from the UTF-8 key, the reading from the JSON value, read
    like a reading body.  Reasons, first match: ``null_key``,
    ``null_payload``, ``malformed_json`` (not UTF-8 or not one JSON object),
    ``bad_timestamp``, ``bad_value``.  Headers are ignored.
    """
    staged = log.select(
        "partition", "offset", F.col("timestamp").alias("log_time"),
        F.col("key").alias("raw_key"), F.col("value").alias("raw_value"), *keep)
    fields = _reading_fields(
        staged,
        F.when(F.is_valid_utf8(F.col("raw_value").cast("string")),
               F.col("raw_value").cast("string"))
        .when(F.col("raw_value").isNotNull(), F.lit("")),
        ["partition", "offset", "log_time", "raw_key", "raw_value", *keep],
        [(F.col("raw_key").isNull(), NULL_KEY)])
    return fields.select(
        "partition", "offset", "log_time",
        F.when(F.col(REASON).isNull(), F.col("raw_key").cast("string")).alias("room_id"),
        "sensor_id", "ts", "value", REASON, "raw_key", "raw_value", *keep)


def log_records(log: DataFrame) -> DataFrame:
    """Accepted log records: partition, offset, log_time, room_id, sensor_id, ts, value."""
    return accepted(unpack_room_log(log)).drop("raw_key", "raw_value")
