"""Data-quality reports: clock lag, client retries and log producer retries.

Routing ignores event time and counts every retried request, so these
reports show how far sensor clocks drift from arrival time and how many
rows are repeats, per sensor or per room, without changing any mean.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomtrace.operators.lookups import ntz_micros
from roomtrace.operators.ordered import forward_fill, running_totals
from roomtrace.operators.registry import sensor_moves

# A reading whose event time lags its arrival by more than this is late.
LATE_AFTER_SECONDS = 3600


def arrival_lag(readings: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per sensor, how far event time (ts) lags arrival (received_at).

    readings: sensor_id, ts, received_at.  Readings without a sensor id or
    an event time are left out.  Output: sensor_id, n_timed, avg_lag_seconds,
    max_lag_seconds, n_late (lag above ``late_after_seconds``), n_ahead
    (event time after arrival).
    """
    lag = (ntz_micros(F.col("received_at")) - ntz_micros(F.col("ts"))) / F.lit(1_000_000.0)
    timed = readings.where(F.col("sensor_id").isNotNull() & F.col("ts").isNotNull()) \
        .select("sensor_id", lag.alias("lag"))
    return timed.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("n_timed"), F.avg("lag").alias("avg_lag_seconds"),
        F.max("lag").alias("max_lag_seconds"),
        F.count(F.when(F.col("lag") > late_after_seconds, True)).alias("n_late"),
        F.count(F.when(F.col("lag") < 0, True)).alias("n_ahead"))


def retried_bodies(parsed: DataFrame) -> DataFrame:
    """Per sensor, accepted reading bodies and how many were retries.

    parsed: body, sensor_id (accepted rows).  A retry is the same body text
    sent again under a new seq; each body's copies beyond the first count.
    Output: sensor_id, n_readings, n_retries.
    """
    per_body = (parsed.where(F.col("sensor_id").isNotNull())
                .groupBy("body", "sensor_id").agg(F.count(F.lit(1)).alias("_n")))
    return per_body.groupBy("sensor_id").agg(
        F.sum("_n").alias("n_readings"), F.sum(F.col("_n") - 1).alias("n_retries"))


def producer_retries(records: DataFrame) -> DataFrame:
    """Per room, log records and how many repeat the record just before them
    in the same log partition (a producer retry under a new offset).

    records: partition, offset, room_id, raw_key, raw_value (accepted rows of
    the log, with every row of the log present for the comparison).
    Output: room_id, n_records, n_repeats.
    """
    digest = F.struct(F.sha2("raw_key", 256).alias("k"), F.sha2("raw_value", 256).alias("v"))
    keyed = records.select("partition", "offset", "room_id", digest.alias("_rec"))
    with_prev = forward_fill(keyed, ["partition"], ["offset"], value="_rec",
                             out="_prev", include_current=False)
    repeat = F.coalesce(F.col("_prev").eqNullSafe(F.col("_rec")), F.lit(False))
    return (with_prev.where(F.col("room_id").isNotNull())
            .groupBy("room_id").agg(F.count(F.lit(1)).alias("n_records"),
                                    F.count(F.when(repeat, True)).alias("n_repeats")))


def arrival_gaps(readings: DataFrame) -> DataFrame:
    """Per sensor, its reading count, first and last arrival and the longest
    silence between two consecutive readings (in arrival order, seq).

    readings: seq, sensor_id, received_at.  Output: sensor_id, n_readings,
    first_arrival, last_arrival, longest_gap_seconds (null with one reading).
    """
    rows = readings.where(F.col("sensor_id").isNotNull()).select("seq", "sensor_id", "received_at")
    with_prev = forward_fill(rows, ["sensor_id"], ["seq"], value="received_at",
                             out="_prev", include_current=False)
    gap = (ntz_micros(F.col("received_at")) - ntz_micros(F.col("_prev"))) / F.lit(1_000_000.0)
    return with_prev.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("n_readings"), F.min("received_at").alias("first_arrival"),
        F.max("received_at").alias("last_arrival"), F.max(gap).alias("longest_gap_seconds"))


def hourly_activity(routed: DataFrame) -> DataFrame:
    """Routed readings per room and hour of arrival.

    routed: room_id, sensor_id, received_at, value.  Output: room_id, hour,
    n_readings, n_sensors, avg_value.
    """
    at = F.col("received_at")
    hour = F.try_make_timestamp_ntz(F.year(at), F.month(at), F.dayofmonth(at), F.hour(at),
                                    F.lit(0), F.lit(0))
    return (routed.groupBy("room_id", hour.alias("hour"))
            .agg(F.count(F.lit(1)).alias("n_readings"),
                 F.count_distinct("sensor_id").alias("n_sensors"),
                 F.avg("value").alias("avg_value")))


def data_gaps(valid: DataFrame, records: DataFrame, end: int | None, least_seconds: int) -> DataFrame:
    """Periods of at least ``least_seconds`` in which a room held sensors but logged nothing.

    valid: sensor_id, room_id, received_at, seq; records: room_id, log_time;
    ``end``: up to when the data goes, in microseconds since the epoch.  One sweep
    per room over the moments at which its number of sensors changes or a record
    is logged: a gap runs from a record, or the first sensor's arrival, to the next
    record or the last sensor's departure.  Output: room_id, gap_start, gap_end (null while it lasts).
    """
    moves = sensor_moves(valid, order=["received_at", "seq"]).withColumn("at", ntz_micros(F.col("received_at")))
    logged = F.lit(0).cast("long")
    events = (moves.select(F.col("to_room").alias("room_id"), "at", F.lit(1).alias("change"), logged.alias("logged"))
              .unionByName(moves.where(F.col("from_room").isNotNull()).select(
                  F.col("from_room").alias("room_id"), "at", F.lit(-1).alias("change"), logged.alias("logged")))
              .unionByName(records.select("room_id", F.unix_micros("log_time").alias("at"), F.lit(0).alias("change"),
                                          F.lit(1).cast("long").alias("logged"))))
    moments = events.groupBy("room_id", "at").agg(F.sum("change").alias("change"), F.max("logged").alias("logged"))
    sensors = running_totals(moments, ["room_id"], ["at"], {"n": F.col("change")})
    # Only moments that may start or end a gap.
    bounds = sensors.where((F.col("logged") == 1) | ((F.col("n") > 0) != (F.col("n") - F.col("change") > 0)))
    ends = forward_fill(bounds.withColumn("back", -F.col("at")), ["room_id"], ["back"], value="at", out="next",
                        include_current=False)
    last = F.coalesce("next", F.lit(end)) - F.col("at")
    time = lambda micros: F.timestamp_add("MICROSECOND", micros, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return (ends.where((F.col("n") > 0) & (last >= least_seconds * 1_000_000))
            .select("room_id", time(F.col("at")).alias("gap_start"), time(F.col("next")).alias("gap_end")))


def id_variants(ids: DataFrame) -> DataFrame:
    """Ids that differ from another of their kind only in letter case or outer white space.

    ids: kind, id, n_assignments and n_readings, in any number of rows for each
    id.  White space is Unicode's.  Output: kind, common_id, id and the sums.
    """
    outer = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+\z"
    each = (ids.groupBy("kind", "id").agg(F.sum("n_assignments").alias("n_assignments"),
                                          F.sum("n_readings").alias("n_readings"))
            .withColumn("common_id", F.lower(F.regexp_replace("id", outer, ""))))
    shared = each.groupBy("kind", "common_id").count().where("count > 1").drop("count")
    return each.join(shared, ["kind", "common_id"]).select(
        "kind", "common_id", "id", "n_assignments", "n_readings")
