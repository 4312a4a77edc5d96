"""Answer logged look-up requests as of the moment each one arrived.

Both services are as-of joins: a request sees only what had happened
before it.  They are computed as ordered scans per sensor or per room over
the union of requests and events, so no request is paired with every
earlier event and a hot room or sensor is still split across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtrace.operators.ordered import forward_fill, running_totals
from roomtrace.schemas import AVERAGE_ENDPOINT, ROOM_FOR_SENSOR_ENDPOINT, UNKNOWN_ROOM

# Event order at an equal position.
_FIRST, _SECOND = 0, 1


def requests(lookups: DataFrame, endpoint: str) -> DataFrame:
    """Requests to one endpoint that carry an argument: seq, received_at, arg."""
    return (lookups.where((F.col("endpoint") == endpoint) & F.col("arg").isNotNull())
            .select("seq", "received_at", "arg"))


def room_for_sensor_at_request(lookups: DataFrame, valid: DataFrame) -> DataFrame:
    """Each /roomForSensor request with the room its sensor was in just before
    the request arrived (assignments with a smaller seq), else unknown.

    Output: seq, sensor_id, room_id.
    """
    asks = requests(lookups, ROOM_FOR_SENSOR_ENDPOINT).select(
        "seq", F.col("arg").alias("sensor_id"), F.lit(None).cast("string").alias("room_id"),
        F.lit(_FIRST).alias("_kind"))
    moves = valid.select("seq", "sensor_id", "room_id", F.lit(_SECOND).alias("_kind"))
    filled = forward_fill(asks.unionByName(moves), ["sensor_id"], ["seq", "_kind", "room_id"],
                          value="room_id", out="_room")
    return (filled.where(F.col("_kind") == _FIRST)
            .select("seq", "sensor_id",
                    F.coalesce("_room", F.lit(UNKNOWN_ROOM)).alias("room_id")))


def ntz_micros(ts: Column) -> Column:
    """Microseconds since the epoch of a local time read on the UTC clock."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)


def poll_totals(records: DataFrame, refresh_seconds: int = 5) -> DataFrame:
    """Log records as room_id, poll, total and n: what each poll of a consumer adds to a room.

    The consumer polls at multiples of ``refresh_seconds`` since the epoch; a
    poll reads the records appended (log time) since the one before.
    """
    period = refresh_seconds * 1_000_000
    poll = F.ceil(F.unix_micros("log_time") / F.lit(period)).cast("long")
    return (records.groupBy("room_id", poll.alias("poll"))
            .agg(F.sum("value").alias("total"), F.count(F.lit(1)).alias("n")))


def average_at_request(lookups: DataFrame, polls: DataFrame, refresh_seconds: int = 5) -> DataFrame:
    """Each /average request with the room's mean over the log records a
    polling consumer had read when the request arrived.

    polls: as from `poll_totals`.  A request sees the polls up to its arrival,
    so the answer is at most one period stale, whenever it is given.
    Output: seq, room_id, avg_value, n_records (null and 0 when the room had no
    record yet).
    """
    period = refresh_seconds * 1_000_000
    asks = requests(lookups, AVERAGE_ENDPOINT).select(
        F.col("arg").alias("room_id"),
        F.floor(ntz_micros(F.col("received_at")) / F.lit(period)).cast("long").alias("poll"),
        F.lit(_SECOND).alias("_kind"), F.col("seq").alias("_req"),
        F.lit(0.0).alias("total"), F.lit(0).cast("long").alias("n"))
    seen = polls.select("room_id", "poll", F.lit(_FIRST).alias("_kind"),
                        F.lit(None).cast("long").alias("_req"), "total", "n")
    totals = running_totals(asks.unionByName(seen), ["room_id"], ["poll", "_kind", "_req"],
                            {"_sum": F.col("total"), "_n": F.col("n")})
    return (totals.where(F.col("_kind") == _SECOND)
            .select(F.col("_req").alias("seq"), "room_id",
                    F.when(F.col("_n") > 0, F.col("_sum") / F.col("_n")).alias("avg_value"),
                    F.col("_n").alias("n_records")))


def room_average_at_request(lookups: DataFrame, records: DataFrame, refresh_seconds: int = 5) -> DataFrame:
    """As `average_at_request`, from accepted log records."""
    return average_at_request(lookups, poll_totals(records, refresh_seconds), refresh_seconds)
