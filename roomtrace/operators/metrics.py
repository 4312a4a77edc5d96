"""Per-room means, running means, value lists and look-ups.

The mean weighs every reading equally across sensors and time; duplicates
count and NaN or infinities propagate.  Means are always computed from the
rows (sum and count, which Spark pre-aggregates map-side), never from other
means or from the value lists.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomtrace.operators.ordered import ordered_values, running_totals


def room_means(rows: DataFrame, keys: Sequence[str] = ("room_id",),
               count_name: str = "n_records") -> DataFrame:
    """Mean and count of ``value`` per key: keys..., avg_value, count_name."""
    return rows.groupBy(*keys).agg(F.avg("value").alias("avg_value"),
                                   F.count(F.lit(1)).alias(count_name))


def running_means(rows: DataFrame, order: Sequence[str],
                  keys: Sequence[str] = ("room_id",), known: DataFrame | None = None) -> DataFrame:
    """Add n_so_far and running_avg: the key's count and mean up to each row.

    ``known`` (keys, total, n) holds what came before ``rows``.
    """
    events = rows.withColumns({"_new": F.lit(True), "_total": F.col("value"), "_n": F.lit(1).cast("long")})
    if known is not None:
        events = events.unionByName(known.select(*keys, F.lit(False).alias("_new"), F.col("total").alias("_total"),
                                                 F.col("n").alias("_n")), allowMissingColumns=True)
    totals = running_totals(events, list(keys), ["_new", *order],
                            {"_sum": F.col("_total"), "n_so_far": F.col("_n")})
    return (totals.where("_new").withColumn("running_avg", F.col("_sum") / F.col("n_so_far"))
            .drop("_sum", "_new", "_total", "_n"))


def value_history(rows: DataFrame, order: Sequence[str],
                  count_name: str = "n_records", keys: Sequence[str] = ("room_id",)) -> DataFrame:
    """Each key's values in ``order`` order, duplicates kept, with their count."""
    lists = ordered_values(rows, list(keys), list(order), "value")
    return lists.select(*keys, "values", F.size("values").cast("long").alias(count_name))


def means_for_keys(keys: DataFrame, means: DataFrame, count_name: str = "n_records") -> DataFrame:
    """Mean of each requested room; a room without data gets null and 0."""
    return (keys.join(means, "room_id", "left")
            .select("room_id", "avg_value",
                    F.coalesce(F.col(count_name), F.lit(0).cast("long")).alias(count_name)))
