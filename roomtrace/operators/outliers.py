"""Readings far outside their sensor's usual range, by exact medians.

A median needs a sensor's values in order, and one sensor may send most of
them.  So values are counted first, and running counts over each sensor's
distinct values (an ordered scan that splits hot sensors) tell which one lies
in the middle.  No sensor's values are ever gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomtrace.operators.ordered import running_totals

#: Deviations from a normal distribution's median times this are standard deviations.
NORMAL_SCALE = 0.6745


def medians(counts: DataFrame, key: str, value: str) -> DataFrame:
    """Exact median of ``value`` for each ``key``, and its number of values: key, median, total.

    counts: key, value and ``n``, how often the key has the value.  The median
    of an even number of values is the mean of the middle two.
    """
    counts = counts.groupBy(key, value).agg(F.sum("n").alias("n"))
    through = running_totals(counts, [key], [value], {"through": F.col("n")})
    total = counts.groupBy(key).agg(F.sum("n").alias("total"))
    middle = F.expr("div(total + 1, 2)"), F.expr("div(total, 2) + 1")
    low, high = (F.min(F.when(F.col("through") >= place, F.col(value))) for place in middle)
    return (through.join(total, key).groupBy(key, "total")
            .agg(((low + high) / 2).alias("median")).select(key, "median", "total"))


def outliers(readings: DataFrame, least_score: float = 3.5, least_values: int = 10) -> DataFrame:
    """Readings that are not finite, or whose score is above ``least_score``, with ``score``.

    readings: sensor_id (not null), value and any other columns.  The score is a
    value's distance from its sensor's median, in units of the median distance; it is
    infinite where that unit is 0 and the value another, and null for a value that
    is not finite.  Sensors need ``least_values`` finite values to be scored.
    """
    finite = ~F.isnan("value") & (F.abs("value") != float("inf"))
    counts = readings.where(finite).groupBy("sensor_id", "value").agg(F.count(F.lit(1)).alias("n"))
    usual = medians(counts, "sensor_id", "value").where(F.col("total") >= least_values)
    distance = F.abs(F.col("value") - F.col("median"))
    spread = medians(counts.join(usual, "sensor_id").select("sensor_id", distance.alias("distance"), "n"),
                     "sensor_id", "distance").select("sensor_id", F.col("median").alias("spread"))
    score = (F.when(F.col("spread") > 0, NORMAL_SCALE * distance / F.nullif("spread", F.lit(0.0)))
             .when(distance > 0, F.lit(float("inf"))).otherwise(0.0))
    return (readings.join(usual.join(spread, "sensor_id"), "sensor_id", "left")
            .withColumn("score", F.when(finite, score))
            .where(~finite | (F.col("median").isNotNull() & (F.col("score") > least_score)))
            .drop("median", "total", "spread"))
