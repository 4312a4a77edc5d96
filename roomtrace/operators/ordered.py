"""Per-key ordered scans that stay parallel however rows are spread over keys.

Running means, "room in force at arrival" look-ups, previous-room look-ups
and ordered value lists all need the rows of one key in order.  A plain
``Window.partitionBy(key)`` puts every row of a key into one task, so a
sensor or room holding a third of the data would serialise the job.

Here the rows are stored once and dealt into ranges of key and order.  The
borders of the ranges come from a sample, as in a distributed sort, so each
range holds about the same number of rows wherever they bunch.  A window
then runs inside each range in parallel, and a key that spans several ranges
gets a small *carry* from the ranges before (a running total, or the last
value seen).  The work is the same at every size, and the answers do not
depend on the sample.

The borders and the carries are broadcast.  Both tables have about as many
rows as there are ranges, which is the session's number of shuffle
partitions, however large the input is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomtrace.sources.tables import stored

RANGE = "_range"
SPANS = "_spans"
_AT = "_at"

#: Sampled rows for each range.  More of them make ranges more even.
SAMPLE_PER_RANGE = 50


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join on ``keys`` treating null as a value, keeping the left key columns."""
    renamed = right.withColumnsRenamed({k: f"_r_{k}" for k in keys})
    condition = F.lit(True)
    for k in keys:
        condition &= left[k].eqNullSafe(renamed[f"_r_{k}"])
    return left.join(renamed, condition, "left").drop(*[f"_r_{k}" for k in keys])


def _place(order: Sequence[str]) -> Column:
    """A row's place among the rows of its key, as one comparable value."""
    return F.struct(*[F.col(c).alias(f"_{i}") for i, c in enumerate(order)])


def _borders(rows: DataFrame, keys: Sequence[str], order: Sequence[str], ranges: int) -> DataFrame:
    """Keys that span ranges, with the places where their later ranges start.

    A key is among them when it has over ``SAMPLE_PER_RANGE`` sampled rows, so
    there are at most ``ranges`` such keys and borders, give or take the
    sample's variance.  A row is sampled by its hash: reading it again gives the
    same borders.
    """
    scale = 1 << 30
    wanted = ranges * SAMPLE_PER_RANGE / max(1, rows.count())
    chosen = F.pmod(F.xxhash64(*keys, *order), F.lit(scale)) < int(min(1.0, wanted) * scale)
    return (rows.where(chosen).groupBy(*keys)
            .agg(F.sort_array(F.collect_list(_place(order))).alias("_sample"))
            .where(F.size("_sample") > SAMPLE_PER_RANGE)
            .select(*keys, F.filter("_sample", lambda _, i: (i > 0) & (i % SAMPLE_PER_RANGE == 0))
                    .alias("_borders")))


def with_ranges(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                ranges: int | None = None) -> DataFrame:
    """``df``, stored once, with ``_range`` and ``_spans``.

    ``_range`` numbers the ranges of each key from 0 in the order of its rows;
    ``_spans`` tells whether the key has more than one.
    """
    ranges = ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = stored(df, "ordered-scan")
    borders = _borders(rows, keys, order, ranges)
    # Binary search: the number of borders at or before the row.
    steps = F.array(*[F.lit(1 << bit) for bit in reversed(range((4 * ranges).bit_length()))])
    found = F.aggregate(steps, F.lit(0), lambda i, step: F.when(
        F.get("_borders", i + step - 1) <= F.col(_AT), i + step).otherwise(i))
    return (_null_safe_join(rows.withColumn(_AT, _place(order)), F.broadcast(borders), keys)
            .withColumn(SPANS, F.col("_borders").isNotNull())
            .withColumn(RANGE, F.when(F.col(SPANS), found).otherwise(0))
            .drop("_borders", _AT))


def _ranges_before(keys: Sequence[str]) -> Window:
    return (Window.partitionBy(*keys).orderBy(RANGE)
            .rowsBetween(Window.unboundedPreceding, -1))


def running_totals(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   sums: dict[str, Column], ranges: int | None = None) -> DataFrame:
    """Add a running sum per key for each ``sums`` entry (name -> expression).

    Each output column sums its expression over the key's rows ordered by
    ``order`` up to and including the current row.  ``order`` must be unique
    within a key.
    """
    rows = with_ranges(df, keys, order, ranges)
    within = (Window.partitionBy(*keys, RANGE).orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = rows.withColumns({f"_local_{name}": F.sum(expr).over(within)
                              for name, expr in sums.items()})
    carry = (rows.where(SPANS).groupBy(*keys, RANGE)
             .agg(*[F.sum(expr).alias(f"_t_{name}") for name, expr in sums.items()])
             .select(*keys, RANGE, *[F.sum(f"_t_{name}").over(_ranges_before(keys)).alias(f"_c_{name}")
                                     for name in sums]))
    out = _null_safe_join(local, F.broadcast(carry), [*keys, RANGE])
    for name in sums:
        own, before = F.col(f"_local_{name}"), F.col(f"_c_{name}")
        out = out.withColumn(name, F.coalesce(before + own, own, before))
    return out.drop(RANGE, SPANS, *[f"_local_{n}" for n in sums], *[f"_c_{n}" for n in sums])


def forward_fill(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, out: str,
                 include_current: bool = True, ranges: int | None = None) -> DataFrame:
    """Add ``out``: the last non-null ``value`` of the key in ``order`` order.

    With ``include_current`` the current row counts; without it only the
    rows strictly before it do (a "previous value" look-up).
    """
    rows = with_ranges(df, keys, order, ranges)
    within = (Window.partitionBy(*keys, RANGE).orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow if include_current else -1))
    local = rows.withColumn("_local", F.last(value, ignorenulls=True).over(within))
    placed = F.when(F.col(value).isNotNull(), _place(order))
    carry = (rows.where(SPANS).groupBy(*keys, RANGE).agg(F.max_by(value, placed).alias("_last"))
             .select(*keys, RANGE, F.last("_last", ignorenulls=True).over(_ranges_before(keys)).alias("_carry")))
    return (_null_safe_join(local, F.broadcast(carry), [*keys, RANGE])
            .withColumn(out, F.coalesce("_local", "_carry")).drop(RANGE, SPANS, "_local", "_carry"))


def ordered_values(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
                   out: str = "values", ranges: int | None = None) -> DataFrame:
    """One row per key with ``out``: every ``value`` of the key in ``order`` order.

    Each range's slice is collected and sorted in parallel; the per-key row
    then only concatenates the already sorted slices.
    """
    rows = with_ranges(df, keys, order, ranges)
    item = F.struct(*[F.col(o).alias(f"_o{i}") for i, o in enumerate(order)],
                    F.col(value).alias("_v"))
    slices = (rows.groupBy(*keys, RANGE)
              .agg(F.sort_array(F.collect_list(item)).alias("_items"))
              .select(*keys, F.struct(RANGE, F.transform("_items", lambda x: x["_v"]).alias("_vals"))
                      .alias("_slice")))
    return (slices.groupBy(*keys)
            .agg(F.sort_array(F.collect_list("_slice")).alias("_slices"))
            .select(*keys, F.flatten(F.transform("_slices", lambda s: s["_vals"])).alias(out)))
