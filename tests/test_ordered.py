"""Scans over ranges give exactly the answers of one ordered scan per key.

With few sampled rows for each range, every key of more than a few rows spans
ranges, so the carry between them is exercised; a brute-force pass in Python
gives the expected values.
"""

import math
import random
from unittest import mock

import pytest
from pyspark.sql import functions as F

from roomtrace.operators import ordered
from roomtrace.operators.ordered import RANGE, forward_fill, ordered_values, running_totals, with_ranges


def narrow():
    """Ranges of about three rows while it is in force."""
    return mock.patch.object(ordered, "SAMPLE_PER_RANGE", 3)


def _rows():
    rng = random.Random(7)
    rows = []
    seq = 0
    for _ in range(400):
        seq += rng.choice([1, 1, 2, 5])
        # One hot key holds about half of the rows; a null key is a key too.
        key = rng.choice(["hot"] * 6 + ["b", "c", "d", None, "e", "f"])
        value = rng.choice([1.5, -2.0, 3.25, 10.0, None])
        if rng.random() < 0.01:
            value = float("nan")
        rows.append((key, seq, rng.randint(0, 1), value))
    return rows


@pytest.fixture(scope="module")
def data(spark):
    return _rows(), spark.createDataFrame(_rows(), "k string, p long, t int, v double")


def _expected_running(rows):
    out = {}
    by_key = {}
    for k, p, t, v in sorted(rows, key=lambda r: (r[1], r[2])):
        total, n = by_key.get(k, (0.0, 0))
        total = total + (v if v is not None else 0.0)
        n += 1
        by_key[k] = (total, n)
        out[(k, p, t)] = (total, n)
    return out


def _close(a, b):
    if a == b:
        return True
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    return abs(a - b) <= 1e-9 * max(1.0, abs(a))


@pytest.mark.parametrize("ranges", [1, 200])
def test_running_totals(data, ranges):
    rows, df = data
    with narrow():
        got = running_totals(df, ["k"], ["p", "t"],
                             {"s": F.coalesce("v", F.lit(0.0)), "n": F.lit(1).cast("long")},
                             ranges=ranges).collect()
    want = _expected_running(rows)
    assert len(got) == len(rows)
    for r in got:
        total, n = want[(r.k, r.p, r.t)]
        assert r.n == n
        assert _close(total, r.s)


def _expected_fill(rows, include_current):
    out = {}
    last = {}
    for k, p, t, v in sorted(rows, key=lambda r: (r[1], r[2])):
        before = last.get(k)
        if v is not None:
            last[k] = v
        out[(k, p, t)] = last.get(k) if include_current else before
    return out


@pytest.mark.parametrize("include_current", [True, False])
@pytest.mark.parametrize("ranges", [1, 200])
def test_forward_fill(data, ranges, include_current):
    rows, df = data
    with narrow():
        got = forward_fill(df, ["k"], ["p", "t"], value="v", out="f",
                           include_current=include_current, ranges=ranges).collect()
    want = _expected_fill(rows, include_current)
    assert len(got) == len(rows)
    for r in got:
        expected = want[(r.k, r.p, r.t)]
        if expected is None:
            assert r.f is None
        else:
            assert _close(expected, r.f)


@pytest.mark.parametrize("ranges", [1, 200])
def test_ordered_values(data, ranges):
    rows, df = data
    with narrow():
        got = {r.k: r.vals for r in ordered_values(df, ["k"], ["p", "t"], "v", out="vals",
                                                   ranges=ranges).collect()}
    want = {}
    for k, p, t, v in sorted(rows, key=lambda r: (r[1], r[2])):
        want.setdefault(k, []).append(v)
    assert set(got) == set(want)
    for k, values in want.items():
        assert len(got[k]) == len(values)
        for a, b in zip(got[k], values):
            assert (a is None and b is None) or _close(b, a)


def _rows_per_range(df, ranges):
    return [r["count"] for r in with_ranges(df, ["k"], ["p"], ranges).groupBy("k", RANGE).count().collect()]


def test_many_hot_keys_spread_evenly(spark):
    df = spark.range(100_000).select(F.concat(F.lit("k"), F.col("id") % 100).alias("k"), F.col("id").alias("p"))
    sizes = _rows_per_range(df, 400)
    assert len(sizes) >= 300 and max(sizes) < 1000


def test_a_key_bunched_at_one_end_spreads_evenly(spark):
    """Nine rows of ten belong to one key, nearly all of them within a thousandth of its span."""
    hot = spark.range(90_000).select(F.lit("hot").alias("k"), F.when(F.col("id") < 100, F.col("id") * 1_000_000)
                                     .otherwise(99_000_000 + F.col("id")).alias("p"))
    rest = spark.range(10_000).select((F.col("id") % 997).cast("string").alias("k"), F.col("id").alias("p"))
    df = hot.unionByName(rest)
    sizes = _rows_per_range(df, 100)
    assert max(sizes) < 3_000
    last = running_totals(df, ["k"], ["p"], {"n": F.lit(1).cast("long")}, ranges=100)
    assert last.where("k = 'hot'").agg(F.max("n"), F.sum("n")).first() == (90_000, 90_000 * 90_001 // 2)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_split_equals_unsplit_on_tables(spark, scale):
    from roomtrace.operators import lookups, metrics, registry, routing
    from roomtrace.plans import batch
    from tests.support import data_dir
    folder = data_dir(scale)
    readings = batch.readings(spark, folder).drop("received_at")
    valid = batch.valid_assignments(spark, folder)
    records = batch.log_records(spark, folder)
    asks = batch.read_table(spark, folder, "lookups")

    def jobs():
        attached = routing.attach_room(readings, valid)
        return {
            "attach": attached,
            "running": metrics.running_means(records, ["offset", "partition"]),
            "history": metrics.value_history(routing.routed(attached), ["seq"]),
            "moves": registry.sensor_moves(valid),
            "asks": lookups.room_for_sensor_at_request(asks, valid),
            "means": lookups.room_average_at_request(asks, records),
        }

    want = jobs()
    with narrow():
        got = jobs()
    for name in got:
        a = sorted(repr(tuple(r)) for r in got[name].collect())
        b = sorted(repr(tuple(r)) for r in want[name].collect())
        if name in ("running", "means"):
            assert len(a) == len(b), name
            _assert_close_rows(got[name], want[name])
        else:
            assert a == b, name


def _assert_close_rows(left, right):
    keys = [c for c in left.columns if c not in ("running_avg", "avg_value", "n_so_far",
                                                 "n_records", "value")]
    a = {tuple(r[k] for k in keys): r for r in left.collect()}
    b = {tuple(r[k] for k in keys): r for r in right.collect()}
    assert a.keys() == b.keys()
    for k, row in a.items():
        for col in ("running_avg", "avg_value", "n_so_far", "n_records"):
            if col in left.columns:
                x, y = row[col], b[k][col]
                assert (x is None and y is None) or _close(float(y), float(x)), (k, col)
