"""Properties of routing over random event sequences (made up for the test).

Each example is a random interleaving of readings and assignments for a
few sensors and rooms, with ties in seq between the two kinds; Spark's
answer is compared with a brute-force scan in Python.
"""

import datetime as dt
from unittest import mock

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from roomtrace import schemas
from roomtrace.operators import ordered
from roomtrace.operators import routing as R

SENSORS = ["s1", "s2", "S1", "s1 ", None]
ROOMS = ["kitchen", "office", "unknown", "Kitchen"]

event = st.tuples(st.sampled_from(["reading", "assign"]), st.sampled_from(SENSORS),
                  st.sampled_from(ROOMS), st.integers(-5, 5))
events = st.lists(event, min_size=1, max_size=30)


def _frames(spark, evs):
    """Readings and assignments with seq unique within each kind (as the
    tables promise) and, every third event, equal to the other kind's."""
    readings, assignments = [], []
    seq = 0
    used = {"reading": set(), "assign": set()}
    for i, (kind, sensor, room, v) in enumerate(evs):
        seq += 0 if i % 3 == 2 else 1
        s = seq * 10
        while s in used[kind]:
            s += 1
        used[kind].add(s)
        if kind == "reading":
            readings.append((s, sensor, dt.datetime(2026, 3, 2), float(v)))
        elif sensor is not None:
            assignments.append((s, sensor, room))
    return readings, assignments


def _brute_force(readings, assignments):
    out = {}
    for seq, sensor, _, _ in readings:
        best = None
        for a_seq, a_sensor, room in assignments:
            if sensor is not None and a_sensor == sensor and a_seq <= seq:
                if best is None or a_seq > best[0]:
                    best = (a_seq, room)
        out[seq] = best[1] if best else None
    return out


def _attach(spark, readings, assignments, partitions=None):
    rdf = spark.createDataFrame(readings, schemas.READING)
    adf = spark.createDataFrame(assignments, "seq long, sensor_id string, room_id string")
    if partitions:
        rdf, adf = rdf.repartition(partitions), adf.repartition(partitions)
    return R.attach_room(rdf, adf)


SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture,
                                           HealthCheck.too_slow])


@SETTINGS
@given(evs=events)
def test_attach_matches_brute_force(spark, evs):
    readings, assignments = _frames(spark, evs)
    got = {r.seq: r.room_id for r in _attach(spark, readings, assignments).collect()}
    assert got == _brute_force(readings, assignments)


@SETTINGS
@given(evs=events)
def test_partitioning_and_splitting_do_not_change_results(spark, evs):
    readings, assignments = _frames(spark, evs)
    base = sorted(tuple(r) for r in _attach(spark, readings, assignments).collect())
    spread = sorted(tuple(r) for r in _attach(spark, readings, assignments, partitions=5)
                    .collect())
    with mock.patch.object(ordered, "SAMPLE_PER_RANGE", 1):
        split = sorted(tuple(r) for r in _attach(spark, readings, assignments).collect())
    assert base == spread == split


@SETTINGS
@given(evs=events, room=st.sampled_from(ROOMS))
def test_later_assignment_never_changes_earlier_rows(spark, evs, room):
    readings, assignments = _frames(spark, evs)
    before = {r.seq: r.room_id for r in _attach(spark, readings, assignments).collect()}
    last = max([r[0] for r in readings] + [a[0] for a in assignments], default=0) + 1
    after = {r.seq: r.room_id for r in
             _attach(spark, readings, assignments + [(last, "s1", room)]).collect()}
    assert before == after


@SETTINGS
@given(evs=events)
def test_routed_plus_dropped_is_every_reading(spark, evs):
    readings, assignments = _frames(spark, evs)
    attached = _attach(spark, readings, assignments)
    adf = spark.createDataFrame(assignments, "seq long, sensor_id string, room_id string")
    routed = {r.seq for r in R.routed(attached).collect()}
    dropped = {r.seq for r in R.dropped(attached, adf).collect()}
    assert not routed & dropped
    assert routed | dropped == {r[0] for r in readings}
