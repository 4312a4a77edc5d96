"""Results do not depend on session settings, and registry jobs update by id."""

import datetime as dt
import os

import pytest

from roomtrace import schemas
from roomtrace.plans import batch, jobs
from tests.support import data_dir

QUERIES = ["ingest_readings", "unpack_room_log", "room_average_lookup_service",
           "room_activity_by_hour", "reading_arrival_lag", "routed_running_room_average"]


def _rows(spark, name, folder):
    return sorted(tuple(r) for r in getattr(batch, name)(spark, folder).collect())


@pytest.mark.parametrize("setting,value", [("spark.sql.session.timeZone", "America/New_York"),
                                           ("spark.sql.ansi.enabled", "false")])
def test_results_ignore_session_settings(spark, setting, value):
    folder = data_dir("sf0.001")
    baseline = {name: _rows(spark, name, folder) for name in QUERIES}
    before = spark.conf.get(setting)
    spark.conf.set(setting, value)
    try:
        for name in QUERIES:
            got = _rows(spark, name, folder)
            if setting.endswith("timeZone"):
                # Log times are instants; compare them on one clock.
                got = [tuple(v.astimezone(dt.timezone.utc) if isinstance(v, dt.datetime)
                             and v.tzinfo else v for v in row) for row in got]
            assert repr(got) == repr(baseline[name]) or got == baseline[name], name
    finally:
        spark.conf.set(setting, before)


def _write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(folder, f"{name}.parquet"))


def test_room_registry_sync_updates_by_id(spark, tmp_path):
    t = dt.datetime(2026, 3, 2)
    first, second = str(tmp_path / "first"), str(tmp_path / "second")
    # Made-up room bodies for two runs.
    _write(spark, first, "room_bodies", [(1, '{"id":"kitchen","description":"old"}', t),
                                         (2, '{"id":"office","description":"desk"}', t)],
           schemas.ROOM_BODIES)
    _write(spark, second, "room_bodies", [(3, '{"id":"kitchen"}', t),
                                          (4, '{"id":"lobby","description":"hall"}', t),
                                          (5, "null", t)], schemas.ROOM_BODIES)
    root = str(tmp_path / "registry")
    jobs.room_registry_sync(spark, first, registry_root=root, out=str(tmp_path / "run1"))
    reg = jobs.room_registry_sync(spark, second, registry_root=root, out=str(tmp_path / "run2"))
    got = {r.room_id: (r.description, r.seq) for r in reg.collect()}
    assert got == {"kitchen": (None, 3), "office": ("desk", 2), "lobby": ("hall", 4)}


def test_assignment_registry_sync_keeps_vacated_rooms(spark, tmp_path):
    t = dt.datetime(2026, 3, 2)
    first, second = str(tmp_path / "first"), str(tmp_path / "second")
    # Made-up assignment requests for two runs.
    _write(spark, first, "assignments", [(1, "kitchen", "s1", t), (2, "kitchen", "s2", t)],
           schemas.ASSIGNMENTS)
    _write(spark, second, "assignments", [(3, "office", "s1", t), (4, "cellar", "s2", t),
                                          (5, None, "s3", t)], schemas.ASSIGNMENTS)
    state = str(tmp_path / "state")
    jobs.assignment_registry_sync(spark, first, state_root=state, out=str(tmp_path / "run1"))
    members = jobs.assignment_registry_sync(spark, second, state_root=state,
                                            out=str(tmp_path / "run2"))
    got = {r.room_id: r.sensor_ids for r in members.collect()}
    assert got == {"kitchen": [], "office": ["s1"], "cellar": ["s2"]}
