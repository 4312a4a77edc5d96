"""Streams equal the batch answers, across stops and restarts.

Input tables are folders that grow between runs; each run consumes what is
new and stops.  The rows are made up for the test.
"""

import datetime as dt
import json
import os
import time

import pytest
from pyspark.sql import functions as F

from roomtrace import schemas
from roomtrace.sources.keyed import KeyedTable, add
from roomtrace.sources.log import READING_TYPE, RoomLog, append_to_log, read_log
from roomtrace.streaming import services as S
from tests.test_golden import SCENARIO, assignment_rows, bodies

BASE = dt.datetime(2026, 3, 30)


def _append(spark, folder, name, rows, schema, part):
    path = os.path.join(folder, f"{name}.parquet")
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(path, f"part={part}"))


def _write_scenario(spark, folder, rows, part):
    _append(spark, folder, "reading_bodies", bodies(rows), schemas.READING_BODIES, part)
    _append(spark, folder, "assignments", assignment_rows(rows), schemas.ASSIGNMENTS, part)


def _log_rows(rows):
    out = []
    for seq, kind, sensor, room, value in rows:
        if kind == "reading" and room is not None:
            text_value = "NaN" if value != value else value
            payload = json.dumps({"sensorId": sensor, "timestamp": [2026, 3, 2, 1, 2, 3],
                                  "value": text_value}).encode()
            out.append((seq, 0, "room-readings", room.encode(), payload,
                        BASE + dt.timedelta(seconds=seq), 0, []))
    return out


@pytest.fixture()
def folder(tmp_path):
    return str(tmp_path / "input")


def test_router_resumes_across_restart(spark, folder, tmp_path):
    out = str(tmp_path / "router")
    _write_scenario(spark, folder, SCENARIO[:5], 0)
    S._finish(S.start_router(spark, folder, out), once=True)
    from roomtrace.streaming import sinks
    first = {r.seq: r.room_id for r in
             sinks.read_appended(spark, f"{out}/routed", S.ROUTED_SCHEMA).collect()}
    assert first == {3: "kitchen", 5: "kitchen"}
    _write_scenario(spark, folder, SCENARIO[5:], 1)
    S._finish(S.start_router(spark, folder, out), once=True)
    routed = {r.seq: r.room_id for r in
              sinks.read_appended(spark, f"{out}/routed", S.ROUTED_SCHEMA).collect()}
    # Reading 6 arrives after the restart and still finds s1 in the kitchen.
    assert routed == {3: "kitchen", 5: "kitchen", 6: "kitchen", 8: "office", 11: "office",
                      14: "unknown"}
    dropped = {r.seq: r.reason for r in
               sinks.read_appended(spark, f"{out}/dropped", S.DROPPED_SCHEMA).collect()}
    assert dropped == {1: "unassigned", 9: "unassigned"}


def test_routed_averages_survive_restart(spark, folder, tmp_path):
    out = str(tmp_path / "averages")
    _write_scenario(spark, folder, SCENARIO[:5], 0)
    S._finish(S.start_routed_room_averages(spark, folder, out), once=True)
    from roomtrace.streaming import sinks
    first = {r.room_id: r.avg_value for r in
             S.averages(spark, out).collect()}
    assert first == {"kitchen": 23.0}
    _write_scenario(spark, folder, SCENARIO[5:], 1)
    S._finish(S.start_routed_room_averages(spark, folder, out), once=True)
    final = {r.room_id: (r.avg_value, r.n_records) for r in
             S.averages(spark, out).collect()}
    assert final == {"kitchen": (22.0, 3), "office": (3.0, 2), "unknown": (0.0, 1)}


def test_log_consumer_counts_each_record_once(spark, folder, tmp_path):
    out = str(tmp_path / "consumer")
    rows = [(seq, kind, sensor, room, value) for seq, kind, sensor, room, value in [
        (1, "reading", "s1", "kitchen", 20.0), (2, "reading", "s2", "kitchen", 26.0),
        (3, "reading", "s1", "office", 10.0), (4, "reading", "s1", "kitchen", 20.0),
        (5, "reading", "s9", "server-room", float("nan"))]]
    log = _log_rows(rows)
    # A record without a key and one that is not JSON go to the quarantine.
    log.append((6, 0, "room-readings", None, b"{}", BASE, 0, []))
    log.append((7, 0, "room-readings", b"kitchen", b"not json", BASE, 0, []))
    _append(spark, folder, "room_log", log[:3], schemas.ROOM_LOG, 0)
    S._finish(S.start_room_average_service(spark, folder, out, once=True), once=True)
    _append(spark, folder, "room_log", log[3:], schemas.ROOM_LOG, 1)
    S._finish(S.start_room_average_service(spark, folder, out, once=True), once=True)
    # A run with nothing new changes nothing.
    S._finish(S.start_room_average_service(spark, folder, out, once=True), once=True)
    tables = S.room_average_service_tables(spark, out)
    averages = {r.room_id: (r.avg_value, r.n_records) for r in tables["averages"].collect()}
    assert averages["kitchen"] == (22.0, 3)
    assert averages["office"] == (10.0, 1)
    nan_avg, n = averages["server-room"]
    assert n == 1 and nan_avg != nan_avg
    reasons = sorted(r.reject_reason for r in tables["quarantine"].collect())
    assert reasons == ["malformed_json", "null_key"]
    audit = tables["audit"].collect()
    assert sum(r.n_records for r in audit) == len(log)
    assert len({r.batch_id for r in audit}) == len(audit)


def _files(root):
    return {os.path.join(folder, f) for folder, _, names in os.walk(os.path.join(root, "rows"))
            for f in names if f.endswith(".parquet")}


def test_an_update_rewrites_only_its_bucket(spark, tmp_path):
    root = str(tmp_path / "table")
    table = KeyedTable(spark, root, S.TOTALS_SCHEMA, ["room_id"], buckets=8, keep=1)
    rooms = spark.range(200).select(F.concat(F.lit("room "), "id").alias("room_id"), F.lit(1.0).alias("total"),
                                    F.lit(1).cast("long").alias("n"))
    table.merge(rooms, 0, add(["room_id"], ["total", "n"]))
    before, reader = _files(root), table.read()
    change = spark.createDataFrame([("room 7", 5.0, 1)], S.TOTALS_SCHEMA)
    table.merge(change, 1, add(["room_id"], ["total", "n"]))
    assert len(before) == 8 and len(_files(root) - before) == 1
    # Who began to read before the update still can.
    assert reader.agg(F.sum("total")).first()[0] == 200.0
    # The same update again, as after a failure, changes nothing.
    table.merge(change, 1, add(["room_id"], ["total", "n"]))
    got = {r.room_id: (r.total, r.n) for r in table.read().collect()}
    assert len(got) == 200 and got["room 7"] == (6.0, 2) and got["room 8"] == (1.0, 1)
    assert {r.room_id: r.n for r in table.read(before=1).collect()}["room 7"] == 1
    # Replaced buckets go once a later update has followed.
    table.merge(change, 2, add(["room_id"], ["total", "n"]))
    assert len(_files(root)) == 9 and table.numbers() == [1, 2]
    assert table.read().where("room_id = 'room 7'").first().n == 3


def test_registry_stream_keeps_latest(spark, folder, tmp_path):
    out = str(tmp_path / "registry")
    rows = [(1, '{"id":"kitchen","description":"old"}', BASE),
            (2, '{"id":"office","description":"desk"}', BASE), (3, "{bad", BASE)]
    _append(spark, folder, "room_bodies", rows, schemas.ROOM_BODIES, 0)
    S._finish(S.start_stream_room_registry(spark, folder, out), once=True)
    more = [(4, '{"id":"kitchen","description":"new"}', BASE),
            (5, '{"id":"office"}', BASE), (6, "null", BASE)]
    _append(spark, folder, "room_bodies", more, schemas.ROOM_BODIES, 1)
    S._finish(S.start_stream_room_registry(spark, folder, out), once=True)
    from roomtrace.streaming import sinks
    got = {r.room_id: (r.description, r.seq) for r in
           KeyedTable(spark, f"{out}/registry", S.REGISTRY_SCHEMA, ["room_id"]).read().collect()}
    assert got == {"kitchen": ("new", 4), "office": (None, 5)}


def test_router_writes_each_log_record_once(spark, folder, tmp_path):
    from roomtrace.operators import ingest
    out = str(tmp_path / "router_log")
    _write_scenario(spark, folder, SCENARIO[:5], 0)
    S._finish(S.start_router(spark, folder, out), once=True)
    _write_scenario(spark, folder, SCENARIO[5:], 1)
    S._finish(S.start_router(spark, folder, out), once=True)
    log = read_log(spark, RoomLog(path=f"{out}/room_log"))
    back = ingest.unpack_room_log(log)
    assert back.where(F.col("reject_reason").isNotNull()).count() == 0
    got = sorted((r.offset, r.room_id) for r in back.collect())
    assert got == [(3, "kitchen"), (5, "kitchen"), (6, "kitchen"), (8, "office"),
                   (11, "office"), (14, "unknown")]


def test_router_with_rows_out_of_order(spark, folder, tmp_path):
    from roomtrace.streaming import sinks
    out = str(tmp_path / "unordered")

    def reading(seq):
        return (seq, json.dumps({"sensorId": "s1", "value": float(seq)}), BASE)

    # Run 1: a reading before any assignment has arrived.
    _append(spark, folder, "reading_bodies", [reading(10)], schemas.READING_BODIES, 0)
    _append(spark, folder, "assignments", [(1, "lobby", "s9", BASE)], schemas.ASSIGNMENTS, 0)
    S._finish(S.start_router(spark, folder, out), once=True)
    # Run 2: an assignment with a smaller seq arrives late, then a reading.
    _append(spark, folder, "assignments", [(5, "kitchen", "s1", BASE)], schemas.ASSIGNMENTS, 1)
    _append(spark, folder, "reading_bodies", [reading(11)], schemas.READING_BODIES, 1)
    S._finish(S.start_router(spark, folder, out), once=True)
    # Run 3: an even older assignment changes nothing; a late reading gets the
    # room in force when it is processed.
    _append(spark, folder, "assignments", [(3, "office", "s1", BASE)], schemas.ASSIGNMENTS, 2)
    _append(spark, folder, "reading_bodies", [reading(12), reading(4)], schemas.READING_BODIES, 2)
    S._finish(S.start_router(spark, folder, out), once=True)
    routed = {r.seq: r.room_id for r in
              sinks.read_appended(spark, f"{out}/routed", S.ROUTED_SCHEMA).collect()}
    dropped = {r.seq for r in sinks.read_appended(spark, f"{out}/dropped", S.DROPPED_SCHEMA).collect()}
    assert routed == {11: "kitchen", 12: "kitchen", 4: "kitchen"}
    assert dropped == {10}


def test_files_of_a_batch_are_routed_in_turn(spark, folder, tmp_path):
    from roomtrace.streaming import sinks
    out = str(tmp_path / "in_turn")

    def arrive(turn, moves, readings):
        # Made up for the test: every reading's value is its seq.
        _append(spark, folder, "assignments", [(seq, room, sensor, BASE) for seq, room, sensor in moves],
                schemas.ASSIGNMENTS, turn)
        _append(spark, folder, "reading_bodies",
                [(seq, json.dumps({"sensorId": "s1", "value": float(seq)}), BASE) for seq in readings],
                schemas.READING_BODIES, turn)
        time.sleep(1.1)

    arrive(0, [(1, "lobby", "s9")], [10])
    arrive(1, [(5, "kitchen", "s1")], [11])
    arrive(2, [(3, "office", "s1")], [12, 4])
    arrive(3, [(20, "attic", "s1")], [19, 21])
    routed = S.run_stream_attach_room_unordered(spark, folder, out=out)
    assert {r.seq: r.room_id for r in routed.collect()} == {
        11: "kitchen", 12: "kitchen", 4: "kitchen", 19: "kitchen", 21: "attic"}
    # Four files of each input, and one micro-batch.
    assert spark.read.parquet(f"{out}/routed").select(sinks.BATCH_ID).distinct().count() == 1


def test_consumer_reads_the_routers_log(spark, tmp_path):
    from roomtrace.plans import batch
    from tests.support import data_dir
    folder = data_dir("sf0.001")
    routed_out = str(tmp_path / "router")
    S._finish(S.start_router(spark, folder, routed_out), once=True)
    consumer = str(tmp_path / "consumer")
    log = RoomLog(path=f"{routed_out}/room_log")
    S._finish(S.start_room_average_service(spark, None, consumer, once=True, log=log), once=True)
    got = {r.room_id: (r.avg_value, r.n_records) for r in
           S.room_average_service_tables(spark, consumer)["averages"].collect()}
    want = {r.room_id: (r.avg_value, r.n_readings) for r in
            batch.routed_room_averages(spark, folder).collect()}
    assert got.keys() == want.keys()
    for room, (avg, n) in want.items():
        assert got[room][1] == n
        mean = got[room][0]
        assert (mean != mean and avg != avg) or mean == avg \
            or abs(mean - avg) <= 1e-9 * max(1.0, abs(avg))


def test_intake_emits_a_repeated_measurement_once(spark, folder, tmp_path):
    from roomtrace.streaming import sinks
    out = str(tmp_path / "intake")
    t = dt.datetime(2026, 3, 2, 1, 2, 3, 456789)
    # Made-up measurement requests; the second run repeats a row of the first.
    first = [(1, "a", "21.5", t), (2, "b", "abc", t), (3, None, "1", t)]
    second = [(1, "a", "21.5", t), (4, "c", " 2e1 ", t)]
    _append(spark, folder, "measurements", first, schemas.MEASUREMENTS, 0)
    S._finish(S.start_stream_measurement_intake(spark, folder, out), once=True)
    _append(spark, folder, "measurements", second, schemas.MEASUREMENTS, 1)
    S._finish(S.start_stream_measurement_intake(spark, folder, out), once=True)
    readings = sorted((r.seq, r.sensor_id, r.value) for r in
                      sinks.read_appended(spark, f"{out}/readings", S.READING_SCHEMA).collect())
    assert readings == [(1, "a", 21.5), (4, "c", 20.0)]
    lines = spark.read.text(f"{out}/lines").count()
    assert lines == 2


def test_membership_stream_keeps_vacated_rooms(spark, folder, tmp_path):
    from roomtrace.streaming import sinks
    out = str(tmp_path / "members")
    _append(spark, folder, "assignments", assignment_rows(SCENARIO[:6]), schemas.ASSIGNMENTS, 0)
    S._finish(S.start_stream_sensors_by_room(spark, folder, out), once=True)
    _append(spark, folder, "assignments", assignment_rows(SCENARIO[6:]), schemas.ASSIGNMENTS, 1)
    S._finish(S.start_stream_sensors_by_room(spark, folder, out), once=True)
    got = {r.room_id: r.sensor_ids for r in
           KeyedTable(spark, f"{out}/membership", S.MEMBERSHIP_SCHEMA, ["room_id"]).read().collect()}
    assert got == {"kitchen": [], "office": ["s1"], "cellar": ["s2"], "unknown": ["s4"]}


def test_running_mean_continues_after_restart(spark, folder, tmp_path):
    from roomtrace.streaming import sinks
    out = str(tmp_path / "running")
    rows = [(1, "reading", "s1", "kitchen", 20.0), (2, "reading", "s2", "kitchen", 26.0),
            (3, "reading", "s1", "office", 10.0), (4, "reading", "s1", "kitchen", 20.0)]
    log = _log_rows(rows)
    _append(spark, folder, "room_log", log[:2], schemas.ROOM_LOG, 0)
    S._finish(S.start_stream_running_room_average(spark, folder, out), once=True)
    _append(spark, folder, "room_log", log[2:], schemas.ROOM_LOG, 1)
    S._finish(S.start_stream_running_room_average(spark, folder, out), once=True)
    got = sorted((r.offset, r.room_id, r.n_so_far, r.running_avg) for r in
                 sinks.read_appended(spark, f"{out}/running", S.RUNNING_SCHEMA).collect())
    assert got == [(1, "kitchen", 1, 20.0), (2, "kitchen", 2, 23.0), (3, "office", 1, 10.0),
                   (4, "kitchen", 3, 22.0)]


def test_sensor_lookups_see_assignments_from_before_a_restart(spark, folder, tmp_path):
    from roomtrace.streaming import sinks
    out = str(tmp_path / "lookups")
    # Made-up requests and assignments.
    _append(spark, folder, "assignments", [(2, "kitchen", "s1", BASE)], schemas.ASSIGNMENTS, 0)
    _append(spark, folder, "lookups", [(1, BASE, "/roomForSensor", "s1"),
                                       (3, BASE, "/roomForSensor", "s1")], schemas.LOOKUPS, 0)
    S._finish(S.start_stream_sensor_room_lookups(spark, folder, out), once=True)
    _append(spark, folder, "assignments", [(6, "office", "s1", BASE)], schemas.ASSIGNMENTS, 1)
    _append(spark, folder, "lookups", [(5, BASE, "/roomForSensor", "s1"),
                                       (6, BASE, "/roomForSensor", "s1"),
                                       (7, BASE, "/roomForSensor", "s2"),
                                       (8, BASE, "/average", "kitchen")], schemas.LOOKUPS, 1)
    S._finish(S.start_stream_sensor_room_lookups(spark, folder, out), once=True)
    got = {r.seq: r.room_id for r in
           sinks.read_appended(spark, f"{out}/answers", S.SENSOR_LOOKUP_SCHEMA).collect()}
    assert got == {1: "unknown", 3: "kitchen", 5: "kitchen", 6: "kitchen", 7: "unknown"}


def test_quarantine_keeps_raw_bytes(spark, folder, tmp_path):
    out = str(tmp_path / "quarantine")
    # Made-up bad records: bytes that are not UTF-8, and a value that is not a number.
    bad = [(1, 0, "room-readings", b"kitchen", b"\xff\xfe{", BASE, 0, []),
           (2, 1, "room-readings", b"office", b'{"sensorId":"s1","value":"abc"}', BASE, 0, [])]
    _append(spark, folder, "room_log", bad, schemas.ROOM_LOG, 0)
    S._finish(S.start_room_average_service(spark, folder, out, once=True), once=True)
    got = {r.offset: (r.reject_reason, bytes(r.raw_key), bytes(r.raw_value)) for r in
           S.room_average_service_tables(spark, out)["quarantine"].collect()}
    assert got == {1: ("malformed_json", b"kitchen", b"\xff\xfe{"),
                   2: ("bad_value", b"office", b'{"sensorId":"s1","value":"abc"}')}
    assert S.room_average_service_tables(spark, out)["averages"].count() == 0


def test_average_lookups_count_records_from_before_a_restart(spark, folder, tmp_path):
    from roomtrace.streaming import sinks
    out = str(tmp_path / "average_lookups")
    rows = [(1, "reading", "s1", "kitchen", 20.0), (2, "reading", "s2", "kitchen", 26.0)]
    _append(spark, folder, "room_log", _log_rows(rows), schemas.ROOM_LOG, 0)
    # Made-up requests: one before any record was appended, one after both.
    early = BASE - dt.timedelta(minutes=1)
    late = BASE + dt.timedelta(seconds=10)
    _append(spark, folder, "lookups", [(1, early, "/average", "kitchen")], schemas.LOOKUPS, 0)
    S._finish(S.start_stream_room_average_lookups(spark, folder, out), once=True)
    _append(spark, folder, "lookups", [(2, late, "/average", "kitchen"),
                                       (3, late, "/average", "attic")], schemas.LOOKUPS, 1)
    S._finish(S.start_stream_room_average_lookups(spark, folder, out), once=True)
    got = {r.seq: (r.avg_value, r.n_records) for r in
           sinks.read_appended(spark, f"{out}/answers", S.AVERAGE_LOOKUP_SCHEMA).collect()}
    assert got == {1: (None, 0), 2: (23.0, 2), 3: (None, 0)}


def test_late_average_requests_do_not_count_newer_records(spark, folder, tmp_path):
    from roomtrace.streaming import sinks
    out = str(tmp_path / "late_lookups")
    rows = [(1, "reading", "s1", "kitchen", 20.0), (60, "reading", "s2", "kitchen", 26.0)]
    _append(spark, folder, "room_log", _log_rows(rows), schemas.ROOM_LOG, 0)
    # Made-up requests: the second run brings one from before the second record.
    _append(spark, folder, "lookups", [(1, BASE + dt.timedelta(seconds=90), "/average", "kitchen")],
            schemas.LOOKUPS, 0)
    S._finish(S.start_stream_room_average_lookups(spark, folder, out), once=True)
    _append(spark, folder, "lookups", [(2, BASE + dt.timedelta(seconds=30), "/average", "kitchen")],
            schemas.LOOKUPS, 1)
    S._finish(S.start_stream_room_average_lookups(spark, folder, out), once=True)
    got = {r.seq: (r.avg_value, r.n_records) for r in
           sinks.read_appended(spark, f"{out}/answers", S.AVERAGE_LOOKUP_SCHEMA).collect()}
    assert got == {1: (23.0, 2), 2: (20.0, 1)}


def test_router_takes_readings_of_any_year(spark, folder, tmp_path):
    from roomtrace.streaming import sinks
    out = str(tmp_path / "years")
    # Made-up readings of senders whose clocks are far off.
    body = '{"sensorId":"s1","timestamp":[%d,1,2,3,4,5],"value":1}'
    years = [1500, 2026, 9999, 12000]
    _append(spark, folder, "reading_bodies", [(y, body % y, BASE) for y in years], schemas.READING_BODIES, 0)
    _append(spark, folder, "assignments", [(1, "kitchen", "s1", BASE)], schemas.ASSIGNMENTS, 0)
    S._finish(S.start_router(spark, folder, out), once=True)
    routed = sinks.read_appended(spark, f"{out}/routed", S.ROUTED_SCHEMA)
    assert {(r.seq, r.y) for r in routed.select("seq", F.year("ts").alias("y")).collect()} == {(y, y) for y in years}


def test_log_keeps_batch_and_streamed_appends(spark, folder, tmp_path):
    log = RoomLog(path=str(tmp_path / "log"))
    records = spark.createDataFrame([(i, b"kitchen" if i % 3 else b"office", b"{}") for i in range(90)],
                                    "seq long, key binary, value binary")
    append_to_log(records, log, "morning")
    append_to_log(records, log, "morning")
    _write_scenario(spark, folder, SCENARIO, 0)
    S._finish(S.start_router(spark, folder, str(tmp_path / "router"), log=log), once=True)
    append_to_log(records.where("seq = 1"), log, "evening")
    back = read_log(spark, log)
    assert back.count() == 90 + 6 + 1
    assert {bytes(h.value) for r in back.collect() for h in r.headers} == {READING_TYPE.encode()}
    # Within a file, each log partition's records stand in order.
    for path in _parquet(log.path):
        rows = [(r.partition, r.offset) for r in spark.read.parquet(path).collect()]
        assert rows == sorted(rows)


def _parquet(root):
    return [os.path.join(folder, f) for folder, _, names in os.walk(root) for f in names if f.endswith(".parquet")]
