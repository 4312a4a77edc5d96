"""Reports and repair jobs against plain Python, on rows made up for the tests."""

import datetime as dt
import json
import random
import statistics
from collections import defaultdict

from pyspark.sql import functions as F

from roomtrace import schemas
from roomtrace.operators import ingest, outliers, quality
from roomtrace.plans import batch, jobs
from roomtrace.sources.log import READING_TYPE, TYPE_HEADER, RoomLog, read_log

START = dt.datetime(2026, 3, 2)


def _hour(h):
    return START + dt.timedelta(hours=h)


def test_data_gaps_match_an_hourly_walk(spark):
    rng = random.Random(11)
    moves = [(i, f"s{rng.randrange(4)}", rng.choice("abc"), _hour(rng.randrange(60))) for i in range(40)]
    records = [(rng.choice("abcd"), _hour(rng.randrange(80))) for _ in range(50)]
    end = 90
    got = quality.data_gaps(
        spark.createDataFrame(moves, "seq long, sensor_id string, room_id string, received_at timestamp_ntz"),
        spark.createDataFrame(records, "room_id string, t timestamp_ntz").select(
            "room_id", F.expr("timestampadd(MICROSECOND, timestampdiff(MICROSECOND, timestamp_ntz'1970-01-01', t), "
                              "timestamp'1970-01-01 00:00:00Z')").alias("log_time")),
        int((_hour(end) - dt.datetime(1970, 1, 1)).total_seconds() * 1_000_000), 5 * 3600).collect()
    want = set()
    for room in "abcd":
        start = None
        for h in range(end + 1):
            latest = {}
            for seq, sensor, to, at in sorted(moves, key=lambda m: (m[3], m[0])):
                if at <= _hour(h):
                    latest[sensor] = to
            held, logged = room in latest.values(), (room, _hour(h)) in records
            if start is not None and (logged or not held):
                if h - start >= 5:
                    want.add((room, _hour(start), _hour(h)))
                start = None
            if held and start is None:
                start = h
        if start is not None and end - start >= 5:
            want.add((room, _hour(start), None))
    assert want and any(until is None for _, _, until in want)
    assert {tuple(r) for r in got} == want


def test_outliers_match_brute_force_with_a_hot_sensor(spark):
    rng = random.Random(4)
    rows = [(i, "hot" if i % 10 else f"s{i % 70}", float(rng.choice([rng.gauss(20, 1), round(rng.gauss(20, 2)), 95.5])))
            for i in range(4000)]
    rows += [(9000 + i, "still", 5.0) for i in range(12)] + [(9100, "still", 6.0), (9101, "few", 1.0), (9102, "few", 99.0)]
    rows += [(9200, "hot", float("nan")), (9201, "few", float("-inf"))]
    got = {r.seq: r.score for r in outliers.outliers(
        spark.createDataFrame(rows, "seq long, sensor_id string, value double")).collect()}
    values = defaultdict(list)
    for _, sensor, value in rows:
        if abs(value) < float("inf"):
            values[sensor].append(value)
    want = {}
    for seq, sensor, value in rows:
        if not abs(value) < float("inf"):
            want[seq] = None
            continue
        middle = statistics.median(values[sensor])
        spread = statistics.median(abs(v - middle) for v in values[sensor])
        score = 0.6745 * abs(value - middle) / spread if spread else float("inf") * (value != middle or 0)
        if len(values[sensor]) >= 10 and score > 3.5:
            want[seq] = score
    assert want.keys() == got.keys() and len(want) > 100 and want[9100] == float("inf")
    assert all(a == got[k] or abs(a - got[k]) < 1e-9 * a for k, a in want.items())


def test_id_variants_keep_letters_apart_but_not_white_space(spark):
    ids = ["Raum 1", "raum 1", "\u00a0raum 1\u3000", "raum  1", "K\u00fcche", "Ku\u0308che", "K\u00dcCHE", "", " \t", "solo"]
    rows = spark.createDataFrame([("room", i, 1, 2) for i in ids for _ in range(2)],
                                 "kind string, id string, n_assignments long, n_readings long")
    got = {r.id: (r.common_id, r.n_assignments, r.n_readings) for r in quality.id_variants(rows).collect()}
    assert got == {i: (c, 2, 4) for i, c in [
        ("Raum 1", "raum 1"), ("raum 1", "raum 1"), ("\u00a0raum 1\u3000", "raum 1"), ("K\u00fcche", "k\u00fcche"),
        ("K\u00dcCHE", "k\u00fcche"), ("", ""), (" \t", "")]}


def _table(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def test_republished_log_reads_to_its_end(spark, tmp_path):
    good = json.dumps({"sensorId": "s", "timestamp": None, "value": 1.5}).encode()
    own, other = (TYPE_HEADER, b"some.other.Type"), ("trace", b"1")
    rows = [(5, 0, "room-readings", b"kitchen", good, START, 0, None), (6, 0, "room-readings", b"kitchen", b"{", START, 0, []),
            (2, 1, "room-readings", b"office", good, START, 0, [own, other, own]),
            (7, 0, "room-readings", b"kitchen", good, START, 0, [other])]
    folder, again = str(tmp_path / "in"), str(tmp_path / "again")
    _table(spark, folder, "room_log", rows, schemas.ROOM_LOG)
    log = RoomLog(path=f"{again}/room_log.parquet")
    first = {(r.partition, r.offset): r for r in jobs.republish_room_log(spark, folder, log, str(tmp_path / "out")).collect()}
    typed = (TYPE_HEADER, READING_TYPE.encode())
    assert {k: [(h.key, bytes(h.value)) for h in r.headers] for k, r in first.items()} == {
        (0, 5): [typed], (1, 2): [other, typed], (0, 7): [other, typed]}
    assert [r.reject_reason for r in spark.read.parquet(str(tmp_path / "out/quarantine")).collect()] == ["malformed_json"]
    back = read_log(spark, log)
    assert ingest.log_records(back).count() == 3
    assert len({r.partition for r in back.where(F.col("key") == b"kitchen").collect()}) == 1
    # Publishing the new log again changes no record.
    second = jobs.republish_room_log(spark, again).collect()
    content = lambda rows: sorted((bytes(r.key), bytes(r.value), r.headers) for r in rows)
    assert content(second) == content(first.values())


def test_backfill_appends_each_reading_once(spark, tmp_path):
    folder, log = str(tmp_path / "in"), RoomLog(path=str(tmp_path / "log"))
    body = lambda sensor: json.dumps({"sensorId": sensor, "value": 1})
    _table(spark, folder, "reading_bodies", [(1, body("s1"), START), (4, body("s1"), START), (5, body("s2"), START),
                                             (6, body(None), START)], schemas.READING_BODIES)
    _table(spark, folder, "assignments", [(3, "kitchen", "s1", START), (9, "office", "s1", START)], schemas.ASSIGNMENTS)
    routed = jobs.reading_routing(spark, folder, log, str(tmp_path / "routing"))
    for run in ("first", "second"):
        recovered = jobs.backfill_dropped_readings(spark, folder, log, str(tmp_path / run))
        assert [(r.seq, r.room_id) for r in recovered.collect()] == [(1, "kitchen")]
    assert {r.seq for r in routed.collect()} == {4}
    assert sorted(r.offset for r in read_log(spark, log).collect()) == [1, 4]


def test_restated_means_follow_event_time(spark, tmp_path):
    folder = str(tmp_path / "in")
    at = lambda h: [2026, 3, 2, h, 0]
    body = lambda h, v: json.dumps({"sensorId": "s1", "timestamp": h and at(h), "value": v})
    _table(spark, folder, "assignments", [(1, "kitchen", "s1", _hour(1)), (5, "office", "s1", _hour(5))], schemas.ASSIGNMENTS)
    # Late by hours, on time, ahead of its arrival, and without an event time.
    _table(spark, folder, "reading_bodies", [(6, body(2, 10), _hour(6)), (7, body(6, 20), _hour(7)), (3, body(9, 30), _hour(3)),
                                             (8, body(None, 40), _hour(8))], schemas.READING_BODIES)
    got = {r.room_id: tuple(r)[1:] for r in jobs.restated_room_averages(spark, folder, str(tmp_path / "out")).collect()}
    assert got == {"kitchen": (1, 30.0, 2, 20.0), "office": (3, 70.0 / 3, 2, 30.0)}
    assert [r.seq for r in spark.read.parquet(str(tmp_path / "out/moved_readings")).collect()] == [6]


def test_retries_and_repeats_are_counted(spark, tmp_path):
    folder = str(tmp_path / "in")
    body = json.dumps({"sensorId": "s1", "value": 1})
    _table(spark, folder, "reading_bodies", [(1, body, START), (2, body, START), (3, body + " ", START), (4, "{", START)],
           schemas.READING_BODIES)
    record = lambda offset, partition, key: (offset, partition, "room-readings", key, body.encode(), START, 0, [])
    _table(spark, folder, "room_log", [record(1, 0, b"a"), record(2, 0, b"a"), record(3, 0, b"b"), record(4, 0, b"a"),
                                       record(5, 1, b"a")], schemas.ROOM_LOG)
    assert [tuple(r) for r in batch.retried_readings(spark, folder).collect()] == [("s1", 3, 1)]
    assert {tuple(r) for r in batch.log_producer_retries(spark, folder).collect()} == {("a", 4, 1), ("b", 1, 0)}
