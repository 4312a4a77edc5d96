"""A small routing scenario whose every answer is known by hand.

Sensors move between rooms; each reading must stay in the room its sensor
was in when it arrived.  Event times fall as seq rises, to show that they
play no part.  The rows are made up for the test.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from roomtrace import schemas
from roomtrace.operators import lookups, metrics, registry
from roomtrace.operators import routing as R

# (seq, event, sensor, room, value)
SCENARIO = [
    (1, "reading", "s1", None, 99.0),
    (2, "assign", "s1", "kitchen", None),
    (3, "reading", "s1", None, 20.0),
    (4, "assign", "s2", "kitchen", None),
    (5, "reading", "s2", None, 26.0),
    (6, "reading", "s1", None, 20.0),
    (7, "assign", "s1", "office", None),
    (8, "reading", "s1", None, 10.0),
    (9, "reading", "s3", None, 50.0),
    (10, "assign", "s1", "office", None),
    (11, "reading", "s1", None, -4.0),
    (12, "assign", "s2", "cellar", None),
    (13, "assign", "s4", "unknown", None),
    (14, "reading", "s4", None, 0.0),
]


def readings_df(spark, rows=SCENARIO):
    base = dt.datetime(2026, 3, 30)
    data = [(seq, sensor, base - dt.timedelta(minutes=seq), value)
            for seq, kind, sensor, _, value in rows if kind == "reading"]
    return spark.createDataFrame(data, schemas.READING)


def assignments_df(spark, rows=SCENARIO):
    data = [(seq, sensor, room) for seq, kind, sensor, room, _ in rows if kind == "assign"]
    return spark.createDataFrame(data, "seq long, sensor_id string, room_id string")


def bodies(rows):
    base = dt.datetime(2026, 3, 30)
    out = []
    for seq, kind, sensor, _, value in rows:
        if kind == "reading":
            ts = base - dt.timedelta(minutes=seq)
            out.append((seq, json.dumps({"sensorId": sensor, "timestamp": ts.isoformat(),
                                         "value": value}), base))
    return out


def assignment_rows(rows):
    return [(seq, room, sensor, dt.datetime(2026, 3, 30))
            for seq, kind, sensor, room, _ in rows if kind == "assign"]


@pytest.fixture(scope="module")
def attached(spark):
    return R.attach_room(readings_df(spark), assignments_df(spark)).cache()


def test_attach_room(attached):
    rooms = {r.seq: r.room_id for r in attached.collect()}
    assert rooms == {1: None, 3: "kitchen", 5: "kitchen", 6: "kitchen", 8: "office",
                     9: None, 11: "office", 14: "unknown"}


def test_dropped_reasons(spark, attached):
    got = {r.seq: r.reason for r in R.dropped(attached, assignments_df(spark)).collect()}
    assert got == {1: R.NOT_YET_ASSIGNED, 9: R.NEVER_ASSIGNED}


def test_room_means(attached):
    got = {r.room_id: (r.avg_value, r.n_readings)
           for r in metrics.room_means(R.routed(attached), count_name="n_readings").collect()}
    assert got == {"kitchen": (22.0, 3), "office": (3.0, 2), "unknown": (0.0, 1)}


def test_value_history_and_running_mean(attached):
    hist = {r.room_id: r["values"] for r in
            metrics.value_history(R.routed(attached), ["seq"]).collect()}
    assert hist == {"kitchen": [20.0, 26.0, 20.0], "office": [10.0, -4.0], "unknown": [0.0]}
    running = {r.seq: (r.n_so_far, r.running_avg) for r in
               metrics.running_means(R.routed(attached), ["seq"]).collect()}
    assert running == {3: (1, 20.0), 5: (2, 23.0), 6: (3, 22.0), 8: (1, 10.0), 11: (2, 3.0),
                       14: (1, 0.0)}


def test_registry(spark):
    valid = assignments_df(spark)
    current = {r.sensor_id: r.room_id for r in registry.current_assignments(valid).collect()}
    assert current == {"s1": "office", "s2": "cellar", "s4": "unknown"}
    members = {r.room_id: r.sensor_ids for r in registry.sensors_by_room(valid).collect()}
    assert members == {"kitchen": [], "office": ["s1"], "cellar": ["s2"], "unknown": ["s4"]}
    vacated = {r.room_id: r.n_sensors_ever for r in registry.vacated_rooms(valid).collect()}
    assert vacated == {"kitchen": 2}
    moves = [(r.seq, r.from_room, r.to_room) for r in
             registry.sensor_moves(valid).orderBy("seq").collect()]
    assert moves == [(2, None, "kitchen"), (4, None, "kitchen"), (7, "kitchen", "office"),
                     (12, "kitchen", "cellar"), (13, None, "unknown")]


def test_room_for_sensor(spark):
    valid = assignments_df(spark)
    sensors = spark.createDataFrame([("s1",), ("s3",), ("s4",), (None,)], "sensor_id string")
    got = {r.sensor_id: r.room_id for r in
           registry.room_for_sensor(sensors, registry.current_assignments(valid)).collect()}
    assert got == {"s1": "office", "s3": "unknown", "s4": "unknown"}


def test_average_for_requested_rooms(spark, attached):
    means = metrics.room_means(R.routed(attached))
    keys = spark.createDataFrame([("kitchen",), ("cellar",)], "room_id string")
    got = {r.room_id: (r.avg_value, r.n_records) for r in
           metrics.means_for_keys(keys, means).collect()}
    assert got == {"kitchen": (22.0, 3), "cellar": (None, 0)}


def test_lookup_at_request_time(spark):
    valid = assignments_df(spark)
    asks = spark.createDataFrame(
        [(1, dt.datetime(2026, 3, 30), "/roomForSensor", "s1"),
         (7, dt.datetime(2026, 3, 30), "/roomForSensor", "s1"),
         (8, dt.datetime(2026, 3, 30), "/roomForSensor", "s1"),
         (9, dt.datetime(2026, 3, 30), "/roomForSensor", "s3"),
         (10, dt.datetime(2026, 3, 30), "/roomForSensor", None)], schemas.LOOKUPS)
    got = {r.seq: r.room_id for r in lookups.room_for_sensor_at_request(asks, valid).collect()}
    # A request sees only assignments with a smaller seq.
    assert got == {1: "unknown", 7: "kitchen", 8: "office", 9: "unknown"}


def test_room_registry_upsert(spark):
    rooms = spark.createDataFrame(
        [(1, "kitchen", "old"), (2, "office", "desk"), (3, "kitchen", "new"), (4, "office", None),
         (5, None, "no id"), (6, None, "still no id")],
        "seq long, room_id string, description string")
    reg = registry.room_registry(rooms)
    got = {r.room_id: (r.description, r.seq) for r in reg.collect()}
    assert got == {"kitchen": ("new", 3), "office": (None, 4), None: ("still no id", 6)}
    keys = spark.createDataFrame([("kitchen",), ("office",), ("attic",)], "room_id string")
    found = {r.room_id: (r.found, r.description) for r in
             registry.lookup_rooms(keys, reg).collect()}
    assert found == {"kitchen": (True, "new"), "office": (True, None), "attic": (False, None)}


def test_key_by_room_round_trip(spark, attached):
    from roomtrace.operators import ingest
    records = R.key_by_room(R.routed(attached))
    log = records.select(
        F.col("seq").alias("offset"), F.lit(0).alias("partition"),
        F.lit("room-readings").alias("topic"), "key", "value",
        F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestamp_type"),
        F.array().cast("array<struct<key:string,value:binary>>").alias("headers"))
    back = ingest.unpack_room_log(log)
    assert back.where(F.col("reject_reason").isNotNull()).count() == 0
    got = sorted((r.offset, r.room_id, r.sensor_id, r.ts, r.value) for r in back.collect())
    want = sorted((r.seq, r.room_id, r.sensor_id, r.ts, r.value)
                  for r in R.routed(attached).collect())
    assert got == want


def test_export_lines_read_back(spark, tmp_path):
    from roomtrace.plans.jobs import read_exported_readings
    # Made-up readings, including NaN, infinities, a null time and odd text.
    rows = [(1, "s1", dt.datetime(2026, 3, 2, 1, 2, 3, 456789), 1.25),
            (2, 'quote"and\\slash', dt.datetime(2026, 3, 2, 1, 2, 3), float("nan")),
            (3, "Küche 2", None, float("inf")), (4, "s4", dt.datetime(2026, 3, 2), float("-inf")),
            (5, "s5", dt.datetime(2026, 3, 2, 23, 59, 59, 1), -0.1)]
    readings = spark.createDataFrame(rows, schemas.READING)
    path = str(tmp_path / "lines")
    R.export_lines(readings).select("line").write.text(path)
    back = {r.seq: r for r in read_exported_readings(spark, path).collect()}
    for seq, sensor, ts, value in rows:
        got = back[seq]
        assert got.reject_reason is None
        assert (got.sensor_id, got.ts) == (sensor, ts)
        assert got.value == value or (value != value and got.value != got.value)


def test_sensor_stints(spark):
    moves = registry.sensor_moves(assignments_df(spark))
    got = {(r.sensor_id, r.room_id, r.since_seq): (r.n_readings, r.avg_value)
           for r in R.sensor_stints(readings_df(spark), moves).collect()}
    # The repeat assignment of s1 to the office (seq 10) starts no new stay.
    assert got == {("s1", "kitchen", 2): (2, 20.0), ("s1", "office", 7): (2, 3.0),
                   ("s2", "kitchen", 4): (1, 26.0), ("s4", "unknown", 13): (1, 0.0)}


def test_room_occupancy_timeline(spark):
    got = sorted((r.room_id, r.seq, r.change, r.n_sensors) for r in
                 registry.occupancy_timeline(assignments_df(spark)).collect())
    assert got == [("cellar", 12, 1, 1), ("kitchen", 2, 1, 1), ("kitchen", 4, 1, 2),
                   ("kitchen", 7, -1, 1), ("kitchen", 12, -1, 0), ("office", 7, 1, 1),
                   ("unknown", 13, 1, 1)]
