"""Loading rules for raw measurements, JSON readings, room bodies and log records."""

import datetime as dt
import json
import math

import pytest

from roomtrace import schemas
from roomtrace.operators import ingest


def _bodies(spark, bodies):
    rows = [(i, b, dt.datetime(2026, 3, 2)) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, schemas.READING_BODIES)


# The payloads below are made up for the test.
READING_CASES = [
    ('{"sensorId":"a","timestamp":"2024-01-02T03:04:05.123456","value":1.5}',
     dt.datetime(2024, 1, 2, 3, 4, 5, 123456), 1.5, None),
    ('{"sensorId":"a","timestamp":[2024,1,2,3,4],"value":1}',
     dt.datetime(2024, 1, 2, 3, 4), 1.0, None),
    ('{"sensorId":"a","timestamp":[2024,1,2,3,4,5],"value":1}',
     dt.datetime(2024, 1, 2, 3, 4, 5), 1.0, None),
    ('{"sensorId":"a","timestamp":[2024,1,2,3,4,5,123456789],"value":1}',
     dt.datetime(2024, 1, 2, 3, 4, 5, 123456), 1.0, None),
    ('{"sensorId":"a","timestamp":"2024-01-02T03:04","value":2}',
     dt.datetime(2024, 1, 2, 3, 4), 2.0, None),
    ('{"sensorId":"a","timestamp":"2024-01-02T03:04:05.1","value":2}',
     dt.datetime(2024, 1, 2, 3, 4, 5, 100000), 2.0, None),
    ('{"sensorId":"a","value":"1.5"}', None, 1.5, None),
    ('{"sensorId":"a","value":"NaN"}', None, float("nan"), None),
    ('{"sensorId":"a","value":"-Infinity"}', None, float("-inf"), None),
    ('{"sensorId":"a","extra":1}', None, 0.0, None),
    ('{"value":3,"sensorId":"a","extra":{"deep":[1,2]}}', None, 3.0, None),
    ('{"sensorId":"a","value":null}', None, 0.0, None),
    ('{"sensorId":"a","timestamp":null,"value":4}', None, 4.0, None),
    ('{"sensorId":"a","value":"abc"}', None, None, "bad_value"),
    ('{"sensorId":"a","value":"1,5"}', None, None, "bad_value"),
    ('{"sensorId":"a","value":true}', None, None, "bad_value"),
    ('{"sensorId":"a","value":[1]}', None, None, "bad_value"),
    ('{"sensorId":"a","timestamp":[2024,13,2,3,4],"value":1}', None, None, "bad_timestamp"),
    ('{"sensorId":"a","timestamp":[2024,2,30,3,4],"value":1}', None, None, "bad_timestamp"),
    ('{"sensorId":"a","timestamp":[2024,2,3,25,4],"value":1}', None, None, "bad_timestamp"),
    ('{"sensorId":"a","timestamp":[2024,2,3,4,5,60],"value":1}', None, None, "bad_timestamp"),
    ('{"sensorId":"a","timestamp":[2024,2,3],"value":1}', None, None, "bad_timestamp"),
    ('{"sensorId":"a","timestamp":"yesterday","value":1}', None, None, "bad_timestamp"),
    ('{"sensorId":"a","timestamp":"2024-01-02 03:04","value":1}', None, None, "bad_timestamp"),
    ('{"sensorId":"a","timestamp":"2024-01-02T03:04","value":"abc"}', None, None, "bad_value"),
    ('{"sensorId":"a","timestamp":"[2024,1,2,3,4]","value":1}', None, None, "bad_timestamp"),
    ('{"sensorId":"a","timestamp":[2024,1,2,3,4,null],"value":1}', None, None, "bad_timestamp"),
    ('{"sensorId":"a","timestamp":"2024-01-02T03:04\\n","value":1}', None, None, "bad_timestamp"),
    ('{"sensorId":"a","value":1} trailing', None, None, "malformed_json"),
    ('{"sensorId":"a","value":1}{"sensorId":"b"}', None, None, "malformed_json"),
    ('{"sensorId":"a","value":1},{"sensorId":"b"}', None, None, "malformed_json"),
    ('', None, None, "malformed_json"),
    ('{bad', None, None, "malformed_json"),
    ('[1,2]', None, None, "malformed_json"),
    ('null', None, None, "malformed_json"),
    ("{'sensorId':'a'}", None, None, "malformed_json"),
    (None, None, None, "null_payload"),
]


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


def test_reading_bodies(spark):
    got = {r.seq: r for r in ingest.ingest_readings(
        _bodies(spark, [c[0] for c in READING_CASES])).collect()}
    for i, (body, ts, value, reason) in enumerate(READING_CASES):
        row = got[i]
        assert row.reject_reason == reason, body
        if reason is None:
            assert row.sensor_id == "a", body
            assert row.ts == ts, body
            assert _same(row.value, value), body
        else:
            assert (row.sensor_id, row.ts, row.value) == (None, None, None), body


def test_sensor_id_kept_exactly(spark):
    # Made-up ids: upper case, leading space, missing.
    bodies = ['{"sensorId":"TEMP-01","value":1}', '{"sensorId":" temp-01","value":1}',
              '{"value":1}']
    rows = sorted(ingest.ingest_readings(_bodies(spark, bodies)).collect(), key=lambda r: r.seq)
    assert [r.sensor_id for r in rows] == ["TEMP-01", " temp-01", None]
    assert all(r.reject_reason is None for r in rows)


MEASUREMENT_CASES = [
    ("a", "21.5", 21.5, None), ("a", "1e3", 1000.0, None), ("a", " 21.4 ", 21.4, None),
    ("a", "2.137e+01", 21.37, None), ("a", "NaN", float("nan"), None),
    ("a", "Infinity", float("inf"), None), ("a", "-Infinity", float("-inf"), None),
    ("a", "inf", float("inf"), None), ("a", "INF", float("inf"), None),
    ("a", "-infinity", float("-inf"), None), ("a", "nan", float("nan"), None),
    ("a", "-inf", None, "bad_value"), ("a", "+Infinity", None, "bad_value"),
    ("a", "abc", None, "bad_value"), ("a", "1,5", None, "bad_value"),
    ("a", "", None, "bad_value"), ("a", None, None, "bad_value"),
    (None, "1", None, "missing_id"), (None, "abc", None, "missing_id"),
]


def test_measurements(spark):
    stamp = dt.datetime(2026, 3, 2, 1, 2, 3)
    rows = [(i, sid, text, stamp) for i, (sid, text, _, _) in enumerate(MEASUREMENT_CASES)]
    # A row repeated in full is one measurement.
    rows.append(rows[0])
    df = spark.createDataFrame(rows, schemas.MEASUREMENTS)
    got = ingest.validate_measurements(df).collect()
    assert len(got) == len(MEASUREMENT_CASES)
    by_seq = {r.seq: r for r in got}
    for i, (sid, text, value, reason) in enumerate(MEASUREMENT_CASES):
        assert by_seq[i].reject_reason == reason, text
        assert _same(by_seq[i].value, value), text
        assert by_seq[i].sensor_id == sid


def test_room_bodies(spark):
    # Made-up room records.
    bodies = ['{"id":"kitchen","description":"old"}', '{"id":"office"}',
              '{"description":"no id"}', 'null', None, '{bad', '"text"',
              '{"id":"lobby","description":null,"extra":[1]}']
    rows = [(i, b, dt.datetime(2026, 3, 2)) for i, b in enumerate(bodies)]
    got = sorted(ingest.ingest_rooms(spark.createDataFrame(rows, schemas.ROOM_BODIES)).collect(),
                 key=lambda r: r.seq)
    assert [(r.room_id, r.description, r.reject_reason) for r in got] == [
        ("kitchen", "old", None), ("office", None, None), (None, "no id", None),
        (None, None, "null_payload"), (None, None, "null_payload"),
        (None, None, "malformed_json"), (None, None, "malformed_json"),
        ("lobby", None, None)]


def test_log_records(spark):
    good = json.dumps({"sensorId": "s1", "timestamp": [2026, 3, 2, 1, 2, 3, 4000],
                       "value": 2.5}).encode()
    # Made-up log records, including bytes that are not UTF-8.
    records = [(b"kitchen", good), (None, good), (b"kitchen", None), (b"kitchen", b"\xc3\x28"),
               (b"kitchen", b'{"sensorId":"s1","value":"abc"}'),
               (b"kitchen", b'{"sensorId":"s1","timestamp":[2026,2,30,1,1],"value":1}')]
    rows = [(i, 0, "room-readings", k, v, dt.datetime(2026, 3, 2), 0, [])
            for i, (k, v) in enumerate(records)]
    df = spark.createDataFrame(rows, schemas.ROOM_LOG)
    got = sorted(ingest.unpack_room_log(df).collect(), key=lambda r: r.offset)
    assert [r.reject_reason for r in got] == [
        None, "null_key", "null_payload", "malformed_json", "bad_value", "bad_timestamp"]
    first = got[0]
    assert (first.room_id, first.sensor_id, first.value) == ("kitchen", "s1", 2.5)
    assert first.ts == dt.datetime(2026, 3, 2, 1, 2, 3, 4)
    assert all(r.room_id is None for r in got[1:])


@pytest.mark.parametrize("text", ["2026-03-04T10:11:12.123456789", "2026-03-04T10:11:12.000001"])
def test_fraction_truncates_to_microseconds(spark, text):
    body = json.dumps({"sensorId": "a", "timestamp": text, "value": 1})
    row = ingest.ingest_readings(_bodies(spark, [body])).collect()[0]
    assert row.ts == dt.datetime.fromisoformat(text[:26])
