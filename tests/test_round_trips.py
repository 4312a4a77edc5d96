"""Encoders and decoders undo each other over whole tables."""

import pytest
from pyspark.sql import functions as F

from roomtrace.operators import ingest, routing
from roomtrace.plans import batch, jobs
from roomtrace.streaming import services
from tests.support import data_dir


def _as_log(records):
    return records.select(
        F.col("seq").alias("offset"), F.lit(0).alias("partition"),
        F.lit("room-readings").alias("topic"), "key", "value",
        F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestamp_type"),
        F.array().cast("array<struct<key:string,value:binary>>").alias("headers"))


def _same(a, b):
    return a == b or (a != a and b != b)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_log_records_decode_to_routed_rows(spark, scale):
    folder = data_dir(scale)
    back = ingest.unpack_room_log(_as_log(batch.key_by_room(spark, folder)))
    assert back.where(F.col("reject_reason").isNotNull()).count() == 0
    got = {r.offset: r for r in back.collect()}
    routed = batch.routed_readings(spark, folder).collect()
    assert len(got) == len(routed)
    for r in routed:
        b = got[r.seq]
        assert (b.room_id, b.sensor_id, b.ts) == (r.room_id, r.sensor_id, r.ts)
        assert _same(b.value, r.value)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_exported_lines_read_back(spark, scale, tmp_path):
    folder = data_dir(scale)
    out = str(tmp_path / "export")
    lines = jobs.export_readings(spark, folder, out=out)
    back = {r.seq: r for r in jobs.read_exported_readings(spark, f"{out}/readings_json").collect()}
    readings = jobs.measurement_intake(spark, folder, out=str(tmp_path / "intake")).collect()
    assert lines.count() == len(readings) == len(back)
    for r in readings:
        b = back[r.seq]
        assert b.reject_reason is None
        assert (b.sensor_id, b.ts) == (r.sensor_id, r.ts)
        assert _same(b.value, r.value)


def test_readings_of_any_year_read_back(spark):
    """Made-up readings whose senders' clocks are far off."""
    stamps = ["[12000,1,2,3,4,5,123456000]", "[-44,1,2,3,4,5,123456000]", "[12000,1,2,3,4,5]",
              "[2024,1,2,3,4,59,999999999]", "[1500,12,31,0,0]", '"9999-12-31T23:59:59.5"', "null"]
    bodies = spark.createDataFrame(
        [(i, f'{{"sensorId":"s","timestamp":{t},"value":1}}') for i, t in enumerate(stamps)],
        "seq long, body string").withColumn("received_at", F.localtimestamp())
    read = ingest.accepted(ingest.ingest_readings(bodies)).withColumn("room_id", F.lit("r"))
    want = {(r.seq, r.t) for r in read.select("seq", F.col("ts").cast("string").alias("t")).collect()}
    assert len(want) == len(stamps) and sum(t is None for _, t in want) == 1
    logged = ingest.accepted(ingest.unpack_room_log(_as_log(routing.key_by_room(read))))
    assert {(r.offset, r.t) for r in
            logged.select("offset", F.col("ts").cast("string").alias("t")).collect()} == want
    lines = routing.export_lines(read).select("seq", F.col("line").alias("body"), F.localtimestamp().alias("received_at"))
    exported = ingest.accepted(ingest.ingest_readings(lines))
    assert {(r.seq, r.t) for r in exported.select("seq", F.col("ts").cast("string").alias("t")).collect()} == want


def test_streamed_log_equals_batch_records(spark):
    folder = data_dir("sf0.001")
    streamed = services.run_stream_publish_room_log(spark, folder)
    want = {r.seq: (bytes(r.key), bytes(r.value)) for r in batch.key_by_room(spark, folder).collect()}
    got = {r.seq: (bytes(r.key), bytes(r.value)) for r in streamed.collect()}
    assert got == want


def test_routing_job_log_keeps_each_room_in_one_partition(spark, tmp_path):
    from roomtrace.sources.log import RoomLog, read_log
    folder = data_dir("sf0.001")
    log = RoomLog(path=str(tmp_path / "log"), partitions=6)
    routed = jobs.reading_routing(spark, folder, log=log, out=str(tmp_path / "run"))
    records = read_log(spark, log)
    per_room = (ingest.unpack_room_log(records).groupBy("room_id")
                .agg(F.countDistinct("partition").alias("n")).collect())
    assert per_room and all(r.n == 1 for r in per_room)
    assert records.count() == routed.count()
    assert {r.partition for r in records.select("partition").distinct().collect()} <= set(range(6))


def test_intake_job_writes_rejects_and_lines(spark, tmp_path):
    folder = data_dir("odd")
    out = str(tmp_path / "intake")
    readings = jobs.measurement_intake(spark, folder, out=out)
    rejects = spark.read.parquet(f"{out}/rejects")
    reasons = {r.reject_reason for r in rejects.select("reject_reason").distinct().collect()}
    assert reasons <= {"missing_id", "bad_value"} and reasons
    assert spark.read.text(f"{out}/readings_json").count() == readings.count()
    distinct_rows = batch.read_table(spark, folder, "measurements").distinct().count()
    assert readings.count() + rejects.count() == distinct_rows


def test_assignment_job_writes_refused_requests(spark, tmp_path):
    folder = data_dir("odd")
    out = str(tmp_path / "assign")
    accepted = jobs.ingest_assignments(spark, folder, out=out)
    refused = spark.read.parquet(f"{out}/rejected_assignments")
    assert {r.reject_reason for r in refused.select("reject_reason").distinct().collect()} \
        <= {"missing_id"}
    assert refused.where("room_id is not null and sensor_id is not null").count() == 0
    total = batch.read_table(spark, folder, "assignments").count()
    assert accepted.count() + refused.count() == total


def test_registry_job_quarantines_unreadable_bodies(spark, tmp_path):
    folder = data_dir("odd")
    out = str(tmp_path / "registry")
    registry_rows = jobs.room_registry_sync(spark, folder, out=out)
    quarantine = spark.read.parquet(f"{out}/quarantine")
    reasons = {r.reject_reason for r in quarantine.select("reject_reason").distinct().collect()}
    assert reasons and reasons <= {"null_payload", "malformed_json"}
    assert registry_rows.count() == batch.room_registry(spark, folder).count()
