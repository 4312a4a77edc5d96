"""The command-line runner finds every job and writes a result where asked."""

import inspect

from roomtrace import cli
from tests.support import data_dir


def test_jobs_take_spark_and_folder():
    jobs = cli.available_jobs()
    assert {"routed_room_averages", "reading_routing", "room_average_service"} <= set(jobs)
    for fn in jobs.values():
        assert list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"]


def test_writes_result(spark, tmp_path):
    out = str(tmp_path / "means")
    cli.main(["room_averages", data_dir("sf0.001"), "--out", out])
    written = spark.read.parquet(out)
    assert written.columns == ["room_id", "avg_value", "n_records"]
    assert written.count() > 0
