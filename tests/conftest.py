import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from roomtrace.session import build_session
    spark = build_session("local[8]", app_name="roomtrace-tests", shuffle_partitions=8,
                          extra_conf={"spark.checkpoint.dir":
                                      str(tmp_path_factory.mktemp("checkpoints"))})
    yield spark
    spark.stop()
