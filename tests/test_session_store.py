"""Tests for appending to the session log store."""

import pyarrow.parquet as pq
from moatlog.session import tuned
from tests.support import at, rows, session

MAX_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def test_tuning_preserves_explicit_session_config(spark):
    isolated_spark = spark.newSession()
    isolated_spark.conf.set(MAX_WRITERS_KEY, "3")
    with tuned(isolated_spark, {MAX_WRITERS_KEY: "32"}):
        assert isolated_spark.conf.get(MAX_WRITERS_KEY) == "3"
    assert isolated_spark.conf.get(MAX_WRITERS_KEY) == "3"
