"""Tests that ingest task sizing scans each feed only once. The log lines are synthetic."""

from collections import Counter

import pytest
from pyspark.sql.functions import udf

from moatlog.jobs import ingest
from moatlog.plans.inputs import ingested
from moatlog.sources.landing import Feed
from tests.support import create_data_dir, make_line_records, rows


@pytest.mark.parametrize("listeners", [["mail"], ["mail", "sandbox"]])
def test_task_sizing_reads_each_line_once_across_listeners(
    spark, tmp_path, monkeypatch, listeners
):
    values = ["date=2024-02-01 time=10:00:00"] * 1000
    lines = [
        line
        for n, listener in enumerate(listeners)
        for line in make_line_records(listener, values, n * len(values))
    ]
    read_count = spark.sparkContext.accumulator(0)
    original_skim = Feed.skim
    counting_udf = udf(
        lambda value: read_count.add(1) or value, useArrow=False
    ).asNondeterministic()
    monkeypatch.setattr(
        Feed,
        "skim",
        lambda *args: original_skim(*args).withColumn("value", counting_udf("value")),
    )
    monkeypatch.setattr(ingest, "BUSY_LISTENER_LINES", len(values))
    monkeypatch.setattr(ingest, "EVENT_BYTES_PER_TASK", 2**20)
    cached_rdds_before = set(spark.sparkContext._jsc.getPersistentRDDs())

    store = ingested(
        spark,
        create_data_dir(tmp_path / "tables", appliance_syslog=lines),
        f"{tmp_path}/store",
        listeners,
    )

    stored_rows = rows(store.read(), "line_id", store.file_of_row)
    assert [line_id for line_id, _ in stored_rows] == list(range(len(lines)))
    assert max(Counter(file for _, file in stored_rows).values()) < 500
    assert read_count.value == len(lines)
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdds_before
