"""Tests that every job that loads the store splits a skewed date across tasks. The log lines are synthetic."""

import pyarrow.parquet as pq
import pytest

from moatlog.jobs import ingest
from moatlog.plans.registry import discover_plans
from tests.support import create_data_dir, make_line_records, rows

LINE_COUNT = 1200
# SQL expression that derives the input line count from each job's result.
COUNT_EXPRESSIONS = {
    "stream_picker_from_log_store": "sum(IF(period = 'all' AND panel = 'streams', hits, 0))",
    "ingest_fgt_stream": "count(DISTINCT line_id)",
    "dashboards_from_log_store": "sum(IF(panel = 'total', hits, 0))",
    "session_counts_from_log_store": "max(sessions)",
}


@pytest.mark.parametrize("name", COUNT_EXPRESSIONS)
def test_skewed_date_is_split_across_tasks_and_fully_counted(
    spark, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(ingest, "EVENT_BYTES_PER_TASK", 2**20)
    flow_fields = "type=traffic vd=root subtype=forward policytype=policy srcip=10.0.0.1 dstip=10.0.0.2"
    lines = (
        f"<189>1 2024-02-01T00:00:00Z fw - - - - {flow_fields} sessionid={session_id}"
        for session_id in range(LINE_COUNT)
    )
    data_dir = create_data_dir(
        tmp_path / "tables", fgt_syslog=make_line_records("fgt", lines)
    )
    assert rows(
        discover_plans()[name](spark, data_dir, f"{tmp_path}/logs"),
        COUNT_EXPRESSIONS[name],
    ) == [(LINE_COUNT,)]

    file_metadata = map(pq.read_metadata, (tmp_path / "logs").rglob("part-*.parquet"))
    events_per_file = [
        metadata.num_rows
        for metadata in file_metadata
        if "message" in metadata.schema.names
    ]
    assert sum(events_per_file) == LINE_COUNT and max(events_per_file) < 500
