"""Tests for atomic commits, compaction and file cleanup."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from moatlog.plans.storage import compact_log_store
from tests.support import at, collect_dicts, rows, run_sql

SCHEMA = "n INT, folder STRING"


def list_partition_files(store, event_date):
    return sorted(
        path
        for part in store.parts()
        if part["event_date"] == event_date
        for path in Path(store.root, part.path).glob("*.parquet")
    )


def test_compaction_plan_reports_every_date(spark, data_dir):
    report = compact_log_store(spark, data_dir)
    expected = run_sql(
        data_dir,
        """SELECT CAST(timezone('UTC', ts) AS DATE) AS day,
           day < (SELECT CAST(timezone('UTC', max(received_at)) AS DATE) FROM fw_traffic),
           count(*), count(DISTINCT log_id), coalesce(sum(sentbyte + rcvdbyte), 0), min(ts), max(ts)
           FROM fw_traffic GROUP BY day ORDER BY day""",
    )
    assert rows(report.drop("files_before", "files_after")) == [
        tuple(row.values()) for row in expected.to_pylist()
    ]
    assert all(
        row["files_after"] == (1 if row["closed"] else row["files_before"])
        for row in collect_dicts(report)
    )
