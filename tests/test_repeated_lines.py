"""Tests that duplicate lines are spread across tasks like any high-volume date partition. The lines are synthetic."""

from collections import Counter

import pytest

from moatlog.jobs import ingest
from moatlog.operators import ranges
from moatlog.operators.lookups import Lookups
from moatlog.products.mapping import Product
from moatlog.sources.log_store import LogStore
from moatlog.sources.tables import MIXED_RAW_LINES_SCHEMA, SCHEMAS
from tests.support import make_df, make_line_records, rows


@pytest.mark.parametrize("large_location_table", [False, True])
@pytest.mark.parametrize("line_id", [7, None])
def test_duplicate_lines_are_preserved_and_spread_across_tasks(
    spark, tmp_path, monkeypatch, line_id, large_location_table
):
    monkeypatch.setattr(ingest, "EVENT_BYTES_PER_TASK", 2**20)
    monkeypatch.setattr(ranges, "BROADCAST_ROWS", 0)
    geo_ranges_df = (
        make_df(spark, SCHEMAS["geo_ranges"], [{"cidr": "198.18.0.0/24"}])
        if large_location_table
        else None
    )
    messages = ["date=2024-02-01 time=10:00:00"] * 3000
    duplicates_df = make_df(
        spark,
        MIXED_RAW_LINES_SCHEMA,
        [line | {"line_id": line_id} for line in make_line_records("fgt", messages)],
    )
    lines_df = duplicates_df.selectExpr(
        "*", "'lines' AS file", "CAST(NULL AS BIGINT) AS byte_offset"
    )
    store = LogStore(spark, str(tmp_path))
    store.commit(
        ingest.stage_lines(
            store,
            lines_df,
            [Product("fgt", "fgt", {})],
            Lookups(geo_ranges=geo_ranges_df),
        )
    )

    stored_rows = rows(store.read(), "line_id", "message", store.file_of_row)
    assert [row[:2] for row in stored_rows] == [
        (line_id, message) for message in messages
    ]
    assert max(Counter(row[2] for row in stored_rows).values()) < 500
    assert "serial" not in store.written_columns(store.parts()).names
