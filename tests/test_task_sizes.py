"""Tests that the data volume per task stays bounded as the input grows."""

from collections import Counter

import pytest

from moatlog.jobs import ingest
from moatlog.operators import ranges
from moatlog.operators.lookups import Lookups
from moatlog.operators.skew import repartition_by_weight
from moatlog.products.mapping import Product
from moatlog.sources.log_store import LogStore
from moatlog.sources.tables import SCHEMAS
from tests.support import make_df, make_lines_df, rows


@pytest.mark.parametrize("large_location_table", [False, True])
def test_skewed_date_partition_is_split_by_event_size(
    spark, tmp_path, monkeypatch, large_location_table
):
    monkeypatch.setattr(ingest, "EVENT_BYTES_PER_TASK", 2**20)
    monkeypatch.setattr(ranges, "BROADCAST_ROWS", 0)
    geo_ranges_df = (
        make_df(spark, SCHEMAS["geo_ranges"], [{"cidr": "198.18.0.0/24"}])
        if large_location_table
        else None
    )
    # Synthetic lines: one high-volume date, one late-arriving line and one null line.
    messages = ["date=2024-02-01 time=10:00:00"] * 3000 + [
        "date=2024-01-05 time=10:00:00",
        None,
    ]
    lines_df = (
        make_lines_df(spark, "fgt", messages)
        .selectExpr("*", "'lines' AS file", "0L AS byte_offset")
        .coalesce(1)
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

    stored_rows = rows(
        store.read(), "line_id", "message", "day(event_date)", store.file_of_row
    )
    assert [row[:3] for row in stored_rows] == [
        (n, message, 5 if n == 3000 else 1) for n, message in enumerate(messages)
    ]
    rows_per_file = Counter(row[3] for row in stored_rows)
    assert max(rows_per_file.values()) < 500 and len(rows_per_file) <= 10


def test_only_hot_keys_are_split_across_partitions(spark):
    keys = [1] * 900 + [2] * 50 + [3] * 5 + [4] * 5 + [None] * 5
    input_df = make_df(spark, "id INT, key INT", enumerate(keys))
    partitioned_rows = rows(
        repartition_by_weight(input_df, "key", {1: 900, 2: 50, 3: 5}, 100, "id"),
        "id",
        "key",
        "spark_partition_id()",
    )
    assert [row[:2] for row in partitioned_rows] == list(enumerate(keys))
    assert Counter(key for key, _ in {row[1:] for row in partitioned_rows}) == {
        1: 9,
        2: 1,
        3: 1,
        4: 1,
        None: 1,
    }
    assert max(Counter(row[2] for row in partitioned_rows).values()) < 140
