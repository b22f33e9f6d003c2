"""Tests for rollup sums, which may exceed 64 bits."""

import re

from moatlog.operators.rollups import aggregate_stats
from tests.support import make_df, physical_plan, rows


def test_sums_are_exact_without_per_row_decimal_arithmetic(spark):
    groups = [
        [2**63 - 1] * 5,
        [-(2**63)] * 5,
        [2**32 - 1] * 3,
        [-1, 2**32],
        [-7, 7, None],
        [None],
    ]
    logs_df = make_df(
        spark,
        "key INT, sessionid INT, n BIGINT",
        [(k, 1, n) for k, values in enumerate(groups) for n in values],
    )
    totals_df = aggregate_stats(logs_df, ["key"], {"n": "n"})
    assert not re.search(r"partial_sum\(cast\(\S+ as decimal", physical_plan(totals_df))
    assert totals_df.select("stats.n_sum").dtypes == [("n_sum", "decimal(38,0)")]
    assert rows(totals_df, "key", "stats.n_sum") == [
        (k, sum(filter(None, values))) for k, values in enumerate(groups)
    ]
