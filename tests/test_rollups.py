"""Tests for computing rollup statistics and merging them into a stored table."""

from datetime import date

import pytest

from moatlog.jobs import rollup_table
from moatlog.jobs.rollup_table import RollupTable
from moatlog.operators.lookups import Lookups
from moatlog.operators.rollups import (
    ADDRESS_ROLLUP,
    DIRECTION_ROLLUP,
    LOCALITY_ROLLUP,
    merge_stats,
    build_rollup,
)
from moatlog.sources.tables import SCHEMAS
from tests.support import at, make_df, rows, session, make_sessions_df

MAX_DURATION_SECONDS = (2**63 - 1) // 10**9


def statistics(rollup, measure):
    return rows(
        rollup,
        *(f"stats.{measure}_{name}" for name in ("count", "min", "max", "avg", "sum")),
    )


@pytest.mark.parametrize("split", [False, True])
def test_statistics_handle_nulls_and_overflow_with_and_without_merge(spark, split):
    logs = [
        session(duration=seconds, sentbyte=n)
        for n, seconds in enumerate(
            [MAX_DURATION_SECONDS] * 3 + [MAX_DURATION_SECONDS + 1, None]
        )
    ]
    if split:
        first, second = (
            build_rollup(make_sessions_df(spark, batch))
            for batch in (logs[:2], logs[2:])
        )
        rollup = merge_stats(first.union(second), DIRECTION_ROLLUP)
    else:
        rollup = build_rollup(make_sessions_df(spark, logs))
    max_ns = MAX_DURATION_SECONDS * 10**9
    assert statistics(rollup, "duration_ns") == [
        (3, max_ns, max_ns, pytest.approx(max_ns), 3 * max_ns)
    ]
    assert statistics(rollup, "sentbyte") == [(5, 0, 4, 2.0, 10)]
    assert statistics(rollup, "bytes") == [(0, None, None, None, 0)]


def test_counts_only_forwarded_sessions_with_a_direction(spark):
    included = [session(), session(logid="0000000013"), session(sessionid=None)]
    excluded = [
        session(logid="0000000020"),
        session(subtype="local"),
        session(policytype=None),
        session("N/A"),
    ]
    assert rows(
        build_rollup(make_sessions_df(spark, included + excluded), ADDRESS_ROLLUP),
        "sessions",
    ) == [(2,)]


def test_compacts_day_that_exceeds_folder_limit(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(rollup_table, "MAX_FOLDERS_PER_DAY", 2)
    table = RollupTable(spark, str(tmp_path), ADDRESS_ROLLUP)
    minutes = [at(hours=n) for n in (1, 2, 3, 4, 30)]
    logs = make_sessions_df(spark, [session(ts=minute) for minute in minutes])
    for minute in minutes:
        table.refresh(logs, minute)
    assert rows(table.read(), "minute_start", "sessions") == [
        (minute, 1) for minute in minutes
    ]
    assert sorted(table.read([part]).count() for part in table.parts()) == [1, 1, 3]


@pytest.fixture
def lookups(spark):
    tables = {
        "geo_ranges": [
            ("10.0.0.0/8", "IN"),
            ("192.0.2.0/24", "AA"),
            ("2001:db8::/32", "BB"),
        ],
        "ip_protocols": [(6, "TCP")],
        "code_labels": [("port_category", "443", "web")],
    }
    return Lookups(
        **{
            name: make_df(spark, SCHEMAS[name], records)
            for name, records in tables.items()
        }
    )


def test_locality_rollup_keeps_dimensions_per_pair_and_refresh_is_idempotent(
    spark, tmp_path, lookups
):
    fields = {
        "srcuser": "ann",
        "dstuser": "bob",
        "srcname": "pc",
        "dsthwvendor": "hw",
        "proto": 6,
        "dstport": 443,
    }
    addresses = ("10.0.0.1", "2001:db8::1", "127.0.0.1", "N/A")
    logs = make_sessions_df(
        spark,
        [
            session(source, target, **fields)
            for source in addresses
            for target in addresses
        ],
    )
    table = RollupTable(spark, str(tmp_path), LOCALITY_ROLLUP, lookups)
    for _ in range(2):
        table.refresh(logs, at(minutes=5))
    columns = (
        "related_users",
        "srcname",
        "dsthwvendor",
        *(f"{name}.country_iso_code" for name in LOCALITY_ROLLUP.located),
    )
    assert rows(table.read(), "locality_pair", *columns) == [
        ("private2private", ["ann", "bob"], "pc", "hw", None, None),
        ("private2public", ["ann"], "pc", None, None, "BB"),
        ("public2private", None, None, "hw", "BB", None),
        ("public2public", None, None, "hw", "BB", "BB"),
    ]
    assert set(rows(table.read(), "sessions", "protocol_category", "week_start")) == {
        (1, "web", date(2024, 1, 29))
    }
