"""Sketch-based reports for cases where exact distinct counts and quantiles are too expensive."""

from __future__ import annotations

from pyspark.sql import DataFrame

from moatlog.functions.sql import case_when
from moatlog.functions.times import seconds_between, utc_date
from moatlog.operators.frames import aggregate, derive, select
from moatlog.operators.sessions import EVENT_DATE, with_direction

# 2 ** 14 registers give a standard error of 0.8% in at most 16 KB. Small sets need only a few bytes.
HLL_PRECISION = 14
# Accuracy for percentile_approx: the relative rank error is 1 / accuracy.
QUANTILE_ACCURACY = 1_000
LATE_THRESHOLD_SECONDS = 60

DAILY_FAN_OUT_SCHEMA = (
    "srcip STRING, connections BIGINT, destinations BINARY, event_date DATE"
)


def _hll_sketch_agg(column: str, *scope_columns: str) -> str:
    """Return SQL that builds a HyperLogLog sketch of the non-null values.

    Values are hashed first because ``hll_sketch_agg`` ignores empty strings.
    """
    hash_expr = f"xxhash64({', '.join([column, *scope_columns])})"
    return f"hll_sketch_agg({case_when(f'{column} IS NOT NULL', hash_expr)}, {HLL_PRECISION})"


def estimate_distinct_counts(sessions: DataFrame) -> DataFrame:
    """Estimate distinct sessions, sources and destinations per day and direction. Only sketches are shuffled."""
    return aggregate(
        derive(with_direction(sessions), event_date=EVENT_DATE),
        ["event_date", "direction"],
        logs="count(*)",
        approx_sessions=f"hll_sketch_estimate({_hll_sketch_agg('sessionid', 'devname')})",
        approx_sources=f"hll_sketch_estimate({_hll_sketch_agg('srcip')})",
        approx_destinations=f"hll_sketch_estimate({_hll_sketch_agg('dstip')})",
    )


def build_daily_fan_out(sessions: DataFrame) -> DataFrame:
    """Build one bounded-size summary per source and day, with the columns of ``DAILY_FAN_OUT_SCHEMA``."""
    dated_sessions = derive(
        sessions.filter("srcip IS NOT NULL AND dstip IS NOT NULL"),
        event_date=EVENT_DATE,
    )
    return aggregate(
        dated_sessions,
        ["srcip", "event_date"],
        connections="count(*)",
        destinations=_hll_sketch_agg("dstip"),
    )


def merge_fan_out(summaries: DataFrame) -> DataFrame:
    """Merge partial summaries into one row per source and day."""
    merge_exprs = {
        "connections": "sum(connections)",
        "destinations": "hll_union_agg(destinations)",
    }
    return aggregate(summaries, ["srcip", "event_date"], **merge_exprs)


def estimate_weekly_fan_out(summaries: DataFrame) -> DataFrame:
    """Estimate each source's daily and trailing 7-day distinct destinations using only the daily summaries."""
    week_window = (
        "OVER (PARTITION BY srcip ORDER BY unix_date(event_date) RANGE 6 PRECEDING)"
    )
    return select(
        summaries,
        "srcip",
        "event_date",
        "connections",
        approx_day="hll_sketch_estimate(destinations)",
        approx_week=f"hll_sketch_estimate(hll_union_agg(destinations) {week_window})",
    )


def summarize_ingest_lag(sessions: DataFrame) -> DataFrame:
    """Summarize ingest lag per firewall and day. A negative lag means the firewall's clock is ahead."""
    lags = derive(
        sessions,
        received_date=utc_date("received_at"),
        lag=seconds_between("ts", "received_at"),
    )
    quantiles = f"percentile_approx(lag, array(0.5, 0.95, 0.99), {QUANTILE_ACCURACY})"
    return aggregate(
        lags,
        ["devname", "received_date"],
        logs="count(*)",
        late_logs=f"count_if(lag > {LATE_THRESHOLD_SECONDS})",
        ahead_logs="count_if(lag < 0)",
        max_lag="max(lag)",
        **{
            name: f"{quantiles}[{index}]"
            for index, name in enumerate(("p50_lag", "p95_lag", "p99_lag"))
        },
    )
