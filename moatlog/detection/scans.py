"""Detect reconnaissance and command-and-control traffic: host sweeps, slow scans and beacons."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from moatlog.functions.sql import case_when
from moatlog.functions.times import MICROSECONDS_PER_SECOND, MINUTE
from moatlog.operators.frames import aggregate, derive, materialize, select
from moatlog.operators.sequences import add_previous_position
from moatlog.operators.sessions import (
    IS_DENIED,
    EVENT_DATE,
    HOUR_START,
    IS_INTERIM_REPORT,
    pre_aggregate,
    filter_by_direction,
)

# Minimum number of distinct internal destinations that counts as a scan.
MIN_SCAN_TARGETS = 20
_BLOCK_MICROSECONDS = 10 * MINUTE * MICROSECONDS_PER_SECOND


def _compute_time_gaps(sessions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key and distinct ``ts``, with the microseconds since the previous timestamp as ``gap``."""
    timestamps = select(sessions, *keys, instant="unix_micros(ts)").distinct()
    return derive(
        add_previous_position(timestamps, keys, "instant", _BLOCK_MICROSECONDS),
        gap="instant - previous",
    )


def sweeps(sessions: DataFrame, min_targets: int = MIN_SCAN_TARGETS) -> DataFrame:
    """Return each ``srcip`` and ``hour_start`` with at least ``min_targets`` distinct internal destinations."""
    keys = ["srcip", "hour_start"]
    pair_counts = pre_aggregate(
        derive(sessions, hour_start=HOUR_START),
        [*keys, "dstip"],
        connections="count(*)",
    )
    return aggregate(
        filter_by_direction(pair_counts, "internal"), keys, targets="count(*)"
    ).filter(f"targets >= {min_targets}")


def detect_slow_scans(
    sessions: DataFrame, min_targets: int = MIN_SCAN_TARGETS
) -> DataFrame:
    """Find hosts with denied connections to at least ``min_targets`` internal addresses in a day, at any rate."""
    keys = ["srcip", "event_date"]
    dated_sessions = derive(sessions, event_date=EVENT_DATE, denied=IS_DENIED)
    pair_counts = pre_aggregate(
        dated_sessions, [*keys, "dstip", "denied"], connections="count(*)"
    )
    daily_stats = aggregate(
        filter_by_direction(pair_counts, "internal"),
        keys,
        targets="count_if(denied)",
        attempts=f"sum({case_when('denied', 'connections')})",
        success_pct="100D * sum(IF(denied, 0, connections)) / sum(connections)",
    )
    scans = materialize(daily_stats.filter(f"targets >= {min_targets}"))

    # Compute port and timing details only for the few host-days flagged as scans.
    attempts = filter_by_direction(
        dated_sessions.filter("denied").join(scans, keys, "left_semi"), "internal"
    )
    ports = aggregate(
        attempts.select(*keys, "dstport").distinct(),
        keys,
        ports="sort_array(collect_list(dstport))",
    )
    # An exact median buffers one count per distinct gap, and at most about 400,000 distinct gaps fit in a day.
    timing_stats = aggregate(
        _compute_time_gaps(attempts, keys),
        keys,
        first_seen="timestamp_micros(min(instant))",
        last_seen="timestamp_micros(max(instant))",
        median_gap_seconds=f"median(gap) / {MICROSECONDS_PER_SECOND}",
    )
    report = scans.join(ports, keys).join(timing_stats, keys)
    return report.select(
        *keys,
        "targets",
        "attempts",
        "ports",
        *timing_stats.columns[len(keys) :],
        "success_pct",
    )


def detect_beacons(
    sessions: DataFrame, min_gaps: int = 10, max_jitter: float = 0.2
) -> DataFrame:
    """Find hosts that connect to the same external service at regular intervals.

    Jitter is the coefficient of variation of the gaps (standard deviation / mean). The sum of squares uses
    exact decimal arithmetic, because floating-point error would dominate a perfect beacon's variance.
    """
    keys = ["srcip", "dstip", "dstport"]
    outbound = filter_by_direction(
        sessions.filter(f"NOT {IS_INTERIM_REPORT}"), "outbound"
    )
    timestamps = select(outbound, *keys, instant="unix_micros(ts)").distinct()
    intra_block_gap = f"instant - lag(instant) OVER (PARTITION BY {', '.join(keys)}, block ORDER BY instant)"
    inter_block_gap = (
        f"earliest - lag(latest) OVER (PARTITION BY {', '.join(keys)} ORDER BY block)"
    )
    # Aggregate each time block within its partition, so only the block summaries are shuffled again.
    block_stats = aggregate(
        derive(
            derive(timestamps, block=f"instant DIV {_BLOCK_MICROSECONDS}"),
            gap=f"CAST({intra_block_gap} AS DECIMAL(18))",
        ),
        [*keys, "block"],
        gaps="count(gap)",
        squares="coalesce(sum(gap * gap), 0)",
        earliest="min(instant)",
        latest="max(instant)",
    )
    gap_stats = aggregate(
        derive(block_stats, gap=f"CAST({inter_block_gap} AS DECIMAL(18))"),
        keys,
        gaps="sum(gaps) + count(gap)",
        squares="sum(squares + coalesce(gap * gap, 0))",
        earliest="min(earliest)",
        latest="max(latest)",
    )
    span = "CAST(latest - earliest AS DECIMAL(18))"
    scored = select(
        gap_stats.filter(f"gaps >= {min_gaps}"),
        *keys,
        calls="gaps + 1",
        mean_gap_seconds=f"(latest - earliest) / gaps / {MICROSECONDS_PER_SECOND}",
        jitter=f"try_divide(sqrt(try_multiply(squares, gaps) - {span} * {span}), latest - earliest)",
        first_seen="timestamp_micros(earliest)",
        last_seen="timestamp_micros(latest)",
    )
    return scored.filter(f"jitter <= {max_jitter}")
