"""Host behaviour metrics and anomaly scores against historical and peer-group baselines."""

from __future__ import annotations

from pyspark.sql import DataFrame

from moatlog.detection.context import resolve_assets
from moatlog.functions.addresses import ipv4_network
from moatlog.functions.times import HOUR, time_bucket_index, period_start, utc_date
from moatlog.operators.frames import (
    aggregate,
    derive,
    explode_variants,
    materialize,
    select,
    union_all,
)
from moatlog.operators.lookups import lookup_label
from moatlog.operators.sessions import (
    BYTES,
    IS_DENIED,
    EVENT_DATE,
    HOUR_START,
    MINUTE_START,
    pre_aggregate,
    filter_by_direction,
    filter_internal_sources,
    total,
)
from moatlog.operators.skew import salted_inner_join

FACT_COLUMNS = (
    "grain",
    "scope",
    "window_start",
    "entity",
    "peer",
    "connections",
    "unique_dests",
    "avg_duration",
    "failed_pct",
    "bytes",
)
# Stored facts include the sums and counts used for averages, so late-arriving logs can be merged in.
FACTS_SCHEMA = (
    "window_start TIMESTAMP, entity STRING, peer STRING, connections BIGINT, unique_dests BIGINT,"
    " avg_duration DOUBLE, failed_pct DOUBLE, bytes BIGINT, denied BIGINT, timed BIGINT, seconds DOUBLE,"
    " grain STRING, scope STRING, event_date DATE"
)
PAIRS_PER_TASK = 500_000
_MEASURES = {
    "connections": "count(*)",
    "denied": f"count_if({IS_DENIED})",
    "timed": "count(duration)",
    "seconds": "sum(CAST(duration AS DOUBLE))",
    "bytes": total(BYTES),
}
_SUMMED_MEASURES = {name: f"sum({name})" for name in _MEASURES}
_PAIR_KEYS = ["window_start", "srcip", "dstip"]


def build_behaviour_facts(sessions: DataFrame) -> DataFrame:
    """Compute per-minute and hourly metrics by source, /24 network and address pair, matching ``FACTS_SCHEMA``.

    The logs are aggregated once, by address pair and minute; all coarser facts are rolled up from that result.
    """
    minutes = pre_aggregate(
        derive(sessions, window_start=MINUTE_START), _PAIR_KEYS, **_MEASURES
    )
    return _roll_up_minute_facts(filter_by_direction(minutes).drop("direction"))


def merge_facts(facts: DataFrame) -> DataFrame:
    """Merge facts computed from separate batches of logs by re-aggregating them from the finest grain."""
    minute_pairs = derive(
        facts.filter("grain = 'minute' AND scope = 'pair'"),
        srcip="entity",
        dstip="peer",
    )
    return _roll_up_minute_facts(
        aggregate(
            _repartition_by_row_count(minute_pairs, minute_pairs.count(), _PAIR_KEYS),
            _PAIR_KEYS,
            **_SUMMED_MEASURES,
        )
    )


def _repartition_by_row_count(
    pairs: DataFrame, count: int, keys: list[str]
) -> DataFrame:
    """Repartition by ``keys``, targeting ``PAIRS_PER_TASK`` rows per partition.

    Stored pairs take only a few bytes each, so a task aggregating its whole input split would hold many
    millions of rows. This shuffle replaces the one that grouping by ``keys`` would need anyway.
    """
    return pairs.repartition(count // PAIRS_PER_TASK + 1, *keys)


def _roll_up_minute_facts(minutes: DataFrame) -> DataFrame:
    hours = aggregate(
        derive(minutes, window_start=period_start("window_start", HOUR)),
        _PAIR_KEYS,
        **_SUMMED_MEASURES,
    )
    pairs = materialize(
        union_all([derive(minutes, grain="'minute'"), derive(hours, grain="'hour'")])
    )

    scopes = {
        "source": {"entity": "srcip"},
        "network": {"entity": ipv4_network("srcip")},
    }
    keys = ["grain", "scope", "window_start", "entity"]
    scoped_pairs = explode_variants(pairs, ["*"], "scope", scopes).filter(
        "entity IS NOT NULL"
    )
    scoped_pairs = _repartition_by_row_count(
        scoped_pairs, len(scopes) * pairs.count(), [*keys, "dstip"]
    )
    facts = union_all(
        [
            aggregate(
                scoped_pairs,
                keys,
                unique_dests="count(DISTINCT dstip)",
                **_SUMMED_MEASURES,
            ),
            derive(
                pairs, scope="'pair'", entity="srcip", peer="dstip", unique_dests="1L"
            ),
        ]
    )
    return select(
        facts,
        *keys,
        "peer",
        "unique_dests",
        *_MEASURES,
        avg_duration="try_divide(seconds, timed)",
        failed_pct="100D * denied / connections",
        event_date=utc_date("window_start"),
    )


def score_against_host_baseline(
    sessions: DataFrame, history_hours: int = 168, min_hours: int = 5
) -> DataFrame:
    """Score each internal host's hourly fan-out against its active hours in the preceding ``history_hours``.

    The window runs over hourly aggregates, so each host's partition has at most one row per hour of logs.
    """
    keys = ["srcip", "hour_start"]
    hourly = filter_internal_sources(
        aggregate(
            derive(sessions, hour_start=HOUR_START),
            keys,
            unique_dests="count(DISTINCT dstip)",
        )
    )
    history_window = f"OVER (PARTITION BY srcip ORDER BY hour RANGE BETWEEN {history_hours} PRECEDING AND 1 PRECEDING)"
    baseline = select(
        derive(hourly, hour=time_bucket_index("hour_start", HOUR)),
        *keys,
        "unique_dests",
        baseline_hours=f"count(*) {history_window}",
        baseline_mean=f"avg(unique_dests) {history_window}",
        baseline_stddev=f"stddev_pop(unique_dests) {history_window}",
        baseline_max=f"max(unique_dests) {history_window}",
    )
    return derive(
        baseline.filter(f"baseline_hours >= {min_hours}"),
        score="(unique_dests - baseline_mean) / greatest(baseline_stddev, 1)",
        above_max="unique_dests > baseline_max",
    )


def score_against_peer_baseline(sessions: DataFrame, assets: DataFrame) -> DataFrame:
    """Score each host's daily fan-out against the median of the hosts with the same role.

    Exact medians are computed from a fan-out histogram, which avoids shuffling all of a role's hosts to one task.
    """
    keys = ["srcip", "event_date"]
    peer_keys = ["asset_role", "event_date"]
    daily = aggregate(
        derive(sessions, event_date=EVENT_DATE),
        keys,
        unique_dests="count(DISTINCT dstip)",
    )
    daily = materialize(daily)
    roles = resolve_assets(select(daily, address="srcip"), assets).filter(
        "asset_role IS NOT NULL"
    )
    hosts = daily.join(select(roles, "asset_role", srcip="address"), "srcip")

    histogram = derive(
        aggregate(hosts, [*peer_keys, "unique_dests"], hosts="count(*)"),
        peer_median=f"percentile(unique_dests, 0.5, hosts) OVER (PARTITION BY {', '.join(peer_keys)})",
    )
    peer_stats = aggregate(
        histogram,
        peer_keys,
        peer_count="sum(hosts)",
        peer_median="max(peer_median)",
        peer_mad="percentile(abs(unique_dests - peer_median), 0.5, hosts)",
    )
    return select(
        salted_inner_join(hosts, materialize(peer_stats), peer_keys, "srcip"),
        *keys,
        "asset_role",
        "unique_dests",
        "peer_count",
        "peer_median",
        "peer_mad",
        score="(unique_dests - peer_median) / greatest(peer_mad, 1)",
    )


def detect_service_spikes(
    sessions: DataFrame,
    code_labels: DataFrame,
    factor: int = 3,
    min_connections: int = 5,
) -> DataFrame:
    """Find hours when an internal host's connections to a service category exceed ``factor`` times its prior mean."""
    tcp_udp_sessions = sessions.filter("proto IN (6, 17)")
    categorized = lookup_label(
        tcp_udp_sessions,
        code_labels,
        "'port_category'",
        "CAST(dstport AS STRING)",
        "category",
    )
    keys = ["srcip", "category", "hour_start"]
    hourly = aggregate(
        derive(categorized.filter("category IS NOT NULL"), hour_start=HOUR_START),
        keys,
        connections="count(*)",
        sent_bytes=total("sentbyte"),
    )
    history_window = "OVER (PARTITION BY srcip, category ORDER BY hour_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    # Each host has at most one row per category and hour, and both windows reuse a single shuffle by host.
    history = derive(
        filter_internal_sources(hourly).repartition("srcip"),
        earlier_hours=f"count(*) {history_window}",
        earlier_total=f"sum(connections) {history_window}",
        hour_total="sum(connections) OVER (PARTITION BY srcip, hour_start)",
    )
    return select(
        history.filter(
            f"connections >= {min_connections} AND connections * earlier_hours > {factor} * earlier_total"
        ),
        *keys,
        "connections",
        "earlier_hours",
        earlier_mean="earlier_total / earlier_hours",
        sent_bytes="sent_bytes",
        share_pct="100D * connections / hour_total",
    )
