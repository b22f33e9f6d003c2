"""Correlate session logs with assets, verdicts, alerts and logs from a second firewall."""

from __future__ import annotations

from pyspark.sql import DataFrame

from moatlog.functions.addresses import address_key
from moatlog.functions.network import is_port
from moatlog.functions.sql import case_when
from moatlog.functions.times import MICROSECONDS_PER_SECOND, MINUTE
from moatlog.operators.frames import (
    aggregate,
    derive,
    derive_without_pushdown,
    explode_variants,
    materialize,
    select,
    union_all,
)
from moatlog.operators.ranges import longest_prefix_match
from moatlog.operators.sequences import nearest_join, cumulative_sums_at
from moatlog.operators.sessions import (
    BYTES,
    IS_DENIED,
    pre_aggregate,
    total,
    with_direction,
)
from moatlog.operators.skew import lookup, salted_inner_join


def resolve_assets(addresses: DataFrame, assets: DataFrame) -> DataFrame:
    """Look up ``asset_role`` and ``critical`` per distinct ``address`` by longest prefix, with ties going to the newest."""
    return materialize(
        longest_prefix_match(
            addresses.distinct(), assets, "asset_id", ["asset_role", "critical"]
        )
    )


def get_latest_verdicts(verdicts: DataFrame) -> DataFrame:
    """Return the latest ``verdict`` per ``srcip`` and ``activity_date``, which is null if that review is undecided."""
    return aggregate(
        verdicts,
        ["srcip", "activity_date"],
        verdict="max_by(verdict, (decided_at, verdict_id))",
    )


def build_role_matrix(sessions: DataFrame, assets: DataFrame) -> DataFrame:
    """Aggregate traffic by direction, role pair and destination criticality, joining assets after pre-aggregation."""
    measures = {
        "sessions": "count(*)",
        "denied_sessions": f"count_if({IS_DENIED})",
        "bytes": total(BYTES),
    }
    pairs = materialize(
        with_direction(pre_aggregate(sessions, ["srcip", "dstip"], **measures))
    )
    resolved_assets = resolve_assets(
        select(pairs, address="explode(array(srcip, dstip))"), assets
    )
    sources = select(resolved_assets, srcip="address", source_role="asset_role")
    destinations = select(
        resolved_assets,
        dstip="address",
        destination_role="asset_role",
        destination_critical="critical",
    )
    return aggregate(
        lookup(
            lookup(pairs, sources, "srcip", "dstip"), destinations, "dstip", "srcip"
        ),
        ["direction", "source_role", "destination_role", "destination_critical"],
        sessions="sum(sessions)",
        denied_sessions="sum(denied_sessions)",
        sources="count(DISTINCT srcip)",
        bytes="sum(bytes)",
    )


def add_alert_context(
    alerts: DataFrame, sessions: DataFrame, window_seconds: int = 15 * MINUTE
) -> DataFrame:
    """Enrich each alert (``host_ip``, ``alert_time``) with its host's activity ``window_seconds`` before and after.

    A noisy host has both many alerts and many sessions, so this uses a sweep line to avoid a many-to-many
    join. As a function of alert time, each measure changes only when a session enters the window, crosses
    its midpoint or leaves it. The cumulative sums of those deltas are evaluated at each alert's timestamp.
    """
    radius_micros = window_seconds * MICROSECONDS_PER_SECOND
    bucket_micros = 2 * window_seconds * MICROSECONDS_PER_SECOND
    alerts = materialize(derive(alerts, instant="unix_micros(alert_time)"))

    def bucket_start(instant: str) -> str:
        return f"{instant} - pmod({instant}, {bucket_micros})"

    alert_buckets = select(
        alerts,
        "host_ip",
        slot=f"explode(array({bucket_start(f'instant - {radius_micros}')}, {bucket_start(f'instant + {radius_micros}')}))",
    )
    traffic = select(
        sessions,
        "dstip",
        host_ip="srcip",
        instant="unix_micros(ts)",
        denied=IS_DENIED,
        bytes=BYTES,
    )
    bucketed_traffic = derive(traffic, slot=bucket_start("instant"))
    candidate_sessions = salted_inner_join(
        bucketed_traffic,
        materialize(alert_buckets.distinct()),
        ["host_ip", "slot"],
        "dstip, instant",
    )

    deltas = union_all(
        [
            _compute_session_deltas(candidate_sessions, radius_micros),
            _compute_destination_deltas(candidate_sessions, radius_micros),
        ]
    )
    totals = cumulative_sums_at(
        deltas, alerts, ["host_ip"], "instant", MINUTE * MICROSECONDS_PER_SECOND
    )
    return alerts.join(totals, ["host_ip", "instant"]).drop("instant")


def _compute_session_deltas(sessions: DataFrame, radius_micros: int) -> DataFrame:
    def build_delta(
        offset_micros: int, before_delta: int, after_delta: int
    ) -> dict[str, str]:
        return {
            "instant": f"instant + {offset_micros}",
            "sessions_before": str(before_delta),
            "sessions_after": str(after_delta),
            "denied_sessions": f"IF(denied, {before_delta + after_delta}, 0)",
            "bytes": f"{before_delta + after_delta} * bytes",
        }

    deltas = {
        "enters": build_delta(-radius_micros, 0, 1),
        "passes": build_delta(1, 1, -1),
        "leaves": build_delta(radius_micros + 1, -1, 0),
    }
    return explode_variants(sessions, ["host_ip"], "moment", deltas).drop("moment")


def _compute_destination_deltas(sessions: DataFrame, radius_micros: int) -> DataFrame:
    """Emit +1/-1 deltas for ``unique_dests``, counting a destination while any of its sessions is in the window.

    A time bucket (``slot``) is as wide as the window, so a destination's sessions in one bucket form one
    contiguous interval. Its start is clamped to the end of the previous bucket's interval to avoid overlap.
    """
    keys = ["host_ip", "dstip", "slot"]
    intervals = aggregate(
        sessions.filter("dstip IS NOT NULL"),
        keys,
        opens=f"min(instant) - {radius_micros}",
        closes=f"max(instant) + {radius_micros} + 1",
    )
    disjoint_intervals = derive(
        intervals,
        opens="greatest(opens, lag(closes) OVER (PARTITION BY host_ip, dstip ORDER BY slot))",
    )
    deltas = {1: {"instant": "opens"}, -1: {"instant": "closes"}}
    return explode_variants(disjoint_intervals, ["host_ip"], "unique_dests", deltas)


def extract_flow_logs(events: DataFrame, protocol: str, name: str) -> DataFrame:
    """Project flattened events to ``flow``, ``instant``, ``<name>_line_id`` and ``<name>_action``.

    ``flow`` is a direction-independent join key made of the protocol number and both normalised endpoints.
    Events missing any part of the key are dropped.
    """
    for side in ("source", "destination"):
        endpoint = case_when(
            is_port(f"{side}_port"),
            f"concat({address_key(f'{side}_ip')}, ':', {side}_port)",
        )
        events = derive_without_pushdown(events, **{side: endpoint}).filter(
            f"{side} IS NOT NULL"
        )
    return select(
        events.filter(f"({protocol}) IS NOT NULL"),
        flow=f"concat({protocol}, ' ', least(source, destination), ' ', greatest(source, destination))",
        instant="unix_micros(event_time)",
        **{f"{name}_line_id": "line_id", f"{name}_action": "event_action"},
    )


def match_flows(
    left: DataFrame, right: DataFrame, tolerance_seconds: int = MINUTE
) -> DataFrame:
    """Join two firewalls' ``extract_flow_logs`` outputs on flow, matching each left row to the nearest in time."""
    matched = nearest_join(
        left, right, ["flow"], "instant", tolerance_seconds * MICROSECONDS_PER_SECOND
    )
    return derive(matched, offset_seconds=f"offset / {MICROSECONDS_PER_SECOND}").drop(
        "flow", "instant", "offset"
    )
