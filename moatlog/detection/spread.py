"""Correlate anomalies by lateral movement, since intrusions spread between hosts while false positives stay isolated."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from moatlog.detection.context import get_latest_verdicts
from moatlog.detection.scans import MIN_SCAN_TARGETS, sweeps
from moatlog.functions.sql import is_in
from moatlog.functions.times import utc_midnight
from moatlog.operators import graph
from moatlog.operators.frames import aggregate, derive, materialize, select
from moatlog.operators.sessions import IS_DENIED, HOUR_START, filter_by_direction
from moatlog.operators.skew import lookup, salted_inner_join

# SSH, Telnet, SMB, RDP and VNC.
REMOTE_ACCESS_PORTS = (22, 23, 445, 3389, 5900)


def _find_scanners_and_edges(
    sessions: DataFrame, min_targets: int
) -> tuple[DataFrame, DataFrame]:
    """Return the scanning hosts and the edges between them, timed by the first allowed session during a sweep."""
    sweep_hours = materialize(sweeps(sessions, min_targets))
    scanners = aggregate(
        derive(sweep_hours, node="srcip"),
        ["node"],
        sweeps="count(*)",
        first_sweep="min(hour_start)",
    )
    allowed_sessions = derive(
        sessions.filter(f"NOT {IS_DENIED} AND srcip <> dstip"), hour_start=HOUR_START
    )
    sweep_sessions = salted_inner_join(
        allowed_sessions,
        sweep_hours.select("srcip", "hour_start"),
        ["srcip", "hour_start"],
        "dstip, ts",
    )
    inter_scanner_sessions = salted_inner_join(
        sweep_sessions,
        select(sweep_hours, dstip="srcip").distinct(),
        ["dstip"],
        "srcip, ts",
    )
    edges = aggregate(
        select(inter_scanner_sessions, "ts", source="srcip", target="dstip"),
        ["source", "target"],
        time="min(ts)",
    )
    return scanners, edges


def find_lateral_movement_chains(
    sessions: DataFrame, min_targets: int = MIN_SCAN_TARGETS
) -> DataFrame:
    """Return the depth and origin of the longest time-ordered chain of scanners leading to each scanning host."""
    scanners, edges = _find_scanners_and_edges(sessions, min_targets)
    return select(
        scanners.join(graph.longest_chains(edges), "node", "left"),
        host_ip="node",
        first_sweep="first_sweep",
        depth="coalesce(depth, 0)",
        origin="coalesce(origin, node)",
    )


def group_incidents(
    sessions: DataFrame, min_targets: int = MIN_SCAN_TARGETS
) -> DataFrame:
    """Group scanning hosts into incidents by connected component, using the lowest address as the incident ID."""
    scanners, edges = _find_scanners_and_edges(sessions, min_targets)
    labelled = scanners.join(
        graph.connected_components(materialize(edges)), "node", "left"
    )
    labelled = materialize(derive(labelled, component="coalesce(component, node)"))
    incident_aggs = {
        "incident": "min(node)",
        "incident_size": "count(*)",
        "incident_start": "min(first_sweep)",
    }
    incident_hosts = lookup(
        labelled,
        materialize(aggregate(labelled, ["component"], **incident_aggs)),
        "component",
        "node",
    )
    return incident_hosts.withColumnRenamed("node", "host_ip").select(
        "host_ip", "sweeps", *incident_aggs
    )


def find_exposed_hosts(
    sessions: DataFrame, verdicts: DataFrame, ports: Sequence[int] = REMOTE_ACCESS_PORTS
) -> DataFrame:
    """Return hosts reachable from a confirmed compromise over remote-access sessions, with the earliest exposure time."""
    true_positives = derive(
        get_latest_verdicts(verdicts).filter("verdict = 'true_positive'"), node="srcip"
    )
    compromised_hosts = aggregate(
        true_positives, ["node"], reached=utc_midnight("min(activity_date)")
    )
    remote_sessions = filter_by_direction(
        sessions.filter(f"{is_in('dstport', ports)} AND NOT {IS_DENIED}"), "internal"
    )
    edges = select(
        remote_sessions, source="srcip", target="dstip", time="ts"
    ).distinct()
    exposed_hosts = graph.earliest_arrival(edges, compromised_hosts).join(
        select(compromised_hosts, "node", confirmed="TRUE"), "node", "left"
    )
    return select(
        exposed_hosts,
        host_ip="node",
        exposed_at="reached",
        confirmed="coalesce(confirmed, FALSE)",
    )
