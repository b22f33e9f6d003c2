"""Plans for detecting anomalous hosts and correlating their activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moatlog.detection import behaviour, context, scans, spread, timeline
from moatlog.functions.network import PORT_PROTOCOLS
from moatlog.functions.sql import is_in, case_when, switch
from moatlog.jobs.contact_graph import ContactGraph
from moatlog.operators.frames import select
from moatlog.operators.lookups import Lookups
from moatlog.operators.parsing import filter_by_log_type
from moatlog.plans.inputs import (
    ingested,
    read_new_sessions,
    read_product_lines,
    session_logs,
)
from moatlog.products import DEVICE_PRODUCTS
from moatlog.sources.storage import resolve_output_dir
from moatlog.sources.tables import read_table


def slow_scan_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect slow scans: hosts with denied internal connections to at least 20 addresses within a day."""
    return scans.detect_slow_scans(session_logs(spark, data_dir))


def beaconing_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect beaconing: hosts that connect to an external address at regular intervals."""
    return scans.detect_beacons(session_logs(spark, data_dir))


def asset_role_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic between asset roles, including how much of it targets critical assets."""
    return context.build_role_matrix(
        session_logs(spark, data_dir), read_table(spark, data_dir, "assets")
    )


def own_baseline_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each internal host's hourly fan-out against its own baseline from the past week."""
    return behaviour.score_against_host_baseline(session_logs(spark, data_dir))


def peer_baseline_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each host's daily fan-out against the baseline of hosts with the same role."""
    return behaviour.score_against_peer_baseline(
        session_logs(spark, data_dir), read_table(spark, data_dir, "assets")
    )


def service_slice_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes per service category, such as file sharing, that per-host totals would mask."""
    return behaviour.detect_service_spikes(
        session_logs(spark, data_dir), read_table(spark, data_dir, "code_labels")
    )


def match_flows_across_firewalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match FGT and PAN-OS logs of the same flow and return each firewall's action."""
    field_paths = (
        "source.ip",
        "source.port",
        "destination.ip",
        "destination.port",
        "event.action",
    )
    fgt = read_product_lines(
        spark, data_dir, ["fgt_traffic"], *field_paths, "network.iana_number"
    )
    fgt_protocol = case_when(
        is_in("network_iana_number", PORT_PROTOCOLS.values()), "network_iana_number"
    )
    panos = filter_by_log_type(
        read_product_lines(
            spark, data_dir, ["panos"], *field_paths, "network.transport"
        ),
        "TRAFFIC",
    )
    panos_protocol = switch(
        "network_transport",
        {name: str(number) for name, number in PORT_PROTOCOLS.items()},
    )
    matched_flows = context.match_flows(
        context.extract_flow_logs(fgt, fgt_protocol, "fgt"),
        context.extract_flow_logs(panos, panos_protocol, "panos"),
    )
    return matched_flows.select(
        "fgt_line_id", "panos_line_id", "offset_seconds", "fgt_action", "panos_action"
    )


def alert_traffic_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each endpoint alert, its host's network activity in the 15 minutes before and after."""
    lines = read_product_lines(
        spark, data_dir, ["xdr"], "host.ip", "threat.name"
    ).filter("host_ip IS NOT NULL")
    alerts = select(
        lines,
        "line_id",
        alert_time="event_time",
        host_ip="host_ip",
        alert_name="threat_name",
    )
    metric_columns = (
        "sessions_before",
        "sessions_after",
        "denied_sessions",
        "unique_dests",
        "bytes",
    )
    return context.add_alert_context(alerts, session_logs(spark, data_dir)).select(
        *alerts.columns, *metric_columns
    )


def contact_graph_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each day's new sessions into the stored contact graph and return its edges."""
    graph = ContactGraph(spark, resolve_output_dir(spark, "contacts", output_dir))
    graph.load(*read_new_sessions(spark, data_dir, graph))
    return graph.edges()


def lateral_movement_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the length of the lateral movement chain of scanning hosts leading to each scanning host."""
    return spread.find_lateral_movement_chains(session_logs(spark, data_dir))


def anomaly_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group scanning hosts into incidents by connected component; each isolated host is its own incident."""
    return spread.group_incidents(session_logs(spark, data_dir))


def exposure_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hosts reachable from confirmed compromises over remote access, with the earliest exposure time."""
    return spread.find_exposed_hosts(
        session_logs(spark, data_dir), read_table(spark, data_dir, "analyst_verdicts")
    )


def incident_timeline(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest new lines from all devices and build a same-day event timeline for each confirmed incident's host."""
    store = ingested(spark, data_dir, output_dir, DEVICE_PRODUCTS, Lookups.names())
    return timeline.build_incident_timelines(
        store, read_table(spark, data_dir, "analyst_verdicts")
    )
