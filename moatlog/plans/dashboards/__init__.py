"""Plans that build the tables for the traffic, threat, event, performance and ingest dashboards."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from moatlog.analytics import estimates, events, panels, policies, traffic
from moatlog.analytics.stream_picker import TopValues, build_stream_filters
from moatlog.functions.sql import quote
from moatlog.functions.text import field
from moatlog.jobs.load_report import LoadReport
from moatlog.jobs.rollup_tiers import TrafficTieredRollup
from moatlog.jobs.session_sets import Period, SessionSets
from moatlog.jobs.star_schema import StarSchema
from moatlog.jobs.store_summaries import StoreCharts, StoreSessions
from moatlog.operators.filters import ANY_VALUE, Terms
from moatlog.operators.frames import select, union_all
from moatlog.operators.lookups import Lookups
from moatlog.operators.parsing import decode_envelope, filter_by_log_type
from moatlog.plans.inputs import (
    FIREWALL_LOOKUPS,
    read_flow_lines,
    ingested,
    read_new_sessions,
    read_parsed_lines,
    read_product_lines,
    read_raw_lines,
    session_logs,
)
from moatlog.sources.storage import resolve_output_dir, new_run_dir
from moatlog.sources.tables import read_table, table_path

CHART_PERIODS = {
    "long": (datetime(2024, 1, 26, 7, 13, 20), datetime(2024, 2, 6, 18, 47, 5)),
    "day": (datetime(2024, 1, 31), datetime(2024, 2, 1)),
    "short": (datetime(2024, 2, 1, 13, 20, 30), datetime(2024, 2, 1, 16, 40, 10)),
}
SESSION_COUNT_PERIODS = {
    "day": Period(each="day"),
    "week": Period(each="week"),
    "custom": Period(datetime(2024, 1, 26, 7), datetime(2024, 2, 6, 19)),
}
MAIN_STREAM_FILTERS = {
    "stream.virtual_domain": ["root", "dmz", "vsys1"],
    "stream.log_type": ["traffic", "utm", "event", "TRAFFIC", "THREAT"],
    "stream.hostname": ANY_VALUE,
    "observer.vendor": ANY_VALUE,
}
POLICY_TRIAL_START = datetime(2024, 2, 1, tzinfo=UTC)


def traffic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sessions, bytes and risk score by direction and firewall action."""
    return traffic.traffic_summary(session_logs(spark, data_dir), ["action"])


def distinct_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact distinct sessions per firewall and direction, and report how far log counts overstate them."""
    return traffic.count_distinct_sessions(session_logs(spark, data_dir))


def action_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down traffic by firewall action and inspection verdict, as totals and as shares of each direction."""
    return traffic.summarize_actions(session_logs(spark, data_dir))


def action_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down traffic by firewall action and inspection verdict, per hour and direction."""
    return traffic.build_action_timeline(session_logs(spark, data_dir))


def utm_engine_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down inspection verdicts by the UTM engines involved."""
    return traffic.summarize_engines(session_logs(spark, data_dir))


def top_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 25 addresses, NAT addresses, reputations and users per direction and metric."""
    return traffic.rank_top_entities(session_logs(spark, data_dir))


def entity_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly traffic for the top 25 sources and destinations in each direction."""
    return traffic.build_entity_timeline(session_logs(spark, data_dir))


def fan_out_fan_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct destinations per source and distinct sources per destination."""
    return traffic.compute_fan_out_fan_in(session_logs(spark, data_dir))


def subnet_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize hosts and traffic per source and destination /24 subnet."""
    return traffic.summarize_subnets(session_logs(spark, data_dir))


def service_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic by service name, actual transport protocol and port, and application."""
    return traffic.summarize_services(
        session_logs(spark, data_dir), read_table(spark, data_dir, "ip_protocols")
    )


def panos_action_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the edges of the PAN-OS flow diagram from log subtype to action to session end reason."""
    sessions_df = filter_by_log_type(
        read_flow_lines(spark, data_dir, ["panos"]), "TRAFFIC"
    )
    return events.build_flow_edges(
        sessions_df, [field("subtype"), field("action"), field("session_end_reason")]
    )


def threat_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize FortiGate and PAN-OS threat logs in one table by direction, engine, threat and action."""
    fgt_df, panos_df = (
        read_flow_lines(spark, data_dir, [name], "threat.name")
        for name in ("fgt_utm", "panos")
    )
    return events.summarize_threats(
        union_all([fgt_df, filter_by_log_type(panos_df, "THREAT")])
    )


def system_event_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize FortiGate system, user and VPN events by day, firewall, subtype, level and action."""
    lines_df = read_product_lines(
        spark, data_dir, ["fgt_event"], "source.ip", "user.name"
    )
    return events.summarize_system_events(lines_df)


def sdwan_link_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the daily latency of each firewall's SD-WAN links from its logged probes."""
    return events.summarize_link_health(
        read_product_lines(spark, data_dir, ["fgt_event"])
    )


def vpn_login_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed VPN logins, usernames tried and later successes per address and day to spot credential stuffing."""
    return events.vpn_login_failures(read_product_lines(spark, data_dir, ["fgt_event"]))


def panos_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect logs lost or resent between each PAN-OS firewall and the collector."""
    return events.detect_log_loss(read_parsed_lines(spark, data_dir, "panos"))


def firewall_performance_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize hourly session rate, throughput, resets and system events per PAN-OS firewall."""
    return events.summarize_performance(read_parsed_lines(spark, data_dir, "panos"))


def ingest_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize lines, bytes and peak rate per device and hour, for sizing collectors and storage."""
    return events.summarize_ingest_volume(
        decode_envelope(read_raw_lines(spark, data_dir))
    )


def ingest_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize volume, late-arriving logs and approximate lag percentiles per firewall and arrival date."""
    return estimates.summarize_ingest_lag(session_logs(spark, data_dir))


def distinct_sessions_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct sessions, sources and destinations per day and direction."""
    return estimates.estimate_distinct_counts(session_logs(spark, data_dir))


def dashboards_from_log_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lookback: timedelta = timedelta(hours=24),
    selectors: Terms = MAIN_STREAM_FILTERS,
) -> DataFrame:
    """Ingest new firewall logs and build panels from the store for the ``lookback`` window up to the latest arrival."""
    store = ingested(
        spark, data_dir, output_dir, panels.FIREWALL_PRODUCTS, FIREWALL_LOOKUPS
    )
    end = LoadReport(store).latest_arrival(panels.FIREWALL_PRODUCTS)
    return panels.build_dashboard_panels(store, end - lookback, end, selectors)


def stream_picker_from_log_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lookup_dir: str | None = None,
) -> DataFrame:
    """Ingest new firewall logs and build the filter options and stream lists for all time and the latest 24 hours."""
    store = ingested(
        spark,
        data_dir,
        output_dir,
        panels.FIREWALL_PRODUCTS,
        FIREWALL_LOOKUPS,
        lookup_dir=lookup_dir,
    )
    end = LoadReport(store).latest_arrival(panels.FIREWALL_PRODUCTS)
    selections = {
        "firewall": TopValues(3),
        "vdom": MAIN_STREAM_FILTERS["stream.virtual_domain"],
    }
    periods = {"all": (), "recent": (end - timedelta(hours=24), end)}
    return union_all(
        select(
            build_stream_filters(store, selections, *time_range),
            f"{quote(name)} AS period",
            "*",
        )
        for name, time_range in periods.items()
    )


def dashboards_from_rollup_tiers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lookup_dir: str | None = None,
    periods: Mapping[str, tuple[datetime, datetime]] = CHART_PERIODS,
) -> DataFrame:
    """Load new logs into the minute, hour and day rollups, and build traffic panels for ``periods`` from them."""
    lookups = Lookups.load(spark, lookup_dir or data_dir, "geo_ranges")
    tiers = TrafficTieredRollup.in_folder(
        spark, resolve_output_dir(spark, "tiers", output_dir), lookups
    )
    tiers.load(table_path(data_dir, "fw_traffic"))
    return tiers.panels(periods)


def session_counts_by_period(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    periods: Mapping[str, Period] = SESSION_COUNT_PERIODS,
) -> DataFrame:
    """Load new logs into the hourly session ID sets, and count distinct sessions for ``periods`` from them."""
    session_sets = SessionSets(
        spark, resolve_output_dir(spark, "session-sets", output_dir)
    )
    session_sets.add(*read_new_sessions(spark, data_dir, session_sets))
    return session_sets.count(periods)


def dashboards_from_store_tiers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    periods: Mapping[str, tuple[datetime, datetime]] = CHART_PERIODS,
) -> DataFrame:
    """Ingest new firewall logs and build traffic panels for ``periods`` from the log store's rollups."""
    charts = StoreCharts(
        ingested(
            spark, data_dir, output_dir, panels.FIREWALL_PRODUCTS, FIREWALL_LOOKUPS
        )
    )
    charts.update()
    return charts.panels(periods)


def session_counts_from_log_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    periods: Mapping[str, Period] = SESSION_COUNT_PERIODS,
) -> DataFrame:
    """Ingest new firewall logs and count distinct sessions for ``periods`` from the log store's session ID sets."""
    sessions = StoreSessions(
        ingested(
            spark, data_dir, output_dir, panels.FIREWALL_PRODUCTS, FIREWALL_LOOKUPS
        )
    )
    sessions.update()
    return sessions.count(periods)


def session_star_schema(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lookup_dir: str | None = None,
) -> DataFrame:
    """Merge new logs into hourly facts by source, destination, service and application, and join the dimensions."""
    tables_dir = lookup_dir or data_dir
    lookups = Lookups.load(
        spark, tables_dir, "geo_ranges", "ip_protocols", "code_labels"
    )
    star_schema = StarSchema(
        spark,
        resolve_output_dir(spark, "star", output_dir),
        read_table(spark, tables_dir, "assets"),
        lookups,
    )
    star_schema.load(*read_new_sessions(spark, data_dir, star_schema.facts))
    return star_schema.joined()


def policy_tightening_replay(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trial_start: datetime = POLICY_TRIAL_START,
) -> DataFrame:
    """Write per-policy allowlists based on usage before ``trial_start``, and count the traffic they would block."""
    usage_df = policies.summarize_policy_usage(
        session_logs(spark, data_dir), trial_start
    )
    allowlists_dir = new_run_dir(spark, "policies", output_dir)
    policies.build_allowlists(usage_df).write.parquet(allowlists_dir)
    return policies.simulate_allowlists(usage_df, spark.read.parquet(allowlists_dir))
