"""Streaming plans over a data directory. Each processes all available files and returns its output table.

Rerunning a plan with the same ``output_dir`` resumes from the checkpoint stored there.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from moatlog.jobs.ingest import IngestJob
from moatlog.jobs.rollup_table import REFRESH_INTERVAL, RollupTable
from moatlog.operators.frames import select
from moatlog.operators.lookups import Lookups
from moatlog.operators.rollups import DIRECTION_ROLLUP, LOCALITY_ROLLUP, pack_statistics
from moatlog.plans.inputs import session_logs
from moatlog.products.fgt import route_name
from moatlog.settings import IngestSettings
from moatlog.sources.exports import read_bulk
from moatlog.sources.landing import standard_feeds
from moatlog.sources.storage import resolve_output_dir
from moatlog.sources.tables import table_path
from moatlog.streaming.adaptive import AdaptiveScorer
from moatlog.streaming.alerts import ScanAlerts
from moatlog.streaming.heavy_talkers import HeavyTalkers
from moatlog.streaming.ingest import stream_ingest
from moatlog.streaming.rollups import LiveTraffic, stream_rollup
from moatlog.streaming.runner import stream_sessions


def _sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_sessions(spark, table_path(data_dir, "fw_traffic"))


def _run_rollup_stream(
    data_dir: str, table: RollupTable, base_dir: str, **options
) -> None:
    sessions = _sessions(table.spark, data_dir)
    read_landed = partial(session_logs, table.spark, data_dir)
    stream_rollup(
        sessions, table, f"{base_dir}/checkpoint", read_landed=read_landed, **options
    ).awaitTermination()


def ingest_fgt_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lookup_dir: str | None = None,
    internal_networks: Sequence[str] = (),
) -> DataFrame:
    """Parse, route, normalise and store all key/value firewall lines, including unmatched ones."""
    base_dir = resolve_output_dir(spark, "logs", output_dir)
    lookups = Lookups.load(
        spark, lookup_dir or data_dir, "ip_protocols", "public_suffixes", "agent_rules"
    )
    feeds = standard_feeds(data_dir, ["fgt"])
    settings = IngestSettings(internal_networks)
    ingest_job = IngestJob(
        spark, ["fgt"], feeds, f"{base_dir}/store", lookups, settings
    )
    stream_ingest(ingest_job, f"{base_dir}/checkpoint").awaitTermination()
    return select(
        ingest_job.store.read(),
        "line_id",
        route=route_name("stream.log_type"),
        dataset="data_stream.dataset",
        event_time="event_time",
        event_date="event_date",
        hostname="stream.hostname",
        vd="stream.virtual_domain",
        **{
            label: f"stream.{label}"
            for label in ("subtype", "policytype", "logid", "direction")
        },
        message="message",
    )


def ingest_panos_two_sinks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lookup_dir: str | None = None,
) -> DataFrame:
    """Write CSV firewall events to both the log store and a bulk export directory, and read both sinks back."""
    base_dir = resolve_output_dir(spark, "logs", output_dir)
    lookups = Lookups.load(spark, lookup_dir or data_dir, "field_catalog")
    ingest_job = IngestJob(
        spark,
        ["panos"],
        standard_feeds(data_dir, ["panos"]),
        f"{base_dir}/store",
        lookups,
    )
    stream_ingest(
        ingest_job, f"{base_dir}/checkpoint", bulk_dir=f"{base_dir}/bulk"
    ).awaitTermination()

    stored_df = select(
        ingest_job.store.read(),
        sink="'store'",
        line_id="line_id",
        target="data_stream.dataset",
        event_time="event_time",
        hostname="stream.hostname",
        device_name="stream.device_name",
        vsys="stream.virtual_domain",
        **{label: f"stream.{label}" for label in ("log_type", "subtype", "direction")},
    )
    document_schema = (
        "line_id BIGINT, `@timestamp` TIMESTAMP, log STRUCT<syslog: STRUCT<hostname: STRING>>,"
        " panos STRUCT<device_name: STRING, vsys: STRING, type: STRING, subtype: STRING>,"
        " network STRUCT<direction: STRING>"
    )
    exported_df = select(
        read_bulk(spark, f"{base_dir}/bulk", document_schema),
        sink="'bulk'",
        line_id="document.line_id",
        target="index_name",
        event_time="document.`@timestamp`",
        hostname="document.log.syslog.hostname",
        log_type="document.panos.type",
        **{
            name: f"document.panos.{name}"
            for name in ("device_name", "vsys", "subtype")
        },
        direction="document.network.direction",
    )
    return stored_df.unionByName(exported_df)


def stream_minute_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the one-minute direction rollup, dropping late logs that arrive after their minute is finalised."""
    base_dir = resolve_output_dir(spark, "rollup", output_dir)
    table = RollupTable(spark, f"{base_dir}/rollup", DIRECTION_ROLLUP)
    _run_rollup_stream(data_dir, table, base_dir)
    return pack_statistics(table.read(), DIRECTION_ROLLUP)


def stream_locality_rollup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lookup_dir: str | None = None,
) -> DataFrame:
    """Maintain the one-minute locality rollup, refreshing every two minutes with a five-minute lookback."""
    base_dir = resolve_output_dir(spark, "rollup", output_dir)
    lookups = Lookups.load(
        spark, lookup_dir or data_dir, "ip_protocols", "code_labels", "geo_ranges"
    )
    table = RollupTable(spark, f"{base_dir}/rollup", LOCALITY_ROLLUP, lookups)
    _run_rollup_stream(data_dir, table, base_dir, refresh_every=REFRESH_INTERVAL)
    return pack_statistics(table.read(), LOCALITY_ROLLUP, "week_start")


def stream_live_traffic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate sessions, bytes and risk by arrival minute, firewall, direction and action."""
    base_dir = resolve_output_dir(spark, "live-traffic", output_dir)
    table = LiveTraffic(spark, f"{base_dir}/minutes")
    table.follow(
        _sessions(spark, data_dir), f"{base_dir}/checkpoint"
    ).awaitTermination()
    return table.read().drop("received_date")


def stream_scan_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit one alert per host and hour with at least 20 internal destinations, however late the logs arrive."""
    base_dir = resolve_output_dir(spark, "scan-alerts", output_dir)
    alerts = ScanAlerts(spark, base_dir)
    alerts.follow(
        _sessions(spark, data_dir), f"{base_dir}/checkpoint"
    ).awaitTermination()
    return alerts.read()


def stream_heavy_talkers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track heavy hitters (sources and destinations with over 0.5% of all logs) using bounded state."""
    base_dir = resolve_output_dir(spark, "heavy-talkers", output_dir)
    talkers = HeavyTalkers(spark, f"{base_dir}/summary")
    talkers.follow(
        _sessions(spark, data_dir), f"{base_dir}/checkpoint"
    ).awaitTermination()
    return talkers.leaders()


def stream_adaptive_anomalies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each internal host's hourly metrics against an adaptive per-host baseline."""
    base_dir = resolve_output_dir(spark, "adaptive", output_dir)
    scorer = AdaptiveScorer(spark, base_dir)
    scorer.follow(
        _sessions(spark, data_dir), f"{base_dir}/checkpoint"
    ).awaitTermination()
    return scorer.read()
