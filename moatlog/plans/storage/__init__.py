"""Plans that maintain the log store and export events to downstream systems."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from moatlog.analytics.panels import FIREWALL_PRODUCTS
from moatlog.functions.sql import case_when, quote
from moatlog.functions.text import field
from moatlog.jobs.backfill import backfill
from moatlog.jobs.retention import RetentionPolicy, expire_logs, build_retention_report
from moatlog.jobs.session_store import SessionStore
from moatlog.operators.documents import COLLECTOR_METADATA, to_documents
from moatlog.operators.frames import aggregate, derive, select
from moatlog.operators.lookups import Lookups
from moatlog.operators.normalize import normalize, route_lines
from moatlog.operators.parsing import parse_lines
from moatlog.operators.sessions import BYTES, total, with_direction
from moatlog.plans.inputs import (
    FIREWALL_LOOKUPS,
    ingested,
    read_new_lines,
    read_new_sessions,
    read_raw_lines,
)
from moatlog.products import PRODUCTS, select_products
from moatlog.products.fgt import ROUTED_PRODUCTS
from moatlog.settings import IngestSettings
from moatlog.sources import exports
from moatlog.sources.landing import IncrementalBatch
from moatlog.sources.log_store import LogStore, listener_dataset_patterns
from moatlog.sources.storage import Storage, resolve_output_dir
from moatlog.sources.tables import table_path

RETENTION_DATE = date(2024, 2, 15)
TRAFFIC_DATASETS = ("*.traffic*", "panos.TRAFFIC")
TRAFFIC_PERIOD = (datetime(2024, 1, 29, 6, 30), datetime(2024, 2, 4, 18, 15))
BACKFILL_DATES = (date(2024, 1, 29), date(2024, 2, 4))
BACKFILL_INTERNAL_NETWORKS = ("203.0.113.0/24", "3fff:1::/32")

_ENTRY_LABELS = {
    "syslog_appname": "appname",
    "syslog_hostname": "hostname",
    "fg_vdom": field("vd"),
    "fgt_type": field("type"),
    "fgt_subtype": field("subtype"),
}


def _ingest_to_log_store(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> LogStore:
    """Ingest all products with every available lookup table, since lines are stored once and shared by all jobs."""
    available_lookups = [
        name
        for name in Lookups.names()
        if Storage(spark, data_dir).exists(table_path(data_dir, name))
    ]
    return ingested(spark, data_dir, output_dir, list(PRODUCTS), available_lookups)


def _read_unexported_lines(
    spark: SparkSession, data_dir: str, export_dir: str
) -> IncrementalBatch:
    return read_new_lines(
        spark, data_dir, exports.ExportFolder(spark, export_dir), ["fgt"]
    )


def scan_datasets_by_pattern(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest all raw lines, then read every product's traffic logs for a time range, pruning other partitions."""
    events = _ingest_to_log_store(spark, data_dir, output_dir).scan(
        TRAFFIC_DATASETS, *TRAFFIC_PERIOD
    )
    return events.select(
        "listener", "line_id", "data_stream.dataset", "event_time", "message"
    )


def apply_retention(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = RETENTION_DATE,
) -> DataFrame:
    """Ingest all raw lines, expire dates past each dataset's retention, and report retained and expired counts."""
    store = _ingest_to_log_store(spark, data_dir, output_dir)
    policy = RetentionPolicy()
    expire_logs(store, policy, as_of)
    return build_retention_report(store, policy)


def backfill_log_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dates: tuple[date, date] = BACKFILL_DATES,
    internal_networks: Sequence[str] = BACKFILL_INTERNAL_NETWORKS,
) -> DataFrame:
    """Ingest both firewalls, backfill a date range with ``internal_networks``, and return old and new directions."""
    store = ingested(spark, data_dir, output_dir, FIREWALL_PRODUCTS, FIREWALL_LOOKUPS)
    datasets = listener_dataset_patterns(FIREWALL_PRODUCTS)
    lookups = Lookups.load(spark, data_dir, *FIREWALL_LOOKUPS)
    backfill(store, *dates, lookups, IngestSettings(internal_networks), datasets)
    default_direction_df = with_direction(
        store.scan(datasets), source="source.ip", destination="destination.ip"
    )
    return select(
        default_direction_df,
        "listener",
        "line_id",
        "data_stream.dataset",
        "event_time",
        "event_date",
        received_at="event.created",
        message="message",
        direction_before=case_when("stream.direction IS NOT NULL", "direction"),
        direction="stream.direction",
    )


def compact_log_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append new session logs as they arrived, compact closed date partitions, and return per-date statistics."""
    store = SessionStore(spark, resolve_output_dir(spark, "sessions", output_dir))
    store.append(*read_new_sessions(spark, data_dir, store))
    today = store.latest_arrival()
    files_before = store.file_counts("files_before")
    store.compact_before(today)
    daily_stats = aggregate(
        derive(store.read(), closed=f"event_date < {quote(today)}"),
        ["event_date", "closed"],
        row_count="count(*)",
        distinct_logs="count(DISTINCT log_id)",
        bytes=total(BYTES),
        first_ts="min(ts)",
        last_ts="max(ts)",
    )
    return daily_stats.join(files_before, "event_date").join(
        store.file_counts("files_after"), "event_date"
    )


def build_common_schema_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full nested JSON document for each firewall event, omitting collector metadata and empty values."""
    firewalls = ["fgt", "panos"]
    lookups = Lookups.load(
        spark,
        data_dir,
        "field_catalog",
        "ip_protocols",
        "public_suffixes",
        "agent_rules",
        "geo_ranges",
    )
    events = normalize(
        read_raw_lines(spark, data_dir, firewalls), select_products(firewalls), lookups
    )
    documents = to_documents(events, firewalls)
    return documents.select(
        "listener", "line_id", "data_stream.dataset", "event_time", "document"
    )


def export_bulk_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export key/value firewall events as bulk requests for a search index, and read them back."""
    export_dir = resolve_output_dir(spark, "bulk", output_dir)
    lines, loads = _read_unexported_lines(spark, data_dir, export_dir)
    events = normalize(lines, select_products(ROUTED_PRODUCTS), Lookups())
    exports.export_bulk(
        to_documents(
            events, ["fgt"], COLLECTOR_METADATA + exports.BULK_EXCLUDED_FIELDS
        ),
        export_dir,
        loads,
    )
    document_schema = "line_id BIGINT, `@timestamp` TIMESTAMP, fgt STRUCT<srcip: STRING, dstip: STRING>, url MAP<STRING, STRING>"
    return select(
        exports.read_bulk(spark, export_dir, document_schema),
        "document.line_id",
        "operation",
        "index_name",
        event_time="document.`@timestamp`",
        source_ip="document.fgt.srcip",
        destination_ip="document.fgt.dstip",
        url_original="document.url['original']",
        url_path="document.url['path']",
        has_url_query="coalesce(map_contains_key(document.url, 'query'), FALSE)",
    )


def export_json_by_type(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export key/value firewall lines with all fields as JSON, partitioned by log type, and read them back."""
    export_dir = resolve_output_dir(spark, "json", output_dir)
    lines, loads = _read_unexported_lines(spark, data_dir, export_dir)
    exports.export_json_by_type(
        route_lines(lines, select_products(ROUTED_PRODUCTS), Lookups()),
        export_dir,
        loads,
    )
    return select(
        exports.read_json_by_type(spark, export_dir),
        "line_id",
        "log_type",
        "event_time",
        "message",
        field_count="size(fields)",
        user_name=field("user"),
        msg=field("msg"),
    )


def export_labelled_streams(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each key/value firewall line as a labelled entry, and summarise the resulting log streams."""
    export_dir = resolve_output_dir(spark, "labelled", output_dir)
    lines, loads = _read_unexported_lines(spark, data_dir, export_dir)
    exports.export_labelled(
        parse_lines(lines, ["fgt"]), _ENTRY_LABELS, export_dir, loads
    )
    entries = derive(
        exports.read_labelled(spark, export_dir),
        **{name: field(name, of="labels") for name in _ENTRY_LABELS},
    )
    return aggregate(
        entries,
        _ENTRY_LABELS,
        entries="count(*)",
        first_time="min(event_time)",
        last_time="max(event_time)",
    )
