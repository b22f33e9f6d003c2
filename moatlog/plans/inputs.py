"""Shared readers that load the input tables of a data directory for plans."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from moatlog.functions.sql import is_in, case_when
from moatlog.jobs.ingest import IngestJob
from moatlog.operators.frames import derive, union_all
from moatlog.operators.lookups import Lookups
from moatlog.operators.normalize import map_fields, route_lines
from moatlog.operators.parsing import LISTENERS, parse_lines
from moatlog.operators.sessions import with_direction
from moatlog.products import select_products
from moatlog.products.mapping import UNKNOWN
from moatlog.settings import DEFAULT_SETTINGS, IngestSettings
from moatlog.sources.landing import (
    IncrementalBatch,
    LoadTracker,
    read_new_session_logs,
    standard_feeds,
    read_new_files,
)
from moatlog.sources.log_store import LogStore, listener_dataset_patterns
from moatlog.sources.storage import resolve_output_dir
from moatlog.sources.tables import read_table, table_path

FIREWALL_LOOKUPS = ("field_catalog", "ip_protocols", "public_suffixes", "agent_rules")


def session_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fw_traffic")


def read_raw_lines(
    spark: SparkSession, data_dir: str, listeners: Collection[str] = ()
) -> DataFrame:
    """Read raw lines for the given listeners (all by default), skipping tables that contain none of them."""
    lines = union_all(
        feed.read(spark) for feed in standard_feeds(data_dir, listeners or LISTENERS)
    )
    return lines.filter(is_in("listener", sorted(listeners))) if listeners else lines


def read_new_sessions(
    spark: SparkSession, data_dir: str, tracker: LoadTracker
) -> IncrementalBatch:
    """Incrementally read session logs from files that the target table has not loaded yet."""
    return read_new_session_logs(spark, table_path(data_dir, "fw_traffic"), tracker)


def read_new_lines(
    spark: SparkSession,
    data_dir: str,
    tracker: LoadTracker,
    listeners: Collection[str] = LISTENERS,
) -> IncrementalBatch:
    """Incrementally read lines from new files in the raw tables that contain the given listeners."""
    return read_new_files(
        tracker,
        *(partial(feed.read, spark) for feed in standard_feeds(data_dir, listeners)),
    )


def ingested(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None,
    product_names: Sequence[str],
    lookup_tables: Sequence[str] = (),
    settings: IngestSettings = DEFAULT_SETTINGS,
    lookup_dir: str | None = None,
) -> LogStore:
    """Ingest new lines for the given products and return the log store."""
    lookups = Lookups.load(spark, lookup_dir or data_dir, *lookup_tables)
    feeds = standard_feeds(
        data_dir, {product.listener for product in select_products(product_names)}
    )
    return IngestJob(
        spark,
        product_names,
        feeds,
        resolve_output_dir(spark, "logs", store_dir),
        lookups,
        settings,
    ).run()


def ingest_and_read_events(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None,
    product_names: Sequence[str],
    lookup_tables: Sequence[str] = (),
    settings: IngestSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Ingest the given products and return only their events, even if the store contains other products."""
    store = ingested(spark, data_dir, store_dir, product_names, lookup_tables, settings)
    products = select_products(product_names)
    listeners = {product.listener for product in products}
    parts = (
        store.parts()
        if UNKNOWN in listeners
        else store.parts_of(listener_dataset_patterns(listeners))
    )
    return store.read(parts).filter(
        is_in("origin.product", [product.name for product in products])
    )


def _load_field_catalog(
    spark: SparkSession, data_dir: str, listeners: Collection[str]
) -> Lookups:
    return (
        Lookups.load(spark, data_dir, "field_catalog")
        if "panos" in listeners
        else Lookups()
    )


def read_parsed_lines(spark: SparkSession, data_dir: str, *listeners: str) -> DataFrame:
    """Read and parse raw lines, adding header values, ``fields``, ``event_time`` and ``dataset``."""
    lines = read_raw_lines(spark, data_dir, listeners)
    formats = listeners or LISTENERS
    return parse_lines(
        lines, formats, _load_field_catalog(spark, data_dir, formats).layouts
    )


def read_product_lines(
    spark: SparkSession, data_dir: str, product_names: Sequence[str], *field_paths: str
) -> DataFrame:
    """Read parsed lines for the given products, with the requested common schema fields as flat columns."""
    products = select_products(product_names)
    listeners = {product.listener for product in products}
    lines = read_raw_lines(spark, data_dir, listeners)
    return map_fields(
        route_lines(lines, products, _load_field_catalog(spark, data_dir, listeners)),
        products,
        field_paths,
    )


def read_flow_lines(
    spark: SparkSession, data_dir: str, product_names: Sequence[str], *field_paths: str
) -> DataFrame:
    """Like ``read_product_lines``, but add source and destination IPs and, for flow logs, ``direction``."""
    lines = read_product_lines(
        spark, data_dir, product_names, "source.ip", "destination.ip", *field_paths
    )
    is_flow = is_in(
        "product",
        [product.name for product in select_products(product_names) if product.is_flow],
    )
    lines_with_direction = with_direction(
        lines, source="source_ip", destination="destination_ip"
    )
    return derive(lines_with_direction, direction=case_when(is_flow, "direction"))
