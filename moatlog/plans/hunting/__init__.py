"""Plans for threat hunting, log search and discovery of searchable values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from moatlog.analytics import events, hunts, nested, streams, traffic
from moatlog.analytics.panels import FIREWALL_PRODUCTS
from moatlog.detection import indicators
from moatlog.functions.text import field
from moatlog.jobs.backfill import type_stored_fields
from moatlog.operators import filters
from moatlog.operators.frames import select
from moatlog.operators.lookups import Lookups
from moatlog.operators.parsing import JSON_LISTENERS
from moatlog.operators.sessions import with_direction
from moatlog.plans.inputs import (
    FIREWALL_LOOKUPS,
    read_flow_lines,
    ingested,
    read_parsed_lines,
    read_product_lines,
    session_logs,
)
from moatlog.products import DEVICE_PRODUCTS, PRODUCTS
from moatlog.products.fgt import LOG_TYPES
from moatlog.search.address_index import AddressIndex
from moatlog.search.criteria import Search
from moatlog.search.store_search import search_store
from moatlog.search.text_index import TextIndex
from moatlog.settings import IngestSettings
from moatlog.sources.log_store import listener_dataset_patterns
from moatlog.sources.storage import new_run_dir

WATCHED_NETWORKS = (
    "198.18.0.0/18",
    "198.18.32.0/20",
    "244.0.0.0/7",
    "10.0.2.11/32",
    "100.64.0.0/10",
    "3fff::/24",
    "fd00::/64",
)
SAVED_HUNTS = {
    "large_upload": hunts.number_between("sentbyte", lowest=100_000),
    "high_port": hunts.number_between("dstport", 1024, 65535),
    "watched_network": hunts.address_in(
        ["198.18.0.0/16", "fd00::/8"], "srcip", "dstip", "remip"
    ),
    "malformed": hunts.MALFORMED_HUNT,
}
SAVED_TEXT_SEARCHES = {
    "rare": Search(terms=["hold timer"]),
    "fragment": Search(terms=["ogin-fai"]),
    "symbols": Search(terms=["probebot/2.0 (+http"]),
    "accent": Search(terms=["PRüFUNG"]),
    "short": Search(terms=["請求"]),
    "combined": Search(terms=["nimbrix", "close"], excluded_terms=["guest wifi"]),
    "unseen": Search(terms=["zq-never-sent"]),
}
SAVED_ADDRESS_SEARCHES = {
    "host": Search(addresses=["10.0.2.11", "fd00::a"]),
    "from_network": Search(sources=["198.18.0.0/18"]),
    "to_network": Search(destinations=["244.0.0.0/7", "3fff::/24"]),
    "pair": Search(
        sources=["10.1.0.12-10.1.2.14"],
        destinations=["10.0.0.0/22"],
        start=datetime(2024, 1, 29),
        end=datetime(2024, 2, 2, 23, 59),
    ),
}
JSON_MEMBERS = {
    "status_code": nested.integer_at("http_retcode"),
    "client_source": nested.string_at("client", "src"),
    "client_tags": nested.string_array_at("client", "tags"),
    "level": nested.string_at("metadata", "level"),
    "retries": nested.integer_at("metadata", "retries"),
}
SAVED_JSON_HUNTS = {
    "retried": "retries >= 3",
    "error_level": "level = 'ERROR'",
    "tagged_client": "array_contains(client_tags, 'b')",
    "failed_client": "client_source IS NOT NULL AND status_code >= 400",
}


def search_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find blocked traffic that mentions HTTPS in the root and dmz virtual domains, excluding low-risk events."""
    selectors = {
        field("type"): ["traffic", "utm"],
        field("vd"): ["root", "dmz"],
        "hostname": filters.ANY_VALUE,
    }
    matches = filters.filter_terms(
        filters.filter_streams(
            filters.filter_text(read_parsed_lines(spark, data_dir, "fgt"), "https"),
            selectors,
        ),
        should={
            field("action"): ["deny", "block", "blocked", "dropped"],
            field("utmaction"): "block",
        },
        must_not={field("crlevel"): "low"},
    )
    output_columns = {name: field(name) for name in ("action", "srcip", "dstip")}
    return select(
        matches,
        "line_id",
        "event_time",
        "hostname",
        log_type=field("type"),
        **output_columns,
        message="message",
    )


def hunt_typed_fields(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest new FGT lines with typed fields and run the saved hunts against the log store."""
    store = ingested(
        spark,
        data_dir,
        output_dir,
        ["fgt"],
        FIREWALL_LOOKUPS,
        IngestSettings(typed_fields=True),
    )
    type_stored_fields(store, ["fgt"], Lookups.load(spark, data_dir, "field_catalog"))
    output_fields = [
        *(hunts.TypedField("ip", name) for name in ("srcip", "dstip", "remip")),
        *(hunts.TypedField("long", name) for name in ("dstport", "sentbyte")),
    ]
    return hunts.run_hunts(
        store, SAVED_HUNTS, output_fields, [f"fgt.{log_type}" for log_type in LOG_TYPES]
    )


def hunt_nested_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest new JSON lines, preserving nesting and types, and run the saved hunts on their nested fields."""
    store = ingested(
        spark,
        data_dir,
        output_dir,
        JSON_LISTENERS,
        ["public_suffixes", "geo_ranges", "agent_rules"],
    )
    return nested.run_json_hunts(store, JSON_MEMBERS, SAVED_JSON_HUNTS)


def indexed_text_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lookup_dir: str | None = None,
    searches: Mapping[str, Search] = SAVED_TEXT_SEARCHES,
) -> DataFrame:
    """Ingest and index new lines from all devices, then search their payloads, using the index to prune files."""
    store = ingested(
        spark,
        data_dir,
        output_dir,
        DEVICE_PRODUCTS,
        Lookups.names(),
        lookup_dir=lookup_dir,
    )
    TextIndex(store).update()
    matches = search_store(store, searches).events.filter("listener <> 'collector'")
    return matches.select(
        "search_name",
        "listener",
        "line_id",
        "data_stream.dataset",
        "event_time",
        "message",
    )


def indexed_address_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lookup_dir: str | None = None,
    searches: Mapping[str, Search] = SAVED_ADDRESS_SEARCHES,
) -> DataFrame:
    """Ingest new firewall lines, cluster and index them by IP address, and search for hosts, networks and ranges."""
    store = ingested(
        spark,
        data_dir,
        output_dir,
        FIREWALL_PRODUCTS,
        FIREWALL_LOOKUPS,
        lookup_dir=lookup_dir,
    )
    index = AddressIndex(store)
    index.arrange()
    index.update()
    firewall_searches = {
        name: replace(search, datasets=listener_dataset_patterns(FIREWALL_PRODUCTS))
        for name, search in searches.items()
    }
    return select(
        search_store(store, firewall_searches).events,
        "search_name",
        "listener",
        "line_id",
        "data_stream.dataset",
        "event_time",
        source_ip="source.ip",
        destination_ip="destination.ip",
    )


def indicator_retro_hunt(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest all new lines, persist the indicators flagged by any product, and find historical sightings by host."""
    store = ingested(spark, data_dir, output_dir, list(PRODUCTS), Lookups.names())
    suffix_rules = Lookups.load(spark, data_dir, "public_suffixes").suffix_rules
    indicators_dir = new_run_dir(spark, "indicators", f"{store.root}/_indicators")
    indicators.collect_indicators(store, suffix_rules).write.parquet(indicators_dir)
    return indicators.find_indicator_sightings(
        store, spark.read.parquet(indicators_dir), suffix_rules
    )


def filter_by_networks(
    spark: SparkSession, data_dir: str, networks: Sequence[str] = WATCHED_NETWORKS
) -> DataFrame:
    """Return sessions that match a watchlist of IPv4 and IPv6 CIDR blocks, flagging which side matched."""
    flag_columns = {"source_listed": "srcip", "destination_listed": "dstip"}
    matches = filters.filter_networks(
        session_logs(spark, data_dir), networks, **flag_columns
    )
    return matches.select("log_id", "ts", "srcip", "dstip", *flag_columns)


def pivot_on_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how often and when each IP occurs as an endpoint, NAT address, tunnel endpoint or DNS answer."""
    return events.build_address_index(
        read_product_lines(spark, data_dir, ["fgt_traffic", "fgt_utm"], "related.ip")
    )


def host_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest known hostname, hardware, operating system and user for each source address."""
    return traffic.host_profiles(session_logs(spark, data_dir))


def stream_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines in each labelled FGT and PAN-OS log stream."""
    label_names = (
        "device_name",
        "virtual_domain",
        "log_type",
        "subtype",
        "policytype",
        "logid",
    )
    lines = read_flow_lines(
        spark, data_dir, ["fgt", "panos"], *(f"stream.{name}" for name in label_names)
    )
    labels = {
        "listener": "listener",
        "hostname": "hostname",
        **{name: f"stream_{name}" for name in label_names},
    }
    return streams.count_streams(lines, {**labels, "direction": "direction"})


def label_value_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the distinct values of each PAN-OS stream label."""
    labels = {
        "hostname": "hostname",
        **{name: field(name) for name in ("device_name", "vsys", "type", "subtype")},
    }
    return streams.collect_label_values(
        read_flow_lines(spark, data_dir, ["panos"]),
        {**labels, "direction": "direction"},
    )


def filter_value_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top values for cascading dashboard filters: firewall, virtual domain, then subtype and direction."""
    stages = [
        {"firewall": "devname"},
        {"vdom": "vd"},
        {"subtype": "subtype", "direction": "direction"},
    ]
    return streams.build_cascading_filters(
        with_direction(session_logs(spark, data_dir)), stages
    )
