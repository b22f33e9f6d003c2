"""Plans that each apply a single enrichment step to a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moatlog.functions import network, web
from moatlog.functions.sql import is_in, switch
from moatlog.functions.text import field
from moatlog.jobs.range_table import RangeTable
from moatlog.operators import enrich, lookups
from moatlog.operators.frames import aggregate, derive, explode_variants, select
from moatlog.operators.lookups import Lookups
from moatlog.operators.parsing import filter_by_fields, raw_contains_any
from moatlog.operators.range_layers import Layer
from moatlog.plans.inputs import read_parsed_lines, read_product_lines, session_logs
from moatlog.sources.storage import new_run_dir
from moatlog.sources.tables import SCHEMAS, read_lookup_csv, read_table

# Public CIDR blocks owned by the site.
SITE_NETWORKS = ("203.0.113.0/24",)

_ADDRESS_COLUMNS = {
    "source": "srcip",
    "source_nat": "transip",
    "destination": "dstip",
    "destination_nat": "tranip",
}
_HOST_NAME_FIELDS = ("qname", "hostname", "sni")
_SOFTWARE_COLUMNS = {
    "browser": "user_agent_name",
    "browser_version": "user_agent_version",
    "os_name": "user_agent_os_name",
    "os_version": "user_agent_os_version",
    "device_type": "user_agent_device_type",
}
_USER_AGENT_FIELDS = {
    "fgt": "agent",
    "panos": "user_agent",
    **dict.fromkeys(("waf_json", "waf_cloud", "waf_kv"), "http_agent"),
}


def _read_sessions_with_address_keys(
    spark: SparkSession, data_dir: str, *prefixes: str
) -> DataFrame:
    sessions = derive(
        session_logs(spark, data_dir),
        **{f"{prefix}_ip": _ADDRESS_COLUMNS[prefix] for prefix in prefixes},
    )
    return enrich.add_address_keys(sessions, prefixes)


def classify_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each session's source and destination addresses, for example as private or multicast."""
    classified = enrich.classify_addresses(
        _read_sessions_with_address_keys(spark, data_dir, *enrich.SIDES), enrich.SIDES
    )
    return select(
        classified,
        "log_id",
        source_type="source_ip_type",
        destination_type="destination_ip_type",
    )


def network_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's direction under three definitions of the internal network, plus address locality."""
    sessions = enrich.classify_addresses(
        _read_sessions_with_address_keys(spark, data_dir, *_ADDRESS_COLUMNS),
        _ADDRESS_COLUMNS,
    )
    networks_by_column = {
        "direction": network.INTERNAL_NETWORKS,
        "site_direction": network.INTERNAL_NETWORKS + SITE_NETWORKS,
        "named_direction": network.LOCAL_NETWORKS,
    }
    direction_exprs = {
        name: network.direction_from_keys("source_key", "destination_key", networks)
        for name, networks in networks_by_column.items()
    }
    locality_columns = (f"{prefix}_locality" for prefix in enrich.ADDRESS_PREFIXES)
    return derive(sessions, **direction_exprs).select(
        "log_id", *networks_by_column, *locality_columns
    )


def community_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each session's Community ID flow hash, for correlation with logs from other tools."""
    flow_hash = network.community_id(
        "source_key", "srcport", "destination_key", "dstport", "proto"
    )
    return select(
        _read_sessions_with_address_keys(spark, data_dir, *enrich.SIDES),
        "log_id",
        community_id=flow_hash,
    )


def icmp_flow_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ICMP session's Community ID, using the ICMP type and code parsed from its service name."""
    sessions = _read_sessions_with_address_keys(spark, data_dir, *enrich.SIDES).filter(
        is_in("proto", network.ICMP_PROTOCOLS)
    )
    icmp_columns = network.parse_icmp_service("proto", "service")
    flow_hash = network.icmp_community_id(
        "source_key", "destination_key", "proto", *icmp_columns
    )
    return select(
        derive(sessions, **icmp_columns),
        "log_id",
        "srcip",
        "dstip",
        "proto",
        *icmp_columns,
        community_id=flow_hash,
    )


def flatten_address_ranges(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten GeoIP ranges and the nested asset inventory into disjoint IP ranges and count sessions per range."""
    layers = {
        "locations": Layer(
            read_table(spark, data_dir, "geo_ranges"),
            ["country_iso_code", "city", "asn"],
        ),
        "assets": Layer(
            read_table(spark, data_dir, "assets"),
            ["asset_role", "critical"],
            "(prefix_length, asset_id)",
        ),
    }
    table = RangeTable.build(layers, new_run_dir(spark, "ranges", output_dir))
    count_columns = {"source_sessions": "srcip", "destination_sessions": "dstip"}
    return select(
        table.count_rows(session_logs(spark, data_dir), **count_columns),
        "ip_version",
        "lower(substr(first_key, 2)) AS first_address",
        "lower(substr(last_key, 2)) AS last_address",
        "transform(blocks, block -> concat(lower(substr(block.key, 2)), '/', block.length)) AS blocks",
        *(column for layer in layers.values() for column in layer.columns),
        *count_columns,
    )


def lookup_protocol_category(
    spark: SparkSession, data_dir: str, protocols_csv: str | None = None
) -> DataFrame:
    """Look up each session's transport, transport/port key and protocol category, optionally using a protocols CSV."""
    tables = Lookups.load(spark, data_dir, "code_labels", "ip_protocols")
    protocols = (
        read_lookup_csv(spark, protocols_csv, SCHEMAS["ip_protocols"])
        if protocols_csv
        else tables.ip_protocols
    )
    enriched = lookups.lookup_transport(
        session_logs(spark, data_dir), protocols, "proto", "transport_name"
    )
    enriched = derive(
        enriched, transport_port=network.transport_port("transport_name", "dstport")
    )
    enriched = lookups.lookup_protocol_category(
        enriched, tables.code_labels, "transport_name", "dstport", "protocol_category"
    )
    return enriched.select(
        "log_id", "transport_name", "transport_port", "protocol_category"
    )


def lookup_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the country, city and ASN of each session's source, destination and NAT addresses."""
    locations = Lookups.load(spark, data_dir, "geo_ranges").locations
    geolocated = lookups.locate(
        session_logs(spark, data_dir), locations, **_ADDRESS_COLUMNS
    )
    geo_fields = {"country": "country_iso_code", "city": "city", "asn": "asn"}
    columns = {
        f"{prefix}_{name}": f"{prefix}.{geo_field}"
        for prefix in _ADDRESS_COLUMNS
        for name, geo_field in geo_fields.items()
    }
    return select(geolocated, "log_id", **columns)


def lookup_geo_effective(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geolocate each session's source and destination by their internet-facing address, accounting for NAT."""
    locations = Lookups.load(spark, data_dir, "geo_ranges").locations
    sessions = session_logs(spark, data_dir)
    geo_fields = {
        "country": "country_name",
        "city": "city",
        "lat": "lat",
        "lon": "lon",
        "as_org": "as_org",
    }
    columns = {}
    for side in enrich.SIDES:
        sessions = lookups.lookup_effective_location(
            sessions,
            locations,
            _ADDRESS_COLUMNS[side],
            _ADDRESS_COLUMNS[f"{side}_nat"],
            side,
        )
        columns[f"{side}_located_ip"] = f"{side}_ip"
        columns |= {
            f"{side}_{name}": f"{side}.{geo_field}"
            for name, geo_field in geo_fields.items()
        }
    return select(sessions, "log_id", **columns)


def registered_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each queried or visited hostname into its public suffix, registered domain and subdomain."""
    variants = {name: {"host_name": field(name)} for name in _HOST_NAME_FIELDS}
    lines = filter_by_fields(
        read_parsed_lines(spark, data_dir, "fgt"), *_HOST_NAME_FIELDS
    )
    host_names = explode_variants(lines, ["line_id"], "field_name", variants).filter(
        "host_name IS NOT NULL"
    )
    return enrich.add_domain_parts(
        host_names,
        Lookups.load(spark, data_dir, "public_suffixes").suffix_rules,
        {"host_name": ""},
    )


def split_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each URL in the FGT logs into its components."""
    urls = derive(
        filter_by_fields(read_parsed_lines(spark, data_dir, "fgt"), "url"),
        url=field("url"),
    )
    tokenized = derive(urls, pieces=web.tokenize_url("url"))
    return select(
        tokenized,
        "line_id",
        is_absolute=web.is_absolute_url("url"),
        **web.extract_url_parts("pieces"),
    )


def _read_user_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    user_agent_expr = switch(
        "listener",
        {listener: field(key) for listener, key in _USER_AGENT_FIELDS.items()},
    )
    lines = read_parsed_lines(spark, data_dir, *_USER_AGENT_FIELDS).filter(
        f"listener <> 'fgt' OR {raw_contains_any(['agent='])}"
    )
    return derive(lines, user_agent_original=user_agent_expr).filter(
        "user_agent_original IS NOT NULL"
    )


def parse_user_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each user agent in the firewall logs into browser, operating system and device type."""
    rules = Lookups.load(spark, data_dir, "agent_rules").ordered_agent_rules
    parsed = enrich.add_user_agent(_read_user_agents(spark, data_dir), rules)
    return select(
        parsed,
        "listener",
        "line_id",
        user_agent="user_agent_original",
        **_SOFTWARE_COLUMNS,
    )


def user_agent_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate usage and first/last seen times by browser, OS and device. Rules run once per distinct user agent."""
    agent_aggs = {
        "lines": "count(*)",
        "first_seen": "min(event_time)",
        "last_seen": "max(event_time)",
    }
    user_agents = aggregate(
        _read_user_agents(spark, data_dir), ["user_agent_original"], **agent_aggs
    )
    parsed = enrich.add_user_agent(
        user_agents, Lookups.load(spark, data_dir, "agent_rules").ordered_agent_rules
    )
    rollup_aggs = {
        "lines": "sum(lines)",
        "first_seen": "min(first_seen)",
        "last_seen": "max(last_seen)",
    }
    return aggregate(
        select(parsed, *agent_aggs, **_SOFTWARE_COLUMNS),
        _SOFTWARE_COLUMNS,
        user_agents="count(*)",
        **rollup_aggs,
    )


def categorize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the common-schema event kind, category and types of each FGT traffic and UTM log."""
    events = read_product_lines(
        spark,
        data_dir,
        ["fgt_traffic", "fgt_utm"],
        "event.kind",
        "event.category",
        "event.type",
    )
    return select(
        events,
        "line_id",
        log_type=field("type"),
        kind="event_kind",
        category="event_category",
        event_types="event_type",
    )
