"""Normalize raw log lines into common-schema events.

Any set of products is normalized in a single scan without a shuffle: each common field is a ``CASE``
expression on the line's product, and enrichment then runs once for all products.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from moatlog.functions import syslog
from moatlog.functions.sql import (
    any_of,
    case,
    first_non_null,
    let,
    is_in,
    case_when,
    quote,
    switch,
)
from moatlog.functions.text import field
from moatlog.operators import enrich
from moatlog.operators.frames import derive, coalesce_columns, alias_exprs
from moatlog.operators.lookups import (
    Lookups,
    lookup_label,
    lookup_protocol_category,
    lookup_protocol_number,
    lookup_transport,
)
from moatlog.operators.parsing import (
    prepare_field_lookups,
    index_fields,
    parse_lines,
    tag_failures,
)
from moatlog.operators.typed_fields import TYPED_COLUMNS, add_typed_fields
from moatlog.products import DEVICE_TYPES, VENDORS
from moatlog.products.mapping import Product
from moatlog.schema import FIELD_TYPES, flat_name, nest_columns
from moatlog.settings import DEFAULT_SETTINGS, IngestSettings

# Fields that enrichment reads or fills. All others are mapped afterwards to keep rows narrow during enrichment.
_ADDRESS_FIELDS = ("source.ip", "source.nat.ip", "destination.ip", "destination.nat.ip")
_ENRICHED_FIELDS = (
    "source.port",
    "destination.port",
    "network.iana_number",
    "network.transport",
    "network.direction",
    "url.original",
    "url.domain",
    "url.path",
    "dns.question.name",
    "user_agent.original",
    "event.timezone",
)


def route_lines(
    lines: DataFrame,
    products: Sequence[Product],
    lookups: Lookups,
    settings: IngestSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Parse the raw lines that belong to one of ``products``, and add ``product`` and its ``details``."""
    listeners = {product.listener for product in products}
    layouts = lookups.layouts if "panos" in listeners else None
    candidates = lines.filter(any_of(product.candidates for product in products))
    parsed = parse_lines(candidates, listeners, layouts, settings)
    routes = (
        (f"{product.listens} AND {product.route}", quote(product.name))
        for product in products
    )
    routed = derive(parsed, product=case(routes)).filter("product IS NOT NULL")
    details = {product.name: product.details for product in products if product.details}
    return derive(routed, details=switch("product", details)) if details else routed


def map_fields(
    routed: DataFrame,
    products: Sequence[Product],
    paths: Sequence[str],
    settings: IngestSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Add the common fields in ``paths`` as flat columns, using the source mapping of each line's product."""
    prepared, field_accessor = prepare_field_lookups(
        routed,
        (key for path in paths for product in products for key in product.keys(path)),
    )
    return derive(
        prepared, **_build_column_mappings(products, paths, settings, field_accessor)
    ).drop("_values")


def _build_column_mappings(
    products: Sequence[Product],
    paths: Sequence[str],
    settings: IngestSettings,
    field_accessor: Callable[..., str] = field,
) -> dict[str, str]:
    columns = {}
    for path in paths:
        mapped_products = [product for product in products if path in product.sources]
        source_exprs = {
            product.name: product.expression(path, settings, field_accessor)
            for product in mapped_products
        }
        all_identical = (
            len(source_exprs) == len(products) and len(set(source_exprs.values())) == 1
        )
        typed_null = f"CAST(NULL AS {FIELD_TYPES[path]})"
        columns[flat_name(path)] = (
            source_exprs[products[0].name]
            if all_identical
            else switch("product", source_exprs, typed_null)
        )
    return columns


def stamp(events: DataFrame, settings: IngestSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Add event metadata: syslog header values, sender address, device identity, and arrival and ingest timestamps."""
    vendors, models, device_types = (
        {listener: quote(name) for listener, name in names_by_listener.items()}
        for names_by_listener in (
            {**VENDORS, **settings.vendors},
            settings.models,
            DEVICE_TYPES,
        )
    )
    return coalesce_columns(
        events,
        data_stream_type="'logs'",
        data_stream_dataset="dataset",
        data_stream_namespace=quote(settings.namespace),
        stream_hostname="hostname",
        stream_appname="appname",
        log_logger="IF(header_form = 'none', 'socket', 'syslog')",
        log_source_address="peer",
        log_syslog_version=case_when("header_form = 'rfc5424'", "'1'"),
        log_syslog_priority="priority",
        log_syslog_facility_name=syslog.facility_name("priority"),
        log_syslog_severity_name=syslog.severity_name("priority"),
        **{
            f"log_syslog_{name}": name
            for name in ("hostname", "appname", "procid", "msgid")
        },
        observer_vendor=switch("listener", vendors),
        observer_product=switch("listener", models, "listener"),
        observer_type=switch("listener", device_types, "listener"),
        observer_name=first_non_null("hostname", "peer"),
        observer_hostname="hostname",
        observer_ip="peer",
        event_time_source="time_source",
        event_created="received_at",
        # Keep the timestamp out of the generated code, which would otherwise be recompiled for every batch.
        event_ingested=let("now", "current_timestamp()", "now"),
        **({"event_original": "value"} if settings.keep_original else {}),
    )


def _lookup_codes(
    events: DataFrame, products: Sequence[Product], lookups: Lookups
) -> DataFrame:
    """Look up protocol names, numbers and categories, and labels for product-specific codes."""
    mapped_cols = set(events.columns)
    if mapped_cols & {"network_transport", "network_iana_number"}:
        transport_col = "network_transport"
        number_col = "network_iana_number"
        events = coalesce_columns(
            events,
            network_transport="CAST(NULL AS STRING)",
            network_iana_number="CAST(NULL AS BIGINT)",
        )
        if lookups.ip_protocols is not None and transport_col in mapped_cols:
            events = lookup_protocol_number(
                events, lookups.ip_protocols, transport_col, number_col
            )
        if lookups.ip_protocols is not None and number_col in mapped_cols:
            events = lookup_transport(
                events, lookups.ip_protocols, number_col, transport_col
            )
        if lookups.code_labels is not None:
            category_col = "network_protocol_category"
            events = lookup_protocol_category(
                events,
                lookups.code_labels,
                transport_col,
                "destination_port",
                category_col,
            )
    for product in products if lookups.code_labels is not None else ():
        for path, (code_set, code) in product.labels.items():
            code_expr = case_when(f"product = {quote(product.name)}", code)
            events = lookup_label(
                events, lookups.code_labels, quote(code_set), code_expr, flat_name(path)
            )
    return events


def _address_prefixes(events: DataFrame) -> list[str]:
    return [
        prefix for prefix in enrich.ADDRESS_PREFIXES if f"{prefix}_ip" in events.columns
    ]


def _early_lookup_prefixes(events: DataFrame, lookups: Lookups) -> list[str]:
    """Return the column prefixes of the addresses to geolocate first.

    Whole-stage codegen fuses adjacent joins into one method, which would be too large for the JVM to compile if it
    covered every address. NAT addresses are therefore keyed and geolocated later, unless that adds another shuffle.
    """
    return [
        prefix
        for prefix in _address_prefixes(events)
        if prefix in enrich.SIDES or lookups.locating_shuffles
    ]


def _flow_predicate(products: Sequence[Product]) -> str | None:
    flow_products = [product.name for product in products if product.is_flow]
    return is_in("product", flow_products) if flow_products else None


def _apply_early_lookups(
    events: DataFrame,
    products: Sequence[Product],
    lookups: Lookups,
    settings: IngestSettings,
) -> DataFrame:
    """Run the enrichment steps that make Spark copy rows, while the rows are still narrow."""
    prefixes = _address_prefixes(events)
    early_prefixes = _early_lookup_prefixes(events, lookups)
    events = _lookup_codes(events, products, lookups)
    if lookups.geo_ranges is not None:
        events = enrich.lookup_location_blocks(
            events, lookups.locations, early_prefixes
        )

    events = enrich.add_address_keys(
        events, [prefix for prefix in prefixes if prefix not in early_prefixes]
    )
    if is_flow := _flow_predicate(products):
        events = enrich.add_internal_flags(events, is_flow, settings)
    if lookups.agent_rules is not None and "user_agent_original" in events.columns:
        events = enrich.match_user_agent(events, lookups.ordered_agent_rules)
    if "event_timezone" in events.columns:
        events = enrich.add_local_time(events)
    if "url_original" in events.columns:
        events = enrich.add_url_domain(events)
    return (
        events
        if lookups.geo_ranges is None
        else enrich.lookup_location_blocks(events, lookups.locations, prefixes)
    )


def _enrich_endpoints(
    events: DataFrame,
    products: Sequence[Product],
    lookups: Lookups,
    settings: IngestSettings,
) -> DataFrame:
    """Geolocate the address columns. Flow events also get address classifications, a direction and a flow hash."""
    prefixes = _address_prefixes(events)
    if lookups.geo_ranges is not None:
        events = enrich.add_locations(events, lookups.locations, prefixes)
    if is_flow := _flow_predicate(products):
        events = enrich.add_flow_fields(
            enrich.classify_addresses(events, prefixes, is_flow), is_flow, settings
        )
    return events


def _enrich_request(events: DataFrame, lookups: Lookups) -> DataFrame:
    """Parse any hostname, URL and user agent columns into their components."""
    if lookups.public_suffixes is not None:
        prefixes = {"url_domain": "url_", "dns_question_name": "dns_question_"}
        if domain_cols := {
            name: prefix for name, prefix in prefixes.items() if name in events.columns
        }:
            events = enrich.add_domain_parts(events, lookups.suffix_rules, domain_cols)
    if "url_original" in events.columns:
        events = enrich.add_url_parts(events)
    if lookups.agent_rules is not None and "user_agent_original" in events.columns:
        events = enrich.add_user_agent(events, lookups.ordered_agent_rules)
    return events


def normalize(
    lines: DataFrame,
    products: Sequence[Product],
    lookups: Lookups,
    settings: IngestSettings = DEFAULT_SETTINGS,
    **extra_columns: str,
) -> DataFrame:
    """Convert batch or streaming raw lines of ``products`` into nested common-schema events.

    A malformed value nulls its field but never drops the event, and unparseable lines are kept as sparse events.
    ``extra_columns`` are additional output columns, given as expressions over the parsed line and its ``product``.
    """
    paths = [
        path
        for path in FIELD_TYPES
        if any(path in product.sources for product in products)
    ]
    routed = route_lines(lines, products, lookups, settings)
    events, pending_exprs = index_fields(
        routed, _build_column_mappings(products, paths, settings)
    )
    address_exprs, enrichment_exprs = (
        {
            flat_name(path): pending_exprs.pop(flat_name(path))
            for path in early_paths
            if path in paths
        }
        for early_paths in (_ADDRESS_FIELDS, _ENRICHED_FIELDS)
    )
    events = derive(events, **address_exprs)
    events = derive(
        enrich.add_address_keys(events, _early_lookup_prefixes(events, lookups)),
        **enrichment_exprs,
    )
    events = _apply_early_lookups(events, products, lookups, settings)
    events = _enrich_endpoints(
        _enrich_request(events, lookups), products, lookups, settings
    )
    if "event.timezone" in paths:
        events = enrich.add_calendar_fields(events)
    events = derive(events, **pending_exprs)
    events = stamp(tag_failures(events, settings), settings)
    if settings.typed_fields:
        listeners = {product.listener for product in products}
        return nest_columns(
            add_typed_fields(events, lookups.field_types, listeners),
            [*TYPED_COLUMNS, *alias_exprs(extra_columns)],
        )
    return nest_columns(events, alias_exprs(extra_columns))
