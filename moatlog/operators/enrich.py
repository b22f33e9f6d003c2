"""Event enrichment with fields derived from other common fields or from lookup tables.

These transformations operate on flat event columns, such as ``source_ip``, so they apply to every product.

Several first compute an expensive intermediate value that their fields share, after which Spark copies the whole row.
These precomputations are exposed as separate functions, so a caller can run them together up front and copy only once.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from moatlog.functions import network
from moatlog.functions.addresses import address_key, key_in_cidrs
from moatlog.functions.agents import (
    UserAgentRule,
    agent_label,
    agent_version,
    matching_rules,
)
from moatlog.functions.domains import domain_parts
from moatlog.functions.sql import let, case_when
from moatlog.functions.times import calendar_fields, local_epoch_seconds
from moatlog.functions.web import extract_url_parts, tokenize_url
from moatlog.operators.frames import derive, derive_missing, coalesce_columns
from moatlog.operators.ranges import RangeIndex
from moatlog.settings import DEFAULT_SETTINGS, IngestSettings

SIDES = ("source", "destination")
ADDRESS_PREFIXES = (*SIDES, "source_nat", "destination_nat")

# Event column name (after the address prefix) -> location table column.
_LOCATION_FIELDS = {
    "geo_country_iso_code": "country_iso_code",
    "geo_country_name": "country_name",
    "geo_city_name": "city",
    "geo_location_lat": "lat",
    "geo_location_lon": "lon",
    "as_number": "asn",
    "as_organization_name": "as_org",
}


def add_address_keys(events: DataFrame, prefixes: Iterable[str]) -> DataFrame:
    """Parse each ``<prefix>_ip`` once into a ``<prefix>_key`` column that the enrichments below reuse."""
    return derive(
        events, **{f"{prefix}_key": address_key(f"{prefix}_ip") for prefix in prefixes}
    )


def classify_addresses(
    events: DataFrame, prefixes: Iterable[str], condition: str = "TRUE"
) -> DataFrame:
    """Where ``condition`` holds, add the locality of each address key and, except for NAT addresses, its IP type."""
    class_exprs = {}
    for prefix in prefixes:
        localities = network.LOCALITIES if prefix in SIDES else network.NAT_LOCALITIES
        class_exprs[f"{prefix}_locality"] = network.classify_address(
            f"{prefix}_key", localities
        )
        if prefix in SIDES:
            class_exprs[f"{prefix}_ip_type"] = network.classify_address(f"{prefix}_key")
    return derive(
        events,
        **{name: case_when(condition, expr) for name, expr in class_exprs.items()},
    )


def add_internal_flags(
    events: DataFrame,
    is_flow: str = "TRUE",
    settings: IngestSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Precompute the ``<side>_is_internal`` flags for ``add_flow_fields``."""
    is_internal = key_in_cidrs("keyed", settings.inside_blocks)
    flag_exprs = {
        f"{side}_is_internal": case_when(
            is_flow, let("keyed", f"{side}_key", is_internal)
        )
        for side in SIDES
    }
    return derive_missing(events, **flag_exprs)


def add_flow_fields(
    events: DataFrame,
    is_flow: str = "TRUE",
    settings: IngestSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Add internal flags, direction and Community ID to events matching ``is_flow``. Requires address keys."""
    internal_flags = [f"{side}_is_internal" for side in SIDES]
    five_tuple = (
        "source_key",
        "source_port",
        "destination_key",
        "destination_port",
        "network_iana_number",
    )
    return coalesce_columns(
        add_internal_flags(events, is_flow, settings),
        network_direction=network.direction(*internal_flags),
        stream_direction=network.direction(*internal_flags),
        network_community_id=case_when(
            is_flow, network.community_id(*five_tuple, settings.community_seed)
        ),
    )


def lookup_location_blocks(
    events: DataFrame, locations: RangeIndex, prefixes: Sequence[str]
) -> DataFrame:
    """Precompute the IP range lookups for ``add_locations``."""
    lookup_keys = {
        f"_{prefix}": f"{prefix}_key"
        for prefix in prefixes
        if f"_{prefix}" not in events.columns
    }
    return locations.lookup(events, **lookup_keys) if lookup_keys else events


def add_locations(
    events: DataFrame, locations: RangeIndex, prefixes: Sequence[str]
) -> DataFrame:
    """Add geolocation and autonomous system fields for each address key."""
    location_exprs = {
        f"{prefix}_{name}": f"_{prefix}.{column}"
        for prefix in prefixes
        for name, column in _LOCATION_FIELDS.items()
    }
    return derive(lookup_location_blocks(events, locations, prefixes), **location_exprs)


def split_url(events: DataFrame) -> DataFrame:
    """Precompute the URL tokens for ``add_url_domain`` and ``add_url_parts``."""
    return derive_missing(events, _pieces=tokenize_url("url_original"))


def add_url_domain(events: DataFrame) -> DataFrame:
    """Fill a missing ``url_domain`` with the host of ``url_original``."""
    return coalesce_columns(
        split_url(events), url_domain=extract_url_parts("_pieces")["host"]
    )


def add_url_parts(events: DataFrame) -> DataFrame:
    """Add the components of ``url_original`` as ``url_*`` columns."""
    part_exprs = {
        f"url_{name}": expr for name, expr in extract_url_parts("_pieces").items()
    }
    return coalesce_columns(split_url(events), **part_exprs).drop("_pieces")


def add_domain_parts(
    events: DataFrame, rules: Sequence[str], prefixes: Mapping[str, str]
) -> DataFrame:
    """Split hostnames into domain parts. ``prefixes`` maps each hostname column to its output column prefix."""
    parsed_domains = {f"_{name}_parts": domain_parts(name, rules) for name in prefixes}
    part_exprs = {
        prefix + part: f"{column}.{part}"
        for column, prefix in zip(parsed_domains, prefixes.values())
        for part in ("top_level_domain", "registered_domain", "subdomain")
    }
    return derive(derive(events, **parsed_domains), **part_exprs).drop(*parsed_domains)


def match_user_agent(events: DataFrame, rules: Sequence[UserAgentRule]) -> DataFrame:
    """Precompute the matching rules for ``add_user_agent``."""
    return derive_missing(
        events, _agent_rules=matching_rules("user_agent_original", rules)
    )


def add_user_agent(events: DataFrame, rules: Sequence[UserAgentRule]) -> DataFrame:
    """Add the browser, operating system and device type parsed from ``user_agent_original``."""
    agent_column = "user_agent_original"
    rules_column = "_agent_rules"
    enriched = derive(
        match_user_agent(events, rules),
        user_agent_name=agent_label(rules_column, "browser"),
        user_agent_version=agent_version(agent_column, rules_column, "browser"),
        user_agent_os_name=agent_label(rules_column, "os"),
        user_agent_os_version=agent_version(agent_column, rules_column, "os"),
        user_agent_device_type=agent_label(rules_column, "device"),
    )
    return enriched.drop(rules_column)


def add_local_time(events: DataFrame) -> DataFrame:
    """Precompute the device's local time for ``add_calendar_fields``."""
    return derive_missing(
        events, _wall_clock=local_epoch_seconds("event_time", "event_timezone")
    )


def add_calendar_fields(events: DataFrame) -> DataFrame:
    """Add hour, weekday and week in the device's time zone, to distinguish business hours from off-hours."""
    calendar_exprs = {
        f"event_{name}": expr for name, expr in calendar_fields("_wall_clock").items()
    }
    return derive(add_local_time(events), **calendar_exprs).drop("_wall_clock")
