"""Left joins against lookup tables. Every join preserves the input row count."""

from __future__ import annotations

from dataclasses import dataclass, fields
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from moatlog.functions.addresses import address_key, key_in_cidrs
from moatlog.functions.agents import UserAgentRule
from moatlog.functions.network import LOCALITIES, PRIVATE_IPV4
from moatlog.functions.payloads import Layouts
from moatlog.functions.sql import case, case_when
from moatlog.operators.catalog import FieldTypes, csv_layouts, field_types
from moatlog.operators.frames import (
    aggregate,
    broadcast_if_small,
    collect_bounded,
    derive,
    coalesce_columns,
    select,
)
from moatlog.operators.ranges import RangeIndex
from moatlog.sources.tables import read_table

# Rules are compiled into expressions. These limits are well above the sizes of the public rule lists.
MAX_AGENT_RULES = 20_000
MAX_SUFFIX_RULES = 50_000


@dataclass(frozen=True)
class Lookups:
    """The available lookup tables. Enrichment steps that need a missing table are skipped.

    Derived values are computed lazily and cached across all batches of a job.
    """

    field_catalog: DataFrame | None = None
    ip_protocols: DataFrame | None = None
    code_labels: DataFrame | None = None
    public_suffixes: DataFrame | None = None
    agent_rules: DataFrame | None = None
    geo_ranges: DataFrame | None = None

    @classmethod
    def names(cls) -> list[str]:
        return [table.name for table in fields(cls)]

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str, *names: str) -> Lookups:
        return cls(**{name: read_table(spark, data_dir, name) for name in names})

    @cached_property
    def layouts(self) -> Layouts | None:
        return None if self.field_catalog is None else csv_layouts(self.field_catalog)

    @cached_property
    def field_types(self) -> FieldTypes:
        return field_types(self.field_catalog)

    @cached_property
    def suffix_rules(self) -> list[str]:
        return [
            row.suffix_rule
            for row in collect_bounded(
                self.public_suffixes, MAX_SUFFIX_RULES, "suffix rules"
            )
        ]

    @cached_property
    def locations(self) -> RangeIndex:
        return RangeIndex(self.geo_ranges)

    @property
    def locating_shuffles(self) -> bool:
        """Whether the geolocation lookup shuffles, discarding any existing partitioning and ordering."""
        return self.geo_ranges is not None and self.locations.shuffles

    @cached_property
    def ordered_agent_rules(self) -> list[UserAgentRule]:
        rows = collect_bounded(self.agent_rules, MAX_AGENT_RULES, "user agent rules")
        return [
            UserAgentRule(row.kind, row.regex, row.label)
            for row in sorted(rows, key=lambda row: row.priority)
        ]


def lookup_transport(
    df: DataFrame, protocols: DataFrame, protocol_number: str, output_col: str
) -> DataFrame:
    """Fill ``output_col`` with the lowercase IP protocol name for ``protocol_number``."""
    protocol_names = select(protocols, _number="proto", _transport="lower(keyword)")
    joined = df.join(
        broadcast_if_small(protocol_names), expr(f"{protocol_number} = _number"), "left"
    )
    return coalesce_columns(joined, **{output_col: "_transport"}).drop(
        "_number", "_transport"
    )


def lookup_protocol_number(
    df: DataFrame, protocols: DataFrame, transport: str, output_col: str
) -> DataFrame:
    """Fill ``output_col`` with the lowest IP protocol number whose name matches ``transport``, ignoring case."""
    protocol_numbers = aggregate(
        derive(protocols, _transport="lower(keyword)"),
        ["_transport"],
        _number="min(proto)",
    )
    joined = df.join(
        broadcast_if_small(protocol_numbers, protocols),
        expr(f"lower({transport}) = _transport"),
        "left",
    )
    return coalesce_columns(joined, **{output_col: "_number"}).drop(
        "_number", "_transport"
    )


def lookup_label(
    df: DataFrame, code_labels: DataFrame, code_set: str, code: str, output_col: str
) -> DataFrame:
    """Fill ``output_col`` with the label that matches the ``code_set`` and ``code`` expressions."""
    labels = select(code_labels, _code_set="code_set", _code="code", _label="label")
    joined = df.join(
        broadcast_if_small(labels),
        expr(f"{code_set} = _code_set AND {code} = _code"),
        "left",
    )
    return coalesce_columns(joined, **{output_col: "_label"}).drop(*labels.columns)


def lookup_protocol_category(
    df: DataFrame, code_labels: DataFrame, transport: str, port: str, output_col: str
) -> DataFrame:
    """Add the service category, looked up by destination port for TCP and UDP and by transport name otherwise."""
    uses_port = f"{transport} IN ('tcp', 'udp')"
    code_set = f"IF({uses_port}, 'port_category', 'transport_category')"
    labelled = lookup_label(
        df,
        code_labels,
        code_set,
        f"IF({uses_port}, CAST({port} AS STRING), {transport})",
        output_col,
    )
    return coalesce_columns(
        labelled,
        **{output_col: case_when(f"{transport} IS NOT NULL", "'uncategorized'")},
    )


def locate(df: DataFrame, locations: RangeIndex, **addresses: str) -> DataFrame:
    """Add a location struct for each entry of ``addresses``, which maps output columns to address columns."""
    keys = {
        f"_{output_col}_key": address_key(address)
        for output_col, address in addresses.items()
    }
    return locations.lookup(derive(df, **keys), **dict(zip(addresses, keys))).drop(
        *keys
    )


def lookup_effective_location(
    df: DataFrame,
    locations: RangeIndex,
    address: str,
    nat_address: str,
    output_col: str,
) -> DataFrame:
    """Geolocate a session endpoint in one lookup, using ``nat_address`` if public, otherwise ``address`` if public.

    Adds the location struct as ``output_col`` and the selected address as ``<output_col>_ip``.
    """
    nat_is_public = f"NOT {key_in_cidrs('_nat_key', PRIVATE_IPV4)}"
    address_is_public = f"NOT {key_in_cidrs('_own_key', [cidr for cidrs in LOCALITIES.values() for cidr in cidrs])}"
    keyed = derive(df, _nat_key=address_key(nat_address), _own_key=address_key(address))
    with_effective_ip = derive(
        keyed,
        _key=case([(nat_is_public, "_nat_key"), (address_is_public, "_own_key")]),
        **{
            f"{output_col}_ip": case(
                [(nat_is_public, nat_address), (address_is_public, address)]
            )
        },
    )
    return locations.lookup(with_effective_ip, **{output_col: "_key"}).drop(
        "_key", "_nat_key", "_own_key"
    )
