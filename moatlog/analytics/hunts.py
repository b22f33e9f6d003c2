"""Threat-hunting queries over a log store ingested with typed vendor fields."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from moatlog.functions.addresses import parse_packed_range
from moatlog.functions.network import expand_networks
from moatlog.functions.sql import (
    any_of,
    identifier,
    explode_matching_names,
    is_in,
    quote,
    struct,
)
from moatlog.jobs.backfill import find_untyped_parts
from moatlog.operators.frames import derive, select
from moatlog.operators.typed_fields import SQL_TYPES, encode_column_name
from moatlog.sources.log_store import LogStore

_BASE_SCHEMA = (
    "line_id BIGINT, event_time TIMESTAMP, data_stream STRUCT<dataset: STRING>, stream STRUCT<log_type: STRING>,"
    " malformed_fields ARRAY<STRING>"
)


class TypedField(NamedTuple):
    """A vendor field read as 'long', 'ip', 'ip_key' or 'string'. Null if malformed or declared as another type."""

    type: str
    name: str

    @property
    def column(self) -> str:
        return f"typed.{self.type}.{identifier(encode_column_name(self.name))}"


class Hunt(NamedTuple):
    condition: str
    fields: Sequence[TypedField] = ()


MALFORMED_HUNT = Hunt("typed.malformed > 0")


def number_between(name: str, lowest: int = -(2**63), highest: int = 2**63 - 1) -> Hunt:
    field = TypedField("long", name)
    return Hunt(f"{field.column} >= {lowest} AND {field.column} <= {highest}", [field])


def address_in(networks: Iterable[str], *names: str) -> Hunt:
    """Build a hunt that matches when any named field is in any of the networks, comparing addresses by value."""
    fields = [TypedField("ip_key", name) for name in names]
    bounds = [
        tuple(map(quote, parse_packed_range(network)))
        for network in expand_networks(networks)
    ]
    predicates = (
        f"{field.column} >= {lower} AND {field.column} <= {upper}"
        for field in fields
        for lower, upper in bounds
    )
    return Hunt(any_of(predicates), fields)


def text_among(name: str, *values: str) -> Hunt:
    field = TypedField("string", name)
    return Hunt(is_in(field.column, values), [field])


def run_hunts(
    store: LogStore,
    hunts: Mapping[str, Hunt],
    output_fields: Sequence[TypedField] = (),
    datasets: Sequence[str] = ("*",),
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Return one row per ``hunt`` and matching event, in a single scan pruned to the filter and output fields.

    Any combination of this module's predicates is pushed down to Parquet, which skips non-matching row groups.
    Raises ``ValueError`` rather than silently missing events that were stored without typed fields.
    """
    parts = store.parts_of(datasets, start, end)
    if untyped := find_untyped_parts(store, parts, datasets):
        raise ValueError(
            f"{len(untyped)} parts of {store.root} lack typed fields; add them with type_stored_fields"
        )
    required_fields = sorted(
        {*output_fields, *(field for hunt in hunts.values() for field in hunt.fields)}
    )
    events = store.scan(datasets, start, end, _build_read_schema(required_fields))
    typed_events = derive(
        events,
        typed=_fill_missing_typed_fields(required_fields, store.written_columns(parts)),
    )

    matched_events = typed_events.filter(
        any_of(hunt.condition for hunt in hunts.values())
    )
    hunt_name_expr = explode_matching_names(
        {name: hunt.condition for name, hunt in hunts.items()}
    )
    return select(
        matched_events,
        f"{hunt_name_expr} AS hunt",
        "line_id",
        "stream.log_type",
        "event_time",
        **{field.name: field.column for field in output_fields},
        malformed_fields="malformed_fields",
    )


def _group_fields_by_type(
    fields: Iterable[TypedField],
) -> dict[str, dict[str, TypedField]]:
    fields_by_type: dict[str, dict[str, TypedField]] = {}
    for field in fields:
        fields_by_type.setdefault(field.type, {})[
            encode_column_name(field.name)
        ] = field
    return fields_by_type


def _build_read_schema(required_fields: Collection[TypedField]) -> StructType:
    field_ddls = ["malformed: INT"]
    for field_type, fields in _group_fields_by_type(required_fields).items():
        columns = ", ".join(
            f"{identifier(name)}: {SQL_TYPES[field_type]}" for name in fields
        )
        field_ddls.append(f"{field_type}: STRUCT<{columns}>")
    return StructType.fromDDL(f"{_BASE_SCHEMA}, typed STRUCT<{', '.join(field_ddls)}>")


def _fill_missing_typed_fields(
    required_fields: Collection[TypedField], stored_schema: StructType
) -> str:
    """Return SQL that rebuilds ``typed`` with a null literal for each field that is absent from every file.

    A predicate on a missing column would prevent the entire filter from being pushed down to Parquet.
    """
    stored_structs = (
        {child.name: child.dataType for child in stored_schema["typed"].dataType}
        if "typed" in stored_schema.names
        else {}
    )
    field_exprs = {"malformed": "typed.malformed"}
    for field_type, fields in _group_fields_by_type(required_fields).items():
        stored_names, null_expr = (
            stored_structs.get(field_type, StructType()).names,
            f"CAST(NULL AS {SQL_TYPES[field_type]})",
        )
        field_exprs[field_type] = struct(
            {
                name: field.column if name in stored_names else null_expr
                for name, field in fields.items()
            }
        )
    return struct(field_exprs)
