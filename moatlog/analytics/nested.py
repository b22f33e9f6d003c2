"""Threat-hunting queries over stored JSON payloads, with fields addressed by path.

Ingest stores each JSON payload as a ``VARIANT``, so paths are resolved against the binary encoding without parsing.
A path is a list of case-sensitive keys starting at the root. If an object has duplicate keys, the last one is used.
The result is null if a key is missing, a parent is not an object, or the value is not of the requested type.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from moatlog.functions.sql import (
    any_of,
    let,
    explode_matching_names,
    null_if_empty,
    case_when,
    quote,
    switch,
)
from moatlog.functions.text import integer
from moatlog.operators.frames import derive_without_pushdown, select
from moatlog.operators.parsing import JSON_LISTENERS
from moatlog.sources.log_store import LogStore, listener_dataset_patterns

_READ_SCHEMA = "listener STRING, line_id BIGINT, event_time TIMESTAMP, data_stream STRUCT<dataset: STRING>, json VARIANT"
_MEMBER_AS_STRING = "try_cast(member AS STRING)"


def _variant_get(path: Sequence[str], data_type: str = "VARIANT") -> str:
    json_path = "".join(f"['{key}']" if '"' in key else f'["{key}"]' for key in path)
    return f"try_variant_get(json, {quote('$' + json_path)}, {quote(data_type)})"


def _switch_on_variant_type(
    path: Sequence[str], exprs_by_type: Mapping[str, str]
) -> str:
    return let(
        "member",
        _variant_get(path),
        switch("substring_index(schema_of_variant(member), '(', 1)", exprs_by_type),
    )


def string_at(*path: str) -> str:
    """Return SQL that extracts the string at ``path``. Empty strings become null."""
    return _switch_on_variant_type(path, {"STRING": null_if_empty(_MEMBER_AS_STRING)})


def integer_at(*path: str) -> str:
    """Return SQL that extracts the 64-bit integer at ``path``, stored as either a JSON number or a string."""
    return _switch_on_variant_type(
        path,
        {"BIGINT": "try_cast(member AS BIGINT)", "STRING": integer(_MEMBER_AS_STRING)},
    )


def double_at(*path: str) -> str:
    return _switch_on_variant_type(
        path,
        dict.fromkeys(("BIGINT", "DECIMAL", "DOUBLE"), "try_cast(member AS DOUBLE)"),
    )


def boolean_at(*path: str) -> str:
    return _switch_on_variant_type(path, {"BOOLEAN": "try_cast(member AS BOOLEAN)"})


def string_array_at(*path: str) -> str:
    """Return SQL that extracts the string elements of the array at ``path``, preserving their order."""
    element_expr = case_when("schema_of_variant(member) = 'STRING'", _MEMBER_AS_STRING)
    return f"array_compact(transform({_variant_get(path, 'ARRAY<VARIANT>')}, member -> {element_expr}))"


def run_json_hunts(
    store: LogStore,
    columns: Mapping[str, str],
    hunts: Mapping[str, str],
    datasets: Sequence[str] = tuple(listener_dataset_patterns(JSON_LISTENERS)),
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Return one row per ``hunt`` and matching event, with the extracted ``columns``.

    Each hunt is a SQL predicate on those columns.
    """
    events = derive_without_pushdown(
        store.scan(datasets, start, end, StructType.fromDDL(_READ_SCHEMA)), **columns
    )
    matched_events = events.filter(any_of(hunts.values()))
    return select(
        matched_events,
        f"{explode_matching_names(hunts)} AS hunt",
        "listener",
        "line_id",
        "event_time",
        *columns,
    )
