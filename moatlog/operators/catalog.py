"""Vendor field catalog: CSV layouts, merging across firmware versions, type casting and fill rates."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame

from moatlog.functions.addresses import is_address
from moatlog.functions.payloads import Layouts
from moatlog.functions.sql import case_when, quote, struct, switch
from moatlog.functions.text import integer
from moatlog.operators.frames import (
    aggregate,
    broadcast_if_small,
    collect_bounded,
    derive,
    select,
)

RESERVED_FIELD = "FUTURE_USE"
MAX_LAYOUT_FIELDS = 100_000

# Field type ('long', 'ip' or 'string') -> dataset -> field names.
FieldTypes = dict[str, dict[str, list[str]]]

FIELD_KEY = ("log_type", "field_name")
_VERSION_TYPE = "STRUCT<numbers: ARRAY<INT>, name: STRING>"
LAYERED_CATALOG_SCHEMA = (
    f"log_type STRING, field_name STRING, first_version {_VERSION_TYPE}, last_version {_VERSION_TYPE},"
    " last_ordinal BIGINT, field_type STRING, type_conflict BOOLEAN"
)


def csv_layouts(catalog: DataFrame, product: str = "panos") -> Layouts:
    """Return the column names for each log type of a CSV product. Duplicates get a suffix, starting at ``_2``."""
    rows = collect_bounded(
        catalog.filter(f"product = {quote(product)}"),
        MAX_LAYOUT_FIELDS,
        f"{product} fields",
    )
    if invalid_fields := [
        row.field_name for row in rows if not 0 <= row.ordinal <= MAX_LAYOUT_FIELDS
    ]:
        raise ValueError(
            f"the {product} fields {invalid_fields} need an ordinal from 0 to {MAX_LAYOUT_FIELDS}"
        )
    names_by_log_type: dict[str, dict[int, str]] = {}
    for row in sorted(
        rows,
        key=lambda row: ([int(n) for n in row.fw_version.split(".")], row.log_type),
    ):
        names_by_log_type.setdefault(row.log_type, {})[row.ordinal] = row.field_name
    return {
        log_type: _build_layout(names) for log_type, names in names_by_log_type.items()
    }


def _build_layout(names_by_ordinal: dict[int, str]) -> list[str | None]:
    layout: list[str | None] = [None] * (max(names_by_ordinal) + 1)
    name_counts: Counter[str] = Counter()
    for ordinal, name in sorted(names_by_ordinal.items()):
        name_counts[name] += 1
        unique_name = name if name_counts[name] == 1 else f"{name}_{name_counts[name]}"
        if name not in ("", RESERVED_FIELD) and unique_name not in layout:
            layout[ordinal] = unique_name
    return layout


def to_layered_catalog(catalog: DataFrame) -> DataFrame:
    """Convert catalog rows to ``LAYERED_CATALOG_SCHEMA``, with versions that sort numerically."""
    version = struct(
        {
            "numbers": "try_cast(split(fw_version, '[.]') AS ARRAY<INT>)",
            "name": "fw_version",
        }
    )
    return select(
        catalog,
        *FIELD_KEY,
        first_version=version,
        last_version=version,
        last_ordinal="ordinal",
        field_type=switch(
            "lower(data_type)", {"ip": "'ip'", "number": "'long'"}, "'string'"
        ),
        type_conflict="FALSE",
    )


def layer(declarations: DataFrame) -> DataFrame:
    """Merge declarations into one row per field, taking the type from the latest declaration.

    The merge is associative and commutative, so further declarations can be merged into the result in any order.
    """
    return aggregate(
        derive(declarations, _rank="(last_version.numbers, last_ordinal)"),
        FIELD_KEY,
        first_version="min(first_version)",
        last_version="max(last_version)",
        last_ordinal="max_by(last_ordinal, _rank)",
        field_type="max_by(field_type, _rank)",
        type_conflict="bool_or(type_conflict) OR min(field_type) <> max(field_type)",
    )


def field_types(catalog: DataFrame) -> FieldTypes:
    """Return the declared field names, grouped by latest type and then by dataset."""
    qualified = derive(catalog, log_type="concat(product, '.', log_type)")
    types = layer(to_layered_catalog(qualified)).select("field_type", *FIELD_KEY)
    fields_by_type: FieldTypes = {}
    for field_type, dataset, name in sorted(
        collect_bounded(types, MAX_LAYOUT_FIELDS, "declared fields")
    ):
        fields_by_type.setdefault(field_type, {}).setdefault(dataset, []).append(name)
    return fields_by_type


def cast_fields(field_values: DataFrame, catalog: DataFrame) -> DataFrame:
    """Cast each ``field_value`` to the type declared for its ``log_type`` and ``field_name``.

    Undeclared fields remain strings. A value that fails the cast is flagged ``malformed`` and its typed columns are null.
    """
    types = layer(to_layered_catalog(catalog)).select(*FIELD_KEY, "field_type")
    joined = field_values.join(
        broadcast_if_small(types, catalog), list(FIELD_KEY), "left"
    )
    typed = derive(
        derive(joined, field_type="coalesce(field_type, 'string')"),
        string_value=case_when("field_type = 'string'", "field_value"),
        long_value=case_when("field_type = 'long'", integer("field_value")),
        ip_value=case_when(
            f"field_type = 'ip' AND {is_address('field_value')}", "field_value"
        ),
    )
    return derive(
        typed,
        malformed="string_value IS NULL AND long_value IS NULL AND ip_value IS NULL",
    )


def profile_fields(field_values: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compare the fields observed in log lines with those declared in the catalog.

    ``field_values`` has one row per line and field, with ``product`` and ``log_type``. Every line has a
    ``type`` field, so its count serves as the line count and the logs are scanned only once.
    """
    key_columns = ["product", *FIELD_KEY]
    observed = aggregate(
        field_values,
        key_columns,
        populated="count(*)",
        distinct_values="count(DISTINCT field_value)",
    )
    declared = aggregate(catalog, key_columns, declared="count(*) > 0")
    line_count = "max(IF(field_name = 'type', populated, NULL)) OVER (PARTITION BY product, log_type)"
    return select(
        observed.join(declared, key_columns, "full").filter(
            f"field_name <> {quote(RESERVED_FIELD)}"
        ),
        *key_columns,
        declared="coalesce(declared, FALSE)",
        populated="coalesce(populated, 0)",
        distinct_values="coalesce(distinct_values, 0)",
        fill_rate=f"coalesce(populated, 0) / {line_count}",
    )
