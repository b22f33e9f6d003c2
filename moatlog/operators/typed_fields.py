"""Convert vendor fields to columns of their declared types, enabling predicate pushdown to Parquet.

Each field is stored in ``typed.<type>.<name>``. It is set only on events whose log type declares it with that type,
so a column keeps its type when the catalogue changes, and older files simply lack the newer columns.
IP addresses are stored verbatim in ``typed.ip`` and as binary keys in ``typed.ip_key``. Parquet statistics cannot
identify empty arrays, so ``typed.malformed`` stores the number of malformed fields.
"""

from __future__ import annotations

import re
from collections.abc import Collection

from pyspark.sql import DataFrame

from moatlog.functions.addresses import address_key, is_address, pack_key
from moatlog.functions.sql import is_in, case_when, struct, switch
from moatlog.functions.text import integer
from moatlog.operators.catalog import FieldTypes
from moatlog.operators.frames import derive, derive_without_pushdown
from moatlog.operators.parsing import prepare_field_lookups

TYPED_COLUMNS = ("typed", "malformed_fields")
SQL_TYPES = {"long": "BIGINT", "ip": "STRING", "ip_key": "BINARY", "string": "STRING"}

# Maps each member of the ``typed`` struct to (declared field type, conversion expression).
_CONVERSIONS = {
    "long": ("long", integer("text")),
    "ip": ("ip", case_when(is_address("text"), "text")),
    "ip_key": ("ip", pack_key(address_key("text"))),
    "string": ("string", "text"),
}


def encode_column_name(key: str) -> str:
    """Escape characters outside ``[a-z0-9_]`` as ``x<hex>$``, as column names ignore case and restrict punctuation."""
    return re.sub("[^a-z0-9_]", lambda match: f"x{ord(match[0]):x}$", key)


def add_typed_fields(
    parsed_df: DataFrame, field_types: FieldTypes, listeners: Collection[str]
) -> DataFrame:
    """Add ``typed`` for the given listeners, and ``malformed_fields``, the sorted names of fields that fail to convert."""
    for member, (field_type, conversion) in _CONVERSIONS.items():
        keys_by_dataset = {
            name: keys
            for name, keys in field_types.get(field_type, {}).items()
            if name.split(".")[0] in listeners
        }
        is_declared = switch(
            "dataset",
            {name: is_in("name", keys) for name, keys in keys_by_dataset.items()},
            "FALSE",
        )
        converted_map = f"transform_values(map_filter(fields, (name, text) -> {is_declared}), (name, text) -> {conversion})"
        # Parquet cannot store an empty struct, so fall back to a placeholder field.
        keys, column = (
            sorted(set().union(*keys_by_dataset.values())) or ["none"],
            f"_{member}",
        )
        prepared_df, get_field = prepare_field_lookups(
            derive_without_pushdown(parsed_df, **{f"{column}_map": converted_map}),
            keys,
            f"{column}_map",
        )
        parsed_df = derive(
            prepared_df,
            **{
                column: struct(
                    {encode_column_name(key): get_field(key) for key in keys}
                )
            },
        ).drop("_values")
    malformed_exprs = [
        f"map_keys(map_filter(_{member}_map, (name, value) -> value IS NULL))"
        for member in ("long", "ip")
    ]
    validated_df = derive(
        parsed_df, malformed_fields=f"sort_array(concat({', '.join(malformed_exprs)}))"
    )
    members = {member: f"_{member}" for member in _CONVERSIONS}
    return derive(
        validated_df, typed=struct({**members, "malformed": "size(malformed_fields)"})
    )
