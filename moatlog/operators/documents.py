"""Serialization of nested events to JSON documents for downstream systems."""

from __future__ import annotations

from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

from moatlog.functions.sql import any_of, identifier, let, case_when, quote, struct
from moatlog.functions.text import null_if_empty_collection
from moatlog.operators.frames import derive, select

# Fields that describe how an event was ingested rather than the event itself.
COLLECTOR_METADATA = (
    "stream",
    "log.logger",
    "log.source",
    "event.created",
    "event.ingested",
)

JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
    "ignoreNullFields": "true",
}
_JSON_OPTIONS_SQL = (
    "map("
    + ", ".join(quote(text) for option in JSON_OPTIONS.items() for text in option)
    + ")"
)


def to_json(value: str) -> str:
    """Serialize to JSON, omitting null fields and formatting timestamps in UTC with microsecond precision."""
    return f"to_json({value}, {_JSON_OPTIONS_SQL})"


def _retained_field_exprs(
    schema: StructType,
    dropped_paths: Collection[str],
    path_prefix: str = "",
    expr_prefix: str = "",
) -> dict[str, str]:
    field_exprs = {}
    for field in schema:
        field_path, expr = path_prefix + field.name, expr_prefix + identifier(
            field.name
        )
        if field_path in dropped_paths:
            continue
        if not isinstance(field.dataType, StructType) or not any(
            p.startswith(f"{field_path}.") for p in dropped_paths
        ):
            field_exprs[field.name] = expr
        elif children := _retained_field_exprs(
            field.dataType, dropped_paths, f"{field_path}.", f"{expr}."
        ):
            any_not_null = any_of(f"{child} IS NOT NULL" for child in children.values())
            field_exprs[field.name] = case_when(any_not_null, struct(children))
    return field_exprs


def drop_fields(df: DataFrame, paths: Iterable[str]) -> DataFrame:
    """Drop columns and nested fields by dotted path, plus any structs left empty. Missing paths are ignored."""
    return select(df, **_retained_field_exprs(df.schema, set(paths)))


def _nullify_empty(value: str, data_type: DataType, depth: int = 0) -> str:
    item_var = f"item{depth}"
    result_var = f"kept{depth}"
    match data_type:
        case StringType():
            return case_when(f"{value} <> ''", value)
        case ArrayType():
            items = f"transform({value}, {item_var} -> {_nullify_empty(item_var, data_type.elementType, depth + 1)})"
            return let(
                result_var,
                f"array_compact({items})",
                null_if_empty_collection(result_var),
            )
        case MapType():
            items = f"transform_values({value}, (name, {item_var}) -> {_nullify_empty(item_var, data_type.valueType, depth + 1)})"
            return let(
                result_var,
                f"map_filter({items}, (name, {item_var}) -> {item_var} IS NOT NULL)",
                null_if_empty_collection(result_var),
            )
        case StructType():
            field_exprs = {
                f.name: _nullify_empty(
                    f"{value}.{identifier(f.name)}", f.dataType, depth + 1
                )
                for f in data_type
            }
            any_not_null = any_of(
                f"{result_var}.{identifier(name)} IS NOT NULL" for name in field_exprs
            )
            return let(
                result_var, struct(field_exprs), case_when(any_not_null, result_var)
            )
    return value


def nullify_empty_fields(df: DataFrame, *columns: str) -> DataFrame:
    """Recursively replace empty strings, arrays, maps and structs with null in ``columns`` (default: all)."""
    return derive(
        df,
        **{
            name: _nullify_empty(identifier(name), df.schema[name].dataType)
            for name in columns or df.columns
        },
    )


def to_documents(
    events: DataFrame,
    listeners: Iterable[str],
    excluded_paths: Iterable[str] = COLLECTOR_METADATA,
) -> DataFrame:
    """Return each event's identifying columns and a JSON ``document`` without ``excluded_paths`` or empty values.

    Vendor fields are nested under the listener name to avoid key collisions between products in a search index.
    """
    pruned = drop_fields(events, excluded_paths)
    # Only map columns can be empty; an event's other fields are null instead.
    cleaned = nullify_empty_fields(
        pruned,
        *(
            column.name
            for column in pruned.schema
            if isinstance(column.dataType, MapType)
        ),
    )
    document_fields = {
        "@timestamp": "event_time",
        **{
            name: identifier(name)
            for name in cleaned.columns
            if name not in ("event_time", "fields")
        },
        **{
            listener: case_when(f"listener = {quote(listener)}", "fields")
            for listener in listeners
        },
    }
    return select(
        cleaned,
        "listener",
        "line_id",
        "event_time",
        "data_stream",
        document=to_json(struct(document_fields)),
    )
