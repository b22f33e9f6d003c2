"""Parse raw log lines into header values, vendor fields, event time and dataset.

Raw lines have the columns ``listener``, ``line_id``, ``received_at``, ``peer`` and ``value``. Each parsing step
is row-wise and preserves every line, so it runs unchanged on a stream and needs no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Collection, Iterable, Mapping
from functools import partial
from zlib import crc32

from pyspark.sql import DataFrame

from moatlog.functions import payloads, syslog
from moatlog.functions.payloads import Layouts
from moatlog.functions.sql import (
    any_of,
    case,
    first_non_null,
    is_in,
    case_when,
    quote,
    switch,
)
from moatlog.functions.text import field, array_of_non_null
from moatlog.functions.times import parse_local_timestamp, epoch_seconds, utc_date
from moatlog.operators.frames import derive, derive_without_pushdown, select
from moatlog.settings import DEFAULT_SETTINGS, IngestSettings

JSON_LISTENERS = ("waf_json", "collector")
_KEY_VALUE_LISTENERS = ("fgt", "mail", "waf_cloud", "waf_kv", "agent", "sandbox")
_PAIRS_BY_LISTENER = {
    **dict.fromkeys(_KEY_VALUE_LISTENERS, payloads.parse_key_value_pairs("message")),
    **dict.fromkeys(JSON_LISTENERS, payloads.parse_json_pairs("message")),
    "edr": payloads.rename_keys(
        payloads.parse_delimited_pairs("message", ";", ":"), " ", ""
    ),
    "adc": payloads.parse_delimited_pairs("message", ",", "="),
    "xdr": payloads.parse_cef_pairs("message"),
}
LISTENERS = (*_PAIRS_BY_LISTENER, "panos")

# Failure tags and their conditions. Collectors are exempt from no_header because their own logs have none.
FAILURE_CONDITIONS = {
    "no_header": "header_form = 'none' AND listener <> 'collector'",
    "no_fields": "size(fields) = 0",
    "default_timezone": "time_source = 'clock' AND timezone_defaulted",
}
# In device-clock mode, any defaulted timezone or missing or invalid device timestamp is also a failure.
DEVICE_CLOCK_FAILURE_CONDITIONS = FAILURE_CONDITIONS | {
    "default_timezone": "timezone_defaulted",
    "clock_failed": "time_source = 'received'",
}

# The only payload keys that ``add_event_time`` reads.
_CLOCK_KEYS = ("date", "time", "tz", "timestamp")
_MIN_KEYS_TO_ZIP = 32
_MIN_KEYS_TO_INDEX = 12
# Matches the SQL that ``field`` generates for a key. It can't match inside a string literal, where quotes are escaped.
_FIELD_ACCESS_PATTERN = re.compile(r"(?<![\w.])fields\['([^'\\]+)'\]")


def decode_envelope(lines: DataFrame) -> DataFrame:
    """Add the parsed syslog header values, the raw header as ``header_text``, and the payload as ``message``."""
    with_header = derive(lines, header_text=syslog.header("value"))
    with_header = derive(
        with_header,
        message=syslog.payload("value", "header_text"),
        _words=syslog.tokenize_header("header_text"),
    )
    return derive(
        with_header, **syslog.parse_header_tokens("_words", "received_at")
    ).drop("_words")


def extract_fields(
    decoded: DataFrame, listeners: Collection[str], layouts: Layouts | None = None
) -> DataFrame:
    """Parse the payload into the ``fields`` map, using the format of each line's listener.

    Only the parsers for ``listeners`` are included in the query plan. An unparseable payload yields an empty map.
    """
    parsers = {
        listener: pairs_expr
        for listener, pairs_expr in _PAIRS_BY_LISTENER.items()
        if listener in listeners
    }
    fields_expr = (
        payloads.pairs_to_map(switch("listener", parsers))
        if parsers
        else payloads.EMPTY_FIELD_MAP
    )
    if "panos" in listeners:
        if layouts is None:
            raise ValueError(
                "panos lines are positional and need the layouts of field_catalog"
            )
        fields_expr = switch(
            "listener",
            {"panos": payloads.parse_positional_fields("message", layouts)},
            fields_expr,
        )
    return derive_without_pushdown(decoded, fields=fields_expr)


def add_event_time(
    parsed: DataFrame, settings: IngestSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add ``event_time``, and record which timestamp it came from in ``time_source``.

    Uses the first valid timestamp among the header, an agent's epoch field, the device's local date and time,
    and the collector's receive time. Sandbox logs default to UTC unless they specify a timezone.
    """
    payload_timezone = "CAST(NULL AS STRING)" if settings.force_offset else field("tz")
    default_timezone = switch(
        "listener", {"sandbox": "'+0000'"}, quote(settings.default_offset)
    )
    timezone = first_non_null(payload_timezone, default_timezone)
    time_sources = {
        **({} if settings.device_clock else {"header": "header_time"}),
        "epoch": case_when("listener = 'agent'", epoch_seconds(field("timestamp"))),
        "clock": parse_local_timestamp(field("date"), field("time"), timezone),
    }
    return derive(
        parsed,
        event_time=first_non_null(*time_sources.values(), "received_at"),
        time_source=case(
            (
                (f"({expr}) IS NOT NULL", quote(name))
                for name, expr in time_sources.items()
            ),
            "'received'",
        ),
        timezone=timezone,
        timezone_defaulted=f"{payload_timezone} IS NULL",
    )


def assign_dataset(parsed: DataFrame) -> DataFrame:
    """Add ``dataset``: the listener, the log type and, for load balancers, the subtype, joined by dots."""
    log_type = switch(
        "listener",
        {"edr": f"replace(lower({field('MessageType')}), ' ', '_')"},
        field("type"),
    )
    subtype = case_when("listener = 'adc'", field("subtype"))
    return derive(parsed, dataset=f"concat_ws('.', listener, {log_type}, {subtype})")


def tag_failures(
    parsed: DataFrame, settings: IngestSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add ``tags``, the names of the failure conditions that a line matches, or null if it matches none."""
    conditions = (
        DEVICE_CLOCK_FAILURE_CONDITIONS if settings.device_clock else FAILURE_CONDITIONS
    )
    return derive(
        parsed,
        tags=array_of_non_null(
            *(case_when(condition, quote(tag)) for tag, condition in conditions.items())
        ),
    )


def parse_lines(
    lines: DataFrame,
    listeners: Collection[str],
    layouts: Layouts | None = None,
    settings: IngestSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Parse the header and payload, then add the event time and dataset. Catalyst prunes any unused columns."""
    parsed = extract_fields(decode_envelope(lines), listeners, layouts)
    return assign_dataset(add_event_time(parsed, settings))


def add_event_date(
    lines: DataFrame, listeners: Collection[str], settings: IngestSettings
) -> DataFrame:
    """Add only ``event_date`` to raw lines, for clustering. Payloads are parsed only if the header provides no time.

    Key/value payloads get a best-effort scan that can pick the wrong timestamp when a line contains more than one.
    Never use this date to choose an event's output partition.
    """
    decoded = decode_envelope(lines)
    if not settings.device_clock:
        decoded = derive(decoded, message=case_when("header_time IS NULL", "message"))
    # Skip panos because its CSV layouts have no date and time fields.
    parsed = extract_fields(decoded, set(listeners) - {"panos", *_KEY_VALUE_LISTENERS})
    time_field_exprs = dict.fromkeys(
        _KEY_VALUE_LISTENERS, payloads.peek_key_values("message", _CLOCK_KEYS)
    )
    with_event_time = add_event_time(
        derive(parsed, fields=switch("listener", time_field_exprs, "fields")), settings
    )
    return select(with_event_time, *lines.columns, event_date=utc_date("event_time"))


def prepare_field_lookups(
    parsed: DataFrame, keys: Iterable[str], of: str = "fields"
) -> tuple[DataFrame, Callable[..., str]]:
    """Optimize reading many ``keys`` from a map column. Return the DataFrame and an accessor that replaces ``field``.

    Spark scans a map linearly for each lookup. Zipping it with the requested keys resolves them all in one
    hash-based pass, after which each lookup, even in a filter, is an index into the ``_values`` array.
    """
    positions = {key: position for position, key in enumerate(dict.fromkeys(keys))}
    if len(positions) < _MIN_KEYS_TO_ZIP:
        return parsed, partial(field, of=of)
    key_entries = ", ".join(f"{quote(key)}, TRUE" for key in positions)
    values_expr = f"map_values(map_zip_with(map({key_entries}), {of}, (name, wanted, text) -> text))"
    zipped = derive_without_pushdown(parsed, _values=values_expr)
    return zipped, lambda *candidate_keys: first_non_null(
        *(f"get(_values, {positions[key]})" for key in candidate_keys)
    )


def index_fields(
    parsed: DataFrame, columns: Mapping[str, str]
) -> tuple[DataFrame, dict[str, str]]:
    """Index ``fields`` by key hash. Return the DataFrame and ``columns`` rewritten to use the added ``_codes`` array.

    Spark looks up a map key by linear scan, and integers compare much faster than strings. Only referenced keys
    are hashed, and their hashes are checked for uniqueness, so a collision can't return the wrong field.
    """
    key_hashes = {
        key: crc32(key.encode())
        for expr in columns.values()
        for key in _FIELD_ACCESS_PATTERN.findall(expr)
    }
    if len(key_hashes) < _MIN_KEYS_TO_INDEX or len(set(key_hashes.values())) < len(
        key_hashes
    ):
        return parsed, dict(columns)

    def rewrite_access(match: re.Match[str]) -> str:
        return f"get(map_values(fields), CAST(array_position(_codes, {key_hashes[match[1]]}L) AS INT) - 1)"

    hashes_expr = f"transform(map_keys(fields), name -> IF({is_in('name', key_hashes)}, crc32(CAST(name AS BINARY)), -1L))"
    return derive(parsed, _codes=hashes_expr), {
        name: _FIELD_ACCESS_PATTERN.sub(rewrite_access, expr)
        for name, expr in columns.items()
    }


def raw_contains_any(substrings: Iterable[str]) -> str:
    """Build a predicate for raw lines containing any of ``substrings``. Catalyst evaluates it before parsing."""
    return any_of(f"contains(value, {quote(substring)})" for substring in substrings)


def filter_by_fields(parsed: DataFrame, *keys: str) -> DataFrame:
    """Return the key/value lines that have at least one of ``keys``."""
    return parsed.filter(
        f"{raw_contains_any(f'{key}=' for key in keys)} AND {field(*keys)} IS NOT NULL"
    )


def filter_by_log_type(parsed: DataFrame, *log_types: str) -> DataFrame:
    """Return the lines whose ``type`` field is one of ``log_types``."""
    return parsed.filter(
        f"{raw_contains_any(log_types)} AND {is_in(field('type'), log_types)}"
    )


def explode_fields(parsed: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode ``fields`` into one row per map entry, with columns ``field_name`` and ``field_value``."""
    return parsed.selectExpr(
        *passthrough_cols, "explode(fields) AS (field_name, field_value)"
    )
