"""Parse key-value fields from log payloads.

Each format is parsed into *pairs*: a struct of two parallel arrays, ``names`` and ``texts``, in
input order. ``pairs_to_map`` converts pairs to a map. Repeated regex groups use possessive
quantifiers, so Java matches them iteratively and long lines cannot overflow the stack.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from moatlog.functions.sql import (
    regex_extract,
    regex_extract_all,
    case,
    let,
    is_in,
    case_when,
    quote,
    struct,
    regex_replace,
    switch,
)

# Positional column names for each log type in a CSV feed. None marks a column to drop.
Layouts = Mapping[str, Sequence[str | None]]

EMPTY_FIELD_MAP = "CAST(map() AS MAP<STRING, STRING>)"

# The seven header fields of a Common Event Format (CEF) record, in order.
CEF_HEADER = (
    "cefVersion",
    "deviceVendor",
    "deviceProduct",
    "deviceVersion",
    "deviceEventClassId",
    "name",
    "severity",
)

_KEY = r"(?<![^ ])([^ =]+)="
# Group 1 captures the key; group 2 captures the value, including its opening quote.
_ESCAPED_PAIR = rf'(?s){_KEY}("[^"\\]*(?:\\.?[^"\\]*)*+|[^ ]*)"? ?'
# Fast path for lines without backslashes: these capture the keys and the values with quotes stripped.
_PLAIN_KEY = rf'{_KEY}(?:"[^"]*"?|[^ ]*) ?'
_PLAIN_VALUE = r'(?<![^ ])[^ =]+="?+((?<=")[^"]*|[^ ]*)"? ?'
# Captures one quoted value with its opening quote, or all unquoted values up to the next quoted one.
_CSV_SEGMENT = r'(?s),("[^"]*(?:""[^"]*)*+|.*?(?=,"|\z))'
_CEF_HEADER_VALUE = r"((?:[^|\\]++|\\.)*+)\|"
_CEF_START = rf"(?s)^CEF:(?:{_CEF_HEADER_VALUE}){{{len(CEF_HEADER)}}}"
_CEF_PAIR = r"(?s)(?<![^ ])([A-Za-z0-9]++)=(.*?)(?= [A-Za-z0-9]++=|\z)"
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
# from_json would reformat numbers such as 1.10 and 1e3. To preserve them, they are temporarily encoded as
# strings prefixed with a sentinel of two Unicode noncharacters.
_NON_CANONICAL_NUMBER = r"[:,\[]\s*+(?:-0|-?\d++[.eE])"
_NEXT_JSON_NUMBER = r'(?s)\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)(-?\d[\d.eE+-]*+)'
_NUMBER_SENTINEL = "﷐﷑"
_BACKSLASH = quote("\\")
_CSV_TYPE_POSITION = 2


def make_pairs(keys: str, values: str) -> str:
    return struct({"names": keys, "texts": values})


def rename_keys(pairs: str, old: str, new: str) -> str:
    """Replace the substring ``old`` with ``new`` in every key."""
    renamed_keys = (
        f"transform(found.names, name -> replace(name, {quote(old)}, {quote(new)}))"
    )
    return let("found", pairs, make_pairs(renamed_keys, "found.texts"))


def pairs_to_map(pairs: str) -> str:
    """Convert pairs to a map, keeping the last value for duplicate keys and dropping empty or null values.

    Most lines need no cleanup and are converted directly. The result is never null.
    """
    is_clean = (
        "size(array_distinct(found.names)) = size(found.names)"
        " AND NOT array_contains(found.texts, '') AND NOT array_contains(found.names, '')"
    )
    entry = struct(
        {"name": "name", "position": "position", "text": "found.texts[position]"}
    )
    deduplicated_entries = let(
        "entries",
        f"sort_array(transform(found.names, (name, position) -> {entry}))",
        "filter(entries, (e, i) -> e.name <> '' AND e.text <> '' AND NOT e.name <=> get(entries, i + 1).name)",
    )
    deduplicated_map = (
        f"map_from_entries(transform({deduplicated_entries}, e -> (e.name, e.text)))"
    )
    field_map = case(
        [(is_clean, "map_from_arrays(found.names, found.texts)")], deduplicated_map
    )
    return f"coalesce({let('found', pairs, field_map)}, {EMPTY_FIELD_MAP})"


def parse_key_value_pairs(text: str) -> str:
    """Parse space-separated ``key=value`` pairs. Quoted values may contain spaces, ``=``, ``\\"`` and ``\\\\``."""
    unquoted = regex_replace("substr(raw, 2)", r'\\(["\\])', "$1")
    values = f"""transform({regex_extract_all(text, _ESCAPED_PAIR, 2)}, raw -> IF(startswith(raw, '"'), {unquoted}, raw))"""
    plain_pairs = make_pairs(
        regex_extract_all(text, _PLAIN_KEY), regex_extract_all(text, _PLAIN_VALUE)
    )
    return f"IF(contains({text}, {_BACKSLASH}), {make_pairs(regex_extract_all(text, _ESCAPED_PAIR), values)}, {plain_pairs})"


def peek_key_values(text: str, keys: Sequence[str]) -> str:
    """Map each key to the first token after ``key=``. Much cheaper than a full parse, but also matches inside quotes."""
    values = {
        key: regex_extract(f"concat(' ', {text})", f' {re.escape(key)}="?([^ "]*)')
        for key in keys
    }
    entries = ", ".join(f"{quote(key)}, {value}" for key, value in values.items())
    return case_when(f"{text} IS NOT NULL", f"map({entries})")


def parse_delimited_pairs(
    text: str, pair_separator: str, key_value_separator: str
) -> str:
    """Parse pairs with single-character separators, splitting each at its first key-value separator and trimming both parts."""
    pair_sep = re.escape(pair_separator)
    kv_sep = re.escape(key_value_separator)
    pattern = f"(?<![^{pair_sep}]) *+([^{pair_sep}{kv_sep}]*[^{pair_sep}{kv_sep} ]) *+{kv_sep} *+((?:[^{pair_sep}]*[^{pair_sep} ])?)"
    return make_pairs(
        regex_extract_all(text, pattern, 1), regex_extract_all(text, pattern, 2)
    )


def _is_single_json_value(text: str) -> str:
    """Check that the text is exactly one JSON value.

    Spark's parsers stop after the first value, so the text is wrapped in an array to detect trailing content.
    """
    return f"json_array_length(concat('[', {text}, ',0]')) = 2"


def parse_json_variant(text: str) -> str:
    """Parse a single JSON value as a VARIANT, preserving nesting and types. Returns null for any other input."""
    return case_when(_is_single_json_value(text), f"try_parse_json({text})")


def parse_json_pairs(text: str) -> str:
    """Parse the top-level fields of a JSON object. Non-string values stay JSON text, and numbers keep their formatting."""
    encoded_json = regex_replace("json", _NEXT_JSON_NUMBER, f'$1"{_NUMBER_SENTINEL}$2"')
    decoded_value = regex_replace(
        "member", f'^{_NUMBER_SENTINEL}|"{_NUMBER_SENTINEL}([^"]*)"', "$1"
    )
    plain_map, encoded_map = (
        f"from_json({source}, 'MAP<STRING, STRING>', {_STRICT_JSON_OPTIONS})"
        for source in ("json", encoded_json)
    )
    decoded_map = f"transform_values({encoded_map}, (name, member) -> {decoded_value})"
    field_map = (
        f"IF(json RLIKE {quote(_NON_CANONICAL_NUMBER)}, {decoded_map}, {plain_map})"
    )
    parsed = let("json", text, case_when(_is_single_json_value("json"), field_map))
    return let(
        "members", parsed, make_pairs("map_keys(members)", "map_values(members)")
    )


def parse_cef_pairs(text: str) -> str:
    """Parse the header and extension fields of a CEF record. Returns null if the header is incomplete."""
    raw_header_values = regex_extract_all(
        "substr(start, 5)", f"(?s){_CEF_HEADER_VALUE}"
    )
    header_values = f"transform({raw_header_values}, raw -> {regex_replace('raw', r'\\([|\\])', '$1')})"
    unescaped_segment = (
        f"replace(replace(piece, {quote(r'\n')}, chr(10)), {quote(r'\=')}, '=')"
    )
    unescaped = f"array_join(transform(split(raw, {quote(r'\\\\')}), piece -> {unescaped_segment}), {_BACKSLASH})"
    extension = f"substr({text}, length(start) + 1)"
    extension_values = f"transform({regex_extract_all(extension, _CEF_PAIR, 2)}, raw -> IF(contains(raw, {_BACKSLASH}), {unescaped}, raw))"
    pairs = make_pairs(
        f"concat(array({', '.join(map(quote, CEF_HEADER))}), {regex_extract_all(extension, _CEF_PAIR, 1)})",
        f"concat({header_values}, {extension_values})",
    )
    return let(
        "start",
        f"regexp_extract({text}, {quote(_CEF_START)}, 0)",
        case_when("start <> ''", pairs),
    )


def parse_csv_values(text: str) -> str:
    """Split a CSV line into an array. Quoted values may contain commas and doubled quotes, and may be unterminated."""
    # Most values are unquoted and many are empty, so splitting whole segments is cheaper than matching each value.
    segments = regex_extract_all(f"concat(',', {text})", _CSV_SEGMENT)
    values = """IF(startswith(run, '"'), array(replace(substr(run, 2), '""', '"')), split(run, ','))"""
    return f"""IF(contains({text}, '"'), flatten(transform({segments}, run -> {values})), split({text}, ','))"""


def parse_positional_fields(text: str, layouts: Layouts) -> str:
    """Parse a CSV line into a map, using the log type in the third column to select the layout.

    Some relays prepend an extra column, which is dropped. An unknown log type produces an empty map.
    """
    if not layouts:
        return EMPTY_FIELD_MAP
    log_type = f"get(cells, {_CSV_TYPE_POSITION})"
    aligned_values = let(
        "cells",
        parse_csv_values(text),
        f"IF({is_in(log_type, layouts)}, cells, slice(cells, 2, size(cells)))",
    )
    column_names = switch(
        log_type,
        {
            name: f"array({', '.join(map(quote, layout))})"
            for name, layout in layouts.items()
        },
    )
    keys = "filter(layout, (name, at) -> octet_length(get(cells, at)) > 0 AND name IS NOT NULL)"
    values = "filter(cells, (text, at) -> octet_length(text) > 0 AND get(layout, at) IS NOT NULL)"
    field_map = let("layout", column_names, f"map_from_arrays({keys}, {values})")
    return f"coalesce({let('cells', aligned_values, field_map)}, {EMPTY_FIELD_MAP})"
