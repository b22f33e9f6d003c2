"""Helpers for parsing numbers and arrays from string values."""

from __future__ import annotations

import re

from moatlog.functions.sql import (
    regex_extract_all,
    first_non_null,
    let,
    full_match,
    case_when,
    quote,
)

NANOSECONDS_PER_SECOND = 10**9


def field(*keys: str, of: str = "fields") -> str:
    """Look up ``keys`` in the map column ``of`` and return the first non-null value."""
    return first_non_null(*(f"{of}[{quote(key)}]" for key in keys))


def integer(text: str) -> str:
    """Parse ASCII digits with an optional minus sign as a BIGINT. A plain cast would also accept '+1' and ' 1'."""
    return case_when(full_match(text, r"-?\d+"), f"try_cast({text} AS BIGINT)")


def seconds_to_nanos(seconds: str) -> str:
    return f"try_multiply({seconds}, {NANOSECONDS_PER_SECOND}L)"


def null_if_empty_collection(collection: str) -> str:
    """Convert an empty array or map to null."""
    return case_when(f"size({collection}) > 0", collection)


def compact_array(array: str) -> str:
    """Remove nulls from an array, preserving order and duplicates. Returns null if no elements remain."""
    return let(
        "present", f"array_compact({array})", null_if_empty_collection("present")
    )


def array_of_non_null(*exprs: str) -> str:
    """Build an array from the non-null values of ``exprs``. Returns null if all are null."""
    if len(exprs) == 1:
        return case_when(f"{exprs[0]} IS NOT NULL", f"array({exprs[0]})")
    return compact_array(f"array({', '.join(exprs)})")


def array_of_non_null_strings(*exprs: str) -> str:
    """Like ``array_of_non_null``, for strings that are never empty. Avoids lambdas so that Spark can use codegen."""
    if len(exprs) == 1:
        return array_of_non_null(*exprs)
    coalesced = ", ".join(first_non_null(expr, "''") for expr in exprs)
    return case_when(
        f"{first_non_null(*exprs)} IS NOT NULL", f"array_remove(array({coalesced}), '')"
    )


def split_and_trim(text: str, separator: str = ",") -> str:
    """Split on a single-character separator, trimming items and dropping empty ones. Returns null if none remain."""
    sep = re.escape(separator)
    return case_when(
        f"{text} RLIKE {quote(f'[^{sep} ]')}",
        regex_extract_all(text, f"[^{sep} ](?:[^{sep}]*[^{sep} ])?", 0),
    )


def to_pascal_case(text: str) -> str:
    """Convert to PascalCase, e.g. 'initiator CMD' to 'InitiatorCmd' and 'signatureState' to 'SignatureState'."""
    words = f"split({text}, '[ _-]+|(?<=[a-z])(?=[A-Z])')"
    return f"array_join(transform({words}, word -> concat(upper(left(word, 1)), lower(substr(word, 2)))), '')"


def wildcard_pattern(pattern: str) -> str:
    """Convert a wildcard pattern, in which only ``*`` is special, to a regex valid in both Java and Python."""
    return "(?s:.*)".join(map(re.escape, pattern.split("*")))
