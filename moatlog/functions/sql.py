"""Helpers for building Spark SQL expression strings: literals, identifiers and control flow."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime

Literal = str | bytes | int | float | bool | date | datetime | None


def quote(value: Literal) -> str:
    """Render ``value`` as a SQL literal. Naive datetimes are treated as UTC."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return str(value).upper()
    if isinstance(value, int):
        return str(value)
    if isinstance(value, bytes):
        return f"X'{value.hex()}'"
    if isinstance(value, float):
        return f"{value!r}D"
    if isinstance(value, datetime):
        return f"TIMESTAMP '{(value if value.tzinfo else value.replace(tzinfo=UTC)).isoformat()}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    # Escape ${...}: Spark substitutes variables anywhere in SQL text, and attack strings in logs often contain it.
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "\\u0024{")
    return f"'{escaped}'"


def identifier(name: str) -> str:
    """Quote ``name`` as a single column or field identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def is_in(expr: str, values: Iterable[Literal]) -> str:
    literals = ", ".join(map(quote, values))
    return f"({expr} IN ({literals}))" if literals else "FALSE"


def any_of(conditions: Iterable[str]) -> str:
    return (
        "("
        + (" OR ".join(f"({condition})" for condition in conditions) or "FALSE")
        + ")"
    )


def all_of(conditions: Iterable[str]) -> str:
    return (
        "("
        + (" AND ".join(f"({condition})" for condition in conditions) or "TRUE")
        + ")"
    )


def first_non_null(*exprs: str) -> str:
    return exprs[0] if len(exprs) == 1 else f"coalesce({', '.join(exprs)})"


def case(branches: Iterable[tuple[str, str]], otherwise: str = "NULL") -> str:
    """Build a CASE expression from ``(condition, result)`` pairs, evaluated in order."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {result}" for condition, result in branches
    )
    return f"CASE {when_clauses} ELSE {otherwise} END" if when_clauses else otherwise


def case_when(condition: str, result: str) -> str:
    return f"CASE WHEN {condition} THEN {result} END"


def switch(expr: str, results: Mapping[str, str], otherwise: str = "NULL") -> str:
    """Build a CASE expression on the value of ``expr``, merging values with the same result into one branch."""
    values_by_result: dict[str, list[str]] = {}
    for value, result in results.items():
        values_by_result.setdefault(result, []).append(value)
    return case(
        ((is_in(expr, values), result) for result, values in values_by_result.items()),
        otherwise,
    )


def label(expr: str, values_by_label: Mapping[str, Iterable[Literal]]) -> str:
    """Return the first label whose values include ``expr``, or null if none match."""
    return case(
        (is_in(expr, values), quote(name)) for name, values in values_by_label.items()
    )


def explode_matching_names(conditions: Mapping[str, str]) -> str:
    """Build a generator expression that emits one row with the name of each true condition."""
    names = ", ".join(
        case_when(condition, quote(name)) for name, condition in conditions.items()
    )
    return f"explode(array_compact(array({names})))"


def let(name: str, value: str, body: str) -> str:
    """Evaluate ``value`` once and bind it to ``name`` in ``body``, even inside a conditional branch.

    Spark skips codegen for the body. This is also useful for long or rarely taken branches, which
    would otherwise push a generated method over the JVM's JIT compilation size limit.
    """
    # Aggregating an empty array passes the initial value directly to the finish function, without copying the result.
    return f"aggregate(array(), {value}, (unchanged, nothing) -> unchanged, {name} -> {body})"


def null_if_empty(text: str) -> str:
    """Convert an empty string to null, evaluating ``text`` once. Inside a branch, ``nullif`` would evaluate it twice."""
    return let("given", text, case_when("given <> ''", "given"))


def struct(fields: Mapping[str, str]) -> str:
    return (
        "named_struct("
        + ", ".join(f"{quote(name)}, {expr}" for name, expr in fields.items())
        + ")"
    )


def full_match(expr: str, pattern: str) -> str:
    """Check whether the entire string matches a Java regex."""
    anchored = rf"^(?:{pattern})\z"
    return f"({expr} RLIKE {quote(anchored)})"


def regex_extract(expr: str, pattern: str, group: int = 1) -> str:
    """Extract a capture group from the first match. Returns null if there is no match or the group is empty."""
    return null_if_empty(f"regexp_extract({expr}, {quote(pattern)}, {group})")


def regex_extract_all(expr: str, pattern: str, group: int = 1) -> str:
    return f"regexp_extract_all({expr}, {quote(pattern)}, {group})"


def regex_replace(expr: str, pattern: str, replacement: str) -> str:
    return f"regexp_replace({expr}, {quote(pattern)}, {quote(replacement)})"
