"""Collect indicators of compromise (IOCs) flagged by any product and search historical logs for them."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from moatlog.functions.addresses import is_address
from moatlog.functions.domains import domain_parts
from moatlog.functions.sql import any_of, is_in, case_when, quote, struct, switch
from moatlog.functions.text import field
from moatlog.operators.frames import aggregate, derive, materialize, select
from moatlog.operators.skew import salted_inner_join
from moatlog.sources.log_store import LogStore, listener_dataset_patterns

# Fields to match indicators against, as (kind, {listener: field}).
INDICATOR_MATCH_FIELDS = (
    ("address", {"fgt": "dstip", "agent": "dstip", "panos": "dst"}),
    ("domain", {"fgt": "hostname", "agent": "remotename"}),
    ("domain", {"fgt": "qname"}),
    ("file", {"panos": "filedigest", "xdr": "fileHash", "sandbox": "sha256"}),
)
# Rules for extracting indicators, as (kind, listener, indicator field, {filter field: accepted values}).
INDICATOR_SOURCES = (
    ("address", "fgt", "botnetip", {"type": ["utm"]}),
    (
        "domain",
        "fgt",
        "hostname",
        {"subtype": ["webfilter"], "action": ["block", "blocked"]},
    ),
    ("file", "sandbox", "sha256", {"action": ["harmful"]}),
)


def _explode_indicators(
    events: DataFrame,
    indicator_exprs: Sequence[tuple[str, str]],
    suffix_rules: Sequence[str],
    **passthrough_columns: str,
) -> DataFrame:
    """Return one row per event and distinct ``kind`` and normalised ``indicator``, given (kind, expression) pairs.

    The expressions are projected first, in the scan stage, to avoid copying each event's vendor fields.
    """
    normalizers = {
        "address": lambda expr: expr,
        "domain": lambda expr: case_when(
            f"{expr} <> ''", f"({domain_parts(expr, suffix_rules)}).registered_domain"
        ),
        "file": lambda expr: f"lower({expr})",
    }
    column_specs = {f"text_{index}": spec for index, spec in enumerate(indicator_exprs)}
    projected = select(
        events,
        **passthrough_columns,
        **{name: expr for name, (_, expr) in column_specs.items()},
    )
    normalized = derive(
        projected,
        **{name: normalizers[kind](name) for name, (kind, _) in column_specs.items()},
    )
    structs_sql = ", ".join(
        struct({"kind": quote(kind), "indicator": name})
        for name, (kind, _) in column_specs.items()
    )
    return normalized.selectExpr(
        *passthrough_columns, f"inline(array_distinct(array({structs_sql})))"
    ).filter("indicator IS NOT NULL")


def collect_indicators(store: LogStore, suffix_rules: Sequence[str]) -> DataFrame:
    """Return raw botnet addresses, blocked registered domains and harmful file hashes with their earliest ``flagged_at``."""
    indicator_exprs = []
    for kind, listener, field_name, filters in INDICATOR_SOURCES:
        conditions = [
            f"listener = {quote(listener)}",
            *(is_in(field(name), values) for name, values in filters.items()),
        ]
        indicator_exprs.append(
            (kind, case_when(" AND ".join(conditions), field(field_name)))
        )
    events = store.scan(
        listener_dataset_patterns({listener for _, listener, _, _ in INDICATOR_SOURCES})
    )
    flagged_events = events.filter(
        any_of(f"{expr} IS NOT NULL" for _, expr in indicator_exprs)
    )
    occurrences = _explode_indicators(
        flagged_events, indicator_exprs, suffix_rules, event_time="event_time"
    )
    indicators = aggregate(
        occurrences, ["kind", "indicator"], flagged_at="min(event_time)"
    )
    return indicators.filter(f"kind <> 'address' OR {is_address('indicator')}")


def find_indicator_sightings(
    store: LogStore,
    indicators: DataFrame,
    suffix_rules: Sequence[str],
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Count total and pre-flag sightings per indicator and source address, with first and last seen times.

    ``indicators`` needs ``kind``, ``indicator`` and ``flagged_at`` columns, and may be an external feed of any size.
    Domains and hashes match case-insensitively. Duplicate indicators keep the earliest ``flagged_at``, and each
    log line counts once per indicator.
    """
    normalized = derive(
        indicators, indicator="IF(kind = 'address', indicator, lower(indicator))"
    )
    deduplicated = aggregate(
        normalized, ["kind", "indicator"], flagged_at="min(flagged_at)"
    )
    indicator_exprs = [
        (kind, switch("listener", {name: field(key) for name, key in fields.items()}))
        for kind, fields in INDICATOR_MATCH_FIELDS
    ]
    events = store.scan(
        listener_dataset_patterns(
            {listener for _, fields in INDICATOR_MATCH_FIELDS for listener in fields}
        ),
        start,
        end,
    )
    observables = _explode_indicators(
        events,
        indicator_exprs,
        suffix_rules,
        line_id="line_id",
        event_time="event_time",
        source_ip="source.ip",
    )
    return aggregate(
        salted_inner_join(
            observables,
            materialize(deduplicated),
            ["kind", "indicator"],
            "line_id, event_time",
        ),
        ["kind", "indicator", "source_ip", "flagged_at"],
        sightings="count(*)",
        earlier_sightings="count_if(event_time < flagged_at)",
        first_seen="min(event_time)",
        last_seen="max(event_time)",
    )
