"""Log filters. Fields are given as SQL expressions, such as ``stream.subtype`` or ``fields['action']``."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from moatlog.functions.addresses import in_cidrs
from moatlog.functions.network import expand_networks
from moatlog.functions.sql import Literal, all_of, any_of, is_in, quote
from moatlog.operators.frames import derive_without_pushdown

# Field expression -> value or values to match.
Terms = Mapping[str, Literal | Sequence[Literal]]

ANY_VALUE = "*"


def normalize_terms(terms: Terms | None) -> dict[str, Sequence[Literal]]:
    return {
        name: value if isinstance(value, list | tuple) else [value]
        for name, value in (terms or {}).items()
    }


def _term_predicates(terms: Terms | None) -> list[str]:
    return [is_in(name, values) for name, values in normalize_terms(terms).items()]


def in_minute_range(
    start: datetime | None, end: datetime | None, time_column: str = "event_time"
) -> str:
    """Build a predicate for ``start`` through ``end``, inclusive at minute granularity. Both bounds are optional."""
    predicates = []
    if start is not None:
        predicates.append(
            f"{time_column} >= {quote(start.replace(second=0, microsecond=0))}"
        )
    if end is not None:
        predicates.append(
            f"{time_column} < {quote(end.replace(second=0, microsecond=0) + timedelta(minutes=1))}"
        )
    return all_of(predicates)


def filter_time(
    df: DataFrame,
    start: datetime | None,
    end: datetime | None,
    time_column: str = "event_time",
) -> DataFrame:
    return df.filter(in_minute_range(start, end, time_column))


def filter_streams(df: DataFrame, selectors: Terms) -> DataFrame:
    """Keep rows whose labels match all selectors. ``ANY_VALUE`` also matches rows without the label."""
    return df.filter(
        all_of(
            _term_predicates(
                {name: value for name, value in selectors.items() if value != ANY_VALUE}
            )
        )
    )


def filter_terms(
    df: DataFrame,
    must: Terms | None = None,
    should: Terms | None = None,
    must_not: Terms | None = None,
) -> DataFrame:
    """Keep rows that match all of ``must``, at least one of ``should`` (if given), and none of ``must_not``.

    A missing field never matches a term, so ``must_not`` keeps rows that lack the field.
    """
    should_clause = [any_of(_term_predicates(should))] if should else []
    return df.filter(
        all_of(
            [
                *_term_predicates(must),
                *should_clause,
                *(
                    f"{predicate} IS NOT TRUE"
                    for predicate in _term_predicates(must_not)
                ),
            ]
        )
    )


def holds_text(text: str, column: str = "message") -> str:
    """Build a predicate that tests whether ``column`` contains ``text``, ignoring ASCII case."""
    return f"({column} RLIKE {quote('(?i)' + re.escape(text))})"


def filter_text(df: DataFrame, text: str, column: str = "message") -> DataFrame:
    return df.filter(holds_text(text, column))


def filter_networks(
    df: DataFrame, networks: Iterable[str], **addresses: str
) -> DataFrame:
    """Keep rows with an address in any of ``networks``, given as CIDR blocks or names.

    Each keyword argument adds a boolean column of that name, indicating whether the given address column matched.
    """
    cidrs = expand_networks(networks)
    for flag, address in addresses.items():
        df = derive_without_pushdown(
            df, **{flag: f"coalesce({in_cidrs(address, cidrs)}, FALSE)"}
        )
    return df.filter(any_of(addresses))
