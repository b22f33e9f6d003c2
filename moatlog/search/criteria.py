"""Search criteria for the log store."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from moatlog.functions.addresses import parse_packed_range
from moatlog.functions.sql import all_of, any_of, quote
from moatlog.operators.enrich import SIDES
from moatlog.operators.filters import holds_text, in_minute_range
from moatlog.sources.log_store import scan_predicate


@dataclass(frozen=True, kw_only=True)
class Search:
    """A set of search criteria. An event matches only if it satisfies all of them.

    Attributes:
        terms: Literal substrings that must all appear in the payload, ignoring ASCII case.
        excluded_terms: Substrings that must not appear in the payload. A null payload is never excluded.
        sources: Addresses, CIDR blocks or 'first-last' ranges. The source address must fall within one of them,
            compared numerically.
        destinations: Like ``sources``, for the destination address.
        addresses: Like ``sources``, for either the source or the destination address.
        datasets, start, end: The datasets and time range to search, as in ``LogStore.scan``.
    """

    terms: Sequence[str] = ()
    excluded_terms: Sequence[str] = ()
    sources: Sequence[str] = ()
    destinations: Sequence[str] = ()
    addresses: Sequence[str] = ()
    datasets: Sequence[str] = ("*",)
    start: datetime | None = None
    end: datetime | None = None

    def __post_init__(self) -> None:
        if string_fields := [
            name for name, value in vars(self).items() if isinstance(value, str)
        ]:
            raise ValueError(f"{string_fields[0]} takes a list, not one text")
        for address_range in (*self.sources, *self.destinations, *self.addresses):
            parse_packed_range(address_range)

    @property
    def ranges(self) -> str:
        """The time and address key predicates of ``condition``, which can be pushed down to skip Parquet row groups."""
        address_predicate = self.address_test(
            lambda side, lower, upper: f"{side}_key >= {lower} AND {side}_key <= {upper}"
        )
        return all_of([in_minute_range(self.start, self.end), address_predicate])

    @property
    def condition(self) -> str:
        """The full predicate that a stored event must satisfy."""
        return all_of(
            [
                scan_predicate(self.datasets, None, None),
                self.ranges,
                *map(holds_text, self.terms),
                *(f"{holds_text(term)} IS NOT TRUE" for term in self.excluded_terms),
            ]
        )

    def address_test(self, range_predicate: Callable[[str, str, str], str]) -> str:
        """Build the address predicate, calling ``range_predicate(side, lower, upper)`` for each side and key range."""
        address_filters = (
            (self.sources, ["source"]),
            (self.destinations, ["destination"]),
            (self.addresses, SIDES),
        )
        return all_of(
            any_of(
                range_predicate(side, *map(quote, parse_packed_range(address_range)))
                for address_range in ranges
                for side in sides
            )
            for ranges, sides in address_filters
            if ranges
        )
