"""Declarative product definitions, so that any set of products compiles into a single projection."""

from __future__ import annotations

import dataclasses
from collections.abc import Callable, Mapping, Sequence

from moatlog.functions.network import transport_port
from moatlog.functions.sql import is_in, case_when, quote
from moatlog.functions.text import (
    field,
    integer,
    array_of_non_null,
    array_of_non_null_strings,
    seconds_to_nanos,
    split_and_trim,
)
from moatlog.functions.times import epoch_seconds
from moatlog.operators.parsing import LISTENERS, raw_contains_any
from moatlog.schema import FIELD_TYPES, STRING_ARRAY, LONG, TIME
from moatlog.settings import IngestSettings

UNKNOWN = "unknown"


class Sql(str):
    """Marks a field source as a SQL expression rather than a list of vendor keys.

    The expression may reference ``fields`` and ``details``. It may also reference the flat endpoint and
    transport columns, unless enrichment depends on its result.
    """


type Source = str | Callable[[IngestSettings], str]

SERVICE_KEY = Sql(transport_port("network_transport", "destination_port"))
BOTH_ADDRESSES = Sql(array_of_non_null("source_ip", "destination_ip"))


@dataclasses.dataclass(frozen=True, eq=False)
class Product:
    """Routing rules and field mappings for one log format.

    Attributes:
        name: The product name used in settings.
        listener: The listener that receives its lines; ``UNKNOWN`` matches all unsupported listeners.
        sources: The source of each common field: a ``Sql`` expression, a function that builds an expression
            from the settings, or space-separated vendor keys. The first key present is converted to the
            field's type, except for array fields, which collect the values of all keys.
        labels: Common fields looked up in ``code_labels``, each mapped to its code set and code expression.
        route: A predicate that selects this product's lines from the listener's parsed lines.
        markers: Substrings used as a prefilter to avoid parsing most unrelated lines. Every line of this
            product must contain at least one.
        details: An expression for the map of values nested inside other fields.
        is_flow: Whether each line describes a network flow, which is enriched with a direction and a flow hash.
    """

    name: str
    listener: str
    sources: Mapping[str, Source]
    labels: Mapping[str, tuple[str, str]] = dataclasses.field(default_factory=dict)
    route: str = "TRUE"
    markers: Sequence[str] = ()
    details: str | None = None
    is_flow: bool = False

    def __post_init__(self) -> None:
        if unknown_fields := self.sources.keys() - FIELD_TYPES.keys():
            raise ValueError(
                f"{self.name} maps fields that the common schema lacks: {sorted(unknown_fields)}"
            )

    @property
    def listens(self) -> str:
        """A predicate matching raw lines received by this product's listener."""
        if self.listener == UNKNOWN:
            return f"NOT {is_in('listener', LISTENERS)}"
        return f"listener = {quote(self.listener)}"

    @property
    def candidates(self) -> str:
        """A cheap prefilter on raw lines that matches all of this product's lines, and possibly others."""
        return (
            f"{self.listens} AND {raw_contains_any(self.markers)}"
            if self.markers
            else self.listens
        )

    def keys(self, path: str) -> list[str]:
        """Return the vendor keys that a common field is copied from, or an empty list if it is computed or unmapped."""
        source = self.sources.get(path, "")
        return [] if callable(source) or isinstance(source, Sql) else source.split()

    def expression(
        self, path: str, settings: IngestSettings, get_field: Callable[..., str] = field
    ) -> str:
        source = self.sources[path]
        data_type = FIELD_TYPES[path]
        if callable(source):
            return source(settings)
        if isinstance(source, Sql):
            return source
        if data_type == STRING_ARRAY:
            return array_of_non_null_strings(*map(get_field, source.split()))
        convert = {LONG: integer, TIME: epoch_seconds}.get(data_type, str)
        return convert(get_field(*source.split()))


def duration(*keys: str) -> Sql:
    """Convert a vendor duration in seconds to the nanoseconds used by the common schema."""
    return Sql(seconds_to_nanos(integer(field(*keys))))


def sum_counters(sent_key: str, received_key: str) -> Sql:
    """Return the sum of two counters, or null if either is missing."""
    return Sql(f"try_add({integer(field(sent_key))}, {integer(field(received_key))})")


def constant(value: str) -> Sql:
    return Sql(quote(value))


def coalesce_address(*keys: str) -> Sql:
    """Return the first address field that is present and not the placeholder 'N/A'."""
    address_exprs = (case_when(f"{field(key)} <> 'N/A'", field(key)) for key in keys)
    return Sql(f"coalesce({', '.join(address_exprs)})")


def converted_fields(conversions: Mapping[str, str]) -> Sql:
    """Build a map from vendor key to converted value, dropping null entries."""
    entries = ", ".join(f"{quote(key)}, {expr}" for key, expr in conversions.items())
    return Sql(
        f"map_filter(map({entries}), (name, converted) -> converted IS NOT NULL)"
    )


def list_fields(*keys: str, separator: str = ",") -> Sql:
    return converted_fields(
        {key: split_and_trim(field(key), separator) for key in keys}
    )
