"""Parsers for values nested in a single field: HTTP raw data, SMTP details, CEF custom slots and audit messages."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

from moatlog.functions import payloads
from moatlog.functions.sql import case, let, quote, struct, regex_replace
from moatlog.functions.text import field, to_pascal_case
from moatlog.operators.frames import derive, derive_without_pushdown

# CEF custom slots of an endpoint alert. If several share a label, the last one takes precedence.
CEF_SLOTS = ("cs1", "cs2", "cs3", "cs4", "cs5", "cs6", "fs1", "fs2")

# Message templates of the endpoint audit log, in match order. {name} captures a value, * matches
# any text, and {name:pattern} overrides the regex used for the value.
AUDIT_TEMPLATES = (
    "Event {event_id} was {action}",
    '{action:^.*?} to "{classification}" for event {event_id}',
    'Collector [*] state was {action} to "{device_state}"',
    "Collector [*] was {action} and added to the system",
    "Application [{application}] version [{app_version}] from vendor [{app_vendor}] was marked as {action}",
    "Exception from event {event_id} on * by [*] was {action}",
    "Exception from event ID {event_id} was created for Collector group(s) [{new_group}]"
    " to destination/s [{destination}] and user/s [{users}] with the following comment{comment}",
    "Collector [{component}] was {action} from Collector group [{old_group}] to collector group [{new_group}]",
    "Collector [*] was {action}",
)
AUDIT_FIELDS = (
    "action",
    "event_id",
    "classification",
    "device_state",
    "application",
    "app_version",
    "app_vendor",
    "component",
    "old_group",
    "new_group",
    "destination",
    "users",
    "comment",
)
_LAZY_MATCH_PATTERN = ".*?"
_AUDIT_FIELD_PATTERNS = {"event_id": r"\d+", "action": r"\w+", "comment": ".*"}


def http_details(rawdata: str) -> str:
    """Parse ``|``-delimited ``Name=value`` pairs into a map, replacing ``-`` with ``_`` in keys."""
    return payloads.pairs_to_map(
        payloads.rename_keys(
            payloads.parse_delimited_pairs(rawdata, "|", "="), "-", "_"
        )
    )


def smtp_details(message: str) -> str:
    """Parse a delivery message's ``name=value`` pairs into a map. Commas inside brackets are not delimiters."""
    tokens = f"split({message}, {quote(r', (?![^\[\]()]*+[\])])')})"
    value = regex_replace(
        "substr(piece, instr(piece, '=') + 1)",
        r"(?s)^(?:\((.*)\)|\[(.*)\]|<(.*)>)\z",
        "$1$2$3",
    )
    entry = struct({"name": "substring_index(piece, '=', 1)", "text": value})
    entries = (
        f"transform(filter({tokens}, piece -> instr(piece, '=') > 1), piece -> {entry})"
    )
    pairs = let(
        "kept",
        f"filter({entries}, e -> e.text <> '')",
        payloads.make_pairs("kept.name", "kept.text"),
    )
    return payloads.pairs_to_map(pairs)


def slots_by_label() -> str:
    """Build a map from each PascalCase label to the name of its populated custom slot."""
    label = f"nullif({to_pascal_case("fields[concat(slot, 'Label')]")}, '')"
    labels = f"transform(slots, slot -> coalesce({label}, concat(slot, 'Label')))"
    populated_slots = f"filter(array({', '.join(map(quote, CEF_SLOTS))}), slot -> fields[slot] IS NOT NULL)"
    return payloads.pairs_to_map(
        let("slots", populated_slots, payloads.make_pairs(labels, "slots"))
    )


def labelled_values() -> str:
    """Build a map of an alert's custom slot values, keyed by label."""
    return f"transform_values({slots_by_label()}, (name, slot) -> fields[slot])"


def _template_to_regex(template: str) -> tuple[str, list[str]]:
    """Return the regex for one of ``AUDIT_TEMPLATES`` and the names of its capture groups."""
    pattern, group_names = "(?s)", []
    for token in re.split(r"(\{.*?\}|\*)", template):
        if token.startswith("{"):
            name, _, custom_pattern = token[1:-1].partition(":")
            pattern += f"({custom_pattern or _AUDIT_FIELD_PATTERNS.get(name, _LAZY_MATCH_PATTERN)})"
            group_names.append(name)
        else:
            pattern += _LAZY_MATCH_PATTERN if token == "*" else re.escape(token)
    return pattern, group_names


def audit_details(description: str) -> str:
    """Extract the values of the first matching audit template into a map, with its number as ``pattern_no``."""
    branches = []
    for pattern_no, template in enumerate(AUDIT_TEMPLATES, start=1):
        pattern, group_names = _template_to_regex(template)
        entries = (
            f"{quote(name)}, regexp_extract(text, {quote(pattern)}, {index})"
            for index, name in enumerate(group_names, 1)
        )
        branches.append(
            (
                f"text RLIKE {quote(pattern)}",
                f"map('pattern_no', '{pattern_no}', {', '.join(entries)})",
            )
        )
    return let("text", description, case(branches))


def merge_maps(base: str, overrides: str) -> str:
    """Merge two maps. Non-null values in ``overrides`` take precedence on duplicate keys."""
    return (
        f"map_zip_with({base}, {overrides}, (name, own, other) -> coalesce(other, own))"
    )


def merge_smtp_details(mail_logs: DataFrame) -> DataFrame:
    """Parse the ``msg`` field into ``details`` and merge it into ``fields``, overwriting existing keys."""
    return derive(
        derive_without_pushdown(mail_logs, details=smtp_details(field("msg"))),
        fields=merge_maps("fields", "details"),
    )


def add_collector_labels(parsed: DataFrame, tenant: str = "default") -> DataFrame:
    """Add ``labels`` with the tenant and source type to a collector's own JSON records.

    Scalar members of a record's ``metadata`` object add labels or override these defaults.
    """
    # A map of strings cannot distinguish an object from a string that looks like one, so first prefix
    # every JSON string, including keys, with 's'.
    prefixed_json = regex_replace("message", r'(?s)"((?:[^"\\]++|\\.)*+)"', '"s$1"')
    records = derive_without_pushdown(
        parsed, _members=payloads.pairs_to_map(payloads.parse_json_pairs(prefixed_json))
    )
    metadata = payloads.pairs_to_map(
        payloads.parse_json_pairs(field("smetadata", of="_members"))
    )
    scalars = f"map_filter({metadata}, (name, text) -> 's' NOT IN (name, text) AND left(text, 1) NOT IN ('{{', '['))"
    unprefixed = (
        f"transform_values(transform_keys({scalars}, (name, text) -> substr(name, 2)),"
        " (name, text) -> IF(startswith(text, 's'), substr(text, 2), text))"
    )
    defaults = f"map('tenant', {quote(tenant)}, 'source_type', {field('source_type')})"
    labels = f"map_filter({merge_maps(defaults, unprefixed)}, (name, text) -> text IS NOT NULL)"
    return derive_without_pushdown(records, labels=labels).drop("_members")
