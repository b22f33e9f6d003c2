"""Split hostnames into public suffix, registered domain and subdomain."""

from __future__ import annotations

from collections.abc import Iterable

from moatlog.functions.addresses import is_address
from moatlog.functions.sql import case, let, is_in, case_when, struct, regex_replace


def domain_parts(hostname: str, rules: Iterable[str]) -> str:
    """Parse a hostname into a struct of ``top_level_domain``, ``registered_domain`` and ``subdomain``.

    ``rules`` are plain (``co.uk``), wildcard (``*.ck``) or exception (``!www.ck``) suffix rules. Hostnames are
    lowercased and stripped of one trailing dot. Returns null for IP addresses and hostnames with an empty label.
    """
    parts = {
        "top_level_domain": "substring_index(host.name, '.', -depth)",
        "registered_domain": case_when(
            "host.labels > depth", "substring_index(host.name, '.', -depth - 1)"
        ),
        "subdomain": case_when(
            "host.labels > depth + 1",
            "substring_index(host.name, '.', host.labels - depth - 1)",
        ),
    }
    host_struct = struct(
        {
            "name": "plain",
            "labels": "1 + octet_length(plain) - octet_length(replace(plain, '.'))",
        }
    )
    host = let("plain", regex_replace(f"lower({hostname})", r"\.\z", ""), host_struct)
    is_domain = f"NOT contains(concat('.', host.name, '.'), '..') AND NOT {is_address('host.name')}"
    return let(
        "host",
        host,
        case_when(is_domain, let("depth", _suffix_depth(rules), struct(parts))),
    )


def _suffix_depth(rules: Iterable[str]) -> str:
    """Return the number of labels in the public suffix of ``host``.

    Rules with the same label count and wildcard positions are grouped into one set, which Spark evaluates
    as a hash lookup. Each hostname therefore needs only a few lookups, regardless of the number of rules.
    """
    rule_groups: dict[tuple[bool, int, tuple[bool, ...]], list[str]] = {}
    for rule in sorted(rules):
        suffix = rule.removeprefix("!")
        labels = suffix.split(".")
        rule_groups.setdefault(
            (rule != suffix, len(labels), tuple(label == "*" for label in labels)), []
        ).append(suffix)
    # Exceptions take precedence, then longer rules. Plain single-label rules are covered by the default.
    branches = (
        (
            f"host.labels >= {depth} AND {is_in(_suffix_lookup_key(wildcard_mask), suffixes)}",
            str(depth - is_exception),
        )
        for (is_exception, depth, wildcard_mask), suffixes in sorted(
            rule_groups.items(), reverse=True
        )
        if is_exception or depth > 1
    )
    return case(branches, "1")


def _suffix_lookup_key(wildcard_mask: tuple[bool, ...]) -> str:
    """Build a lookup key from the trailing labels of ``host``, substituting ``*`` at wildcard positions."""
    depth = len(wildcard_mask)
    if not any(wildcard_mask):
        return f"substring_index(host.name, '.', -{depth})"
    labels = (
        "'*'" if is_wildcard else f"split_part(host.name, '.', {i - depth})"
        for i, is_wildcard in enumerate(wildcard_mask)
    )
    return f"concat_ws('.', {', '.join(labels)})"
