"""Classify user agents with an ordered table of regex rules, at a cost nearly independent of the rule count.

Almost every rule requires a literal substring, such as a product name. A single prefilter pass finds these literals
in the user agent, and only the corresponding candidate rules are evaluated.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, groupby
from typing import NamedTuple

from moatlog.functions.sql import regex_extract_all, null_if_empty, case_when, quote

# Longer literals would barely improve the prefilter's selectivity.
_MAX_LITERAL_LENGTH = 16
# Captures one regex token (character, escape, character class or parenthesis) and its quantifier.
_REGEX_TOKEN = re.compile(
    r"(?s)(\\.|\[\^?\]?(?:\\.|[^\]\\])*\]|\((?:\?(?:<?[=!]|<\w+>|>|[-a-zA-Z]*:?))?|.)((?:[?*+]|\{[\d,]+\})[?+]?)?"
)
_LITERAL_CHAR = re.compile(r"(?=[\x00-\x7f]+\Z)(?:\\[^A-Za-z0-9]|[^\\.^$|()[])")
# Tokens after which characters may not be literal: escapes with an argument, nested classes and some inline flags.
_UNSUPPORTED_SYNTAX = re.compile(r"(?s)\\[0-9QNPckpux]|\[.*\[|\(\?[-a-zA-Z]*[Uux]|\{")


class UserAgentRule(NamedTuple):
    """A rule that matches one browser, operating system or device. The first capture group is the version."""

    kind: str
    regex: str
    label: str


def extract_required_literals(regex: str) -> set[str]:
    """Return lowercase ASCII literals such that every match contains at least one, or ``{""}`` if none are found."""
    tokens = _REGEX_TOKEN.findall(regex)
    if any(_UNSUPPORTED_SYNTAX.match(token) for token, _ in tokens):
        return {""}
    required = _parse_group_literals(iter(tokens))
    return (
        {""}
        if "" in required
        else {literal[:_MAX_LITERAL_LENGTH].lower() for literal in required}
    )


def _parse_group_literals(tokens: Iterator[tuple[str, str]]) -> set[str]:
    """Consume tokens to the end of the current group and return its required literals.

    Each alternative contributes its longest literal sequence or nested group.
    """
    required = set()
    candidates = []
    current_literal = ""
    for token, quantifier in chain(tokens, [(")", "")]):
        is_literal = _LITERAL_CHAR.fullmatch(token)
        is_optional = quantifier.startswith(("?", "*", "{0"))
        if is_literal and not is_optional:
            current_literal += token[-1]
        if quantifier or not is_literal:
            candidates.append({current_literal})
            current_literal = ""
        if token.startswith("("):
            nested_literals = _parse_group_literals(tokens)
            candidates.append({""} if token.endswith("!") else nested_literals)
        elif token in ("|", ")"):
            required |= max(candidates, key=lambda literals: min(map(len, literals)))
            candidates = []
            if token == ")":
                break
    return {""} if is_optional else required


def _build_trie_regex(literals: Iterable[str]) -> str:
    """Build a longest-match regex from sorted literals, structured as a trie so common prefixes are tested once."""
    branches = (
        (
            re.escape(first_char) + _build_trie_regex(literal[1:] for literal in group)
            if first_char
            else ""
        )
        for first_char, group in groupby(literals, lambda literal: literal[:1])
    )
    longest_first = list(branches)[::-1]
    return (
        f"(?:{'|'.join(longest_first)})"
        if len(longest_first) > 1
        else "".join(longest_first)
    )


def _foldable_literal(value: object, data_type: str) -> str:
    """Encode a value as JSON that Spark constant-folds into one literal, to avoid planning thousands of expressions."""
    return f"from_json({quote(json.dumps(value))}, {quote(data_type)})"


def matching_rules(user_agent: str, rules: Sequence[UserAgentRule]) -> str:
    """Return an array of the ``rules`` whose regex matches the user agent, preserving rule order."""
    literal_index: dict[str, list[int]] = {}
    for rule_id, rule in enumerate(rules):
        for literal in extract_required_literals(rule.regex):
            literal_index.setdefault(literal, []).append(rule_id)
    candidates = _foldable_literal(literal_index.pop("", []), "ARRAY<INT>")
    if literal_index:
        # Only the longest literal at each position is matched, so it must also map to the rules of its prefixes.
        expanded_index = {
            literal: [
                n
                for end in range(len(literal))
                for n in literal_index.get(literal[: end + 1], ())
            ]
            for literal in literal_index
        }
        # Spark map lookups are linear scans, so bucket the index by first character.
        buckets = [
            {
                literal: expanded_index[literal]
                for literal in expanded_index
                if ord(literal[0]) == code
            }
            for code in range(128)
        ]
        first_chars = re.escape(
            "".join(sorted({literal[0] for literal in literal_index}))
        )
        matched_literals = regex_extract_all(
            f"lower({user_agent})",
            f"(?=[{first_chars}])(?=({_build_trie_regex(sorted(literal_index))}))",
        )
        rule_id_lookup = f"{_foldable_literal(buckets, 'ARRAY<MAP<STRING, ARRAY<INT>>>')}[ascii(clue)][clue]"
        candidates = f"sort_array(array_union({candidates}, flatten(transform({matched_literals}, clue -> {rule_id_lookup}))))"
    rule_table = _foldable_literal(
        [rule._asdict() for rule in rules],
        "ARRAY<STRUCT<kind: STRING, regex: STRING, label: STRING>>",
    )
    matched_rules = f"filter(transform({candidates}, number -> {rule_table}[number]), rule -> {user_agent} RLIKE rule.regex)"
    return case_when(f"{user_agent} IS NOT NULL", matched_rules)


def _first_rule_of_kind(matched_rules: str, kind: str) -> str:
    return f"get(filter({matched_rules}, rule -> rule.kind = {quote(kind)}), 0)"


def agent_label(matched_rules: str, kind: str) -> str:
    """Return the label of the first rule of ``kind`` in the result of ``matching_rules``."""
    return f"{_first_rule_of_kind(matched_rules, kind)}.label"


def agent_version(user_agent: str, matched_rules: str, kind: str) -> str:
    """Return the version captured by the first matched rule of ``kind``.

    An empty capture group is appended to support rules that define none.
    """
    return null_if_empty(
        f"regexp_extract({user_agent}, concat('(?:', {_first_rule_of_kind(matched_rules, kind)}.regex, ')()'), 1)"
    )
