"""Generate candidate PII spans and extract their format and context features.

Every pattern runs in linear time and without recursion, even on very long sequences of letters or digits.
"""

from __future__ import annotations

from typing import NamedTuple

from moatlog.functions.sql import (
    regex_extract_all,
    let,
    full_match,
    quote,
    struct,
    regex_replace,
)

PII_KINDS = ("email", "ip", "card", "phone")

_CHARS_BEFORE, _CHARS_AFTER = 32, 12
# Shorter matches are not considered PII unless they pass strict validation.
_MIN_AMBIGUOUS_CHARS = 7


def digits(text: str) -> str:
    return regex_replace(text, "[^0-9]+", "")


def luhn_remainder(number: str) -> str:
    """Return SQL for the Luhn checksum of a digit string modulo 10, which is 0 for a valid number."""
    digit = "(ascii(substring(number, -place, 1)) - 48)"
    term = f"IF(place % 2 = 1, {digit}, {digit} * 2 % 10 + CAST({digit} >= 5 AS INT))"
    return let(
        "number",
        number,
        f"aggregate(sequence(1, length(number)), 0, (total, place) -> total + {term}) % 10",
    )


def _matches_pattern(text: str, pattern: str) -> str:
    return f"({text} RLIKE {quote(pattern)})"


_IS_CARD = f"length({digits('value')}) BETWEEN 13 AND 19 AND {luhn_remainder(digits('value'))} = 0"
_HAS_VALID_OCTETS = f"forall({regex_extract_all('value', '[0-9]+', 0)}, part -> (try_cast(part AS INT) <= 255) IS TRUE)"


class CandidateGenerator(NamedTuple):
    """Generate candidates from the leftmost matches of ``pattern``, using the cheaper regex ``sign`` as a prefilter.

    A match whose ``value`` satisfies the SQL predicate ``certain`` is treated as PII regardless of context.
    """

    kind: str
    sign: str
    pattern: str
    certain: str = "FALSE"


_NAME, _LABEL = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]"
_AT = r"(?: ?[(\[{]at[)\]}] ?| at | ?@ ?)"
_DOT = r"(?: ?[(\[{](?:dot|\.)[)\]}] ?| dot |\.)"
_PHONE_PREFIX = r"(?=[0-9(+])(?<![0-9])(?:\+[0-9]{1,3}[ .-]?)?"
_NEXT_DIGIT_GROUP = rf"[ ./-][0-9]{{2,8}}+(?![0-9:a-f]|(?:{_DOT}[0-9]+){{3}})"
GENERATORS = (
    CandidateGenerator(
        "email",
        "@",
        rf"(?:(?<!{_NAME})|\G){_NAME}++@{_LABEL}++(?:\.{_LABEL}++)++",
        "TRUE",
    ),
    CandidateGenerator(
        "email",
        r"(?i)@|at[)\]}]| dot ",
        rf"(?i)(?<!{_NAME}){_NAME}++{_AT}{_LABEL}++(?:{_DOT}{_LABEL}++)++",
    ),
    CandidateGenerator(
        "ip", "[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _HAS_VALID_OCTETS
    ),
    CandidateGenerator(
        "ip", "[0-9]", rf"(?<![0-9])[0-9]{{1,3}}(?:{_DOT}[0-9]{{1,3}}){{3}}(?![0-9])"
    ),
    CandidateGenerator(
        "ip",
        ":",
        r"(?<![0-9A-Za-z:])[0-9A-Fa-f]{0,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![0-9A-Za-z:])",
    ),
    CandidateGenerator("card", "[0-9]", r"[0-9](?:[\x20-]?[0-9])++", _IS_CARD),
    CandidateGenerator(
        "card",
        "[0-9]",
        r"(?<!\d)\d{4}([ .-]?)(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{5})(?!\d)",
    ),
    CandidateGenerator(
        "phone",
        "[0-9]",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        f"length({digits('value')}) BETWEEN 9 AND 15",
    ),
    CandidateGenerator(
        "phone",
        "[0-9]",
        rf"{_PHONE_PREFIX}(?:\([0-9]{{3}}\) ?|[0-9]{{3}}[.-])[0-9]{{3}}[.-][0-9]{{4}}(?![0-9])",
    ),
    CandidateGenerator(
        "phone",
        "[0-9]",
        rf"{_PHONE_PREFIX}(?:\([0-9]{{2,5}}\) ?)?[0-9]{{2,12}}+(?:{_NEXT_DIGIT_GROUP}){{0,4}}(?![0-9])",
    ),
)

# Context keywords in English, German, French and Spanish that indicate PII or a likely false positive.
PII_KEYWORDS = (
    "mail",
    "email",
    "contact",
    "kontakt",
    "courriel",
    "correo",
    "write to",
    "ip",
    "address",
    "adresse",
    "host",
    "client",
    "login from",
    "card",
    "visa",
    "mastercard",
    "karte",
    "carte",
    "tarjeta",
    "account",
    "phone",
    "tel",
    "call",
    "mobile",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
)
NON_PII_KEYWORDS = (
    "version",
    "release",
    "build",
    "section",
    "chapter",
    "kapitel",
    "figure",
    "pages",
    "order",
    "invoice",
    "tracking",
    "serial",
    "isbn",
    "sku",
    "ref",
    "bestellung",
    "commande",
    "pedido",
    "timestamp",
    "date",
    "total",
    "install",
)
UNITS = ("%", "€", "usd", "eur", "km", "kg", "ms", "bytes", "people", "points")


def _count(pattern: str) -> str:
    return f"regexp_count(value, {quote(pattern)})"


def _preceded_by_keyword(keywords: tuple[str, ...]) -> str:
    return _matches_pattern(
        "before",
        rf"(?iu)(?<!\p{{L}})(?:{'|'.join(keywords)})(?:\P{{L}}+\p{{L}}+)?\P{{L}}*\z",
    )


# Count and boolean features computed from a candidate's ``value`` and the text ``before`` and ``after`` it.
FEATURES = {
    "characters": "length(value)",
    "digits": _count("[0-9]"),
    "digit_groups": _count("[0-9]+"),
    "first_group": f"length(regexp_extract(value, {quote('[0-9]+')}, 0))",
    "last_group": f"length(regexp_extract(reverse(value), {quote('[0-9]+')}, 0))",
    "dots": _count(r"\.|dot"),
    "dashes": _count("-"),
    "spaces": _count(" "),
    "colons": _count(":"),
    "brackets": _count(r"[(\[{]"),
    "has_gap": _matches_pattern("value", "::"),
    "dialling_prefix": _matches_pattern("value", "^[(+0]"),
    "passes_luhn": f"({_IS_CARD})",
    "has_octets": _HAS_VALID_OCTETS,
    "is_date": full_match(
        "value", r"(19|20)\d\d\D[01]\d\D[0-3]\d.*|[0-3]?\d\D[0-3]?\d\D(19|20)\d\d.*"
    ),
    "is_epoch": full_match("value", r"1[5-8]\d{8}(?:\d{3}){0,3}"),
    "lists_years": full_match("value", r"(?:(?:19|20)\d\d\D?)++"),
    "ends_in_letters": _matches_pattern("right(value, 2)", "[A-Za-z]{2}"),
    "glued_before": _matches_pattern("before", r"(?:[0-9A-Za-z#$€/]|[0-9][.,:-])\z"),
    "glued_after": _matches_pattern("after", r"^(?:[0-9A-Za-z/]|[.,-][0-9])"),
    "personal_cue": _preceded_by_keyword(PII_KEYWORDS),
    "harmless_cue": _preceded_by_keyword(NON_PII_KEYWORDS),
    "unit_follows": _matches_pattern(
        "after", rf"(?i)^ ?(?:{'|'.join(UNITS)})(?![\p{{L}}%])"
    ),
}
MAX_FEATURE_VALUE = 63


def prefix_scan(values: str, combine: str) -> str:
    """Return SQL for an exclusive prefix scan of ``values``, starting at 0. ``combine`` is SQL over ``a`` and ``b``.

    Appending to an array copies it, so long arrays are scanned in blocks.
    """

    def exclusive_scan(items: str, initial: str) -> str:
        step = let("a", "element_at(folds, -1)", f"concat(folds, array({combine}))")
        return f"slice(aggregate({items}, array({initial}), (folds, b) -> {step}), 1, size({items}))"

    blocks = (
        "transform(sequence(1, size(numbers) + 1, 256), at -> slice(numbers, at, 256))"
    )
    block_totals = (
        f"transform(blocks, block -> aggregate(block, 0, (a, b) -> {combine}))"
    )
    block_prefixes = let("totals", block_totals, exclusive_scan("totals", "0"))
    scanned = f"flatten(zip_with(blocks, {block_prefixes}, (block, carry) -> {exclusive_scan('block', 'carry')}))"
    return let("blocks", let("numbers", values, blocks), scanned)


def candidates(text: str) -> str:
    """Return SQL for the array of candidate spans in a text.

    Each has ``kind`` (an index into ``PII_KINDS``), ``start``, ``end``, ``certain`` and ``features`` (the kind,
    followed by ``FEATURES``). The context window ends at the same generator's next match.
    """
    prefilters = list(dict.fromkeys(generator.sign for generator in GENERATORS))
    searches = ", ".join(
        f"IF(signs[{prefilters.index(g.sign)}], {_find_matches(g)}, NULL)"
        for g in GENERATORS
    )
    matches = let(
        "signs",
        f"array({', '.join(_matches_pattern('searched', prefilter) for prefilter in prefilters)})",
        f"array({searches})",
    )

    features = ", ".join(
        f"least(CAST({feature} AS INT), {MAX_FEATURE_VALUE})"
        for feature in FEATURES.values()
    )
    feature_vector = let(
        "before",
        f"substring(hits.gaps[n], -{_CHARS_BEFORE})",
        let(
            "after",
            f"substring(hits.gaps[n + 1], 1, {_CHARS_AFTER})",
            f"array(hits.kind, {features})",
        ),
    )
    start = "passed[n] + length(hits.gaps[n])"
    span_fields = {
        "kind": "hits.kind",
        "start": start,
        "end": f"{start} + length(value)",
    }
    candidate = struct(
        {**span_fields, "certain": "hits.certain[n]", "features": feature_vector}
    )
    is_eligible = f"hits.certain[n] OR length(value) >= {_MIN_AMBIGUOUS_CHARS}"
    candidate_array = let(
        "passed",
        prefix_scan(
            "transform(hits.values, (value, n) -> length(hits.gaps[n]) + length(value))",
            "a + b",
        ),
        f"transform(hits.values, (value, n) -> IF({is_eligible}, {candidate}, NULL))",
    )
    by_generator = f"transform(filter({let('searched', text, matches)}, hits -> hits IS NOT NULL), hits -> {candidate_array})"
    return f"filter(flatten({by_generator}), proposal -> proposal IS NOT NULL)"


def _find_matches(generator: CandidateGenerator) -> str:
    """Return SQL for the matches in ``searched`` and the gaps around them (used to compute offsets), or null if none."""
    match_fields = {
        "kind": str(PII_KINDS.index(generator.kind)),
        "values": "matched",
        "gaps": f"split(searched, {quote(generator.pattern)})",
        "certain": f"transform(matched, value -> {generator.certain})",
    }
    return let(
        "matched",
        regex_extract_all("searched", generator.pattern, 0),
        f"IF(size(matched) > 0, {struct(match_fields)}, NULL)",
    )
