"""Generate labelled PII training examples by injecting synthetic values into snippets of an unannotated corpus."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from moatlog.functions.sql import case, let, case_when, quote, struct, regex_replace
from moatlog.llm.corpus import TEXT
from moatlog.llm.pii.candidates import (
    NON_PII_KEYWORDS,
    PII_KEYWORDS,
    UNITS,
    digits,
    luhn_remainder,
)
from moatlog.operators.frames import derive, select

# Template placeholders: # is a digit, N a digit from 2 to 9, O an octet (0-255), X a hexadecimal digit, W a word,
# and a trailing L the Luhn check digit. Formats that are PII in any context:
UNAMBIGUOUS_FORMATS = {
    "email": (
        "W.W@W.com",
        "W##@W.W.org",
        "W [at] W [dot] com",
        "W.W(at)W.de",
        "W at W dot net",
        "W{at}W{dot}fr",
        "W.W @ W.es",
        "W@W[.]com",
    ),
    "ip": (
        "O[.]O[.]O[.]O",
        "O.O.O[.]O",
        "O dot O dot O dot O",
        "2XXX:XXX:XXXX:XX:XXXX:XXXX:XXX:XXXX",
        "2XXX:XXXX:XX::XX",
        "fe80::XXXX:XXXX:XXXX:XXXX",
        "2XXX:XXX::X",
    ),
    "card": (
        "4##############L",
        "5### #### #### ###L",
        "4###-####-####-###L",
        "37## ###### ####L",
        "4###.####.####.###L",
    ),
    "phone": (
        "+1 (N##) N##-####",
        "+N# ## #### ####",
        "+N#N########",
        "+N# N##/######",
        "(N##) N##-####",
        "(0N#) ########",
        "0N ## ## ## ##",
        "0N##/#######",
        "00N# N## ######",
    ),
}
# Formats that are PII unless the context indicates otherwise. Card numbers are often mistyped, so no Luhn digit here.
LIKELY_FORMATS = {
    "ip": ("O.O.O.O",),
    "card": ("################", "#### #### #### ####", "####-####-####-####"),
    "phone": ("N##-N##-####", "N##.N##.####", "0N# #### ####"),
}
# Formats that are PII only when preceded by a PII keyword.
UNLIKELY_FORMATS = {
    "phone": ("N#########", "N##-####", "N## ### ###"),
    "card": ("N#############",),
}
# Hard negatives: dates, times, versions, amounts, catalogue numbers, MAC addresses, etc.
NON_PII_FORMATS = (
    "20##-0N-1#",
    "1#.0N.19##",
    "0N/2#/20##",
    "20##-0N-2# 1#:3#:4#",
    "1#:2#:3#",
    "19##-20##",
    "17########",
    "17###########",
    "16##############",
    "17##############",
    "17#################",
    "N.#.N###.##",
    "N##.N##.N##.N##.N##",
    "N.N##.###.N##",
    "W@N.#.#",
    "N ### ###",
    "N# N# N# N#",
    "N###.##",
    "#.########",
    "978-#-###-#####-#",
    "978##########",
    "N######",
    "N#####################",
    "XX:XX:XX:XX:XX:XX",
    "XXXXa::bXXXX",
    "XXXXXXXX-XXXX-4XXX-XXXX-XXXXXXXXXXXX",
    "X" * 40,
    "Xa################fX",
    "Xb##########cX",
    "N N N N N N N N N N N N N N",
    "N# N## N# N### N# N## N N### N##",
    "19## 19## 20## 20## 20## 20##",
)

_SNIPPET_CHARS = 40


def _random_index(upper_bound: int | str, *salts: str) -> str:
    """Return SQL for a deterministic integer in ``[0, upper_bound)``, hashed from the row's ``id`` and ``salts``."""
    return f"CAST(pmod(xxhash64(id, {', '.join(salts)}), {upper_bound}) AS INT)"


def _random_choice(choices: Sequence[str], salt: str) -> str:
    return f"array({', '.join(map(quote, choices))})[{_random_index(len(choices), quote(salt))}]"


def _fill_template(template: str, salt: str) -> str:
    def random_int(upper_bound: int) -> str:
        return _random_index(upper_bound, quote(salt), "place")

    placeholders = {
        "#": random_int(10),
        "N": f"2 + {random_int(8)}",
        "O": random_int(256),
        "X": f"lower(hex({random_int(16)}))",
        "W": f"translate(CAST({random_int(10**6)} + 100 AS STRING), '0123456789', 'aeiolmnrst')",
    }
    replacement = case(
        (
            (f"symbol = '{s}'", f"CAST({value} AS STRING)")
            for s, value in placeholders.items()
        ),
        "symbol",
    )
    rendered = f"array_join(transform(split({template}, ''), (symbol, place) -> {replacement}), '')"
    remainder = luhn_remainder(f"concat({digits('drawn')}, 0)")
    return let(
        "drawn",
        rendered,
        f"replace(drawn, 'L', CAST((10 - {remainder}) % 10 AS STRING))",
    )


def _choose_format(
    formats_by_context: Mapping[str, Mapping[str | None, Sequence[str]]], salt: str
) -> str:
    """Return SQL that samples a ``(kind, pattern, personal_in)`` struct, oversampling ambiguous formats.

    ``personal_in`` lists the contexts in which the format counts as PII.
    """
    formats = [
        struct(
            {
                "kind": quote(kind),
                "pattern": quote(pattern),
                "personal_in": quote(contexts),
            }
        )
        for contexts, patterns_by_kind in formats_by_context.items()
        for kind, patterns in patterns_by_kind.items()
        for pattern in patterns
        * (3 if patterns_by_kind in (LIKELY_FORMATS, UNLIKELY_FORMATS) else 1)
    ]
    return f"array({', '.join(formats)})[{_random_index(len(formats), quote(salt))}]"


def generate_synthetic_examples(
    docs: DataFrame, n_examples: int = 8000, n_snippets: int = 500
) -> DataFrame:
    """Generate ``n_examples`` short texts with ground-truth ``spans``.

    Each text contains a PII value or a hard negative, sometimes followed directly by a second value. The
    surrounding text comes from at most ``n_snippets`` distinct snippets of ``docs``, sampled by hash and
    stripped of digits, ``@`` and ``:``.
    """
    snippet = f"substring({TEXT}, CAST(pmod(xxhash64(text), length({TEXT}) + 1) AS INT), {_SNIPPET_CHARS})"
    sample_df = (
        select(docs, snippet=regex_replace(snippet, "[0-9@:]", ""))
        .distinct()
        .orderBy(xxhash64("snippet"))
    )
    snippets = ["", *(row.snippet for row in sample_df.limit(n_snippets).collect())]

    standalone_formats = {
        "cued plain disowned": UNAMBIGUOUS_FORMATS,
        "cued plain": LIKELY_FORMATS,
    }
    specs_df = derive(
        docs.sparkSession.range(n_examples),
        format=_choose_format(
            {
                **standalone_formats,
                "cued": UNLIKELY_FORMATS,
                "": {None: NON_PII_FORMATS},
            },
            "format",
        ),
        next_format=_choose_format(standalone_formats, "next format"),
        context=_random_choice(
            ("plain", "plain", "plain", "cued", "disowned"), "context"
        ),
        by_unit=f"{_random_index(4, quote('by unit'))} = 0",
    )
    separator = _random_choice((" ", ": ", " no. ", " is ", "="), "link")
    keyword_prefix = case(
        [
            (
                "context = 'cued'",
                f"concat({_random_choice(PII_KEYWORDS, 'cue')}, {separator})",
            ),
            (
                "context = 'disowned' AND NOT by_unit",
                f"concat({_random_choice(NON_PII_KEYWORDS, 'cue')}, {separator})",
            ),
        ],
        "''",
    )
    unit = f"IF(context = 'disowned' AND by_unit, concat(' ', {_random_choice(UNITS, 'unit')}), '')"
    has_next = f"context = 'plain' AND {_random_index(6, quote('has next'))} = 0"
    parts_df = derive(
        specs_df,
        before=f"concat({_random_choice(snippets, 'before')}, ' ', {keyword_prefix})",
        value=_fill_template("format.pattern", "value"),
        next_value=f"IF({has_next}, concat(' ', {_fill_template('next_format.pattern', 'next value')}), '')",
        after=f"concat({unit}, {_random_choice((' ', ', ', '. ', chr(10)), 'break')}, {_random_choice(snippets, 'after')})",
    )
    end = "length(before) + length(value)"
    span = struct({"kind": "format.kind", "start": "length(before)", "end": end})
    next_span = struct(
        {
            "kind": "next_format.kind",
            "start": f"{end} + 1",
            "end": f"{end} + length(next_value)",
        }
    )
    spans = (
        case_when("contains(format.personal_in, context)", span),
        case_when("next_value <> ''", next_span),
    )
    spans_array = f"array_compact(array({', '.join(spans)}))"
    return select(
        parts_df, text="concat(before, value, next_value, after)", spans=spans_array
    )
