"""Tests for large user agent rule sets, checked against sequential matching. Rules and user agents are synthetic."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from moatlog.functions.agents import UserAgentRule, extract_required_literals
from moatlog.operators.enrich import add_user_agent
from tests.support import make_df, rows

RULE_KINDS = ("browser", "os", "device")
REGEX_TEMPLATES = (
    r"{0}/([0-9.]+)",
    r"^{0}",
    r"(?:{0}|{1}) (\d+)",
    r"(?i){0}",
    r"{0}s?/(\d*)|{1}",
    r"\b{0}(?!Lite)",
    r"[A-Z]{0}\.x",
    r"{0}(?: Mobile)?/(\d+)",
)


def make_synthetic_rules(count):
    rng = random.Random(6)
    syllables = "Ka lo Mi nu pe Ra si to".split()
    names = ["".join(rng.choices(syllables, k=rng.randint(2, 6))) for _ in range(count)]
    regexes = (
        rng.choice(REGEX_TEMPLATES).format(name, rng.choice(names)) for name in names
    )
    return names, [
        UserAgentRule(rng.choice(RULE_KINDS), regex, f"r{n}")
        for n, regex in enumerate(regexes)
    ]


def first_match(rules, kind, agent):
    for rule, pattern in rules:
        if agent is not None and rule.kind == kind and (match := pattern.search(agent)):
            return rule.label, (match[1] if pattern.groups else None) or None
    return None, None


def test_large_rule_set_returns_first_match(spark):
    rng, (names, rules) = random.Random(7), make_synthetic_rules(1000)
    rules += [
        UserAgentRule("os", r"\d{3}", "no clue"),
        UserAgentRule("device", "é", "not ASCII"),
    ]
    suffixes = ("/1.2", " 7", "s/", ".x", "Lite", " Mobile/345", "é", "İ")
    agents = [
        None,
        "",
        *(
            " ".join(rng.choice(names) + rng.choice(suffixes) for _ in range(3))
            for _ in range(1500)
        ),
    ]
    agents += [agent.upper() for agent in agents[2:200]]
    agents_df = make_df(
        spark, "n INT, user_agent_original STRING", enumerate(agents)
    ).repartition(2)
    compiled_rules = [(rule, re.compile(rule.regex, re.ASCII)) for rule in rules]
    expected = [
        (
            n,
            agent,
            *(
                value
                for kind in RULE_KINDS
                for value in first_match(compiled_rules, kind, agent)
            ),
        )[:-1]
        for n, agent in enumerate(agents)
    ]
    assert rows(add_user_agent(agents_df, rules)) == expected


def test_rule_is_skipped_when_required_literal_is_absent(spark):
    rules = [
        UserAgentRule("browser", "Broken[z-a]", "would not compile"),
        UserAgentRule("browser", "Kite", "Kite"),
    ]
    agents_df = make_df(spark, "user_agent_original STRING", [("Kite/1",)]).repartition(
        1
    )
    assert rows(add_user_agent(agents_df, rules), "user_agent_name") == [("Kite",)]
    assert rows(add_user_agent(agents_df, []), "user_agent_name") == [(None,)]


@pytest.mark.parametrize(
    ("regex", "expected"),
    [
        (r"^fetchq/([0-9.]+)", {"fetchq/"}),
        (r"(Kite|Glide(?:ra)?)/(\d+)", {"kite", "glide"}),
        (r"x64|[Aa]rm", {"x64", "rm"}),
        (r"colou?r \(x\)", {"r (x)"}),
        (r"(?!Longer)ab(?:Longest)*", {"ab"}),
        (r"Kite|\d+", {""}),
        (r"(?x) K i t e", {""}),
        (r"\Qa|b\E", {""}),
        (r"[a[bc]]def", {""}),
        (r"\x41bc", {""}),
    ],
)
def test_extract_required_literals(regex, expected):
    assert extract_required_literals(regex) == expected


def grouped(inner):
    sequence = st.lists(
        st.tuples(
            inner, st.sampled_from(["", "", "", "?", "*", "+", "{2}", "{0,2}"])
        ).map("".join)
    )
    alternatives = st.lists(sequence.map("".join), min_size=1, max_size=2).map("|".join)
    return st.tuples(st.sampled_from(["(", "(?:"]), alternatives, st.just(")")).map(
        "".join
    )


REGEXES = st.recursive(
    st.sampled_from(["a", "B", r"\.", ".", "[a|]"]), grouped, max_leaves=8
)


@settings(max_examples=300, deadline=None, derandomize=True)
@given(REGEXES, st.text("aB.|", max_size=6))
def test_matching_text_always_contains_a_required_literal(regex, text):
    assert not re.search(regex, text) or any(
        literal in text.lower() for literal in extract_required_literals(regex)
    )
