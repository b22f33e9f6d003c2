"""Test the filter audit against a brute-force run of every filter order. All texts and labels are synthetic."""

import math
import random
import re
from collections import Counter
from itertools import permutations

import pytest

from moatlog.llm import plans
from moatlog.llm.filter_audit import DUPLICATE_FILTER, audit_filters, lattice_edges
from moatlog.operators import frames
from tests.llm.corpora import documents, edge_case_rows, generate_prose, run_sql
from tests.support import assert_same_table, make_df, rows

SCHEMA = "doc_id BIGINT, text STRING, lang STRING"
LABELS_SCHEMA = "doc_id BIGINT, quality INT, toxic INT"
COUNT_COLUMNS = (
    "kept",
    "removed",
    "redundant",
    "unique_fails",
    "good_lost",
    "toxic_lost",
    "shapley",
)


def make_corpus():
    rng = random.Random(3)
    texts = [
        generate_prose(seed, size).lower()
        for seed in range(4)
        for size in (199, 200, 300)
    ]
    texts += (
        [text * 3 for text in texts[:5]]
        + [text.upper() for text in texts[:4]]
        + [f"{t} #" for t in texts[:6]]
    )
    docs = [
        *edge_case_rows(),
        *(
            (doc_id, rng.choice([texts[2], rng.choice(texts)]))
            for doc_id in range(100, 220)
        ),
    ]
    labels = [
        (rng.randrange(220), rng.choice([0, 1, None]), rng.choice([0, 1]))
        for _ in range(200)
    ]
    return [(*doc, rng.choice(["en", "de", "", None])) for doc in docs], [
        *labels,
        (None, 1, 1),
    ]


def failed_filters(doc_id, text, docs):
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    same_text_ids = [
        other_id
        for other_id, other_text, _ in docs
        if (other_text or "") == text and other_id is not None
    ]
    checks = {
        "A": len(words) < 200,
        "B": 2 * len(set(words)) < len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
        "D": any(symbol in text for symbol in "#$%&*|"),
        "E": any(doc_id is None or other_id < doc_id for other_id in same_text_ids),
    }
    return {name for name, failed in checks.items() if failed}


def brute_force_audit(docs, labels):
    good_ids, toxic_ids = (
        {label[0] for label in labels if label[i] == 1} - {None} for i in (1, 2)
    )
    for group in {lang or "" for _, _, lang in docs}:
        group_docs = [
            (doc_id, failed_filters(doc_id, text, docs))
            for doc_id, text, lang in docs
            if (lang or "") == group
        ]
        steps, shapley = [], Counter()
        for order in permutations("ABCDE"):
            remaining = group_docs
            for step, name in enumerate(order, 1):
                removed = [doc_id for doc_id, failed in remaining if name in failed]
                remaining = [doc for doc in remaining if name not in doc[1]]
                failures = [failed for _, failed in group_docs if name in failed]
                losses = [
                    sum(doc_id in labelled_ids for doc_id in removed)
                    for labelled_ids in (good_ids, toxic_ids)
                ]
                counts = (
                    len(remaining),
                    len(removed),
                    len(failures) - len(removed),
                    failures.count({name}),
                    *losses,
                )
                steps.append((name, (group, "".join(order), step, *counts)))
                shapley[name] += len(removed)
        yield from ((*row, shapley[name]) for name, row in steps)


@pytest.mark.parametrize("broadcast_bytes", [frames.BROADCAST_BYTES, 0])
def test_audit_matches_brute_force(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", broadcast_bytes)
    docs, labels = make_corpus()
    docs_df = documents(spark, docs, SCHEMA)
    labels_df = make_df(spark, LABELS_SCHEMA, labels)
    steps_df = audit_filters(
        docs_df, plans.HEURISTIC_FILTERS, "lang", labels_df, plans.LABELLED_LOSSES
    ).steps()
    actual = rows(
        steps_df, "part", "array_join(filter_order, '')", "step", *COUNT_COLUMNS
    )
    assert actual == sorted(brute_force_audit(docs, labels))


@pytest.mark.parametrize("n_filters", [1, 3, 6])
def test_lattice_path_counts_match_permutations_per_edge(n_filters):
    orders = permutations(1 << i for i in range(n_filters))
    expected = Counter(
        (sum(order[:step]), order[step])
        for order in orders
        for step in range(n_filters)
    )
    edges = lattice_edges(n_filters)
    assert {
        (edge.state, edge.bit): edge.reaching * edge.leaving for edge in edges
    } == expected
    assert all(
        edge.reaching == math.factorial(edge.state.bit_count()) for edge in edges
    )


def test_custom_filters_split_attribution_for_overlapping_failures(spark):
    docs_df = documents(
        spark,
        [(1, "x", "en"), (2, "x", None), (3, "longer", "de"), (4, "longer", "en")],
        SCHEMA,
    )
    audit = audit_filters(
        docs_df,
        {
            "short": "length(text) < 5",
            "foreign": "lang <> 'en'",
            "copy": DUPLICATE_FILTER,
        },
    )
    assert rows(audit.shapley(), "filter", "mean_removed") == [
        ("copy", 1.5),
        ("foreign", 1.0),
        ("short", 1.5),
    ]
    steps_df = audit.steps([["copy", "short"]])
    counts = rows(steps_df, "step", "filter", "kept", "removed", "redundant")
    assert counts == [(1, "copy", 2, 2, 0), (2, "short", 1, 1, 1)]
    with pytest.raises(ValueError, match="at most once"):
        audit.steps([["copy", "copy"]])


def test_empty_input_returns_no_rows(spark):
    assert (
        audit_filters(documents(spark, []), plans.HEURISTIC_FILTERS).steps().count()
        == 0
    )


def test_rejects_too_many_filters(spark):
    with pytest.raises(ValueError, match="1 to 8"):
        audit_filters(documents(spark, []), dict.fromkeys("ABCDEFGHI", "TRUE"))


def test_plan_matches_reference_sql(spark, data_dir):
    expected = run_sql(data_dir, plans.read_reference_sql("filter_interactions"))
    assert_same_table(plans.filter_interactions(spark, data_dir).toArrow(), expected)
