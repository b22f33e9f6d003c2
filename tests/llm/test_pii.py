"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest

from moatlog.llm import plans
from moatlog.llm.pii import boosting
from moatlog.llm.pii.candidates import PII_KINDS
from moatlog.llm.pii.detector import find_personal_data, fit_detector, redact
from moatlog.llm.pii.examples import generate_synthetic_examples
from tests.llm.corpora import (
    documents,
    sort_records,
    edge_case_rows,
    generate_prose,
    read_table_rows,
)
from tests.support import make_df, physical_plan, collect_dicts, rows


def passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) * (1 + position % 2), 10))
            for position, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


STRICT_PATTERNS = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda value, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value, digits: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value, digits: 13 <= len(digits) <= 19 and passes_luhn(digits),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value, digits: 9 <= len(digits) <= 15),
}


def find_strict_spans(text: str) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in STRICT_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


@pytest.fixture(scope="module")
def detector(spark):
    return fit_detector(
        generate_synthetic_examples(
            documents(
                spark,
                [*edge_case_rows(), *((n, generate_prose(n, 50)) for n in range(200))],
            )
        )
    )


def run_detector(spark, detector, texts: list[str | None]) -> list[dict]:
    redacted_df = redact(
        find_personal_data(documents(spark, enumerate(texts)), detector),
        into="redacted",
    )
    return collect_dicts(
        redacted_df.select("doc_id", "spans", "redacted")
        .coalesce(1)
        .sortWithinPartitions("doc_id")
    )


def test_certain_spans_match_strict_patterns(spark, detector):
    rng = random.Random(3)
    fragments = [
        "a",
        "@",
        ".",
        "-",
        "+",
        " ",
        "(",
        ")",
        "1",
        "25",
        "256",
        "007",
        "é😀",
        "x@y.z",
        "_",
        "1.2.3",
        "4111111111111111",
        "+4930123",
    ]
    texts = ["".join(rng.choices(fragments, k=25)) for _ in range(1500)] + [
        "a@b.c_d@e.f",
        "0" * 30 + "1.2.3.4",
        "1.2.3.4 " * 700,
    ]
    certain_spans = [
        [
            (span["kind"], span["start"], span["end"])
            for span in row["spans"]
            if span["certain"]
        ]
        for row in run_detector(spark, detector, texts)
    ]
    assert [sorted(spans) for spans in certain_spans] == [
        sorted(find_strict_spans(text)) for text in texts
    ]
    assert {kind for spans in certain_spans for kind, _, _ in spans} == set(PII_KINDS)


def test_classifier_detects_nonstandard_formats_and_ignores_hard_negatives(
    spark, detector
):
    redactions = {
        "😀 Write to jo.doe@example.com, or jo [at] example [dot] org.": "😀 Write to [EMAIL], or [EMAIL].",
        "seen at 2001:db8:85a3::8a2e and 192[.]0[.]2[.]44 today": "seen at [IP] and [IP] today",
        "Call (202) 555-0143 or +1 (202) 555-0188 now": "Call [PHONE] or [PHONE] now",
        "both 4111111111111111 5500005555555559 here": "both [CARD] [CARD] here",
        "my card 4111 1111 1111 1112 has a typo": "my card [CARD] has a typo",
        "so +1 (202) 555-0188 198.51.100.204 then": "so [PHONE] [IP] then",
        "phone: 2025550143": "phone: [PHONE]",
    }
    hard_negatives = [
        "order no. 4111111111111112 has shipped",
        "a total of 2025550143 people",
        "on 2024-02-17 at 12:30:45, or 17.02.1999",
        "ISBN 978-3-161-48410-1 and version 10.2.1543.12",
        "pi is 3.14159265, see std::vector and 3c:22:fb:9a:01:7e",
        'sum = "9765fab7324201a5ddfac0becd9064abbef40be8"',
    ]
    redacted = [
        row["redacted"]
        for row in run_detector(spark, detector, [*redactions, *hard_negatives])
    ]
    assert redacted == [*redactions.values(), *hard_negatives]


def test_precision_and_recall_on_held_out_examples(spark, detector):
    held_out_df = generate_synthetic_examples(
        documents(spark, [(n, generate_prose(n, 40)) for n in range(500, 600)]), 10_000
    ).offset(8000)
    counts = find_personal_data(
        held_out_df.withColumnRenamed("spans", "truth"), detector
    ).selectExpr(
        "sum(size(truth))",
        "sum(size(filter(truth, t -> exists(spans, s -> s.start <= t.start AND s.end >= t.end))))",
        "sum(size(filter(spans, s -> NOT s.certain)))",
        "count_if(size(truth) = 0 AND exists(spans, s -> NOT s.certain))",
    )
    n_true_spans, n_detected, n_classifier_spans, n_false_positives = counts.first()
    assert n_detected >= 0.95 * n_true_spans > 500
    assert n_false_positives <= 0.03 * n_classifier_spans


def test_handles_edge_case_rows_and_long_repetitive_text(spark, detector):
    repetitive_texts = [
        "7" * 200_000,
        "1 " * 100_000,
        "a." * 100_000 + "@",
        "+1" + " " * 100_000,
        "@" * 100_000,
    ]
    records = [*edge_case_rows(), *enumerate(repetitive_texts, 100)]
    redacted = redact(
        find_personal_data(
            documents(spark, [*records, (200, "a@b" + ".c" * 50_000)]), detector
        )
    )
    expected = [*((doc_id, text, 0) for doc_id, text in records), (200, "[EMAIL]", 1)]
    assert sort_records(
        rows(redacted, "doc_id", "text", "size(spans)")
    ) == sort_records(expected)


def test_detector_trains_on_empty_corpus(spark):
    empty_df = documents(spark, [])
    assert (
        find_personal_data(
            empty_df,
            fit_detector(generate_synthetic_examples(empty_df, 200), n_trees=2),
        ).count()
        == 0
    )


def test_margin_sql_matches_predicted_margins(spark):
    features = np.random.default_rng(0).integers(0, 10, (600, 3))
    labels = ((features[:, 0] > 4) ^ (features[:, 1] > 2)).astype(int)
    trees = boosting.fit_trees(features, labels, n_trees=8, depth=3)
    features_df = make_df(
        spark, "n INT, features ARRAY<INT>", enumerate(features.tolist())
    )
    margins = np.array(
        [
            margin
            for _, margin in rows(
                features_df, "n", boosting.margin_sql(trees, "features")
            )
        ]
    )
    assert margins == pytest.approx(boosting.predict_margins(trees, features))
    assert ((margins > 0) == labels).all()


def test_platt_scaling_recovers_parameters_and_threshold_meets_target_precision():
    rng = np.random.default_rng(1)
    margins = rng.normal(0, 6, 50_000)
    true_probs = boosting.sigmoid(0.5 * margins - 1)
    labels = (rng.random(len(true_probs)) < true_probs).astype(int)
    assert boosting.fit_platt_scaling(margins, labels) == pytest.approx(
        (0.5, -1), abs=0.05
    )
    assert labels[
        true_probs > boosting.precision_threshold(true_probs, 0.95)
    ].mean() == pytest.approx(0.95, abs=0.005)


def test_plan_reports_strict_spans_without_python_udfs_or_shuffle(spark, data_dir):
    report = plans.personal_data_spans(spark, data_dir)
    assert not re.search("Python|Arrow|Exchange", physical_plan(report))
    texts = {row["doc_id"]: row["text"] for row in read_table_rows(data_dir)}
    for row in collect_dicts(report):
        text = texts.pop(row["doc_id"])
        strict_spans = [
            f"{kind}:{start}:{end}" for kind, start, end in find_strict_spans(text)
        ]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(strict_spans).encode()).hexdigest()
        )
        assert [row[f"n_{kind}"] for kind in PII_KINDS] == [
            sum(span.startswith(kind) for span in strict_spans) for kind in PII_KINDS
        ]
        card_spans = {
            f"card:{match.start()}:{match.end()}"
            for match in re.finditer(r"\b\d{16}\b", text)
        }
        assert {*strict_spans, *card_spans} <= set(row["spans"].split(","))
        assert bool(row["spans"]) == bool(
            re.search(r"@|\b\d{16}\b|\+1 \(|(\d+\.){3}\d", text)
        )
    assert not texts


def test_microsecond_timestamps_are_not_classified_as_card_numbers(spark, data_dir):
    detector = fit_detector(
        generate_synthetic_examples(spark.read.parquet(f"{data_dir}/documents.parquet"))
    )
    log_lines = [
        f"logged at {1706745600123456 + 987_654_321_987 * n} by the relay"
        for n in range(-100, 100)
    ]
    result = find_personal_data(
        make_df(spark, "doc_id BIGINT, text STRING", enumerate(log_lines)), detector
    )
    assert result.filter("exists(spans, span -> NOT span.certain)").count() == 0
