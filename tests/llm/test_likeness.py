"""Test next-document pairing and fingerprint similarity. All texts are synthetic."""

import hashlib

import pytest

from moatlog.llm.likeness import build_similarity_report, with_next_document
from moatlog.operators.frames import derive
from tests.llm.corpora import documents, sort_records, edge_case_rows, generate_prose
from tests.support import collect_dicts, rows


@pytest.mark.parametrize("n_rows", [0, 1, 200])
def test_next_document_uses_descending_id_order_and_wraps_around(spark, n_rows):
    docs = [*edge_case_rows(), *((2**62 + n // 2, f"text {n}") for n in range(120))][
        :n_rows
    ]
    ordered = sorted(
        ((doc_id, text or "") for doc_id, text in docs),
        key=lambda r: (r[0] is None, -(r[0] or 0), r[1]),
    )
    expected = [
        (*row, next_row[1]) for row, next_row in zip(ordered, ordered[1:] + ordered[:1])
    ]
    actual = rows(
        with_next_document(documents(spark, docs)), "doc_id", "text", "next_text"
    )
    assert sort_records(actual) == sort_records(expected)


def test_similarity_is_high_for_small_edits_and_low_for_unrelated_text(spark):
    docs = [
        (3, generate_prose(1, 400)),
        (2, generate_prose(1, 400)),
        (1, generate_prose(2, 400)),
    ]
    edited_df = derive(
        with_next_document(documents(spark, docs)),
        edited="concat(text, ' and a few more words')",
    )
    report = collect_dicts(
        build_similarity_report(edited_df).orderBy("doc_id", ascending=False)
    )
    assert [round(row["near_next"], 1) for row in report] == [1, 0, 0]
    for row, (_, text) in zip(report, docs):
        assert row["near_edited"] > 0.9 and row["n_chars"] == len(text)
        assert (
            row["edited_sha256"]
            == hashlib.sha256(f"{text} and a few more words".encode()).hexdigest()
        )
