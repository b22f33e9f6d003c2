import zlib

import numpy as np
import pytest

from moatlog.llm import plans
from moatlog.llm.quality import (
    fit_quality_model,
    filter_by_quality,
    score_quality,
    text_statistics,
)
from tests.llm.corpora import (
    documents,
    sort_records,
    edge_case_rows,
    generate_prose,
    read_table_rows,
)
from tests.support import make_df, write_parquet, collect_dicts, rows

LABELS_SCHEMA = "doc_id BIGINT, quality INT"


def junk(seed: int) -> str:
    """Return synthetic prose corrupted in one of three ways, selected by the seed."""
    words = generate_prose(seed, 20 + 3 * seed).split()
    return (
        " | ".join(words),
        "!! ".join(words).upper(),
        " ".join(word for word in words[:9] for _ in range(9)),
    )[seed % 3]


GOOD_DOCS = [(n, generate_prose(n, 30 + 7 * n)) for n in range(60)]
BAD_DOCS = [(100 + n, junk(n)) for n in range(30)]


@pytest.fixture(scope="module")
def model(spark):
    labels = [
        *((n, 1) for n, _ in GOOD_DOCS),
        *((n, 0) for n, _ in BAD_DOCS),
        (0, 1),
        (None, 0),
        (200, None),
        (201, 5),
        (999, 0),
    ]
    docs = documents(
        spark,
        [
            *GOOD_DOCS,
            *BAD_DOCS,
            GOOD_DOCS[0],
            (None, "no id"),
            (200, "no label"),
            (201, "odd label"),
        ],
    )
    return fit_quality_model(
        docs, make_df(spark, LABELS_SCHEMA, labels), pooling=0.3, shrinkage=0.1
    )


def test_log_density_ratio_matches_regularized_gaussian_reference(model):
    bad_features, good_features = (
        text_statistics([text.encode() for _, text in records])
        for records in (BAD_DOCS, GOOD_DOCS)
    )
    pooled_cov = (
        30 * np.cov(bad_features.T, bias=True) + 60 * np.cov(good_features.T, bias=True)
    ) / 90
    test_features = text_statistics(
        [(text or "").encode() for _, text in edge_case_rows()]
    )

    def log_density(class_features):
        blended_cov = 0.7 * np.cov(class_features.T, bias=True) + 0.3 * pooled_cov
        covariance = 0.9 * blended_cov + np.diag(0.1 * np.diag(blended_cov) + 1e-6)
        centered = test_features - class_features.mean(axis=0)
        squared_distances = np.einsum(
            "ij,jk,ik->i", centered, np.linalg.inv(covariance), centered
        )
        return (
            np.log(len(class_features) + 1)
            - np.linalg.slogdet(covariance)[1] / 2
            - squared_distances / 2
        )

    actual = model.good.log_density(test_features) - model.bad.log_density(
        test_features
    )
    assert actual == pytest.approx(
        log_density(good_features) - log_density(bad_features), rel=1e-6
    )


def test_text_statistics_match_hand_computed_values():
    sizes = [4 + 30, (12 + 100) / (4 + 20), 4 / 2 + 20]
    ratios = [(1 + 1) / (9 + 50), (1 + 0.05) / (15 + 50), (1 + 3) / (15 + 100)]
    ratios += [(1 + 0.1) / (4 + 10), (3 + 15) / (4 + 20)]
    expected = [*np.log(sizes), *np.arcsin(np.sqrt(ratios))]
    assert text_statistics([b"The the cat.\n#1"])[0] == pytest.approx(expected)


def test_edge_case_row_scores_depend_only_on_text(spark, model):
    scored = rows(
        score_quality(documents(spark, edge_case_rows()), model),
        "coalesce(text, '')",
        "score",
    )
    assert len(scored) == len(edge_case_rows())
    assert len(set(scored)) == len(dict(scored))
    assert all(0 <= score <= 1 for _, score in scored)


def test_filtering_keeps_clean_rows_unchanged(spark, model):
    clean_rows = [
        (1, generate_prose(70, 200)),
        (1, generate_prose(70, 200)),
        (None, generate_prose(71, 90)),
    ]
    docs = documents(
        spark,
        [
            *clean_rows,
            (2, junk(40)),
            (3, junk(41)),
            (4, junk(42)),
            (5, None),
            (6, ""),
            (7, " \n"),
        ],
    )
    assert sort_records(rows(filter_by_quality(docs, model, 0.3))) == sort_records(
        rows(documents(spark, clean_rows))
    )
    assert filter_by_quality(documents(spark, []), model, 0.3).count() == 0


@pytest.mark.parametrize(
    ("texts", "labels", "expected"),
    [([], [], 0.5), (GOOD_DOCS, [(1, 1), (2, 1)], 0.75)],
)
def test_score_falls_back_to_smoothed_prior_when_a_class_is_missing(
    spark, texts, labels, expected
):
    prior_only_model = fit_quality_model(
        documents(spark, texts), make_df(spark, LABELS_SCHEMA, labels)
    )
    assert prior_only_model.score(
        text_statistics([b"", junk(1).encode()])
    ) == pytest.approx([expected] * 2)


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_held_out_accuracy(spark, large_data_dir):
    labels = {
        row["doc_id"]: row["quality"]
        for row in read_table_rows(large_data_dir, "labels")
    }
    scored = collect_dicts(plans.quality_scores(spark, large_data_dir))
    assert all(
        row["held_out"] == is_held_out(row["doc_id"])
        and row["predicted"] == (row["score"] >= 0.3)
        for row in scored
    )
    for label in (0, 1):
        predictions = [
            row["predicted"]
            for row in scored
            if row["held_out"] and labels.get(row["doc_id"]) == label
        ]
        assert predictions.count(label) >= 0.98 * len(predictions) > 50


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    def compute_scores(name, label_fn):
        write_parquet(
            tmp_path / name / "documents.parquet",
            "doc_id BIGINT, text STRING",
            GOOD_DOCS + BAD_DOCS,
        )
        write_parquet(
            tmp_path / name / "labels.parquet",
            LABELS_SCHEMA,
            [(n, int(label_fn(n))) for n, _ in GOOD_DOCS + BAD_DOCS],
        )
        return [
            score
            for _, score in rows(
                plans.quality_scores(spark, str(tmp_path / name)), "doc_id", "score"
            )
        ]

    assert compute_scores(
        "flipped", lambda n: (n < 100) != is_held_out(n)
    ) == pytest.approx(compute_scores("true", lambda n: n < 100))
