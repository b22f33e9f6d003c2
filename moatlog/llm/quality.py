"""Document quality classifier using regularised quadratic discriminant analysis (Friedman, 1989) on text statistics."""

from __future__ import annotations

import string
from collections.abc import Mapping
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr

from moatlog.llm.corpus import DOC_ID, TEXT
from moatlog.llm.tasks import (
    CHUNK_BYTES,
    WHITE_SPACE,
    as_bytes,
    map_texts,
    ship_package,
    iter_chunk_bounds,
)
from moatlog.operators.frames import aggregate, select

STATISTICS = (
    "words",
    "word_length",
    "line_length",
    "capitals",
    "symbols",
    "punctuation",
    "stutter",
    "variety",
)

_PUNCTUATION = ".,;:'\"()-"
_BYTE_CLASSES = {
    "upper": string.ascii_uppercase,
    "letters": string.ascii_letters,
    "spaces": string.whitespace,
    "line_feeds": "\n",
    "punctuation": _PUNCTUATION,
    "symbols": set(string.punctuation) - set(_PUNCTUATION),
}
_BYTE_CLASS_MATRIX = np.array(
    [
        [chr(byte) in members for members in _BYTE_CLASSES.values()]
        for byte in range(256)
    ],
    float,
)
_MIN_VARIANCE = 1e-6
_PRIOR_WORD_COUNT = 30


def _counts(text: bytes, chunk_bytes: int) -> list[float]:
    n_words = 0
    adjacent_repeats = 0
    byte_counts = 0
    vocabulary = set()
    prev_word = None
    for start, end in iter_chunk_bounds(text, WHITE_SPACE, chunk_bytes):
        byte_counts += np.bincount(
            np.frombuffer(chunk := text[start:end], np.uint8), minlength=256
        )
        if words := chunk.lower().split():
            n_words += len(words)
            adjacent_repeats += sum(map(eq, words, words[1:])) + (words[0] == prev_word)
            vocabulary.update(words)
            prev_word = words[-1]
    return [
        len(text),
        n_words,
        len(vocabulary),
        adjacent_repeats,
        *byte_counts @ _BYTE_CLASS_MATRIX,
    ]


def text_statistics(texts: list[bytes], chunk_bytes: int = CHUNK_BYTES) -> np.ndarray:
    """Return a feature matrix with one row per text and one column per entry in ``STATISTICS``.

    Sizes are log-transformed and ratios arcsine-square-root-transformed to make them approximately normal.
    """
    counts = np.array([_counts(text, chunk_bytes) for text in texts]).reshape(
        len(texts), 4 + len(_BYTE_CLASSES)
    )
    (
        size,
        words,
        distinct,
        adjacent_repeats,
        upper,
        letters,
        spaces,
        line_feeds,
        punctuation,
        symbols,
    ) = counts.T

    def smoothed_ratio(
        count: np.ndarray, total: np.ndarray, prior_rate: float, prior_weight: int
    ) -> np.ndarray:
        # Add pseudocounts typical of ordinary prose to stabilise the ratios of short texts.
        return np.arcsin(
            np.sqrt((count + prior_rate * prior_weight) / (total + prior_weight))
        )

    return np.column_stack(
        [
            np.log(words + _PRIOR_WORD_COUNT),
            np.log((size - spaces + 5 * 20) / (words + 20)),
            np.log(words / (line_feeds + 1) + 20),
            smoothed_ratio(upper, letters, 0.02, 50),
            smoothed_ratio(symbols, size, 0.001, 50),
            smoothed_ratio(punctuation, size, 0.03, 100),
            smoothed_ratio(adjacent_repeats, words, 0.01, 10),
            smoothed_ratio(distinct, words, 0.75, 20),
        ]
    )


@dataclass(frozen=True)
class Gaussian:
    """Class-conditional Gaussian. The inverse Cholesky factor is precomputed, so scoring needs no matrix inversion."""

    mean: np.ndarray
    inverse_factor: np.ndarray
    log_scale: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray, prior: float) -> Gaussian:
        factor = np.linalg.cholesky(covariance)
        return cls(
            mean, np.linalg.inv(factor), np.log(prior) - np.log(np.diag(factor)).sum()
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return ``log(prior * density)``, up to an additive constant shared by all classes."""
        return self.log_scale - 0.5 * np.square(
            (features - self.mean) @ self.inverse_factor.T
        ).sum(axis=1)


@dataclass(frozen=True)
class QualityModel:
    """Binary quality classifier with one Gaussian per class.

    Texts with no words get ``blank_score``, since their features come from pseudocounts and would resemble prose.
    """

    bad: Gaussian
    good: Gaussian
    blank_score: float = 0.0

    def score(self, features: np.ndarray) -> np.ndarray:
        log_odds = self.good.log_density(features) - self.bad.log_density(features)
        has_words = features[:, STATISTICS.index("words")] > np.log(
            _PRIOR_WORD_COUNT + 0.5
        )
        return np.where(
            has_words, np.exp(-np.logaddexp(0, -log_odds)), self.blank_score
        )


def model_from_moments(
    moments: Mapping[int, np.ndarray], pooling: float, shrinkage: float
) -> QualityModel:
    """Build a model from each label's moment matrix, the sum of the outer products of ``(1, features)``."""
    class_counts = {label: sums[0, 0] for label, sums in moments.items()}
    priors = {
        label: (count + 1) / (sum(class_counts.values()) + 2)
        for label, count in class_counts.items()
    }
    if not all(class_counts.values()):
        n_features = len(STATISTICS)
        standard_normals = (
            Gaussian.of(np.zeros(n_features), np.eye(n_features), priors[label])
            for label in (0, 1)
        )
        return QualityModel(*standard_normals, blank_score=priors[1])

    means = {
        label: sums[0, 1:] / class_counts[label] for label, sums in moments.items()
    }
    scatter = {
        label: sums[1:, 1:] - np.outer(sums[0, 1:], means[label])
        for label, sums in moments.items()
    }
    pooled_cov = sum(scatter.values()) / sum(class_counts.values())

    def fit_gaussian(label: int) -> Gaussian:
        blended_cov = (1 - pooling) * scatter[label] / class_counts[
            label
        ] + pooling * pooled_cov
        covariance = (1 - shrinkage) * blended_cov + np.diag(
            shrinkage * np.diag(blended_cov) + _MIN_VARIANCE
        )
        return Gaussian.of(means[label], covariance, priors[label])

    return QualityModel(fit_gaussian(0), fit_gaussian(1))


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, pooling: float = 0.5, shrinkage: float = 0.05
) -> QualityModel:
    """Fit a model on all documents whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    ``pooling`` shrinks each class's covariance toward the pooled covariance, and ``shrinkage`` toward its own
    diagonal. Only aggregated sums are collected to the driver. Null ids and other labels are ignored, and
    duplicate rows count once. If either class is missing, the model scores every text with the smoothed
    prior of label 1.
    """

    def extract_features(batch: pa.RecordBatch) -> dict:
        return {
            "doc_id": batch["doc_id"],
            "point": text_statistics(as_bytes(batch["text"])).tolist(),
        }

    features_df = map_texts(
        select(docs, doc_id=DOC_ID, text=TEXT),
        extract_features,
        "doc_id BIGINT, point ARRAY<DOUBLE>",
    )
    training_df = features_df.join(
        labels.filter("quality IN (0, 1)").select("doc_id", "quality"), "doc_id"
    ).distinct()
    augmented_df = select(training_df, "quality", point="array_prepend(point, 1D)")
    outer_product = "flatten(transform(point, x -> transform(point, y -> x * y)))"
    products_df = augmented_df.selectExpr("quality", f"posexplode({outer_product})")
    moments = {label: np.zeros((len(STATISTICS) + 1,) * 2) for label in (0, 1)}
    for label, position, total in aggregate(
        products_df, ["quality", "pos"], total="sum(col)"
    ).collect():
        moments[label].flat[position] = total
    return model_from_moments(moments, pooling, shrinkage)


def score_quality(
    docs: DataFrame, model: QualityModel, output_col: str = "score"
) -> DataFrame:
    """Add or replace ``output_col`` with the probability that each text is high quality. Requires no shuffle.

    The score depends only on the text, so identical texts score the same. Null, empty and blank texts score 0 if the
    model was trained on both classes. Long texts are processed in full, in 1 MB chunks. Empty input returns no rows.
    """
    ship_package(docs.sparkSession)

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(text_statistics(as_bytes(texts))))

    return docs.withColumn(output_col, score(expr(TEXT)))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Return the input rows, unchanged, whose quality score is at least ``threshold``."""
    scored_df = score_quality(docs.selectExpr("text", "struct(*) AS row"), model)
    return scored_df.filter(col("score") >= threshold).select("row.*")
