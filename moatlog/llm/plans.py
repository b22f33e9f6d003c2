"""Predefined jobs over the ``documents``, ``labels`` and ``embeddings`` tables in a data directory."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from moatlog.llm.context_tree import context_tree_scores
from moatlog.llm.corpus import (
    held_out,
    read_corpus_table,
    normalize_whitespace,
    tokenizer_file,
)
from moatlog.llm.filter_audit import DUPLICATE_FILTER, audit_filters
from moatlog.llm.line_dedup import dedup_lines
from moatlog.llm.manifest import build_manifest, proof_digest
from moatlog.llm.mixing import mix_sources, cyclic_weights
from moatlog.llm.pieces import encode_documents
from moatlog.llm.pii.candidates import PII_KINDS
from moatlog.llm.pii.detector import find_personal_data, fit_detector
from moatlog.llm.pii.examples import generate_synthetic_examples
from moatlog.llm.quality import QualityModel, fit_quality_model, score_quality
from moatlog.llm.simhash import near_duplicate_groups
from moatlog.llm.substring_dedup import dedup_substrings
from moatlog.llm.token_counts import count_tokens
from moatlog.llm.top_k import quantize, top_inner_products
from moatlog.llm.unigram import unigram_scores
from moatlog.operators.frames import derive, materialize, select

RANK_FILE = "byte_bpe_50k.tiktoken"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
QUALITY_FOLDS = 5
QUALITY_THRESHOLD = 0.3
LANGUAGE_MODEL_FOLDS = 10
SOURCE_WEIGHTS = cyclic_weights(5, 2, 1)
# Reject documents that are short (A), repetitive (B), uppercase-heavy (C), contain markup symbols (D)
# or are duplicates (E).
HEURISTIC_FILTERS = {
    "A": "n_words < 200",
    "B": "100 * n_distinct_words < 50 * n_words",
    "C": "100L * (length(text) - length(regexp_replace(text, '[A-Z]+', ''))) > 3L * length(text)",
    "D": "text RLIKE '[#$%&*|]'",
    "E": DUPLICATE_FILTER,
}
LABELLED_LOSSES = {"good_lost": "quality = 1", "toxic_lost": "toxic = 1"}


def read_reference_sql(name: str) -> str:
    """Read the DuckDB reference query, stored next to this module, that defines a plan's expected result."""
    return Path(__file__).with_name(f"{name}.sql").read_text("utf-8")


def recount_after_edits(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Count each document's tokens and materialize its tree, then apply ``edits`` by updating the tree incrementally."""
    rank_file = rank_file or tokenizer_file(RANK_FILE)
    counts_df = materialize(count_tokens(docs, rank_file, kept=["edits"]))
    return count_tokens(counts_df, rank_file, edits="edits", tree="tree").selectExpr(
        "doc_id",
        "n_tokens_before AS n_tokens",
        "n_edits",
        "n_tokens AS n_tokens_edited",
        "encoded_chars",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under context-tree weighting and unigram models, with a 10% holdout."""
    docs = read_corpus_table(spark, data_dir)
    is_training = ~held_out(LANGUAGE_MODEL_FOLDS)
    unigram_df = (
        unigram_scores(docs, is_training)
        .withColumnRenamed("score", "base_score")
        .dropDuplicates(["document"])
    )
    scores_df = context_tree_scores(docs, is_training).join(unigram_df, "document")
    return scores_df.withColumn("held_out", ~is_training).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "n_bytes",
        "bits_per_byte",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of duplicate lines dropped from each document and the SHA-256 of the remaining text."""
    deduped_df = dedup_lines(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    )
    return select(
        deduped_df, "doc_id", "n_lines", "n_dropped", kept_sha256="sha2(text, 256)"
    )


def train_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> QualityModel:
    """Train a quality model on the labelled rows of ``docs``, excluding the holdout set."""
    return fit_quality_model(
        docs,
        read_corpus_table(spark, data_dir, "labels").filter(~held_out(QUALITY_FOLDS)),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and its predicted label, with a 20% holdout."""
    docs = read_corpus_table(spark, data_dir)
    scored_df = score_quality(
        docs, train_quality_model(spark, docs, data_dir)
    ).withColumn("held_out", held_out(QUALITY_FOLDS))
    return select(
        scored_df,
        "doc_id",
        "held_out",
        "score",
        predicted=f"CAST(score >= {QUALITY_THRESHOLD}D AS INT)",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus per-kind counts and a SHA-256 of those that passed strict validation."""
    docs = read_corpus_table(spark, data_dir)
    detections_df = find_personal_data(
        docs, fit_detector(generate_synthetic_examples(docs))
    )
    spans_by_kind = ", ".join(
        f"filter(spans, span -> span.kind = '{kind}')" for kind in PII_KINDS
    )
    validated_spans = "filter(spans, span -> span.certain)"

    def serialize_spans(spans: str) -> str:
        return f"array_join(transform({spans}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    return select(
        select(detections_df, "doc_id", spans=f"concat({spans_by_kind})"),
        "doc_id",
        **{
            f"n_{kind}": f"CAST(size(filter({validated_spans}, span -> span.kind = '{kind}')) AS BIGINT)"
            for kind in PII_KINDS
        },
        base_sha256=f"sha2({serialize_spans(validated_spans)}, 256)",
        spans=serialize_spans("spans"),
    )


def piece_encodings(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text."""
    return encode_documents(
        read_corpus_table(spark, data_dir),
        model_file or tokenizer_file(PIECE_MODEL_FILE),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups_df = near_duplicate_groups(read_corpus_table(spark, data_dir))
    return select(
        groups_df,
        "doc_id",
        fingerprint="format_string('%016x', fingerprint)",
        component_id="component_id",
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document when sources are mixed with cyclic weights 5, 2 and 1."""
    return mix_sources(read_corpus_table(spark, data_dir), SOURCE_WEIGHTS).usage()


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Return the top ``k`` neighbours by inner product for each embedding whose id is a multiple of ``query_every``.

    Vectors are quantized in steps of 1/64.
    """
    vectors_df = select(
        read_corpus_table(spark, data_dir, "embeddings"),
        id="vec_id",
        vector=quantize("embedding", 64),
    )
    return top_inner_products(
        vectors_df.filter(col("id") % query_every == 0), vectors_df, k
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 20-word windows and return each document's removed word count and the SHA-256 of the rest."""
    deduped_df = dedup_substrings(
        read_corpus_table(spark, data_dir).select("doc_id", "text"), window=20
    )
    return select(
        deduped_df,
        "doc_id",
        "n_words",
        "n_removed",
        kept_sha256=f"sha2({normalize_whitespace('text')}, 256)",
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each of the five heuristic filters removes per language, at every step of all 120 permutations."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    steps_df = audit_filters(
        docs, HEURISTIC_FILTERS, "lang", labels, LABELLED_LOSSES
    ).steps()
    return derive(steps_df, filter_order="array_join(filter_order, '')")


def verify_copy(docs: DataFrame, copy_df: DataFrame) -> DataFrame:
    """Build a manifest of ``docs`` and report, for each of its rows, whether ``copy_df`` verifies against the Merkle root."""
    results_df = derive(
        build_manifest(docs).verify(copy_df), proof_sha256=proof_digest("proof")
    )
    return results_df.select(
        "doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"
    )
