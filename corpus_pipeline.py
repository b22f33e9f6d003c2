"""Prepare training token ids from raw documents: filter, deduplicate, mix and encode.

Each stage consumes the output of the previous one. All but the last preserve the input columns, including
any extra ones. Texts are never truncated, and an empty corpus produces no rows. When ordered by ``slot`` and
``position``, which the mix stage adds, any contiguous range of the result approximates the target weights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from moatlog.llm.corpus import read_corpus_table, tokenizer_file
from moatlog.llm.line_dedup import dedup_lines
from moatlog.llm.mixing import mix_sources
from moatlog.llm.pieces import encode_documents
from moatlog.llm.plans import (
    PIECE_MODEL_FILE,
    QUALITY_THRESHOLD,
    SOURCE_WEIGHTS,
    train_quality_model,
)
from moatlog.llm.quality import filter_by_quality
from moatlog.llm.simhash import drop_near_duplicates
from moatlog.operators.frames import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the ``labels`` table in ``sf_dir``.

    Null text is scored as empty text, and duplicate rows are kept or dropped together. If there are no labels,
    all rows are kept.
    """
    return filter_by_quality(
        docs, train_quality_model(spark, docs, sf_dir), QUALITY_THRESHOLD
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines across documents, keeping each in its first document, and recompute ``n_chars``.

    No rows are dropped. Text that is null or has all its lines removed becomes an empty string.
    """
    return dedup_lines(docs, counts=False).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    Documents are linked when the SimHashes of their 3-word shingles are within a Hamming distance of 3.
    Null and empty texts form one cluster, and duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents (up to 3x) to match source weights of 5, 2 and 1, assigned in turn.

    Files do not preserve row order, so each row gets its ``slot`` and ``position`` in the mixing schedule.
    A null source sorts last, and texts with no words are dropped.
    """
    return mix_sources(docs, SOURCE_WEIGHTS).arrange(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as SentencePiece ids, verified by decoding, and keep its ordering columns from the mix.

    Empty text produces no ids.
    """
    order_columns = [name for name in ("slot", "position") if name in docs.columns]
    return encode_documents(docs, tokenizer_file(PIECE_MODEL_FILE), kept=order_columns)


STAGES = [
    ("quality", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("mix", mix_to_weights),
    ("encode", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each to Parquet in shared storage."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
