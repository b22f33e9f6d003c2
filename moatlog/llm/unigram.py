"""A word unigram model with additive smoothing, used as the baseline for other language models."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from moatlog.functions.sql import quote
from moatlog.llm.tasks import WHITE_SPACE, byte_view, from_byte_view, iter_chunk_bounds
from moatlog.llm.terms import (
    FREQUENT_TERM_BYTES,
    TermSplitter,
    count_terms,
    sum_over_terms,
)
from moatlog.operators.frames import select

# End-of-text token. Words are lowercased, so none can collide with it.
END = "END"


def words_and_end(texts: pa.Array, stretch_bytes: int) -> Iterator[pa.ListArray]:
    data, offsets = byte_view(
        pc.binary_join_element_wise(pc.ascii_lower(texts.cast(pa.string())), END, " ")
    )
    for start, end in iter_chunk_bounds(data, WHITE_SPACE, stretch_bytes):
        fragments = from_byte_view(
            data[start:end], offsets.clip(start, end) - start
        ).view(pa.string())
        trimmed = pc.ascii_trim_whitespace(fragments)
        yield pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )


def unigram_scores(
    docs: DataFrame,
    is_training: Column,
    smoothing: float = 0.1,
    frequent_bytes: int = FREQUENT_TERM_BYTES,
) -> DataFrame:
    """Score all documents using word counts from those where ``is_training`` is true.

    Tokens are the ASCII-lowercased words plus an end-of-text token, so a null or empty text has one token.
    Returns one row per input row: its ``document`` key, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens`` and the log10 probability ``score``. Duplicate rows are counted each time, texts are
    never truncated, other columns are ignored, and empty input returns no rows.
    """
    splitter = TermSplitter(words_and_end, "STRING")
    counts = count_terms(docs, splitter, is_training)
    total, vocab_size = counts.selectExpr(
        "coalesce(sum(count), 0)", "count_if(count > 0)"
    ).first()
    probability = f"(count + {quote(float(smoothing))}) / {quote(float(total + smoothing * (vocab_size + 1)))}"
    term_scores = select(
        counts,
        "term",
        "occurrences",
        score=f"log10({probability})",
        known="IF(count > 0, 1D, 0D)",
    )
    sums = sum_over_terms(
        docs, splitter, term_scores, ["score", "known"], frequent_bytes
    )
    return select(
        sums,
        "document",
        n_tokens="n_terms",
        n_known="CAST(known AS BIGINT)",
        train_tokens=f"{total}L",
        score="score",
    )
