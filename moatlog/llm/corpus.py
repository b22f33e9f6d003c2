"""Corpus table readers and shared helpers for the corpus operators."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from moatlog.functions.sql import regex_extract_all, let, struct, regex_replace
from moatlog.sources.tables import table_path

DOC_ID = "CAST(doc_id AS BIGINT)"
TEXT = "coalesce(text, '')"
KEY_TYPE = "STRUCT<doc_id: BIGINT, text_hash: BIGINT>"
# Join key for attaching results to documents. Struct equality is null-safe, and the hash distinguishes rows that
# share an id. The cast matches the stored type, so joins on the key preserve the existing partitioning.
DOCUMENT_KEY = f"CAST((doc_id, xxhash64({TEXT})) AS {KEY_TYPE})"
# Words per chunk when tokenizing very long texts. A word takes ten times its size in memory as an array element.
RUN_WORDS = 100_000

_IN_WORD = r"[^\x20\x09-\x0D]"
_WHITE_SPACE = r"[\x20\x09-\x0D]"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_file(name: str) -> str:
    """Return the path of ``name`` in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"pass the path of a tokenizer, or set TOKENIZER_DIR to the folder that holds {name}"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def words(text: str) -> str:
    """Return SQL that splits a text on ASCII whitespace into an array of words."""
    return regex_extract_all(text, f"{_IN_WORD}+", 0)


def split_word_chunks(text: str, overlap: int = 0) -> str:
    """Return SQL that splits a text into chunks that start ``RUN_WORDS`` words apart and share ``overlap`` words.

    There is always at least one chunk. Every window of ``overlap + 1`` words falls in exactly one chunk, and a chunk
    can be shorter than a window only if it is the only chunk.
    """
    word = f"(?:{_WHITE_SPACE}*+{_IN_WORD}++)"
    pattern = rf"\G(?=({word}{{{overlap + 1},{overlap + RUN_WORDS}}}+)){word}{{1,{RUN_WORDS}}}+"
    chunks = let(
        "runs",
        regex_extract_all("whole", pattern),
        "IF(size(runs) = 0, array(whole), runs)",
    )
    return let(
        "whole",
        text,
        f"IF(octet_length(whole) <= {2 * RUN_WORDS}, array(whole), {chunks})",
    )


def word_count(text: str) -> str:
    return f"aggregate({split_word_chunks(text)}, 0L, (counted, run) -> counted + size({words('run')}))"


def word_count_stats(text: str) -> str:
    """Return SQL for a struct of ``n_words`` and ``n_distinct_words``, computed in one pass over the text."""
    chunk_stats = let(
        "found",
        words("run"),
        struct({"counted": "size(found)", "seen": "array_distinct(found)"}),
    )
    distinct_words = (
        "IF(size(by_run) = 1, by_run[0].seen, array_distinct(flatten(by_run.seen)))"
    )
    totals = {
        "n_words": "aggregate(by_run, 0L, (counted, tally) -> counted + tally.counted)",
        "n_distinct_words": f"CAST(size({distinct_words}) AS BIGINT)",
    }
    return let(
        "by_run",
        f"transform({split_word_chunks(text)}, run -> {chunk_stats})",
        struct(totals),
    )


def normalize_whitespace(text: str) -> str:
    """Return SQL that collapses whitespace to single spaces and trims the text. The regex skips single spaces."""
    return f"trim({regex_replace(text, rf'{_WHITE_SPACE}{{2,}}+|[\x09-\x0D]', ' ')})"


def held_out(folds: int) -> Column:
    """Return a predicate that holds out one in ``folds`` documents by the CRC-32 of their id, plus all null ids."""
    return expr(
        f"coalesce(crc32(CAST(CAST(doc_id AS STRING) AS BINARY)) % {folds} = 0, TRUE)"
    )


def keyed(docs: DataFrame) -> DataFrame:
    """Add the ``document`` join key and nest the original columns in a ``row`` struct to avoid name collisions."""
    return docs.selectExpr(f"{DOCUMENT_KEY} AS document", "struct(*) AS row")
