"""Deduplicate lines across documents to remove boilerplate such as menus, footers and licences."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr
from xxhash import xxh3_64_intdigest

from moatlog.functions.sql import let
from moatlog.llm import bloom
from moatlog.llm.corpus import DOCUMENT_KEY, KEY_TYPE, TEXT, keyed
from moatlog.llm.tasks import as_bytes, map_texts
from moatlog.operators.frames import aggregate, derive, select, union_all
from moatlog.operators.skew import get_salt_count


def index_lines_by_key(text: bytes, min_chars: int) -> dict[bytes, list[int]]:
    """Map each normalized line (key) of at least ``min_chars`` code points to its 0-based line numbers."""
    line_numbers = defaultdict(list)
    for line_number, key in enumerate(map(bytes.strip, text.lower().split(b"\n"))):
        if len(key) >= 4 * min_chars or len(key.decode(errors="replace")) >= min_chars:
            line_numbers[key].append(line_number)
    return line_numbers


def line_count(text: str) -> str:
    return f"CAST(octet_length({text}) - octet_length(replace({text}, '\\n')) + 1 AS BIGINT)"


def _build_candidate_filter(
    docs: DataFrame, min_chars: int, max_filter_bytes: int
) -> Broadcast:
    """Build and broadcast a Bloom filter of the line keys that may occur in more than one document."""
    texts = select(docs, text=TEXT)

    def hash_keys(column: pa.Array) -> np.ndarray:
        keys = (
            key
            for text in as_bytes(column)
            for key in index_lines_by_key(text, min_chars)
        )
        return np.fromiter(map(xxh3_64_intdigest, keys), np.uint64)

    n_lines = texts.selectExpr(f"coalesce(sum({line_count('text')}), 0)").first()[0]
    return docs.sparkSession.sparkContext.broadcast(
        bloom.build_duplicate_filter(texts, hash_keys, n_lines, max_filter_bytes)
    )


def _extract_candidate_lines(
    texts: pa.Array, bloom_filter: np.ndarray, min_chars: int
) -> Sequence[tuple]:
    """Return parallel tuples of row indices, keys and line numbers for the keys that match the Bloom filter."""
    keyed_lines = [
        (row, key, line_numbers)
        for row, text in enumerate(as_bytes(texts))
        for key, line_numbers in index_lines_by_key(text, min_chars).items()
    ]
    hashes = np.array([xxh3_64_intdigest(key) for _, key, _ in keyed_lines], np.uint64)
    return [
        *zip(*compress(keyed_lines, bloom.might_contain(bloom_filter, hashes)))
    ] or ((), (), ())


def _find_lines_to_remove(
    texts: DataFrame, bloom_filter: Broadcast, min_chars: int
) -> DataFrame:
    """Return the ``lines`` to drop for each affected ``document``. Candidates are compared by text, not by hash."""

    def find_candidates(batch: pa.RecordBatch) -> dict:
        rows, keys, lines = _extract_candidate_lines(
            batch["text"], bloom_filter.value, min_chars
        )
        return {
            "document": batch["document"].take(pa.array(rows, pa.int64())),
            "key": keys,
            "lines": lines,
        }

    candidates = map_texts(
        texts, find_candidates, f"document {KEY_TYPE}, key BINARY, lines ARRAY<INT>"
    )
    return aggregate(
        _find_duplicate_occurrences(candidates),
        ["document"],
        lines="flatten(collect_set(lines))",
    )


def _find_duplicate_occurrences(candidates: DataFrame) -> DataFrame:
    """Return the rows whose key also occurs in a document with a smaller id.

    Ranks in two stages to avoid skew: first within each salted key, then across the top-ranked rows of each salt.
    This keeps the rows of a very common line from all landing in one task.
    """
    rank = "rank() OVER (PARTITION BY {} ORDER BY document.doc_id NULLS LAST)"
    salted = derive(
        candidates,
        salt=f"pmod(xxhash64(document.doc_id), {get_salt_count(candidates)})",
    )
    ranked = derive(salted, beaten=rank.format("key, salt") + " > 1")
    # Known duplicates no longer need their key, so drop it and distribute them by document in the second stage.
    rekeyed = derive(
        ranked, key="IF(beaten, NULL, key)", salt="IF(beaten, xxhash64(document), NULL)"
    )
    return derive(rekeyed, beaten=f"beaten OR {rank.format('key, salt')} > 1").filter(
        "beaten"
    )


def dedup_lines(
    docs: DataFrame,
    min_chars: int = 10,
    max_filter_bytes: int = bloom.MAX_FILTER_BYTES,
    counts: bool = True,
) -> DataFrame:
    """Drop lines whose key occurs in multiple documents, keeping them only in the one with the smallest ``doc_id``.

    A line's key is the line with surrounding ASCII whitespace stripped and A-Z lowercased. Lines whose key has fewer
    than ``min_chars`` code points are always kept. Returns every row with its remaining ``text``. ``counts`` adds
    ``n_lines`` (before deduplication) and ``n_dropped``, replacing columns of the same names. All other columns are
    preserved.

    Bloom filters over the key hashes select candidate duplicates, and documents without candidates are never
    shuffled. The filter size never affects the result.

    Null text is treated as one empty line, texts are never truncated, and a text becomes empty if all its lines are
    dropped. Rows that share an id count as one document, null ids sort last, and empty input returns no rows.
    """
    bloom_filter = _build_candidate_filter(docs, min_chars, max_filter_bytes)

    @arrow_udf("boolean")
    def has_candidates(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.isin(
                np.arange(len(texts)),
                _extract_candidate_lines(texts, bloom_filter.value, min_chars)[0],
            )
        )

    text, rows = "coalesce(row.text, '')", keyed(docs)
    is_candidate = has_candidates(expr(text))
    removals = _find_lines_to_remove(
        select(docs, document=DOCUMENT_KEY, text=TEXT), bloom_filter, min_chars
    )
    with_removals = union_all(
        [
            rows.filter(is_candidate).join(removals, "document", "left"),
            rows.filter(~is_candidate),
        ]
    )

    remaining_lines = "transform(array_except(sequence(0, size(all_lines) - 1), lines), number -> all_lines[number])"
    deduped_text = let(
        "all_lines", f"split({text}, '\\n')", f"array_join({remaining_lines}, '\\n')"
    )
    row = col("row").withField(
        "text", expr(f"IF(lines IS NULL, {text}, {deduped_text})")
    )
    if counts:
        row = row.withField("n_lines", expr(line_count(text)))
        row = row.withField(
            "n_dropped", expr("CAST(IF(lines IS NULL, 0, size(lines)) AS BIGINT)")
        )
    return with_removals.select(row.alias("row")).select("row.*")
