"""Find and remove duplicate substrings by iteratively doubling the window length.

A window of words can be a duplicate only if both of its halves are. Short windows are therefore compared first, and
only duplicates are extended to twice their length, until no candidates remain or the target length is reached.

Documents are hash-partitioned into blocks once, and every level reuses that shuffle. At each level, a block sends
the keys of its *distinct* candidates to the buckets that own them and receives a bitmap of per-key flags. Even a
very frequent substring costs only one key per block, and neither the words nor their positions are sent to buckets.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, struct
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from moatlog.llm.corpus import DOC_ID, TEXT
from moatlog.llm.tasks import (
    byte_view,
    from_byte_view,
    lengths_to_offsets,
    run_starts,
    ship_package,
)
from moatlog.llm.word_windows import WordIndex, half_window_length
from moatlog.operators.frames import materialize, union_all

BLOCK_BYTES = 8 * 2**20
SEED_WORDS = 5

# Shared by key requests (block to bucket) and responses (bucket to block). A negative bucket marks a pass-through
# state message that records which windows the block queried.
_MESSAGE_SCHEMA = pa.schema(
    {
        "bucket": pa.int32(),
        "block": pa.int32(),
        "length": pa.int32(),
        "content": pa.binary(),
    }
)
# Hash collisions during prefiltering only add false-positive candidates, so short keys are safe.
_PREFILTER_KEY_DTYPE = np.dtype([("key", "<u4")])
_FINAL_KEY_DTYPE = np.dtype([("key", "<u4"), ("check", "<u8"), ("rank", "<i8")])


def doubling_lengths(window: int, seed_words: int = SEED_WORDS) -> list[int]:
    """Return window lengths that double from at most ``seed_words`` up to ``window``, e.g. 5, 10, 20."""
    if min(window, seed_words) < 1:
        raise ValueError("a window holds at least one word")
    return (
        [window]
        if window <= seed_words
        else [*doubling_lengths(half_window_length(window), seed_words), window]
    )


def dedup_substrings(
    docs: DataFrame,
    window: int = 20,
    seed_words: int = SEED_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every run of ``window`` words that also occurs under a smaller ``doc_id`` or earlier in the same text.

    Words are split on ASCII whitespace and compared verbatim, and all windows are evaluated against the original
    input. Returns every row with its remaining ``text``, the original ``n_words``, ``n_removed`` and the ``removed``
    word index ranges (end exclusive). These overwrite columns of the same name; all other columns are preserved.

    Doubling stops at ``window``, since duplicates of that length cover all longer ones. Windows of that length are
    considered equal if they share a bucket and a 96-bit hash. ``seed_words`` and ``block_bytes`` only affect performance.

    Null text is treated as empty, and empty input returns no rows. Each text is processed in full by a single task.
    Null ids sort last. Rows with the same id are not deduplicated against each other, so duplicate rows get
    identical results.
    """
    corpus = _BlockedCorpus(docs, block_bytes)
    answers = corpus.no_answers()
    for length in doubling_lengths(window, seed_words):
        answers = corpus.compare(
            answers, length, is_seed=length <= seed_words, deciding=length == window
        )
    columns_ddl = "text STRING, n_words BIGINT, n_removed BIGINT, removed ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"
    return corpus.conclude(
        answers, partial(_remove_duplicate_windows, window), columns_ddl
    )


def longest_repeats(
    docs: DataFrame, seed_words: int = SEED_WORDS, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Add ``longest_repeat``: the largest length ``seed_words * 2**k`` at which a window of the text occurs more
    than once in the corpus, or 0 if there is none. Its distribution is useful for choosing a window size.

    Doubling continues until no candidates remain. Edge cases are handled as in ``dedup_substrings``, except that
    the windows of duplicate rows do count as repeats.
    """
    corpus = _BlockedCorpus(docs, block_bytes)
    levels, length = [corpus.no_answers()], seed_words
    while length == seed_words or not levels[-1].isEmpty():
        levels.append(
            materialize(
                corpus.compare(
                    levels[-1], length, is_seed=length == seed_words, deciding=True
                )
            )
        )
        length *= 2
    return corpus.conclude(
        union_all(levels), _find_block_longest_repeats, "longest_repeat BIGINT"
    )


class _BlockedCorpus:
    """A corpus hash-partitioned into blocks, so that a retried task sees the same rows."""

    def __init__(self, docs: DataFrame, block_bytes: int):
        ship_package(docs.sparkSession)
        total_bytes = docs.selectExpr(
            f"coalesce(sum(octet_length({TEXT}) + 1L), 0)"
        ).first()[0]
        self._count = total_bytes // block_bytes + 1
        self._rows = docs.select(
            expr(
                f"CAST(pmod(xxhash64(doc_id, {TEXT}), {self._count}) AS INT) AS block"
            ),
            expr(f"coalesce({DOC_ID}, {2**63 - 1}) AS rank"),
            expr(f"concat({TEXT}, ' ') AS text"),
            struct("*").withField("text", lit("")).alias("row"),
        )

    def no_answers(self) -> DataFrame:
        return self._rows.sparkSession.createDataFrame(_MESSAGE_SCHEMA.empty_table())

    def compare(
        self, answers: DataFrame, length: int, is_seed: bool, deciding: bool
    ) -> DataFrame:
        """Run one level and return the bucket responses for candidate windows of ``length`` words.

        After the seed level, a window is a candidate only if ``answers`` shows that both of its halves repeat.
        ``deciding`` selects the full final keys instead of the short prefilter keys.
        """
        schema = from_arrow_schema(_MESSAGE_SCHEMA)
        requests_df = self._visit(
            answers, partial(_build_key_requests, length, is_seed, deciding), schema
        )
        return requests_df.groupBy("bucket").applyInArrow(
            lambda messages: _resolve_key_requests(messages, deciding), schema
        )

    def conclude(
        self,
        answers: DataFrame,
        block_fn: Callable[[_Block, pa.Table], dict],
        columns_ddl: str,
    ) -> DataFrame:
        """Return every row with the ``columns_ddl`` columns, which ``block_fn`` computes per block from ``answers``."""
        new_columns = StructType.fromDDL(columns_ddl)
        schema = StructType([self._rows.schema["row"], *new_columns])
        arrow_schema = to_arrow_schema(schema)

        def finalize_block(block: _Block, messages: pa.Table) -> pa.Table:
            return pa.table(
                {"row": block.rows["row"], **block_fn(block, messages)}
            ).cast(arrow_schema)

        row = col("row")
        for name in new_columns.names:
            row = row.withField(name, col(name))
        return (
            self._visit(answers, finalize_block, schema)
            .select(row.alias("row"))
            .select("row.*")
        )

    def _visit(
        self,
        answers: DataFrame,
        block_fn: Callable[[_Block, pa.Table], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        n_buckets = self._count
        cogrouped = self._rows.groupBy("block").cogroup(answers.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda rows, messages: block_fn(_Block(rows, n_buckets), messages), schema
        )


class _Block:
    """The documents of one block, sorted so that their order is independent of the shuffle."""

    def __init__(self, rows: pa.Table, n_buckets: int):
        self.rows = rows.sort_by([("rank", "ascending"), ("text", "ascending")])
        self.words = WordIndex(self.rows["text"].combine_chunks())
        self.ranks = self.rows["rank"].to_numpy()
        self.n_buckets = n_buckets


class _CandidateWindows:
    """A block's candidate windows of one length, sorted by bucket and hash so that equal windows are contiguous.

    Attributes:
        starts: Start position of each window. If ``deciding``, equal windows keep their order within the block.
        sizes: Occurrence count of each distinct window.
        buckets: Bucket of each distinct window.
        keys: Key record sent to the bucket for each distinct window.
    """

    def __init__(self, block: _Block, length: int, chosen: np.ndarray, deciding: bool):
        starts = np.flatnonzero(chosen)
        hashes = block.words.window_hashes(length, 0)[starts]
        bucketed_keys = (hashes >> 32) % np.uint64(
            block.n_buckets
        ) << 32 | hashes & 0xFFFFFFFF
        check_hashes = (
            [block.words.window_hashes(length, 1)[starts]] if deciding else []
        )
        order, group_starts = _sort_and_group([bucketed_keys, *check_hashes])
        distinct_indices = order[group_starts]

        self.starts = starts[order]
        self.sizes = np.diff(group_starts, append=len(order))
        self.buckets = (bucketed_keys[distinct_indices] >> 32).astype(np.int32)
        self.keys = np.empty(
            len(group_starts), _FINAL_KEY_DTYPE if deciding else _PREFILTER_KEY_DTYPE
        )
        self.keys["key"] = bucketed_keys[distinct_indices]
        if deciding:
            self.keys["check"] = check_hashes[0][distinct_indices]
            self.keys["rank"] = block.ranks[
                block.words.text_of[starts[distinct_indices]]
            ]

    @property
    def keys_per_bucket(self) -> np.ndarray:
        return np.diff(run_starts(self.buckets), append=len(self.buckets))


class _LevelState:
    """Decoded bucket responses for a block's windows of one ``length``."""

    def __init__(self, block: _Block, answers: pa.Table):
        payload, offsets = byte_view(
            answers.sort_by("bucket")["content"].combine_chunks()
        )
        deciding = payload[0]
        candidate_bitmap = payload[1 : offsets[1]]
        responses = payload[offsets[1] :]
        self.length = answers["length"][0].as_py()
        self._block = block
        self._windows = _CandidateWindows(
            block, self.length, np.unpackbits(candidate_bitmap), deciding
        )
        bit_positions, _ = _padded_bit_positions(
            self._windows.keys_per_bucket * (1 + deciding)
        )
        self._flags = (
            np.unpackbits(responses)
            .view(bool)[bit_positions]
            .reshape(-1, 1 + deciding)
            .T
        )

    def repeated(self) -> np.ndarray:
        """Return the start positions of windows that occur more than once in the corpus."""
        windows = self._windows
        return windows.starts[
            np.repeat(self._flags[0] | (windows.sizes > 1), windows.sizes)
        ]

    def later(self) -> np.ndarray:
        """Return the start positions of windows that also occur under a smaller id in any block, or earlier in their text."""
        windows = self._windows
        doc_indices = self._block.words.text_of[windows.starts]
        seen_in_same_doc = np.diff(doc_indices, prepend=-1) == 0
        seen_in_same_doc[lengths_to_offsets(windows.sizes)[:-1]] = False
        seen_in_earlier_doc = self._block.ranks[doc_indices] > np.repeat(
            windows.keys["rank"], windows.sizes
        )
        return np.sort(
            windows.starts[
                np.repeat(self._flags[1], windows.sizes)
                | seen_in_earlier_doc
                | seen_in_same_doc
            ]
        )


def _build_key_requests(
    length: int, is_seed: bool, deciding: bool, block: _Block, answers: pa.Table
) -> pa.Table:
    is_candidate = block.words.opens_window(length)
    if not is_seed:
        is_repeated = np.zeros(len(is_candidate) + length, bool)
        shift = 0
        if answers.num_rows:
            prev_level = _LevelState(block, answers)
            is_repeated[prev_level.repeated()], shift = True, length - prev_level.length
        is_candidate &= (
            is_repeated[: len(is_candidate)]
            & is_repeated[shift : shift + len(is_candidate)]
        )
    if not is_candidate.any():
        return _MESSAGE_SCHEMA.empty_table()

    windows = _CandidateWindows(block, length, is_candidate, deciding)
    block_id = block.rows["block"][0].as_py()
    state_payload = np.append(np.uint8(deciding), np.packbits(is_candidate))
    payload_sizes = [
        len(state_payload),
        *(windows.keys_per_bucket * windows.keys.itemsize),
    ]
    columns = {
        "bucket": np.append(-1 - block_id, np.unique(windows.buckets)),
        "block": np.full(len(payload_sizes), block_id),
        "length": np.full(len(payload_sizes), length),
        "content": from_byte_view(
            np.append(state_payload, windows.keys.view(np.uint8)),
            lengths_to_offsets(payload_sizes),
        ),
    }
    return pa.table(columns, _MESSAGE_SCHEMA)


def _resolve_key_requests(messages: pa.Table, deciding: bool) -> pa.Table:
    """Flag each key that another block also sent and, if ``deciding``, each that another block has under a smaller id."""
    if messages["bucket"][0].as_py() < 0:
        return messages
    payload, offsets = byte_view(messages["content"].combine_chunks())
    keys = payload.view(_FINAL_KEY_DTYPE if deciding else _PREFILTER_KEY_DTYPE)
    order, group_starts = _sort_and_group([keys[name] for name in keys.dtype.names[:2]])
    group_sizes = np.diff(group_starts, append=len(order))

    flags = np.empty((len(keys), 1 + deciding), bool)
    flags[order, 0] = np.repeat(group_sizes > 1, group_sizes)
    if deciding:
        ranks = keys["rank"][order]
        flags[order, 1] = ranks > np.repeat(
            np.minimum.reduceat(ranks, group_starts), group_sizes
        )
    bit_positions, byte_offsets = _padded_bit_positions(
        np.diff(offsets) // keys.itemsize * flags.shape[1]
    )
    bits = np.zeros(8 * byte_offsets[-1], bool)
    bits[bit_positions] = flags.ravel()
    return messages.drop_columns("content").append_column(
        "content", from_byte_view(np.packbits(bits), byte_offsets)
    )


def _remove_duplicate_windows(window: int, block: _Block, answers: pa.Table) -> dict:
    duplicate_starts = (
        _LevelState(block, answers).later()
        if answers.num_rows
        else np.empty(0, np.int64)
    )
    texts, removed, n_removed = block.words.cut_out(duplicate_starts, window)
    return {
        "text": texts,
        "n_words": block.words.counts,
        "n_removed": n_removed,
        "removed": removed,
    }


def _find_block_longest_repeats(block: _Block, answers: pa.Table) -> dict:
    longest = np.zeros(block.rows.num_rows, np.int64)
    for length in sorted(answers["length"].unique().to_pylist()):
        longest[
            block.words.text_of[
                _LevelState(
                    block, answers.filter(pc.field("length") == length)
                ).repeated()
            ]
        ] = length
    return {"longest_repeat": longest}


def _sort_and_group(keys: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort by ``keys`` (stable for multiple keys) and the start offset of each equal-key group."""
    order = np.argsort(keys[0]) if len(keys) == 1 else np.lexsort(keys[::-1])
    is_boundary = np.logical_or.reduce([np.diff(key[order]) != 0 for key in keys])
    return order, np.flatnonzero(np.append(True, is_boundary))


def _padded_bit_positions(bit_counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bit positions and byte offsets of consecutive messages after padding each to a byte boundary."""
    byte_offsets = lengths_to_offsets(-(-bit_counts // 8))
    shifts = (
        8 * byte_offsets[:-1].astype(np.int64) - lengths_to_offsets(bit_counts)[:-1]
    )
    return np.arange(bit_counts.sum()) + np.repeat(shifts, bit_counts), byte_offsets
