"""Detect candidate duplicate hashes with a pair of blocked Bloom filters.

One filter holds the bits set at least once, the other those set at least twice. Pairs can be merged in any
order. All bits for a hash fall in a single 64-bit word, so each task shuffles only the words it updated.

The pair grows with the corpus, so it is range-partitioned and each range exists only in the task that merges it.
The seen-twice filter is sparse and is OR-folded into a filter of bounded size, whose fill ratio depends on the
number of duplicate hashes and very little on the unique ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from moatlog.llm.tasks import map_texts, run_starts
from moatlog.operators.frames import aggregate

BITS_PER_HASH = 4
# Sized so that a unique hash shares a bit with another hash with a probability of about 0.1%.
WORDS_PER_HASH = 256
MAX_FILTER_BYTES = 128 * 2**20

_HASHES_PER_MERGED_WORD = 8
_MIN_RANGES = 1024
_HASHES_PER_RANGE = 2**20


def _locate_bits(hashes: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and bit mask for each unsigned 64-bit hash."""
    masks = np.zeros_like(hashes)
    for bit in range(BITS_PER_HASH):
        masks |= np.uint64(1) << (hashes >> 6 * bit & 63)
    # The mask uses the low bits, so take the word index from the high bytes, using as many bits as the size requires.
    return (hashes.byteswap() % n_words).astype(np.int64), masks.view(np.int64)


def might_contain(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    positions, masks = _locate_bits(hashes, len(words))
    return words[positions] & masks == masks


def _merge_words(
    positions: np.ndarray, seen_once: np.ndarray, seen_twice: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge words with the same position by pairwise reduction, halving their number in each pass."""
    order = np.argsort(positions)
    positions = positions[order]
    seen_once = seen_once[order]
    seen_twice = seen_twice[order]
    while len(starts := run_starts(positions)) < len(positions):
        is_odd = (
            np.arange(len(positions))
            - np.repeat(starts, np.diff(starts, append=len(positions)))
        ) % 2 == 1
        prev_idx = np.flatnonzero(is_odd) - 1
        seen_twice[prev_idx] |= (
            seen_twice[is_odd] | seen_once[is_odd] & seen_once[prev_idx]
        )
        seen_once[prev_idx] |= seen_once[is_odd]
        positions = positions[~is_odd]
        seen_once = seen_once[~is_odd]
        seen_twice = seen_twice[~is_odd]
    return positions, seen_once, seen_twice


def _merge_word_batches(
    batches: Iterator[tuple[np.ndarray, ...]],
) -> tuple[np.ndarray, ...]:
    """Merge batches of words. New words are buffered until they outnumber the merged ones, bounding memory and work."""
    buffer = [np.zeros((3, 0), np.int64)]
    n_pending = 0
    for batch in batches:
        buffer.append(batch)
        if (n_pending := n_pending + len(batch[0])) > len(buffer[0][0]):
            buffer = [_merge_words(*map(np.concatenate, zip(*buffer)))]
            n_pending = 0
    return _merge_words(*map(np.concatenate, zip(*buffer))) if n_pending else buffer[0]


def build_duplicate_filter(
    texts_df: DataFrame,
    hash_fn: Callable[[pa.Array], np.ndarray],
    n_hashes: int,
    max_bytes: int = MAX_FILTER_BYTES,
) -> np.ndarray:
    """Build the seen-twice Bloom filter over the hashes of the ``text`` column and return its words.

    ``n_hashes`` is the estimated number of hashes. Capping the filter at ``max_bytes`` raises the false positive
    rate but never causes false negatives.
    """
    n_folded_words = max(1, min(n_hashes // _HASHES_PER_MERGED_WORD, max_bytes // 8))
    # Use a multiple of the folded size so that a hash's word in the full filter maps to its word in the folded one.
    n_words = n_folded_words * (n_hashes * WORDS_PER_HASH // n_folded_words + 1)
    words_per_range = -(-n_words // max(_MIN_RANGES, n_hashes // _HASHES_PER_RANGE))

    def build_partial_filter(batch: pa.RecordBatch) -> dict:
        positions, masks = _locate_bits(hash_fn(batch["text"]), n_words)
        positions, seen_once, seen_twice = _merge_words(
            positions, masks, np.zeros_like(masks)
        )
        range_ids, offsets = np.divmod(positions, words_per_range)
        bounds = np.append(run_starts(range_ids), len(range_ids))
        columns = {
            "positions": offsets.astype(np.int32),
            "once": seen_once,
            "twice": seen_twice,
        }
        return {
            "range": range_ids[bounds[:-1]],
            **{
                name: pa.ListArray.from_arrays(bounds, columns[name])
                for name in columns
            },
        }

    def merge_range(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        positions, _, seen_twice = _merge_word_batches(
            tuple(
                batch[name].flatten().to_numpy()
                for name in ("positions", "once", "twice")
            )
            for batch in batches
        )
        folded_positions = (
            key[0].as_py() * words_per_range + positions[seen_twice != 0]
        ) % n_folded_words
        yield pa.RecordBatch.from_pydict(
            {
                "position": folded_positions.astype(np.int32),
                "word": seen_twice[seen_twice != 0],
            }
        )

    partial_filters_df = map_texts(
        texts_df,
        build_partial_filter,
        "range BIGINT, positions ARRAY<INT>, once ARRAY<BIGINT>, twice ARRAY<BIGINT>",
    )
    folded_df = partial_filters_df.groupBy("range").applyInArrow(
        merge_range, "position INT, word BIGINT"
    )
    nonzero_words = aggregate(folded_df, ["position"], word="bit_or(word)").toArrow()
    words = np.zeros(n_folded_words, np.int64)
    words[nonzero_words["position"].to_numpy()] = nonzero_words["word"].to_numpy()
    return words
