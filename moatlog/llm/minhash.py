"""Document fingerprints using one-permutation MinHash, implemented in pure Spark SQL.

Each shingle is hashed once: the top bits select a bin, and each bin keeps its minimum hash (Li, Owen and Zhang,
2012). Densification fills each empty bin from the first non-empty bin in its own random probe order
(Shrivastava, 2017). Only the lowest bits of each bin are stored, and similarity estimates are corrected for
the resulting collisions (Li and König, 2010).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from moatlog.functions.sql import let
from moatlog.llm.corpus import TEXT, split_word_chunks, words

_DIRECT_PROBES = 8


@dataclass(frozen=True)
class MinHash:
    """Build hex-encoded fingerprints of ``bins`` values with ``bits`` bits each."""

    shingle_words: int = 5
    bins: int = 128
    bits: int = 8

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or self.bins < 2
            or self.bins.bit_count() != 1
            or self.bits not in (4, 8, 12, 16)
        ):
            raise ValueError(
                "shingles need a word, bins must be a power of two, and bits must be 4, 8, 12 or 16"
            )

    def fingerprint(self, text: str) -> str:
        """Return a SQL expression for the fingerprint of a non-null text."""
        chunks = split_word_chunks(text, overlap=self.shingle_words - 1)
        chunk_minima = f"transform({chunks}, run -> {self._bin_minima(self._shingle_hashes('run'))})"
        elementwise_min = "(lowest, more) -> zip_with(lowest, more, (one, other) -> least(one, other))"
        minima = let(
            "by_run",
            chunk_minima,
            f"aggregate(slice(by_run, 2, size(by_run)), by_run[0], {elementwise_min})",
        )
        # Prepend a 1 and strip it again to zero-pad each value to a fixed width.
        hex_digits = f"substring(hex(value & {2**self.bits - 1} | {2**self.bits}), 2)"
        return f"lower(array_join(transform({self._densified(minima)}, value -> {hex_digits}), ''))"

    def similarity(self, left: str, right: str) -> str:
        """Return a SQL expression that estimates Jaccard similarity (0 to 1) from two fingerprints."""
        hex_width = self.bits // 4
        collision_prob = 2.0**-self.bits
        is_match = f"substring(pair.left, at, {hex_width}) = substring(pair.right, at, {hex_width})"
        match_count = let(
            "pair",
            f"named_struct('left', CAST({left} AS BINARY), 'right', CAST({right} AS BINARY))",
            f"size(filter(sequence(1, {self.bins * hex_width}, {hex_width}), at -> {is_match}))",
        )
        return f"greatest(0D, ({match_count} / {self.bins} - {collision_prob}D) / {1 - collision_prob}D)"

    def _shingle_hashes(self, text: str) -> str:
        shingle_tokens = ", ".join(
            f"get(words, start + {offset})" for offset in range(self.shingle_words)
        )
        starts = f"sequence(0, greatest(size(words) - {self.shingle_words}, 0))"
        hashes = f"transform({starts}, start -> shiftrightunsigned(xxhash64({shingle_tokens}), 1))"
        return let("words", words(f"lower({text})"), hashes)

    def _bin_minima(self, hashes: str) -> str:
        """Return SQL for each bin's minimum 63-bit hash, or null if the bin is empty.

        Each bin's upper bound is added as a sentinel before sorting, so that empty bins are not skipped.
        """
        shift = 64 - self.bins.bit_length()
        low_mask = 2**shift - 1
        sentinels = f"sequence({low_mask}L, {2**63 - 1}L, {2**shift}L)"
        is_first_in_bin = f"at = 0 OR (hash ^ ascending[at - 1]) > {low_mask}L"
        sorted_hashes = f"sort_array(concat({hashes}, {sentinels}))"
        minima = let(
            "ascending",
            sorted_hashes,
            f"filter(ascending, (hash, at) -> {is_first_in_bin})",
        )
        return f"transform({minima}, hash -> IF(hash & {low_mask}L = {low_mask}L, NULL, hash))"

    def _densified(self, minima: str) -> str:
        """Return SQL that fills empty bins from non-empty ones.

        After a few direct probes, the remaining probe order is defined by a hash, so only non-empty bins need ranking.
        """
        probes = (
            f"minima[CAST(xxhash64(bin, {i}L) & {self.bins - 1} AS INT)]"
            for i in range(_DIRECT_PROBES)
        )
        rank_keys = (
            f"transform(filled, donor -> xxhash64(bin, donor) & {-self.bins} | donor)"
        )
        fallback = f"minima[CAST(array_min({rank_keys}) & {self.bins - 1} AS INT)]"
        densified = f"transform(minima, (own, bin) -> coalesce(own, {', '.join(probes)}, {fallback}))"
        non_empty_bins = (
            f"filter(sequence(0, {self.bins - 1}), bin -> minima[bin] IS NOT NULL)"
        )
        return let("minima", minima, let("filled", non_empty_bins, densified))


def with_fingerprint(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    text_col: str = TEXT,
    output_col: str = "fingerprint",
) -> DataFrame:
    """Add the fingerprint of ``text_col`` as ``output_col``, replacing any existing column. Requires no shuffle.

    The fingerprint depends only on the set of shingles. Text is lowercased and split on ASCII whitespace.
    A text shorter than one shingle is treated as a single shingle, and all null and blank texts get the same
    fingerprint. Very long texts are processed in chunks without truncation. Empty input returns no rows.
    """
    return docs.withColumn(
        output_col, expr(minhash.fingerprint(f"coalesce({text_col}, '')"))
    )
