"""Word indexing and sliding-window hashing for a few megabytes of text within a single task."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
from xxhash import xxh3_128_digest

from moatlog.llm.tasks import byte_view, from_byte_view, lengths_to_offsets

_IS_WORD_BYTE = np.array([byte not in b" \t\n\x0b\x0c\r" for byte in range(256)])
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST_MIX, _SECOND_MIX = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def half_window_length(length: int) -> int:
    """Return the length of the two halves of a window of ``length`` words. They overlap if ``length`` is odd."""
    return (length + 1) // 2


def _window_hashes(word_hashes: np.ndarray, length: int) -> np.ndarray:
    if length == 1:
        return word_hashes
    half_hashes = _window_hashes(word_hashes, half_window_length(length))
    shift = length - half_window_length(length)
    mixed = half_hashes[:-shift] * _GOLDEN + half_hashes[shift:]
    for bits, multiplier in ((30, _FIRST_MIX), (27, _SECOND_MIX)):
        mixed ^= mixed >> bits
        mixed *= multiplier
    return mixed ^ mixed >> 31


class WordIndex:
    """Index of the words in a batch of texts, numbered consecutively. Each text must have one space appended.

    Attributes:
        counts: The number of words in each text.
        text_of: The index of the text that contains each word.
    """

    def __init__(self, texts: pa.Array):
        self._data, self._text_bounds = byte_view(texts)
        boundaries = np.flatnonzero(
            np.diff(_IS_WORD_BYTE[self._data], prepend=False)
        ).astype(np.int32)
        self._starts = boundaries[::2]
        self._ends = boundaries[1::2]
        self._bounds = np.searchsorted(self._starts, self._text_bounds)
        self.counts = np.diff(self._bounds)
        self.text_of = np.repeat(np.arange(len(texts), dtype=np.int32), self.counts)

    def __len__(self) -> int:
        return len(self._starts)

    @cached_property
    def _vocabulary(self) -> tuple[np.ndarray, np.ndarray]:
        """Two independent 64-bit hashes per distinct word, and the vocabulary index of the word at each position."""
        words = from_byte_view(
            self._data[_IS_WORD_BYTE[self._data]],
            lengths_to_offsets(self._ends - self._starts),
        )
        encoded = words.dictionary_encode()
        digests = b"".join(map(xxh3_128_digest, encoded.dictionary.to_pylist()))
        return (
            np.frombuffer(digests, "<u8").reshape(-1, 2).T,
            encoded.indices.to_numpy(),
        )

    def window_hashes(self, length: int, hash_index: int) -> np.ndarray:
        """Hash every window of ``length`` words, even across texts. ``hash_index`` (0 or 1) selects the word hash."""
        hashes, word_ids = self._vocabulary
        return _window_hashes(hashes[hash_index][word_ids], length)

    def opens_window(self, length: int) -> np.ndarray:
        """Return a mask of the words that start a window of ``length`` words within a single text."""
        return np.arange(length, len(self) + length) <= self._bounds[1:][self.text_of]

    def cut_out(
        self, window_starts: np.ndarray, length: int
    ) -> tuple[pa.Array, pa.Array, np.ndarray]:
        """Remove the windows at the ascending ``window_starts``, including each word's trailing whitespace.

        Returns, per text, the remaining text, the removed spans as ``start`` and ``end`` word offsets, and the
        number of words removed.
        """
        starts_span = np.diff(window_starts, prepend=-length - 1) > length
        starts_span |= np.diff(self.text_of[window_starts], prepend=-1) > 0
        start = window_starts[starts_span]
        end = window_starts[np.roll(starts_span, -1)] + length
        text_ids = self.text_of[start]
        padding_offsets = self._text_bounds[1:] - 1

        deltas = np.zeros(len(self._data), np.int8)
        deltas[self._starts[start]] = 1
        byte_ends = np.minimum(
            np.append(self._starts, len(self._data))[end], padding_offsets[text_ids]
        )
        deltas[byte_ends] = -1
        keep_mask = np.cumsum(deltas, dtype=np.int8) == 0
        keep_mask[padding_offsets] = False

        def sum_per_text(weights: np.ndarray | None) -> np.ndarray:
            return np.bincount(text_ids, weights, len(self.counts)).astype(np.int64)

        sizes = (
            np.diff(self._text_bounds)
            - 1
            - sum_per_text(byte_ends - self._starts[start])
        )
        spans = pa.StructArray.from_arrays(
            [start - self._bounds[text_ids], end - self._bounds[text_ids]],
            ["start", "end"],
        )
        return (
            from_byte_view(self._data[keep_mask], lengths_to_offsets(sizes)).view(
                pa.string()
            ),
            pa.ListArray.from_arrays(lengths_to_offsets(sum_per_text(None)), spans),
            sum_per_text(end - start),
        )
