"""Vectorized hash tables for non-negative integers, reused for the lifetime of a task.

A corpus has one n-gram per byte, and Arrow's kernels would rebuild their hash tables for every slice of text.
"""

from __future__ import annotations

import numpy as np

_EMPTY_SLOT = -1
# Fibonacci hashing constant: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def _hash_to_slots(values: np.ndarray, bits: int, level: int = 1) -> np.ndarray:
    hashes = values.view(np.uint64) * np.uint64(pow(_HASH_MULTIPLIER, level, 2**64))
    hashes >>= 64 - bits
    return hashes.view(np.int64)


class IntegerIndex:
    """A hash index over distinct ``keys``. Lookups are fastest for the earliest keys.

    On a collision, the first key takes the slot and the others go to a smaller overflow table at the next level.
    """

    def __init__(self, keys: np.ndarray, level: int = 1):
        self._keys = np.append(keys, _EMPTY_SLOT)
        self._bits = len(keys).bit_length() + 1
        self._level = level
        slots, first_idx = np.unique(
            _hash_to_slots(keys, self._bits, level), return_index=True
        )
        self._table = np.full(2**self._bits, len(keys), np.int32)
        self._table[slots] = first_idx
        self._losers = np.delete(np.arange(len(keys) + 1), first_idx)
        self._overflow = (
            IntegerIndex(keys[self._losers[:-1]], level + 1)
            if len(first_idx) < len(keys)
            else None
        )

    def find(self, values: np.ndarray) -> np.ndarray:
        """Return each value's position in ``keys``, or ``len(keys)`` if it is not found."""
        positions = self._table.take(
            _hash_to_slots(values, self._bits, self._level)
        ).astype(np.int64)
        misses = np.flatnonzero(self._keys.take(positions) != values)
        positions[misses] = self._losers[
            self._overflow.find(values[misses]) if self._overflow else -1
        ]
        return positions


class IntegerCounter:
    """A fixed-size counter with ``2^bits`` slots. A value takes the first free slot it probes and is never evicted."""

    def __init__(self, bits: int):
        self._bits = bits
        self._keys = np.full(2**bits, _EMPTY_SLOT)
        self._counts = np.zeros(2**bits, np.int64)

    def add(self, values: np.ndarray) -> np.ndarray:
        """Count the values, and return those left uncounted because both of their slots hold other keys."""
        for level in (1, 2):
            slots = _hash_to_slots(values, self._bits, level)
            misses = np.flatnonzero(self._keys.take(slots) != values)
            inserts = misses[self._keys[slots[misses]] == _EMPTY_SLOT]
            self._keys[slots[inserts]] = values[inserts]
            collisions = misses[self._keys[slots[misses]] != values[misses]]
            np.add.at(self._counts, slots, 1)
            np.subtract.at(self._counts, slots[collisions], 1)
            values = values[collisions]
        return values

    def totals(self) -> tuple[np.ndarray, np.ndarray]:
        occupied = np.flatnonzero(self._counts)
        return self._keys[occupied], self._counts[occupied]
