"""Numpy helpers for tasks. A ragged array is its flat values and the offsets of its rows."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

# Up to this size, a hash table is kept mostly empty.
SPARSE_SLOTS = 30_000


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble integers into 64 random-looking bits each. Different values stay different."""
    mixed = values.astype(np.uint64)
    mixed += GOLDEN_GAMMA
    mixed ^= mixed >> 30
    mixed *= MIX_MULTIPLIER_1
    mixed ^= mixed >> 27
    mixed *= MIX_MULTIPLIER_2
    mixed ^= mixed >> 31
    return mixed


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where rows of these sizes start, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """The row of each value."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """The concatenation of `arange(start, start + size)` for all rows."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each row of integers or booleans; 0 for an empty row."""
    sums = np.zeros(len(offsets) - 1, np.int64)
    filled = np.diff(offsets) > 0
    sums[filled] = np.add.reduceat(values, offsets[:-1][filled], dtype=np.int64)
    return sums


def group_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Whether each position is the first, or differs from the one before it in any column."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def group_starts_and_sizes(is_head: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and the size of each group, given which positions begin one."""
    heads = np.flatnonzero(is_head)
    return heads, np.diff(heads, append=len(is_head))


def row_start_mask(offsets: np.ndarray) -> np.ndarray:
    """Whether each value is the first of its row."""
    is_head = np.zeros(offsets[-1] + 1, bool)
    is_head[offsets] = True
    return is_head[:-1]


def true_runs(flags: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and ends of the maximal runs of true flags. No run leaves its row."""
    edge = np.append(group_start_mask(flags) | row_start_mask(offsets), True)
    return np.flatnonzero(edge[:-1] & flags), np.flatnonzero(edge[1:] & flags) + 1


def distinct_per_row(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Each row sorted and without repeats, as a new ragged array."""
    values = values.copy()
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_new = group_start_mask(values) | row_start_mask(offsets)
    return values[is_new], sizes_to_offsets(row_sums(is_new, offsets))


def iter_batch_ranges(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of rows, each within `limit` in total but for its last row."""
    heads = np.flatnonzero(group_start_mask(sizes_to_offsets(sizes)[:-1] // limit))
    return pairwise([*heads.tolist(), len(sizes)])


class HashLookup:
    """A hash table over `keys`, which are 64-bit hashes themselves and may repeat."""

    def __init__(self, keys: np.ndarray) -> None:
        # A small table gets many empty slots, so that most misses end at the first look.
        wanted = max(len(keys), min(16 * len(keys), SPARSE_SLOTS))
        self._mask = (1 << wanted.bit_length()) - 1
        slots = keys.view(np.int64) & self._mask
        self._order = np.argsort(slots, kind="stable").astype(np.int32)
        self._keys = keys[self._order]
        self._starts = sizes_to_offsets(
            np.bincount(slots, minlength=self._mask + 1)
        ).astype(np.int32)
        self._is_used = np.diff(self._starts) > 0

    def matches(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of an index into `hashes` and an index into `keys` with equal values."""
        slots = hashes.view(np.int64) & self._mask
        asked = np.flatnonzero(self._is_used[slots])
        first = self._starts[slots[asked]]
        counts = self._starts[slots[asked] + 1] - first
        asked = np.repeat(asked, counts)
        entries = concat_ranges(first, counts)
        equal = hashes[asked] == self._keys[entries]
        return asked[equal], self._order[entries[equal]]
