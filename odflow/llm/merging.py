"""Vectorized byte-pair encoding (BPE) merges over ragged NumPy arrays."""

from __future__ import annotations

import numpy as np

from odflow.llm.arrays import (
    group_start_mask,
    group_starts_and_sizes,
    sizes_to_offsets,
    parent_indices,
)

NO_MERGE = np.iinfo(np.int32).max


class MergeTable:
    """BPE merge rules in rank order: adjacent ids `left` and `right` are replaced by `merged`."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray) -> None:
        creation_rank = np.full(np.max([left, right, merged], initial=0) + 1, -1)
        np.maximum.at(creation_rank, merged, np.arange(len(merged)))
        if np.any(
            np.maximum(creation_rank[left], creation_rank[right])
            >= np.arange(len(merged))
        ):
            # Merging all occurrences of a pair at once would then differ from sequential merging.
            raise ValueError("a merge must rank after the merges that make its parts")
        pairs = left.astype(np.int64) << 32 | right
        order = np.argsort(pairs)
        self._pairs = np.append(pairs[order], np.iinfo(np.int64).max)
        self._ranks = np.append(order, NO_MERGE).astype(np.int32)
        self._merged = merged

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply the merges to each sequence and return the resulting symbols as a ragged array.

        Each iteration merges all occurrences of the lowest-ranked pair in each sequence. Sequences
        with no mergeable pairs leave the active set, so later iterations are cheaper.
        """
        result = symbols.copy()
        keep_mask = np.ones(len(symbols), bool)
        sequence_ids = parent_indices(np.diff(offsets))
        positions = np.arange(len(symbols))
        is_start = group_start_mask(sequence_ids)
        ranks = self._pair_ranks(result, positions, is_start, positions)
        while len(positions):
            starts, sizes = group_starts_and_sizes(is_start)
            min_ranks = np.repeat(np.minimum.reduceat(ranks, starts), sizes)
            is_active = min_ranks != NO_MERGE
            merge_idx = _drop_overlaps(np.flatnonzero(is_active & (ranks == min_ranks)))
            result[positions[merge_idx]] = self._merged[ranks[merge_idx]]
            keep_mask[positions[merge_idx + 1]] = is_active[merge_idx + 1] = False
            is_merged = np.zeros(len(positions), bool)
            is_merged[merge_idx] = True
            active = np.flatnonzero(is_active)
            positions = positions[active]
            is_start = is_start[active]
            ranks = ranks[active]
            is_merged = is_merged[active]
            stale_idx = np.flatnonzero(is_merged | np.roll(is_merged, -1))
            ranks[stale_idx] = self._pair_ranks(result, positions, is_start, stale_idx)
        counts = np.bincount(sequence_ids[keep_mask], minlength=len(offsets) - 1)
        return result[keep_mask], sizes_to_offsets(counts)

    def _pair_ranks(
        self,
        symbols: np.ndarray,
        positions: np.ndarray,
        is_start: np.ndarray,
        indices: np.ndarray,
    ) -> np.ndarray:
        """Look up the merge rank of the pair starting at each of `positions[indices]`."""
        next_idx = (indices + 1) % max(len(positions), 1)
        pairs = (
            symbols[positions[indices]].astype(np.int64) << 32
            | symbols[positions[next_idx]]
        )
        table_idx = np.searchsorted(self._pairs, pairs)
        is_mergeable = (self._pairs[table_idx] == pairs) & ~is_start[next_idx]
        return np.where(is_mergeable, self._ranks[table_idx], NO_MERGE)


def _drop_overlaps(positions: np.ndarray) -> np.ndarray:
    """Keep every other position in each consecutive run, leftmost first: `a a a` becomes `aa a`."""
    starts, sizes = group_starts_and_sizes(
        group_start_mask(positions - np.arange(len(positions)))
    )
    return positions[(np.arange(len(positions)) - np.repeat(starts, sizes)) & 1 == 0]
