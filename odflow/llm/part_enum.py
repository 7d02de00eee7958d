"""PartEnum signatures (Arasu, Ganti and Kaushik, 2006) for exact set-similarity joins.

Sets of similar size with a high Jaccard similarity have a small Hamming distance. For each size
band, the feature domain is hash-partitioned into *groups*, and each group into `parts`. A signature
hashes a set's features in one subset of a group's parts, and all subsets that leave out `omitted`
parts are enumerated. Two sets with at most `omitted` differences in a group share a signature for
that group, and each band has enough groups to guarantee such a group for every similar pair.

Extra groups allow prefix filtering, which drops a set's most frequent signatures (those of
boilerplate and empty parts). With signatures ordered by ascending frequency, two similar sets must
share one before their mismatches imply more than the maximum Hamming distance. Each set needs only
that *prefix*.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations
from typing import NamedTuple

import numpy as np

from odflow.llm.arrays import (
    group_start_mask,
    group_starts_and_sizes,
    mix64,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
)

# Upper bound on the number of features in any string that Spark can store.
MAX_SET_SIZE = 1 << 31
MIN_BAND_RATIO = Fraction(3, 2)
# Extra groups: a fraction of the required count, plus a multiple of its square root to allow for
# random variation in small sets.
SPARE_SHARE, SPARE_ROOTS = 0.1, 2


class Signatures(NamedTuple):
    """Parallel arrays of each signature's set index (`row`), `role`, `group` and hash `value`.

    A pair is matched in the band of its smaller set, so a set can take part in two bands. `role`
    encodes the size and band: `2 * size` in the set's own band, `2 * size + 1` in the band below.
    """

    row: np.ndarray
    role: np.ndarray
    group: np.ndarray
    value: np.ndarray


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme for pairs with a Jaccard similarity of at least `threshold`."""

    threshold: Fraction
    parts: int = 3
    omitted: int = 1

    def signatures(self, features: np.ndarray, offsets: np.ndarray) -> Signatures:
        """Compute signatures for a ragged array of sets of 64-bit hashes, skipping empty sets."""
        sizes = np.diff(offsets)
        limits = self._band_limits()
        min_match_size = -(
            -sizes * self.threshold.numerator // self.threshold.denominator
        )
        own_band_rows = np.flatnonzero(sizes)
        lower_band_rows = np.flatnonzero(
            limits.searchsorted(min_match_size) < limits.searchsorted(sizes)
        )
        row = np.concatenate([own_band_rows, lower_band_rows])
        role = 2 * sizes[row] + (np.arange(len(row)) >= len(own_band_rows))
        band, n_groups, _ = self._band(role)

        members = features[concat_ranges(offsets[row], sizes[row])]
        n_buckets = n_groups * self.parts
        bucket = (members >> 33).view(np.int64) * np.repeat(n_buckets, sizes[row]) >> 31
        part_hashes = np.zeros(n_buckets.sum(), np.uint64)
        np.add.at(
            part_hashes,
            bucket + np.repeat(sizes_to_offsets(n_buckets)[:-1], sizes[row]),
            members,
        )
        part_hashes = part_hashes.reshape(-1, self.parts)

        parent = parent_indices(n_groups)
        group = concat_ranges(0, n_groups)
        subsets = list(combinations(range(self.parts), self.parts - self.omitted))
        seeds = (band[parent] << 32 | group) * len(subsets)
        values = [
            mix64(
                sum(part_hashes[:, part] for part in subset) + mix64(seeds + subset_idx)
            )
            for subset_idx, subset in enumerate(subsets)
        ]
        metadata = (
            np.repeat(column, len(subsets))
            for column in (row[parent], role[parent], group)
        )
        return Signatures(*metadata, np.column_stack(values).ravel())

    def prefixes(
        self,
        set_id: np.ndarray,
        role: np.ndarray,
        group: np.ndarray,
        frequency: np.ndarray,
    ) -> np.ndarray:
        """Return the indices of the signatures that pass the prefix filter.

        The input is every signature that each set shares with another set, and `set_id` identifies
        each signature's set. `frequency` may be any number that is the same for equal signatures.
        A set that shares too few signatures to have a match gets no prefix.
        """
        order = np.lexsort((role, set_id))
        starts, counts = group_starts_and_sizes(
            group_start_mask(set_id[order], role[order])
        )
        _, n_groups, max_distance = self._band(role[order[starts]])
        # With no shared signatures, each group has at least `omitted + 1` differences. Shared
        # signatures must reduce that lower bound by `excess` for a match to be possible.
        excess = (self.omitted + 1) * n_groups - max_distance
        reduction_table = self._savings()
        is_candidate = counts * reduction_table.max() >= excess
        order = order[np.repeat(is_candidate, counts)]
        counts = counts[is_candidate]
        excess = excess[is_candidate]
        parent = parent_indices(counts)

        order = order[np.lexsort((-frequency[order], parent))]
        by_group = np.argsort(parent << 32 | group[order], kind="stable")
        _, group_sizes = group_starts_and_sizes(
            group_start_mask(parent, group[order][by_group])
        )
        reductions = np.empty(len(order), np.int64)
        reductions[by_group] = reduction_table.take(
            concat_ranges(0, group_sizes), mode="clip"
        )
        cumulative = sizes_to_offsets(reductions)
        tie_starts, n_tied = group_starts_and_sizes(
            group_start_mask(parent, frequency[order])
        )
        # Total reduction from a signature and all others in its set that are at least as frequent.
        max_reduction = (
            np.repeat(cumulative[tie_starts + n_tied], n_tied)
            - cumulative[sizes_to_offsets(counts)[parent]]
        )
        return order[max_reduction >= excess[parent]]

    def _band_limits(self) -> np.ndarray:
        """Return the maximum set size of each band. Matching sets are at most one band apart."""
        ratio = max(1 / self.threshold**2, MIN_BAND_RATIO)
        limits = [1]
        while limits[-1] < MAX_SET_SIZE:
            limits.append(min(math.ceil(limits[-1] * ratio), MAX_SET_SIZE))
        return np.array(limits)

    def _band(self, role: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each role's band, group count and maximum Hamming distance to a matching set."""
        num = self.threshold.numerator
        denom = self.threshold.denominator
        limits, (sizes, is_lower_band) = self._band_limits(), np.divmod(role, 2)
        band = limits.searchsorted(sizes) - is_lower_band
        min_groups = limits * (denom - num) // num // (self.omitted + 1) + 1
        n_groups = min_groups + np.ceil(
            SPARE_SHARE * min_groups + SPARE_ROOTS * np.sqrt(min_groups)
        )
        max_match_size = np.where(is_lower_band, limits[band], sizes * denom // num)
        max_distance = (sizes + max_match_size) * (denom - num) // (denom + num)
        return band, n_groups.astype(np.int64)[band], max_distance

    def _savings(self) -> np.ndarray:
        """Return how much each successive shared signature reduces a group's minimum distance."""
        distances = range(self.omitted + 1)
        min_shared = [math.comb(self.parts - n, self.omitted - n) for n in distances]
        lower_bounds = [
            sum(required > shared for required in min_shared)
            for shared in range(min_shared[0] + 1)
        ]
        return -np.diff(lower_bounds)
