"""Find all maximal-scoring segments of a score sequence in linear time (Ruzzo and Tompa, 1999)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Segment(NamedTuple):
    """An inclusive index range, with the cumulative score before (`low`) and after (`high`) it."""

    first: int
    last: int
    low: float
    high: float

    @property
    def score(self) -> float:
        """The sum of the scores in the segment."""
        return self.high - self.low


def maximal_segments(scores: np.ndarray) -> list[Segment]:
    """Return all maximal-scoring segments, ordered from left to right.

    These are the highest-scoring segment and, recursively, those to its left and right. Ties go to
    the shorter segment. Only positive scores are visited.
    """
    prefix_sums = np.concatenate([[0], np.cumsum(scores)])
    positive_idx = np.flatnonzero(scores > 0)
    segments: list[Segment] = []
    # Skip pointers for the search: each segment's nearest predecessor with a smaller `low`.
    prev_lower: list[int] = []
    for i, low, high in zip(
        positive_idx.tolist(),
        prefix_sums[positive_idx].tolist(),
        prefix_sums[positive_idx + 1].tolist(),
    ):
        first, j = i, len(segments) - 1
        while True:
            while j >= 0 and segments[j].low >= low:
                j = prev_lower[j]
            if j < 0 or segments[j].high >= high:
                break
            first = segments[j].first
            low = segments[j].low
            predecessor = prev_lower[j]
            del segments[j:], prev_lower[j:]
            j = predecessor
        segments.append(Segment(first, i, low, high))
        prev_lower.append(j)
    return segments
