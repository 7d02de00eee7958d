"""Depth-limited suffix sorting by bucket-pointer refinement (Schürmann and Stoye, 2007).

Suffixes are initially bucketed by their first `Q` bytes. Each has a bucket pointer: the start index
of its bucket in the suffix array. A bucket whose suffixes share a k-byte prefix is sorted by the
pointers of the suffixes that start k bytes later, and split where those pointers differ.
Pointers are updated in place, so each refinement builds on all previous ones.
"""

from __future__ import annotations

import numpy as np

from odflow.llm.arrays import group_start_mask, group_starts_and_sizes
from odflow.llm.texts import Texts

Q = 5


def repeated_suffixes(texts: Texts, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffixes that share a `depth`-byte prefix with another, and their pointers.

    Suffixes are returned in suffix-array order, and those with equal prefixes have equal pointers.
    A suffix never extends past the end of its text.
    """
    lengths = np.repeat(texts.offsets[1:], np.diff(texts.offsets)) - np.arange(
        len(texts.data)
    )
    q = min(Q, depth)
    suffixes = np.flatnonzero(lengths >= q)
    qgrams = (texts.cells()[suffixes].byteswap() >> (64 - 8 * q)).view(np.int64)
    pointers = np.zeros(len(texts.data), np.int64)
    suffixes = _split_buckets(pointers, suffixes, qgrams)
    suffixes = _refine_buckets(pointers, suffixes, lengths, q, depth)
    return suffixes, pointers[suffixes]


def _refine_buckets(
    pointers: np.ndarray,
    suffixes: np.ndarray,
    lengths: np.ndarray,
    prefix_len: int,
    depth: int,
) -> np.ndarray:
    """Refine buckets from a common prefix of `prefix_len` bytes to one of `depth` bytes."""
    if prefix_len == depth or len(suffixes) == 0:
        return suffixes
    # The pointers at `offset` also cover `prefix_len` bytes. The last step overlaps them with the
    # current prefix so that bytes beyond `depth` cannot split a bucket.
    offset = min(prefix_len, depth - prefix_len)
    suffixes = suffixes[lengths[suffixes] >= prefix_len + offset]
    suffixes = _split_buckets(pointers, suffixes, pointers[suffixes + offset])
    return _refine_buckets(pointers, suffixes, lengths, prefix_len + offset, depth)


def _split_buckets(
    pointers: np.ndarray, suffixes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Sort buckets by `keys`, update pointers, and return the suffixes in non-singleton buckets."""
    old_pointers = pointers[suffixes]
    order, sorted_keys = _sort(
        old_pointers << int(keys.max(initial=0)).bit_length() | keys
    )
    suffixes = suffixes[order]
    starts, sizes = group_starts_and_sizes(group_start_mask(sorted_keys))
    bucket_starts = np.maximum.accumulate(
        np.where(group_start_mask(old_pointers[starts]), starts, 0)
    )
    pointers[suffixes] = np.repeat(old_pointers[starts] + starts - bucket_starts, sizes)
    return suffixes[np.repeat(sizes > 1, sizes)]


def _sort(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort indices and the sorted keys."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        order = np.argsort(keys)
        return order, keys[order]
    # Sorting keys with their index packed into the low bits is several times faster than `argsort`.
    packed = keys << index_bits | np.arange(len(keys))
    packed.sort()
    return packed & ((1 << index_bits) - 1), packed >> index_bits
