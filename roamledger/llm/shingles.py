"""Word shingle sets stored as sorted arrays of 64-bit hashes, with blocking and Jaccard similarity kernels."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

FREQUENCY_CELLS = 1 << 22

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHORT_WORD_BYTES = 24


class Sets(NamedTuple):
    """Sets packed into a flat array: set `i` is `values[offsets[i]:offsets[i + 1]]`, sorted ascending."""

    values: np.ndarray
    offsets: np.ndarray

    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the set that each value belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.sizes())

    def take(self, indices: np.ndarray) -> "Sets":
        starts = self.offsets[indices]
        sizes = self.offsets[indices + 1] - starts
        return Sets(
            self.values[_concat_ranges(starts, sizes)], _sizes_to_offsets(sizes)
        )


def build_shingle_sets(texts: pa.Array, width: int) -> Sets:
    """Return the distinct hashed `width`-word shingles of each text.

    A text with at least one word but fewer than `width` yields a single shingle.
    Words are split on ASCII whitespace, and only A to Z are lowercased.
    """
    word_hashes, n_words = _hash_words(texts)
    # Zero-pad each text so that no shingle crosses into the next one.
    text_offsets = _sizes_to_offsets(n_words + width - 1)
    padded = np.zeros(text_offsets[-1] + width, np.uint64)
    padded[_concat_ranges(text_offsets[:-1], n_words)] = word_hashes
    shingles = np.zeros(text_offsets[-1], np.uint64)
    for step in range(width):
        shingles = shingles * _HASH_MULTIPLIER + padded[step : step + len(shingles)]
    n_shingles = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    values = _splitmix64_finalize(
        shingles[_concat_ranges(text_offsets[:-1], n_shingles)]
    )
    offsets = _sizes_to_offsets(n_shingles)
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    return Sets(values[is_first[:-1]], _sizes_to_offsets(is_first[:-1])[offsets])


def frequency_cells(sets: Sets) -> np.ndarray:
    """Return each value's bucket index in a table of `FREQUENCY_CELLS` counters."""
    return (sets.values & np.uint64(FREQUENCY_CELLS - 1)).view(np.int64)


def generate_blocking_keys(
    sets: Sets, threshold_pct: int, rarity: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield set indices and blocking keys. Sets with Jaccard similarity of at least `threshold_pct` share a key.

    The hash range is split into partitions, whose count depends on the bit length of the set size. Each
    key hashes a set's values in one partition. Sets that differ in `d` values differ in at most `d`
    partitions, so they match on one of their first `d + 1` partitions under any shared ordering.
    Partitions with many rare values come first; `rarity` weights the frequency buckets and affects only
    performance. A set also gets keys for every larger bit length that a similar set's size could have.
    """
    sizes = sets.sizes()
    size_bits = np.frexp(sizes)[1].astype(np.int64)
    max_size_bits = np.frexp(sizes * 100 // threshold_pct)[1]
    for step in range((max_size_bits - size_bits).max(initial=0) + 1):
        set_indices = np.flatnonzero((sizes > 0) & (size_bits + step <= max_size_bits))
        active_sets = sets.take(set_indices)
        bit_length = size_bits[set_indices] + step
        n_partitions = (
            3 * _max_symmetric_difference(1 << bit_length, threshold_pct) // 2 + 4
        )
        partition_offsets = _sizes_to_offsets(n_partitions)
        value_to_set = active_sets.owners()
        value_to_partition = partition_offsets[value_to_set] + (
            (active_sets.values >> np.uint64(40)).view(np.int64)
            * n_partitions[value_to_set]
            >> 24
        )
        bounds = _sizes_to_offsets(
            np.bincount(value_to_partition, minlength=partition_offsets[-1])
        )
        partition_hashes = np.diff(
            _sizes_to_offsets(active_sets.values.view(np.int64))[bounds]
        )
        weights = np.diff(
            _sizes_to_offsets(rarity[frequency_cells(active_sets)])[bounds]
        ).clip(max=0xFFF)

        partition_to_set = np.repeat(np.arange(len(set_indices)), n_partitions)
        sort_keys = np.sort(
            partition_to_set << 44
            | (0xFFF - weights) << 32
            | np.arange(len(partition_to_set))
        )
        selected = (
            sort_keys[
                _concat_ranges(
                    partition_offsets[:-1],
                    _max_symmetric_difference(sizes[set_indices], threshold_pct) + 1,
                )
            ]
            & 0xFFFFFFFF
        )
        partition_to_set = partition_to_set[selected]
        partition_ids = (
            bit_length[partition_to_set] << 32
            | selected - partition_offsets[partition_to_set]
        )
        yield set_indices[partition_to_set], partition_hashes[
            selected
        ] + _splitmix64_finalize(partition_ids.view(np.uint64)).view(np.int64)


def find_similar_sets(
    sets: Sets, n_left: int, threshold_pct: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield a set index and the indices of its matches with Jaccard similarity of at least `threshold_pct`.

    The first `n_left` sets are compared with the remaining sets. If none remain, each set is compared with
    those after it. Each value flips one bit of its set's bitmap, so the Hamming distance between two bitmaps
    is at most the size of the sets' symmetric difference. This gives an upper bound on their overlap
    (Sandes, Teodoro and Melo, 2020), and only pairs that pass this filter are intersected.
    """
    sizes = sets.sizes()
    bitmaps = _build_bitmaps(sets, threshold_pct)
    deltas = _diff_against_majority(sets)

    def filter_by_threshold(
        set_index: int, candidates: np.ndarray, distances: np.ndarray
    ) -> np.ndarray:
        total_sizes = sizes[set_index] + sizes[candidates]
        overlap = np.minimum(
            (total_sizes - distances) // 2,
            np.minimum(sizes[set_index], sizes[candidates]),
        )
        return candidates[100 * overlap >= threshold_pct * (total_sizes - overlap)]

    for set_index in range(n_left):
        start = n_left if n_left < len(sizes) else set_index + 1
        hamming_distances = np.bitwise_count(bitmaps[start:] ^ bitmaps[set_index]).sum(
            axis=1, dtype=np.int64
        )
        candidates = filter_by_threshold(
            set_index, np.arange(start, len(sizes)), hamming_distances
        )
        if len(candidates):
            candidates = filter_by_threshold(
                set_index,
                candidates,
                _symmetric_difference_sizes(deltas, set_index, candidates),
            )
        if len(candidates):
            yield set_index, candidates


def _max_symmetric_difference(sizes: np.ndarray, threshold_pct: int) -> np.ndarray:
    """Return, for each set size, the largest symmetric difference that still meets the threshold."""
    return sizes * (100 - threshold_pct) // threshold_pct


def _build_bitmaps(sets: Sets, threshold_pct: int) -> np.ndarray:
    """Build a parity bitmap for each set.

    Unrelated bitmaps differ in half their bits, so the width is four times the maximum distance between similar sets.
    """
    n_sets = len(sets.offsets) - 1
    n_bits = 64 * (
        int(_max_symmetric_difference(sets.sizes().max(), threshold_pct)) // 16 + 1
    )
    bit_indices = sets.owners() * n_bits + (sets.values % np.uint64(n_bits)).view(
        np.int64
    )
    return (
        np.packbits(np.bincount(bit_indices, minlength=n_sets * n_bits) & 1)
        .view(np.uint64)
        .reshape(n_sets, -1)
    )


def _diff_against_majority(sets: Sets) -> Sets:
    """Return each set's symmetric difference with the values found in more than half of the sets.

    Near-duplicates shrink to a few values, and pairwise symmetric differences are preserved.
    """
    values, counts = np.unique(sets.values, return_counts=True)
    majority = values[2 * counts > len(sets.offsets) - 1]
    deltas = [
        np.setxor1d(set_values, majority, assume_unique=True)
        for set_values in np.split(sets.values, sets.offsets[1:-1])
    ]
    return Sets(
        np.concatenate(deltas),
        _sizes_to_offsets(np.array([len(delta) for delta in deltas])),
    )


def _symmetric_difference_sizes(
    sets: Sets, set_index: int, candidates: np.ndarray
) -> np.ndarray:
    """Return the exact symmetric difference size between a set and each candidate by intersecting sorted arrays."""
    set_values = sets.values[sets.offsets[set_index] : sets.offsets[set_index + 1]]
    candidate_sets = sets.take(candidates)
    if not len(set_values):
        return candidate_sets.sizes()
    is_common = (
        set_values.take(set_values.searchsorted(candidate_sets.values), mode="clip")
        == candidate_sets.values
    )
    return (
        len(set_values)
        + candidate_sets.sizes()
        - 2 * np.diff(_sizes_to_offsets(is_common)[candidate_sets.offsets])
    )


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes and the word count of each text."""
    encoded = texts.fill_null("").cast(pa.large_binary()).to_pylist()
    data = b" ".join([b"", *encoded, b" " * 8]).lower()
    byte_values = np.frombuffer(data, np.uint8)
    is_space = (byte_values == 32) | (byte_values - np.uint8(9) <= 4)
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]

    # Hash short words in vectorized 8-byte chunks. The few long words are hashed individually.
    uint64_windows = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes, active = lengths.view(np.uint64) * _HASH_MULTIPLIER, np.arange(len(starts))
    for offset in range(0, _SHORT_WORD_BYTES, 8):
        remaining = lengths[active] - offset
        chunks = uint64_windows[starts[active] + offset] << (
            64 - 8 * remaining.clip(max=8)
        ).view(np.uint64)
        hashes[active] = _splitmix64_finalize(hashes[active] ^ chunks)
        active = active[remaining > 8]
    hashes[active] = [
        xxhash.xxh3_64_intdigest(data[start : start + n])
        for start, n in zip(starts[active], lengths[active])
    ]
    return hashes, np.diff(
        starts.searchsorted(
            _sizes_to_offsets(np.array([len(text) + 1 for text in encoded]))
        )
    )


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective 64-bit mixing function."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def _sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of `sizes` with a leading zero."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def _concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + size)` for each start and size."""
    offsets = _sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])
