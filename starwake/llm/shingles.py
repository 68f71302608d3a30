"""Task-local operations on word shingle sets: construction, blocking key generation and Jaccard comparison.

A shingle is stored as a 64-bit hash, and a set as a sorted array of hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starwake.llm.arrays import (
    changes,
    find_in_sorted,
    hash_strings,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
    span_indices,
    split_words,
)

# The low bits of a key encode its size band.
BAND_BITS = 5

# Partitions per difference allowed for a band's largest set. Extra partitions allow picking more selective keys.
_PARTS_PER_DIFFERENCE = 1.25
_BITS_PER_SHINGLE = 2


class ShingleSets(NamedTuple):
    shingles: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def of(self, row: int) -> np.ndarray:
        return self.shingles[self.offsets[row] : self.offsets[row + 1]]


class ShinglePartitions(NamedTuple):
    """The key and shingle count of each partition, and the offset and source row of each partition list."""

    keys: np.ndarray
    fill: np.ndarray
    offsets: np.ndarray
    rows: np.ndarray


@dataclass(frozen=True)
class SimilarityThreshold:
    """Two texts match if their sets of `words`-word shingles have a Jaccard similarity of at least `percent`."""

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 50 <= self.percent <= 100:
            raise ValueError(
                "shingles need at least one word, and the similarity must be from 50 to 100 percent"
            )

    def sets(self, texts: pa.Array) -> ShingleSets:
        """Build shingle sets from ASCII-lowercased texts. Short texts yield one shingle, or none if they have no words."""
        words, word_offsets = split_words(pc.ascii_lower(texts))
        lengths = np.diff(word_offsets)
        # Zero-pad each text so that short texts still produce a full shingle.
        starts = word_offsets[:-1] + self.words * np.arange(len(lengths))
        padded_hashes = np.zeros(
            word_offsets[-1] + self.words * len(lengths), np.uint64
        )
        padded_hashes[span_indices(starts, lengths)] = hash_strings(words.dictionary)[
            words.indices.to_numpy()
        ]
        rolling_hashes = padded_hashes
        for step in range(1, self.words):
            rolling_hashes = mix64(rolling_hashes[:-1]) + padded_hashes[step:]

        counts = np.maximum(lengths - self.words + 1, lengths > 0)
        multisets = ShingleSets(
            mix64(rolling_hashes[span_indices(starts, counts)]),
            lengths_to_offsets(counts),
        )
        for row in range(len(counts)):
            multisets.of(row).sort()
        is_first = changes(multisets.shingles)
        is_first[multisets.offsets[:-1][counts > 0]] = True
        return ShingleSets(
            multisets.shingles[is_first],
            lengths_to_offsets(is_first)[multisets.offsets],
        )

    def parts(self, sets: ShingleSets) -> ShinglePartitions:
        """Hash-partition each set for its own size band, and for the next band if that could contain a match.

        Band b covers sizes below 2**b. Within a band a shingle always maps to the same partition, and a
        partition's key is a hash of its band, index and contents.
        """
        sizes = sets.sizes
        base_bands = np.frexp(sizes)[1]
        max_bands = np.frexp(sizes * 100 // self.percent)[1]
        nonempty_rows = np.flatnonzero(sizes)
        next_band_rows = np.flatnonzero(max_bands > base_bands)
        rows = np.append(nonempty_rows, next_band_rows)
        bands = np.append(base_bands[nonempty_rows], max_bands[next_band_rows]).astype(
            np.int64
        )
        counts = (self._max_differences(2**bands - 1) * _PARTS_PER_DIFFERENCE).astype(
            np.int64
        ) + 1
        offsets = lengths_to_offsets(counts)
        sizes = sizes[rows]

        shingles = sets.shingles[span_indices(sets.offsets[rows], sizes)]
        partition_ids = np.repeat(offsets[:-1], sizes) + (
            (shingles >> 33).astype(np.int64) * np.repeat(counts, sizes) >> 31
        )
        partition_sizes = np.bincount(partition_ids, minlength=offsets[-1])
        keys = mix64(
            row_sums(shingles, lengths_to_offsets(partition_sizes))
            + mix64(span_indices(np.zeros_like(counts), counts))
        )
        return ShinglePartitions(
            keys.view(np.int64) << BAND_BITS | np.repeat(bands, counts),
            partition_sizes,
            offsets,
            rows,
        )

    def meeting_keys(
        self, sets: ShingleSets, frequent_keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices and blocking keys such that any two matching sets share at least one key.

        Uses prefix filtering: sets that differ in d shingles differ in at most d partitions, so under any common
        key order their first shared key is among the first d + 1 of each. The order puts `frequent_keys` last
        and larger partitions first, since unrelated sets rarely share those.
        """
        partitions = self.parts(sets)
        key_order = np.argsort(partitions.keys)
        is_frequent, _ = find_in_sorted(frequent_keys, partitions.keys[key_order])
        penalty = 16 * is_frequent + 15 - np.minimum(partitions.fill[key_order], 15)
        penalty[partitions.fill[key_order] == 0] = 31
        order = key_order[
            np.argsort(
                32 * offsets_to_row_indices(partitions.offsets)[key_order] + penalty,
                kind="stable",
            )
        ]
        prefix_lengths = self._max_differences(sets.sizes[partitions.rows]) + 1
        return (
            np.repeat(partitions.rows, prefix_lengths),
            partitions.keys[
                order[span_indices(partitions.offsets[:-1], prefix_lengths)]
            ],
        )

    def connect(
        self, sets: ShingleSets, labels: np.ndarray, blocks: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the minimum label in each set's connected component. `sets` must be sorted by size.

        If `blocks` is given, only sets in different blocks are compared. Already connected sets are skipped, so
        a cluster of near duplicates costs one intersection per set.
        """
        labels = labels.copy()
        for row, candidates in self._candidates(sets, labels, blocks):
            while len(candidates):
                candidate = candidates[0]
                candidates = candidates[1:]
                if self._linking_overlap(sets.of(row), sets.of(candidate)):
                    min_label, max_label = sorted(labels[[row, candidate]])
                    labels[labels == max_label] = min_label
                    candidates = candidates[labels[candidates] != min_label]
        return labels

    def pairs(
        self, sets: ShingleSets, labels: np.ndarray, blocks: np.ndarray | None = None
    ) -> Iterator[tuple[int, ...]]:
        """Yield (lower label, higher label, intersection size, union size) per match. Inputs are as for `connect`."""
        sizes = sets.sizes
        for row, candidates in self._candidates(sets, labels, blocks):
            for candidate in candidates:
                if overlap := self._linking_overlap(sets.of(row), sets.of(candidate)):
                    yield *sorted(labels[[row, candidate]]), overlap, sizes[
                        row
                    ] + sizes[candidate] - overlap

    def _candidates(
        self, sets: ShingleSets, labels: np.ndarray, blocks: np.ndarray | None
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each row with the earlier rows that currently have another label and pass the size and bitmap filters.

        The Hamming distance between bitmaps is at most the size of the sets' symmetric difference, which gives an
        upper bound on the overlap.
        """
        sizes, bitmaps = sets.sizes, parity_bitmaps(sets)
        candidate_starts = np.searchsorted(100 * sizes, self.percent * sizes)
        for row in range(1, len(sizes)):
            candidates = np.arange(candidate_starts[row], row)
            candidates = candidates[labels[candidates] != labels[row]]
            if blocks is not None:
                candidates = candidates[blocks[candidates] != blocks[row]]
            size_sums = sizes[candidates] + sizes[row]
            hamming_distances = np.bitwise_count(
                bitmaps[candidates] ^ bitmaps[row]
            ).sum(axis=1, dtype=np.int64)
            yield row, candidates[
                self._suffices((size_sums - hamming_distances) // 2, size_sums)
            ]

    def _linking_overlap(self, left: np.ndarray, right: np.ndarray) -> int:
        """Return the exact intersection size of two sorted arrays, or 0 if their similarity is below the threshold."""
        overlap = np.count_nonzero(find_in_sorted(left, right)[0])
        return overlap if self._suffices(overlap, len(left) + len(right)) else 0

    def _max_differences(self, sizes: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference between a set of each size and any set it matches."""
        return sizes * (100 - self.percent) // self.percent

    def _suffices(self, overlap: np.ndarray, size_sums: np.ndarray) -> np.ndarray:
        return 100 * overlap >= self.percent * (size_sums - overlap)


def parity_bitmaps(sets: ShingleSets) -> np.ndarray:
    """Build one bitmap of 64-bit words per set, where each shingle toggles the bit it hashes to."""
    width = 1 + _BITS_PER_SHINGLE * int(sets.sizes.mean()) // 64
    word_indices = offsets_to_row_indices(sets.offsets) * width + (
        (sets.shingles >> 6) % width
    ).astype(np.int64)
    bitmaps = np.zeros(len(sets.sizes) * width, np.uint64)
    np.bitwise_xor.at(bitmaps, word_indices, np.uint64(1) << (sets.shingles & 63))
    return bitmaps.reshape(-1, width)
