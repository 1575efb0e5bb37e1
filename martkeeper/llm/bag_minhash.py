"""Weighted MinHash signatures for bags (multisets) of word shingles.

Based on Ertl, "BagMinHash: Minwise Hashing Algorithm for Weighted Sets" (2018). Each shingle has one Poisson process
per weight level, and each point is assigned to a random signature slot. A slot stores the minimum arrival time over
all shingles and the levels up to their weights, so the probability that two bags collide in a slot equals their
weighted Jaccard similarity.

Levels form a binary hierarchy: each range (0, 1], (1, 2], (2, 4], ... is one process whose rate is the range width,
and a point's random bits select its level. Cost is therefore logarithmic in the weight, and a process is pruned once
its time reaches the largest slot value of its bag. The computation is vectorized across all processes and texts.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from martkeeper.llm.arrays import (
    Words,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)

# Odd constant with well-distributed bits: 2 ** 64 divided by the golden ratio.
_STRIDE = np.uint64(0x9E3779B97F4A7C15)
_MAX_POINTS_PER_ROUND = 128
_COLUMNS_PER_MATMUL = 4096


@dataclass(frozen=True)
class Bags:
    """64-bit shingle ``hashes`` for a batch of texts, including duplicates, sorted within each text."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int) -> "Bags":
        """Build bags of ``shingle_size``-word shingles. A shorter text has one shingle, or none if it has no words."""
        words = Words.of(texts)
        vocab_bytes = words.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        word_counts = np.diff(words.offsets)
        padded_offsets = lengths_to_offsets(word_counts + shingle_size)
        padded_hashes = np.zeros(padded_offsets[-1] + shingle_size, np.uint64)
        word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64)
        padded_hashes[concat_ranges(padded_offsets[:-1], word_counts)] = word_hashes[
            words.codes
        ]

        rolling_hashes = np.zeros(padded_offsets[-1], np.uint64)
        for shift in range(shingle_size):
            rolling_hashes *= _STRIDE
            rolling_hashes += padded_hashes[shift : shift + len(rolling_hashes)]
        bag_sizes = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
        bags = cls(
            mix64(rolling_hashes[concat_ranges(padded_offsets[:-1], bag_sizes)]),
            lengths_to_offsets(bag_sizes),
        )
        for start, end in pairwise(bags.offsets):
            bags.hashes[start:end].sort()
        return bags

    def fingerprints(self) -> list[bytes | None]:
        """Return a 16-byte content hash for each bag, or None for an empty bag."""
        return [
            xxhash.xxh3_128_digest(self.hashes[a:b]) if a < b else None
            for a, b in pairwise(self.offsets)
        ]

    def signatures(self, num_slots: int) -> np.ndarray:
        """Return the MinHash signature matrix, with one row of ``num_slots`` values per bag."""
        run_starts, weights = self._runs()
        process_counts = np.frexp(weights - 1)[1] + 1
        range_indices = concat_ranges(0, process_counts)
        lower_bounds = (1 << range_indices) >> 1
        rates = np.maximum(lower_bounds, 1).astype(np.float64)
        # Fraction of each process's range covered by the weight, in units of 1/65,536. Exact for weights up to 131,072.
        thresholds = (
            (np.repeat(weights, process_counts) - lower_bounds) / rates * 2**16
        ).astype(np.int64)
        seeds = mix64(
            np.repeat(self.hashes[run_starts], process_counts)
            + range_indices.view(np.uint64)
        )
        bag_ids = np.repeat(
            offsets_to_segment_ids(self.offsets)[run_starts], process_counts
        )

        min_times = np.full((len(self.offsets) - 1, num_slots), np.inf)
        elapsed, sampled = np.zeros(len(seeds)), 0
        while len(seeds):
            size = min(max(sampled, 1), _MAX_POINTS_PER_ROUND)
            bits = mix64(
                seeds
                + _STRIDE * np.arange(sampled, sampled + size, dtype=np.uint64)[:, None]
            ).view(np.int64)
            gaps = -np.log(((bits & 0xFFFFFFFF) + 0.5) / 2**32)
            times = elapsed + np.cumsum(gaps, axis=0) / rates
            slot_indices = bag_ids * num_slots + (
                (bits >> 32 & 0xFFFF) * num_slots >> 16
            )
            within_weight = (bits >> 48 & 0xFFFF) < thresholds
            np.minimum.at(
                min_times.ravel(),
                slot_indices.ravel(),
                np.where(within_weight, times, np.inf).ravel(),
            )

            active = np.flatnonzero(times[-1] < min_times.max(axis=1)[bag_ids])
            seeds, bag_ids, rates, thresholds, elapsed = (
                a[active] for a in (seeds, bag_ids, rates, thresholds, times[-1])
            )
            sampled += size
        # Round to float32 to drop the low-order bits, where log results differ between CPU types.
        return mix64(min_times.astype(np.float32).view(np.uint32).astype(np.uint64))

    def similarities(self, num_left: int, num_right: int) -> np.ndarray:
        """Return exact weighted Jaccard similarities between the first ``num_left`` and last ``num_right`` bags.

        Numbering repeated shingles turns each bag into a set, so intersection sizes are a product of 0/1 matrices.
        """
        _, weights = self._runs()
        elements = (
            pa.array(self.hashes + concat_ranges(0, weights).view(np.uint64))
            .dictionary_encode()
            .indices.to_numpy()
        )
        is_shared = np.bincount(elements) > 1
        shared_indices = np.flatnonzero(is_shared[elements])
        bag_ids = offsets_to_segment_ids(self.offsets)[shared_indices]
        chunk_ids, columns = np.divmod(
            lengths_to_offsets(is_shared)[elements[shared_indices]], _COLUMNS_PER_MATMUL
        )

        sizes = np.diff(self.offsets)
        intersections = np.zeros((num_left, num_right))
        for chunk_id in range(chunk_ids.max(initial=-1) + 1):
            in_chunk = chunk_ids == chunk_id
            incidence = np.zeros((len(sizes), columns[in_chunk].max() + 1), np.float32)
            incidence[bag_ids[in_chunk], columns[in_chunk]] = 1
            intersections += incidence[:num_left] @ incidence[-num_right:].T
        on_both_sides = np.arange(len(sizes) - num_right, num_left)
        intersections[on_both_sides, on_both_sides - len(sizes)] = sizes[on_both_sides]
        return intersections / np.maximum(
            sizes[:num_left, None] + sizes[-num_right:] - intersections, 1
        )

    def _runs(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and weight (occurrence count) of each distinct shingle in each bag."""
        bounds = np.ones(len(self.hashes) + 1, bool)
        bounds[1:-1] = self.hashes[1:] != self.hashes[:-1]
        bounds[self.offsets] = True
        bounds = np.flatnonzero(bounds)
        return bounds[:-1], np.diff(bounds)
