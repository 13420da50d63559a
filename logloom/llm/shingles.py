"""Task-local operations on word shingle sets: size bands, blocking keys and exact comparison."""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from logloom.llm.arrays import (
    group_sums,
    mix_hash,
    counts_to_offsets,
    concat_ranges,
    run_start_mask,
)
from logloom.llm.words import RollingHash, WordBatch

# Signature bits per shingle, based on the largest possible set in the band.
_SIGNATURE_BITS = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if the Jaccard similarity of their shingle sets is at least ``threshold``.

    A shingle is ``shingle_words`` consecutive words, or all words of a shorter text, represented
    by a 64-bit hash. Words are split on ASCII whitespace, and only A to Z are lowercased.
    """

    shingle_words: int = 5
    threshold: Fraction = Fraction(4, 5)

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Shingles need a word, and the threshold must be above 0 and up to 1"
            )

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingles as a flat array with offsets."""
        words = WordBatch(texts, lower=True)
        widths = np.minimum(words.counts, self.shingle_words)
        counts = np.where(widths > 0, words.counts - widths + 1, 0)
        starts = concat_ranges(words.offsets[:-1], counts)
        offsets = counts_to_offsets(counts)
        shingles = RollingHash(words.hashes()).of(starts, np.repeat(widths, counts))
        for start, stop in itertools.pairwise(offsets.tolist()):
            shingles[start:stop].sort()
        is_first = run_start_mask(shingles)
        is_first[offsets[:-1][counts > 0]] = True
        return shingles[is_first], counts_to_offsets(group_sums(is_first, offsets))

    def largest_partner(self, sizes: np.ndarray) -> np.ndarray:
        return sizes * self.threshold.denominator // self.threshold.numerator

    def most_differing(self, size_sums: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference of two matching sets, given their total size."""
        numerator = self.threshold.numerator
        denominator = self.threshold.denominator
        return size_sums * (denominator - numerator) // (denominator + numerator)


def size_band(sizes: np.ndarray) -> np.ndarray:
    """Return the band of each set size, defined as its bit length. Empty sets are in band 0."""
    return np.frexp(sizes)[1].astype(np.int64)


def part_keys(
    batch: pa.RecordBatch, resemblance: SimilarityConfig
) -> dict[str, np.ndarray]:
    """Generate blocking keys that matching documents share in the larger document's band.

    Each band splits the hash space into more parts than matching sets can differ in, and each
    ``key`` is a hash of a set's shingles in one part. Any match shares at least ``needed`` of a
    document's keys in that ``band``.
    """
    shingles, offsets = resemblance.shingle_sets(batch["text"])
    sizes = np.diff(offsets)
    min_bands = size_band(sizes)
    max_match_sizes = resemblance.largest_partner(sizes)
    band_counts = np.where(sizes > 0, size_band(max_match_sizes) - min_bands + 1, 0)
    doc_indices = np.repeat(np.arange(len(sizes)), band_counts)
    bands = concat_ranges(min_bands, band_counts)

    sizes = sizes[doc_indices]
    max_band_sizes = (1 << bands) - 1
    max_diffs = resemblance.most_differing(
        sizes + np.minimum(max_match_sizes[doc_indices], max_band_sizes)
    )
    part_counts = resemblance.most_differing(2 * max_band_sizes) * 5 // 4 + 4
    shingles = shingles[concat_ranges(offsets[doc_indices], sizes)]
    doc_band_offsets = counts_to_offsets(sizes)
    is_part_start = run_start_mask(
        (shingles >> 33).view(np.int64) * np.repeat(part_counts, sizes) >> 31
    )
    is_part_start[doc_band_offsets[:-1]] = True
    part_hashes = np.add.reduceat(shingles, np.flatnonzero(is_part_start))
    key_counts = group_sums(is_part_start, doc_band_offsets)

    # Sets with so few non-empty parts that a match could differ in all of them share a fallback key.
    sparse_indices = np.flatnonzero(key_counts <= max_diffs)
    doc_band_indices = np.append(
        np.repeat(np.arange(len(doc_indices)), key_counts), sparse_indices
    )
    part_hashes = np.append(part_hashes, np.zeros(len(sparse_indices), np.uint64))
    return {
        "key": mix_hash(part_hashes, bands[doc_band_indices]).view(np.int64),
        "doc_id": batch["doc_id"].to_numpy()[doc_indices][doc_band_indices],
        "band": bands[doc_band_indices],
        "needed": np.maximum(key_counts - max_diffs, 1)[doc_band_indices],
    }


def find_similar_pairs_in_tile(
    shingle_sets: Sequence[np.ndarray],
    block_ids: np.ndarray,
    group_ids: np.ndarray,
    band: int,
    resemblance: SimilarityConfig,
    *,
    across_blocks: bool,
    spanning: bool,
) -> Iterator[tuple[int, int, int]]:
    """Yield the indices and overlap of each matching pair whose larger set is in ``band``.

    The Hamming distance between two signatures is a lower bound on the symmetric difference of
    their sets. The exact intersection is computed only for pairs that this bound does not prune.

    Args:
        shingle_sets: The sets to compare, in ascending order of size.
        group_ids: Group of each set. Sets in the same group are not compared.
        across_blocks: Whether to also skip pairs with the same value in ``block_ids``.
        spanning: Whether each match merges its two groups, so only a spanning forest is yielded.
    """
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    signatures = np.stack(
        [_compute_signature(shingles, band) for shingles in shingle_sets]
    )
    candidate_starts = np.searchsorted(resemblance.largest_partner(sizes), sizes)
    for larger in np.flatnonzero(size_band(sizes) == band).tolist():
        candidates = np.arange(candidate_starts[larger], larger)
        candidates = candidates[group_ids[candidates] != group_ids[larger]]
        if across_blocks:
            candidates = candidates[block_ids[candidates] != block_ids[larger]]
        distances = np.bitwise_count(signatures[candidates] ^ signatures[larger]).sum(
            axis=1
        )
        candidates = candidates[
            distances <= resemblance.most_differing(sizes[candidates] + sizes[larger])
        ]

        while len(candidates):
            smaller = candidates[0]
            candidates = candidates[1:]
            overlap = _intersection_size(shingle_sets[smaller], shingle_sets[larger])
            size_sum = sizes[smaller] + sizes[larger]
            if size_sum - 2 * overlap <= resemblance.most_differing(size_sum):
                yield smaller, larger, overlap
                if spanning:
                    group_ids[group_ids == group_ids[larger]] = group_ids[smaller]
                    candidates = candidates[group_ids[candidates] != group_ids[smaller]]


def _compute_signature(shingles: np.ndarray, band: int) -> np.ndarray:
    bits = np.zeros(max(_SIGNATURE_BITS << band, 64), bool)
    bits[shingles & len(bits) - 1] = True
    return np.packbits(bits).view(np.uint64)


def _intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    return np.count_nonzero(right.take(right.searchsorted(left), mode="clip") == left)
