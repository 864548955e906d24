"""Shingle sets, MinHash LSH bands and odd sketches (Mitzenmacher, Pagh and Pham, 2014).

Each MinHash sample flips one bit of a bitmap. Samples shared by two sets cancel in the XOR of their bitmaps, so its
population count reflects only the samples that differ, and the estimate is most precise at high similarity.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feedlake.llm.arrays import (
    is_run_start,
    reduce_lists,
    splitmix64,
    lengths_to_offsets,
    get_parent_indices,
    concat_ranges,
    iter_bounded_slices,
)
from feedlake.llm.words import hash_strings, split_words

# Shingles are permuted in chunks that fit in the CPU cache.
_CACHED_SHINGLES = 1 << 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if the Jaccard similarity of their ``shingle_words``-word shingle sets is at least ``percent``.

    With the defaults, a pair exactly at the threshold has a 2 in a million chance of sharing no band, and a smaller
    chance of being rejected by the sketch. Both false negative rates drop steeply above the threshold. A lower
    ``percent`` requires fewer ``band_rows``.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 48
    band_rows: int = 5
    samples: int = 512
    sketch_bits: int = 1024

    def __post_init__(self):
        if (
            self.bands * self.band_rows > self.samples
            or self.sketch_bits % 64
            or not 0 < self.percent <= 100
        ):
            raise ValueError(
                "the bands must fit in the samples, the sketch fill 64-bit words, and percent be 1 to 100"
            )

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes, with offsets. A short text yields one shingle."""
        words = split_words(pc.ascii_lower(texts))
        padding = self.shingle_words - 1
        text_starts = words.offsets[:-1] + padding * np.arange(len(texts))
        padded_word_hashes = np.zeros(
            len(words.codes) + padding * len(texts), np.uint64
        )
        padded_word_hashes[concat_ranges(text_starts, words.lengths)] = hash_strings(
            words.vocabulary
        )[words.codes]
        hashes = np.zeros(len(padded_word_hashes) - padding, np.uint64)
        for shift in range(self.shingle_words):
            hashes = splitmix64(
                hashes ^ padded_word_hashes[shift : shift + len(hashes)]
            )

        lengths = np.maximum(words.lengths - padding, words.lengths > 0)
        shingles = hashes[concat_ranges(text_starts, lengths)]
        offsets = lengths_to_offsets(lengths)
        for text_shingles in np.split(shingles, offsets[1:-1]):
            text_shingles.sort()
        is_first_occurrence = is_run_start(shingles, get_parent_indices(lengths))
        return shingles[is_first_occurrence], lengths_to_offsets(
            reduce_lists(is_first_occurrence, offsets)
        )

    def min_hashes(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return ``samples`` MinHash values per set, each a hash of a permutation's index and its minimum value."""
        multipliers = splitmix64(np.arange(self.samples)).astype(np.uint32) | 1
        min_values = np.zeros((self.samples, len(offsets) - 1), np.uint32)
        non_empty = np.flatnonzero(np.diff(offsets))
        for chunk in iter_bounded_slices(np.diff(offsets)[non_empty], _CACHED_SHINGLES):
            set_indices = non_empty[chunk]
            chunk_shingles = (
                shingles[offsets[set_indices[0]] : offsets[set_indices[-1] + 1]].astype(
                    np.uint32
                )
                | 1
            )
            starts = offsets[set_indices] - offsets[set_indices[0]]
            min_values[:, set_indices] = [
                np.minimum.reduceat(chunk_shingles * multiplier, starts)
                for multiplier in multipliers
            ]
        return splitmix64(
            min_values.T | (np.arange(self.samples, dtype=np.uint64) << 32)
        )

    def band_keys(self, min_hashes: np.ndarray) -> np.ndarray:
        """Return one LSH bucket key per set and band. Sets that agree on all samples in a band get the same key."""
        return (
            min_hashes[:, : self.bands * self.band_rows]
            .reshape(-1, self.bands, self.band_rows)
            .sum(axis=2)
        )

    def sketches(self, min_hashes: np.ndarray) -> np.ndarray:
        """Return each set's odd sketch as 64-bit words. A bit is 1 if an odd number of samples hash to it."""
        n_sets = len(min_hashes)
        bit_indices = (min_hashes % self.sketch_bits).astype(
            np.int64
        ) + self.sketch_bits * np.arange(n_sets)[:, None]
        parities = (
            np.bincount(bit_indices.ravel(), minlength=n_sets * self.sketch_bits) % 2
            == 1
        )
        return np.packbits(parities).view(np.uint64).reshape(n_sets, -1)

    def max_differing_bits(self, deviations: float = 5) -> float:
        """Return the Hamming distance cutoff: the mean at the threshold plus ``deviations`` standard deviations."""
        threshold = self.percent / 100
        n_bits = self.sketch_bits
        expected_flips = 2 * self.samples * (1 - threshold)
        parity_bias = math.exp(-2 * expected_flips / n_bits)
        sampling_variance = (
            (2 * parity_bias) ** 2 * self.samples * threshold * (1 - threshold)
        )
        collision_variance = (
            n_bits / 4 * (1 - parity_bias**2) - expected_flips * parity_bias**2
        )
        return n_bits / 2 * (1 - parity_bias) + deviations * math.sqrt(
            sampling_variance + collision_variance
        )


def compute_hamming_distances(sketch: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return the Hamming distance between ``sketch`` and each sketch in ``others``."""
    return np.einsum("ij->i", np.bitwise_count(others ^ sketch), dtype=np.int32)
