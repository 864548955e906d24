"""Binary vector codes and multi-index hashing for Hamming search (Norouzi, Punjani and Fleet, 2012)."""

import math

import numpy as np

from feedlake.llm.arrays import lengths_to_offsets, concat_ranges

CODE_BITS = 64


def fit_rotation(sample: np.ndarray, passes: int = 30) -> np.ndarray:
    """Fit a projection that minimizes binary quantization error, using iterative quantization (Gong and Lazebnik).

    Vectors are normalized but not centered, so the fraction of differing bits still tracks the angle between them.
    """
    unit_vectors = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    target = random_init = np.random.default_rng(0).normal(
        size=(sample.shape[1], CODE_BITS)
    )
    for _ in range(passes + 1):
        u, _, vt = np.linalg.svd(target, full_matrices=False)
        rotation = u @ vt
        # Regularize with the random initialization to keep bits distinct in directions the sample does not span.
        target = (
            unit_vectors.T @ np.where(unit_vectors @ rotation > 0, 1.0, -1.0)
            + random_init / 100
        )
    return rotation


def compute_binary_codes(vectors: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    """Pack the signs of each rotated vector into a 64-bit integer."""
    return np.packbits(vectors @ rotation > 0, axis=1).view(np.uint64).ravel()


def estimate_hamming_radius(cosine: float, deviations: float) -> int:
    """Return the expected Hamming distance at this cosine similarity plus ``deviations`` standard deviations."""
    p_flip = math.acos(min(max(cosine, -1), 1)) / math.pi
    return min(
        CODE_BITS,
        math.ceil(
            CODE_BITS * p_flip
            + deviations * math.sqrt(CODE_BITS * p_flip * (1 - p_flip))
        ),
    )


class MultiIndex:
    """An index that splits codes into ``m`` substrings, each the key of a separate hash table.

    Search step ``s`` probes table ``s % m`` at Hamming distance ``s // m`` from the query's substring. A code missed by
    steps 0 to ``r`` differs by at least one bit per step, so by the pigeonhole principle those steps find every code
    within radius ``r``.
    """

    def __init__(self, codes: np.ndarray):
        # Use substrings slightly shorter than log2 of the code count, so each bucket holds a few codes.
        n_tables = -(-CODE_BITS // min(max(len(codes).bit_length() - 4, 4), 16))
        bit_offsets = np.arange(n_tables + 1) * CODE_BITS // n_tables
        table_sizes = 1 << np.diff(bit_offsets)
        self._shifts = bit_offsets[:-1].astype(np.uint64)
        self._masks = (table_sizes - 1).astype(np.uint64)
        self._table_starts = np.arange(n_tables) * table_sizes.max()

        buckets = self._buckets(codes[:, None]).ravel()
        self._rows = np.argsort(buckets, kind="stable") // n_tables
        self._codes = codes[self._rows]
        self._bucket_sizes = np.bincount(
            buckets, minlength=n_tables * table_sizes.max()
        )
        self._bucket_starts = lengths_to_offsets(self._bucket_sizes)

        table_ids = np.repeat(np.arange(n_tables), table_sizes)
        flip_masks = concat_ranges(0, table_sizes)
        steps = np.bitwise_count(flip_masks).astype(np.int64) * n_tables + table_ids
        order = np.argsort(steps, kind="stable")
        self._probe_tables = table_ids[order]
        self._probe_flips = flip_masks[order]
        self._probes_before = np.searchsorted(steps[order], np.arange(CODE_BITS + 2))

    def probe(
        self, code: np.uint64, first_step: int, last_step: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate rows for these steps and their Hamming distances from ``code``. Rows may repeat."""
        probes = slice(
            self._probes_before[first_step], self._probes_before[last_step + 1]
        )
        buckets = (
            self._buckets(code)[self._probe_tables[probes]] ^ self._probe_flips[probes]
        )
        entries = concat_ranges(
            self._bucket_starts[buckets], self._bucket_sizes[buckets]
        )
        return self._rows[entries], np.bitwise_count(self._codes[entries] ^ code)

    def _buckets(self, codes: np.ndarray) -> np.ndarray:
        return (codes >> self._shifts & self._masks).astype(
            np.int64
        ) + self._table_starts
