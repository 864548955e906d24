"""Hilbert curve keys for grid cells. Cells with consecutive keys are always adjacent."""

import numpy as np


def compute_hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert key of each row of ``cells``, with ``bits`` bits per coordinate and at most 63 in total.

    This is a vectorized implementation of Skilling, "Programming the Hilbert curve" (2004).
    """
    if cells.shape[1] * bits > 63:
        raise ValueError("a key has at most 63 bits")
    axes = cells.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = axis >> level & 1
            swap_mask = (axes[0] ^ axis) & low_mask * (1 - is_bit_set)
            axis ^= swap_mask
            axes[0] ^= swap_mask | low_mask * is_bit_set

    keys = np.zeros(len(cells), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            # The interleaved bits form a Gray code, so XOR each with the previous key bit to decode it.
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys
