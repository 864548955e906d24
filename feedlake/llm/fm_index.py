"""An FM-index over a sequence of integer symbols (Ferragina and Manzini, 2000), with vectorized phrase search."""

import numpy as np

from feedlake.llm.arrays import (
    is_run_start,
    lengths_to_offsets,
    get_parent_indices,
    concat_ranges,
)


class BitVector:
    """A packed bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - int(self._ones_before[-1])

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64)
        ) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        return self._ones_before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & low_mask
        )


class WaveletTree:
    """A wavelet tree with one bit vector per level (the wavelet matrix layout of Claude and Navarro, 2012).

    Levels partition by the least significant bit first, so the leaves are the symbols in sorted order. Descending from
    a position along a symbol's bits therefore gives the number of smaller symbols plus its rank at that position.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = symbols & (1 << level) != 0
            self._levels.append(BitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def descend(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Map ``positions`` to leaf positions by following ``symbols``, which default to the symbols stored there."""
        for level, bit_vector in enumerate(self._levels):
            bits = bit_vector.at(positions) if symbols is None else symbols >> level & 1
            ones_before = bit_vector.rank(positions)
            positions = np.where(
                bits, bit_vector.zeros + ones_before, positions - ones_before
            )
        return positions


class FMIndex:
    """The Burrows-Wheeler transform of positive ``symbols``, with a suffix array sampled every ``sample_every`` symbols."""

    def __init__(self, symbols: np.ndarray, sample_every: int = 8):
        symbols = np.append(symbols, 0).astype(np.int32)
        suffix_array = build_suffix_array(symbols)
        is_sampled = suffix_array % sample_every == 0
        self._size = len(symbols)
        self._largest = symbols.max()
        self._transform = WaveletTree(symbols[suffix_array - 1])
        self._sampled = BitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def occurrences(
        self, phrases: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the phrase index and start position of each match. Phrase ``i`` is ``phrases[i, :lengths[i]]``."""
        low, high = self._backward_search(phrases, lengths)
        return get_parent_indices(high - low), self._locate(
            concat_ranges(low, high - low)
        )

    def _backward_search(self, phrases: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the range of sorted suffixes that start with each phrase."""
        is_out_of_range = ((phrases < 1) | (phrases > self._largest)) & (
            np.arange(phrases.shape[1]) < lengths[:, None]
        )
        bounds = np.stack(
            [
                np.zeros(len(phrases), np.int64),
                np.where(is_out_of_range.any(axis=1), 0, self._size),
            ]
        )
        for column in reversed(range(phrases.shape[1])):
            active = np.flatnonzero((column < lengths) & (bounds[0] < bounds[1]))
            if len(active):
                bounds[:, active] = self._transform.descend(
                    bounds[:, active], phrases[active, column]
                )
        return bounds

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve suffix array rows to text positions by applying the LF mapping until a sample is reached."""
        starts = np.empty_like(rows)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self._sampled.at(rows)
            starts[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            rows = self._transform.descend(rows[~is_sampled])
            pending = pending[~is_sampled]
            steps = steps + 1
        return starts


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of ``symbols``, which must end with a unique 0 sentinel.

    Uses prefix doubling: each pass doubles the compared prefix length and re-sorts only the suffixes still tied.
    """
    size = len(symbols)
    symbol_bits = max(int(symbols.max()).bit_length(), 8)
    prefix_length = 63 // symbol_bits
    padded = np.pad(symbols, (0, prefix_length))
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys = keys << symbol_bits | padded[offset : offset + size]
    suffix_array = np.empty(size, np.int64)
    ranks = np.empty(size, np.int64)
    slots = tied = np.arange(size)
    while len(slots):
        order = np.argsort(keys)
        suffix_array[slots] = tied = tied[order]
        is_group_start = is_run_start(keys[order])
        ranks[tied] = np.maximum.accumulate(slots * is_group_start)
        still_tied = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        slots, tied = slots[still_tied], tied[still_tied]
        keys = ranks[tied] * size + ranks[tied + prefix_length]
        prefix_length *= 2
    return suffix_array
