"""Split batches of texts into dictionary-encoded words, so that each distinct word is processed only once."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from feedlake.llm.arrays import lengths_to_offsets
from feedlake.llm.batches import to_binary_array, get_binary_buffers

ASCII_WHITE_SPACE = b"\t\n\x0b\x0c\r "


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words. Text ``i`` consists of the ``vocabulary`` indices ``codes[offsets[i]:offsets[i + 1]]``.

    ``starts`` and ``ends`` are each word's byte offsets in the concatenated texts.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.offsets)


def split_words(
    texts: pa.Array, separators: bytes = ASCII_WHITE_SPACE, signs: bytes = b""
) -> TokenizedTexts:
    """Split each text into non-empty words on the ASCII characters in ``separators``.

    An ASCII character in ``signs`` also starts a new word if it follows an ASCII letter.
    """
    data, text_offsets = get_binary_buffers(texts)
    in_word = ~is_in_byte_set(data, separators)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    if signs:
        continues_word[1:-1] &= ~(
            is_in_byte_set(data[:-1], string.ascii_letters.encode())
            & is_in_byte_set(data[1:], signs)
        )
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    encoded = to_binary_array(
        data[in_word], lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.string())
    return TokenizedTexts(
        vocabulary,
        encoded.indices.to_numpy(),
        np.searchsorted(starts, text_offsets),
        starts,
        ends,
    )


def is_in_byte_set(data: np.ndarray, byte_set: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in ``data`` that are in ``byte_set``."""
    return np.frombuffer(
        data.tobytes().translate(bytes(byte in byte_set for byte in range(256))), bool
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))
