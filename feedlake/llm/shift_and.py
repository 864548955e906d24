"""Multi-pattern glob matching with a single bit-parallel automaton (Shift-And; Baeza-Yates and Gonnet, 1992).

Each pattern uses one bit for its start state and one for each byte it must consume. The bits of all patterns are packed
into as many 64-bit words as needed. Each input byte advances all patterns with a shift and two masks.
"""

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from feedlake.llm.batches import get_binary_buffers

_EVERY_BYTE = np.arange(256)
_NOT_SLASH = np.delete(_EVERY_BYTE, ord("/"))
_CONTINUATION = np.arange(0x80, 0xC0)
_CHARACTER_START = np.setdiff1d(_NOT_SLASH, _CONTINUATION)

# Texts are matched in vectorized batches whose states fit in this many 64-bit words.
_MAX_STATE_WORDS = 1 << 18


def escape_glob(text: str) -> str:
    """Escape glob metacharacters so that the resulting pattern matches only ``text``."""
    return re.sub(r"[*?\\]", r"\\\g<0>", text)


class GlobAutomaton:
    """Matches entire strings against a sequence of glob patterns.

    ``**`` matches any string, ``*`` any string without a slash, and ``?`` one character other than a slash. A
    backslash escapes the next character. The masks use 64 bytes of memory per pattern byte.
    """

    def __init__(self, patterns: Sequence[str]):
        n_words = sum(len(pattern.encode()) + 1 for pattern in patterns) // 64 + 1
        self._advance, self._stay = np.zeros((2, 256, n_words), np.uint64)
        self._initial, self._final = np.zeros((2, 1, n_words), np.uint64)
        self._pattern_at = np.full(64 * n_words + 1, -1)
        state = 0
        for pattern_index, pattern in enumerate(patterns):
            _set_bit(self._initial, 0, state)
            for token in re.findall(r"\\.|\*\*|.", pattern, re.DOTALL):
                if token in ("*", "**"):
                    _set_bit(
                        self._stay, _NOT_SLASH if token == "*" else _EVERY_BYTE, state
                    )
                    continue
                for accepted_bytes in (
                    [_CHARACTER_START] if token == "?" else token[-1].encode()
                ):
                    state += 1
                    _set_bit(self._advance, accepted_bytes, state)
                if token == "?":
                    _set_bit(self._stay, _CONTINUATION, state)
            _set_bit(self._final, 0, state)
            self._pattern_at[state] = pattern_index
            state += 1

    def first_matches(self, texts: pa.Array) -> np.ndarray:
        """Return the index of the first matching pattern for each text, or -1 if none matches."""
        data, offsets = get_binary_buffers(texts)
        lengths = np.diff(offsets)
        longest_first = np.argsort(-lengths)
        matches = np.empty(len(texts), np.int64)
        batch_size = max(1, _MAX_STATE_WORDS // self._initial.size)
        for start in range(0, len(texts), batch_size):
            indices = longest_first[start : start + batch_size]
            matches[indices] = self._lowest_pattern(
                self._run(data, offsets[indices], lengths[indices]) & self._final
            )
        return matches

    def _run(
        self, data: np.ndarray, starts: np.ndarray, lengths_desc: np.ndarray
    ) -> np.ndarray:
        states = np.repeat(self._initial, len(starts), axis=0)
        for step, n_active in enumerate(
            np.searchsorted(-lengths_desc, -np.arange(lengths_desc[0]))
        ):
            active = states[:n_active]
            input_bytes = data[starts[:n_active] + step]
            shifted = active << 1
            shifted[:, 1:] |= active[:, :-1] >> 63
            active[:] = (
                shifted & self._advance[input_bytes] | active & self._stay[input_bytes]
            )
        return states

    def _lowest_pattern(self, accepted: np.ndarray) -> np.ndarray:
        word_index = (accepted != 0).argmax(axis=1)
        bits = accepted[np.arange(len(accepted)), word_index]
        return np.where(
            bits != 0,
            self._pattern_at[64 * word_index + np.bitwise_count(~bits & (bits - 1))],
            -1,
        )


def _set_bit(masks: np.ndarray, rows: np.ndarray | int, state: int) -> None:
    masks[rows, state // 64] |= np.uint64(1 << state % 64)
