"""Encode batches of texts as token ids using a ``tokenizers`` file."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from feedlake.llm.arrays import lengths_to_offsets, concat_ranges, iter_bounded_slices
from feedlake.llm.words import split_words

# Words are deduplicated across this many batches, so each distinct word is encoded once per pool.
POOLED_BATCHES = 24

_CHARACTERS_PER_CALL = 2048

# Trailing punctuation to split from words, and a probe text that checks the split is safe for a tokenizer.
_PUNCTUATION = b'.,;:!?#$%&*)"/-'
_PROBE_TEXT = "  It's 42\tCAF\xc9S\n\n" + " ".join(
    f"Word{chr(byte) * 2}s endings{chr(byte)}" for byte in _PUNCTUATION
)


@dataclass(frozen=True)
class Encoding:
    """A serialized tokenizer ``definition`` and its end-of-document token id.

    Set ``by_word`` for a tokenizer that is case-insensitive, drops whitespace and passes each run of letters to its
    model unchanged. Each distinct word is then encoded once, which gives the same ids several times faster.
    """

    definition: str
    end_id: int
    by_word: bool
    id_type: str

    @classmethod
    def from_file(cls, path: str, end_id: int, by_word: bool = False) -> "Encoding":
        """Load the file eagerly on the driver. It is serialized with the tasks, so executors do not need a copy."""
        definition = Path(path).read_text(encoding="utf-8")
        tokenizer = Tokenizer.from_str(definition)
        max_id = max(end_id, *tokenizer.get_vocab().values())
        encoding = cls(
            definition, end_id, by_word, "<u2" if max_id < 1 << 16 else "<u4"
        )
        if by_word:
            added_token_probes = (
                f"in{token.content}side"
                for token in tokenizer.get_added_tokens_decoder().values()
            )
            probes = [pa.array([_PROBE_TEXT, *added_token_probes])]
            (ids, _), (expected, _) = (
                next(enc.encode(probes))
                for enc in (encoding, replace(encoding, by_word=False))
            )
            if not np.array_equal(ids, expected):
                raise ValueError(f"{path} gives other ids word by word")
        return encoding

    def encode(
        self, batches: Iterable[pa.Array]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the token ids and per-text offsets of each batch, with ``end_id`` appended to every text."""
        batches, tokenizer = iter(batches), None
        while pool := list(islice(batches, POOLED_BATCHES)):
            tokenizer = tokenizer or self._tokenizer()
            for ids, offsets in (
                _encode_by_word(tokenizer, pool)
                if self.by_word
                else _encode_full_texts(tokenizer, pool)
            ):
                yield np.insert(
                    ids.astype(self.id_type), offsets[1:], self.end_id
                ), offsets + np.arange(len(offsets))

    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _encode_full_texts(
    tokenizer: Tokenizer, batches: list[pa.Array]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for texts in batches:
        ids = [
            np.array(tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
            for text in texts.to_pylist()
        ]
        yield np.concatenate(ids), lengths_to_offsets(
            [len(text_ids) for text_ids in ids]
        )


def _encode_by_word(
    tokenizer: Tokenizer, batches: list[pa.Array]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    vocabularies, codes, offsets = zip(
        *(
            split_words(pc.ascii_lower(texts), signs=_PUNCTUATION)[:3]
            for texts in batches
        )
    )
    pooled = pa.concat_arrays(vocabularies).dictionary_encode()
    ids, starts, lengths = _encode_words(tokenizer, pooled.dictionary)
    index_maps = np.split(
        pooled.indices.to_numpy(),
        np.cumsum([len(vocabulary) for vocabulary in vocabularies]),
    )
    for index_map, batch_codes, batch_offsets in zip(index_maps, codes, offsets):
        batch_starts = starts[index_map][batch_codes]
        batch_lengths = lengths[index_map][batch_codes]
        yield ids[concat_ranges(batch_starts, batch_lengths)], lengths_to_offsets(
            batch_lengths
        )[batch_offsets]


def _encode_words(
    tokenizer: Tokenizer, words: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all words, with each word's start offset and token count.

    Words of only ASCII letters skip normalization and pre-tokenization, which is most of a tokenizer's work.
    """
    is_alpha = pc.ascii_is_alpha(words).to_numpy(zero_copy_only=False)
    id_chunks, (starts, lengths), n_ids = (
        [np.empty(0, np.uint32)],
        np.zeros((2, len(words)), np.int64),
        0,
    )
    for indices, encode in (
        (np.flatnonzero(is_alpha), _encode_with_model),
        (np.flatnonzero(~is_alpha), _encode_with_tokenizer),
    ):
        for chunk in iter_bounded_slices(
            pc.binary_length(words.take(indices)).to_numpy(), _CHARACTERS_PER_CALL
        ):
            ids, offsets = encode(
                tokenizer,
                words.take(indices[chunk]).to_numpy(zero_copy_only=False).tolist(),
            )
            id_chunks.append(np.array(ids, np.uint32))
            starts[indices[chunk]], lengths[indices[chunk]], n_ids = (
                n_ids + offsets[:-1],
                np.diff(offsets),
                n_ids + len(ids),
            )
    return np.concatenate(id_chunks), starts, lengths


def _encode_with_model(
    tokenizer: Tokenizer, words: list[str]
) -> tuple[list[int], np.ndarray]:
    tokens = list(map(tokenizer.model.tokenize, words))
    return [
        token.id for word_tokens in tokens for token in word_tokens
    ], lengths_to_offsets(list(map(len, tokens)))


def _encode_with_tokenizer(
    tokenizer: Tokenizer, words: list[str]
) -> tuple[list[int], np.ndarray]:
    """Encode the words in one call and map tokens back to words by their character offsets."""
    tokens = tokenizer.encode(" ".join(words), add_special_tokens=False)
    word_starts = lengths_to_offsets([len(word) + 1 for word in words])
    return tokens.ids, np.searchsorted(
        [start for start, _ in tokens.offsets], word_starts
    )
