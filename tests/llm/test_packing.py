"""Packed pieces reproduce the tokenizer's ids, fill their sequences, and follow Hilbert curve order."""

import zlib
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as example_settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from feedlake.llm.hilbert import compute_hilbert_keys
from feedlake.llm.packing import assemble_sequences, pack_documents
from feedlake.llm.queries import packed_pieces, build_training_pieces
from feedlake.llm.tables import read_corpus_table, resolve_vocabulary_path
from feedlake.llm.tokenizing import Encoding
from tests.llm.corpus import documents
from tests.support.compare import assert_same_rows, collect_dicts, tuples
from tests.support.inputs import read_table_rows

WORD_FILE = resolve_vocabulary_path("word_bpe_49k.json")
BYTE_FILE = resolve_vocabulary_path("byte_bpe_50k.json")


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    keys = compute_hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert set(np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1)) == {1}


@example_settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.text(
            st.sampled_from("aZs t'.,!-<|>1\n\x1c\xa0\xc9\u0301\u0130\u03a3"),
            max_size=40,
        ),
        min_size=60,
    )
)
def test_encoding_by_word_matches_full_text_encoding(texts):
    tokenizer = Tokenizer.from_file(WORD_FILE)
    encoded = Encoding.from_file(WORD_FILE, 1, by_word=True).encode(
        pa.array([text]) for text in texts
    )
    assert [ids.tolist() for ids, _ in encoded] == [
        [*tokenizer.encode(text).ids, 1] for text in texts
    ]


def test_encoding_by_word_rejects_whitespace_sensitive_tokenizer():
    with pytest.raises(ValueError, match="other ids"):
        Encoding.from_file(BYTE_FILE, 1, by_word=True)


def test_pieces_are_contiguous_and_contain_every_token_once(spark, corpus_dir):
    pieces = collect_dicts(
        build_training_pieces(read_corpus_table(spark, corpus_dir, "documents"))
    )
    pieces.sort(key=lambda piece: (piece["sequence_id"], piece["offset"]))
    position, reassembled = 0, []
    for piece in pieces:
        assert divmod(position, 2048) == (piece["sequence_id"], piece["offset"])
        assert 0 < piece["length"] == len(piece["ids"]) // 4 <= 2048 - piece["offset"]
        assert piece["ids_crc32"] == zlib.crc32(piece["ids"])
        doc_id, doc_tokens, ids = (
            reassembled.pop()
            if piece["start"]
            else (piece["doc_id"], piece["doc_tokens"], b"")
        )
        assert (doc_id, doc_tokens, len(ids) // 4) == (
            piece["doc_id"],
            piece["doc_tokens"],
            piece["start"],
        )
        reassembled.append((doc_id, doc_tokens, ids + piece["ids"]))
        position += piece["length"]
    assert [piece["curve_key"] for piece in pieces] == sorted(
        piece["curve_key"] for piece in pieces
    )

    tokenizer = Tokenizer.from_file(WORD_FILE)
    expected = (
        (row["doc_id"], [*tokenizer.encode(row["text"] or "").ids, 1])
        for row in read_table_rows(corpus_dir, "documents")
    )
    assert Counter(reassembled) == Counter(
        (doc_id, len(ids), np.array(ids, "<u4").tobytes()) for doc_id, ids in expected
    )


def test_packing_clusters_similar_documents_and_is_independent_of_partitioning(
    spark, sample_dir, settings
):
    pieces = collect_dicts(packed_pieces(spark, sample_dir))
    lang_by_id = {
        row["doc_id"]: row["lang"] for row in read_table_rows(sample_dir, "documents")
    }
    starts = sorted(
        (row["sequence_id"], row["offset"], lang_by_id[row["doc_id"]])
        for row in pieces
        if not row["start"]
    )
    ordered_langs = np.array([lang for *_, lang in starts])
    chance_match_rate = sum(
        (count / len(ordered_langs)) ** 2 for count in Counter(ordered_langs).values()
    )
    assert (ordered_langs[1:] == ordered_langs[:-1]).mean() > max(
        0.85, 1.8 * chance_match_rate
    )

    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    assert_same_rows(packed_pieces(spark, sample_dir), pieces)


def test_sequences_are_padded_and_decode_to_original_text(spark):
    text = "Two  spaces,\na line and \U0001f48a."
    pieces_df = pack_documents(
        documents(spark, [text]),
        Encoding.from_file(BYTE_FILE, 70_000),
        sequence_length=5,
    )
    sequences = tuples(
        assemble_sequences(pieces_df, sequence_length=5, pad_id=9),
        "sequence_id",
        "ids",
        "n_tokens",
    )
    ids = np.frombuffer(b"".join(ids for _, ids, _ in sequences), "<u4").tolist()
    total_tokens = sum(n_tokens for *_, n_tokens in sequences)
    assert Tokenizer.from_file(BYTE_FILE).decode(ids[: total_tokens - 1]) == text
    assert ids[total_tokens - 1 :] == [70_000] + [9] * (
        5 * len(sequences) - total_tokens
    )
