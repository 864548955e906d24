"""Test lattice scores against a brute-force sum over all segmentations, and token counts against plain Python."""

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from feedlake.llm.likelihood import SubwordModel, score_likelihood
from feedlake.llm.queries import document_likelihoods
from feedlake.llm.tables import read_corpus_table, resolve_vocabulary_path
from tests.llm.corpus import documents, is_held_out, split_words
from tests.support.compare import assert_same_rows, collect_dicts, tuples
from tests.support.inputs import read_table_rows

SCORES = {
    b"a": -1,
    b"b": -2,
    b" ": -3,
    b" a": -2,
    b"ab": -1.5,
    b"ba": -4,
    b"aba": -3,
    b" abb": -5,
    "\xe9".encode(): -6,
}
PIECES = [
    *(bytes([byte]) for byte in range(256)),
    *(piece for piece in SCORES if len(piece) > 1),
]
TEXTS = ["abab A\xe9ba abba", "ababa\tb abab", None, "zzz abb", "baba abab"]


def _segmentations(encoded: bytes) -> Iterator[list[bytes]]:
    if not encoded:
        yield []
    for piece in filter(encoded.startswith, PIECES):
        yield from ([piece, *rest] for rest in _segmentations(encoded[len(piece) :]))


def _weighted_segmentations(
    text: str | None, probs: dict[bytes, float]
) -> list[tuple[list[bytes], float]]:
    normalized = "".join(f" {word}" for word in split_words(text)) + "\n"
    return [
        (pieces, math.prod(map(probs.get, pieces)))
        for pieces in _segmentations(normalized.encode())
    ]


@pytest.mark.parametrize("frequent_words", [0, 2, 100])
def test_fit_and_scores_match_brute_force_segmentation(spark, frequent_words):
    model = SubwordModel.from_scores(SCORES)
    initial_probs = dict(zip(PIECES, np.exp(model.log_weights)))
    counts = Counter(
        {piece: prob * len(PIECES) for piece, prob in initial_probs.items()}
    )
    for segmentations in (
        _weighted_segmentations(text, initial_probs) for text in TEXTS[:-1]
    ):
        total = sum(weight for _, weight in segmentations)
        for piece, weight in (
            (piece, weight) for pieces, weight in segmentations for piece in pieces
        ):
            counts[piece] += weight / total
    fitted_probs = {piece: count / counts.total() for piece, count in counts.items()}
    expected = [
        math.log10(
            sum(weight for _, weight in _weighted_segmentations(text, fitted_probs))
        )
        for text in TEXTS
    ]

    scored_df = score_likelihood(
        documents(spark, TEXTS), model, col("doc_id") < 4, 1, frequent_words
    )
    assert [
        score for _, score in tuples(scored_df, "doc_id", "score")
    ] == pytest.approx(expected)


def test_long_word_does_not_underflow():
    model = SubwordModel.from_scores({b"a": 0, b"aa": 0})
    ((_, lattice),) = model.lattices(pa.array(["a" * 20_000, "a" * 20_001]))
    shorter_score, longer_score = lattice.log_marginals()
    prob = 1 / 257
    assert math.exp(longer_score - shorter_score) == pytest.approx(
        (prob + math.sqrt(prob**2 + 4 * prob)) / 2
    )


def test_counts_and_base_scores_match_reference(spark, corpus_dir):
    rows = [
        (row["doc_id"], [*split_words(row["text"]), None])
        for row in read_table_rows(corpus_dir, "documents")
    ]
    counts = Counter(
        token
        for doc_id, tokens in rows
        if not is_held_out(doc_id, 7)
        for token in tokens
    )
    total = counts.total()
    expected = [
        {
            "doc_id": doc_id,
            "held_out": is_held_out(doc_id, 7),
            "n_tokens": len(tokens),
            "n_known": sum(token in counts for token in tokens),
            "train_tokens": total,
            "base_score": sum(
                math.log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in tokens
            ),
        }
        for doc_id, tokens in rows
    ]
    scored_df = document_likelihoods(spark, corpus_dir)
    assert_same_rows(scored_df.drop("score", "bits_per_token"), expected)
    assert all(-math.inf < row["score"] < 0 for row in collect_dicts(scored_df))


def test_fitting_improves_held_out_likelihood(spark, sample_dir):
    model = SubwordModel.from_sentencepiece(
        resolve_vocabulary_path("piece_bpe_32k.model")
    )
    corpus = read_corpus_table(spark, sample_dir, "documents")
    scored_dfs = (
        score_likelihood(corpus, model, col("doc_id") < 500, num_passes)
        for num_passes in (0, 2)
    )
    before, after = (
        df.filter("NOT in_training").agg(F.sum("score")).first()[0] for df in scored_dfs
    )
    assert after > 0.8 * before
