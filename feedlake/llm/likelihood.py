"""Document likelihood under a unigram subword model, marginalised over all segmentations.

Pieces and initial weights come from an existing SentencePiece vocabulary, and a few iterations of expectation
maximisation (EM) fit the weights to the corpus. No piece spans a space, so a document's probability factorises over its
words and an end-of-document token. Lattices are therefore built per distinct word rather than per occurrence.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    zeroifnull,
)
from sentencepiece import SentencePieceProcessor

from feedlake.llm.arrays import reduce_lists, iter_bounded_slices
from feedlake.llm.batches import (
    add_batch_columns,
    get_binary_buffers,
    to_list_array,
    map_batches,
)
from feedlake.llm.columns import heaviest, text_or_empty
from feedlake.llm.lattice import Lattice, PieceTrie
from feedlake.llm.words import split_words
from feedlake.sinks.scratch import stage, staged

# Limits on the number and byte length of frequent words shipped in the task closure. All other words are joined.
MAX_FREQUENT_WORDS = 300_000
_FREQUENT_WORD_BYTES = 40

# The end-of-document token is the empty string. It is encoded as a newline, which cannot occur in a word.
_END, _END_SPELLING = "", "\n"

_LATTICE_BYTES = 1 << 18
_SUM_COLUMNS = ("n_known", "log_counts", "score")


@dataclass(frozen=True)
class SubwordModel:
    """Subword pieces and their natural-log probabilities."""

    trie: PieceTrie
    log_weights: np.ndarray

    @classmethod
    def from_scores(cls, scores: dict[bytes, float]) -> "SubwordModel":
        """Normalise log ``scores`` into a model. A space marks a word start. Missing bytes get the minimum score."""
        min_score = min(scores.values(), default=0.0)
        scores = {bytes([byte]): min_score for byte in range(256)} | scores
        weights = np.array(list(scores.values()), float)
        return cls(PieceTrie(list(scores)), weights - np.logaddexp.reduce(weights))

    @classmethod
    def from_sentencepiece(cls, path: str) -> "SubwordModel":
        """Load a model from a SentencePiece file.

        Unigram scores are log probabilities. BPE scores are negated integer ranks, which are converted to
        probabilities using Zipf's law.
        """
        processor = SentencePieceProcessor(model_file=path)
        special_piece_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        piece_ids = [
            piece_id
            for piece_id in range(len(processor))
            if not any(check(piece_id) for check in special_piece_checks)
        ]
        scores = np.array([processor.get_score(piece_id) for piece_id in piece_ids])
        if np.array_equal(scores, scores.round()):
            scores = -np.log(1 + np.clip(-scores, 0, len(piece_ids)))
        pieces = (
            processor.id_to_piece(piece_id).replace("\u2581", " ").encode()
            for piece_id in piece_ids
        )
        return cls.from_scores(
            {
                piece: score
                for piece, score in zip(pieces, scores)
                if b" " not in piece[1:]
            }
        )

    def lattices(self, words: pa.Array) -> Iterator[tuple[slice, Lattice]]:
        """Split ``words`` into consecutive chunks and yield each chunk's slice and lattice."""
        encoded_words = pc.if_else(
            pc.equal(words, _END),
            _END_SPELLING,
            pc.utf8_replace_slice(words, 0, 0, " "),
        )
        for chunk in iter_bounded_slices(
            pc.binary_length(encoded_words).to_numpy(), _LATTICE_BYTES
        ):
            yield chunk, Lattice(
                self.trie, self.log_weights, *get_binary_buffers(encoded_words[chunk])
            )


def score_likelihood(
    documents: DataFrame,
    model: SubwordModel,
    is_training: Column,
    n_iterations: int = 2,
    max_frequent_words: int = MAX_FREQUENT_WORDS,
) -> DataFrame:
    """Fit ``model`` for ``n_iterations`` on the documents where ``is_training`` is true, then score every document.

    The full ``text`` is tokenised by lowercasing A-Z, splitting on ASCII whitespace and appending an end-of-document
    token. Null or empty texts have only that token. The result has one row per input row, including duplicates and
    rows with null ids, and only these columns:

    - ``doc_id``, ``in_training`` and ``n_tokens``;
    - ``score``: the log10 probability of the text under the subword model, also expressed as ``bits_per_token``;
    - ``base_score``: the log10 probability under a word unigram baseline with add-one smoothing, along with
      ``n_known`` (the number of tokens seen in training) and ``train_tokens``.

    With no training rows or zero iterations, the initial weights are used.
    """
    spark = documents.sparkSession
    texts = documents.select(
        "doc_id",
        coalesce(is_training, lit(False)).alias("in_training"),
        text_or_empty(),
    )
    with staged(spark, count_words(texts)) as counts:
        train_tokens, vocab_size = counts.agg(
            zeroifnull(F.sum("count")), count_if(col("count") > 0)
        ).first()
        with staged(
            spark, _score_words(counts, fit_weights(model, counts, n_iterations))
        ) as word_scores:
            document_scores = stage(
                _sum_document_scores(texts, word_scores, max_frequent_words)
            )
    base_score = col("log_counts") - col("n_tokens") * log10(
        lit(train_tokens + vocab_size + 1)
    )
    return document_scores.select(
        "doc_id",
        "in_training",
        "n_tokens",
        "n_known",
        lit(train_tokens).cast("long").alias("train_tokens"),
        base_score.alias("base_score"),
        "score",
        (-col("score") / col("n_tokens") / log10(lit(2))).alias("bits_per_token"),
    )


def count_words(texts: DataFrame) -> DataFrame:
    """Count each ``word`` in ``text``, over the ``in_training`` rows (``count``) and over all rows (``uses``)."""

    def count_batch_words(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            vocabulary, codes, offsets = _tokenize(batch["text"])
            is_training = np.repeat(
                batch["in_training"].to_numpy(zero_copy_only=False), np.diff(offsets)
            )
            counts = np.bincount(codes[is_training], minlength=len(vocabulary))
            yield {"word": vocabulary, "count": counts, "uses": np.bincount(codes)}

    counts = map_batches(
        texts.select("in_training", "text"),
        count_batch_words,
        "word string, count long, uses long",
    )
    return counts.groupBy("word").agg(
        F.sum("count").alias("count"), F.sum("uses").alias("uses")
    )


def fit_weights(
    model: SubwordModel, counts: DataFrame, n_iterations: int
) -> SubwordModel:
    """Fit the weights to the word ``counts`` with EM. The initial weights act as a prior, so no weight drops to 0."""
    prior = np.exp(model.log_weights) * len(model.log_weights)
    for _ in range(n_iterations):
        totals = prior + _compute_expected_counts(
            model, counts.filter(col("count") > 0).select("word", "count")
        )
        model = SubwordModel(model.trie, np.log(totals / totals.sum()))
    return model


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary, token codes and offsets, with an end-of-document token appended to each text."""
    words = split_words(pc.ascii_lower(texts))
    codes = np.insert(words.codes, words.offsets[1:], len(words.vocabulary))
    return (
        pa.concat_arrays([words.vocabulary, pa.array([_END])]),
        codes,
        words.offsets + np.arange(len(texts) + 1),
    )


def _compute_expected_counts(model: SubwordModel, counts: DataFrame) -> np.ndarray:
    def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        totals = np.zeros(len(model.log_weights))
        for batch in batches:
            for chunk, lattice in model.lattices(batch["word"]):
                totals += lattice.expected_counts(batch["count"].to_numpy()[chunk])
        yield {"piece": np.flatnonzero(totals), "count": totals[totals > 0]}

    totals = (
        map_batches(counts, count_pieces, "piece int, count double")
        .groupBy("piece")
        .sum("count")
        .toArrow()
    )
    return np.bincount(
        totals[0].to_numpy(), totals[1].to_numpy(), len(model.log_weights)
    )


def _score_words(counts: DataFrame, model: SubwordModel) -> DataFrame:
    """Compute each word's per-occurrence contribution to the document totals."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            yield from (
                {"score": lattice.log_marginals() / np.log(10)}
                for _, lattice in model.lattices(batch["word"])
            )

    scored = add_batch_columns(counts, score_batches, "score double", word=col("word"))
    n_known = (col("count") > 0).cast("long")
    log_counts = log10(col("count") + 1)
    return scored.select(
        "word",
        "uses",
        n_known.alias("n_known"),
        log_counts.alias("log_counts"),
        "score",
    )


def _sum_document_scores(
    texts: DataFrame, word_scores: DataFrame, max_frequent_words: int
) -> DataFrame:
    """Sum scores per document. To avoid join skew, frequent words are summed map-side and only rare ones shuffled."""
    short_words = word_scores.filter(octet_length("word") <= _FREQUENT_WORD_BYTES)
    frequent_words = (
        heaviest(short_words, col("uses"), max_frequent_words)
        .select("word", *_SUM_COLUMNS)
        .toArrow()
        .combine_chunks()
    )

    def sum_frequent_word_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        word_to_index = {
            word: index for index, word in enumerate(frequent_words["word"].to_numpy())
        }
        values = {
            name: np.append(frequent_words[name].to_numpy(), 0) for name in _SUM_COLUMNS
        }
        for batch in batches:
            vocabulary, codes, offsets = _tokenize(batch["text"])
            indices = np.array(
                [
                    word_to_index.get(word, -1)
                    for word in vocabulary.to_numpy(zero_copy_only=False)
                ]
            )[codes]
            rare_words = to_list_array(
                vocabulary.take(codes[indices < 0]), reduce_lists(indices < 0, offsets)
            )
            sums = {
                name: reduce_lists(values[name][indices], offsets)
                for name in _SUM_COLUMNS
            }
            yield sums | {"n_tokens": np.diff(offsets), "rare": rare_words}

    schema = "n_tokens long, n_known long, log_counts double, score double, rare array<string>"
    partial_scores = add_batch_columns(
        texts, sum_frequent_word_scores, schema, text=col("text")
    ).drop("text")
    partial_scores = stage(
        partial_scores.withColumn("row", monotonically_increasing_id())
    )
    rare_word_scores = partial_scores.select("row", explode("rare").alias("word")).join(
        word_scores, "word"
    )
    rare_totals = rare_word_scores.groupBy("row").agg(
        *(F.sum(name).alias(f"rare_{name}") for name in _SUM_COLUMNS)
    )
    totals = (
        (col(name) + zeroifnull(f"rare_{name}")).alias(name) for name in _SUM_COLUMNS
    )
    return partial_scores.join(rare_totals, "row", "left").select(
        "doc_id", "in_training", "n_tokens", *totals
    )
