"""Document quality classifier: a factorisation machine over hashed words, text statistics and metadata."""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, broadcast, isnotnull, lit, pmod, xxhash64

from feedlake.llm.arrays import (
    count_list_values,
    reduce_lists,
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
)
from feedlake.llm.batches import (
    add_batch_columns,
    to_binary_array,
    get_binary_buffers,
    map_batches,
)
from feedlake.llm.columns import text_or_empty
from feedlake.llm.factorization import (
    FactorizationMachine,
    SparseRows,
    fit_factorization_machine,
)
from feedlake.llm.words import TokenizedTexts, hash_strings, split_words
from feedlake.operators.frames import last_per_key

# Byte classes whose relative frequencies are included in the text statistics.
_BYTE_KINDS = (
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".,;:'\"()-",
    b"!?",
    b"#$%&*+/<=>@[\\]^_`{|}~",
    b" \t",
    b"\n",
)
_N_STATISTICS = len(_BYTE_KINDS) + 9

# Piecewise linear encoding: each statistic expands to this many consecutive 0-to-1 ramps, allowing non-linear effects.
_RAMPS = 8
_N_DENSE = 1 + _N_STATISTICS * _RAMPS
_METADATA_BUCKETS = 1 << 10


@dataclass(frozen=True)
class QualityFeatures:
    """Feature extractor for documents. Each ``metadata`` entry is an SQL expression for a categorical feature."""

    word_buckets: int = 1 << 14
    metadata: Sequence[str] = ()

    @property
    def size(self) -> int:
        return _N_DENSE + _METADATA_BUCKETS + self.word_buckets

    def inputs(self) -> dict[str, Column]:
        """Return the input columns required by ``rows``."""
        category_hashes = (
            xxhash64(lit(expr), F.expr(expr).cast("string")) for expr in self.metadata
        )
        buckets = array(
            *(
                pmod(category_hash, lit(_METADATA_BUCKETS))
                for category_hash in category_hashes
            )
        )
        return {"text": text_or_empty(), "metadata": buckets.cast("array<int>")}

    def rows(self, batch: pa.RecordBatch) -> SparseRows:
        """Build each document's sparse features: bias term, statistics, categories and L2-normalised word weights."""
        n_texts = batch.num_rows
        words = split_words(pc.ascii_lower(batch["text"]))
        word_hashes = hash_strings(words.vocabulary)[words.codes]
        statistics = np.sqrt(
            _compute_text_statistics(batch["text"], words, word_hashes)
        )
        ramps = np.clip(
            statistics[:, :, None] * _RAMPS - np.arange(_RAMPS), 0, 1
        ).reshape(n_texts, -1)
        categories = (
            batch["metadata"].flatten().to_numpy().reshape(n_texts, len(self.metadata))
        )
        fixed_indices = np.hstack(
            [np.tile(np.arange(_N_DENSE), (n_texts, 1)), _N_DENSE + categories]
        )
        fixed_values = np.hstack(
            [np.ones((n_texts, 1)), ramps / 2, np.full(categories.shape, 0.5)]
        )

        buckets, counts, offsets = count_list_values(
            (word_hashes % self.word_buckets).astype(int),
            words.offsets,
            self.word_buckets,
        )
        weights = np.sqrt(counts / np.repeat(words.lengths, np.diff(offsets)))
        insert_positions = np.repeat(offsets[:-1], fixed_indices.shape[1])
        return SparseRows(
            np.insert(
                _N_DENSE + _METADATA_BUCKETS + buckets,
                insert_positions,
                fixed_indices.ravel(),
            ).astype(np.int32),
            np.insert(weights, insert_positions, fixed_values.ravel()).astype(
                np.float32
            ),
            offsets + np.arange(n_texts + 1) * fixed_indices.shape[1],
        )


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality classifier. If ``training_rows`` is 0, every document scores 0.5."""

    features: QualityFeatures
    machine: FactorizationMachine
    training_rows: int


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    features: QualityFeatures = QualityFeatures(),
    rank: int = 4,
    max_training_rows: int = 10_000,
) -> QualityModel:
    """Train a binary classifier on the 0/1 column ``label`` of ``labels``, joined to ``documents`` on ``doc_id``.

    The model is fitted on at most ``max_training_rows`` labelled documents, sampled by a hash of their id. Null ids
    and labels are ignored. For duplicate ids, the labels are averaged and one of the texts is used.
    """

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            rows = features.rows(batch)
            sparse_columns = {
                "features": to_binary_array(rows.features, rows.offsets),
                "values": to_binary_array(rows.values, rows.offsets),
            }
            yield sparse_columns | {"draw": batch["draw"], "label": batch["label"]}

    mean_labels = (
        labels.filter(isnotnull(label)).groupBy("doc_id").agg(avg(label).alias("label"))
    )
    matched_labels = mean_labels.join(
        documents.select("doc_id").distinct(), "doc_id"
    ).withColumn("draw", xxhash64("doc_id"))
    sampled_labels = broadcast(matched_labels.orderBy("draw").limit(max_training_rows))
    inputs = documents.select(
        "doc_id", *(column.alias(name) for name, column in features.inputs().items())
    )
    sample = last_per_key(
        inputs.join(sampled_labels, "doc_id"), ["doc_id"], ["text", "metadata"]
    )
    schema = "draw long, label double, features binary, values binary"
    table = map_batches(sample, extract_features, schema).toArrow().sort_by("draw")

    (indices, offsets), (values, _) = (
        get_binary_buffers(table[name].combine_chunks())
        for name in ("features", "values")
    )
    rows = SparseRows(indices.view(np.int32), values.view(np.float32), offsets // 4)
    return QualityModel(
        features,
        fit_factorization_machine(rows, table["label"].to_numpy(), features.size, rank),
        len(table),
    )


def score_quality(
    documents: DataFrame, model: QualityModel, output: str = "score"
) -> DataFrame:
    """Add the predicted probability of label 1 as the column ``output``, replacing any column with that name.

    The full ``text`` is used without truncation. Null text is scored as empty, and null metadata is treated as its own
    category. Rows with identical text and metadata get identical scores.
    """

    def predict_quality(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        return (
            {output: model.machine.probabilities(model.features.rows(batch))}
            for batch in batches
        )

    return add_batch_columns(
        documents, predict_quality, f"`{output}` double", **model.features.inputs()
    )


def _compute_text_statistics(
    texts: pa.Array, words: TokenizedTexts, word_hashes: np.ndarray
) -> np.ndarray:
    """Compute per-text statistics in [0, 1]: byte class ratios, word count, word and line lengths, and repetition."""
    data, byte_offsets = get_binary_buffers(texts)
    class_lookup = np.full(256, len(_BYTE_KINDS), np.uint8)
    for class_id, class_bytes in enumerate(_BYTE_KINDS):
        class_lookup[list(class_bytes)] = class_id
    byte_classes = class_lookup[data]
    n_bytes = np.maximum(np.diff(byte_offsets), 1)
    n_words = np.maximum(words.lengths, 1)
    byte_ratios = [
        reduce_lists(byte_classes == class_id, byte_offsets) / n_bytes
        for class_id in range(len(_BYTE_KINDS))
    ]

    lines = split_words(texts, b"\n")
    word_lengths = words.ends - words.starts
    _, counts, offsets = count_list_values(
        words.codes, words.offsets, len(words.vocabulary)
    )
    n_trigrams = np.maximum(words.lengths - 2, 0)
    starts = concat_ranges(words.offsets[:-1], n_trigrams)
    trigram_hashes = (
        splitmix64(splitmix64(word_hashes[starts]) ^ word_hashes[starts + 1])
        ^ word_hashes[starts + 2]
    ) >> 32
    structure_statistics = [
        np.log2(1 + words.lengths) / 20,
        reduce_lists(word_lengths, words.offsets) / n_words / 20,
        reduce_lists(word_lengths <= 3, words.offsets) / n_words,
        reduce_lists(word_lengths == 1, words.offsets) / n_words,
        words.lengths / np.maximum(lines.lengths, 1) / 200,
        reduce_lists(counts, offsets, np.maximum) / n_words,
        np.diff(offsets) / n_words,
        _compute_repetition_ratio(
            trigram_hashes.astype(np.int64), lengths_to_offsets(n_trigrams), 1 << 32
        ),
        _compute_repetition_ratio(lines.codes, lines.offsets, len(lines.vocabulary)),
    ]
    return np.minimum(np.column_stack(byte_ratios + structure_statistics), 1)


def _compute_repetition_ratio(
    values: np.ndarray, offsets: np.ndarray, upper_bound: int
) -> np.ndarray:
    lengths = np.diff(offsets)
    return (
        lengths - np.diff(count_list_values(values, offsets, upper_bound)[2])
    ) / np.maximum(lengths, 1)
