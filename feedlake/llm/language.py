"""Language identification with word-to-n-gram backoff (Jauhiainen, Linden and Jauhiainen, "HeLI", 2016).

In-vocabulary words are scored by their log frequency in each language. Out-of-vocabulary (OOV) words back off to the
mean score of their longest known character n-grams. The predicted language has the highest mean score over all words.

The model stores every word and n-gram seen in training. Frequent words are shipped in the task closure for map-side
lookup, and the rest are joined. Scores are integers, so both paths produce identical results.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    avg,
    coalesce,
    col,
    explode,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    log10,
    max_by,
    md5,
    monotonically_increasing_id,
    octet_length,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from feedlake.llm.arrays import (
    reduce_lists,
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
)
from feedlake.llm.batches import (
    add_batch_columns,
    to_list_array,
    map_batches,
    coalesce_batches,
)
from feedlake.llm.columns import heaviest, text_or_empty
from feedlake.llm.words import TokenizedTexts, hash_strings, split_words
from feedlake.operators.frames import unused_column_name, union_by_name
from feedlake.operators.joins import broadcast_if_few, join_aggregate
from feedlake.sinks.scratch import stage, staged

UNDETERMINED = "und"

# Reject label columns with more distinct values than this, since they are unlikely to hold language codes.
MAX_LANGUAGES = 5000

# Size limits for the vocabulary shipped with each task and for each word in it. They do not affect results.
FREQUENT_VOCAB_BYTES = 8 << 20
_FREQUENT_WORD_BYTES = 40

_NON_LETTER_BYTES = bytes(byte for byte in range(128) if not chr(byte).isalpha())

# A feature's order is its n-gram length. Whole words use this sentinel.
_WORD_ORDER = 0

# Fixed-point scale for log10 scores: a tenfold increase in frequency adds this amount.
LOG10_SCALE = 1 << 24


@dataclass(frozen=True)
class LanguageModel:
    """Per-language ``counts`` for each ``word`` and for each hashed ``ngram`` of each ``order``.

    Count arrays are aligned with ``languages``. ``totals`` holds their sums by order.
    """

    languages: list[str]
    words: DataFrame
    ngrams: DataFrame
    totals: dict[int, list[int]]

    def word_scores(self) -> DataFrame:
        """Return each ``word`` with its per-language ``scores`` and its highest count in any language (``uses``)."""
        return self.words.select(
            "word",
            array_max("counts").alias("uses"),
            self._scores(_WORD_ORDER).alias("scores"),
        )

    def ngram_scores(self) -> DataFrame:
        """Return each ``ngram`` with its ``order`` and per-language ``scores``."""
        scores = coalesce(
            *(when(col("order") == order, self._scores(order)) for order in self.totals)
        )
        return self.ngrams.select("ngram", "order", scores.alias("scores"))

    def _scores(self, order: int) -> Column:
        """Return log frequencies relative to a floor, a tenth of the lowest possible frequency. Zero counts score 0."""
        floor = -math.log10(10 * max(self.totals[order]))
        scores = (
            when(count > 0, (log10(count / total) - floor) * LOG10_SCALE)
            .otherwise(0)
            .cast("int")
            for count, total in zip(
                _unpack_by_language("counts", self.languages), self.totals[order]
            )
        )
        return array(*scores)


def train_language_model(
    documents: DataFrame, max_ngram_order: int = 4
) -> LanguageModel:
    """Train a model by counting the words and n-grams in ``text`` per ``lang``, without pruning.

    Rows with a null or 'und' ``lang``, or with no letters, are ignored. Duplicate rows are counted each time.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for language in pc.unique(batch["lang"]):
                tokens = _tokenize(
                    batch["text"].filter(pc.equal(batch["lang"], language))
                )
                words, lengths = _extract_letter_runs(tokens.vocabulary)
                counts = np.repeat(np.bincount(tokens.codes), lengths)
                yield {
                    "lang": pa.repeat(language, len(words)),
                    "word": words,
                    "count": counts,
                }

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        return (
            _count_ngrams(batch, order + 1)
            for batch in coalesce_batches(batches)
            for order in range(max_ngram_order)
        )

    def sum_counts(counts: Iterable[Column]) -> Column:
        return array(*map(F.sum, counts)).cast("array<long>").alias("counts")

    labelled = documents.filter(col("lang") != UNDETERMINED).select(
        "lang", text_or_empty()
    )
    labels = sorted(
        row.lang for row in labelled.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(labels) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    counts_by_label = sum_counts(
        when(col("lang") == label, col("count")).otherwise(0) for label in labels
    )
    summed_counts = sum_counts(_unpack_by_language("counts", labels))

    words = map_batches(labelled, count_words, "lang string, word string, count long")
    words = stage(words.groupBy("word").agg(counts_by_label))
    ngrams = map_batches(
        words, count_ngrams, "order int, ngram long, counts array<long>"
    )
    ngrams = stage(ngrams.groupBy("order", "ngram").agg(summed_counts))
    totals = dict(
        union_by_name([words.withColumn("order", lit(_WORD_ORDER)), ngrams])
        .groupBy("order")
        .agg(summed_counts)
        .collect()
    )

    trained_indices = [
        index for index, total in enumerate(totals.get(_WORD_ORDER, [])) if total
    ]
    counts = array(*(get("counts", index) for index in trained_indices))
    return LanguageModel(
        [labels[index] for index in trained_indices],
        words.withColumn("counts", counts),
        ngrams.withColumn("counts", counts),
        {
            order: [total[index] for index in trained_indices]
            for order, total in totals.items()
        },
    )


def predict_languages(
    documents: DataFrame,
    model: LanguageModel,
    key: Column,
    frequent_vocab_bytes: int = FREQUENT_VOCAB_BYTES,
) -> DataFrame:
    """Return ``key``, ``lang_pred`` and a ``score`` from 0 to 1 for each row, based only on its full ``text``.

    The score is the probability of the predicted language given one average word, times the fraction of words the
    model could score. The result is 'und' with score 0 if the text is null or has no letters, or if the model has no
    languages. Ties are broken alphabetically. Keys may be duplicated or null. The text column is never shuffled.
    """
    texts = documents.select(key.alias("key"), text_or_empty())
    if not model.languages:
        return texts.select(
            "key", lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score")
        )

    n_words = col("n_words")
    n_known = col("n_known")
    max_score = array_max("scores")
    language = get(
        lit(model.languages), (array_position("scores", max_score) - 1).cast("int")
    )
    odds = transform(
        "scores",
        lambda score: F.pow(
            10, (score - max_score) / LOG10_SCALE / greatest(n_known, lit(1))
        ),
    )
    score = (
        n_known
        / n_words
        / aggregate(odds, lit(0.0), lambda total, value: total + value)
    )
    prediction_columns = [
        when(n_words > 0, language).otherwise(UNDETERMINED).alias("lang_pred"),
        when(n_words > 0, score).otherwise(0.0).alias("score"),
    ]
    partial_scores = _score_frequent_words(
        texts, model, frequent_vocab_bytes
    ).withColumn("row", monotonically_increasing_id())
    with staged(documents.sparkSession, partial_scores) as partial_scores:
        return stage(
            _add_rare_word_scores(partial_scores, model).select(
                "key", *prediction_columns
            )
        )


def identify_language(
    documents: DataFrame,
    model: LanguageModel,
    output_columns: tuple[str, str] = ("lang_pred", "score"),
) -> DataFrame:
    """Add the ``predict_languages`` results as ``output_columns``, replacing any existing columns with those names."""
    join_key = unused_column_name(documents, "text_digest")
    predictions = stage(
        predict_languages(documents, model, _text_digest())
        .distinct()
        .toDF(join_key, *output_columns)
    )
    return (
        documents.withColumn(join_key, _text_digest())
        .drop(*output_columns)
        .join(broadcast_if_few(predictions), join_key)
        .drop(join_key)
    )


def drop_unknown_languages(
    documents: DataFrame, model: LanguageModel, min_score: float
) -> DataFrame:
    """Keep rows whose language is identified with at least ``min_score``, filling null ``lang`` from the prediction.

    Only predictions that drop or update a row are joined back to the documents.
    """
    join_key = unused_column_name(documents, "text_digest")
    prediction_column = unused_column_name(documents, "lang_pred")
    prediction_key = struct(
        _text_digest().alias("digest"), isnull("lang").alias("lacks_lang")
    )
    accepted_language = when(col("score") >= min_score, col("lang_pred")).otherwise(
        UNDETERMINED
    )
    changes = predict_languages(documents, model, prediction_key).filter(
        (accepted_language == UNDETERMINED) | col("key.lacks_lang")
    )
    changes = stage(
        changes.select("key.digest", accepted_language)
        .distinct()
        .toDF(join_key, prediction_column)
    )
    joined = documents.withColumn(join_key, _text_digest()).join(
        broadcast_if_few(changes), join_key, "left"
    )
    filtered = joined.filter(~col(prediction_column).eqNullSafe(UNDETERMINED))
    return filtered.withColumn("lang", coalesce("lang", prediction_column)).drop(
        join_key, prediction_column
    )


def compute_backoff_scores(words: DataFrame, model: LanguageModel) -> DataFrame:
    """Return the mean ``scores`` of the longest known n-grams per ``word_id``, omitting words with no known n-gram."""
    orders = [order for order in model.totals if order != _WORD_ORDER]

    def explode_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for ngrams, lengths in (
                _hash_ngrams(batch["word"], order) for order in orders
            ):
                yield {
                    "word_id": np.repeat(batch["word_id"].to_numpy(), lengths),
                    "ngram": ngrams,
                }

    distinct_words = words.select("word").distinct().select(_word_id(), "word")
    word_ngrams = map_batches(
        distinct_words, explode_ngrams, "word_id long, ngram long"
    )
    matched_ngrams = word_ngrams.join(broadcast_if_few(model.ngram_scores()), "ngram")
    mean_scores = array(
        *(
            avg(score).cast("int")
            for score in _unpack_by_language("scores", model.languages)
        )
    )
    scores_by_order = matched_ngrams.groupBy("word_id", "order").agg(
        mean_scores.alias("scores")
    )
    return scores_by_order.groupBy("word_id").agg(
        max_by("scores", "order").alias("scores")
    )


def _text_digest() -> Column:
    return unhex(md5(text_or_empty()))


def _word_id() -> Column:
    return xxhash64("word").alias("word_id")


def _unpack_by_language(array_column: str, languages: list[str]) -> list[Column]:
    return [get(array_column, index) for index in range(len(languages))]


def _score_frequent_words(
    texts: DataFrame, model: LanguageModel, frequent_vocab_bytes: int
) -> DataFrame:
    """Compute each text's ``n_words``, frequent-word ``n_known`` and ``scores``, and remaining ``rare`` words."""
    n_languages = len(model.languages)
    short_words = model.word_scores().filter(
        octet_length("word") <= _FREQUENT_WORD_BYTES
    )
    frequent_words = (
        heaviest(
            short_words, col("uses"), frequent_vocab_bytes // (8 + 4 * n_languages)
        )
        .drop("uses")
        .toArrow()
    )
    hashes, indices = np.unique(
        hash_strings(frequent_words["word"].combine_chunks()), return_index=True
    )
    scores = (
        frequent_words["scores"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, n_languages)[indices]
    )

    def sum_frequent_word_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        return (
            _sum_known_word_scores(batch["text"], hashes, scores) for batch in batches
        )

    schema = "n_words long, n_known long, scores array<long>, rare array<string>"
    return add_batch_columns(
        texts, sum_frequent_word_scores, schema, text=col("text")
    ).drop("text")


def _sum_known_word_scores(
    texts: pa.Array, known_hashes: np.ndarray, known_scores: np.ndarray
) -> dict:
    tokens = _tokenize(texts)
    words, lengths = _extract_letter_runs(tokens.vocabulary)
    hashes = hash_strings(words)
    indices = np.searchsorted(known_hashes, hashes)
    is_known = indices < len(known_hashes)
    is_known[is_known] = known_hashes[indices[is_known]] == hashes[is_known]
    scores = np.zeros((len(words), known_scores.shape[1]), np.int64)
    scores[is_known] = known_scores[indices[is_known]]

    token_sums = reduce_lists(
        np.column_stack([is_known, ~is_known, scores]), lengths_to_offsets(lengths)
    ).T
    n_known, n_rare, *totals = (
        reduce_lists(column[tokens.codes], tokens.offsets) for column in token_sums
    )
    n_rare_per_token = token_sums[1]
    rare_token_codes = tokens.codes[n_rare_per_token[tokens.codes] > 0]
    rare_words = words.filter(~is_known).take(
        concat_ranges(
            lengths_to_offsets(n_rare_per_token)[rare_token_codes],
            n_rare_per_token[rare_token_codes],
        )
    )
    return {
        "n_words": n_known + n_rare,
        "n_known": n_known,
        "scores": to_list_array(
            np.column_stack(totals).ravel(), np.full(len(texts), len(totals))
        ),
        "rare": to_list_array(rare_words, n_rare),
    }


def _add_rare_word_scores(partial_scores: DataFrame, model: LanguageModel) -> DataFrame:
    """Score the ``rare`` words of each ``row`` and add the results to its ``n_known`` and ``scores``."""
    occurrences = partial_scores.select("row", explode("rare").alias("word"))
    # Never broadcast: the vocabulary grows with the corpus, and its on-disk size is a poor estimate of memory use.
    occurrences = occurrences.join(model.word_scores().hint("merge"), "word", "left")
    occurrences = stage(
        occurrences.select(
            "row", "scores", when(isnull("scores"), col("word")).alias("word")
        )
    )
    oov_words = occurrences.filter(isnotnull("word"))
    backoff_scores = join_aggregate(
        oov_words.select("row", _word_id()),
        compute_backoff_scores(oov_words, model),
        ["word_id"],
    )
    scored_words = union_by_name(
        [occurrences.filter(isnotnull("scores")), backoff_scores]
    )

    score_columns, rare_score_columns = (
        _unpack_by_language(name, model.languages) for name in ("scores", "rare_scores")
    )
    rare_totals = scored_words.groupBy("row").agg(
        F.count("*").alias("n_rare"),
        array(*map(F.sum, score_columns)).alias("rare_scores"),
    )
    scores = array(
        *(
            score + zeroifnull(rare_score)
            for score, rare_score in zip(score_columns, rare_score_columns)
        )
    )
    totals = {"n_known": col("n_known") + zeroifnull("n_rare"), "scores": scores}
    return (
        partial_scores.drop("rare").join(rare_totals, "row", "left").withColumns(totals)
    )


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    """Lowercase A-Z and split on non-letter ASCII characters, so ASCII-only tokens need no further splitting."""
    return split_words(pc.ascii_lower(texts), _NON_LETTER_BYTES)


def _extract_letter_runs(tokens: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all lowercased letter runs, including combining marks, and the number of runs per token."""
    has_non_ascii = pc.invert(pc.string_is_ascii(tokens))
    letters = pc.replace_substring_regex(
        pc.utf8_lower(tokens.filter(has_non_ascii)), r"^\PL+|[^\pL\pM]\PL*", " "
    )
    runs = split_words(pc.replace_with_mask(tokens, has_non_ascii, letters))
    return runs.vocabulary.take(runs.codes), runs.lengths


def _hash_ngrams(words: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return character n-gram hashes and the n-gram count per word. Words are space-padded, except for unigrams."""
    padding = " " if order > 1 else ""
    padded = (
        padding + (2 * padding).join(words.to_numpy(zero_copy_only=False)) + padding
    )
    code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
    padded_lengths = pc.utf8_length(words).to_numpy() + 2 * len(padding)
    ngram_counts = np.maximum(padded_lengths - order + 1, 0)
    starts = concat_ranges(lengths_to_offsets(padded_lengths)[:-1], ngram_counts)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(order):
        hashes = splitmix64(hashes ^ code_points[starts + offset])
    return hashes.view(np.int64), ngram_counts


def _count_ngrams(words: pa.RecordBatch, order: int) -> dict:
    ngrams, lengths = _hash_ngrams(words["word"], order)
    encoded = pa.array(ngrams).dictionary_encode()
    codes = encoded.indices.to_numpy()
    n_distinct = len(encoded.dictionary)
    counts_by_language = (
        words["counts"].flatten().to_numpy().reshape(words.num_rows, -1).T
    )
    counts = np.column_stack(
        [
            np.bincount(codes, np.repeat(column, lengths))
            for column in counts_by_language
        ]
    )
    counts = to_list_array(
        counts.astype(np.int64).ravel(), np.full(n_distinct, len(counts_by_language))
    )
    return {
        "order": np.full(n_distinct, order),
        "ngram": encoded.dictionary,
        "counts": counts,
    }
