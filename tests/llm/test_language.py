"""Test language identification, which scores known words first and backs off to progressively shorter n-grams."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from feedlake.llm.language import (
    LOG10_SCALE,
    compute_backoff_scores,
    drop_unknown_languages,
    identify_language,
    predict_languages,
    train_language_model,
)
from feedlake.llm.queries import document_languages
from tests.llm.corpus import (
    documents,
    make_dataframe,
    is_held_out,
    odd_corpus,
    write_corpus,
)
from tests.support.compare import assert_same_rows, collect_dicts, tuples
from tests.support.inputs import read_table_rows


def test_predicts_all_documents_with_high_held_out_accuracy(spark, corpus_dir):
    rows = read_table_rows(corpus_dir, "documents")
    predictions = collect_dicts(document_languages(spark, corpus_dir))
    rows_by_id = {row["doc_id"]: row for row in rows}
    languages = {row["lang"] for row in rows} - {None}
    correct = []
    assert len(predictions) == len(rows)
    for prediction, row in (
        (prediction, rows_by_id[prediction["doc_id"]]) for prediction in predictions
    ):
        assert prediction["lang_pred"] in (
            languages if any(map(str.isalpha, row["text"] or "")) else {"und"}
        )
        assert 0 <= prediction["score"] <= 1 and prediction["held_out"] == is_held_out(
            row["doc_id"], 4
        )
        correct += (
            [prediction["lang_pred"] == row["lang"]]
            if prediction["held_out"] and row["lang"]
            else []
        )
    assert sum(correct) >= 0.98 * len(correct)


def test_predictions_are_independent_of_held_out_labels_and_row_order(
    spark, odd_corpus_dir, tmp_path
):
    rows = [
        {**row, "lang": "xx"} if is_held_out(row.get("doc_id"), 4) else row
        for row in odd_corpus()["documents"]
    ]
    relabelled_df = document_languages(
        spark, write_corpus(tmp_path, documents=rows[::-1])
    )
    assert_same_rows(
        relabelled_df, collect_dicts(document_languages(spark, odd_corpus_dir))
    )


def test_backs_off_from_words_to_progressively_shorter_ngrams(spark):
    train_rows = [
        {"lang": "aa", "text": "xyzz, xyzz. XYZZ xyzzy"},
        {"lang": "bb", "text": "xyz q"},
        {"text": "k"},
    ]
    model = train_language_model(make_dataframe(spark, "documents", train_rows))
    frequencies = {
        row["word"]: 10 ** (max(row["scores"]) / LOG10_SCALE) / 40
        for row in collect_dicts(model.word_scores())
    }
    assert frequencies == pytest.approx(
        {"xyzz": 3 / 4, "xyzzy": 1 / 4, "xyz": 1 / 2, "q": 1 / 2}
    )
    assert compute_backoff_scores(spark.sql("SELECT 'k' AS word"), model).isEmpty()

    cases = {
        "xyz": "bb",
        "kxyzzk": "aa",
        "kqk": "bb",
        "k": "aa",
        "1 + 2": "und",
        None: "und",
    }
    predictions = tuples(
        identify_language(documents(spark, cases), model),
        "doc_id",
        "lang_pred",
        "score",
    )
    assert [language for _, language, _ in predictions] == list(cases.values())
    assert all(score > 0.5 for *_, score in predictions[:3]) and not any(
        score for *_, score in predictions[3:]
    )


def _expected_predictions(
    train_rows: list[dict], texts: list[str]
) -> list[tuple[str, float]]:
    """Compute the expected language and score of each text, word by word. Texts must consist of ASCII words."""

    def extract_features(word: str, order: int) -> list[str]:
        padded = f" {word} " if order > 1 else word
        return (
            [padded[start : start + order] for start in range(len(padded) - order + 1)]
            if order
            else [word]
        )

    languages = sorted({row["lang"] for row in train_rows})
    counts = defaultdict(Counter)
    for row, order in ((row, order) for row in train_rows for order in range(5)):
        counts[order, row["lang"]].update(
            feature
            for word in row["text"].split()
            for feature in extract_features(word, order)
        )
    totals = {
        order: np.array([counts[order, lang].total() for lang in languages])
        for order in range(5)
    }

    def score_word(word: str) -> list[np.ndarray]:
        for order in (0, 4, 3, 2, 1):
            feature_counts = [
                [counts[order, lang][feature] for lang in languages]
                for feature in extract_features(word, order)
            ]
            if known_counts := [row for row in feature_counts if any(row)]:
                return [
                    np.log10(
                        np.maximum(
                            known_counts / totals[order], 0.1 / totals[order].max()
                        )
                    ).mean(axis=0)
                ]
        return []

    predictions = []
    for words in map(str.split, texts):
        word_scores = [score for word in words for score in score_word(word)]
        odds = 10 ** np.mean(word_scores, axis=0)
        predictions.append(
            (
                languages[odds.argmax()],
                odds.max() / odds.sum() * len(word_scores) / len(words),
            )
        )
    return predictions


def test_predictions_match_reference_regardless_of_broadcast_size(spark, sample_dir):
    rows = [
        row
        for row in read_table_rows(sample_dir, "documents")
        if row["lang"] and re.search("[a-z]", row["text"])
    ]
    rows = [
        {"lang": row["lang"], "text": " ".join(re.findall("[a-z]+", row["text"])[:60])}
        for row in rows[:240]
    ]
    train_rows = rows[:120]
    texts = [row["text"] for row in rows] + ["qxzjq zq"]
    model = train_language_model(make_dataframe(spark, "documents", train_rows))
    corpus = documents(spark, texts)
    no_broadcast, partial_broadcast, full_broadcast = (
        tuples(predict_languages(corpus, model, col("doc_id"), size))
        for size in (0, 5000, 1 << 20)
    )
    assert no_broadcast == partial_broadcast == full_broadcast
    for (_, language, score), expected in zip(
        full_broadcast, _expected_predictions(train_rows, texts), strict=True
    ):
        assert language == expected[0] and math.isclose(
            score, expected[1], abs_tol=1e-5
        )


def test_filter_preserves_duplicate_rows_and_colliding_columns(spark):
    train_rows = [
        {"lang": "aa", "text": "xyz"},
        {"lang": "ab", "text": "12"},
        {"lang": "bb", "text": "q"},
    ]
    model = train_language_model(make_dataframe(spark, "documents", train_rows))
    assert model.languages == ["aa", "bb"]
    rows = [
        (None, "xyz"),
        (None, "xyz"),
        ("bb", "xyz"),
        ("aa", "k"),
        ("aa", None),
        ("aa", "xyz" * 300_000),
    ]
    corpus = spark.createDataFrame(rows, "lang string, text string")
    corpus = corpus.withColumns(
        {name: lit(7) for name in ("key", "score", "lang_pred", "text_digest")}
    )
    filtered_df = drop_unknown_languages(corpus, model, 0.3)
    assert filtered_df.columns == corpus.columns
    assert sorted(tuples(filtered_df)) == sorted(
        (lang or "aa", text, 7, 7, 7, 7) for lang, text in [*rows[:3], rows[-1]]
    )


def test_empty_model_predicts_undetermined(spark):
    unlabelled = documents(spark, ["some words"])
    assert tuples(
        identify_language(unlabelled, train_language_model(unlabelled)),
        "lang_pred",
        "score",
    ) == [("und", 0)]
