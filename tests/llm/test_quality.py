"""The factorization machine matches its definition, learns feature interactions, and generalizes to held-out data."""

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from feedlake.llm.factorization import (
    FactorizationMachine,
    SparseRows,
    fit_factorization_machine,
)
from feedlake.llm.quality import QualityFeatures, score_quality, train_quality_model
from feedlake.llm.queries import document_quality
from tests.llm.corpus import documents, is_held_out, odd_corpus, write_corpus
from tests.support.compare import assert_same_rows, collect_dicts, tuples
from tests.support.inputs import read_table_rows


def test_logits_match_pairwise_sum_and_gradient_matches_finite_difference():
    rng = np.random.default_rng(1)
    parameters = rng.normal(size=(4, 9))
    features = np.array([0, 2, 3, 7, 8])
    values = rng.normal(size=5)
    rows = SparseRows(features, values, np.array([0, 5, 5]))
    labels = np.array([1.0, 0.0])
    terms = parameters[:, features] * values
    expected = terms[0].sum() + sum(
        left @ right for left, right in combinations(terms[1:].T, 2)
    )
    assert FactorizationMachine(parameters).logits(rows) == pytest.approx([expected, 0])

    def loss(perturbed: np.ndarray) -> float:
        return np.logaddexp(
            0, FactorizationMachine(perturbed).logits(rows) * (1 - 2 * labels)
        ).mean()

    step = rng.normal(size=parameters.shape) * 1e-6
    directional_derivative = (
        FactorizationMachine(parameters).gradient(rows, labels) * step
    ).sum()
    assert (loss(parameters + step) - loss(parameters - step)) / 2 == pytest.approx(
        directional_derivative, rel=1e-5
    )


def test_learns_xor():
    rows = SparseRows(
        np.array([0, 2, 0, 3, 1, 2, 1, 3]), np.ones(8), np.arange(0, 9, 2)
    )
    labels = np.array([0.0, 1, 1, 0])
    assert fit_factorization_machine(rows, labels, n_features=4, rank=2).probabilities(
        rows
    ) == pytest.approx(labels, abs=0.05)


def test_scores_every_document_with_high_held_out_accuracy(spark, corpus_dir):
    scored = collect_dicts(document_quality(spark, corpus_dir))
    assert len(scored) == len(read_table_rows(corpus_dir, "documents"))
    for row in scored:
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.7)
        assert row["held_out"] == is_held_out(row["doc_id"], 4)
    labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(corpus_dir, "labels")
    }
    for label in (0, 1):
        correct = [
            row["predicted"] == label
            for row in scored
            if row["held_out"] and labels.get(row["doc_id"]) == label
        ]
        assert sum(correct) >= 0.9 * len(correct)


def test_scores_ignore_held_out_labels_language_source_and_row_order(
    spark, odd_corpus_dir, tmp_path
):
    tables = odd_corpus()
    labels = [
        {**row, "quality": 0} if is_held_out(row.get("doc_id"), 4) else row
        for row in tables["labels"]
    ]
    modified_docs = [
        {**row, "lang": "xx", "source": "elsewhere"}
        for row in reversed(tables["documents"])
    ]
    rescored_df = document_quality(
        spark, write_corpus(tmp_path, documents=modified_docs, labels=labels)
    )
    assert_same_rows(
        rescored_df, collect_dicts(document_quality(spark, odd_corpus_dir))
    )


def test_training_uses_metadata_features_and_respects_max_training_rows(spark):
    docs_df = documents(spark, ["same text"] * 60).withColumn(
        "crawl", col("doc_id") % 2
    )
    labels_df = docs_df.select("doc_id", col("crawl").alias("quality"))
    features = QualityFeatures(word_buckets=16, metadata=["crawl"])
    for max_rows, expected_classes in ((20, 2), (1, 1)):
        model = train_quality_model(
            docs_df, labels_df, features=features, max_training_rows=max_rows
        )
        is_correct = F.round("score") == col("crawl")
        assert (
            len(
                tuples(
                    score_quality(docs_df, model)
                    .filter(is_correct)
                    .select("crawl")
                    .distinct()
                )
            )
            == expected_classes
        )
