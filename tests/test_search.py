"""Tests that similarity search matches a brute-force comparison and embeddings retrieve drugs by alternative names."""

import random
from collections import defaultdict

import numpy as np
import pytest

from feedlake.layout import PRODUCTS
from feedlake.operators.cleaning import clean
from feedlake.search.index import documents, search_term_weights, tfidf_weights
from feedlake.search.related import (
    candidate_pairs,
    document_vectors,
    related_documents,
    related_products_search,
)
from feedlake.search.vectors import (
    embed,
    learn_term_vectors,
    search_entries,
    search_text_vectors,
)
from feedlake.sources.current import read_current_rows
from tests.support.compare import reference_sql_rows, collect_dicts, select
from tests.support.inputs import make_dataframe, product


def _top_five_similarity_ratio(related: list[dict], index: list[dict]) -> float:
    """Verify each reported similarity and return the ratio of their sum to the brute-force top-five sum."""
    vectors = defaultdict(dict)
    neighbors = defaultdict(list)
    best_total = 0
    for row in index:
        vectors[row["doc_text"]][row["term"]] = row["weight"]
    for row in sorted(related, key=lambda row: row["position"]):
        neighbors[row["doc_text"]].append(row)
    for text, vector in vectors.items():
        similarities = {
            other_text: sum(vector[term] * other_vector[term] for term in shared_terms)
            for other_text, other_vector in vectors.items()
            if other_text != text
            and (shared_terms := vector.keys() & other_vector.keys())
        }
        top_five = sorted(similarities.values(), reverse=True)[:5]
        best_total += sum(top_five)
        expected_scores = [
            similarities.pop(row["related_text"]) for row in neighbors[text]
        ]
        assert [row["position"] for row in neighbors[text]] == list(
            range(1, len(top_five) + 1)
        )
        assert [row["similarity"] for row in neighbors[text]] == pytest.approx(
            expected_scores
        )
        assert expected_scores == pytest.approx(sorted(expected_scores, reverse=True))
    return sum(row["similarity"] for row in related) / best_total if best_total else 1


def _build_name_index(spark, count: int, lengths: list[int]):
    rng = random.Random(4)
    words = [f"w{number}" for number in range(60)]
    names = (" ".join(rng.choices(words, k=rng.choice(lengths))) for _ in range(count))
    return tfidf_weights(
        documents(
            clean(
                PRODUCTS,
                make_dataframe(
                    spark, "raw_products", [product(trade_name=name) for name in names]
                ),
            )
        )
    )


def _build_word_index(spark, count: int, frequencies: list[float]):
    rng = random.Random(4)
    words = [f"w{number}" for number in range(len(frequencies))]
    texts = {
        " ".join(rng.choices(words, frequencies, k=rng.randint(1, 20)))
        for _ in range(count)
    }
    return tfidf_weights(
        spark.createDataFrame(
            [(text, text.split()) for text in sorted(texts)], ["doc_text", "terms"]
        )
    )


def test_related_products(spark, data_dir):
    related = collect_dicts(related_products_search(spark, data_dir))
    index = reference_sql_rows(search_term_weights, data_dir)
    assert _top_five_similarity_ratio(related, index) >= 0.97


@pytest.mark.parametrize("lengths", [[12], [1, 2, 3, 9, 25, 200]])
def test_similarity_search_handles_long_documents(spark, lengths):
    index = _build_name_index(spark, 400, lengths)
    assert (
        _top_five_similarity_ratio(
            collect_dicts(related_documents(index)), collect_dicts(index)
        )
        >= 0.95
    )


def test_related_products_match_brute_force_top_five(spark, data_dir):
    related = collect_dicts(related_products_search(spark, data_dir))
    index = reference_sql_rows(search_term_weights, data_dir)
    assert _top_five_similarity_ratio(related, index) == pytest.approx(1, abs=1e-11)


@pytest.mark.parametrize("lengths", [[12], [1, 2, 3, 9, 25, 200]])
def test_top_five_includes_neighbors_not_top_ranked_for_any_blocking_key(
    spark, lengths
):
    index = _build_name_index(spark, 800, lengths)
    assert _top_five_similarity_ratio(
        collect_dicts(related_documents(index)), collect_dicts(index)
    ) == pytest.approx(1, abs=1e-11)


@pytest.mark.parametrize("block_entries", [300, 100_000])
def test_top_five_is_exact_for_any_block_size(spark, block_entries):
    index = _build_word_index(spark, 800, [1 / rank for rank in range(1, 301)])
    related = collect_dicts(related_documents(index, block_entries=block_entries))
    assert _top_five_similarity_ratio(related, collect_dicts(index)) == pytest.approx(
        1, abs=1e-11
    )


def test_candidate_pairs_scale_linearly_with_document_count(spark):
    small_pair_count, large_pair_count = (
        candidate_pairs(document_vectors(_build_name_index(spark, count, [12]))).count()
        for count in (1000, 2000)
    )
    assert large_pair_count <= 2.3 * small_pair_count


def test_every_entry_gets_a_unit_vector(spark, data_dir):
    rows = collect_dicts(search_text_vectors(spark, data_dir))
    entries = select(data_dir, "SELECT DISTINCT doc_text FROM search_terms")
    assert sorted(row["doc_text"] for row in rows) == sorted(
        row["doc_text"] for row in entries
    )
    assert [np.linalg.norm(row["vector"]) for row in rows] == pytest.approx(
        [1] * len(rows), abs=1e-5
    )


def test_embeddings_retrieve_drug_by_brand_name_or_misspelling(spark, sample_dir):
    entries = search_entries(read_current_rows(spark, sample_dir, PRODUCTS))
    term_vectors = learn_term_vectors(entries)
    corpus = collect_dicts(embed(entries, term_vectors).join(entries, "doc_text"))
    brands_sql = """
        SELECT DISTINCT lower(trade_name) AS name, lower(ingredient) AS drug
        FROM active_products
        WHERE appl_type = 'N' AND regexp_full_match(trade_name || ingredient, '[A-Z]{16,}') AND length(ingredient) > 8
    """
    brand_rows = select(sample_dir, brands_sql)
    # The model was not trained on standalone brand names or misspellings.
    brand_names = {row["name"]: row["drug"] for row in brand_rows if row["name"]}
    misspellings = {
        row["drug"][:5] + "q" + row["drug"][6:]: row["drug"] for row in brand_rows
    }
    matrix = np.array([row["vector"] for row in corpus])
    for drug_by_query in (brand_names, misspellings):
        queries = collect_dicts(
            embed(
                spark.createDataFrame(
                    [[text] for text in drug_by_query], "doc_text string"
                ),
                term_vectors,
            )
        )
        hits = [
            drug_by_query[row["doc_text"]]
            in corpus[np.argmax(matrix @ row["vector"])]["ingredient"]
            for row in queries
        ]
        assert len(hits) > 30
        assert np.mean(hits) >= 0.9
