"""Test FM-index decontamination against a brute-force n-gram scan."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedlake.llm import batches
from feedlake.llm.decontamination import find_contamination, remove_contamination
from feedlake.llm.fm_index import FMIndex
from feedlake.llm.queries import benchmark_contamination
from tests.llm.corpus import (
    documents,
    make_dataframe,
    split_words,
    random_text,
    with_colliding_columns,
)
from tests.support.compare import assert_same_rows, collect_dicts, tuples
from tests.support.inputs import read_table_rows

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def brute_force_contamination(rows: list[dict], items: list[dict]) -> list[dict]:
    item_ids_by_ngram = defaultdict(set)
    for item_id, words in (
        (item["item_id"], split_words(item["text"], WORD_PATTERN)) for item in items
    ):
        for start in range(max(len(words) - 9, bool(words))):
            item_ids_by_ngram[tuple(words[start : start + 10])].add(str(item_id))
    ngram_sizes = set(map(len, item_ids_by_ngram))
    results = []
    for row in rows:
        words, hit_positions, item_ids = (
            split_words(row["text"], WORD_PATTERN),
            set(),
            set(),
        )
        for start, size in (
            (start, size)
            for size in ngram_sizes
            for start in range(len(words) - size + 1)
        ):
            if matching_ids := item_ids_by_ngram.get(
                tuple(words[start : start + size])
            ):
                hit_positions.update(range(start, start + size))
                item_ids |= matching_ids
        counts = {
            "n_words": len(words),
            "n_hit": len(hit_positions),
            "n_items": len(item_ids),
            "contaminated": bool(hit_positions),
        }
        digest = hashlib.sha256(",".join(sorted(item_ids)).encode()).hexdigest()
        results.append({"doc_id": row["doc_id"], "items_sha256": digest, **counts})
    return results


def _make_benchmark(spark, texts):
    return make_dataframe(
        spark,
        "benchmark",
        [{"item_id": i or None, "text": text} for i, text in enumerate(texts)],
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([1, 2, 2, 300]), max_size=200),
    st.lists(st.sampled_from([1, 2, 3, 300, 999]), min_size=1, max_size=4),
)
def test_fm_index_finds_all_occurrences(text, phrase):
    _, starts = FMIndex(np.array(text, int), sample_every=5).occurrences(
        np.array([phrase]), np.array([len(phrase)])
    )
    assert sorted(starts) == [
        start
        for start in range(len(text))
        if text[start : start + len(phrase)] == phrase
    ]


def test_contamination_matches_brute_force(spark, corpus_dir):
    expected = brute_force_contamination(
        read_table_rows(corpus_dir, "documents"),
        read_table_rows(corpus_dir, "benchmark"),
    )
    assert_same_rows(benchmark_contamination(spark, corpus_dir).drop("spans"), expected)


def test_results_are_independent_of_batch_and_benchmark_block_size(spark, monkeypatch):
    rng = random.Random(5)
    items = [random_text(rng, rng.choice([2, 12, 30])) for _ in range(9)]
    docs_df = documents(
        spark,
        (
            " ".join(rng.choice([*items, random_text(rng, 9)])[:120] for _ in range(4))
            for _ in range(40)
        ),
    )
    expected = collect_dicts(find_contamination(docs_df, _make_benchmark(spark, items)))
    monkeypatch.setattr(batches, "BATCH_BYTES", 700)
    assert_same_rows(
        find_contamination(docs_df, _make_benchmark(spark, items), block_bytes=500),
        expected,
    )


@pytest.mark.parametrize("block_bytes", [10, 1000])
def test_spans_are_merged_and_removed_within_document_boundaries(spark, block_bytes):
    texts = ["\xe9h: A, b c d! x a b c.", "a b", "c d", None, "b c d", "a a b c b c"]
    docs_df = with_colliding_columns(documents(spark, texts))
    benchmark_df = _make_benchmark(spark, ["a b c d"])
    first_doc = min(
        collect_dicts(find_contamination(docs_df, benchmark_df, window_words=3)),
        key=lambda row: row["doc_id"],
    )
    assert [tuple(span.values()) for span in first_doc["spans"]] == [
        (1, 4, 5, 8),
        (6, 3, 17, 5),
    ]
    assert (first_doc["n_hit"], first_doc["item_ids"]) == (7, [])

    cleaned_df = remove_contamination(
        docs_df, benchmark_df, window_words=3, block_bytes=block_bytes
    )
    assert cleaned_df.dtypes == docs_df.dtypes
    assert tuples(cleaned_df, "doc_id", "text") == [
        (0, "\xe9h: ! x ."),
        (1, "a b"),
        (2, "c d"),
        (3, None),
    ]


@pytest.mark.parametrize("items", [[], [None, "--"]])
def test_benchmark_without_words_produces_no_matches(spark, items):
    result_df = find_contamination(
        documents(spark, ["a -- b", None]), _make_benchmark(spark, items)
    )
    assert tuples(result_df, "n_words", "n_hit", "clean_text") == [
        (0, 0, None),
        (2, 0, "a -- b"),
    ]
