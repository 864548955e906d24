"""Test near-duplicate components against a brute-force pairwise Jaccard comparison of shingle sets."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from feedlake.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from feedlake.llm.odd_sketch import SimilarityConfig, compute_hamming_distances
from feedlake.llm.queries import near_duplicate_documents
from feedlake.operators import joins
from tests.llm.corpus import make_dataframe, split_words, with_colliding_columns
from tests.support.compare import assert_same_rows, tuples
from tests.support.inputs import read_table_rows


def brute_force_groups(rows: list[dict]) -> list[dict]:
    tokenized = [split_words(row.get("text")) for row in rows]
    shingle_sets = [
        {" ".join(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        for words in tokenized
    ]
    groups = [{i} for i in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        smaller, larger = sorted((len(shingle_sets[i]), len(shingle_sets[j])))
        if (
            smaller
            and 4 * smaller >= 3 * larger
            and 7 * len(shingle_sets[i] & shingle_sets[j]) >= 3 * (smaller + larger)
        ):
            for member in (merged := groups[i] | groups[j]):
                groups[member] = merged
    ids = [row["doc_id"] for row in rows]
    component_ids = [
        min((ids[member] for member in group if ids[member] is not None), default=None)
        for group in groups
    ]
    return [
        {
            "doc_id": doc_id,
            "n_shingles": len(shingles),
            "component_id": component_id,
            "kept": doc_id == component_id,
        }
        for doc_id, shingles, component_id in zip(ids, shingle_sets, component_ids)
    ]


def _sequential_words(start: int, count: int) -> str:
    return " ".join(f"w{i}" for i in range(start, start + count))


def test_components_match_brute_force(spark, corpus_dir):
    assert_same_rows(
        near_duplicate_documents(spark, corpus_dir),
        brute_force_groups(read_table_rows(corpus_dir, "documents")),
    )


def test_finds_large_clusters_chains_and_threshold_pairs_with_small_blocks(
    spark, monkeypatch
):
    rng = random.Random(1)
    base = _sequential_words(0, 120).split()
    edited = [
        " ".join(
            f"x{rng.randrange(3)}" if rng.random() < 0.03 else word for word in base
        )
        for _ in range(250)
    ]
    with_passage = [
        f"{text} {_sequential_words(500, rng.choice([30, 45, 60]))}"
        for text in edited[:60]
    ]
    chain = [_sequential_words(1000 + 10 * step, 100) for step in range(40)]
    # With a 10-word shift, Jaccard similarity is exactly 0.75 for 70 shingles and just below that for 69.
    borderline = [
        _sequential_words(200 * pair + shift, 73 + pair % 2)
        for pair in range(20, 80)
        for shift in (0, 10)
    ]
    texts = edited + with_passage + chain + borderline
    rows = [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in zip(rng.sample(range(9999), len(texts)), texts)
    ]
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    groups_df = find_near_duplicate_groups(
        make_dataframe(spark, "documents", rows), block_sketches=16, block_shingles=2500
    )
    expected = brute_force_groups(rows)
    assert max(Counter(row["component_id"] for row in expected).values()) > 100
    assert_same_rows(groups_df, expected)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (3, "a b"),
        (3, "a b"),
        (3, "A  b"),
        (5, "a b"),
        (None, "a b"),
        (5, "c"),
        (None, "d"),
        (7, None),
        (7, None),
    ]
    docs_df = with_colliding_columns(
        make_dataframe(
            spark,
            "documents",
            [{"doc_id": doc_id, "text": text} for doc_id, text in rows],
        )
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert tuples(deduplicated_df, "doc_id", "key", "copy_number") == [
        (doc_id, "theirs", "theirs") for doc_id in (None, 3, 5, 7, 7)
    ]


@pytest.mark.parametrize(("shift", "passing"), [(0, 1), (10, 1), (25, 0)])
def test_sketch_filter_accepts_threshold_pairs_and_rejects_similarity_below_half(
    shift, passing
):
    config = SimilarityConfig()
    texts = pa.array(
        _sequential_words(200 * pair + side * shift, 74)
        for pair in range(300)
        for side in (0, 1)
    )
    sketches = config.sketches(config.min_hashes(*config.shingle_sets(texts)))
    assert (
        np.mean(
            compute_hamming_distances(sketches[::2], sketches[1::2])
            <= config.max_differing_bits()
        )
        == passing
    )
