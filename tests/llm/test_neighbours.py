"""Multi-index probing finds every code within a Hamming radius, and nearest-neighbour search has high recall."""

import math
from collections import defaultdict

import numpy as np
import pytest

from feedlake.llm.hamming import MultiIndex, fit_rotation
from feedlake.llm.neighbours import (
    find_exact_neighbours,
    find_nearest_neighbours,
    compute_recall,
)
from feedlake.llm.queries import embedding_neighbours
from tests.llm.corpus import make_dataframe
from tests.support.compare import collect_dicts, tuples
from tests.support.inputs import read_table_rows


def _make_embeddings(spark, vectors):
    return make_dataframe(
        spark,
        "embeddings",
        [
            {"vec_id": vec_id, "embedding": list(row)}
            for vec_id, row in enumerate(vectors)
        ],
    )


@pytest.mark.parametrize("size", [1, 300, 20_000])
def test_probe_finds_all_codes_within_radius(size):
    rng = np.random.default_rng(size)
    query = rng.integers(1 << 64, dtype=np.uint64)
    codes = (
        query
        ^ np.packbits(rng.random((size, 64)) < rng.random((size, 1)), axis=1)
        .view(np.uint64)
        .ravel()
    )
    index = MultiIndex(codes)
    for radius in range(65):
        rows, distances = index.probe(query, 0, radius)
        assert set(rows[distances <= radius]) == set(
            np.flatnonzero(np.bitwise_count(codes ^ query) <= radius)
        )


def test_fitted_rotation_is_orthogonal_with_lower_quantization_loss_than_random():
    sample = np.random.default_rng(0).normal(size=(2000, 100)) * np.linspace(
        2, 0.1, 100
    )
    fitted = fit_rotation(sample)
    baseline = fit_rotation(sample, passes=0)
    assert fitted.T @ fitted == pytest.approx(np.eye(64), abs=1e-9)
    assert np.abs(sample @ fitted).sum() > 1.1 * np.abs(sample @ baseline).sum()


def test_neighbours_have_exact_scores_ordered_ranks_and_high_recall(spark, corpus_dir):
    vectors = {
        row["vec_id"]: vector
        for row in read_table_rows(corpus_dir, "embeddings")
        for vector in [np.array(row["embedding"] or [], float)]
        if row["vec_id"] is not None and np.isfinite(vector).all() and vector.any()
    }
    neighbours_by_query, hits = defaultdict(list), 0
    for row in sorted(
        collect_dicts(embedding_neighbours(spark, corpus_dir)),
        key=lambda row: row["rank"],
    ):
        neighbours_by_query[row["query_id"]].append(row)
    assert set(neighbours_by_query) == {
        vec_id for vec_id in vectors if vec_id % 20 == 0
    }
    for query_id, rows in neighbours_by_query.items():
        scores = {
            vec_id: math.fsum(vectors[query_id] * vectors[vec_id])
            for vec_id in vectors
            if vec_id != query_id
        }
        ranking = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))
        ids = [row["vec_id"] for row in rows]
        assert [row["rank"] for row in rows] == list(range(1, 21)) and ids == sorted(
            set(ids), key=ranking.index
        )
        assert [row["score"] for row in rows] == pytest.approx(
            [scores[vec_id] for vec_id in ids], rel=1e-12
        )
        hits += len(set(ids) & set(ranking[:20]))
    assert hits >= 0.95 * 20 * len(neighbours_by_query)


@pytest.mark.parametrize("shape", ["clustered", "off_centre"])
def test_recall_across_shards_and_blocks(spark, shape):
    rng = np.random.default_rng(2)
    noise = rng.normal(size=(2500, 96))
    offsets = {
        "clustered": 2 * rng.normal(size=(25, 96)).repeat(100, axis=0),
        "off_centre": rng.normal(size=96),
    }
    embeddings_df = _make_embeddings(
        spark, (noise + offsets[shape]) * rng.lognormal(0, 0.3, (2500, 1))
    )
    queries_df = embeddings_df.filter("vec_id % 4 = 0")
    neighbours_df = find_nearest_neighbours(
        embeddings_df, queries_df, max_training_rows=500, shard_values=50_000
    )
    assert (
        compute_recall(neighbours_df, find_exact_neighbours(embeddings_df, queries_df))
        >= 0.95
    )


def test_returns_all_candidates_when_fewer_than_k_and_breaks_ties_by_id(spark):
    embeddings_df = _make_embeddings(
        spark, [[1, 0], [-1, 0], [2, 5], [2, -5], [1, 2, 3]]
    )
    neighbours_df = find_nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id IN (0, 4)")
    )
    assert tuples(neighbours_df) == [(0, 1, 2, 2), (0, 2, 3, 2), (0, 3, 1, -1)]
