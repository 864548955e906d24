"""Approximate nearest neighbour search by inner product, using multi-index hashing of learned binary codes.

Vectors are hash-partitioned into shards and queries into blocks. Each task indexes one shard and searches it for one
block. For each query it expands a Hamming radius and reranks the candidates within it by exact score, until a better
match is unlikely to lie outside. The radius thus adapts to the data: small when neighbours are close, large otherwise.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
    zeroifnull,
)

from feedlake.llm.arrays import is_run_start
from feedlake.llm.columns import heaviest
from feedlake.llm.hamming import (
    CODE_BITS,
    MultiIndex,
    compute_binary_codes,
    fit_rotation,
    estimate_hamming_radius,
)
from feedlake.operators.frames import repartition_by_key
from feedlake.sinks.scratch import stage

# Approximate total number of vector components per shard or query block: 32 MB as doubles.
SHARD_VALUES = 1 << 22

# Every shard is replicated for each block, so blocks are split further only to use idle cores, and not below this size.
_MIN_BLOCK_QUERIES = 256

_RADIUS_STEP = 6

# Takes a query's id and vector, and returns the ids and scores of candidates that include its nearest neighbours.
SearchFunction = Callable[[int, np.ndarray], tuple[np.ndarray, np.ndarray]]

# Takes a shard's ids and vectors, and returns a search function for that shard.
SearchFactory = Callable[[np.ndarray, np.ndarray], SearchFunction]


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    deviations: float = 1.0,
    max_training_rows: int = 4096,
    shard_values: int = SHARD_VALUES,
) -> DataFrame:
    """Return up to ``k`` approximate nearest neighbours per query: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need an integer ``vec_id`` and an ``embedding``; other columns are not read. The score is the inner
    product in double precision, ties are broken by the smaller id, and a query never matches its own id. Increasing
    ``deviations`` improves recall at the cost of runtime. The rotation is fitted on at most ``max_training_rows``
    vectors, but every vector is indexed.

    A row is ignored if its id is null, or if its vector is null, is all zeros, contains a null or non-finite value, or
    differs from the most common dimension in ``vectors``. Duplicate ids keep the lexicographically smallest vector.
    """

    def fit_search_factory(valid_vectors: DataFrame, dim: int) -> SearchFactory:
        sample_priority = 1 / (pmod(xxhash64("vec_id"), lit(1 << 53)) + 1)
        sample = (
            heaviest(valid_vectors, sample_priority, max_training_rows)
            .toArrow()
            .sort_by("vec_id")
        )
        return partial(
            _build_multi_index_search,
            rotation=fit_rotation(_to_embedding_matrix(sample, dim)),
            k=k,
            deviations=deviations,
        )

    return _search_top_k(vectors, queries, k, fit_search_factory, shard_values)


def find_exact_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 20
) -> DataFrame:
    """Brute-force version of ``find_nearest_neighbours``. Run it on a sample of the queries to measure recall."""
    return _search_top_k(
        vectors, queries, k, lambda *_: _build_brute_force_search, SHARD_VALUES
    )


def compute_recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of ``exact`` neighbours present in ``approximate``, or 1 if ``exact`` is empty."""
    join_keys = ["query_id", "vec_id"]
    joined = exact.select(*join_keys).join(
        approximate.select(*join_keys, lit(1).alias("found")), join_keys, "left"
    )
    return joined.agg(coalesce(avg(zeroifnull("found")), lit(1.0))).first()[0]


def _clean_vectors(df: DataFrame) -> DataFrame:
    vector = col("embedding")
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    valid_vectors = df.filter(
        isnotnull("vec_id") & is_finite & exists(vector, lambda value: value != 0)
    )
    return stage(
        valid_vectors.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
            F.min(vector).alias("embedding")
        )
    )


def _search_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    make_search_factory: Callable[[DataFrame, int], SearchFactory],
    shard_values: int,
) -> DataFrame:
    vectors, queries = _clean_vectors(vectors), _clean_vectors(queries)
    most_common_dim = (
        vectors.groupBy(size("embedding").alias("width"))
        .count()
        .orderBy(desc("count"), "width")
        .first()
    )
    if most_common_dim is None:
        return vectors.sparkSession.createDataFrame(
            [], "query_id long, rank int, vec_id long, score double"
        )
    dim, n_vectors = most_common_dim
    vectors, queries = (
        df.filter(size("embedding") == dim) for df in (vectors, queries)
    )
    search_factory = make_search_factory(vectors, dim)

    def search_shard(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        ids = shard["vec_id"].to_numpy()
        query_ids = query_block["vec_id"].to_numpy()
        results = [(query_ids[:0], ids[:0], np.empty(0))]
        if len(ids) and len(query_ids):
            search = search_factory(ids, _to_embedding_matrix(shard, dim))
            for query_id, query in zip(
                query_ids, _to_embedding_matrix(query_block, dim)
            ):
                candidates, scores = search(query_id, query)
                top_k = np.lexsort((candidates, -scores))[:k]
                results.append(
                    (np.full(len(top_k), query_id), candidates[top_k], scores[top_k])
                )
        return pa.table(
            [np.concatenate(column) for column in zip(*results)],
            ["query_id", "vec_id", "score"],
        )

    def group_by_tile(
        df: DataFrame, partition_column: str, replication_column: str
    ) -> DataFrame:
        partitioned = df.withColumn(
            partition_column,
            pmod(F.hash("vec_id"), lit(partition_counts[partition_column])),
        )
        replicated = partitioned.withColumn(
            replication_column,
            explode(sequence(lit(0), lit(partition_counts[replication_column] - 1))),
        )
        return repartition_by_key(replicated, list(partition_counts)).groupBy(
            *partition_counts
        )

    n_shards = 1 + n_vectors * dim // shard_values
    n_queries = queries.count()
    n_parallel_blocks = min(
        vectors.sparkSession.sparkContext.defaultParallelism // n_shards,
        n_queries // _MIN_BLOCK_QUERIES,
    )
    partition_counts = {
        "shard": n_shards,
        "block": max(1 + n_queries * dim // shard_values, n_parallel_blocks),
    }
    tiles = group_by_tile(vectors, "shard", "block").cogroup(
        group_by_tile(queries, "block", "shard")
    )
    shard_results = tiles.applyInArrow(
        search_shard, "query_id long, vec_id long, score double"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return shard_results.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)


def _to_embedding_matrix(table: pa.Table, dim: int) -> np.ndarray:
    return (
        table["embedding"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(-1, dim)
    )


def _inner_products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    # Matrix multiplication may round identical rows differently, which would make tie-breaking inconsistent.
    return np.einsum("ij,j->i", vectors, query)


def _build_brute_force_search(ids: np.ndarray, vectors: np.ndarray) -> SearchFunction:
    return lambda query_id, query: (
        ids[ids != query_id],
        _inner_products(vectors, query)[ids != query_id],
    )


def _build_multi_index_search(
    ids: np.ndarray,
    vectors: np.ndarray,
    rotation: np.ndarray,
    k: int,
    deviations: float,
) -> SearchFunction:
    index = MultiIndex(compute_binary_codes(vectors, rotation))
    max_norm = np.linalg.norm(vectors, axis=1).max()

    def search(query_id: int, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        query_code = compute_binary_codes(query[None], rotation)[0]
        score_upper_bound = max_norm * np.linalg.norm(query)
        top_rows = np.empty(0, np.int64)
        scores = np.empty(0)
        deferred = (np.empty(0, np.int64), np.empty(0, np.uint8))
        radius, target_radius = -1, CODE_BITS
        while radius < target_radius:
            previous_radius = radius
            radius = min(radius + _RADIUS_STEP, target_radius)
            rows, distances = map(
                np.concatenate,
                zip(deferred, index.probe(query_code, previous_radius + 1, radius)),
            )
            rows_in_range = np.sort(
                rows.compress((distances > previous_radius) & (distances <= radius))
            )
            new_rows = rows_in_range[
                is_run_start(rows_in_range) & (ids[rows_in_range] != query_id)
            ]
            top_rows = np.append(top_rows, new_rows)
            scores = np.append(
                scores, _inner_products(vectors.take(new_rows, axis=0), query)
            )
            if len(top_rows) >= k:
                kth_score = np.partition(scores, -k)[-k]
                top_rows = top_rows[scores >= kth_score]
                scores = scores[scores >= kth_score]
                # A small-norm vector at any angle can exceed a negative score, so that case needs the full radius.
                target_radius = (
                    estimate_hamming_radius(kth_score / score_upper_bound, deviations)
                    if kth_score > 0
                    else CODE_BITS
                )
            deferred_indices = np.flatnonzero(
                (distances > radius) & (distances <= target_radius)
            )
            deferred = rows[deferred_indices], distances[deferred_indices]
        return ids[top_rows], scores

    return search
