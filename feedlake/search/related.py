"""Exact top-k cosine similarity search for every document, using upper bounds to prune pairs before scoring.

The first pass generates candidates by blocking. Each term of a document is a blocking key, as is each pair of terms
that are close when sorted by document frequency. A document is compared with the few highest-weighted documents for
each of its keys. The similarity of its k-th neighbour becomes the threshold (``floor``) that any other must exceed.

The second pass finds the documents that exceed it. A document's *tail* at a term is the suffix of its vector: that term
and all its more frequent ones. The cosine similarity of two documents is the dot product of their tails at the rarest
shared term. Each *query* tail, one that could still exceed its threshold, is compared with every *candidate* tail at
that term whose norm is large enough. Few tails remain when rare terms dominate. For long texts of frequent words many
remain, and the cost is quadratic in their number, so the work is split into evenly sized tiles.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    collect_list,
    desc,
    explode,
    least,
    lit,
    map_from_arrays,
    map_values,
    map_zip_with,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from feedlake.layout import PRODUCTS
from feedlake.operators.frames import repartition_by_key, union_by_name
from feedlake.operators.joins import join_aggregate
from feedlake.search.index import documents, tfidf_weights
from feedlake.sinks.scratch import stage
from feedlake.sources.current import read_current_rows

NEIGHBOURS = 5

# The first pass pairs each term with this many of the next more frequent terms. The second pass covers any misses.
PAIR_REACH = 3

# Approximate number of terms on each side of a tile. The number of tiles grows with the number of tails.
BLOCK_ENTRIES = 100_000

# Per tile: the maximum scores held in memory, and the share of tails above which a term uses dense multiplication.
_MAX_SCORES_PER_BATCH = 1 << 19
_DENSITY_THRESHOLD = 1 / 32

# Similarities within this tolerance differ only by floating-point error and are treated as ties.
_ROUNDING_TOLERANCE = 1e-12


def related_documents(
    index: DataFrame, top_k: int = NEIGHBOURS, block_entries: int = BLOCK_ENTRIES
) -> DataFrame:
    """Return the ``top_k`` nearest neighbours by cosine similarity for each document in a ``tfidf_weights`` index.

    Neighbours must share a term with the document. Ties at the cutoff are broken arbitrarily but deterministically.
    """
    vectors = document_vectors(index)
    first_pass = stage(
        _rank_top_neighbours(candidate_pairs(vectors, top_k), vectors, top_k).drop(
            "doc_text", "related_text"
        )
    )
    tiles = _assign_tiles(
        _unresolved_tails(vectors, first_pass, top_k), vectors, block_entries
    )
    pairs = union_by_name(
        [first_pass.select("doc", "related"), _pairs_above_floor(tiles, top_k)]
    ).distinct()
    return _rank_top_neighbours(pairs, vectors, top_k).drop("doc", "related")


def document_vectors(index: DataFrame) -> DataFrame:
    """Return a ``doc`` id and sparse vector (``entries``) of shared terms, rarest first, for each document with any."""
    entries = sort_array(collect_list(struct("doc_count", "term", "weight"))).alias(
        "entries"
    )
    vectors = index.filter(col("doc_count") > 1).groupBy("doc_text").agg(entries)
    return stage(vectors.withColumn("doc", monotonically_increasing_id()))


def candidate_pairs(vectors: DataFrame, top_k: int = NEIGHBOURS) -> DataFrame:
    """Pair each ``doc`` with the highest-weighted documents (``related``) for each of its blocking keys."""
    term_slices = transform(
        "entries", lambda _, i: F.slice("entries", i + 1, PAIR_REACH + 1)
    )
    first, second = col("run")[0], col("second")
    blocking_keys = (
        vectors.select(
            "doc", xxhash64("doc_text").alias("draw"), explode(term_slices).alias("run")
        )
        .withColumn("second", explode("run"))
        .withColumn("key", xxhash64(first["term"], second["term"]))
        .select(
            "doc", "draw", "key", (first["weight"] * second["weight"]).alias("weight")
        )
    )
    # Spark applies the limit in each task before the shuffle. Keep one extra document to allow for a self-match.
    rank = row_number().over(Window.partitionBy("key").orderBy(desc("weight"), "draw"))
    ranked = blocking_keys.select(
        "key", col("doc").alias("related"), rank.alias("rank")
    )
    pairs = blocking_keys.join(
        ranked.filter(col("rank") <= top_k + 1).hint("rebalance"), "key"
    ).select("doc", "related")
    return pairs.filter(col("doc") != col("related")).distinct()


def _rank_top_neighbours(pairs: DataFrame, vectors: DataFrame, top_k: int) -> DataFrame:
    """Return the ``top_k`` pairs for each ``doc``, with their rank (``position``) and exact cosine ``similarity``."""
    weights = vectors.select(
        "doc", "doc_text", map_from_arrays("entries.term", "entries.weight")
    )
    weight_products = map_zip_with(
        "own_weights", "related_weights", lambda _, x, y: zeroifnull(x * y)
    )
    rank = row_number().over(
        Window.partitionBy("doc").orderBy(desc("similarity"), "related_text")
    )
    return (
        pairs.join(
            weights.toDF("related", "related_text", "related_weights"), "related"
        )
        .join(weights.toDF("doc", "doc_text", "own_weights"), "doc")
        .withColumn(
            "similarity",
            aggregate(map_values(weight_products), lit(0.0), lambda acc, x: acc + x),
        )
        .select(
            "doc",
            "related",
            "doc_text",
            "related_text",
            rank.alias("position"),
            "similarity",
        )
        .filter(col("position") <= top_k)
    )


def _unresolved_tails(
    vectors: DataFrame, first_pass: DataFrame, top_k: int
) -> DataFrame:
    """Return the tails left to compare: queries, which may exceed their ``floor``, and candidates, where it is null."""
    # Skip terms in at most top_k + 1 documents, since the first pass has already compared all of those documents.
    postings = (
        vectors.select(
            "doc",
            size("entries").alias("size"),
            posexplode("entries").alias("place", "entry"),
        )
        .filter(col("entry.doc_count") > top_k + 1)
        .select(
            "doc",
            "entry.term",
            "entry.weight",
            (col("size") - col("place")).alias("length"),
        )
    )
    # A term's weight at rank top_k + 2 is an upper bound on its weight in any document that the first pass skipped.
    rank = row_number().over(Window.partitionBy("term").orderBy(desc("weight")))
    ranked = postings.select("term", col("weight").alias("ceiling"), rank.alias("rank"))
    tail_window = Window.partitionBy("doc").orderBy("length")
    tails = stage(
        join_aggregate(postings, ranked.filter(col("rank") == top_k + 2), ["term"])
        .withColumn("norm", sqrt(F.sum(col("weight") ** 2).over(tail_window)))
        .withColumn(
            "bound",
            least("norm", F.sum(col("weight") * col("ceiling")).over(tail_window)),
        )
        .select("doc", "term", "length", "norm", "bound")
    )
    # Every document with a tail has a threshold, since that term alone yields top_k neighbours in the first pass.
    thresholds = first_pass.filter(col("position") == top_k).select(
        "doc", col("similarity") + _ROUNDING_TOLERANCE
    )
    # A dot product is at most the product of the norms (Cauchy-Schwarz), which gives the norm a candidate must exceed.
    queries = (
        tails.join(thresholds.toDF("doc", "floor"), "doc")
        .filter(col("bound") > col("floor"))
        .select(
            "doc",
            "term",
            "length",
            "floor",
            (col("floor") / col("norm")).alias("needed"),
        )
    )
    min_required_norms = queries.groupBy("term").agg(F.min("needed").alias("needed"))
    candidates = join_aggregate(tails, min_required_norms, ["term"]).filter(
        col("norm") > col("needed")
    )
    return stage(
        union_by_name([queries, candidates.select("doc", "term", "length", "norm")])
    )


def _assign_tiles(
    tails: DataFrame, vectors: DataFrame, block_entries: int
) -> DataFrame:
    """Add ``terms`` and ``weights``, and replicate tails so each of a term's query-candidate pairs is in one tile."""
    is_query = col("floor").isNotNull()
    num_rows, num_columns = (
        ceil(F.sum(when(side, col("length"))) / block_entries)
        for side in (is_query, ~is_query)
    )
    grids = (
        tails.groupBy("term")
        .agg(num_rows.alias("rows"), num_columns.alias("columns"))
        .dropna()
    )
    row_start = pmod("draw", "rows") * col("columns")
    column_idx = pmod("draw", "columns")
    row_tiles = sequence(row_start, row_start + col("columns") - 1)
    column_tiles = sequence(
        column_idx, col("rows") * col("columns") - 1, col("columns")
    )
    tail = F.slice("entries", -col("length"), col("length"))
    return (
        join_aggregate(tails, grids, ["term"])
        .join(vectors, "doc")
        .withColumns(
            {
                "draw": xxhash64("doc_text"),
                "terms": tail["term"],
                "weights": tail["weight"],
            }
        )
        .withColumn("tile", explode(when(is_query, row_tiles).otherwise(column_tiles)))
        .select(
            "term", "tile", "doc", "draw", "floor", "needed", "norm", "terms", "weights"
        )
    )


def _pairs_above_floor(tiles: DataFrame, top_k: int) -> DataFrame:
    """Pair each query ``doc`` with the ``top_k`` candidates (``related``) whose tails score above its threshold.

    A pair gets its full score only at its rarest shared term. It scores lower elsewhere, so displaces no better pair.
    """

    def find_top_pairs(tile: pa.Table) -> pa.Table:
        # Sort candidates first, by descending norm, then queries so that none needs more candidates than the previous.
        tile = tile.sort_by(
            [("norm", "descending"), ("needed", "ascending"), ("draw", "ascending")]
        )
        doc_ids, tiebreakers, thresholds, required_norms, norms = (
            tile[name].to_numpy() for name in ("doc", "draw", "floor", "needed", "norm")
        )
        num_candidates = tile["floor"].null_count
        term_lists = tile["terms"].combine_chunks()
        row_ids = term_lists.value_parent_indices().to_numpy()
        term_ids = term_lists.flatten().dictionary_encode().indices.to_numpy()
        weights = tile["weights"].combine_chunks().flatten().to_numpy()

        postings = np.argsort(term_ids[row_ids < num_candidates], kind="stable")
        posting_counts = np.bincount(term_ids[postings], minlength=term_ids.max() + 1)
        posting_ends = np.cumsum(posting_counts)
        is_dense = posting_counts > num_candidates * _DENSITY_THRESHOLD
        dense_columns = np.cumsum(is_dense) - 1

        def split_dense_sparse(start: int, stop: int) -> tuple[np.ndarray, np.ndarray]:
            """Split a range of tails into a frequent-term matrix and indices of other entries matching a candidate."""
            entries = np.arange(*np.searchsorted(row_ids, [start, stop]))
            dense = entries[is_dense[term_ids[entries]]]
            sparse = entries[~is_dense[term_ids[entries]]]
            matrix = np.zeros((stop - start, dense_columns[-1] + 1))
            matrix[row_ids[dense] - start, dense_columns[term_ids[dense]]] = weights[
                dense
            ]
            return matrix, sparse[posting_counts[term_ids[sparse]] > 0]

        candidate_matrix, _ = split_dense_sparse(0, num_candidates)
        batch_size = max(1, _MAX_SCORES_PER_BATCH // max(candidate_matrix.shape))
        batch_results = []
        for start in range(num_candidates, len(tile), batch_size):
            stop, num_eligible = min(start + batch_size, len(tile)), np.count_nonzero(
                norms[:num_candidates] > required_norms[start]
            )
            query_matrix, sparse = split_dense_sparse(start, stop)
            scores = query_matrix @ candidate_matrix[:num_eligible].T
            for query_row, term_id, weight in zip(
                row_ids[sparse] - start, term_ids[sparse], weights[sparse]
            ):
                matches = postings[
                    posting_ends[term_id]
                    - posting_counts[term_id] : posting_ends[term_id]
                ]
                matches = matches[row_ids[matches] < num_eligible]
                scores[query_row, row_ids[matches]] += weight * weights[matches]
            query_idx, candidate_idx = np.unravel_index(
                np.flatnonzero(scores > thresholds[start:stop, None]), scores.shape
            )
            order = np.lexsort((-scores[query_idx, candidate_idx], query_idx))
            # Keep one extra result to allow for a self-match.
            best = order[
                np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx)
                <= top_k
            ]
            batch_results.append(
                (
                    query_idx[best] + start,
                    candidate_idx[best],
                    scores[query_idx[best], candidate_idx[best]],
                )
            )
        query_idx, candidate_idx, top_scores = map(np.concatenate, zip(*batch_results))
        return pa.table(
            {
                "doc": doc_ids[query_idx],
                "related": doc_ids[candidate_idx],
                "draw": tiebreakers[candidate_idx],
                "score": top_scores,
            }
        )

    rank = row_number().over(Window.partitionBy("doc").orderBy(desc("score"), "draw"))
    return (
        repartition_by_key(tiles, ["term", "tile"])
        .groupBy("term", "tile")
        .applyInArrow(find_top_pairs, "doc long, related long, draw long, score double")
        .filter(col("doc") != col("related"))
        .groupBy("doc", "related", "draw")
        .agg(F.max("score").alias("score"))
        .withColumn("rank", rank)
        .filter(col("rank") <= top_k)
        .select("doc", "related")
    )


def related_products_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most similar documents for each current gold search text, to suggest related products."""
    return related_documents(
        tfidf_weights(documents(read_current_rows(spark, data_dir, PRODUCTS)))
    )
