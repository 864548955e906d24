"""Near-duplicate detection using MinHash LSH, odd sketch filtering and exact Jaccard verification.

1. Compute a signature for every text in one pass. Texts with identical shingle sets collapse into one node.
2. Compare nodes that share an LSH bucket using only their sketches. The matches form *candidate clusters*.
3. Re-read only the texts in candidate clusters, and verify the edges within each cluster on the full shingle sets.
"""

from collections.abc import Iterator
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    equal_null,
    explode,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from feedlake.llm.batches import add_batch_columns, to_binary_array, to_list_array
from feedlake.llm.columns import text_or_empty
from feedlake.llm.linking import build_spanning_edges
from feedlake.llm.odd_sketch import SimilarityConfig
from feedlake.operators.components import connected_components, with_component
from feedlake.operators.frames import unused_column_name, deduplicate
from feedlake.operators.joins import broadcast_if_few, join_aggregate
from feedlake.sinks.scratch import stage, staged

# Block sizes for splitting large groups. They bound each task's runtime and memory and do not affect the results.
BLOCK_SKETCHES = 4096
BLOCK_SHINGLES = 1 << 20


def find_near_duplicate_groups(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_sketches: int = BLOCK_SKETCHES,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its component) and ``kept``.

    The full ``text`` is split into words on ASCII whitespace, with A-Z lowercased. A text that is null or has no words
    matches nothing. Rows that share an id are evaluated independently, each on its own text. A null id is used as the
    component id only if the component has no other id. Other columns are not read.
    """
    assignments = _assign_components(
        documents, similarity, block_sketches, block_shingles
    )
    is_kept = equal_null("key.doc_id", "winner.doc_id").alias("kept")
    return assignments.select(
        "key.doc_id", "n_shingles", col("winner.doc_id").alias("component_id"), is_kept
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one full row, one with the smallest id, per component of ``find_near_duplicate_groups``."""
    assignments = _assign_components(
        documents, similarity, BLOCK_SKETCHES, BLOCK_SHINGLES
    )
    key_column = unused_column_name(documents, "key")
    keep_column = unused_column_name(documents, "wins")
    duplicate_flags = (
        assignments.filter(col("members") > 1)
        .select("key", col("key") == col("winner"))
        .toDF(key_column, keep_column)
    )
    flagged = documents.withColumn(key_column, _row_key()).join(
        broadcast_if_few(stage(duplicate_flags.distinct())), key_column, "left"
    )
    canonical_rows = deduplicate(flagged.filter(keep_column), [key_column])
    return (
        flagged.filter(isnull(keep_column))
        .unionByName(canonical_rows)
        .drop(key_column, keep_column)
    )


def _row_key() -> Column:
    """Return the join key that identifies a row when the input is re-read."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def _assign_components(
    documents: DataFrame,
    similarity: SimilarityConfig,
    block_sketches: int,
    block_shingles: int,
) -> DataFrame:
    """Return each row's ``key``, ``n_shingles``, component size (``members``) and canonical key (``winner``)."""
    texts = documents.select(_row_key().alias("key"), text_or_empty())
    with ExitStack() as stack:

        def materialize(df: DataFrame) -> DataFrame:
            return stack.enter_context(staged(documents.sparkSession, df))

        signatures = materialize(
            _compute_signatures(texts, similarity).withColumn(
                "row", monotonically_increasing_id()
            )
        )
        non_empty = signatures.filter(col("n_shingles") > 0)
        node_by_fingerprint = materialize(
            non_empty.groupBy("fingerprint").agg(F.min("row").alias("node"))
        )
        nodes = non_empty.withColumnRenamed("row", "node").join(
            node_by_fingerprint.select("node"), "node", "left_semi"
        )
        node_attributes = non_empty.select(
            col("row").alias("node"), "key", "n_shingles", "sketch"
        )
        candidates = materialize(
            _find_shared_buckets(nodes).join(node_attributes, "node")
        )

        buckets = candidates.select(
            explode("buckets").alias("group"),
            "node",
            "centrality",
            lit(1).alias("weight"),
        )
        candidate_edges = build_spanning_edges(
            buckets, candidates.select("node", "sketch"), similarity, block_sketches
        )
        clusters = candidates.drop("buckets").join(
            connected_components(candidate_edges), "node"
        )
        clusters = materialize(
            clusters.withColumnsRenamed({"component": "group", "n_shingles": "weight"})
        )

        shingle_sets = _build_shingle_sets(
            texts.join(broadcast_if_few(clusters.select("key", "node")), "key"),
            similarity,
        )
        shingle_sets = materialize(
            deduplicate(shingle_sets, ["node"]).join(
                clusters.select("node", "sketch"), "node"
            )
        )
        verified_edges = build_spanning_edges(
            clusters.drop("key", "sketch"), shingle_sets, similarity, block_shingles
        )

        component_by_fingerprint = with_component(
            node_by_fingerprint, "node", connected_components(verified_edges)
        )
        assignments = join_aggregate(
            signatures, component_by_fingerprint, ["fingerprint"], "left"
        )
        assignments = materialize(
            assignments.select(
                "key", "n_shingles", coalesce("component", "row").alias("component")
            )
        )
        canonical_key = F.min(struct(isnull("key.doc_id"), "key"))["key"].alias(
            "winner"
        )
        components = assignments.groupBy("component").agg(
            canonical_key, count("*").alias("members")
        )
        return stage(
            join_aggregate(assignments, components, ["component"]).drop("component")
        )


def _compute_signatures(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def compute_batch_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            shingles, offsets = similarity.shingle_sets(batch["text"])
            min_hashes = similarity.min_hashes(shingles, offsets)
            band_keys = similarity.band_keys(min_hashes)
            sketches = similarity.sketches(min_hashes)
            yield {
                "n_shingles": np.diff(offsets),
                "fingerprint": [
                    xxhash.xxh3_128_digest(shingle_set)
                    for shingle_set in np.split(shingles, offsets[1:-1])
                ],
                "buckets": to_list_array(
                    band_keys.ravel().view(np.int64),
                    np.full(len(band_keys), similarity.bands),
                ),
                "sketch": to_binary_array(
                    sketches.ravel(), np.arange(len(sketches) + 1) * sketches.shape[1]
                ),
            }

    schema = "n_shingles long, fingerprint binary, buckets array<long>, sketch binary"
    return add_batch_columns(
        texts, compute_batch_signatures, schema, text=col("text")
    ).drop("text")


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return the ``buckets`` each node shares with other nodes, and the sum of their sizes as its ``centrality``."""
    memberships = nodes.select("node", explode("buckets").alias("bucket"))
    shared_buckets = memberships.groupBy("bucket").count().filter(col("count") > 1)
    by_node = join_aggregate(memberships, shared_buckets, ["bucket"]).groupBy("node")
    return by_node.agg(
        collect_list("bucket").alias("buckets"), F.sum("count").alias("centrality")
    )


def _build_shingle_sets(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        return (
            {"shingles": to_binary_array(*similarity.shingle_sets(batch["text"]))}
            for batch in batches
        )

    return add_batch_columns(
        texts, compute_shingles, "shingles binary", text=col("text")
    ).select("node", "shingles")
