"""Connected components of an undirected graph.

Uses randomised contraction (Boegeholz, Brand and Todor, "In-database connected component analysis", 2020). Each
iteration removes a constant fraction of the nodes, so even long paths take a logarithmic number of iterations.
An iteration is one aggregation and two joins, so a node's neighbours are never collected in a single task.
"""

from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from feedlake.operators.joins import join_aggregate
from feedlake.sinks.scratch import stage

# At or below this edge count, single-task union-find is faster than another contraction iteration.
MAX_UNION_FIND_EDGES = 100_000


def build_star_edges(pairs: DataFrame, node_col: str, link_col: str) -> DataFrame:
    """Build edges ``a``, ``b`` connecting nodes that share a ``link_col`` value, as a star rather than a clique."""
    hubs = pairs.groupBy(link_col).agg(
        F.min(node_col).alias("a"), F.max(node_col).alias("last")
    )
    shared_links = hubs.filter(col("a") != col("last"))
    edges = join_aggregate(pairs, shared_links, [link_col]).select(
        "a", col(node_col).alias("b")
    )
    return edges.filter(col("a") != col("b")).distinct()


def connected_components(
    edges: DataFrame, finishing_edges: int = MAX_UNION_FIND_EDGES
) -> DataFrame:
    """Map each ``node`` in the edges ``a``, ``b`` to its ``component``, identified by one of the component's nodes."""
    edges = stage(edges.select("a", "b"))
    mappings = []
    for seed in count():
        mappings.append(stage(_pick_representatives(edges, seed)))
        edges = stage(_contract_edges(edges, mappings[-1]))
        if edges.count() <= finishing_edges:
            break

    components = _union_find_components(edges)
    for mapping in reversed(mappings):
        parent_components = components.withColumnRenamed("node", "representative")
        component = coalesce("component", "representative").alias("component")
        components = stage(
            mapping.join(parent_components, "representative", "left").select(
                "node", component
            )
        )
    return components


def with_component(df: DataFrame, node_col: str, components: DataFrame) -> DataFrame:
    """Add the ``component`` of each node in ``node_col``. An isolated node is its own component."""
    labelled = df.join(components.withColumnRenamed("node", node_col), node_col, "left")
    return labelled.withColumn("component", coalesce("component", node_col))


def _pick_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the smallest hash among itself and its neighbours."""
    endpoints = (
        struct(xxhash64(lit(seed), name).alias("hash"), col(name).alias("end"))
        for name in ("a", "b")
    )
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), least(*endpoints).alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["end"].alias("representative"))


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = edges.join(
            representatives.withColumnRenamed("node", endpoint), endpoint
        )
        edges = edges.withColumn(endpoint, col("representative")).drop("representative")
    non_loop_edges = edges.filter(col("a") != col("b"))
    return non_loop_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _union_find_components(edges: DataFrame) -> DataFrame:
    def union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parent = {}

        def find_root(node):
            while parent.setdefault(node, node) != node:
                parent[node] = parent[parent[node]]
                node = parent[node]
            return node

        for batch in batches:
            node_type = batch.schema.field("a").type
            for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
                parent[find_root(a)] = find_root(b)
        if parent:
            columns = [
                pa.array(nodes, node_type)
                for nodes in (list(parent), list(map(find_root, parent)))
            ]
            yield pa.record_batch(columns, names=["node", "component"])

    return edges.coalesce(1).mapInArrow(
        union_find, edges.toDF("node", "component").schema
    )
