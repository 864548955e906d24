"""Find connected components of similar members within each group, without enumerating all pairs.

Each task processes one *tile* of members at a time and returns its spanning forest. A group that fits in one block is a
single tile. Larger groups are hash-partitioned into blocks, and the most central member (the hub) is replicated to each
block, which resolves a large cluster of near-duplicates in one linear pass. Members connected to the hub are marked
``settled``. Only the remaining, unmatched members are then compared against every block, so connectivity is preserved
and no task holds more than two blocks.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    when,
    xxhash64,
)

from feedlake.llm.arrays import lengths_to_offsets, find_run_offsets
from feedlake.llm.batches import get_binary_buffers, map_batches
from feedlake.llm.odd_sketch import SimilarityConfig, compute_hamming_distances
from feedlake.operators.frames import repartition_by_key
from feedlake.operators.joins import join_aggregate
from feedlake.sinks.scratch import stage

# Similarity predicate: takes a member index and candidate indices within a tile, and returns a mask of the matches.
Test = Callable[[int, np.ndarray], np.ndarray]


def build_spanning_edges(
    memberships: DataFrame,
    nodes: DataFrame,
    similarity: SimilarityConfig,
    block_weight: int,
) -> DataFrame:
    """Return edges (``a``, ``b``) that give the same connected components as all similar pairs within each group.

    ``memberships`` has ``group`` and ``node`` columns, plus the node's ``centrality`` and ``weight``. ``nodes`` maps
    each ``node`` to its ``sketch``. If it also has ``shingles``, sketch matches are verified against the full sets.
    """
    groups = memberships.groupBy("group").agg(
        max_by("node", "centrality").alias("hub"),
        _count_blocks(col("weight"), block_weight).alias("blocks"),
    )
    is_hub = col("node") == col("hub")
    block_ids = when(is_hub, sequence(lit(0), col("blocks") - 1)).otherwise(
        array(_assign_block("blocks"))
    )
    tiled = memberships.join(stage(groups), "group").withColumns(
        {"tile": explode(block_ids), "settled": is_hub}
    )
    first_pass = stage(
        _find_tile_roots(
            tiled,
            nodes,
            similarity,
            carried=("group", "tile", "hub", "weight", "blocks"),
        )
    )

    is_hub_replica = is_hub & (col("tile") > 0)
    large_groups = first_pass.filter((col("blocks") > 1) & ~is_hub_replica).withColumn(
        "settled", col("root") == col("hub")
    )
    roots = first_pass.select("node", "root")
    if not large_groups.filter(~col("settled")).isEmpty():
        second_pass = _find_tile_roots(
            _build_unmatched_tiles(large_groups, block_weight),
            nodes,
            similarity,
            carried=("settled",),
        )
        roots = roots.union(second_pass.filter(~col("settled")).select("node", "root"))
    return roots.filter(col("node") != col("root")).toDF("a", "b").distinct()


def _count_blocks(weight: Column, block_weight: int) -> Column:
    return least(ceil(F.sum(weight) / block_weight), count(weight))


def _assign_block(block_count_column: str) -> Column:
    return pmod(xxhash64("node"), col(block_count_column))


def _build_unmatched_tiles(large_groups: DataFrame, block_weight: int) -> DataFrame:
    """Pair each unmatched block with every other block, one tile per pair. Unmatched blocks are numbered first."""
    is_settled = col("settled")
    n_unmatched_blocks = col("stray_blocks")
    block_counts = large_groups.groupBy("group").agg(
        _count_blocks(when(~is_settled, col("weight")), block_weight).alias(
            "stray_blocks"
        ),
        _count_blocks(when(is_settled, col("weight")), block_weight).alias(
            "settled_blocks"
        ),
    )
    n_blocks = n_unmatched_blocks + col("settled_blocks")
    block_id = when(
        is_settled, n_unmatched_blocks + _assign_block("settled_blocks")
    ).otherwise(_assign_block("stray_blocks"))
    partner_ids = array_remove(
        sequence(lit(0), when(is_settled, n_unmatched_blocks).otherwise(n_blocks) - 1),
        block_id,
    )
    paired = join_aggregate(
        large_groups, block_counts.filter(n_unmatched_blocks > 0), ["group"]
    ).withColumn("partner", explode(partner_ids))
    return paired.withColumn(
        "tile", least(block_id, "partner") * n_blocks + greatest(block_id, "partner")
    )


def _find_tile_roots(
    tiled: DataFrame,
    nodes: DataFrame,
    similarity: SimilarityConfig,
    carried: tuple[str, ...],
) -> DataFrame:
    """Find each row's spanning tree ``root`` within its tile. Rows connected to a ``settled`` member get the hub."""

    def find_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in _align_batches_to_tiles(batches):
            node_ids, hub_ids, is_settled = (
                batch[name].to_numpy(zero_copy_only=False)
                for name in ("node", "hub", "settled")
            )
            make_predicate = _make_predicate_factory(batch, similarity)
            root_ids = node_ids.copy()
            for start, stop in pairwise(_find_tile_offsets(batch)):
                root_indices = _build_spanning_forest(
                    is_settled[start:stop], make_predicate(start, stop)
                )
                root_ids[start:stop] = np.where(
                    root_indices < 0, hub_ids[start], node_ids[start:stop][root_indices]
                )
            yield {name: batch[name] for name in ("node", *carried)} | {
                "root": root_ids
            }

    partitioned = repartition_by_key(
        tiled.drop("centrality").join(nodes, "node"), ["group", "tile"]
    )
    column_types = dict(tiled.dtypes)
    schema = ", ".join(
        [
            "node long",
            "root long",
            *(f"`{name}` {column_types[name]}" for name in carried),
        ]
    )
    return map_batches(
        partitioned.sortWithinPartitions("group", "tile", "node"), find_roots, schema
    )


def _find_tile_offsets(batch: pa.RecordBatch) -> np.ndarray:
    return find_run_offsets(batch["group"].to_numpy(), batch["tile"].to_numpy())


def _align_batches_to_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that no tile is split across batches."""
    remainder = []
    for batch in batches:
        combined = pa.concat_batches([*remainder, batch])
        last_tile_start = _find_tile_offsets(combined)[-2]
        if last_tile_start:
            yield combined[:last_tile_start]
        remainder = [combined[last_tile_start:]]
    yield from remainder


def _build_spanning_forest(is_settled: np.ndarray, is_similar: Test) -> np.ndarray:
    """Return the index of each member's root, or -1 if the member is reachable from the settled members.

    Each member is compared only with unvisited ones, so a tile of near-duplicates needs one comparison per member.
    """
    root_indices = np.where(is_settled, -1, np.arange(len(is_settled)))
    frontier = np.flatnonzero(is_settled).tolist()
    unvisited = np.flatnonzero(~is_settled)
    while len(unvisited):
        if not frontier:
            frontier = [unvisited[0]]
            unvisited = unvisited[1:]
            continue
        member = frontier.pop()
        is_match = is_similar(member, unvisited)
        if is_match.any():
            root_indices[unvisited[is_match]] = root_indices[member]
            frontier += unvisited[is_match].tolist()
            unvisited = unvisited[~is_match]
    return root_indices


def _make_predicate_factory(
    batch: pa.RecordBatch, similarity: SimilarityConfig
) -> Callable[[int, int], Test]:
    """Return a factory that builds a tile's similarity predicate from its start and stop row offsets."""
    sketches = (
        get_binary_buffers(batch["sketch"])[0]
        .view(np.uint64)
        .reshape(batch.num_rows, -1)
    )
    max_distance = similarity.max_differing_bits()

    def make_sketch_predicate(start: int, stop: int) -> Test:
        tile_sketches = sketches[start:stop]
        return (
            lambda member, others: compute_hamming_distances(
                tile_sketches[member], tile_sketches.take(others, axis=0)
            )
            <= max_distance
        )

    if "shingles" not in batch.schema.names:
        return make_sketch_predicate
    data, offsets = get_binary_buffers(batch["shingles"])

    def make_verified_predicate(start: int, stop: int) -> Test:
        shingles = data[offsets[start] : offsets[stop]].view(np.uint64)
        return _with_exact_verification(
            make_sketch_predicate(start, stop),
            shingles,
            np.diff(offsets[start : stop + 1]) // 8,
            similarity.percent,
        )

    return make_verified_predicate


def _with_exact_verification(
    prefilter: Test, shingles: np.ndarray, set_sizes: np.ndarray, threshold_percent: int
) -> Test:
    """Wrap ``prefilter`` so that each pair it accepts is verified by exact Jaccard similarity."""
    encoded = pa.array(shingles).dictionary_encode()
    shingle_sets = np.split(
        encoded.indices.to_numpy(), lengths_to_offsets(set_sizes)[1:-1]
    )
    in_member_set = np.zeros(len(encoded.dictionary), bool)

    def is_similar(member: int, others: np.ndarray) -> np.ndarray:
        is_match = prefilter(member, others)
        candidates = others[is_match]
        if len(candidates):
            in_member_set[shingle_sets[member]] = True
            is_shared = in_member_set.take(
                np.concatenate([shingle_sets[other] for other in candidates.tolist()])
            )
            in_member_set[shingle_sets[member]] = False
            intersection_sizes = np.add.reduceat(
                is_shared,
                lengths_to_offsets(set_sizes[candidates])[:-1],
                dtype=np.int32,
            ).astype(np.int64)
            is_match[is_match] = 100 * intersection_sizes >= threshold_percent * (
                set_sizes[member] + set_sizes[candidates] - intersection_sizes
            )
        return is_match

    return is_similar
