"""Join utilities that handle key skew."""

from collections.abc import Sequence
from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    isnull,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
    zeroifnull,
)

from feedlake.operators.frames import (
    get_num_shuffle_partitions,
    repartition_by_key,
    union_by_name,
    deduplicate,
)
from feedlake.sinks.scratch import stage

# A key that yields more joined rows than this is split into salt buckets of about this size.
ROWS_PER_SALT_BUCKET = 100_000

# Size limits for broadcast joins.
MAX_BROADCAST_ROWS = 500_000
MAX_BROADCAST_BYTES = 64 << 20


def broadcast_if_few(rows: DataFrame) -> DataFrame:
    """Measure ``rows`` and add a broadcast hint if within the size limits, to avoid shuffling the other join side.

    Otherwise fall back to a shuffle join whose skewed partitions can be split, as in ``join_aggregate``.
    """
    return (
        broadcast(rows)
        if _fits_broadcast_limits(*_measure_size(rows))
        else _hint_shuffle_join(rows)
    )


def hint_semi_join_keys(keys: DataFrame) -> DataFrame:
    """Like ``broadcast_if_few``, but for the right side of a semi or anti join, to avoid sorting the left side.

    Keys too large to broadcast use a shuffle hash join, which streams the left side however wide or skewed it is.
    A sort-merge join is used only if even one partition of the keys is too large to hold in memory.
    """
    count, size = _measure_size(keys)
    if _fits_broadcast_limits(count, size):
        return broadcast(keys)
    return _hint_shuffle_join(
        keys,
        (
            "shuffle_hash"
            if _fits_broadcast_limits(count, size, get_num_shuffle_partitions(keys))
            else "merge"
        ),
    )


def pinned_if_few(rows: DataFrame) -> DataFrame:
    """Like ``broadcast_if_few``, for expensive but usually small inputs. A small result is computed only once."""
    is_narrow = _estimate_row_bytes(rows) <= MAX_BROADCAST_BYTES // max(
        MAX_BROADCAST_ROWS, 1
    )
    size_capped = rows.select(
        *(when(is_narrow, col(name)).alias(name) for name in rows.columns),
        is_narrow.alias("_fits"),
    )
    collected = size_capped.limit(MAX_BROADCAST_ROWS + 1).toArrow()
    if len(collected) > MAX_BROADCAST_ROWS or len(
        collected.filter(collected["_fits"])
    ) < len(collected):
        return broadcast_if_few(stage(rows))
    return broadcast(rows.sparkSession.createDataFrame(collected.drop("_fits")))


def _measure_size(rows: DataFrame) -> tuple[int, int]:
    return rows.agg(F.count("*"), zeroifnull(F.sum(_estimate_row_bytes(rows)))).first()


def _fits_broadcast_limits(count: int, size: int, num_tasks: int = 1) -> bool:
    return (
        count <= num_tasks * MAX_BROADCAST_ROWS
        and size <= num_tasks * MAX_BROADCAST_BYTES
    )


def _hint_shuffle_join(rows: DataFrame, strategy: str = "merge") -> DataFrame:
    return rows.hint("rebalance").hint(strategy)


def _estimate_row_bytes(rows: DataFrame) -> Column:
    variable_width_cols = [
        name
        for name, dtype in rows.dtypes
        if dtype in ("string", "binary") or "<" in dtype
    ]
    sizes = (
        zeroifnull(octet_length(col(name).cast("string")))
        for name in variable_width_cols
    )
    return sum(sizes, lit(8 * len(rows.columns)).cast("long"))


def join_aggregate(
    rows: DataFrame, agg_df: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to ``agg_df``, which was just aggregated by ``key``.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a shuffle, and an
    aggregate already partitioned by the join key does not. The rebalance hint adds that shuffle to ``agg_df``.
    """
    return rows.join(agg_df.hint("rebalance"), list(key), how)


def salted_left_join(
    left_df: DataFrame,
    right_dfs: Sequence[DataFrame],
    key: Sequence[str],
    row_id_col: str,
    *,
    drop_copies: bool = False,
    rows_per_lane: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Left-join each of ``right_dfs`` on ``key``, salting hot keys to distribute their rows across tasks.

    AQE cannot split the right side of a left join and does not account for fan-out, so a first pass over the key
    columns computes each key's output size. For a hot key, the largest side is split across salt buckets (``_lane``)
    and the other sides are replicated to every bucket. All joins then share one partitioning.

    The salt is a hash, so it is deterministic across task retries. Sides that have ``row_id_col`` are hashed by it,
    which also spreads otherwise identical rows. That column is dropped from the result. With ``drop_copies``, rows
    sharing an id, which must be identical, are deduplicated. They land in one bucket, so no extra shuffle is needed.
    """
    sides = [left_df, *right_dfs]
    hot_keys = pinned_if_few(
        _find_hot_keys(
            sides, key, rows_per_lane, max_lanes=8 * get_num_shuffle_partitions(left_df)
        )
    )
    salted_key = [*key, "_lane"]
    sides = [
        _add_salt(side, side_index, hot_keys, key, row_id_col)
        for side_index, side in enumerate(sides)
    ]
    sides[1:] = (side.drop("_dealt_side") for side in sides[1:])
    if drop_copies:
        sides = [side.repartition(*salted_key) for side in sides]
    if not hot_keys.isEmpty():
        sides[0] = repartition_by_key(sides[0], salted_key)
    if drop_copies:
        sides = [deduplicate(side, [*salted_key, row_id_col]) for side in sides]
    joined, *salted_right_dfs = (side.drop(row_id_col) for side in sides)
    for side_index, right_df in enumerate(salted_right_dfs, start=1):
        # Never broadcast: listings compress so well that their size on disk says little about their size in memory.
        matches = right_df.withColumn("_matched", lit(True)).hint("merge")
        # A salt bucket that received none of a key's matches must not emit the key as unmatched.
        is_empty_bucket = col("_dealt_side").eqNullSafe(side_index) & isnull("_matched")
        joined = (
            joined.join(matches, salted_key, "left")
            .filter(~is_empty_bucket)
            .drop("_matched")
        )
    return joined.drop("_dealt_side", "_lane")


def _find_hot_keys(
    sides: Sequence[DataFrame], key: Sequence[str], rows_per_lane: int, max_lanes: int
) -> DataFrame:
    """Return the keys to salt, with their bucket count (``_lanes``) and the side to split (``_dealt_side``)."""
    tagged = union_by_name(
        side.select(*key, lit(side_index).alias("_side"))
        for side_index, side in enumerate(sides)
    )
    counts = [count_if(col("_side") == side_index) for side_index in range(len(sides))]
    # A key with no left row produces no output, but its right-side rows are still shuffled and sorted.
    joined_row_count = reduce(mul, (greatest(count, lit(1.0)) for count in counts))
    max_count = greatest(*counts)
    return (
        tagged.groupBy(*key)
        .agg(
            least(ceil(joined_row_count / rows_per_lane), max_count, lit(max_lanes))
            .cast("int")
            .alias("_lanes"),
            (array_position(array(*counts), max_count) - 1).alias("_dealt_side"),
        )
        .filter(col("_lanes") > 1)
    )


def _add_salt(
    side: DataFrame,
    number: int,
    hot_keys: DataFrame,
    key: Sequence[str],
    row_id_col: str,
) -> DataFrame:
    hash_cols = [row_id_col] if row_id_col in side.columns else side.columns
    hashed_salt = array(pmod(F.hash(*hash_cols), col("_lanes")))
    all_salts = sequence(lit(0), coalesce(col("_lanes") - 1, lit(0)))
    salts = when(col("_dealt_side") == number, hashed_salt).otherwise(all_salts)
    return (
        side.join(hot_keys, list(key), "left")
        .withColumn("_lane", explode(salts))
        .drop("_lanes")
    )
