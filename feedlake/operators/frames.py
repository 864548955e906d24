"""DataFrame utilities shared across jobs."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, pmod, struct, zeroifnull

# A partition is skewed if its row count exceeds twice the mean by more than this.
SKEW_THRESHOLD_ROWS = 100_000


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    A union plus group-by replaces a join of aggregates: it takes one shuffle, and hot keys are reduced map-side.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def get_num_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions before adaptive query execution (AQE) coalesces them."""
    conf = df.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or conf.get("spark.sql.shuffle.partitions"))


def repartition_by_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Repartition by ``key`` into all shuffle partitions, for small inputs that fan out or are expensive to process.

    Without an explicit partition count, AQE would coalesce the partitions based on their size in bytes.
    """
    return df.repartition(get_num_shuffle_partitions(df), *key)


def repartition_if_small(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Repartition a scan by ``key`` only if it has so few partitions that most cores would be idle."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, *key)
        if 2 * df.rdd.getNumPartitions() < num_cores
        else df
    )


def repartition_unless_skewed(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Repartition by ``key`` before an aggregation, unless a hot key would cause partition skew.

    With few rows per key, partial aggregation only adds a sort to every input split and widens the shuffled rows.
    """
    num_partitions = get_num_shuffle_partitions(df)
    partition_sizes = df.groupBy(pmod(F.hash(*key), lit(num_partitions))).count()
    max_rows, total_rows = partition_sizes.agg(
        zeroifnull(F.max("count")), zeroifnull(F.sum("count"))
    ).first()
    return (
        df
        if max_rows > 2 * total_rows / num_partitions + SKEW_THRESHOLD_ROWS
        else df.repartition(*key)
    )


def last_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the last row per key by ``order``, preserving nulls, along with any additional per-key ``aggregates``.

    Uses an aggregation rather than a window, so each task reduces a hot key to one row before the shuffle.
    """
    value_cols = [
        name for name in df.columns if name not in key and name not in aggregates
    ]
    last_row = max_by(struct(*value_cols), struct(*order)).alias("last")
    grouped = df.groupBy(*key).agg(
        last_row, *(expr.alias(name) for name, expr in aggregates.items())
    )
    return grouped.select(*key, "last.*", *aggregates)


def deduplicate(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep one row per ``key``, deduplicating map-side before the shuffle. Rows sharing a key must be identical.

    Equivalent to ``dropDuplicates`` without the cost of passing every non-key column through an aggregate.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(key[-1]))
    temp_col = unused_column_name(df, "copy_number")
    return df.withColumn(temp_col, row_number).filter(col(temp_col) == 1).drop(temp_col)


def rank_top_n(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """Return the top ``n`` rows by ``order``, with a 1-based ``position`` first. Each task emits only its own top n."""
    top_rows = df.orderBy(*order).limit(n)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order)).alias("position"), "*"
    )
