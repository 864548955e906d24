"""Distributed lag and row numbering for groups that may be too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lag,
    max_by,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from feedlake.sinks.scratch import stage


def with_previous(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Add ``previous``: the preceding row with the same ``key``, or null. ``order`` must be unique within a key.

    A plain window would send all rows of a key to one task. Instead, rows are range-partitioned evenly, and the
    first row of each partition gets its predecessor from a lookup table with one row per partition.
    """
    sort_key = [*key, *order]
    row = struct(*sort_key, *(name for name in df.columns if name not in sort_key))
    # Staged because the range boundaries come from sampling, and both uses below must see the same partitioning.
    partitioned = stage(
        df.repartitionByRange(*sort_key).withColumn("range_no", spark_partition_id())
    )
    boundary_rows = (
        partitioned.groupBy("range_no")
        .agg(F.max(row).alias("last_row"))
        .select(
            "range_no",
            lag("last_row").over(Window.orderBy("range_no")).alias("row_before_range"),
        )
    )
    row_key = struct(*key)
    boundary_key = struct(
        *(col(f"row_before_range.{name}").alias(name) for name in key)
    )
    local_previous = lag(row).over(Window.partitionBy("range_no", *key).orderBy(*order))
    previous = coalesce(
        local_previous, when(boundary_key == row_key, col("row_before_range"))
    )
    return partitioned.join(broadcast(boundary_rows), "range_no").select(
        *df.columns, previous.alias("previous")
    )


def with_position(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Add each row's 0-based ``position`` among rows with the same ``key``. ``order`` must be unique within a key.

    Rows are range-partitioned evenly, as in ``with_previous``. Only a partition's last key can continue into the next.
    """
    partitioned = stage(
        df.repartitionByRange(*key, *order).withColumn("range_no", spark_partition_id())
    )
    row_key = struct(*key)
    counts = partitioned.groupBy("range_no", *key).count()
    last_keys = counts.groupBy("range_no").agg(
        F.max(row_key).alias("last"), max_by("count", row_key).alias("count")
    )
    running_sum = struct(
        "last",
        F.sum("count")
        .over(Window.partitionBy("last").orderBy("range_no"))
        .alias("count"),
    )
    offsets = last_keys.withColumn("so_far", running_sum).select(
        "range_no", lag("so_far").over(Window.orderBy("range_no")).alias("handed")
    )
    offset = when(col("handed.last") == row_key, col("handed.count")).otherwise(0)
    local_position = (
        row_number().over(Window.partitionBy("range_no", *key).orderBy(*order)) - 1
    )
    position = (offset + local_position).alias("position")
    return partitioned.join(broadcast(offsets), "range_no").select(
        *df.columns, position
    )
