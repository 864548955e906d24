"""Identify the product, patent and exclusivity files in a delivery.

Files are matched by name, case-insensitively, regardless of directory or content. If files share a name, only the last
is used. The combined product file takes precedence over the three split product files, and a delivery with no product
file is rejected.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    lower,
    map_from_arrays,
    try_element_at,
    when,
)

from feedlake.functions.text import base_name, map_values
from feedlake.layout import COMBINED_PRODUCT_FILE, FILE_ROLES, FILE_STATUSES
from feedlake.operators.joins import join_aggregate

_SPLIT_PRODUCT_FILES = [name for name in FILE_STATUSES if name != COMBINED_PRODUCT_FILE]


def file_name(path: Column) -> Column:
    """Return the lowercase base name used to match a file."""
    return lower(base_name(path))


def status_hint(path: Column) -> Column:
    """Return the marketing status implied by a product file's name, or null for other names."""
    return map_values(file_name(path), FILE_STATUSES)


def _is_refused(last_positions: Column) -> Column:
    """Return whether a delivery has no product file. ``last_positions`` maps each known name to its last position."""
    return isnull(
        coalesce(*(try_element_at(last_positions, lit(name)) for name in FILE_STATUSES))
    )


def _file_role(path: Column, position: Column, last_positions: Column) -> Column:
    """Return the role of the file at ``position`` in its delivery, or null if it has none."""
    name = file_name(path)
    is_last = try_element_at(last_positions, name) == position
    has_combined_file = isnotnull(
        try_element_at(last_positions, lit(COMBINED_PRODUCT_FILE))
    )
    is_superseded = name.isin(_SPLIT_PRODUCT_FILES) & has_combined_file
    return when(
        is_last & ~is_superseded & ~_is_refused(last_positions),
        map_values(name, FILE_ROLES),
    )


def assign_roles(files: DataFrame) -> DataFrame:
    """Return each landed file's role, status hint and delivery rejection flag, without reading its content."""
    path = col("file_path")
    last_positions = col("last_of_name")
    named_files = files.select(
        "file_id", "delivery_id", path, file_name(path).alias("name")
    )
    last_ids = array(
        *(F.max(when(col("name") == name, col("file_id"))) for name in FILE_ROLES)
    )
    deliveries = named_files.groupBy("delivery_id").agg(
        map_from_arrays(lit(list(FILE_ROLES)), last_ids).alias("last_of_name")
    )
    return (
        join_aggregate(named_files, deliveries, ["delivery_id"])
        .withColumn("role", _file_role(path, col("file_id"), last_positions))
        .select(
            "file_id",
            "delivery_id",
            base_name(path).alias("source_file"),
            "role",
            when(isnotnull("role"), status_hint(path)).alias("status_hint"),
            _is_refused(last_positions).alias("is_refused"),
        )
    )
