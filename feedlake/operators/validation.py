"""Validate raw rows for silver. Only null counts as missing; blank strings, unknown flags and bad dates do not."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    isnull,
    lit,
    when,
)
from pyspark.sql.types import StringType

from feedlake.layout import RECORD_TYPES, RecordType, Listing
from feedlake.operators.frames import union_by_name

NUMBER_FIELDS = ("appl_no", "product_no")

# Fields that determine whether a row is dropped or invalid, across all record types.
CHECKED_FIELDS = sorted(
    {field for kind in RECORD_TYPES for field in kind.key_fields + kind.required_fields}
)


def require_text_numbers(raw_df: DataFrame) -> None:
    """Raise TypeError if application or product numbers are not string columns, as they may have lost digits."""
    for column in raw_df.schema:
        if column.name.lower() in NUMBER_FIELDS and not isinstance(
            column.dataType, StringType
        ):
            raise TypeError(
                f"{column.name} must be text, not {column.dataType.simpleString()}"
            )


def is_dropped(kind: RecordType) -> Column:
    """Return whether a raw row has a null key field. Such rows are filtered out without failing the load."""
    return reduce(or_, map(isnull, kind.key_fields))


def is_invalid(kind: RecordType) -> Column:
    """Return whether a raw row has all its key fields but is missing another required field."""
    return ~is_dropped(kind) & reduce(or_, map(isnull, kind.required_fields))


def missing_fields(kind: RecordType) -> Column:
    """Return the sorted names of the key and required fields that are null in a raw row."""
    names = sorted(kind.key_fields + kind.required_fields)
    return array_compact(array(*(when(isnull(name), name) for name in names)))


def valid_rows(kind: RecordType, raw_df: DataFrame) -> DataFrame:
    """Return the raw rows that have all key and required fields."""
    return raw_df.dropna(subset=kind.key_fields + kind.required_fields)


def rejected_rows(kind: RecordType, raw_df: DataFrame) -> DataFrame:
    """Return the raw rows that fail validation, adding ``verdict`` ('dropped' or 'invalid') and ``missing_fields``."""
    return raw_df.filter(is_dropped(kind) | is_invalid(kind)).withColumns(
        {
            "verdict": when(is_dropped(kind), "dropped").otherwise("invalid"),
            "missing_fields": missing_fields(kind),
        }
    )


def row_accounts(raw_listing: Listing) -> DataFrame:
    """Count dropped, invalid and valid rows per record type. ``load_allowed`` is true if no type has invalid rows."""
    counts = union_by_name(
        df.agg(
            lit(kind.raw_table).alias("table_name"),
            count("*").alias("raw_rows"),
            count_if(is_dropped(kind)).alias("dropped_rows"),
            count_if(is_invalid(kind)).alias("invalid_rows"),
            count_if(~is_dropped(kind) & ~is_invalid(kind)).alias("valid_rows"),
            F.min(when(is_invalid(kind), col("line_id"))).alias(
                "first_invalid_line_id"
            ),
        )
        for kind, df in zip(RECORD_TYPES, raw_listing)
    )
    global_window = Window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return counts.withColumn(
        "load_allowed", F.sum("invalid_rows").over(global_window) == 0
    )
