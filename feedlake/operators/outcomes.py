"""Validate each archive independently and count the rows it contributes to each layer."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, isnotnull, when, zeroifnull

from feedlake.functions.identifiers import application_number, product_number
from feedlake.functions.text import strip
from feedlake.layout import RECORD_TYPES, PRODUCT_KEY
from feedlake.operators.bronze import bronze_line_text
from feedlake.operators.frames import union_by_name
from feedlake.operators.gold import ROW_COUNTS, gold_rows_per_product_row, is_active
from feedlake.operators.validation import CHECKED_FIELDS, is_dropped, is_invalid
from feedlake.sources.delimited import is_data_line, extract_fields, with_positions
from feedlake.sources.lines import numbered_lines

BROKEN = "broken"
NO_PRODUCTS = "no_products"
INVALID = "invalid"
LOADED = "loaded"

_READ_COUNTS = ("bronze_rows", "invalid_rows")


def archive_outcomes(contents: DataFrame, count_gold: bool = False) -> DataFrame:
    """Return one row per archive in a run's ``contents``, with its ``outcome`` and row counts.

    Archives with invalid rows still contribute to bronze, but only loaded archives contribute to silver and gold.
    Computing ``gold_rows`` shuffles every product key, so it is included only when ``count_gold`` is set.
    """
    metadata = contents.select(
        "archive_id",
        "feed_id",
        "fetched_at",
        "is_broken",
        isnotnull("role").alias("has_products"),
    )
    lines = _with_count_indicators(contents.filter(isnotnull("role")))
    loaded_count_cols = (*ROW_COUNTS, "gold_rows") if count_gold else ROW_COUNTS
    counts = (_with_gold_rows(lines) if count_gold else lines).select(
        "archive_id", *_READ_COUNTS, *loaded_count_cols
    )
    totals = (
        union_by_name([metadata, counts])
        .groupBy("archive_id")
        .agg(
            *(F.max(name).alias(name) for name in metadata.columns[1:]),
            *(zeroifnull(F.sum(name)).alias(name) for name in counts.columns[1:]),
        )
    )
    return totals.withColumn("outcome", _outcome()).select(
        "archive_id",
        "feed_id",
        "fetched_at",
        "outcome",
        *_READ_COUNTS,
        *(
            when(col("outcome") == LOADED, col(name)).otherwise(0).alias(name)
            for name in loaded_count_cols
        ),
    )


def _outcome() -> Column:
    return (
        when(col("is_broken"), BROKEN)
        .when(~col("has_products"), NO_PRODUCTS)
        .when(col("invalid_rows") > 0, INVALID)
        .otherwise(LOADED)
    )


def _with_count_indicators(blocks: DataFrame) -> DataFrame:
    """Return each line's archive id and product fields, with an indicator of 1 for each count that includes it."""
    lines = numbered_lines(with_positions(blocks, CHECKED_FIELDS)).withColumns(
        {
            "in_bronze": bronze_line_text() != "",
            "role": when(is_data_line(), col("role")),
        }
    )
    has_role = {kind: col("role") == kind.role for kind in RECORD_TYPES}
    is_retained = {kind: has_role[kind] & ~is_dropped(kind) for kind in RECORD_TYPES}
    conditions = {
        "bronze_rows": col("in_bronze"),
        "invalid_rows": coalesce(
            *(when(has_role[kind], is_invalid(kind)) for kind in RECORD_TYPES)
        ),
        **{
            count_col: is_retained[kind]
            for kind, count_col in zip(RECORD_TYPES, ROW_COUNTS)
        },
    }
    indicators = (
        condition.cast("int").alias(name) for name, condition in conditions.items()
    )
    return extract_fields(lines, CHECKED_FIELDS).select(
        "archive_id", "appl_no", "product_no", "mkt_type", *indicators
    )


def _with_gold_rows(lines: DataFrame) -> DataFrame:
    """Aggregate row counts by archive and product, and derive ``gold_rows`` without running the gold join."""
    cleaned_cols = {
        "application_number": application_number(col("appl_no")),
        "product_number": product_number(col("product_no")),
        "marketing_status": strip(col("mkt_type")),
    }
    return (
        lines.withColumns(cleaned_cols)
        .groupBy("archive_id", *PRODUCT_KEY)
        .agg(
            *(
                zeroifnull(F.sum(name)).alias(name)
                for name in (*_READ_COUNTS, *ROW_COUNTS)
            ),
            count_if((col("product_rows") == 1) & is_active()).alias("active_rows"),
        )
        .withColumn("gold_rows", col("active_rows") * gold_rows_per_product_row())
    )
