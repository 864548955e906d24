"""Data quality checks on the gold table, computed by multiplying row counts instead of materializing its rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    isnull,
    size,
    when,
)

from feedlake.layout import PRODUCT_KEY, Listing
from feedlake.operators.gold import (
    REQUIRED_COLUMNS,
    compute_fan_out,
    gold_products,
    gold_rows_per_product_row,
)
from feedlake.sources.current import read_current_listing


def model_violations(listing: Listing) -> DataFrame:
    """Count the gold rows that violate a not-null constraint, by record and required column."""
    null_columns = array_compact(
        array(*(when(isnull(name), name) for name in REQUIRED_COLUMNS))
    )
    violations = (
        gold_products(listing.products)
        .filter(size(null_columns) > 0)
        .select(*PRODUCT_KEY, "record_id", explode(null_columns).alias("column_name"))
        .groupBy(*PRODUCT_KEY, "record_id", "column_name")
        .agg(count("*").alias("null_rows"))
    )
    return (
        violations.join(compute_fan_out(listing), PRODUCT_KEY)
        .groupBy("record_id", "column_name")
        .agg(F.sum(col("null_rows") * gold_rows_per_product_row()).alias("gold_rows"))
    )


def fan_out_shares(listing: Listing) -> DataFrame:
    """Return each active product's row counts by record type, its gold row count and its share of the gold table."""
    fan_out = compute_fan_out(listing)
    return fan_out.withColumn(
        "gold_share", col("gold_rows") / fan_out.agg(F.sum("gold_rows")).scalar()
    )


def gold_model_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report nulls in required gold columns, which can occur because gold is built from unvalidated rows."""
    return model_violations(read_current_listing(spark, data_dir))


def gold_fanout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each product's join fan-out, to size the gold table and find skewed keys."""
    return fan_out_shares(read_current_listing(spark, data_dir))
