"""Counts of approved products for dashboards."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    count,
    count_if,
    lit,
    lpad,
    upper,
    year,
)

from feedlake.functions.text import null_if_empty
from feedlake.layout import PRODUCT_KEY
from feedlake.sources.current import read_product_details

# Real dimension values are digits or upper-cased, so they cannot collide with these sentinels.
UNKNOWN, ALL = "unknown", "all"


def count_approvals(products: DataFrame) -> DataFrame:
    """Count distinct products and applications by year, application type and status, including all subtotals.

    Three distinct counts over a cube would expand each row 24 times. Aggregating to product level and then to
    application level expands it only 8 times and needs no distinct aggregates.
    """
    dim_exprs = {
        "approval_year": lpad(year("approval_date").cast("string"), 4, "0"),
        "appl_type": upper("appl_type"),
        "marketing_status": upper("marketing_status"),
    }
    dims = list(dim_exprs)
    grouping_sets = [
        [*subset, *PRODUCT_KEY]
        for size in range(len(dims) + 1)
        for subset in combinations(dims, size)
    ]
    return (
        products.withColumns(
            {
                dim: coalesce(null_if_empty(expr), lit(UNKNOWN))
                for dim, expr in dim_exprs.items()
            }
        )
        .groupingSets(grouping_sets, *dims, *PRODUCT_KEY)
        .agg(bool_or("is_rld").alias("is_rld"))
        .fillna(ALL, dims)
        .groupBy(*dims, "application_number")
        .agg(count("*").alias("products"), count_if("is_rld").alias("rld_products"))
        .groupBy(dims)
        .agg(
            F.sum("products").alias("product_count"),
            count("*").alias("application_count"),
            F.sum("rld_products").alias("reference_products"),
        )
    )


def approvals_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count current products by every combination of approval year, application type and status."""
    return count_approvals(read_product_details(spark, data_dir))
