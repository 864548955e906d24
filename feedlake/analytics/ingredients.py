"""Active ingredient reports: supplier concentration, strengths and combinations."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    col,
    count_distinct,
    count_if,
    explode,
    get,
    isnotnull,
    lit,
    min_by,
    posexplode_outer,
    regexp_extract,
    replace,
    size,
    sort_array,
    struct,
    try_divide,
    upper,
    when,
)

from feedlake.analytics.applicants import add_applicant_column
from feedlake.functions.text import null_if_empty, pieces
from feedlake.layout import PRODUCT_KEY, PRODUCTS
from feedlake.operators.gold import is_active
from feedlake.operators.joins import join_aggregate
from feedlake.sources.current import read_current_rows

# Captures the leading amount and unit of a strength, e.g. "EQ 1,000MG BASE" or "2.5%".
STRENGTH_PATTERN = r"\A(?:EQ )?([0-9]++(?:,++[0-9]++)*+(?:\.[0-9]++)?)([A-Z]+|%)"


def _split_semicolon_list(column: str) -> Column:
    """Split a semicolon-delimited column into an array of upper-cased values."""
    return pieces(upper(column), ";")


def compute_supplier_concentration(products: DataFrame) -> DataFrame:
    """Compute the applicant Herfindahl index and top applicant per ingredient string, based on active products."""
    active_count = col("active")
    total_active = F.sum(active_count)
    return (
        add_applicant_column(products.filter(col("ingredient") != ""))
        .groupBy(upper("ingredient").alias("ingredient"), "applicant", *PRODUCT_KEY)
        .agg(bool_or(is_active()).alias("is_active"))
        .groupBy("ingredient", "applicant")
        .agg(
            count_if("is_active").alias("active"),
            count_if(~col("is_active")).alias("discontinued"),
        )
        .groupBy("ingredient")
        .agg(
            total_active.alias("active_products"),
            F.sum("discontinued").alias("discontinued_products"),
            count_if(active_count > 0).alias("active_applicants"),
            try_divide(F.sum(active_count**2), total_active**2).alias("concentration"),
            min_by(
                "applicant", when(active_count > 0, struct(-active_count, "applicant"))
            ).alias("top_applicant"),
            try_divide(F.max(active_count), total_active).alias("top_share"),
        )
    )


def explode_strength_components(products: DataFrame) -> DataFrame:
    """Explode product rows by ingredient. Strength is null unless the ingredient and strength lists match in length."""
    strength_text = when(
        size("strengths") == size("components"), get("strengths", col("index"))
    )
    amount, unit = (
        null_if_empty(regexp_extract("strength_text", STRENGTH_PATTERN, group))
        for group in (1, 2)
    )
    return (
        products.withColumns(
            {
                "components": _split_semicolon_list("ingredient"),
                "strengths": _split_semicolon_list("strength"),
            }
        )
        .select("*", posexplode_outer("components").alias("index", "component"))
        .filter(isnotnull("component"))
        .withColumn("strength_text", strength_text)
        .select(
            "line_id",
            (col("index") + 1).alias("position"),
            *PRODUCT_KEY,
            "component",
            "strength_text",
            replace(amount, lit(",")).cast("double").alias("amount"),
            unit.alias("unit"),
        )
    )


def count_ingredient_pairs(products: DataFrame) -> DataFrame:
    """Count products per co-occurring ingredient pair, with the pair's share of each ingredient's products.

    Pairs are generated within a single row's ingredient list, never across rows.
    """
    components = products.withColumn(
        "components", sort_array(array_distinct(_split_semicolon_list("ingredient")))
    ).select("*", posexplode_outer("components").alias("index", "component_a"))
    totals = components.groupBy("component_a").agg(count_distinct(*PRODUCT_KEY))
    pairs = (
        components.withColumn(
            "component_b",
            explode(F.slice("components", col("index") + 2, size("components"))),
        )
        .groupBy("component_a", "component_b")
        .agg(
            count_distinct(*PRODUCT_KEY).alias("product_count"),
            F.min("approval_date").alias("first_approval"),
        )
    )
    shares = pairs
    for side in ("a", "b"):
        shares = join_aggregate(
            shares, totals.toDF(f"component_{side}", "total"), [f"component_{side}"]
        )
        shares = shares.withColumn(
            f"share_of_{side}", col("product_count") / col("total")
        ).drop("total")
    return shares.select(*pairs.columns, "share_of_a", "share_of_b")


def ingredient_supplier_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report supplier concentration per ingredient, including sole-source and fully discontinued drugs."""
    return compute_supplier_concentration(read_current_rows(spark, data_dir, PRODUCTS))


def ingredient_strength_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split combination products into individual ingredients and parse their strengths into numeric amounts."""
    return explode_strength_components(
        read_current_rows(spark, data_dir, PRODUCTS, keep=["line_id"])
    )


def ingredient_combination_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ingredient pairs approved together, with their product counts and first approval dates."""
    return count_ingredient_pairs(read_current_rows(spark, data_dir, PRODUCTS))
