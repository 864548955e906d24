"""Applicant portfolio summaries and entity resolution of applicant names to companies."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    isnull,
    min_by,
    struct,
    upper,
)

from feedlake.analytics.protection import ends_on_or_after
from feedlake.functions.text import collapse_whitespace
from feedlake.layout import CURRENT_RELEASE, PATENT_KEY, PRODUCT_KEY, Listing
from feedlake.operators.components import (
    connected_components,
    build_star_edges,
    with_component,
)
from feedlake.operators.frames import union_by_name
from feedlake.operators.gold import is_active
from feedlake.operators.joins import join_aggregate
from feedlake.sinks.scratch import stage
from feedlake.sources.current import read_current_listing, read_product_details


def add_applicant_column(products: DataFrame) -> DataFrame:
    """Add the upper-cased ``applicant_short`` to cleaned products as ``applicant``, dropping rows without one."""
    return products.filter(col("applicant_short") != "").withColumn(
        "applicant", upper("applicant_short")
    )


def summarize_portfolios(listing: Listing, as_of: date = CURRENT_RELEASE) -> DataFrame:
    """Count each applicant's distinct applications and products, and its active products' protections on ``as_of``."""
    applicant_products = stage(
        add_applicant_column(listing.products)
        .groupBy("applicant", *PRODUCT_KEY)
        .agg(
            bool_or(is_active()).alias("is_active"),
            F.min("approval_date").alias("first_approval"),
            F.max("approval_date").alias("last_approval"),
        )
    )
    portfolio_sizes = applicant_products.groupBy("applicant").agg(
        count_distinct("application_number").alias("application_count"),
        count("*").alias("product_count"),
        count_if("is_active").alias("active_products"),
        F.min("first_approval").alias("first_approval"),
        F.max("last_approval").alias("last_approval"),
    )
    # One row per product and patent, plus one with a null patent number if the product has an exclusivity.
    patents = listing.patents.filter(~col("is_delisted") & (col("patent_number") != ""))
    protections = (
        union_by_name([patents, listing.exclusivity])
        .groupBy(PATENT_KEY)
        .agg(
            F.max(coalesce("patent_expiry_date", "exclusivity_end_date")).alias(
                "last_day"
            )
        )
        .filter(ends_on_or_after("last_day", as_of))
    )
    protection_counts = (
        protections.join(applicant_products.filter("is_active"), PRODUCT_KEY)
        .groupBy("applicant")
        .agg(
            count_distinct("patent_number").alias("live_patents"),
            count_if(isnull("patent_number")).alias("exclusive_products"),
        )
    )
    summary = portfolio_sizes.join(protection_counts, "applicant", "left").fillna(
        0, ["live_patents", "exclusive_products"]
    )
    return summary.join(
        _rank_portfolio_sizes(portfolio_sizes), "active_products"
    ).select(*summary.columns, "size_rank")


def _rank_portfolio_sizes(portfolio_sizes: DataFrame) -> DataFrame:
    """Rank distinct portfolio sizes. Safe to broadcast: sizes summing to n have at most sqrt(2n) + 1 distinct values."""
    cumulative_count = F.sum("count").over(Window.orderBy(desc("active_products")))
    histogram = portfolio_sizes.groupBy("active_products").count()
    return broadcast(
        histogram.withColumn("size_rank", cumulative_count - col("count") + 1)
    )


def resolve_companies(products: DataFrame) -> DataFrame:
    """Cluster short names into companies by shared full names. The short name with the most products is canonical."""
    filings = stage(
        add_applicant_column(products).select(
            collapse_whitespace(col("applicant")).alias("applicant"),
            collapse_whitespace(upper("applicant_full_name")).alias("full_name"),
            *PRODUCT_KEY,
        )
    )
    name_pairs = (
        filings.filter(col("full_name") != "")
        .select("applicant", "full_name")
        .distinct()
    )
    components = connected_components(
        build_star_edges(name_pairs, "applicant", "full_name")
    )

    product_counts = filings.groupBy("applicant").agg(
        count_distinct(*PRODUCT_KEY).alias("products")
    )
    applicants = with_component(product_counts, "applicant", components)
    canonical_names = applicants.groupBy("component").agg(
        min_by("applicant", struct(-col("products"), "applicant")).alias("company"),
        count("*").alias("company_names"),
    )
    totals = (
        with_component(filings, "applicant", components)
        .groupBy("component")
        .agg(count_distinct(*PRODUCT_KEY).alias("company_products"))
    )
    return join_aggregate(
        applicants, canonical_names.join(totals, "component"), ["component"]
    ).drop("component", "products")


def applicant_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each applicant's portfolio, avoiding the double counting caused by summing denormalized gold rows."""
    return summarize_portfolios(read_current_listing(spark, data_dir))


def applicant_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each applicant short name to its company so that reports can count each company once."""
    return resolve_companies(read_product_details(spark, data_dir))
