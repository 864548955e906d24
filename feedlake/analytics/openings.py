"""Opportunities for generic entry before a brand's last patent expires: patent challenges and label carve-outs.

Delisted and expired patents are excluded.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    isnotnull,
    lit,
    when,
)

from feedlake.analytics.patents import base_patent
from feedlake.analytics.protection import extract_exclusivity_family, ends_on_or_after
from feedlake.functions.text import null_if_empty
from feedlake.layout import CURRENT_RELEASE, PRODUCT_KEY, Listing
from feedlake.operators.frames import union_by_name
from feedlake.operators.gold import is_active
from feedlake.sources.current import read_current_listing

# New chemical entity (NCE) exclusivity code, and how many months before it ends a patent challenge may be filed.
NEW_CHEMICAL_ENTITY = "NCE"
CHALLENGE_LEAD_MONTHS = 12


def live_patents(patents: DataFrame, as_of: date) -> DataFrame:
    """Return one row per product and patent in force on ``as_of``, merging pediatric extensions into the base patent.

    ``is_use_only`` is true if the patent has a use code and claims neither the drug substance nor the drug product.
    """
    has_use_code = bool_or(isnotnull(null_if_empty(col("patent_use_code"))))
    claims_drug = bool_or(col("is_drug_substance") | col("is_drug_product"))
    return (
        patents.filter(~col("is_delisted"))
        .groupBy(*PRODUCT_KEY, base_patent().alias("patent"))
        .agg(
            F.max("patent_expiry_date").alias("expiry"),
            (has_use_code & ~claims_drug).alias("is_use_only"),
        )
        .filter(ends_on_or_after("expiry", as_of) & (col("patent") != ""))
    )


def _union_products_and_protections(listing: Listing, as_of: date) -> DataFrame:
    products = listing.products.select(*PRODUCT_KEY, is_active().alias("is_active"))
    return union_by_name(
        [products, live_patents(listing.patents, as_of), listing.exclusivity]
    )


def compute_filing_dates(listing: Listing, as_of: date = CURRENT_RELEASE) -> DataFrame:
    """Compute the earliest generic filing date for each active product with NCE exclusivity on ``as_of``.

    This is the day after the exclusivity ends, or a year earlier if there is a patent to challenge.
    """
    nce_end_date = when(
        extract_exclusivity_family() == NEW_CHEMICAL_ENTITY, col("exclusivity_end_date")
    )
    lead_months = when(col("live_patents") > 0, CHALLENGE_LEAD_MONTHS).otherwise(0)
    return (
        _union_products_and_protections(listing, as_of)
        .groupBy(PRODUCT_KEY)
        .agg(
            F.max("is_active").alias("is_active"),
            F.max(nce_end_date).alias("exclusive_until"),
            count("patent").alias("live_patents"),
            F.max("expiry").alias("last_patent_expiry"),
        )
        .filter(col("is_active") & ends_on_or_after("exclusive_until", as_of))
        .drop("is_active")
        .withColumn(
            "first_filing_date",
            add_months(date_add("exclusive_until", 1), -lead_months),
        )
        .withColumn("is_open", col("first_filing_date") <= as_of)
    )


def find_carve_outs(listing: Listing, as_of: date = CURRENT_RELEASE) -> DataFrame:
    """Find active products whose last protection is a use-only patent, with the days gained by a label carve-out.

    ``blocked_until`` is the latest end date of their other patents and exclusivities, or null if none is in force.
    """
    is_use_only = col("is_use_only")
    blocking_end = coalesce(when(~is_use_only, col("expiry")), "exclusivity_end_date")
    last_blocked_day = coalesce("blocked_until", date_sub(lit(as_of), 1))
    return (
        _union_products_and_protections(listing, as_of)
        .groupBy(PRODUCT_KEY)
        .agg(
            F.max("is_active").alias("is_active"),
            count_if(is_use_only).alias("use_patents"),
            F.max(when(blocking_end >= as_of, blocking_end)).alias("blocked_until"),
            F.max(when(is_use_only, col("expiry"))).alias("last_use_expiry"),
        )
        .withColumn("days_gained", datediff("last_use_expiry", last_blocked_day))
        .filter(col("is_active") & (col("days_gained") > 0))
        .drop("is_active")
    )


def generic_filing_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the earliest generic filing date for each current NCE, since the first filer has an advantage."""
    return compute_filing_dates(read_current_listing(spark, data_dir))


def label_carve_outs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report current products for which a generic could enter earlier by omitting patented uses from its label."""
    return find_carve_outs(read_current_listing(spark, data_dir))
