"""Competition between brands and generics. A market is an ingredient in one dosage form and route.

These functions expect cleaned products that include the ``df_route`` and ``appl_type`` columns.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    greatest,
    inline,
    isnotnull,
    lit,
    split,
    struct,
    upper,
    when,
)

from feedlake.analytics.protection import ends_on_or_after, compute_protection_end_dates
from feedlake.functions.text import null_if_empty, strip
from feedlake.layout import BRAND, CURRENT_RELEASE, GENERIC, PRODUCT_KEY, Listing
from feedlake.operators.frames import union_by_name
from feedlake.operators.gold import is_active
from feedlake.operators.joins import join_aggregate
from feedlake.sources.current import read_current_listing, read_product_details

MARKET_KEY = ["ingredient", "df_route"]
FIRST_YEAR_DAYS = 365


def select_market_products(products: DataFrame) -> DataFrame:
    """Select brand and generic rows with a market key, upper-case the key and ``appl_type``, and add ``is_brand``."""
    return (
        products.withColumns({name: upper(name) for name in (*MARKET_KEY, "appl_type")})
        .filter(
            col("appl_type").isin(BRAND, GENERIC)
            & (col("ingredient") != "")
            & (col("df_route") != "")
        )
        .withColumn("is_brand", col("appl_type") == BRAND)
    )


def summarize_brand_markets(listing: Listing) -> DataFrame:
    """Return the first brand and generic approvals and brand protection end dates for each market with a brand."""
    is_brand = col("is_brand")
    products = (
        select_market_products(listing.products)
        .groupBy(*MARKET_KEY, *PRODUCT_KEY, "is_brand")
        .agg(
            F.min("approval_date").alias("approval_date"),
            bool_or(is_active()).alias("is_on_sale"),
        )
    )
    end_cols = ["last_patent_expiry", "last_exclusivity_end", "protected_until"]
    end_dates = (
        compute_protection_end_dates(listing)
        .select(*PRODUCT_KEY, *end_cols)
        .filter(isnotnull("protected_until"))
    )
    return (
        join_aggregate(products, end_dates, PRODUCT_KEY, "left")
        .groupBy(MARKET_KEY)
        .agg(
            count_if(is_brand).alias("brand_products"),
            bool_or(is_brand & col("is_on_sale")).alias("brand_is_on_sale"),
            bool_or(~is_brand).alias("has_generic"),
            F.min(when(is_brand, col("approval_date"))).alias("brand_approval"),
            F.min(when(~is_brand, col("approval_date"))).alias(
                "first_generic_approval"
            ),
            *(F.max(when(is_brand, col(name))).alias(name) for name in end_cols),
        )
        .filter(col("brand_products") > 0)
    )


def find_open_markets(listing: Listing, as_of: date = CURRENT_RELEASE) -> DataFrame:
    """Find markets where all active products are brands and none is protected on ``as_of``."""
    markets = summarize_brand_markets(
        listing._replace(products=listing.products.filter(is_active()))
    )
    return markets.filter(
        ~col("has_generic") & ~ends_on_or_after("protected_until", as_of)
    ).select(
        *MARKET_KEY,
        "brand_products",
        col("brand_approval").alias("first_approval"),
        col("protected_until").alias("protection_ended"),
    )


def compute_entry_lags(products: DataFrame) -> DataFrame:
    """Compute days to first generic approval and generic applicant counts per market with a brand approval date."""
    is_brand = col("is_brand")
    entry_date = col("entered")
    generic_applicant = when(~is_brand, null_if_empty(upper("applicant_short"))).alias(
        "maker"
    )
    # Pre-aggregate applicants by entry date so each window partition is bounded by the number of distinct dates.
    daily_entries = (
        select_market_products(products)
        .groupBy(*MARKET_KEY, "is_brand", generic_applicant)
        .agg(F.min("approval_date").alias("entered"))
        .filter(entry_date.isNotNull())
        .groupBy(*MARKET_KEY, "is_brand", "entered")
        .agg(count("maker").alias("makers"))
        .withColumn(
            "first_generic",
            F.min(when(~is_brand, entry_date)).over(Window.partitionBy(MARKET_KEY)),
        )
    )
    in_first_year = datediff(entry_date, "first_generic") <= FIRST_YEAR_DAYS
    brand_approval = F.min(when(is_brand, entry_date))
    markets = daily_entries.groupBy(MARKET_KEY).agg(
        brand_approval.alias("brand_approval"),
        F.min("first_generic").alias("first_generic_approval"),
        datediff(F.min("first_generic"), brand_approval).alias("lag_days"),
        F.sum("makers").alias("generic_applicants"),
        F.sum(when(in_first_year, col("makers")).otherwise(0)).alias(
            "first_year_applicants"
        ),
    )
    return markets.filter(isnotnull("brand_approval"))


def count_patents_at_generic_approval(
    products: DataFrame, patents: DataFrame
) -> DataFrame:
    """Count the brand patents in force on the approval date of each generic application in each market.

    Joining a market's generics to its patents would be quadratic. Instead, compute a running total of patent start
    and end deltas per market and join the approvals to it by date.
    """
    market_products = select_market_products(products)
    approvals = (
        market_products.filter(~col("is_brand"))
        .groupBy(*MARKET_KEY, "application_number")
        .agg(F.min("approval_date").alias("day"))
        .filter(isnotnull("day"))
    )
    brands = (
        market_products.filter("is_brand").select(*MARKET_KEY, *PRODUCT_KEY).distinct()
    )
    deltas = _build_active_patent_deltas(
        patents.filter(col("patent_number") != "").join(brands, PRODUCT_KEY)
    )
    running_window = Window.partitionBy(MARKET_KEY).orderBy("day")
    # A running max is enough: if any patent seen so far is still in force, so is the one with the latest expiry.
    last_expiry = F.max("expiry").over(running_window)
    running_totals = (
        union_by_name(
            [deltas, approvals.select(*MARKET_KEY, "day", lit(0).alias("step"))]
        )
        .groupBy(*MARKET_KEY, "day")
        .agg(F.sum("step").alias("step"), F.max("expiry").alias("expiry"))
        .select(
            *MARKET_KEY,
            "day",
            F.sum("step").over(running_window).alias("patents_in_force"),
            when(last_expiry >= col("day"), last_expiry).alias("last_expiry"),
        )
    )
    return approvals.join(running_totals, [*MARKET_KEY, "day"]).select(
        *MARKET_KEY,
        "application_number",
        col("day").alias("approval_date"),
        "patents_in_force",
        "last_expiry",
    )


def _build_active_patent_deltas(market_patents: DataFrame) -> DataFrame:
    """Emit a ``step`` of +1 on each ``day`` a patent comes into force in a market, and -1 the day after it expires.

    Each patent's intervals are clipped to start after its earlier ones end, so it is never counted twice on one day.
    A zero-delta event keeps each interval's ``expiry`` effective from its submission date, even if it was clipped.
    """
    patent_window = Window.partitionBy(*MARKET_KEY, "patent_number").orderBy(
        "submission_date"
    )
    prev_max_expiry = F.max("expiry").over(
        patent_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    intervals = (
        market_patents.groupBy(*MARKET_KEY, "patent_number", "submission_date")
        .agg(F.max("patent_expiry_date").alias("expiry"))
        .filter(ends_on_or_after("expiry", col("submission_date")))
        .withColumn("start", greatest("submission_date", date_add(prev_max_expiry, 1)))
        .filter(col("start") <= col("expiry"))
    )
    date_by_delta = {
        0: col("submission_date"),
        1: col("start"),
        -1: date_add("expiry", 1),
    }
    events = array(
        *(
            struct(day.alias("day"), lit(delta).alias("step"))
            for delta, day in date_by_delta.items()
        )
    )
    return intervals.select(*MARKET_KEY, inline(events), "expiry")


def build_equivalence_groups(products: DataFrame) -> DataFrame:
    """Group active products by market, strength and substitutable ``te_code`` (one that starts with 'A')."""
    has_required_fields = (
        (col("ingredient") != "") & (col("df_route") != "") & (col("strength") != "")
    )
    keys = [*MARKET_KEY, "strength", "te_code"]
    return (
        products.filter(is_active() & has_required_fields)
        .withColumns({name: upper(name) for name in (*keys, "applicant_short")})
        .withColumn("te_code", explode(split("te_code", ",")))
        .withColumn("te_code", strip(col("te_code")))
        .filter(col("te_code").startswith("A"))
        # Aggregate each group to one row per product and one per applicant to avoid distinct counts.
        .groupingSets(
            [[*keys, *PRODUCT_KEY], [*keys, "applicant_short"]],
            *keys,
            *PRODUCT_KEY,
            "applicant_short",
        )
        .agg(
            bool_or("is_rld").alias("is_rld"),
            F.min("approval_date").alias("approval_date"),
        )
        .groupBy(keys)
        .agg(
            count("application_number").alias("product_count"),
            count_if(col("applicant_short") != "").alias("applicant_count"),
            F.min(when(col("is_rld"), col("application_number"))).alias(
                "reference_application"
            ),
            F.min("approval_date").alias("first_approval"),
        )
    )


def off_patent_without_generics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report generic entry opportunities: brand markets with no remaining protection and no generic competitor."""
    return find_open_markets(read_current_listing(spark, data_dir, described=True))


def generic_entry_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each market's time to first generic entry and how many generic applicants entered within a year of it."""
    return compute_entry_lags(read_product_details(spark, data_dir))


def generics_approved_under_patent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the brand patents in force at each generic approval, an indicator of patent challenges and licensing."""
    listing = read_current_listing(spark, data_dir, described=True)
    return count_patents_at_generic_approval(listing.products, listing.patents)


def therapeutic_equivalence_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report groups of pharmacy-substitutable products, with their applicant count and reference application."""
    return build_equivalence_groups(read_product_details(spark, data_dir))
