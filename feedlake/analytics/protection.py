"""Patent and exclusivity expiry reports. Delisted patents and null end dates do not count as protection."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    greatest,
    isnotnull,
    least,
    lit,
    month,
    regexp_extract,
    upper,
    when,
    year,
)

from feedlake.layout import CURRENT_RELEASE, PRODUCT_KEY, Listing
from feedlake.operators.frames import union_by_name
from feedlake.operators.gold import is_active
from feedlake.sources.current import read_current_listing

PROJECTED_MONTHS = 240


def compute_protection_end_dates(listing: Listing) -> DataFrame:
    """Return the active flag and the latest end date of each protection type for every product in any input table."""
    patents = listing.patents.filter(~col("is_delisted"))
    combined = union_by_name(
        [
            listing.products.select(*PRODUCT_KEY, is_active().alias("is_active")),
            patents.select(*PRODUCT_KEY, "patent_expiry_date", "is_drug_substance"),
            listing.exclusivity.select(*PRODUCT_KEY, "exclusivity_end_date"),
        ]
    )
    end_dates = combined.groupBy(PRODUCT_KEY).agg(
        F.max("is_active").alias("is_active"),
        F.max("patent_expiry_date").alias("last_patent_expiry"),
        F.max(when(col("is_drug_substance"), col("patent_expiry_date"))).alias(
            "last_substance_expiry"
        ),
        F.max("exclusivity_end_date").alias("last_exclusivity_end"),
    )
    return end_dates.withColumn(
        "protected_until", greatest("last_patent_expiry", "last_exclusivity_end")
    )


def ends_on_or_after(end_col: str, as_of: date | Column) -> Column:
    """Return whether the date in ``end_col`` is on or after ``as_of``, or false if either is null."""
    return coalesce(col(end_col) >= as_of, lit(False))


def get_active_product_protection(
    listing: Listing, as_of: date = CURRENT_RELEASE
) -> DataFrame:
    """Return each active product's protection end dates, with an ``is_protected`` flag for ``as_of``."""
    active_products = (
        compute_protection_end_dates(listing).filter("is_active").drop("is_active")
    )
    return active_products.withColumn(
        "is_protected", ends_on_or_after("protected_until", as_of)
    )


def count_expirations_by_year(
    listing: Listing, as_of: date = CURRENT_RELEASE
) -> DataFrame:
    """Count protected products by the year their last protection ends, along with how many remain protected."""
    year_window = Window.orderBy("loss_year")
    cumulative_expired = F.sum("product_count").over(year_window)
    total = F.sum("product_count").over(
        year_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return (
        get_active_product_protection(listing, as_of)
        .filter("is_protected")
        .groupBy(year("protected_until").alias("loss_year"))
        .agg(
            count("*").alias("product_count"),
            count_distinct("application_number").alias("application_count"),
        )
        .withColumns(
            {
                "still_protected": total - cumulative_expired,
                "lost_share": cumulative_expired / total,
            }
        )
    )


def count_coverage_by_month(
    listing: Listing, start: date = CURRENT_RELEASE, months: int = PROJECTED_MONTHS
) -> DataFrame:
    """Count active products by protection type on the first day of each month, beginning with the month of ``start``.

    Each product is counted once per protection type, in its last covered month. A reverse cumulative sum then gives
    the monthly totals.
    """
    first_month = lit(start.replace(day=1))

    def to_month_offset(end_col: str) -> Column:
        offset = (year(end_col) - start.year) * 12 + month(end_col) - start.month
        return least(coalesce(offset, lit(-1)), lit(months - 1))

    patent_offset = to_month_offset("last_patent_expiry")
    exclusivity_offset = to_month_offset("last_exclusivity_end")
    end_offsets = {
        "patent": patent_offset,
        "exclusivity": exclusivity_offset,
        "both": least(patent_offset, exclusivity_offset),
        "listed": lit(months - 1),
    }
    end_months = (
        get_active_product_protection(listing)
        .withColumns(end_offsets)
        .unpivot([], list(end_offsets), "cover", "month")
    )
    month_spine = listing.products.sparkSession.range(0, months, 1, 1).toDF("month")
    reverse_window = Window.orderBy(desc("month"))
    return (
        union_by_name([end_months.filter(col("month") >= 0), month_spine])
        .groupBy("month")
        .agg(
            *(
                F.sum(count_if(col("cover") == name)).over(reverse_window).alias(name)
                for name in end_offsets
            )
        )
        .select(
            add_months(first_month, col("month").cast("int")).alias("month_start"),
            (col("patent") - col("both")).alias("patent_only"),
            (col("exclusivity") - col("both")).alias("exclusivity_only"),
            col("both").alias("both_covers"),
            (col("listed") - col("patent") - col("exclusivity") + col("both")).alias(
                "no_cover"
            ),
        )
    )


def extract_exclusivity_family() -> Column:
    """Extract a cleaned exclusivity row's family: the upper-cased alphabetic prefix of its code."""
    return regexp_extract(upper("exclusivity_code"), r"\A[A-Z]*", 0)


def summarize_exclusivity_families(
    patents: DataFrame, exclusivity: DataFrame
) -> DataFrame:
    """Count products by exclusivity family and end year, and those whose exclusivity outlasts all their patents."""
    family = extract_exclusivity_family().alias("family")
    product_exclusivities = (
        exclusivity.groupBy(
            *PRODUCT_KEY, family, year("exclusivity_end_date").alias("end_year")
        )
        .agg(F.max("exclusivity_end_date").alias("last_end"))
        .filter(
            isnotnull("product_number") & isnotnull("last_end") & (col("family") != "")
        )
    )
    listed_patents = patents.filter(~col("is_delisted"))
    patent_expiries = listed_patents.groupBy(PRODUCT_KEY).agg(
        F.max("patent_expiry_date").alias("expiry")
    )
    return (
        product_exclusivities.join(patent_expiries, PRODUCT_KEY, "left")
        .groupBy("family", "end_year")
        .agg(
            count("*").alias("product_count"),
            count_distinct("application_number").alias("application_count"),
            count_if(~ends_on_or_after("expiry", col("last_end"))).alias(
                "outlasting_products"
            ),
        )
    )


def loss_of_protection_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the date each active product's last patent or exclusivity ends, allowing generic entry."""
    return get_active_product_protection(read_current_listing(spark, data_dir))


def patent_cliff_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the products that lose all protection in each upcoming year."""
    return count_expirations_by_year(read_current_listing(spark, data_dir))


def protected_products_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project monthly counts of products covered by patents, exclusivity, both or neither over 20 years."""
    return count_coverage_by_month(read_current_listing(spark, data_dir))


def exclusivity_by_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exclusivity expirations by family and year, and how often they outlast a product's patents."""
    listing = read_current_listing(spark, data_dir)
    return summarize_exclusivity_families(listing.patents, listing.exclusivity)
