"""Patent reports: thickets, late listings, pediatric extensions, application families and patent terms."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    desc,
    explode,
    greatest,
    isnotnull,
    left,
    length,
    when,
    year,
)

from feedlake.layout import (
    CURRENT_RELEASE,
    PATENT_KEY,
    PATENTS,
    PEDIATRIC_SUFFIX,
    PRODUCT_KEY,
    PRODUCTS,
)
from feedlake.operators.components import (
    connected_components,
    build_star_edges,
    with_component,
)
from feedlake.operators.frames import rank_top_n, union_by_name
from feedlake.operators.joins import join_aggregate
from feedlake.sinks.scratch import stage
from feedlake.sources.current import read_current_rows

# A patent listing is timely if it is submitted within this many days of approval.
TIMELY_LISTING_DAYS = 30


def is_pediatric_extension() -> Column:
    """Return whether a cleaned patent row is the pediatric extension of another patent."""
    return col("patent_number").endswith(PEDIATRIC_SUFFIX)


def base_patent() -> Column:
    """Return the cleaned patent number without its pediatric extension suffix."""
    number = col("patent_number")
    return when(
        is_pediatric_extension(), left(number, length(number) - len(PEDIATRIC_SUFFIX))
    ).otherwise(number)


def rank_patent_thickets(
    patents: DataFrame, as_of: date = CURRENT_RELEASE, top_n: int = 100
) -> DataFrame:
    """Rank the ``top_n`` applications by distinct patents in force on ``as_of``, excluding pediatric extensions."""
    is_in_force = ~col("is_delisted") & (col("patent_expiry_date") >= as_of)
    distinct_cols = ["patent_number", "patent_use_code"]
    thickets = (
        patents.filter(
            is_in_force & (col("patent_number") != "") & ~is_pediatric_extension()
        )
        # Aggregate each application to one row per patent and one per use code to avoid distinct counts.
        .groupingSets(
            [["application_number", name] for name in distinct_cols],
            "application_number",
            *distinct_cols,
        )
        .agg(
            bool_or("is_drug_substance").alias("is_drug_substance"),
            F.min("patent_expiry_date").alias("first_expiry"),
            F.max("patent_expiry_date").alias("last_expiry"),
        )
        .groupBy("application_number")
        .agg(
            count("patent_number").alias("patent_count"),
            count_if(isnotnull("patent_number") & col("is_drug_substance")).alias(
                "substance_patents"
            ),
            count_if(col("patent_use_code") != "").alias("use_code_count"),
            F.min("first_expiry").alias("first_expiry"),
            F.max("last_expiry").alias("last_expiry"),
        )
    )
    return rank_top_n(
        thickets, [desc("patent_count"), asc("application_number")], top_n
    )


def _get_earliest_approvals(products: DataFrame) -> DataFrame:
    """Return the earliest approval date per product, dropping products without one."""
    earliest = products.groupBy(PRODUCT_KEY).agg(
        F.min("approval_date").alias("approval_date")
    )
    return earliest.filter(isnotnull("approval_date"))


def find_late_listings(
    products: DataFrame, patents: DataFrame, timely_days: int = TIMELY_LISTING_DAYS
) -> DataFrame:
    """Find products with patents submitted more than ``timely_days`` after approval, and the protection days added."""
    has_dates = isnotnull("submission_date") & isnotnull("patent_expiry_date")
    # Pre-aggregate before the join so each product has at most one row per submission date.
    submissions = (
        patents.filter(col("patent_number") != "")
        .groupBy(PATENT_KEY)
        .agg(
            F.min(when(has_dates, col("submission_date"))).alias("submitted"),
            F.max(when(has_dates, col("patent_expiry_date"))).alias("expiry"),
        )
        .filter(isnotnull("submitted"))
        .groupBy(*PRODUCT_KEY, "submitted")
        .agg(count("*").alias("patents"), F.max("expiry").alias("expiry"))
    )
    is_late = datediff("submitted", "approval_date") > timely_days
    return (
        submissions.join(_get_earliest_approvals(products), PRODUCT_KEY)
        .groupBy(*PRODUCT_KEY, "approval_date")
        .agg(
            F.sum(when(~is_late, col("patents")).otherwise(0)).alias("timely_patents"),
            F.sum(when(is_late, col("patents")).otherwise(0)).alias("late_patents"),
            F.max(when(~is_late, col("expiry"))).alias("timely_expiry"),
            F.max(when(is_late, col("expiry"))).alias("late_expiry"),
        )
        .filter(col("late_patents") > 0)
        .withColumn(
            "days_added",
            datediff(greatest("late_expiry", "timely_expiry"), "timely_expiry"),
        )
    )


def match_pediatric_extensions(patents: DataFrame) -> DataFrame:
    """Match each pediatric extension to its base patent on the same product."""
    expiry = col("patent_expiry_date")
    return (
        patents.filter(isnotnull("product_number"))
        # An extension can itself be extended, so also emit it as a base patent under its own number.
        .withColumn(
            "base_patent",
            explode(
                array("patent_number", when(is_pediatric_extension(), base_patent()))
            ),
        )
        .filter(isnotnull("base_patent"))
        .withColumn("is_base", col("base_patent") == col("patent_number"))
        .groupBy(*PRODUCT_KEY, "base_patent")
        .agg(
            bool_or(~col("is_base")).alias("has_extension"),
            bool_or("is_base").alias("has_base"),
            F.max(when(col("is_base"), expiry)).alias("base_expiry"),
            F.max(when(~col("is_base"), expiry)).alias("extended_expiry"),
        )
        .filter("has_extension")
        .drop("has_extension")
        .withColumn("days_added", datediff("extended_expiry", "base_expiry"))
    )


def build_application_families(patents: DataFrame) -> DataFrame:
    """Group applications connected by shared patents into families, identified by their lowest application number."""
    listings = stage(
        patents.groupBy("application_number", base_patent().alias("patent"))
        .agg(F.max("patent_expiry_date").alias("expiry"))
        .filter(col("patent") != "")
    )
    components = connected_components(
        build_star_edges(listings, "application_number", "patent")
    )
    # Each patent belongs to exactly one family, so attribute it to a single application to count it once.
    unique_patents = listings.groupBy("patent").agg(
        F.min("application_number").alias("application_number")
    )
    applications = (
        union_by_name([listings.drop("patent"), unique_patents])
        .groupBy("application_number")
        .agg(count("patent").alias("patents"), F.max("expiry").alias("expiry"))
    )
    members = stage(with_component(applications, "application_number", components))
    families = members.groupBy("component").agg(
        F.min("application_number").alias("family_id"),
        count("*").alias("family_applications"),
        F.sum("patents").alias("family_patents"),
        F.max("expiry").alias("family_last_expiry"),
    )
    return join_aggregate(
        members.select("application_number", "component"), families, ["component"]
    ).drop("component")


def compute_patent_term_quantiles(
    products: DataFrame, patents: DataFrame, percentiles: Sequence[int] = (10, 50, 90)
) -> DataFrame:
    """Compute percentiles of the days from product approval to each patent's expiry, by approval year.

    Terms are whole days, so a histogram is as compact as a quantile sketch and gives exact results.
    """
    expiry_counts = (
        patents.filter(col("patent_number") != "")
        .groupBy(PATENT_KEY)
        .agg(F.max("patent_expiry_date").alias("expiry"))
        .filter(isnotnull("expiry"))
        .groupBy(*PRODUCT_KEY, "expiry")
        .agg(count("*").alias("listings"))
    )
    year_window = Window.partitionBy("approval_year")
    cumulative_pct = (
        F.sum("listings").over(year_window.orderBy("term"))
        * 100
        / F.sum("listings").over(year_window)
    )
    quantiles = (
        F.min(when(col("percent_reached") >= percentile, col("term"))).alias(
            f"p{percentile}_days"
        )
        for percentile in percentiles
    )
    return (
        expiry_counts.join(_get_earliest_approvals(products), PRODUCT_KEY)
        .groupBy(
            year("approval_date").alias("approval_year"),
            datediff("expiry", "approval_date").alias("term"),
        )
        .agg(F.sum("listings").alias("listings"))
        .withColumn("percent_reached", cumulative_pct)
        .groupBy("approval_year")
        .agg(F.sum("listings").alias("listing_count"), *quantiles)
    )


def patent_thicket_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the 100 applications with the most patents in force."""
    return rank_patent_thickets(read_current_rows(spark, data_dir, PATENTS))


def late_listed_patents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report products with patents listed well after approval, and how far those patents extend protection."""
    return find_late_listings(
        read_current_rows(spark, data_dir, PRODUCTS),
        read_current_rows(spark, data_dir, PATENTS),
    )


def pediatric_extensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the days added by each pediatric extension, flagging those whose base patent is missing."""
    return match_pediatric_extensions(read_current_rows(spark, data_dir, PATENTS))


def patent_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report groups of applications linked directly or transitively by shared patents."""
    return build_application_families(read_current_rows(spark, data_dir, PATENTS))


def approx_patent_term_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the 10th, 50th and 90th percentiles of patent term remaining at approval, by approval year."""
    return compute_patent_term_quantiles(
        read_current_rows(spark, data_dir, PRODUCTS),
        read_current_rows(spark, data_dir, PATENTS),
    )
