"""Change tracking for products across releases. Each release is deduplicated to the last record per product."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_distinct,
    isnull,
    lag,
    lit,
    max_by,
    struct,
    upper,
    when,
)

from feedlake.functions.text import null_if_empty, collapse_whitespace
from feedlake.layout import PRODUCT_KEY, PRODUCTS
from feedlake.operators.cleaning import clean
from feedlake.operators.frames import last_per_key, union_by_name
from feedlake.operators.releases import (
    explode_release_pairs,
    latest_release,
    filter_by_release,
    release_calendar,
)
from feedlake.sinks.warehouse import Warehouse
from feedlake.sources.tables import read_table

COMPARED_COLUMNS = (
    "applicant_short",
    "approval_date",
    "ingredient",
    "is_rld",
    "marketing_status",
    "strength",
    "te_code",
    "trade_name",
)
VERSIONED_COLUMNS = (
    "trade_name",
    "applicant_short",
    "strength",
    "te_code",
    "is_rld",
    "marketing_status",
)

# Sentinel status for a product missing from a release. Real statuses are uppercased, so none can collide with it.
ABSENT = "absent"


def _last_value_in_release(value: Column, is_later: bool) -> Column:
    """Aggregate to the value from a product's last record in the earlier or later release, or null if absent."""
    return max_by(value, when(col("is_later") == is_later, col("line_id")))


def diff_products(old_raw_df: DataFrame, new_raw_df: DataFrame) -> DataFrame:
    """Return the products added, removed or changed between two listings, with the names of the changed columns."""
    combined_df = union_by_name(
        clean(PRODUCTS, raw_df, keep=["line_id"]).withColumn("is_later", lit(is_later))
        for is_later, raw_df in ((False, old_raw_df), (True, new_raw_df))
    )
    attrs = struct(*COMPARED_COLUMNS)
    old, new = col("old"), col("new")
    in_both = old.isNotNull() & new.isNotNull()
    changed_columns = (
        when(in_both & ~old[name].eqNullSafe(new[name]), name)
        for name in COMPARED_COLUMNS
    )
    return (
        combined_df.groupBy(PRODUCT_KEY)
        .agg(
            _last_value_in_release(attrs, is_later=False).alias("old"),
            _last_value_in_release(attrs, is_later=True).alias("new"),
        )
        .filter(~old.eqNullSafe(new))
        .select(
            *PRODUCT_KEY,
            when(old.isNull(), "added")
            .when(new.isNull(), "removed")
            .otherwise("changed")
            .alias("change"),
            array_compact(array(*changed_columns)).alias("changed_columns"),
            old["marketing_status"].alias("old_status"),
            new["marketing_status"].alias("new_status"),
        )
    )


def product_versions(raw_df: DataFrame) -> DataFrame:
    """Build SCD Type 2 history, with one row per run of consecutive releases in which a product is unchanged.

    ``valid_to`` is exclusive. Records are first deduplicated by product and release, so each window partition has at
    most one row per release.
    """
    products_df = clean(PRODUCTS, raw_df, keep=["release_date", "line_id"]).select(
        *PRODUCT_KEY,
        "release_date",
        "line_id",
        struct(*VERSIONED_COLUMNS).alias("state"),
    )
    product_window = Window.partitionBy(PRODUCT_KEY).orderBy("release_date")
    in_previous_release = lag("release_date").over(product_window) == col(
        "previous_release"
    )
    is_unchanged = lag("state").over(product_window) == col("state")
    return (
        last_per_key(products_df, [*PRODUCT_KEY, "release_date"], ["line_id"])
        .join(release_calendar(raw_df), "release_date")
        .withColumn(
            "starts_version", when(in_previous_release & is_unchanged, 0).otherwise(1)
        )
        .withColumn(
            "version_no", F.sum("starts_version").over(product_window).cast("int")
        )
        .groupBy(*PRODUCT_KEY, "version_no", "state")
        .agg(
            F.min("release_date").alias("valid_from"),
            max_by("next_release", "release_date").alias("valid_to"),
        )
        .select(*PRODUCT_KEY, "version_no", "valid_from", "valid_to", "state.*")
    )


def get_versions_as_of(versions_df: DataFrame, as_of: date) -> DataFrame:
    """Return the version of each product that was valid on ``as_of``."""
    return versions_df.filter(
        (col("valid_from") <= as_of) & (isnull("valid_to") | (col("valid_to") > as_of))
    )


def count_status_transitions(raw_df: DataFrame) -> DataFrame:
    """Count products by previous and new marketing status for each release after the first."""
    statuses_df = clean(PRODUCTS, raw_df, keep=["release_date", "line_id"]).select(
        *PRODUCT_KEY,
        "release_date",
        "line_id",
        upper("marketing_status").alias("status"),
    )
    from_status_window = Window.partitionBy("release_date", "from_status")
    return (
        explode_release_pairs(statuses_df, release_calendar(raw_df))
        .groupBy("release_date", *PRODUCT_KEY)
        .agg(
            coalesce(
                _last_value_in_release(col("status"), is_later=False), lit(ABSENT)
            ).alias("from_status"),
            coalesce(
                _last_value_in_release(col("status"), is_later=True), lit(ABSENT)
            ).alias("to_status"),
        )
        .groupBy("release_date", "from_status", "to_status")
        .agg(count("*").alias("product_count"))
        .withColumn(
            "share",
            col("product_count") / F.sum("product_count").over(from_status_window),
        )
    )


def count_holder_changes(raw_df: DataFrame) -> DataFrame:
    """Count products transferred between each pair of non-blank applicants for each release after the first."""
    holders_df = clean(PRODUCTS, raw_df, keep=["release_date", "line_id"]).select(
        *PRODUCT_KEY,
        "release_date",
        "line_id",
        null_if_empty(collapse_whitespace(upper("applicant_short"))).alias("holder"),
    )
    return (
        explode_release_pairs(holders_df, release_calendar(raw_df))
        .groupBy("release_date", *PRODUCT_KEY)
        .agg(
            _last_value_in_release(col("holder"), is_later=False).alias(
                "from_applicant"
            ),
            _last_value_in_release(col("holder"), is_later=True).alias("to_applicant"),
        )
        .filter(col("from_applicant") != col("to_applicant"))
        .groupBy("release_date", "from_applicant", "to_applicant")
        .agg(
            count("*").alias("product_count"),
            count_distinct("application_number").alias("application_count"),
        )
    )


def product_release_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products added, removed or changed between the previous and current releases."""
    past_df = read_table(spark, data_dir, PRODUCTS.past_table)
    return diff_products(
        filter_by_release(past_df, latest_release(past_df)),
        read_table(spark, data_dir, PRODUCTS.raw_table),
    )


def product_version_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write and return all product versions across historical releases, for point-in-time lookups."""
    history_table = Warehouse.at(spark, target).table("silver", "product_versions")
    history_table.replace(
        product_versions(read_table(spark, data_dir, PRODUCTS.past_table))
    )
    return history_table.read()


def marketing_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count launches, discontinuations, relaunches and other status transitions per historical release."""
    return count_status_transitions(read_table(spark, data_dir, PRODUCTS.past_table))


def applicant_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count product transfers between applicants per historical release, indicating sales, mergers and renames."""
    return count_holder_changes(read_table(spark, data_dir, PRODUCTS.past_table))
