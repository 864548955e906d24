"""Key checks: uniqueness of the declared keys, which loads do not enforce, and referential integrity with products."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from feedlake.functions.identifiers import uuid5
from feedlake.layout import PATENTS, PRODUCT_KEY, PRODUCTS, Listing
from feedlake.operators.frames import union_by_name
from feedlake.operators.gold import is_active
from feedlake.operators.joins import join_aggregate
from feedlake.sources.current import read_current_listing, read_current_rows


def _label_by_kind(listing: Listing) -> list[DataFrame]:
    """Add ``kind`` (the record type) and ``key_value`` (the row's key within its product) to each DataFrame."""
    key_columns = {
        "product": "marketing_status",
        "patent": "patent_number",
        "exclusivity": "exclusivity_code",
    }
    return [
        df.withColumns({"kind": lit(kind), "key_value": col(column)})
        for (kind, column), df in zip(key_columns.items(), listing)
    ]


def find_duplicate_keys(listing: Listing) -> DataFrame:
    """Find duplicate keys in cleaned rows. ``version_count`` is 1 for exact duplicates and higher for conflicts."""
    key = ["kind", *PRODUCT_KEY, "key_value"]
    # source_id and record_id are derived from the key, so they cannot distinguish versions.
    comparable_dfs = (
        df.drop("line_id", "source_id", "record_id") for df in _label_by_kind(listing)
    )
    versions = union_by_name(
        df.groupBy(df.columns).count().select(*key, "count") for df in comparable_dfs
    )
    return (
        versions.filter(isnotnull("product_number"))
        .groupBy(key)
        .agg(F.sum("count").alias("row_count"), count("*").alias("version_count"))
        .filter(col("row_count") > 1)
    )


def find_record_id_collisions(products: DataFrame) -> DataFrame:
    """Find distinct (application number, product number, marketing status) keys that share a record id."""
    natural_key = [*PRODUCT_KEY, "marketing_status"]
    # Each window partition is bounded by the ways to split a source id into three parts, regardless of row count.
    source_id_window = Window.partitionBy("source_id")
    return (
        products.groupBy(*natural_key, "source_id")
        .agg(count("*").alias("row_count"))
        .withColumn("identity_count", count("*").over(source_id_window))
        .filter(col("identity_count") > 1)
        .select(
            *natural_key,
            "source_id",
            uuid5(col("source_id")).alias("record_id"),
            "identity_count",
            "row_count"
        )
    )


def find_unmatched_protections(listing: Listing) -> DataFrame:
    """Return the patent and exclusivity rows that match no active product, each with a ``reason``."""
    _, *protection_dfs = _label_by_kind(listing)
    protections = union_by_name(protection_dfs).select(
        "kind", "line_id", *PRODUCT_KEY, col("key_value").alias("protection")
    )
    products = listing.products.groupBy(PRODUCT_KEY).agg(
        F.max(is_active()).alias("is_active")
    )
    applications = listing.products.groupBy("application_number").agg(
        count("*").alias("application_rows")
    )
    unmatched = join_aggregate(protections, products, PRODUCT_KEY, "left").filter(
        ~col("is_active").eqNullSafe(True)
    )
    reason = (
        when(isnull("product_number"), "no_product_number")
        .when(isnull("application_rows"), "unknown_application")
        .when(isnull("is_active"), "unknown_product")
        .otherwise("discontinued")
    )
    with_applications = join_aggregate(
        unmatched, applications, ["application_number"], "left"
    )
    return with_applications.select(*protections.columns, reason.alias("reason"))


def find_expiry_conflicts(patents: DataFrame) -> DataFrame:
    """Find expiry dates that differ from the patent's most frequent one, breaking ties by the latest date."""
    date_counts = (
        patents.groupBy("patent_number", "patent_expiry_date")
        .agg(
            count("patent_expiry_date").alias("row_count"),
            F.min("line_id").alias("first_line_id"),
        )
        .filter((col("patent_number") != "") & (col("row_count") > 0))
    )
    mode_date = max_by("patent_expiry_date", struct("row_count", "patent_expiry_date"))
    conflicting_patents = (
        date_counts.groupBy("patent_number")
        .agg(
            mode_date.alias("usual_expiry_date"),
            F.max("row_count").alias("usual_rows"),
            count("*").alias("dates"),
        )
        .filter(col("dates") > 1)
        .drop("dates")
    )
    return (
        join_aggregate(date_counts, conflicting_patents, ["patent_number"])
        .withColumn("days_off", datediff("patent_expiry_date", "usual_expiry_date"))
        .filter(~col("days_off").eqNullSafe(0))
    )


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report keys in the current release that violate the primary keys declared for the silver tables."""
    return find_duplicate_keys(read_current_listing(spark, data_dir))


def record_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report different products whose record ids collide, e.g. '123456' + '7001' and '1234567' + '001'."""
    return find_record_id_collisions(read_current_rows(spark, data_dir, PRODUCTS))


def unmatched_protections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the patent and exclusivity lines of the current release that are excluded from gold, and why."""
    return find_unmatched_protections(read_current_listing(spark, data_dir))


def patent_expiry_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report conflicting expiry dates for the same patent, which misstate when a product loses protection."""
    return find_expiry_conflicts(
        read_current_rows(spark, data_dir, PATENTS, keep=["line_id"])
    )
