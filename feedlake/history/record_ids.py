"""Record ID tracking across releases. IDs depend on marketing status, so a status change produces a new ID."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, max_by, when

from feedlake.functions.identifiers import uuid5
from feedlake.layout import PRODUCT_KEY, PRODUCTS
from feedlake.operators.cleaning import clean
from feedlake.operators.frames import union_by_name
from feedlake.operators.joins import join_aggregate
from feedlake.sinks.warehouse import Warehouse
from feedlake.sources.current import read_current_rows
from feedlake.sources.tables import read_table


def build_id_crosswalk(past_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Map every record ID in the cleaned product rows to its current record ID.

    An ID is 'current' if the product is still listed under it, 'replaced' if the product is listed only under other
    IDs, and 'retired' if the product is no longer listed. A replaced ID maps to the ID of the product's last record.
    """
    id_cols = [*PRODUCT_KEY, "marketing_status", "source_id"]
    combined_df = union_by_name(
        [
            past_df.select(*id_cols, "release_date"),
            current_df.select(*id_cols, "line_id"),
        ]
    )
    ids_df = combined_df.groupBy(id_cols).agg(
        F.max("release_date").alias("last_past_release"),
        (count("line_id") > 0).alias("is_current"),
    )
    successors_df = current_df.groupBy(PRODUCT_KEY).agg(
        max_by("source_id", "line_id").alias("successor")
    )
    state = (
        when(col("is_current"), "current")
        .when(isnotnull("successor"), "replaced")
        .otherwise("retired")
    )
    return join_aggregate(ids_df, successors_df, PRODUCT_KEY, "left").select(
        *PRODUCT_KEY,
        uuid5(col("source_id")).alias("record_id"),
        "marketing_status",
        state.alias("state"),
        uuid5(
            when(col("is_current"), col("source_id")).otherwise(col("successor"))
        ).alias("current_record_id"),
        "last_past_release",
    )


def record_id_crosswalk(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write and return a mapping from every issued record ID to its current ID, so stored references still resolve."""
    past_df = clean(
        PRODUCTS,
        read_table(spark, data_dir, PRODUCTS.past_table),
        keep=["release_date"],
    )
    table = Warehouse.at(spark, target).table("gold", "record_id_crosswalk")
    table.replace(
        build_id_crosswalk(
            past_df, read_current_rows(spark, data_dir, PRODUCTS, keep=["line_id"])
        )
    )
    return table.read()
