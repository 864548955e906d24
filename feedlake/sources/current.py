"""Read and clean the current release in a data folder. Most reports use this as their input."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from feedlake.layout import EXCLUSIVITY, PATENTS, PRODUCTS, RecordType, Listing
from feedlake.operators.cleaning import clean
from feedlake.sources.tables import read_table


def read_current_rows(
    spark: SparkSession,
    data_dir: str,
    record_type: RecordType,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Read and clean one record type from the current release, retaining the raw columns listed in ``keep``."""
    return clean(record_type, read_table(spark, data_dir, record_type.raw_table), keep)


def read_product_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read cleaned current products with ``line_id``, dosage form and route, application type and full holder name."""
    return read_current_rows(
        spark, data_dir, PRODUCTS, ["line_id", *PRODUCTS.descriptive_fields]
    )


def read_current_listing(
    spark: SparkSession, data_dir: str, described: bool = False
) -> Listing:
    """Read the cleaned current release with ``line_id``. Set ``described`` to include descriptive product fields."""
    return Listing(
        (
            read_product_details(spark, data_dir)
            if described
            else read_current_rows(spark, data_dir, PRODUCTS, ["line_id"])
        ),
        read_current_rows(spark, data_dir, PATENTS, ["line_id"]),
        read_current_rows(spark, data_dir, EXCLUSIVITY, ["line_id"]),
    )
