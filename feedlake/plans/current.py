"""Build silver and gold for the current release from lines that are already parsed into fields."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from feedlake.layout import EXCLUSIVITY, RECORD_TYPES, PATENTS, PRODUCTS, Listing
from feedlake.operators.cleaning import clean, clean_listing
from feedlake.operators.frames import union_by_name
from feedlake.operators.gold import (
    build_gold,
    build_nested_gold_chunks,
    build_nested_gold,
)
from feedlake.operators.validation import (
    rejected_rows,
    require_text_numbers,
    row_accounts,
    valid_rows,
)
from feedlake.sinks.warehouse import Warehouse
from feedlake.sources.current import read_current_listing, read_current_rows
from feedlake.sources.tables import read_raw_listing, table_path


def load_valid_rows(raw_listing: Listing, warehouse: Warehouse) -> DataFrame:
    """Lenient load: overwrite silver with valid rows and quarantine the rest. Returns a report of rejected rows."""
    writes = []
    for kind, df in zip(RECORD_TYPES, raw_listing):
        writes.append(
            partial(warehouse.silver(kind).replace, clean(kind, valid_rows(kind, df)))
        )
        writes.append(
            partial(warehouse.quarantine(kind).replace, rejected_rows(kind, df))
        )
    warehouse.write_together(writes)
    rejected = (
        warehouse.quarantine(kind).read().withColumn("table_name", lit(kind.raw_table))
        for kind in RECORD_TYPES
    )
    return union_by_name(rejected).select(
        "table_name", "line_id", "verdict", "missing_fields"
    )


def load_if_all_valid(raw_listing: Listing, warehouse: Warehouse) -> DataFrame:
    """Strict load: overwrite silver only if no record type has invalid rows. Returns the stored validation counts."""
    for df in raw_listing:
        require_text_numbers(df)
    audit_table = warehouse.table("control", "row_accounts")
    audit_table.replace(row_accounts(raw_listing))
    counts = audit_table.read()
    if counts.first()["load_allowed"]:
        cleaned = zip(RECORD_TYPES, clean_listing(raw_listing, keep=()))
        warehouse.write_together(
            partial(warehouse.silver(kind).replace, df) for kind, df in cleaned
        )
    return counts


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current products as typed rows, with zero-padded numbers, an approval date and a stable record id."""
    return read_current_rows(spark, data_dir, PRODUCTS)


def clean_patents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current patents as typed rows, with zero-padded numbers, dates and boolean flags."""
    return read_current_rows(spark, data_dir, PATENTS)


def clean_exclusivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current exclusivities as typed rows, with zero-padded numbers and an end date."""
    return read_current_rows(spark, data_dir, EXCLUSIVITY)


def validation_quarantine(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the valid rows of the current release and report the quarantined rows with their missing fields."""
    return load_valid_rows(
        read_raw_listing(spark, data_dir), Warehouse.at(spark, target)
    )


def validation_gate(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Record validation counts for the current release, and load it only if no row is invalid."""
    # Read with the stored schema rather than the declared one, so validation checks the actual column types.
    raw_listing = Listing(
        *(
            spark.read.parquet(table_path(data_dir, kind.raw_table))
            for kind in RECORD_TYPES
        )
    )
    return load_if_all_valid(raw_listing, Warehouse.at(spark, target))


def gold_enriched_products(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write and return the flat table of current active products with their patents, exclusivities and search text."""
    gold = Warehouse.at(spark, target).gold()
    gold.replace(build_gold(read_current_listing(spark, data_dir)))
    return gold.read()


def gold_with_discontinued(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gold rows for the entire current listing, including discontinued products."""
    return build_gold(read_current_listing(spark, data_dir), include_discontinued=True)


def gold_extra_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gold rows with each product's descriptive fields and the three source line ids for lineage."""
    line_id_cols = ("product_line_id", "patent_line_id", "exclusivity_line_id")
    listing = read_current_listing(spark, data_dir, described=True)
    gold = build_gold(
        Listing(
            *(
                df.withColumn(name, col("line_id"))
                for name, df in zip(line_id_cols, listing)
            )
        )
    )
    extra_cols = (*PRODUCTS.descriptive_fields, *line_id_cols)
    return gold.select(
        *(name for name in gold.columns if name not in extra_cols), *extra_cols
    )


def gold_nested_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per current active product, with patent and exclusivity arrays, for lookups by product."""
    return build_nested_gold(read_current_listing(spark, data_dir))


def gold_nested_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return nested products in chunks of bounded size, so a product with any number of patents can be served."""
    return build_nested_gold_chunks(read_current_listing(spark, data_dir))
