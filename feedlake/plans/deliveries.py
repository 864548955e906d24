"""Load individual layers from deliveries of unpacked files. Each delivery is processed independently."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, struct

from feedlake.layout import EXCLUSIVITY, PATENTS, PRODUCTS, RecordType
from feedlake.operators.bronze import bronze_rows, parse_bronze_lines
from feedlake.operators.cleaning import clean, clean_listing
from feedlake.operators.gold import build_gold
from feedlake.operators.joins import pinned_if_few
from feedlake.operators.validation import is_invalid, missing_fields
from feedlake.sinks.scratch import staged
from feedlake.sinks.table import Table, new_load_id
from feedlake.sinks.warehouse import Warehouse
from feedlake.sources.delimited import parse_combined_rows, raw_rows, split_by_kind
from feedlake.sources.lines import listing_blocks
from feedlake.sources.tables import read_table


def unreadable_files(warehouse: Warehouse) -> Table:
    """Return the control table of unreadable landed files skipped by each run."""
    return warehouse.table("control", "unreadable_files")


def log_unreadable(files: DataFrame, warehouse: Warehouse, run_id: str) -> None:
    """Log the files in a run whose ``file_bytes`` is null."""
    unreadable = files.filter(isnull("file_bytes")).select(
        "delivery_id", "file_id", "file_path"
    )
    unreadable_files(warehouse).append(unreadable, run_id)


def load_bronze(
    files: DataFrame, warehouse: Warehouse, run_id: str | None = None
) -> DataFrame:
    """Append listing file lines to bronze and return the unreadable files, which are skipped and logged.

    The load is idempotent for a given ``run_id``.
    """
    run_id = run_id or new_load_id()
    lines = bronze_rows(listing_blocks(files), ["delivery_id", "file_id"])
    warehouse.write_together(
        [
            partial(warehouse.bronze().append, lines, run_id),
            partial(log_unreadable, files, warehouse, run_id),
        ]
    )
    return unreadable_files(warehouse).read_load(run_id)


def load_silver(
    record_type: RecordType, files: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Overwrite a silver table with the deliveries that have no invalid rows of ``record_type``.

    Store and return the rejected deliveries, each with its invalid row count and first invalid row's location.
    """
    log = warehouse.table("control", f"failed_{record_type.name}_deliveries")
    first_invalid = F.min(
        struct(
            "file_id",
            col("line_id").alias("line_number"),
            missing_fields(record_type).alias("lacks"),
        )
    )
    parsed = raw_rows(listing_blocks(files, [record_type]), [record_type]).drop(
        "source_file", "source_hash", "role"
    )
    with staged(warehouse.spark, parsed) as staged_df:
        invalid_by_delivery = staged_df.filter(is_invalid(record_type)).groupBy(
            "delivery_id"
        )
        log.replace(
            invalid_by_delivery.agg(
                count("*").alias("invalid_rows"), first_invalid.alias("first_invalid")
            )
        )
        valid_df = staged_df.join(
            pinned_if_few(log.read().select("delivery_id")), "delivery_id", "left_anti"
        )
        warehouse.silver(record_type).replace(
            clean(record_type, valid_df, keep=["delivery_id"])
        )
    return log.read()


def load_gold(
    files: DataFrame, warehouse: Warehouse, include_discontinued: bool = False
) -> None:
    """Overwrite gold directly from the files, without validation. Columns sourced from a missing file are null."""
    parsed = parse_combined_rows(listing_blocks(files)).drop(
        "file_id", "source_file", "source_hash"
    )
    # Stage the rows so that lines are parsed once and skew detection reads only the join key columns.
    with staged(warehouse.spark, parsed, partition_by=["role"]) as staged_df:
        listing = clean_listing(
            split_by_kind(staged_df), keep=["delivery_id", "line_id"]
        )
        warehouse.gold().replace(
            build_gold(
                listing, ["delivery_id"], include_discontinued=include_discontinued
            )
        )


def replay_silver(record_type: RecordType, warehouse: Warehouse) -> DataFrame:
    """Rebuild the cleaned rows of ``record_type`` from bronze alone, into a separate silver replay table."""
    bronze = warehouse.bronze().read()
    file_key = (
        ["file_id"] if "file_id" in bronze.columns else ["archive_id", "source_file"]
    )
    cleaned_df = clean(
        record_type,
        parse_bronze_lines(bronze, record_type, file_key),
        keep=[*file_key, "line_id"],
    )
    replay_table = warehouse.table("silver", f"replayed_{record_type.name}")
    replay_table.replace(cleaned_df.withColumnRenamed("line_id", "line_number"))
    return replay_table.read()


def bronze_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Append the lines of the landed files to bronze, the raw record of all deliveries, and return the table."""
    warehouse = Warehouse.at(spark, target)
    load_bronze(read_table(spark, data_dir, "landed_files"), warehouse)
    bronze_df = warehouse.bronze().read()
    return bronze_df.select(
        "file_id",
        "raw_content.line_number",
        "delivery_id",
        "source_file",
        "source_hash",
        "role",
        "raw_content.data",
    )


def silver_products_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load and return the silver products of every delivery whose product files pass validation."""
    return _load_and_read_silver(PRODUCTS, data_dir, Warehouse.at(spark, target))


def silver_patents_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load and return the silver patents of every delivery whose patent file passes validation."""
    return _load_and_read_silver(PATENTS, data_dir, Warehouse.at(spark, target))


def silver_exclusivity_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load and return the silver exclusivities of every delivery whose exclusivity file passes validation."""
    return _load_and_read_silver(EXCLUSIVITY, data_dir, Warehouse.at(spark, target))


def _load_and_read_silver(
    record_type: RecordType, data_dir: str, warehouse: Warehouse
) -> DataFrame:
    load_silver(
        record_type, read_table(warehouse.spark, data_dir, "landed_files"), warehouse
    )
    return warehouse.silver(record_type).read()


def gold_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load and return the gold rows of every delivery, built from its own files."""
    warehouse = Warehouse.at(spark, target)
    load_gold(read_table(spark, data_dir, "landed_files"), warehouse)
    return warehouse.gold().read()


def silver_replay_from_bronze(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild the cleaned products from bronze, e.g. after a rule change. Load bronze first if it is missing."""
    warehouse = Warehouse.at(spark, target)
    if not warehouse.bronze().exists():
        load_bronze(read_table(spark, data_dir, "landed_files"), warehouse)
    return replay_silver(PRODUCTS, warehouse)
