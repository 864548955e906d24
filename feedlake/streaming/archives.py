"""Streaming archive ingestion. Each micro-batch runs the batch job, keeping streaming and batch logic consistent."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedlake.operators.bronze import bronze_rows
from feedlake.operators.frames import union_by_name
from feedlake.plans.refresh import ORIGIN, refresh, run_log
from feedlake.sinks.scratch import staged
from feedlake.sinks.warehouse import Warehouse
from feedlake.sources.archives import (
    MEMBER_LAYOUT,
    listing_chunks,
    unpack,
    unpacking_problems,
)
from feedlake.sources.folders import (
    ARCHIVE_GLOB,
    as_archives,
    list_empty_files,
    read_folder,
    stream_paths,
)
from feedlake.sources.lines import to_blocks
from feedlake.sources.tables import stream_table
from feedlake.streaming.runner import start_loads


def start_refresh(
    archives: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start refreshing all three layers. Failed archives go to the run log; late ones never overwrite newer data."""
    return start_loads(
        archives,
        warehouse,
        "refresh",
        lambda batch, run_id: refresh(batch, warehouse, run_id),
        every,
    )


def start_folder_refresh(
    folder: str, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Like ``start_refresh``, for ZIP files landing in a folder. Each needs a new name and must be moved in atomically.

    The stream provides only paths and each micro-batch reads its own files, so unreadable files are logged as broken.
    """
    spark = warehouse.spark
    log_table = run_log(warehouse)

    def load_batch(paths: DataFrame, run_id: str) -> None:
        new_archives = as_archives(
            read_folder(spark, paths.toArrow()["path"].to_pylist())
        )
        empty = as_archives(list_empty_files(spark, folder, ARCHIVE_GLOB))
        unlogged_empty = (
            empty.join(log_table.read(), "archive_id", "left_anti")
            if log_table.exists()
            else empty
        )
        refresh(union_by_name([new_archives, unlogged_empty]), warehouse, run_id)

    return start_loads(
        stream_paths(spark, folder, ARCHIVE_GLOB),
        warehouse,
        "folder_refresh",
        load_batch,
        every,
    )


def start_bronze_append(
    archives: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append the lines of each archive to bronze, and record broken archives and skipped members."""

    def load_batch(batch: DataFrame, load_id: str) -> None:
        with staged(
            warehouse.spark, unpack(batch, listings_only=True), **MEMBER_LAYOUT
        ) as members:
            warehouse.bronze().append(
                bronze_rows(to_blocks(listing_chunks(members)), ORIGIN), load_id
            )
            warehouse.table("control", "unpacking_problems").append(
                unpacking_problems(members), load_id
            )

    return start_loads(archives, warehouse, "bronze", load_batch, every)


def stream_archive_refresh(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream all landed archives through the layers and return gold: the latest valid listing for each feed."""
    warehouse = Warehouse.at(spark, target)
    start_refresh(
        stream_table(spark, data_dir, "landed_archives"), warehouse
    ).awaitTermination()
    return warehouse.gold().read()


def stream_bronze_append(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream all landed archives into bronze and return its lines, each stored exactly once."""
    warehouse = Warehouse.at(spark, target)
    start_bronze_append(
        stream_table(spark, data_dir, "landed_archives"), warehouse
    ).awaitTermination()
    bronze = warehouse.bronze().read()
    return bronze.select(
        "archive_id",
        "source_file",
        "raw_content.line_number",
        "feed_id",
        "source_hash",
        "role",
        "raw_content.data",
    )
