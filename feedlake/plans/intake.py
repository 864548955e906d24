"""Ingest a landing folder into bronze without validation, logging the status of every file."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    md5,
    when,
    zeroifnull,
)

from feedlake.operators.bronze import bronze_rows
from feedlake.operators.frames import union_by_name
from feedlake.sinks.scratch import staged
from feedlake.sinks.table import Table, new_load_id
from feedlake.sinks.warehouse import Warehouse
from feedlake.sources.archives import MEMBER_LAYOUT
from feedlake.sources.folders import (
    as_archives,
    as_landed_files,
    is_archive,
    read_folder,
)
from feedlake.sources.lines import listing_blocks
from feedlake.sources.roles import assign_roles
from feedlake.sources.runs import archive_contents

ITEM_KEY = ["kind", "item_id"]


def intake_log(warehouse: Warehouse) -> Table:
    """Return the control table that records the ingestion status of each landing folder file per run."""
    return warehouse.table("control", "intake_log")


def ingest_folder(
    folder: str, warehouse: Warehouse, run_id: str | None = None
) -> DataFrame:
    """Append listing lines from all ZIP archives and standalone files under ``folder`` to bronze and return the log.

    A file's ``state`` is the first that applies: 'too_large', 'unreadable', 'empty', 'broken' (invalid ZIP),
    'no_products' (the archive or delivery has no product file), 'ignored' (a standalone file without a role) or
    'loaded'. The load is idempotent for a given ``run_id``.
    """
    run_id = run_id or new_load_id()
    landed_df = read_folder(warehouse.spark, folder)
    archives = as_archives(landed_df.filter(is_archive()))
    files = as_landed_files(landed_df.filter(~is_archive()), folder)
    with staged(
        warehouse.spark, archive_contents(archives), **MEMBER_LAYOUT
    ) as contents:
        blocks = _union_items(
            contents.filter(isnotnull("role")), listing_blocks(files, keep=["feed_id"])
        )
        warehouse.bronze().append(bronze_rows(blocks, [*ITEM_KEY, "feed_id"]), run_id)

        metadata = _union_items(archives, files).select(
            *ITEM_KEY,
            "path",
            "is_too_large",
            "length",
            md5(coalesce("zip_bytes", "file_bytes")).alias("source_hash"),
        )
        has_role = isnotnull("role")
        status_flags = _union_items(contents, assign_roles(files)).select(
            *ITEM_KEY,
            "is_broken",
            has_role.alias("has_role"),
            coalesce(~col("is_refused"), has_role).alias("has_products"),
        )
        # Count separately: max() on strings forces a sort-based aggregation, which would otherwise sort every line.
        bronze_counts = warehouse.bronze().read_load(run_id).groupBy(ITEM_KEY).count()
        row_count = zeroifnull(F.sum("count")).alias("bronze_rows")
        agg_exprs = [
            F.max(name).alias(name)
            for name in (*metadata.columns, *status_flags.columns)
            if name not in ITEM_KEY
        ]
        items = (
            union_by_name([metadata, status_flags, bronze_counts])
            .groupBy(ITEM_KEY)
            .agg(*agg_exprs, row_count)
        )
        size = when(
            isnotnull("source_hash") | col("is_too_large"), col("length")
        ).alias("size_bytes")
        log_df = items.select(
            *ITEM_KEY,
            _state().alias("state"),
            size,
            "source_hash",
            "bronze_rows",
            "path",
        )
        intake_log(warehouse).append(log_df.withColumn("run_id", lit(run_id)), run_id)
    return intake_log(warehouse).read_load(run_id)


def _union_items(archives_df: DataFrame, files_df: DataFrame) -> DataFrame:
    dfs_by_kind = {"archive": archives_df, "file": files_df}
    return union_by_name(
        df.withColumns({"kind": lit(kind), "item_id": col(f"{kind}_id")})
        for kind, df in dfs_by_kind.items()
    )


def _state() -> Column:
    return (
        when(col("is_too_large"), "too_large")
        .when(isnull("source_hash"), "unreadable")
        .when(col("length") == 0, "empty")
        .when(col("is_broken"), "broken")
        .when(~col("has_products"), "no_products")
        .when(~col("has_role"), "ignored")
        .otherwise("loaded")
    )
