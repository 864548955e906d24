"""Feed freshness checks.

A feed with failed or pending archives keeps serving its last valid listing, so it can go stale unnoticed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    max_by,
    struct,
    unix_seconds,
)

from feedlake.functions.dates import SECONDS_PER_DAY
from feedlake.operators.frames import union_by_name
from feedlake.operators.outcomes import LOADED
from feedlake.plans.refresh import live_archives, refresh, run_log
from feedlake.sinks.warehouse import Warehouse
from feedlake.sources.tables import read_table

# Outcome of an archive that has landed but has not been processed by any run.
WAITING = "waiting"


def feed_freshness(landed_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return each feed's live archive, with counts of the failures since then and of pending archives.

    ``days_behind`` is the lag between the live and latest archives, or null if the feed has no live archive. Only IDs
    and timestamps are read from ``landed_df``, and nothing is written.
    """
    sort_key = struct("fetched_at", "archive_id")
    log_df = run_log(warehouse).read()
    live_df = (
        live_archives(warehouse).read()
        if live_archives(warehouse).exists()
        else log_df.limit(0)
    )
    archives = (
        union_by_name([landed_df.select("feed_id", "fetched_at", "archive_id"), log_df])
        .groupBy("feed_id", "fetched_at", "archive_id")
        .agg(coalesce(F.max("outcome"), lit(WAITING)).alias("outcome"))
    )
    has_failed = ~col("outcome").isin(LOADED, WAITING)
    lag_seconds = unix_seconds(F.max("fetched_at")) - unix_seconds(
        F.max("live.fetched_at")
    )
    return (
        archives.join(
            live_df.select("feed_id", sort_key.alias("live")), "feed_id", "left"
        )
        .groupBy("feed_id")
        .agg(
            count("*").alias("archive_count"),
            count_if(has_failed).alias("failed_archives"),
            count_if(col("outcome") == WAITING).alias("waiting_archives"),
            F.max("live.archive_id").alias("live_archive_id"),
            count_if(has_failed & (isnull("live") | (sort_key > col("live")))).alias(
                "failures_since_live"
            ),
            max_by("outcome", sort_key).alias("last_outcome"),
            (lag_seconds / SECONDS_PER_DAY).alias("days_behind"),
        )
    )


def feed_freshness_report(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Report feed freshness for alerting on stale listings. Run a refresh first only if the warehouse is empty."""
    warehouse = Warehouse.at(spark, target)
    landed_df = read_table(spark, data_dir, "landed_archives")
    if not run_log(warehouse).exists():
        refresh(landed_df, warehouse)
    return feed_freshness(landed_df, warehouse)
