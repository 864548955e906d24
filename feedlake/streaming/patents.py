"""Ingest and monitor a stream of patent lines that may be late, out of order or duplicated."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from feedlake.layout import PATENT_KEY, PATENTS, PRODUCT_KEY, PRODUCTS
from feedlake.operators.cleaning import clean
from feedlake.operators.frames import last_per_key
from feedlake.operators.gold import is_active
from feedlake.operators.validation import is_dropped, rejected_rows, valid_rows
from feedlake.sinks.scratch import stage
from feedlake.sinks.table import Table
from feedlake.sinks.warehouse import Warehouse
from feedlake.sources.current import read_current_rows
from feedlake.sources.tables import stream_table
from feedlake.streaming.resends import append_unseen
from feedlake.streaming.runner import start_aggregate_loads, start_cached_loads

# Patents first listed in or before this release do not trigger alerts.
BASELINE_RELEASE = date(2025, 9, 1)


def silver_patents(warehouse: Warehouse) -> Table:
    """Return the silver table of valid, cleaned patent lines, partitioned by release date."""
    return warehouse.silver(PATENTS, partition_by=["release_date"])


def new_patent_alerts(warehouse: Warehouse) -> Table:
    """Return the table of current alerts for new patents."""
    return warehouse.table("gold", "new_patent_alerts", key=PATENT_KEY)


def start_silver_patents(
    lines: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append cleaned valid lines to silver and raw invalid lines to quarantine, deduplicating both."""

    def load_batch(batch: DataFrame, load_id: str) -> None:
        valid_lines = clean(
            PATENTS, valid_rows(PATENTS, batch), keep=["line_id", "release_date"]
        )
        warehouse.write_together(
            [
                partial(append_unseen, silver_patents(warehouse), valid_lines, load_id),
                partial(
                    append_unseen,
                    warehouse.quarantine(PATENTS),
                    rejected_rows(PATENTS, batch),
                    load_id,
                ),
            ]
        )

    return start_cached_loads(
        lines.filter(~is_dropped(PATENTS)),
        warehouse,
        "silver_patents",
        load_batch,
        every,
    )


def start_new_patent_alerts(
    lines: DataFrame,
    products: DataFrame,
    warehouse: Warehouse,
    baseline: date = BASELINE_RELEASE,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain alerts for patents first listed after ``baseline`` on active products in the cleaned ``products``.

    The state for each patent key is its earliest release date and landing time. A late line that changes these updates
    or retracts the alert.
    """
    active_products = products.filter(is_active()).select(
        *PRODUCT_KEY, "line_id", "trade_name", "applicant_short"
    )
    product_names = stage(
        last_per_key(active_products, PRODUCT_KEY, ["line_id"]).drop("line_id")
    )
    alerts_table = new_patent_alerts(warehouse)

    def load_batch(batch: DataFrame, load_id: str) -> None:
        new_patents = batch.filter(col("first_release") > baseline).join(
            product_names, PRODUCT_KEY
        )
        alerts_table.merge(new_patents, load_id, replacing=batch)

    first_seen = (
        clean(PATENTS, valid_rows(PATENTS, lines), keep=["release_date", "landed_at"])
        .filter(col("patent_number") != "")
        .groupBy(PATENT_KEY)
        .agg(
            F.min("release_date").alias("first_release"),
            F.min("landed_at").alias("first_landed_at"),
        )
    )
    return start_aggregate_loads(
        first_seen, warehouse, "new_patent_alerts", load_batch, every
    )


def stream_silver_patents(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream all historical patent lines into silver and return the deduplicated valid lines with release dates."""
    warehouse = Warehouse.at(spark, target)
    start_silver_patents(
        stream_table(spark, data_dir, PATENTS.past_table), warehouse
    ).awaitTermination()
    return silver_patents(warehouse).read()


def stream_new_patent_alerts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream all historical patent lines and return the resulting alerts for new patents on current products."""
    warehouse = Warehouse.at(spark, target)
    products = read_current_rows(spark, data_dir, PRODUCTS, keep=["line_id"])
    start_new_patent_alerts(
        stream_table(spark, data_dir, PATENTS.past_table), products, warehouse
    ).awaitTermination()
    return new_patent_alerts(warehouse).read()
