"""Track product state from a stream of release lines that may be late, out of order or duplicated."""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    get,
    inline,
    size,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from feedlake.layout import PRODUCT_KEY, PRODUCTS
from feedlake.operators.cleaning import clean, silver_column_names
from feedlake.operators.frames import last_per_key
from feedlake.operators.gold import is_active
from feedlake.sinks.table import Table
from feedlake.sinks.warehouse import Warehouse
from feedlake.sources.tables import stream_table
from feedlake.streaming.runner import start_aggregate_loads

_PRODUCT_RELEASE_KEY = [*PRODUCT_KEY, "release_date"]

# Maximum number of Arrow batches (10,000 rows each by default) that a task deduplicates at a time.
_MAX_BUFFERED_BATCHES = 50


def current_products(warehouse: Warehouse) -> Table:
    """Return the table holding the latest known state of each product."""
    return warehouse.table("silver", "current_products", key=PRODUCT_KEY)


def status_alerts(warehouse: Warehouse) -> Table:
    """Return the table of current alerts for product status changes."""
    return warehouse.table("gold", "status_alerts", key=PRODUCT_KEY)


def start_current_products(
    lines: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert each product's line from its latest release. The state holds that line and the product's release dates."""
    cleaned = clean(PRODUCTS, lines, keep=["release_date", "line_id"])
    release_count = size(collect_set("release_date"))
    latest = last_per_key(
        cleaned, PRODUCT_KEY, ["release_date", "line_id"], releases_seen=release_count
    )
    updates = latest.select(
        *silver_column_names(PRODUCTS), "release_date", "releases_seen"
    )
    return start_aggregate_loads(
        updates, warehouse, "current_products", current_products(warehouse).merge, every
    )


def start_status_alerts(
    lines: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain alerts for products that are discontinued or return to the market.

    A late line can change any part of a product's history, so the state holds its status in every release. Alerts for
    the products in each micro-batch are recomputed from that state alone.
    """

    def load_batch(products: DataFrame, load_id: str) -> None:
        status_alerts(warehouse).merge(
            _build_alerts(products), load_id, replacing=products
        )

    df = clean(PRODUCTS, lines, keep=["release_date", "line_id"])
    df = df.select(
        *_PRODUCT_RELEASE_KEY,
        "line_id",
        is_active().alias("is_on_sale"),
        "trade_name",
        "applicant_short",
    )
    status_history = collect_set(struct(*df.drop(*PRODUCT_KEY).columns)).alias(
        "standings"
    )
    products = (
        _deduplicate_within_partitions(df).groupBy(PRODUCT_KEY).agg(status_history)
    )
    return start_aggregate_loads(
        products, warehouse, "status_alerts", load_batch, every
    )


def _deduplicate_within_partitions(df: DataFrame) -> DataFrame:
    """Keep the last line per product and release within each partition to limit state size for hot keys.

    A streaming query in update mode supports only one aggregation, so this cannot be a second one.
    """

    def keep_last(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while buffered_batches := list(islice(batches, _MAX_BUFFERED_BATCHES)):
            lines = pa.Table.from_batches(buffered_batches).sort_by("line_id")
            indexed_lines = lines.append_column(
                "place", pa.array(np.arange(len(lines)))
            )
            last_indices = indexed_lines.group_by(_PRODUCT_RELEASE_KEY).aggregate(
                [("place", "max")]
            )
            yield from lines.take(last_indices["place_max"]).to_batches()

    return df.mapInArrow(keep_last, df.schema)


def _build_alerts(products: DataFrame) -> DataFrame:
    def is_last_in_release(line: Column, index: Column) -> Column:
        return ~line["release_date"].eqNullSafe(
            get("standings", index + 1)["release_date"]
        )

    def pair_with_previous(line: Column, index: Column) -> Column:
        return struct(line.alias("now"), get("last_lines", index - 1).alias("before"))

    return (
        products.withColumn("standings", sort_array("standings"))
        .withColumn("last_lines", F.filter("standings", is_last_in_release))
        .select(*PRODUCT_KEY, inline(transform("last_lines", pair_with_previous)))
        .filter(col("now.is_on_sale") != col("before.is_on_sale"))
        .select(
            *PRODUCT_KEY,
            "now.release_date",
            col("before.release_date").alias("previous_release"),
            when(col("now.is_on_sale"), "returned")
            .otherwise("discontinued")
            .alias("alert"),
            "now.trade_name",
            "now.applicant_short",
        )
    )


def stream_current_products(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream all historical product lines and return the latest known state of every product seen."""
    warehouse = Warehouse.at(spark, target)
    start_current_products(
        stream_table(spark, data_dir, PRODUCTS.past_table), warehouse
    ).awaitTermination()
    return current_products(warehouse).read()


def stream_status_alerts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream all historical product lines and return the current discontinuation and return-to-market alerts."""
    warehouse = Warehouse.at(spark, target)
    start_status_alerts(
        stream_table(spark, data_dir, PRODUCTS.past_table), warehouse
    ).awaitTermination()
    return status_alerts(warehouse).read()
