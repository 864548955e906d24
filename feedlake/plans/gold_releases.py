"""Backfill one gold partition per past release, and incrementally update gold for changed products."""

import math
from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    equal_null,
    isnotnull,
    isnull,
    lit,
    when,
    xxhash64,
)

from feedlake.layout import RECORD_TYPES, PRODUCT_KEY, Listing
from feedlake.operators.cleaning import with_product_ids
from feedlake.operators.frames import union_by_name, deduplicate
from feedlake.operators.gold import GOLD_SCHEMA, build_gold, is_active, search_text
from feedlake.operators.joins import hint_semi_join_keys, pinned_if_few
from feedlake.operators.releases import (
    ReleaseSignature,
    latest_release,
    loaded_signatures,
    release_listing,
    release_signatures,
)
from feedlake.sinks.scratch import staged
from feedlake.sinks.table import ZSTD_WRITE_OPTIONS, Table, new_load_id
from feedlake.sinks.warehouse import Warehouse
from feedlake.sources.current import read_current_listing
from feedlake.sources.tables import read_past_listing

_GOLD_BY_RELEASE_PATH = ("gold", "by_release")

# Target gold rows per diff task. Products with more than 5% of this count are salted across all tasks.
COMPARED_ROWS = 150_000

# Cap rows per file: gold compresses so well that a task would otherwise read millions of rows in one split.
_REBUILT_LAYOUT = {"write_options": {"maxRecordsPerFile": "50000"}}


def backfill_gold(
    past: Listing, warehouse: Warehouse, again: Collection[date] = ()
) -> None:
    """Build the gold partition of each release that has none, has late-arriving lines or is listed in ``again``."""

    def write_partition(release: date, signature: ReleaseSignature) -> None:
        release_df = _build_release_gold(past, release).select(
            lit(release).alias("release_date"), "*"
        )
        warehouse.release_slice(
            *_GOLD_BY_RELEASE_PATH, release, write_options=ZSTD_WRITE_OPTIONS
        ).replace(release_df, signature.load_id(release))

    backfilled = backfilled_releases(warehouse)
    warehouse.write_together(
        partial(write_partition, release, signature)
        for release, signature in release_signatures(*past).items()
        if signature != backfilled.get(release) or release in again
    )


def _build_release_gold(past: Listing, release: date) -> DataFrame:
    """Build gold for one release, computing derived columns after the join to keep them out of the shuffle."""
    gold = build_gold(release_listing(past, release), drop_copies=True)
    return with_product_ids(gold).withColumn("search_vector_text", search_text())


def backfilled_releases(warehouse: Warehouse) -> dict[date, ReleaseSignature]:
    """Map each release that has a gold partition to the signature of its source lines."""
    return loaded_signatures(
        load_id
        for partition in warehouse.release_slices(*_GOLD_BY_RELEASE_PATH)
        for load_id in partition.load_ids()
    )


def read_gold_by_release(warehouse: Warehouse) -> DataFrame:
    """Read all completed gold release partitions as one DataFrame."""
    return warehouse.read_release_slices(
        *_GOLD_BY_RELEASE_PATH, f"release_date date, {GOLD_SCHEMA}"
    )


def product_fingerprints(listing: Listing, drop_copies: bool = False) -> DataFrame:
    """Fingerprint each product by summing the 64-bit hashes of the cleaned rows used to build its gold rows.

    A sum is order-independent, counts duplicates, and partially aggregates a skewed product to one row per task.
    """
    gold_inputs = listing._replace(
        products=listing.products.filter(is_active()).drop("source_id", "record_id")
    )
    hashed_dfs = []
    for record_type, df in zip(RECORD_TYPES, gold_inputs):
        # xxhash64 skips nulls, so include a null indicator for each column.
        hash_inputs = [
            expr
            for name in df.drop("line_id").columns
            for expr in (isnull(name), col(name))
        ]
        hashed_df = df.select(
            "line_id",
            *PRODUCT_KEY,
            xxhash64(lit(record_type.name), *hash_inputs).alias("hash"),
        )
        hashed_dfs.append(
            deduplicate(hashed_df, ["line_id"]) if drop_copies else hashed_df
        )
    return (
        union_by_name(hashed_dfs)
        .groupBy(PRODUCT_KEY)
        .agg(F.sum(col("hash").cast("decimal(28)")).alias("fingerprint"))
    )


def _fingerprints_table(warehouse: Warehouse) -> Table:
    return warehouse.table("control", "product_fingerprints", key=PRODUCT_KEY)


def write_gold(
    listing: Listing, warehouse: Warehouse, drop_copies: bool = False
) -> None:
    """Overwrite gold from a cleaned listing and store the baseline fingerprints for ``update_gold``."""
    warehouse.write_together(
        [
            lambda: warehouse.gold(PRODUCT_KEY).replace(
                build_gold(listing, drop_copies=drop_copies)
            ),
            lambda: _fingerprints_table(warehouse).replace(
                product_fingerprints(listing, drop_copies)
            ),
        ]
    )


def row_changes(warehouse: Warehouse) -> Table:
    """Return the gold change log: each update's distinct changed rows, with the count delta in ``copies_change``."""
    return warehouse.table("gold", "row_changes")


def update_gold(listing: Listing, warehouse: Warehouse) -> DataFrame:
    """Incrementally update gold from a cleaned listing, rebuilding only products whose fingerprint changed.

    Return this update's ``row_changes``. If the last update was interrupted after writing gold, complete it first.
    """
    _finish_last_update(warehouse)
    run_id = new_load_id()
    affected_table = _affected_products_table(warehouse)
    stored_fingerprints = (
        _fingerprints_table(warehouse)
        .read()
        .withColumnRenamed("fingerprint", "stored_fingerprint")
    )
    joined_df = product_fingerprints(listing).join(
        stored_fingerprints, PRODUCT_KEY, "full"
    )
    affected_table.replace(
        joined_df.filter(~equal_null("fingerprint", "stored_fingerprint")).drop(
            "stored_fingerprint"
        ),
        run_id,
    )

    affected_df = affected_table.read_load(run_id)
    product_keys = hint_semi_join_keys(affected_df.select(PRODUCT_KEY))
    gold = warehouse.gold(PRODUCT_KEY)
    changed_listing = Listing(
        *(_filter_by_product_keys(df, product_keys) for df in listing)
    )
    with staged(
        warehouse.spark, build_gold(changed_listing), **_REBUILT_LAYOUT
    ) as rebuilt_df:
        _planned_changes_table(warehouse).replace(
            _diff_gold_rows(gold.read(), product_keys, rebuilt_df), run_id
        )
        gold.merge(rebuilt_df, run_id, replacing=affected_df)
    _finish_last_update(warehouse)
    return row_changes(warehouse).read_load(run_id)


def _affected_products_table(warehouse: Warehouse) -> Table:
    return warehouse.table("control", "affected_products")


def _planned_changes_table(warehouse: Warehouse) -> Table:
    return warehouse.table("control", "planned_row_changes")


def _finish_last_update(warehouse: Warehouse) -> None:
    """Publish the last update's row changes and fingerprints if it committed to gold, using only stored tables."""
    gold = warehouse.gold()
    fingerprints = _fingerprints_table(warehouse)
    affected_table = _affected_products_table(warehouse)
    run_id = next(iter(affected_table.load_ids()), None)
    if run_id and gold.has_load(run_id) and not fingerprints.has_load(run_id):
        affected_df = affected_table.read()
        row_changes(warehouse).append(_planned_changes_table(warehouse).read(), run_id)
        fingerprints.merge(
            affected_df.dropna(subset="fingerprint"), run_id, replacing=affected_df
        )


def _filter_by_product_keys(df: DataFrame, product_keys: DataFrame) -> DataFrame:
    return df.join(product_keys, PRODUCT_KEY, "left_semi").select(df.columns)


def _diff_gold_rows(
    existing_df: DataFrame, product_keys: DataFrame, rebuilt_df: DataFrame
) -> DataFrame:
    """Return the count delta of each row that differs between ``existing_df`` and ``rebuilt_df`` for ``product_keys``.

    Nearly all rows on each side are distinct, so map-side aggregation would only hold whole splits in memory.
    Instead, repartition first, scaling the partition count with the row count. A product's rows compress well
    together, so only skewed products are salted.
    """
    products = union_by_name([existing_df, rebuilt_df]).select(PRODUCT_KEY)
    num_partitions = max(
        math.ceil(products.count() / COMPARED_ROWS),
        existing_df.sparkSession.sparkContext.defaultParallelism,
    )
    skewed_keys = pinned_if_few(
        products.groupBy(PRODUCT_KEY).count().filter(col("count") > COMPARED_ROWS // 20)
    )
    salt = when(isnotnull("count"), xxhash64(*rebuilt_df.columns))
    signed_df = union_by_name(
        [
            _filter_by_product_keys(existing_df, product_keys).withColumn(
                "sign", lit(-1)
            ),
            rebuilt_df.withColumn("sign", lit(1)),
        ]
    )
    salted_df = (
        signed_df.join(skewed_keys, PRODUCT_KEY, "left")
        .withColumn("lane", salt)
        .repartition(num_partitions, *PRODUCT_KEY, "lane")
    )
    deltas = salted_df.groupBy(*rebuilt_df.columns, "lane").agg(
        F.sum("sign").alias("copies_change")
    )
    return deltas.filter(col("copies_change") != 0).drop("lane")


def gold_backfill_by_release(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Store and return a gold snapshot of every past release for point-in-time queries."""
    warehouse = Warehouse.at(spark, target)
    backfill_gold(read_past_listing(spark, data_dir), warehouse)
    return read_gold_by_release(warehouse)


def gold_incremental_refresh(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Update gold to the current release and return the row changes.

    If gold or its fingerprints are missing, initialize both from the latest past release first.
    """
    warehouse = Warehouse.at(spark, target)
    if not (warehouse.gold().exists() and _fingerprints_table(warehouse).exists()):
        past = read_past_listing(spark, data_dir)
        write_gold(
            release_listing(past, latest_release(past.products)),
            warehouse,
            drop_copies=True,
        )
    return update_gold(read_current_listing(spark, data_dir), warehouse)
