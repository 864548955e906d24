"""Update the stored history with late-arriving lines for releases that were already loaded."""

from collections import Counter
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, zeroifnull

from feedlake.layout import PATENTS, PRODUCTS, Listing
from feedlake.operators.frames import union_by_name
from feedlake.plans.gold_releases import (
    backfill_gold,
    backfilled_releases,
    read_gold_by_release,
)
from feedlake.plans.upserts import merge_patents, upsert_products
from feedlake.sinks.warehouse import Warehouse

_COUNTS = [
    f"{table}_{phase}"
    for table in ("products", "patents", "gold")
    for phase in ("before", "after")
]


def catch_up(history: Listing, warehouse: Warehouse) -> DataFrame:
    """Load releases that are new or have late-arriving lines into silver products, silver patents and gold by release.

    Returns each release's ``new_lines`` and its row counts in the three tables before and after the load. Silver rows
    are attributed to their ``last_release``.
    """
    rows_before = _snapshot_stored_rows(warehouse, "before")
    lines_before = _stored_line_counts(warehouse)
    loads = (
        (upsert_products, history.products),
        (merge_patents, history.patents),
        (backfill_gold, history),
    )
    warehouse.write_together(partial(load, source, warehouse) for load, source in loads)

    new_lines = [
        (release, count - lines_before[release])
        for release, count in _stored_line_counts(warehouse).items()
    ]
    releases = warehouse.spark.createDataFrame(
        new_lines, "release_date date, new_lines bigint"
    )
    counts = (count_if(col("counted_as") == name).alias(name) for name in _COUNTS)
    combined = union_by_name(
        [releases, rows_before, _snapshot_stored_rows(warehouse, "after")]
    )
    return combined.groupBy("release_date").agg(
        zeroifnull(F.sum("new_lines")).alias("new_lines"), *counts
    )


def _stored_line_counts(warehouse: Warehouse) -> Counter:
    return Counter(
        {
            release: signature.lines
            for release, signature in backfilled_releases(warehouse).items()
        }
    )


def _snapshot_stored_rows(warehouse: Warehouse, phase: str) -> DataFrame:
    """Snapshot the release date of each stored row, tagged with its table and ``phase`` in ``counted_as``."""
    tables = {"gold": read_gold_by_release(warehouse)}
    for silver in (warehouse.silver(PRODUCTS), warehouse.silver(PATENTS)):
        if silver.exists():
            tables[silver.name] = silver.read().withColumnRenamed(
                "last_release", "release_date"
            )
    return union_by_name(
        df.select("release_date", lit(f"{name}_{phase}").alias("counted_as"))
        for name, df in tables.items()
    )
