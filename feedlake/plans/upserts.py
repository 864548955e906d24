"""Upsert releases into keyed silver tables instead of overwriting them with the latest listing.

A release is a full snapshot that touches nearly every key, so all pending releases are merged in one table rewrite.
The table records a signature of each release's lines, and a release with late-arriving lines is reapplied.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    equal_null,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    sort_array,
    struct,
    when,
)

from feedlake.functions.text import null_if_empty
from feedlake.layout import (
    EXCLUSIVITY,
    EXCLUSIVITY_KEY,
    PATENT_KEY,
    PATENTS,
    PRODUCTS,
    RecordType,
)
from feedlake.operators.cleaning import clean, silver_column_names, with_product_ids
from feedlake.operators.frames import last_per_key, repartition_unless_skewed
from feedlake.operators.releases import (
    latest_release,
    loaded_signatures,
    filter_by_release,
    release_signatures,
)
from feedlake.operators.validation import is_invalid, rejected_rows, valid_rows
from feedlake.sinks.table import ZSTD_WRITE_OPTIONS, Table, new_load_id
from feedlake.sinks.warehouse import Warehouse
from feedlake.sources.tables import read_table

# Arguments: the cleaned rows of the pending releases, the existing rows (if any), and the latest release across both.
MergeFn = Callable[[DataFrame, DataFrame | None, date | None], DataFrame]


def upsert_products(lines: DataFrame, warehouse: Warehouse) -> None:
    """Upsert new or changed product releases by record ID. ``lines`` must contain complete releases.

    Each ID keeps the row from its latest release and line, so releases can be applied in any order.
    """

    def merge_releases(
        updates_df: DataFrame, existing_df: DataFrame | None, _latest_date: date | None
    ) -> DataFrame:
        # record_id is a hash of the much shorter source_id, so shuffle on source_id and recompute it afterwards.
        merged_df = _upsert(
            existing_df,
            _latest_listed_per_key(updates_df.drop("record_id"), ["source_id"]),
            ["source_id"],
        )
        value_cols = [
            name for name in silver_column_names(PRODUCTS) if name != "record_id"
        ]
        return with_product_ids(merged_df).select(
            "record_id", *value_cols, "first_release", "last_release"
        )

    _apply_releases(PRODUCTS, lines, warehouse, merge_releases)


def merge_patents(lines: DataFrame, warehouse: Warehouse) -> None:
    """Merge new or changed patent releases by product and patent. ``lines`` must contain complete releases.

    Keys missing from the latest release are soft-deleted by setting ``is_listed`` to false.
    """

    def merge_releases(
        updates_df: DataFrame, existing_df: DataFrame | None, latest_date: date | None
    ) -> DataFrame:
        code = null_if_empty(col("patent_use_code"))
        uses = collect_set(
            when(isnotnull(code), struct("release_date", code.alias("code")))
        )
        latest_uses = F.filter(
            "uses", lambda use: use["release_date"] == col("last_release")
        )
        listings = _latest_listed_per_key(updates_df, PATENT_KEY, uses=uses).withColumn(
            "use_codes", sort_array(latest_uses["code"])
        )
        listings = listings.drop("uses", "patent_use_code")
        return _upsert(existing_df, listings, PATENT_KEY).withColumn(
            "is_listed", col("last_release") == lit(latest_date)
        )

    _apply_releases(PATENTS, lines, warehouse, merge_releases)


def _latest_listed_per_key(
    df: DataFrame, key_cols: list[str], **aggregates: Column
) -> DataFrame:
    """Return the latest row per key by release and line, with ``first_release``, ``last_release`` and ``aggregates``."""
    order_cols = ["release_date", "line_id"]
    latest_df = last_per_key(
        repartition_unless_skewed(df, key_cols),
        key_cols,
        order_cols,
        earliest=F.min("release_date"),
        **aggregates,
    )
    release_range = {
        "first_release": col("earliest"),
        "last_release": col("release_date"),
    }
    return latest_df.withColumns(release_range).drop("earliest", *order_cols)


def _upsert(
    existing_df: DataFrame | None, updates_df: DataFrame, key_cols: list[str]
) -> DataFrame:
    """Upsert by key, keeping the row with the later ``last_release`` and the earlier ``first_release`` of the two.

    Updates take precedence on ties, because a reapplied release may include late-arriving lines.
    """
    if existing_df is None:
        return updates_df
    is_update_latest = col("new.last_release") == greatest(
        "new.last_release", "old.last_release"
    )
    merged_cols = {
        name: when(is_update_latest, col(f"new.{name}")).otherwise(col(f"old.{name}"))
        for name in updates_df.columns
        if name not in key_cols
    }
    merged_cols["first_release"] = least("new.first_release", "old.first_release")
    joined_df = updates_df.alias("new").join(existing_df.alias("old"), key_cols, "full")
    return joined_df.select(
        *key_cols, *(expr.alias(name) for name, expr in merged_cols.items())
    )


def _apply_releases(
    record_type: RecordType, lines: DataFrame, warehouse: Warehouse, merge_fn: MergeFn
) -> None:
    """Quarantine the invalid rows of pending releases, then merge the valid rows in one write.

    The write is recorded under each release's load ID. If an interruption leaves an ID unrecorded, that release is
    reapplied, which is idempotent.
    """
    silver = warehouse.silver(record_type, write_options=ZSTD_WRITE_OPTIONS)
    quarantine = warehouse.quarantine(record_type, key=["release_date"])
    loaded = loaded_signatures(silver.load_ids())
    pending = {
        release: signature
        for release, signature in release_signatures(lines).items()
        if signature != loaded.get(release)
    }
    lines = lines.filter(col("release_date").isin(list(pending)))
    if pending or not quarantine.exists():
        quarantine.merge(
            rejected_rows(record_type, lines.filter(is_invalid(record_type)))
        )

    cleaned_df = clean(
        record_type, valid_rows(record_type, lines), keep=["line_id", "release_date"]
    )
    if pending:
        # Commit the latest release's ID with the rows, since later loads use it to determine which keys are listed.
        *earlier_ids, latest_id = (
            signature.load_id(release) for release, signature in pending.items()
        )
        silver.replace(
            merge_fn(
                cleaned_df,
                silver.read() if silver.exists() else None,
                max(loaded | pending),
            ),
            latest_id,
        )
        for load_id in earlier_ids:
            silver.also_name(load_id)
    elif not silver.exists():
        silver.replace(merge_fn(cleaned_df, None, None))


def exclusivity_end_dates(raw_df: DataFrame) -> DataFrame:
    """Return one row per product and exclusivity, with its latest end date."""
    cleaned_df = clean(EXCLUSIVITY, valid_rows(EXCLUSIVITY, raw_df))
    return cleaned_df.groupBy(EXCLUSIVITY_KEY).agg(
        F.max("exclusivity_end_date").alias("exclusivity_end_date")
    )


def exclusivity_actions(warehouse: Warehouse) -> Table:
    """Return the control table that records the action applied to each key by each sync."""
    return warehouse.table("control", "exclusivity_actions")


def sync_exclusivity(
    raw_df: DataFrame, warehouse: Warehouse, run_id: str | None = None
) -> DataFrame:
    """Sync silver exclusivities to the listing in ``raw_df`` in one write and return the logged action per key.

    Actions are logged only after they are applied. If the last sync was interrupted between applying and logging,
    its actions are logged first.
    """
    _log_last_sync(warehouse)
    run_id = run_id or new_load_id()
    silver = warehouse.silver(EXCLUSIVITY, EXCLUSIVITY_KEY)
    plan_table = _planned_actions_table(warehouse)
    source_df = exclusivity_end_dates(raw_df)
    old_df, new_df = (
        df.withColumnRenamed("exclusivity_end_date", f"{side}_end_date").withColumn(
            f"in_{side}", lit(True)
        )
        for side, df in (
            ("old", silver.read() if silver.exists() else source_df.limit(0)),
            ("new", source_df),
        )
    )
    action = (
        when(isnull("in_old"), "insert")
        .when(isnull("in_new"), "delete")
        .when(equal_null("old_end_date", "new_end_date"), "keep")
        .otherwise("update")
    )
    joined_df = old_df.join(new_df, EXCLUSIVITY_KEY, "full")
    plan_table.replace(
        joined_df.select(
            *EXCLUSIVITY_KEY, action.alias("action"), "old_end_date", "new_end_date"
        ),
        run_id,
    )

    retained_df = plan_table.read_load(run_id).filter(col("action") != "delete")
    silver.replace(
        retained_df.select(
            *EXCLUSIVITY_KEY, col("new_end_date").alias("exclusivity_end_date")
        ),
        run_id,
    )
    _log_last_sync(warehouse)
    return exclusivity_actions(warehouse).read_load(run_id)


def _planned_actions_table(warehouse: Warehouse) -> Table:
    return warehouse.table("control", "planned_exclusivity_actions")


def _log_last_sync(warehouse: Warehouse) -> None:
    plan_table = _planned_actions_table(warehouse)
    run_id = next(iter(plan_table.load_ids()), None)
    if run_id and warehouse.silver(EXCLUSIVITY).has_load(run_id):
        exclusivity_actions(warehouse).append(plan_table.read(), run_id)


def silver_products_upsert(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert all past releases and return the latest row and release range of every record ID ever seen."""
    warehouse = Warehouse.at(spark, target)
    upsert_products(read_table(spark, data_dir, PRODUCTS.past_table), warehouse)
    return (
        warehouse.silver(PRODUCTS)
        .read()
        .select(*silver_column_names(PRODUCTS), "first_release", "last_release")
    )


def silver_patents_merge(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge all past releases and return every patent listing ever seen, flagging those that are still listed."""
    warehouse = Warehouse.at(spark, target)
    merge_patents(read_table(spark, data_dir, PATENTS.past_table), warehouse)
    columns = [
        name for name in silver_column_names(PATENTS) if name != "patent_use_code"
    ]
    return (
        warehouse.silver(PATENTS)
        .read()
        .select(*columns, "use_codes", "first_release", "last_release", "is_listed")
    )


def silver_exclusivity_sync(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Sync silver exclusivities to the current listing and return the action log.

    If the silver table is missing, initialize it from the latest past release first.
    """
    warehouse = Warehouse.at(spark, target)
    silver = warehouse.silver(EXCLUSIVITY, EXCLUSIVITY_KEY)
    if not silver.exists():
        past = read_table(spark, data_dir, EXCLUSIVITY.past_table)
        silver.replace(
            exclusivity_end_dates(filter_by_release(past, latest_release(past)))
        )
    return sync_exclusivity(
        read_table(spark, data_dir, EXCLUSIVITY.raw_table), warehouse
    )
