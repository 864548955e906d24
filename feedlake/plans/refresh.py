"""End-to-end pipeline: load archives through bronze, silver and gold so each feed serves its latest valid listing.

All archives in a run are processed as one batch. Loading them sequentially would leave each feed with the rows of its
last accepted archive, so only that archive is written to silver and gold. Feeds without one are left unchanged.

Every write uses the run ID as its load ID, so the tables themselves track progress. Rerunning with the same ID
performs only the missing writes.
"""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from feedlake.layout import RECORD_TYPES, RecordType, Listing
from feedlake.operators.audit import audit_archives
from feedlake.operators.bronze import bronze_rows
from feedlake.operators.cleaning import clean
from feedlake.operators.frames import last_per_key, union_by_name
from feedlake.operators.gold import ROW_COUNTS, build_gold
from feedlake.operators.joins import pinned_if_few
from feedlake.operators.outcomes import LOADED, archive_outcomes
from feedlake.plans.deliveries import log_unreadable
from feedlake.sinks.scratch import staged
from feedlake.sinks.storage import Location
from feedlake.sinks.table import Table, new_load_id
from feedlake.sinks.warehouse import Warehouse
from feedlake.sources.archives import MEMBER_LAYOUT
from feedlake.sources.delimited import raw_rows
from feedlake.sources.folders import read_file_folder
from feedlake.sources.runs import archive_contents, delivery_contents
from feedlake.sources.tables import read_table

logger = logging.getLogger(__name__)

LAYERS = ("bronze", "silver", "gold")
FEED_KEY = ["feed_id"]
ORIGIN = ["feed_id", "archive_id"]
_ARCHIVE_ORDER = ["fetched_at", "archive_id"]

# A run stages its listing lines here until it finishes. The folder suffix records whether the run is guarded.
_UNFINISHED_RUNS = "landing/unfinished_runs"
_GUARDED, _PLAIN = "guarded", "plain"


@dataclass(frozen=True)
class RefreshReport:
    """Result of a refresh run, with one ``outcomes`` row per archive."""

    run_id: str
    outcomes: DataFrame

    @property
    def failed(self) -> DataFrame:
        """The archives that were broken, had no product file or held an invalid row."""
        return self.outcomes.filter(col("outcome") != LOADED)

    def failure_counts(self) -> dict[str, int]:
        """Return the number of failed archives for each failure reason that occurred."""
        return dict(sorted(self.failed.groupBy("outcome").count().collect()))


def run_log(warehouse: Warehouse) -> Table:
    """Return the control table that records each archive's outcome per run."""
    return warehouse.table("control", "run_log")


def audit_log(warehouse: Warehouse) -> Table:
    """Return the table that records whether each valid archive in a guarded run was published or blocked, and why."""
    return warehouse.table("control", "audit_log")


def live_archives(warehouse: Warehouse) -> Table:
    """Return the table that maps each feed to the archive served in gold. A run writes this table last."""
    return warehouse.table("control", "live_archives", key=FEED_KEY)


def refresh(
    archives: DataFrame,
    warehouse: Warehouse,
    run_id: str | None = None,
    stop_after: str = "gold",
    guarded: bool = False,
) -> RefreshReport:
    """Load landed ``archives`` into ``warehouse``, layer by layer up to ``stop_after``.

    Invalid archives are reported without failing the run; any other error is raised. A ``guarded`` run also blocks a
    valid archive from silver and gold if it would reduce its feed's row count in a table by more than half.
    """
    return _run(archive_contents(archives), warehouse, run_id, stop_after, guarded)


def refresh_deliveries(
    files: DataFrame,
    warehouse: Warehouse,
    run_id: str | None = None,
    stop_after: str = "gold",
    guarded: bool = False,
) -> RefreshReport:
    """Like ``refresh`` for landed files. Each delivery is stored and reported with its ID as the ``archive_id``."""
    run_id = run_id or new_load_id()
    log_unreadable(files, warehouse, run_id)
    return _run(delivery_contents(files), warehouse, run_id, stop_after, guarded)


def refresh_folder(
    folder: str, warehouse: Warehouse, run_id: str | None = None, guarded: bool = False
) -> RefreshReport:
    """Run the full pipeline on a ``folder`` of unpacked text files. Unreadable files are logged and skipped."""
    return refresh_deliveries(
        read_file_folder(warehouse.spark, folder), warehouse, run_id, guarded=guarded
    )


def resume(warehouse: Warehouse) -> list[RefreshReport]:
    """Resume every unfinished run from its staged data.

    A run interrupted during unpacking has no staged data and must be restarted with ``refresh``.
    """
    staged_runs = (
        (table, run_id)
        for table in _staged_content_tables(warehouse)
        for run_id in table.load_ids()
    )
    unfinished = [
        (table, run_id)
        for table, run_id in staged_runs
        if not live_archives(warehouse).has_load(run_id)
    ]
    return [
        _load_layers(table, warehouse, run_id, LAYERS) for table, run_id in unfinished
    ]


def check_archives(archives: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return each archive's expected outcome and append it to the dry-run log, without modifying any layer."""
    run_id = new_load_id()
    log = warehouse.table("control", "dry_run_log")
    with staged(
        warehouse.spark, archive_contents(archives), **MEMBER_LAYOUT
    ) as contents:
        log.append(
            archive_outcomes(contents, count_gold=True).withColumn(
                "run_id", lit(run_id)
            ),
            run_id,
        )
    return log.read_load(run_id)


def _run(
    contents: DataFrame,
    warehouse: Warehouse,
    run_id: str | None,
    stop_after: str,
    guarded: bool,
) -> RefreshReport:
    if stop_after not in LAYERS:
        raise ValueError(f"stop_after must be one of {LAYERS}, not {stop_after!r}")
    run_id, layers = run_id or new_load_id(), LAYERS[: LAYERS.index(stop_after) + 1]
    if live_archives(warehouse).has_load(run_id):
        return RefreshReport(run_id, run_log(warehouse).read_load(run_id))
    if staging_table := next(
        (
            table
            for table in _staged_content_tables(warehouse)
            if table.has_load(run_id)
        ),
        None,
    ):
        return _load_layers(staging_table, warehouse, run_id, layers)

    staging_path = f"{warehouse.location}/{_UNFINISHED_RUNS}/{new_load_id()}-{_GUARDED if guarded else _PLAIN}"
    folder = Location(warehouse.spark, staging_path).create_temporary_folder(
        outlives_application=True
    )
    staging_table = Table(warehouse.spark, staging_path, **MEMBER_LAYOUT)
    staging_table.replace(contents, run_id)
    report = _load_layers(staging_table, warehouse, run_id, layers)
    if layers == LAYERS:
        folder.remove()
    return report


def _staged_content_tables(warehouse: Warehouse) -> list[Table]:
    folders = Location(
        warehouse.spark, f"{warehouse.location}/{_UNFINISHED_RUNS}/*"
    ).matches()
    return [Table(warehouse.spark, folder) for folder in folders]


def _load_layers(
    staging_table: Table, warehouse: Warehouse, run_id: str, layers: tuple[str, ...]
) -> RefreshReport:
    contents = staging_table.read()
    log = run_log(warehouse)
    claims = warehouse.table("control", "claimed_archives", key=FEED_KEY)

    def append_bronze() -> None:
        warehouse.bronze().append(
            bronze_rows(contents.filter(isnotnull("role")), ORIGIN), run_id
        )

    def validate_and_claim() -> None:
        log.append(archive_outcomes(contents).withColumn("run_id", lit(run_id)), run_id)
        if "silver" in layers:
            accepted = log.read_load(run_id).filter(col("outcome") == LOADED)
            if staging_table.name.endswith(_GUARDED):
                accepted = _audit_accepted_archives(accepted, claims, warehouse, run_id)
            _claim_feeds(accepted, claims, run_id)

    warehouse.write_together([append_bronze, validate_and_claim])
    if "silver" in layers:
        # Re-read the claims so that a resumed run skips feeds that another run has since claimed.
        claimed = claims.read().filter(col("run_id") == run_id)
        chosen = pinned_if_few(claimed.select(ORIGIN))
        warehouse.write_together(
            partial(_replace_silver, kind, contents, chosen, warehouse, run_id)
            for kind in RECORD_TYPES
        )
        if "gold" in layers:
            listing = Listing(
                *(
                    warehouse.silver(kind).read().join(chosen, ORIGIN, "left_semi")
                    for kind in RECORD_TYPES
                )
            )
            warehouse.gold(FEED_KEY).merge(
                build_gold(listing, scope=ORIGIN), run_id, replacing=chosen
            )
            live_archives(warehouse).merge(claimed, run_id)
    return RefreshReport(run_id, log.read_load(run_id))


def _audit_accepted_archives(
    accepted: DataFrame, claims: Table, warehouse: Warehouse, run_id: str
) -> DataFrame:
    """Audit accepted archives, log each decision and return the publishable ones.

    Each feed's currently claimed archive is the initial baseline.
    """
    log = audit_log(warehouse)
    if not log.has_load(run_id):
        baseline_df = claims.read() if claims.exists() else accepted.limit(0)
        combined_df = union_by_name(
            [
                accepted.withColumn("is_new", lit(True)),
                baseline_df.withColumn("is_new", lit(False)),
            ]
        )
        archives = combined_df.groupBy(*ORIGIN, "fetched_at", *ROW_COUNTS).agg(
            bool_or("is_new").alias("is_new"),
            bool_or(~col("is_new")).alias("is_served"),
        )
        decisions = (
            audit_archives(archives).filter("is_new").drop("is_new", "is_served")
        )
        log.append(decisions.withColumn("run_id", lit(run_id)), run_id)
    return log.read_load(run_id).filter("is_published")


def _claim_feeds(accepted: DataFrame, claims: Table, run_id: str) -> None:
    """Upsert each feed's latest accepted archive from this run into ``claims``, unless it already has a newer one."""
    latest_df = last_per_key(
        accepted.select(*FEED_KEY, *_ARCHIVE_ORDER, *ROW_COUNTS, "run_id"),
        FEED_KEY,
        _ARCHIVE_ORDER,
    )
    if claims.exists():
        existing_df = claims.read().select(
            *FEED_KEY, struct(*_ARCHIVE_ORDER).alias("served")
        )
        is_not_older = isnull("served") | (struct(*_ARCHIVE_ORDER) >= col("served"))
        latest_df = (
            latest_df.join(existing_df, FEED_KEY, "left")
            .filter(is_not_older)
            .drop("served")
        )
    claims.merge(latest_df, run_id)


def _replace_silver(
    kind: RecordType,
    contents: DataFrame,
    chosen: DataFrame,
    warehouse: Warehouse,
    run_id: str,
) -> None:
    cleaned_df = clean(
        kind,
        raw_rows(contents.join(chosen, ORIGIN, "left_semi"), [kind]),
        keep=[*ORIGIN, "line_id"],
    )
    warehouse.silver(kind, FEED_KEY).merge(cleaned_df, run_id, replacing=chosen)


def stored_row_counts(warehouse: Warehouse) -> DataFrame:
    """Return the live status and per-table row counts of each archive in the run log."""
    tables = {
        "bronze_rows": warehouse.bronze(),
        **{
            count_col: warehouse.silver(kind)
            for count_col, kind in zip(ROW_COUNTS, RECORD_TYPES)
        },
        "gold_rows": warehouse.gold(),
        "runs": run_log(warehouse),
        "is_live": live_archives(warehouse),
    }
    return (
        union_by_name(
            table.read().select(*ORIGIN, lit(1).alias(count_col))
            for count_col, table in tables.items()
        )
        .groupBy(ORIGIN)
        .agg(*(count(count_col).alias(count_col) for count_col in tables))
        .withColumn("is_live", col("is_live") > 0)
    )


def full_refresh(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Run the full pipeline on all landed archives and return gold: the latest valid listing of each feed."""
    warehouse = Warehouse.at(spark, target)
    report = refresh(read_table(spark, data_dir, "landed_archives"), warehouse)
    if failures := report.failure_counts():
        logger.warning(
            "archives failed: %s; see %s", failures, run_log(warehouse).location
        )
    return warehouse.gold().read()


def refresh_outcomes(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write and return the dry-run log: each archive's expected outcome and row counts per layer."""
    outcomes = check_archives(
        read_table(spark, data_dir, "landed_archives"), Warehouse.at(spark, target)
    )
    return outcomes.drop("fetched_at", "run_id")


def refresh_run_twice(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Run the full pipeline twice and return row counts per feed. Bronze retains both runs, silver and gold one."""
    warehouse = Warehouse.at(spark, target)
    for _ in range(2):
        refresh(read_table(spark, data_dir, "landed_archives"), warehouse)
    return (
        stored_row_counts(warehouse)
        .groupBy(FEED_KEY)
        .agg(
            F.max(when(col("is_live"), col("archive_id"))).alias("live_archive_id"),
            *(
                F.sum(count_col).alias(count_col)
                for count_col in ("bronze_rows", *ROW_COUNTS, "gold_rows")
            ),
        )
    )


def refresh_after_stop(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stop a run before gold, resume it using only stored tables, and return row counts per archive."""
    warehouse = Warehouse.at(spark, target)
    refresh(
        read_table(spark, data_dir, "landed_archives"), warehouse, stop_after="silver"
    )
    resume(warehouse)
    silver_rows = sum(map(col, ROW_COUNTS)).alias("silver_rows")
    return stored_row_counts(warehouse).select(
        "archive_id", "feed_id", "is_live", "bronze_rows", silver_rows, "gold_rows"
    )


def guarded_publish(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Run the full pipeline, blocking listings that would remove most of a table, and return the audit decisions."""
    warehouse = Warehouse.at(spark, target)
    report = refresh(
        read_table(spark, data_dir, "landed_archives"), warehouse, guarded=True
    )
    live_df = (
        live_archives(warehouse).read().select("archive_id", lit(True).alias("is_live"))
    )
    gold_counts = (
        warehouse.gold().read().groupBy("archive_id").agg(count("*").alias("gold_rows"))
    )
    return (
        audit_log(warehouse)
        .read_load(report.run_id)
        .select(
            "archive_id",
            "feed_id",
            "baseline_archive_id",
            "shrunk_tables",
            "is_published",
        )
        .join(live_df.join(gold_counts, "archive_id", "left"), "archive_id", "left")
        .fillna({"is_live": False, "gold_rows": 0})
    )
