"""Tests for batch job reruns, incremental loads and recovery after interruptions."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col, hour

from feedlake.layout import EXCLUSIVITY, RECORD_TYPES, PATENTS, PRODUCTS, Listing
from feedlake.operators.cleaning import clean_listing
from feedlake.operators.releases import filter_by_release, release_listing
from feedlake.plans import current, deliveries, gold_releases, upserts
from feedlake.plans.catch_up import catch_up
from feedlake.plans.landing import write_unpacked_members
from feedlake.plans.refresh import audit_log, refresh, resume
from feedlake.quality.feeds import feed_freshness_report
from feedlake.sources.current import read_current_listing
from feedlake.sources.tables import read_past_listing, read_table
from tests.support import inputs
from tests.support.compare import (
    assert_same_rows,
    reference_sql_rows,
    collect_dicts,
    explain_plan,
    tuples,
)
from tests.support.faults import stopped_at
from tests.support.inputs import (
    archive,
    make_dataframe,
    landed_files,
    patent,
    product,
    make_product_file,
    raw,
)
from tests.support.odd_rows import RELEASES

PATENT_FILE = f"{inputs.PATENT_HEADER}\n1~1~900~Jan 5, 2030"
INVALID_PATENT_FILE = f"{inputs.PATENT_HEADER}\n1~~900~Jan 5, 2030"


def _make_archive(
    archive_id: int, name: str, feed_id: int, patents: str = PATENT_FILE, **kwargs
) -> dict:
    return archive(
        archive_id,
        {"products.txt": make_product_file(name), "patent.txt": patents},
        feed_id,
        **kwargs,
    )


def test_refresh_replaces_only_feeds_with_a_newer_valid_archive(spark, warehouse):
    refresh(
        make_dataframe(
            spark,
            "landed_archives",
            [_make_archive(feed, "OLD", feed) for feed in range(1, 6)],
        ),
        warehouse,
    )
    second_batch = [
        _make_archive(11, "NEW", feed_id=1),
        _make_archive(12, "LATE", feed_id=2, day=0),
        _make_archive(13, "INVALID", feed_id=3, patents=INVALID_PATENT_FILE),
        archive(14, {"products.txt": make_product_file()}, feed_id=4),
        archive(16, None, feed_id=6),
    ]
    report = refresh(make_dataframe(spark, "landed_archives", second_batch), warehouse)
    assert tuples(report.failed, "archive_id", "outcome") == [
        (13, "invalid"),
        (16, "broken"),
    ]
    for table in (
        warehouse.silver(PRODUCTS),
        warehouse.silver(PATENTS),
        warehouse.gold(),
    ):
        for df in (
            table.read(),
            spark.table(table.catalog_name),
            spark.read.parquet(table.live_folder()),
        ):
            assert tuples(df, "feed_id", "archive_id") == [
                (1, 11),
                (2, 2),
                (3, 3),
                (5, 5),
            ]
    assert not list(Path(warehouse.location, "landing").rglob("*.parquet"))
    assert tuples(
        warehouse.bronze().read().groupBy("ingestion_ts").count(), "count"
    ) == [(13,), (20,)]
    assert deliveries.replay_silver(PRODUCTS, warehouse).count() == 8


def test_refresh_resumes_after_interruption_at_each_table(spark, warehouse):
    landed = make_dataframe(
        spark,
        "landed_archives",
        [_make_archive(1, "OLD", feed_id=1), _make_archive(2, "NEW", feed_id=1)],
    )
    for tables in (["landing/unfinished_runs"], ["bronze/lines", "control/run_log"]):
        with stopped_at(*tables):
            refresh(landed, warehouse, "night")
    for table in (
        "control/claimed_archives",
        "silver/patents",
        "gold/enriched_products",
    ):
        with stopped_at(table):
            resume(warehouse)
        assert not warehouse.gold().exists()
    with stopped_at("control/live_archives"):
        resume(warehouse)
    assert [
        (report.run_id, report.outcomes.count()) for report in resume(warehouse)
    ] == [("night", 2)]
    assert resume(warehouse) == []
    assert warehouse.bronze().read().count() == 8
    assert [warehouse.silver(kind).read().count() for kind in RECORD_TYPES] == [1, 1, 0]
    assert tuples(warehouse.gold().read(), "trade_name", "patent_number") == [
        ("NEW", "900")
    ]


def test_resumed_run_does_not_overwrite_newer_data(spark, warehouse):
    interrupted_batch = make_dataframe(
        spark,
        "landed_archives",
        [_make_archive(1, "OLD", feed_id=1), _make_archive(2, "ONLY", feed_id=2)],
    )
    with stopped_at("silver/products"):
        refresh(interrupted_batch, warehouse)
    refresh(
        make_dataframe(spark, "landed_archives", [_make_archive(3, "NEW", feed_id=1)]),
        warehouse,
    )
    resume(warehouse)
    for table in (warehouse.silver(PRODUCTS), warehouse.gold()):
        assert tuples(table.read(), "feed_id", "trade_name") == [
            (1, "NEW"),
            (2, "ONLY"),
        ]


def test_unpacking_reports_skipped_members_and_corrupt_archives(spark, warehouse):
    # The path traversal entry and the HTML error page are synthetic.
    members = [("../up.txt", "a"), ("a.txt", "b"), ("a.txt", "c"), ("docs/", "")]
    landed = make_dataframe(
        spark,
        "landed_archives",
        [archive(1, inputs.make_zip(members)), archive(2, b"<html>busy</html>")],
    )
    assert tuples(
        write_unpacked_members(landed, warehouse), "archive_id", "member_no", "state"
    ) == [
        (1, 1, "unsafe_path"),
        (1, 2, "superseded"),
        (2, None, "broken_archive"),
    ]


def test_reloading_deliveries_duplicates_rows_only_in_bronze(spark, warehouse):
    file_rows = landed_files(
        {"products.txt": make_product_file("ZINEX"), "patent.txt": PATENT_FILE},
        {"products.txt": None, "patent.txt": INVALID_PATENT_FILE},
    )
    files = make_dataframe(spark, "landed_files", file_rows)
    for _ in range(2):
        assert tuples(deliveries.load_bronze(files, warehouse)) == [
            (2, 3, "products.txt")
        ]
        failed = deliveries.load_silver(PATENTS, files, warehouse)
        assert tuples(failed, "delivery_id", "first_invalid.*") == [
            (2, 4, 2, ["product_no"])
        ]
        deliveries.load_gold(files, warehouse)
    tables = (warehouse.bronze(), warehouse.silver(PATENTS), warehouse.gold())
    assert [table.read().count() for table in tables] == [12, 1, 1]


def test_one_invalid_row_blocks_the_entire_silver_load(spark, warehouse):
    current.load_if_all_valid(
        raw(spark, [product(trade_name="OLD"), product(appl_no=None)]), warehouse
    )
    report = current.load_if_all_valid(
        raw(spark, [product(trade_name="NEW")], [patent(product_no=None)]), warehouse
    )
    assert tuples(report, "load_allowed") == [(False,)] * 3
    assert tuples(warehouse.silver(PRODUCTS).read(), "trade_name") == [("OLD",)]


def test_non_string_key_column_raises_type_error(spark, warehouse):
    listing = raw(spark, [product()], [patent()])
    numeric = listing._replace(
        patents=listing.patents.withColumn("product_no", col("product_no").cast("int"))
    )
    with pytest.raises(TypeError, match="product_no must be text"):
        current.load_if_all_valid(numeric, warehouse)


def test_every_row_goes_to_silver_or_to_quarantine(spark, warehouse):
    products = [
        product(trade_name="GOOD"),
        product(trade_name=" WEAK ", strength=None),
        product(mkt_type=None),
    ]
    current.load_valid_rows(raw(spark, products), warehouse)
    assert tuples(warehouse.silver(PRODUCTS).read(), "trade_name") == [("GOOD",)]
    rejected = warehouse.quarantine(PRODUCTS).read()
    assert tuples(rejected, "trade_name", "verdict") == [
        (" WEAK ", "invalid"),
        ("ZINEX", "dropped"),
    ]


@pytest.mark.parametrize(
    ("kind", "apply", "query"),
    [
        (PRODUCTS, upserts.upsert_products, upserts.silver_products_upsert),
        (PATENTS, upserts.merge_patents, upserts.silver_patents_merge),
    ],
)
def test_upsert_handles_out_of_order_releases_replays_and_late_rows(
    spark, odd_dir, warehouse, kind, apply, query
):
    lines = read_table(spark, odd_dir, kind.past_table)
    apply(
        filter_by_release(lines, RELEASES[2]).filter(hour("landed_at") < 15), warehouse
    )
    with stopped_at(f"silver/{kind.name}"):
        apply(lines, warehouse)
    apply(lines, warehouse)
    apply(lines.union(lines), warehouse)
    assert len(warehouse.silver(kind).load_ids()) == len(RELEASES) + 1
    assert_same_rows(warehouse.silver(kind).read(), reference_sql_rows(query, odd_dir))
    invalid_rows = lines.dropna(subset=kind.key_fields).exceptAll(
        lines.dropna(subset=kind.required_fields)
    )
    assert tuples(warehouse.quarantine(kind).read(), "line_id") == tuples(
        invalid_rows, "line_id"
    )


@pytest.mark.parametrize(
    ("kind", "apply"),
    [(PRODUCTS, upserts.upsert_products), (PATENTS, upserts.merge_patents)],
)
def test_upsert_batches_pending_releases_in_one_write_and_recovers_unrecorded_load_ids(
    spark, odd_dir, warehouse, monkeypatch, kind, apply
):
    lines = read_table(spark, odd_dir, kind.past_table)
    silver = warehouse.silver(kind)
    with monkeypatch.context() as patch:
        patch.setattr(type(silver), "also_name", lambda *_: None, raising=False)
        apply(lines, warehouse)
    assert silver.superseded_folders() == []
    initial_df = silver.read()
    for _ in range(2):
        apply(lines, warehouse)
    assert len(silver.superseded_folders()) == 1
    assert len(silver.load_ids()) == len(RELEASES)
    assert_same_rows(silver.read(), collect_dicts(initial_df))


def test_exclusivity_sync_is_idempotent(spark, odd_dir, warehouse):
    old, new = (
        read_table(spark, odd_dir, name)
        for name in (EXCLUSIVITY.past_table, EXCLUSIVITY.raw_table)
    )
    actions = [
        set(tuples(upserts.sync_exclusivity(lines, warehouse), "action"))
        for lines in (old, new, new)
    ]
    assert actions == [
        {("insert",)},
        {("insert",), ("update",), ("delete",), ("keep",)},
        {("keep",)},
    ]
    assert tuples(warehouse.silver(EXCLUSIVITY).read()) == tuples(
        upserts.exclusivity_end_dates(new)
    )


def test_backfill_builds_only_missing_and_requested_releases(spark, odd_dir, warehouse):
    history = read_past_listing(spark, odd_dir)
    with stopped_at(f"by_release_{RELEASES[1]}"):
        gold_releases.backfill_gold(history, warehouse)
    gold_releases.backfill_gold(history, warehouse, again=[RELEASES[3]])
    assert [
        len(release_table.load_ids()) for release_table in warehouse.tables("gold")
    ] == [1, 1, 1, 2]
    expected = reference_sql_rows(gold_releases.gold_backfill_by_release, odd_dir)
    assert_same_rows(gold_releases.read_gold_by_release(warehouse), expected)


def test_interrupted_gold_update_publishes_all_changes_on_retry(
    spark, odd_dir, warehouse
):
    gold_releases.write_gold(
        release_listing(read_past_listing(spark, odd_dir), RELEASES[-1]),
        warehouse,
        drop_copies=True,
    )
    listing = read_current_listing(spark, odd_dir)
    with stopped_at("gold/row_changes"):
        gold_releases.update_gold(listing, warehouse)
    assert gold_releases.update_gold(listing, warehouse).isEmpty()
    changes = gold_releases.row_changes(warehouse).read()
    assert_same_rows(
        changes, reference_sql_rows(gold_releases.gold_incremental_refresh, odd_dir)
    )
    assert_same_rows(
        warehouse.gold().read(),
        reference_sql_rows(current.gold_enriched_products, odd_dir),
    )


def test_gold_update_rebuilds_only_affected_products(spark, warehouse):
    products = [product("1"), product("2"), product("3")]
    gold_releases.write_gold(
        clean_listing(raw(spark, products, [patent("1")])), warehouse
    )
    gold_releases.update_gold(
        clean_listing(raw(spark, products[:2], [patent("2"), patent(" 01")])), warehouse
    )
    assert tuples(spark.table("control.affected_products"), "application_number") == [
        ("000002",),
        ("000003",),
    ]
    assert tuples(warehouse.gold().read(), "application_number") == [
        ("000001",),
        ("000002",),
    ]


def test_catch_up_with_late_rows_matches_full_load_and_skips_unchanged_releases(
    spark, odd_dir, warehouse
):
    history = read_past_listing(spark, odd_dir)
    is_late = (col("release_date") == RELEASES[1]) & (col("line_id") % 3 == 0)
    catch_up(Listing(*(lines.filter(~is_late) for lines in history)), warehouse)
    report = catch_up(history, warehouse)

    late_line_count = sum(lines.filter(is_late).distinct().count() for lines in history)
    assert tuples(report, "release_date", "new_lines") == list(
        zip(RELEASES, [0, late_line_count, 0, 0])
    )
    assert tuples(report.filter("gold_before != gold_after"), "release_date") == [
        (RELEASES[1],)
    ]
    assert [
        len(release_table.load_ids()) for release_table in warehouse.tables("gold")
    ] == [1, 2, 1, 1]
    for actual_df, query in (
        (warehouse.silver(PRODUCTS).read(), upserts.silver_products_upsert),
        (warehouse.silver(PATENTS).read(), upserts.silver_patents_merge),
        (
            gold_releases.read_gold_by_release(warehouse),
            gold_releases.gold_backfill_by_release,
        ),
    ):
        assert_same_rows(actual_df, reference_sql_rows(query, odd_dir))


def test_sync_logs_only_committed_actions_exactly_once(spark, warehouse):
    exclusivity_df = raw(spark, exclusivity=[inputs.exclusivity()]).exclusivity
    for table in ("silver/exclusivity", "control/exclusivity_actions"):
        with stopped_at(table):
            upserts.sync_exclusivity(exclusivity_df, warehouse)
        assert not upserts.exclusivity_actions(warehouse).exists()
    upserts.sync_exclusivity(exclusivity_df, warehouse)
    assert tuples(upserts.exclusivity_actions(warehouse).read(), "action") == [
        ("insert",),
        ("keep",),
    ]


def test_resumed_guarded_refresh_uses_live_archive_as_audit_baseline(spark, warehouse):
    def make_sized_archive(archive_id: int, product_count: int) -> dict:
        return archive(
            archive_id, {"products.txt": make_product_file(*["ZINEX"] * product_count)}
        )

    refresh(
        make_dataframe(spark, "landed_archives", [make_sized_archive(1, 6)]), warehouse
    )
    with stopped_at("control/audit_log"):
        refresh(
            make_dataframe(
                spark,
                "landed_archives",
                [
                    make_sized_archive(2, 2),
                    make_sized_archive(3, 3),
                    make_sized_archive(4, 1),
                ],
            ),
            warehouse,
            guarded=True,
        )
    resume(warehouse)
    decisions = tuples(
        audit_log(warehouse).read(),
        "archive_id",
        "baseline_archive_id",
        "shrunk_tables",
    )
    assert decisions == [(2, 1, ["products"]), (3, 1, []), (4, 3, ["products"])]
    assert tuples(warehouse.gold().read(), "archive_id") == [(3,)] * 3
    assert warehouse.bronze().read().count() == 16


def test_freshness_report_shows_live_archive_and_is_read_only(
    spark, warehouse, tmp_path
):
    landed = [
        _make_archive(1, "OLD", feed_id=1),
        _make_archive(5, "STOPPED", feed_id=1),
        _make_archive(9, "NEW", feed_id=1),
    ]
    refresh(make_dataframe(spark, "landed_archives", landed[:1]), warehouse)
    refresh(
        make_dataframe(spark, "landed_archives", landed[1:2]),
        warehouse,
        stop_after="silver",
    )
    paths_before = sorted(Path(warehouse.location).rglob("*"))
    report = feed_freshness_report(
        spark, inputs.write_tables(tmp_path, landed_archives=landed), warehouse.location
    )
    assert tuples(
        report, "live_archive_id", "days_behind", "waiting_archives", "last_outcome"
    ) == [(1, 8, 1, "waiting")]
    assert "zip_bytes" not in explain_plan(report, "formatted")
    assert sorted(Path(warehouse.location).rglob("*")) == paths_before
