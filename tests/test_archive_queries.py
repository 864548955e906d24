"""Check the landed archive queries against a reference model that loads archives sequentially."""

import random
import zipfile
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, size

from feedlake.plans import refresh
from feedlake.plans.landing import unpack_archives
from feedlake.quality.feeds import feed_freshness_report
from feedlake.sources.archives import CHUNK_BYTES, UNPACKED, unpack
from feedlake.sources.runs import archive_contents
from feedlake.streaming.archives import stream_archive_refresh, stream_bronze_append
from tests.support import line_by_line as model
from tests.support.compare import assert_same_rows, tuples
from tests.support.inputs import (
    archive,
    make_dataframe,
    make_product_file,
    read_table_rows,
    make_zip,
)

SILVER_COUNT_COLUMNS = ("product_rows", "patent_rows", "exclusivity_rows")


@pytest.fixture
def archives(data_dir):
    return read_table_rows(data_dir, "landed_archives")


def test_unpacked_files(spark, data_dir, archives):
    expected = [
        {
            "archive_id": archive["archive_id"],
            "member_path": file["file_path"],
            "member_no": file["file_id"],
            "size_bytes": len(file["file_bytes"]),
            "content_md5": model.md5(file["file_bytes"]),
        }
        for archive in archives
        for file in model.unpacked(archive["zip_bytes"]) or []
    ]
    assert_same_rows(unpack_archives(spark, data_dir), expected)


def test_unpack_tolerates_corrupt_archives_without_returning_corrupt_content(spark):
    # Simulate corruption by overwriting one byte of a valid archive with a random value.
    rng = random.Random(8)
    content = make_product_file("ZINEX").encode()
    corrupted = []
    for compression in (zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2):
        valid_zip = make_zip(
            {"products.txt": content, "more/rx.txt": content}, compression
        )
        for pos in [*range(len(valid_zip))] * 4:
            corrupted.append(
                archive(
                    len(corrupted),
                    valid_zip[:pos] + rng.randbytes(1) + valid_zip[pos + 1 :],
                    day=0,
                )
            )
    members = tuples(
        unpack(make_dataframe(spark, "landed_archives", corrupted)),
        "archive_id",
        "state",
        "content",
    )
    assert {archive_id for archive_id, _, _ in members} == set(range(len(corrupted)))
    assert {unpacked for _, state, unpacked in members if state == UNPACKED} == {
        content
    }


def test_large_unrelated_member_is_chunked_and_not_parsed(spark):
    landed_df = make_dataframe(
        spark,
        "landed_archives",
        [
            archive(
                1,
                {
                    "products.txt": make_product_file("ZINEX"),
                    "scan.bin": bytes(200 << 20),
                },
            )
        ],
    )
    sizes_df = (
        unpack(landed_df)
        .filter("member_path = 'scan.bin'")
        .select(octet_length("content").alias("size"))
    )
    assert tuples(sizes_df, F.max("size"), F.sum("size")) == [(CHUNK_BYTES, 200 << 20)]
    assert tuples(archive_contents(landed_df), "source_file", size("lines")) == [
        ("products.txt", 2),
        ("scan.bin", None),
    ]


def test_guarded_publishing(spark, data_dir, archives):
    baselines, expected = {}, []
    for run in (
        run for run in model.replay_runs(archives)[0] if run.outcome == "loaded"
    ):
        baseline = baselines.get(run.origin["feed_id"])
        count_columns = zip(
            ("products", "patents", "exclusivity"), SILVER_COUNT_COLUMNS
        )
        shrunk = [
            table
            for table, col in count_columns
            if baseline and 2 * run.counts[col] < baseline.counts[col]
        ]
        decision = {
            "baseline_archive_id": baseline and baseline.origin["archive_id"],
            "shrunk_tables": shrunk,
        }
        expected.append((run, {**run.origin, **decision, "is_published": not shrunk}))
        baselines[run.origin["feed_id"]] = baseline if shrunk else run
    for run, row in expected:
        row["is_live"] = run in baselines.values()
        row["gold_rows"] = run.counts["gold_rows"] if row["is_live"] else 0
    assert_same_rows(
        refresh.guarded_publish(spark, data_dir), [row for _, row in expected]
    )


@pytest.mark.parametrize("query", [refresh.full_refresh, stream_archive_refresh])
def test_each_feed_serves_its_last_accepted_archive(spark, data_dir, archives, query):
    assert_same_rows(query(spark, data_dir), model.expected_served_gold(archives))


def test_stream_bronze_append(spark, data_dir, archives):
    assert_same_rows(
        stream_bronze_append(spark, data_dir), model.expected_archive_bronze(archives)
    )


def test_refresh_outcomes(spark, data_dir, archives):
    count_columns = ("bronze_rows", "invalid_rows", *SILVER_COUNT_COLUMNS, "gold_rows")
    runs, _ = model.replay_runs(archives)
    expected = [
        {
            **run.origin,
            "outcome": run.outcome,
            **{col: run.counts[col] for col in count_columns},
        }
        for run in runs
    ]
    assert_same_rows(refresh.refresh_outcomes(spark, data_dir), expected)


def test_rerun_duplicates_only_bronze_rows(spark, data_dir, archives):
    runs, live_runs = model.replay_runs(archives)
    expected = []
    for feed_id in {archive["feed_id"] for archive in archives}:
        live_counts = live_runs[feed_id].counts if feed_id in live_runs else Counter()
        expected.append(
            {
                "feed_id": feed_id,
                "live_archive_id": (
                    live_runs[feed_id].origin["archive_id"]
                    if feed_id in live_runs
                    else None
                ),
                "bronze_rows": 2
                * sum(
                    run.counts["bronze_rows"]
                    for run in runs
                    if run.origin["feed_id"] == feed_id
                ),
                **{
                    col: live_counts[col]
                    for col in (*SILVER_COUNT_COLUMNS, "gold_rows")
                },
            }
        )
    assert_same_rows(refresh.refresh_run_twice(spark, data_dir), expected)


def test_resumed_run_matches_uninterrupted_run(spark, data_dir, archives):
    runs, live_runs = model.replay_runs(archives)
    expected = [
        {
            **run.origin,
            "is_live": is_live,
            "bronze_rows": run.counts["bronze_rows"],
            "silver_rows": (
                sum(run.counts[col] for col in SILVER_COUNT_COLUMNS) if is_live else 0
            ),
            "gold_rows": run.counts["gold_rows"] if is_live else 0,
        }
        for run in runs
        for is_live in [run in live_runs.values()]
    ]
    assert_same_rows(refresh.refresh_after_stop(spark, data_dir), expected)


def test_feed_freshness(spark, data_dir, archives):
    runs, live_runs = model.replay_runs(archives)
    fetched_at = {
        archive["archive_id"]: int(archive["fetched_at"].timestamp())
        for archive in archives
    }
    expected = []
    for feed_id in {archive["feed_id"] for archive in archives}:
        outcomes = {
            run.origin["archive_id"]: run.outcome
            for run in runs
            if run.origin["feed_id"] == feed_id
        }
        newest_first = [*reversed(outcomes), None]
        live_id = (
            live_runs[feed_id].origin["archive_id"] if feed_id in live_runs else None
        )
        expected.append(
            {
                "feed_id": feed_id,
                "archive_count": len(outcomes),
                "failed_archives": sum(
                    outcome != "loaded" for outcome in outcomes.values()
                ),
                "waiting_archives": 0,
                "live_archive_id": live_id,
                "failures_since_live": newest_first.index(live_id),
                "last_outcome": outcomes[newest_first[0]],
                "days_behind": (
                    (fetched_at[newest_first[0]] - fetched_at[live_id]) / 86_400
                    if feed_id in live_runs
                    else None
                ),
            }
        )
    assert_same_rows(feed_freshness_report(spark, data_dir), expected)
