"""Check that every file in a landing folder is loaded or logged, and that a bad file does not block the rest."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import input_file_name, lit, unix_micros

from feedlake.cli import main
from feedlake.plans.deliveries import unreadable_files
from feedlake.plans.intake import ingest_folder
from feedlake.plans.refresh import refresh_folder, run_log
from feedlake.sources import mounted
from feedlake.sources.folders import MAX_BYTES_SETTING, read_file_folder, read_folder
from tests.support.compare import explain_plan, tuples
from tests.support.inputs import PATENT_HEADER, make_product_file, write_file, make_zip

MAX_BYTES = 1000


@pytest.fixture
def landing(tmp_path, settings):
    settings({MAX_BYTES_SETTING: MAX_BYTES})
    return tmp_path / "landing area"


def _make_product_bytes(*names: str) -> bytes:
    return make_product_file(*names).encode()


@pytest.mark.parametrize("command", ["refresh", "watch"])
def test_empty_unreadable_and_oversized_archives_are_logged_as_broken(
    landing, warehouse, command
):
    contents = [
        make_zip({"products.txt": _make_product_bytes("ZINEX")}),
        b"",
        None,
        bytes(MAX_BYTES + 1),
    ]
    for feed_id, content in enumerate(contents, start=1):
        write_file(landing / f"feed_id={feed_id}/50%25 [new]+.zip", content)
    assert main([command, str(landing), warehouse.location]) == 0
    assert tuples(run_log(warehouse).read(), "feed_id", "outcome") == list(
        enumerate(["loaded", *["broken"] * 3], 1)
    )
    assert tuples(warehouse.gold().read(), "feed_id", "trade_name") == [(1, "ZINEX")]


def test_watch_logs_empty_archive_once_when_it_is_the_only_new_file(landing, warehouse):
    for feed_id in (1, 2):
        write_file(landing / f"feed_id={feed_id}/download.zip", b"")
        main(["watch", str(landing), warehouse.location])
    assert tuples(run_log(warehouse).read(), "feed_id", "outcome") == [
        (1, "broken"),
        (2, "broken"),
    ]


def test_refresh_text_file_folders_end_to_end(spark, landing, warehouse):
    write_file(
        landing / "feed_id=1/march/products.txt", _make_product_bytes("OLD"), day=1
    )
    write_file(
        landing / "feed_id=1/april/a/products.txt",
        _make_product_bytes("SHADOWED"),
        day=2,
    )
    write_file(
        landing / "feed_id=1/april/b/Products.TXT", _make_product_bytes("NEW"), day=2
    )
    write_file(
        landing / "feed_id=1/april/patent.txt",
        f"{PATENT_HEADER}\n1~1~900~".encode(),
        day=2,
    )
    write_file(landing / "feed_id=1/april/exclusivity.txt", None, day=2)
    write_file(
        landing / "feed_id=1/may/products.txt",
        _make_product_bytes(*["TOO MANY"] * 50),
        day=3,
    )
    write_file(landing / "feed_id=1/june/readme.txt", b"", day=4)
    write_file(landing / "rx.txt", _make_product_bytes("LOOSE"))
    report = refresh_folder(str(landing), warehouse)
    assert report.failure_counts() == {"broken": 1, "no_products": 1}
    gold_df = spark.table("gold.enriched_products")
    assert tuples(gold_df, "feed_id", "trade_name", "patent_number") == [
        (0, "LOOSE", None),
        (1, "NEW", "900"),
    ]
    assert tuples(unreadable_files(warehouse).read(), "file_path") == [
        ("april/exclusivity.txt",),
        ("may/products.txt",),
    ]
    assert spark.table("bronze.lines").count() == 8


def test_ingest_folder_logs_every_file(landing, warehouse):
    files = {
        "a.zip": (make_zip({"rx.txt": _make_product_bytes("ZINEX")}), "loaded", 2),
        "b.zip": (make_zip({"readme.txt": "none"}), "no_products", 0),
        # Simulate a download that returned an HTML error page.
        "c.zip": (b"<html>busy</html>", "broken", 0),
        "d.zip": (b"", "empty", 0),
        "e.zip": (None, "unreadable", 0),
        "f.zip": (bytes(MAX_BYTES + 1), "too_large", 0),
        "g/otc.txt": (_make_product_bytes("ZINEX", "ZINAX"), "loaded", 3),
        "g/patent.txt": (None, "unreadable", 0),
        "g/readme.txt": (b"hello", "ignored", 0),
        "h/patent.txt": (PATENT_HEADER.encode(), "no_products", 0),
    }
    for path, (content, _, _) in files.items():
        write_file(landing / path, content)
    for _ in range(2):
        log = tuples(
            ingest_folder(str(landing), warehouse, "night"),
            "path",
            "state",
            "bronze_rows",
            "size_bytes",
        )
        assert [row[1:] for row in log] == [
            (state, row_count, None if content is None else len(content))
            for content, state, row_count in files.values()
        ]
    assert warehouse.bronze().read().count() == 5


def test_file_health_report_runs_on_landed_folder(landing, tmp_path):
    for name, content in {
        "products.txt": _make_product_bytes("ZINEX"),
        "patent.txt": b"",
        "exclusivity.txt": None,
    }.items():
        write_file(landing / name, content)
    main(["land", str(landing), str(tmp_path / "data")])
    main(
        [
            "query",
            "file_health_report",
            str(tmp_path / "data"),
            "--output",
            str(tmp_path / "report"),
        ]
    )
    assert sorted(pq.read_table(tmp_path / "report")["file_state"].to_pylist()) == [
        "data",
        "empty",
        "unreadable",
    ]


def test_small_files_are_batched_without_collecting_listing_to_driver(
    spark, landing, monkeypatch
):
    for i in range(400):
        write_file(landing / f"feed_id={i % 3}/{i}/rx.txt", b"%03d" % i)
    with monkeypatch.context() as patch:
        patch.setattr(
            type(spark.range(0)),
            "inputFiles",
            lambda _: pytest.fail("the listing was gathered"),
        )
        files_df = read_folder(spark, str(landing))
    assert tuples(files_df, "content") == [(b"%03d" % i,) for i in range(400)]
    assert len(files_df.inputFiles()) <= spark.sparkContext.defaultParallelism


def test_large_subfolder_is_listed_by_multiple_tasks(spark, landing, monkeypatch):
    monkeypatch.setattr(mounted, "WALK_ENTRIES", 5)
    paths = [landing / f"feed_id=1/{i:02d}/rx.txt" for i in range(60)]
    for path in paths:
        write_file(path, b"")
    listing_df = mounted.list_files(spark, str(landing))
    assert tuples(listing_df, "path") == [(f"file:{path}",) for path in paths]
    assert max(
        tuples(
            listing_df.withColumn("part", input_file_name()).groupBy("part").count(),
            "count",
        )
    ) < (55,)


@pytest.mark.parametrize(("names", "count"), [("*", 8), ("*.{zip,ZIP}", 2)])
def test_mounted_folder_reader_matches_spark_file_source(spark, landing, names, count):
    visible = {
        "a/50%25 +.zip": b"a",
        "b.ZIP": b"",
        "_c=1/d": b"d",
        "e": None,
        "f": bytes(MAX_BYTES + 1),
    }
    hidden = dict.fromkeys([".g", "_h/i.zip", "j.zip._COPYING_"], b"hidden")
    for path, content in (visible | hidden).items():
        write_file(landing / path, content)
    (landing / "link").symlink_to(landing / "_c=1")
    for name in ("sound", "damaged"):
        spark.range(0, 1, 1, 1).select(lit("x" * 899)).write.text(str(landing / name))
    # Simulate corruption in the second chunk of a checksummed file.
    next((landing / "damaged").glob("part-*")).write_bytes(b"x" * 900)
    files_df = read_folder(spark, str(landing), names)
    assert tuples(files_df) == tuples(read_folder(spark, [str(landing)], names))
    assert files_df.count() == count


def test_path_metadata_can_prefix_names_and_is_parsed_once(spark, landing):
    for path in (
        "feed_id=3/delivery_id=7/landed_at=5/file_id=1/a/rx.txt",
        "feed_id=3/delivery_id=7,landed_at=5,file_id=2,a/rx.txt",
        "feed_id=3,delivery_id=7/landed_at=-5,file_id=3,otc.txt",
        "delivery_id=8,landed_at=5,file_id=4,copy,feed_id=9,otc.txt",
    ):
        write_file(landing / path, b"")
    files_df = read_file_folder(spark, str(landing))
    assert tuples(
        files_df,
        "file_id",
        "feed_id",
        "delivery_id",
        unix_micros("landed_at").alias("at"),
        "file_path",
    ) == [
        (1, 3, 7, 5, "a/rx.txt"),
        (2, 3, 7, 5, "a/rx.txt"),
        (3, 3, 7, -5, "otc.txt"),
        (4, 0, 8, 5, "copy,feed_id=9,otc.txt"),
    ]
    assert "regexp" not in explain_plan(files_df)
