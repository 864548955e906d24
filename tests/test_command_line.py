"""End-to-end tests for the CLI commands, from input folders to results."""

import pyarrow.parquet as pq
import pytest

from feedlake.cli import EXIT_ARCHIVES_FAILED, main
from feedlake.layout import RECORD_TYPES
from feedlake.operators.cleaning import clean
from feedlake.sources.release import read_release_folder
from tests.support import line_by_line as model
from tests.support.compare import assert_same_rows, tuples
from tests.support.inputs import (
    PATENT_HEADER,
    make_product_file,
    write_file,
    read_table_rows,
    make_zip,
)


def test_refresh_archive_folder_and_run_sql(tmp_path, warehouse, capsys):
    landing = tmp_path / "landing"
    write_file(
        landing / "feed_id=7/a.zip",
        make_zip({"products.txt": make_product_file("NEWER")}),
        day=2,
    )
    write_file(
        landing / "feed_id=7/b.zip",
        make_zip({"products.txt": make_product_file("OLDER")}),
        day=1,
    )
    # Simulate a download that returned an HTML error page.
    write_file(landing / "c.ZIP", b"<html>busy</html>")
    write_file(landing / "notes.txt", b"not an archive")
    command = ["refresh", str(landing), warehouse.location, "--run-id", "night"]
    assert main(command) == 0
    assert main([*command, "--strict"]) == EXIT_ARCHIVES_FAILED
    assert "{'broken': 1}" in capsys.readouterr().out

    statement = "SELECT feed_id, trade_name, (SELECT count(*) FROM bronze.lines) AS lines FROM gold.enriched_products"
    main(["sql", warehouse.location, statement, "--output", str(tmp_path / "result")])
    assert pq.read_table(tmp_path / "result").to_pylist() == [
        {"feed_id": 7, "trade_name": "NEWER", "lines": 4}
    ]


def test_watch_loads_each_archive_once_regardless_of_age(tmp_path, warehouse):
    for name, day in (("NEWER", 100), ("OLDER", 1)):
        write_file(
            tmp_path / f"landing/{name}.zip",
            make_zip({"products.txt": make_product_file(name)}),
            day,
        )
        assert main(["watch", str(tmp_path / "landing"), warehouse.location]) == 0
    assert warehouse.bronze().read().count() == 4
    assert tuples(warehouse.gold().read(), "feed_id", "trade_name") == [(0, "NEWER")]


def test_split_release_and_run_query(spark, tmp_path, capsys):
    write_file(tmp_path / "release/RX.txt", make_product_file("ZINEX").encode())
    write_file(
        tmp_path / "release/more/patent.txt",
        f"{PATENT_HEADER}\n1~1~900~Mar 3, 2031".encode(),
    )
    main(["split", str(tmp_path / "release"), str(tmp_path / "data")])
    main(["query", "loss_of_protection_dates", str(tmp_path / "data")])
    assert "2031-03-03" in capsys.readouterr().out


def test_lists_queries_and_rejects_invalid_query_arguments(capsys):
    main(["list"])
    assert "full_refresh: Run the whole job" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="no query 'nothing'"):
        main(["query", "nothing", "anywhere"])
    with pytest.raises(SystemExit, match="takes no --target"):
        main(["query", "clean_products", "anywhere", "--target", "elsewhere"])


def test_incremental_query_resumes_from_target_tables(odd_dir, warehouse, tmp_path):
    command = [
        "query",
        "gold_incremental_refresh",
        odd_dir,
        "--target",
        warehouse.location,
    ]
    for output in ("first", "second"):
        main([*command, "--output", str(tmp_path / output)])
    assert pq.read_table(tmp_path / "first").num_rows > 0
    assert pq.read_table(tmp_path / "second").num_rows == 0


def test_line_order_is_preserved_across_file_splits(spark, settings, tmp_path):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": 9000,
            "spark.sql.files.openCostInBytes": 1,
        }
    )
    names = [f"NAME {i}" for i in range(900)]
    write_file(tmp_path / "otc.txt", make_product_file(*names[:500]).encode())
    write_file(
        tmp_path / "rx.txt",
        make_product_file(*names[500:]).replace("\n", "\r\n").encode(),
    )
    rows = tuples(
        read_release_folder(spark, str(tmp_path)).products, "line_id", "trade_name"
    )
    assert rows == list(zip([*range(2, 502), *range(503, 903)], names))


def test_release_folders_are_read_like_deliveries(spark, odd_dir, tmp_path):
    deliveries = model.group_deliveries(
        [
            file
            for file in read_table_rows(odd_dir, "landed_files")
            if file["file_bytes"] is not None
        ]
    )
    for i, delivery in enumerate(
        sorted(deliveries.values(), key=lambda delivery: len(delivery.files))[-3:]
    ):
        for _, file in delivery.files:
            write_file(tmp_path / str(i) / file["file_path"], file["file_bytes"])
        for record_type, raw_df in zip(
            RECORD_TYPES, read_release_folder(spark, str(tmp_path / str(i)))
        ):
            assert_same_rows(
                clean(record_type, raw_df), delivery.silver(record_type.role)
            )


def test_release_without_product_file_raises(spark, tmp_path):
    write_file(tmp_path / "patent.txt", PATENT_HEADER.encode())
    with pytest.raises(FileNotFoundError, match="no product file"):
        read_release_folder(spark, str(tmp_path))


def test_release_skips_and_logs_unreadable_file(spark, tmp_path, caplog):
    write_file(tmp_path / "rx.txt", make_product_file("ZINEX").encode())
    write_file(tmp_path / "otc.txt", None)
    assert tuples(read_release_folder(spark, str(tmp_path)).products, "trade_name") == [
        ("ZINEX",)
    ]
    assert "otc.txt cannot be read" in caplog.text
