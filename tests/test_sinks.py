"""Tests for atomic table writes, staging in shared storage, and JDBC exports."""

from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from feedlake.layout import PRODUCTS
from feedlake.sinks.database import export_layers
from feedlake.sinks.scratch import CHECKPOINT_SETTING, get_checkpoint_folder, staged
from feedlake.sinks.storage import Location
from feedlake.sinks.table import Table
from feedlake.sinks.warehouse import Warehouse
from tests.support.compare import tuples
from tests.support.faults import stopped_at


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(
        list(values), "id int, text string"
    ).coalesce(1)


def test_append_preserves_and_replace_overwrites_existing_rows(warehouse, rows):
    table = warehouse.table("silver", "notes")
    table.append(rows((1, "a")))
    table.append(rows((1, "a"), (2, "b")))
    snapshot_df = table.read()
    table.replace(rows((3, "c")))
    assert tuples(table.read()) == [(3, "c")]
    assert tuples(snapshot_df) == [(1, "a"), (1, "a"), (2, "b")]
    assert len(table.superseded_folders()) == 1


def test_append_is_atomic_and_idempotent_on_retry(spark, warehouse, rows):
    table = warehouse.table("silver", "notes", partition_by=["text"])
    table.append(rows((1, "a")), "first")
    with stopped_at("silver/notes"):
        table.append(rows((2, "b")), "second")
    assert (
        tuples(table.read())
        == tuples(spark.table("silver.notes"), "id", "text")
        == [(1, "a")]
    )
    for _ in range(2):
        table.append(rows((2, "b")), "second")
    assert (
        tuples(table.read())
        == tuples(spark.table("silver.notes"), "id", "text")
        == [(1, "a"), (2, "b")]
    )
    assert tuples(table.read_load("second")) == [(2, "b")]
    spark.sql("DROP TABLE silver.notes")
    warehouse.publish()
    assert tuples(spark.table("silver.notes"), "id", "text") == [(1, "a"), (2, "b")]


def test_merge_replaces_rows_by_key_for_all_readers(spark, warehouse, rows):
    table = warehouse.table("silver", "notes", key=["id"])

    def assert_all_readers_return(expected: list[tuple]) -> None:
        dfs = (
            Table(spark, table.location).read(),
            spark.table("silver.notes"),
            spark.read.parquet(table.live_folder()),
        )
        assert list(map(tuples, dfs)) == [expected] * 3

    table.merge(rows((1, "a"), (1, "b"), (2, "c"), (3, "d"), (None, "e")), "first")
    table.merge(
        rows((1, "f"), (None, "g")),
        "second",
        replacing=rows((1, ""), (2, ""), (None, "")),
    )
    assert_all_readers_return([(None, "g"), (1, "f"), (3, "d")])
    with stopped_at("silver/notes"):
        table.merge(rows((3, "h")), "third")
    assert_all_readers_return([(None, "g"), (1, "f"), (3, "d")])
    table.merge(rows((2, "h"), (3, "h")), "third")
    assert_all_readers_return([(None, "g"), (1, "f"), (2, "h"), (3, "h")])


def test_location_lookups_per_read_do_not_grow_with_load_count(warehouse, rows):
    table = warehouse.table("bronze", "notes")
    lookup_counts = []
    for _ in range(4):
        table.append(rows((1, "a")))
        with patch.object(
            Location, "__init__", autospec=True, side_effect=Location.__init__
        ) as mock_init:
            table.read()
        lookup_counts.append(mock_init.call_count)
    assert len(set(lookup_counts)) == 1


def test_does_not_overwrite_catalog_tables_owned_by_others(spark, warehouse, rows):
    spark.sql("CREATE DATABASE IF NOT EXISTS gold")
    rows((1, "theirs")).write.saveAsTable("gold.taken")
    with pytest.raises(ValueError, match="someone else's"):
        warehouse.table("gold", "taken").replace(rows((2, "ours")))
    Warehouse(spark, warehouse.location, catalog_prefix="our_").publish()
    Warehouse.at(spark, None).table("gold", "taken").replace(rows((3, "scratch")))
    assert [tuples(spark.table(name)) for name in ("gold.taken", "our_gold.taken")] == [
        [(1, "theirs")],
        [(2, "ours")],
    ]


def test_rejects_schema_mismatch_key_mismatch_and_invalid_load_id(warehouse, rows):
    keyed_table = warehouse.table("silver", "notes", key=["id"])
    unkeyed_table = warehouse.table("silver", "notes")
    with pytest.raises(FileNotFoundError):
        unkeyed_table.read()
    keyed_table.merge(rows((1, "a")))
    with pytest.raises(ValueError, match="is not a table of"):
        keyed_table.merge(rows((1, "a")).drop("text"))
    with pytest.raises(ValueError, match="is not a table of"):
        unkeyed_table.append(rows((1, "a")))
    with pytest.raises(ValueError, match="is not a table of"):
        unkeyed_table.replace(rows((1, "a")))
    with pytest.raises(ValueError, match="load id"):
        keyed_table.merge(rows((1, "a")), "../elsewhere")


def test_staging_uses_checkpoint_folder_and_cleans_up_only_its_own_files(
    spark, settings, rows, tmp_path
):
    settings({CHECKPOINT_SETTING: str(tmp_path)})
    (tmp_path / "not-ours").touch()
    with staged(spark, rows((1, "a"))) as staged_df:
        assert all(
            Path(file.removeprefix("file://")).is_relative_to(tmp_path)
            for file in staged_df.inputFiles()
        )
        assert tuples(staged_df) == [(1, "a")]
    assert [path.name for path in tmp_path.iterdir()] == ["not-ours"]


def test_checkpoint_folder_is_required_on_a_cluster(spark, settings, monkeypatch):
    settings({CHECKPOINT_SETTING: ""})
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_folder(spark)


def test_export_appends_one_bronze_run_and_overwrites_silver_and_gold(warehouse, rows):
    lines_df = rows((1, "a")).selectExpr(
        "struct(id AS line_number, text AS data) AS raw_content", "'patent' AS role"
    )
    for run_id in ("first", "second"):
        warehouse.bronze().append(lines_df, run_id)
    warehouse.silver(PRODUCTS).replace(rows((2, "b")))
    warehouse.gold().replace(rows((3, "c")))
    # The JDBC URL is a placeholder; the writer is mocked, so no connection is opened.
    with patch.object(DataFrameWriter, "jdbc", autospec=True) as mock_jdbc:
        export_layers(
            warehouse,
            "jdbc:postgresql://database.invalid/listings",
            bronze_run_id="second",
        )
    assert [
        (*call.args[2:4], tuples(call.args[0]._df)) for call in mock_jdbc.call_args_list
    ] == [
        ("bronze.lines", "append", [("patent", 1, "a")]),
        ("silver.products", "overwrite", [(2, "b")]),
        ("gold.enriched_products", "overwrite", [(3, "c")]),
    ]
