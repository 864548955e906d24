"""Check that streaming output is unaffected by out-of-order rows, micro-batch boundaries and a mid-batch crash."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.streaming import StreamingQuery

from feedlake.layout import PATENTS, PRODUCTS
from feedlake.operators import joins
from feedlake.plans.refresh import run_log
from feedlake.sinks.warehouse import Warehouse
from feedlake.sources.current import read_current_rows
from feedlake.sources.tables import stream_table, table_path
from feedlake.streaming import archives, arrivals, patents, products, release_join
from feedlake.streaming.runner import start_loads
from tests.support import line_by_line as model
from tests.support.compare import assert_same_rows, reference_sql_rows, select, tuples
from tests.support.faults import stopped_at
from tests.support.inputs import make_arrow_table, read_table_rows

NUM_BATCHES = 3


@pytest.fixture
def feed(spark, odd_dir, warehouse, tmp_path):
    """Return a function that streams the edge-case tables batch by batch, crashing and retrying on the second."""

    def run_in_batches(
        start_query, table_names: list[str], crash_at: str
    ) -> StreamingQuery:
        def process_available_data() -> StreamingQuery:
            query = start_query(
                *(stream_table(spark, str(tmp_path), name) for name in table_names),
                warehouse,
            )
            query.awaitTermination()
            return query

        for batch in range(NUM_BATCHES):
            for name in table_names:
                rows = read_table_rows(odd_dir, name)
                random.Random(5).shuffle(rows)
                folder = Path(table_path(str(tmp_path), name))
                folder.mkdir(exist_ok=True)
                pq.write_table(
                    make_arrow_table(name, rows[batch::NUM_BATCHES]),
                    folder / f"part-{batch}.parquet",
                )
            if batch == 1:
                with stopped_at(crash_at):
                    process_available_data()
            last_query = process_available_data()
        return last_query

    return run_in_batches


def test_stream_does_not_skip_batches_after_checkpoint_loss(
    spark, odd_dir, warehouse, tmp_path
):
    table = warehouse.table("bronze", "line_ids")
    for checkpoint_warehouse in (warehouse, Warehouse(spark, str(tmp_path / "afresh"))):
        line_ids_df = stream_table(spark, odd_dir, "past_patents").select("line_id")
        start_loads(
            line_ids_df, checkpoint_warehouse, "line_ids", table.append
        ).awaitTermination()
    assert len(table.load_ids()) == 2


def test_archive_refresh(feed, warehouse, odd_dir):
    feed(archives.start_refresh, ["landed_archives"], crash_at="silver/patents")
    archive_rows = read_table_rows(odd_dir, "landed_archives")
    assert_same_rows(warehouse.gold().read(), model.expected_served_gold(archive_rows))
    expected_outcomes = sorted(
        (run.origin["archive_id"], run.outcome)
        for run in model.replay_runs(archive_rows)[0]
    )
    assert (
        tuples(run_log(warehouse).read(), "archive_id", "outcome") == expected_outcomes
    )


def test_bronze_append(feed, warehouse, odd_dir):
    feed(
        archives.start_bronze_append,
        ["landed_archives"],
        crash_at="control/unpacking_problems",
    )
    lines_df = (
        warehouse.bronze()
        .read()
        .select("*", "raw_content.*")
        .drop("raw_content", "ingestion_ts")
    )
    assert_same_rows(
        lines_df,
        model.expected_archive_bronze(read_table_rows(odd_dir, "landed_archives")),
    )


def test_silver_patents(feed, warehouse, odd_dir):
    query = feed(
        patents.start_silver_patents, ["past_patents"], crash_at="quarantine/patents"
    )
    assert (
        query.lastProgress.numInputRows
        == len(read_table_rows(odd_dir, "past_patents")) // NUM_BATCHES
    )
    assert_same_rows(
        patents.silver_patents(warehouse).read(),
        reference_sql_rows(patents.stream_silver_patents, odd_dir),
    )
    invalid_rows = select(
        odd_dir, "SELECT line_id FROM earlier_patents WHERE product_number IS NULL"
    )
    assert_same_rows(
        warehouse.quarantine(PATENTS).read().select("line_id"), invalid_rows
    )


def test_current_products(feed, warehouse, odd_dir):
    feed(
        products.start_current_products,
        ["past_products"],
        crash_at="silver/current_products",
    )
    expected = reference_sql_rows(products.stream_current_products, odd_dir)
    assert_same_rows(products.current_products(warehouse).read(), expected)


def test_status_alerts(feed, warehouse, odd_dir):
    feed(products.start_status_alerts, ["past_products"], crash_at="gold/status_alerts")
    assert_same_rows(
        products.status_alerts(warehouse).read(),
        reference_sql_rows(products.stream_status_alerts, odd_dir),
    )
    assert not warehouse.tables("silver")


def test_new_patent_alerts(spark, feed, warehouse, odd_dir):
    current_products_df = read_current_rows(spark, odd_dir, PRODUCTS, keep=["line_id"])
    feed(
        lambda lines_df, target: patents.start_new_patent_alerts(
            lines_df, current_products_df, target
        ),
        ["past_patents"],
        crash_at="gold/new_patent_alerts",
    )
    expected = reference_sql_rows(patents.stream_new_patent_alerts, odd_dir)
    assert_same_rows(patents.new_patent_alerts(warehouse).read(), expected)


def test_arrival_windows(feed, warehouse, odd_dir):
    feed(
        arrivals.start_arrival_windows,
        ["past_patents"],
        crash_at="control/arrival_windows",
    )
    assert_same_rows(
        arrivals.arrival_windows(warehouse).read(),
        reference_sql_rows(arrivals.stream_arrival_windows, odd_dir),
    )


@pytest.mark.parametrize("max_broadcast_rows", [0, joins.MAX_BROADCAST_ROWS])
def test_release_join(feed, warehouse, odd_dir, monkeypatch, max_broadcast_rows):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    release_table_path = "gold/product_patent_lines_2025-10-01"
    feed(
        release_join.start_release_join,
        ["past_products", "past_patents"],
        crash_at=release_table_path,
    )
    expected = reference_sql_rows(release_join.stream_release_join, odd_dir)
    assert_same_rows(release_join.read_joined_lines(warehouse), expected)
