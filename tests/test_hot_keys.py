"""Tests that skewed keys, large files and long series are distributed across tasks without changing the results."""

import random
from collections import Counter
from functools import reduce

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    input_file_name,
    least,
    lit,
    repeat,
    spark_partition_id,
    timestamp_seconds,
)

from feedlake.layout import PRODUCTS
from feedlake.operators import frames, joins
from feedlake.operators.audit import audit_archives
from feedlake.operators.bronze import trim_lines
from feedlake.operators.cleaning import clean_listing
from feedlake.operators.gold import ROW_COUNTS, build_nested_gold_chunks
from feedlake.operators.series import with_previous
from feedlake.plans import gold_releases
from feedlake.plans.current import gold_nested_products
from feedlake.sinks.table import Table
from feedlake.sources import archives, lines
from feedlake.sources.current import read_current_listing
from feedlake.sources.delimited import raw_rows
from tests.support import line_by_line as model
from tests.support.compare import assert_same_rows, collect_dicts, explain_plan, tuples
from tests.support.inputs import (
    archive,
    make_dataframe,
    landed_files,
    patent,
    product,
    make_product_file,
    raw,
)

# A synthetic file with a byte-order mark, blank lines before its header, and mixed line endings (LF, CR, CRLF).
LARGE_FILE = (
    "\ufeff"
    + " \r\n" * 300
    + make_product_file(*(f"N\xc9{number}" for number in range(3500)))
).encode()
LARGE_FILE = LARGE_FILE.replace(b"RX\n", b"RX\r", 700).replace(
    b"RX\n", b"RX\r\n\n", 700
)


def _make_join_inputs(spark, row_counts: dict[int | None, tuple[int, int, int]]):
    """Build three DataFrames with the given number of rows per join key."""
    keys_by_side = (
        [key for key, counts in row_counts.items() for _ in range(counts[side])]
        for side in range(3)
    )
    return [
        spark.createDataFrame(
            [(key, row, row % 4) for row, key in enumerate(keys)],
            f"key int, row int, {name} int",
        )
        for name, keys in zip("abc", keys_by_side)
    ]


@pytest.mark.parametrize(
    ("rows_per_lane", "max_broadcast_rows"), [(1, 100), (7, 100), (7, 2), (10_000, 100)]
)
def test_salted_left_join_matches_unsalted_join(
    spark, monkeypatch, rows_per_lane, max_broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    rng = random.Random(3)
    row_counts = {
        key: tuple(rng.choices([0, 0, 1, 2, 3, 12], k=3)) for key in range(60)
    }
    left, *rights = _make_join_inputs(spark, row_counts | {None: (9, 9, 1)})
    expected = reduce(
        lambda joined, right: joined.join(right.drop("row"), "key", "left"),
        rights,
        left.drop("row"),
    )
    assert tuples(
        joins.salted_left_join(
            left, rights, ["key"], "row", rows_per_lane=rows_per_lane
        )
    ) == tuples(expected)


@pytest.mark.parametrize("max_broadcast_rows", [0, joins.MAX_BROADCAST_ROWS])
def test_salted_join_spreads_hot_key_across_partitions(
    spark, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    left, *rights = _make_join_inputs(spark, {1: (1, 20_000, 3), 2: (1, 5, 0)})
    joined = joins.salted_left_join(left, rights, ["key"], "row", rows_per_lane=500)
    partition_sizes = Counter(
        partition_id for partition_id, in joined.select(spark_partition_id()).collect()
    )
    assert partition_sizes.total() == 60_005
    assert max(partition_sizes.values()) < 60_005 / 3


def test_salted_join_deduplicates_every_salt_bucket(spark):
    sides = _make_join_inputs(
        spark, {1: (2, 40, 3), 2: (30, 1, 0), 3: (1, 0, 2), None: (9, 9, 1)}
    )
    left, *rights = (side.union(side.filter("row % 3 = 0")) for side in sides)
    joined = joins.salted_left_join(
        left, rights, ["key"], "row", drop_copies=True, rows_per_lane=7
    )
    expected = reduce(
        lambda acc, right: acc.join(right, "key", "left"),
        (side.drop("row") for side in sides),
    )
    assert tuples(joined) == tuples(expected)


def test_repartition_is_skipped_for_skewed_keys(spark):
    df = spark.range(4 * frames.SKEW_THRESHOLD_ROWS).withColumn(
        "hot", least("id", lit(10))
    )
    assert "Exchange" in explain_plan(frames.repartition_unless_skewed(df, ["id"]))
    assert "Exchange" not in explain_plan(frames.repartition_unless_skewed(df, ["hot"]))


def test_broadcast_respects_row_limit(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 10)
    small_plan, large_plan = (
        explain_plan(
            spark.range(99).join(joins.broadcast_if_few(spark.range(size)), "id")
        )
        for size in (10, 11)
    )
    assert "BroadcastHashJoin" in small_plan
    assert "Broadcast" not in large_plan


@pytest.mark.parametrize("if_few", [joins.broadcast_if_few, joins.pinned_if_few])
def test_broadcast_respects_byte_limit(spark, monkeypatch, if_few):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1000)
    wide_df = spark.range(2).withColumn("text", repeat(col("id").cast("string"), 600))
    assert "Broadcast" not in explain_plan(spark.range(99).join(if_few(wide_df), "id"))


def test_gold_update_diffs_bounded_partitions_without_sorting_stored_rows(
    spark, warehouse, monkeypatch
):
    def make_listing(year: int):
        expiry = {"patent_expire_date_text": f"Jan 5, {year}"}
        patents = [
            patent(str(number if number < 20 else 0), patent_no=str(number), **expiry)
            for number in range(1000)
        ]
        return clean_listing(
            raw(spark, [product(str(number)) for number in range(30)], patents)
        )

    def capture_plan_and_replace(table: Table, rows, load_id=None):
        plans[table.name] = explain_plan(rows)
        original_replace(table, rows, load_id)

    plans, original_replace = {}, Table.replace
    gold_releases.write_gold(make_listing(2030), warehouse)
    monkeypatch.setattr(Table, "replace", capture_plan_and_replace)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 10)
    monkeypatch.setattr(gold_releases, "COMPARED_ROWS", 200)
    changes = gold_releases.update_gold(make_listing(2031), warehouse)

    by_year = changes.groupBy(F.year("patent_expiry_date"), "copies_change").count()
    assert tuples(by_year) == [(2030, -1, 1000), (2031, 1, 1000)]
    assert warehouse.gold().read().count() == 1010
    rows_per_task = (
        spark.table("control.planned_row_changes")
        .withColumn("task", input_file_name())
        .groupBy("task")
        .count()
    )
    assert max(tuples(rows_per_task, "count")) < (300,)
    assert not any(
        "Sort" in plans[name] for name in ("planned_row_changes", "enriched_products")
    )


def test_semi_join_strategy_depends_on_key_count(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 10)
    for key_count, strategy in (
        (10, "BroadcastHashJoin"),
        (80, "ShuffledHashJoin"),
        (81, "SortMergeJoin"),
    ):
        unmatched_df = spark.range(99).join(
            joins.hint_semi_join_keys(spark.range(key_count)), "id", "left_anti"
        )
        assert strategy in explain_plan(unmatched_df)
        assert unmatched_df.count() == 99 - key_count


def test_audit_baselines_carry_across_range_partitions(spark, settings):
    rng = random.Random(2)
    # One outlier listing makes all later archives of its feed fail the audit, across several range partitions.
    sizes = [
        10**6 if archive_id == 600 else rng.choice([3, 5, 8, 12, 20])
        for archive_id in range(1000)
    ]
    rows = [
        (archive_id % 9 == 1, archive_id, size, 0, 0, False)
        for archive_id, size in enumerate(sizes)
    ]
    archives_df = spark.createDataFrame(
        rows, ["feed_id", "archive_id", *ROW_COUNTS, "is_served"]
    )
    archives_df = archives_df.withColumns(
        {
            "feed_id": col("feed_id").cast("long"),
            "fetched_at": timestamp_seconds("archive_id"),
        }
    )
    baselines, expected = {}, []
    for feed_id, archive_id, size, *_ in rows:
        expected.append((archive_id, baselines.get(feed_id)))
        if feed_id not in baselines or 2 * size >= sizes[baselines[feed_id]]:
            baselines[feed_id] = archive_id
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    assert (
        tuples(audit_archives(archives_df), "archive_id", "baseline_archive_id")
        == expected
    )


def test_bounded_chunks_reassemble_into_nested_gold(spark, settings, data_dir):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    products_by_key = {}
    for chunk in sorted(
        collect_dicts(
            build_nested_gold_chunks(read_current_listing(spark, data_dir), 3)
        ),
        key=lambda row: row.pop("piece_no"),
    ):
        assert len(chunk["patents"]) <= 3 and len(chunk["exclusivities"]) <= 3
        merged = products_by_key.setdefault(
            (chunk["application_number"], chunk["product_number"]), chunk
        )
        if merged is not chunk:
            merged["patents"] += chunk["patents"]
            merged["exclusivities"] += chunk["exclusivities"]
    assert_same_rows(
        gold_nested_products(spark, data_dir), list(products_by_key.values())
    )


def test_with_previous_finds_rows_across_range_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    series = ["hot" if step % 10 else f"cold {step % 7}" for step in range(1000)]
    df = spark.createDataFrame(list(enumerate(series)), "step int, series string")
    last_steps, expected = {}, []
    for step, name in enumerate(series):
        expected.append((step, last_steps.get(name)))
        last_steps[name] = step
    assert (
        tuples(
            with_previous(df, ["series"], ["step"]),
            "step",
            col("previous.step").alias("last"),
        )
        == expected
    )


def _assert_blocks_match_large_file(blocks):
    delivery = model.Delivery(landed_files({"products.txt": LARGE_FILE}))
    assert blocks.count() > 3
    assert tuples(trim_lines(blocks), "line_number", "data") == [
        (line["line_number"], line["data"]) for line in delivery.bronze()
    ]
    assert tuples(raw_rows(blocks, [PRODUCTS]), "line_id", "trade_name") == [
        (line_id, record["trade_name"])
        for line_id, record in model.parse_records(
            model.get_non_blank_lines(LARGE_FILE)
        )
    ]


def test_large_file_is_parsed_in_blocks(spark):
    files = make_dataframe(
        spark,
        "landed_files",
        landed_files({"products.txt": LARGE_FILE, "rx.txt": LARGE_FILE}),
    )
    _assert_blocks_match_large_file(lines.listing_blocks(files))


@pytest.mark.parametrize("in_memory_bytes", [0, archives.IN_MEMORY_BYTES])
def test_large_archive_member_is_unpacked_in_chunks(
    spark, monkeypatch, in_memory_bytes
):
    monkeypatch.setattr(archives, "IN_MEMORY_BYTES", in_memory_bytes)
    landed = make_dataframe(
        spark, "landed_archives", [archive(1, {"products.txt": LARGE_FILE})]
    )
    members = archives.unpack(landed, piece_bytes=499)
    assert (
        b"".join(content for _, content in tuples(members, "lines_before", "content"))
        == LARGE_FILE
    )
    _assert_blocks_match_large_file(lines.to_blocks(archives.listing_chunks(members)))
