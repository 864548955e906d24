"""Tests for query plan properties that affect scalability but are not visible in the results."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from feedlake.layout import RECORD_TYPES, PRODUCTS
from feedlake.operators.bronze import parse_bronze_lines
from feedlake.operators.cleaning import clean, clean_listing
from feedlake.operators.gold import build_gold
from feedlake.operators.releases import release_listing
from feedlake.plans.deliveries import load_bronze
from feedlake.plans.landing import (
    resolve_file_roles,
    write_unpacked_members,
    unpacked_members_table,
)
from feedlake.sources.archives import listing_chunks
from feedlake.sources.current import read_current_listing, read_current_rows
from feedlake.sources.delimited import parse_combined_rows, raw_rows, split_by_kind
from feedlake.sources.lines import MAX_SINGLE_BLOCK_BYTES, listing_blocks, to_blocks
from feedlake.sources.tables import read_past_listing, read_table
from tests.support.compare import explain_plan
from tests.support.inputs import raw

# The JVM does not JIT-compile methods whose bytecode exceeds this many bytes.
HUGE_METHOD_LIMIT = 8000


@pytest.mark.parametrize("kind", RECORD_TYPES, ids=lambda kind: kind.name)
def test_cleaning_uses_no_shuffle_or_python_udf(spark, sample_dir, kind):
    assert not re.search(
        "Exchange|Python|Arrow",
        explain_plan(read_current_rows(spark, sample_dir, kind)),
    )


@pytest.mark.parametrize("kind", RECORD_TYPES, ids=lambda kind: kind.name)
def test_parsing_and_cleaning_stay_within_jit_limit_and_decode_once(
    spark, settings, empty_dir, warehouse, kind
):
    files = read_table(spark, empty_dir, "landed_files")
    write_unpacked_members(read_table(spark, empty_dir, "landed_archives"), warehouse)
    load_bronze(files, warehouse)
    settings({"spark.sql.adaptive.enabled": False})
    # Small and large landed files are decoded in separate branches of the plan.
    for parsed_df, expected_decodes in (
        (raw_rows(listing_blocks(files, [kind]), [kind]), 2),
        (
            split_by_kind(parse_combined_rows(listing_blocks(files)))[
                RECORD_TYPES.index(kind)
            ],
            2,
        ),
        (
            raw_rows(
                to_blocks(listing_chunks(unpacked_members_table(warehouse).read())),
                [kind],
            ),
            1,
        ),
        (parse_bronze_lines(warehouse.bronze().read(), kind, ["file_id"]), 0),
    ):
        cleaned_df = clean(kind, parsed_df, keep=["line_id", "source_file"])
        method_sizes = map(
            int,
            re.findall(r"maxMethodCodeSize:(\d+)", explain_plan(cleaned_df, "codegen")),
        )
        assert max(method_sizes) <= HUGE_METHOD_LIMIT
        assert explain_plan(cleaned_df).count("makeValid") == expected_decodes


def test_small_files_are_parsed_without_a_shuffle(spark, sample_dir):
    plan = explain_plan(
        raw_rows(listing_blocks(read_table(spark, sample_dir, "landed_files")))
    )
    small_files_plan, large_files_plan, _ = plan.split("FileScan")
    assert (
        f"<= {MAX_SINGLE_BLOCK_BYTES}" in small_files_plan
        and "Exchange" not in small_files_plan
    )
    assert (
        f"> {MAX_SINGLE_BLOCK_BYTES}" in large_files_plan
        and plan.count("Exchange hashpartitioning") == 1
    )


def test_gold_shuffles_each_side_once(spark, sample_dir):
    plan = explain_plan(build_gold(read_current_listing(spark, sample_dir)))
    assert plan.count("Exchange hashpartitioning") == 3
    assert "Broadcast" not in plan


def test_gold_deduplication_adds_no_shuffle(spark, empty_dir):
    listing = release_listing(read_past_listing(spark, empty_dir), date(2025, 10, 1))
    assert (
        explain_plan(build_gold(listing, drop_copies=True)).count(
            "Exchange hashpartitioning"
        )
        == 3
    )


def test_gold_rejects_inputs_with_overlapping_columns(spark):
    listing = clean_listing(raw(spark), keep=["appl_type"])
    with pytest.raises(ValueError, match="appl_type"):
        build_gold(listing)


def test_file_roles_are_resolved_without_reading_contents(spark, sample_dir):
    assert "file_bytes" not in explain_plan(
        resolve_file_roles(spark, sample_dir), "formatted"
    )


def test_release_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    products = release_listing(
        read_past_listing(spark, sample_dir), date(2025, 10, 1)
    ).products
    plan = explain_plan(products.select(F.max("approval_date")), "formatted")
    assert "EqualTo(release_date,2025-10-01)" in plan
    assert not any(field in plan for field in PRODUCTS.required_fields)
