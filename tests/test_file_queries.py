"""Check the landed file queries against a reference model that reads each file line by line."""

from collections import Counter
from itertools import pairwise

import pytest

from feedlake.plans import deliveries
from feedlake.plans.landing import parse_delimited_files
from feedlake.plans.refresh import refresh_deliveries
from feedlake.quality.files import (
    bronze_line_changes,
    delivery_reconciliation,
    file_health_report,
    header_drift_report,
)
from feedlake.sources.tables import read_table
from tests.support import line_by_line as model
from tests.support.compare import assert_same_rows, tuples
from tests.support.inputs import (
    make_dataframe,
    landed_files,
    make_product_file,
    read_table_rows,
)

EXPECTED_COLUMNS = {
    "products": "ingredient trade_name applicant strength appl_no product_no te_code approval_date rld type",
    "patent": (
        "appl_no product_no patent_no patent_expire_date_text drug_substance_flag drug_product_flag patent_use_code "
        "delist_flag submission_date"
    ),
    "exclusivity": "appl_no product_no exclusivity_code exclusivity_date",
}


@pytest.fixture
def files(data_dir):
    return read_table_rows(data_dir, "landed_files")


def _expected_bronze_by_file(files: list[dict]) -> dict[int, list[dict]]:
    lines_by_file = {}
    for delivery in model.group_deliveries(files).values():
        for line in delivery.bronze():
            lines_by_file.setdefault(line["file_id"], []).append(line)
    return lines_by_file


def test_parsed_fields(spark, data_dir, files):
    expected = [
        {
            "file_id": file["file_id"],
            "line_number": line_number,
            "column_name": name,
            "field_value": value,
        }
        for file in files
        for line_number, record in model.parse_records(
            model.get_non_blank_lines(file["file_bytes"])
        )
        for name, value in record.items()
    ]
    assert_same_rows(parse_delimited_files(spark, data_dir), expected)


def test_bronze_load(spark, data_dir, files):
    expected = [
        {"delivery_id": key, **row}
        for key, delivery in model.group_deliveries(files).items()
        for row in delivery.bronze()
    ]
    assert_same_rows(deliveries.bronze_load(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("role", "query"),
    [
        ("products", deliveries.silver_products_load),
        ("patent", deliveries.silver_patents_load),
        ("exclusivity", deliveries.silver_exclusivity_load),
    ],
)
def test_silver_load(spark, data_dir, files, role, query):
    cleaned = {
        key: delivery.silver(role)
        for key, delivery in model.group_deliveries(files).items()
    }
    valid = {
        key: rows
        for key, rows in cleaned.items()
        if not any(map(model.is_invalid, rows))
    }
    assert_same_rows(
        query(spark, data_dir),
        [{"delivery_id": key, **row} for key in valid for row in valid[key]],
    )


def test_gold_load(spark, data_dir, files):
    expected = [
        {"delivery_id": key, **row}
        for key, delivery in model.group_deliveries(files).items()
        for row in delivery.gold()
    ]
    assert_same_rows(deliveries.gold_load(spark, data_dir), expected)


def test_refresh_deliveries_end_to_end(spark, data_dir, files, warehouse):
    refresh_deliveries(read_table(spark, data_dir, "landed_files"), warehouse)
    gold_df = warehouse.gold().read().withColumnRenamed("archive_id", "delivery_id")
    assert_same_rows(gold_df, model.expected_latest_delivery_gold(files))


def test_delivery_uses_feed_id_of_last_file(spark, warehouse):
    files = landed_files(
        {"products.txt": make_product_file("ZINEX"), "readme.txt": "moved"}
    )
    files[-1]["feed_id"] = 2
    refresh_deliveries(make_dataframe(spark, "landed_files", files), warehouse)
    assert tuples(warehouse.gold().read(), "feed_id", "trade_name") == [(2, "ZINEX")]


def test_replay_from_bronze(spark, data_dir, files):
    expected = [
        {"file_id": file_id, "line_number": line_number, **row}
        for file_id, lines in _expected_bronze_by_file(files).items()
        if lines[0]["role"] == "products"
        for header in [(0, lines[0]["data"].removeprefix("\ufeff"))]
        for line_number, record in model.parse_records(
            [header, *((line["line_number"], line["data"]) for line in lines[1:])]
        )
        if (row := model.clean_record("products", record, lines[0]["source_file"]))
    ]
    assert_same_rows(deliveries.silver_replay_from_bronze(spark, data_dir), expected)


def test_header_drift(spark, data_dir, files):
    expected = []
    for role, file in (
        entry
        for delivery in model.group_deliveries(files).values()
        for entry in delivery.files
    ):
        if lines := model.get_non_blank_lines(file["file_bytes"]):
            header_counts, expected_columns = Counter(
                filter(None, model.parse_header(lines[0][1]))
            ), set(EXPECTED_COLUMNS[role].split())
            expected.append(
                {
                    "file_id": file["file_id"],
                    "role": role,
                    "missing_columns": sorted(expected_columns - set(header_counts)),
                    "extra_columns": sorted(set(header_counts) - expected_columns),
                    "repeated_columns": sorted(
                        name for name in header_counts if header_counts[name] > 1
                    ),
                }
            )
    assert_same_rows(header_drift_report(spark, data_dir), expected)


def test_file_health(spark, data_dir, files):
    expected = []
    for file in files:
        lines = model.decode_lines(file["file_bytes"])
        field_counts = [
            len(model.fields_of(line))
            for _, line in model.get_non_blank_lines(file["file_bytes"])
        ]
        state = {0: "empty", 1: "header_only"}.get(len(field_counts), "data")
        expected.append(
            {
                "file_id": file["file_id"],
                "file_state": "unreadable" if file["file_bytes"] is None else state,
                "total_lines": len(lines),
                "blank_lines": len(lines) - len(field_counts),
                "data_lines": len(field_counts[1:]),
                "short_lines": sum(count < field_counts[0] for count in field_counts),
                "long_lines": sum(count > field_counts[0] for count in field_counts),
                "damaged_lines": sum("\ufffd" in line for line in lines),
                "longest_line": max(map(len, lines), default=0),
            }
        )
    assert_same_rows(file_health_report(spark, data_dir), expected)


def test_line_changes(spark, data_dir, files):
    line_counts = {
        file_id: Counter(line["data"] for line in lines)
        for file_id, lines in _expected_bronze_by_file(files).items()
    }
    file_versions = {}
    for file in sorted(files, key=lambda file: (file["landed_at"], file["file_id"])):
        if file["file_id"] in line_counts:
            file_versions.setdefault(
                (file["feed_id"], model.get_file_name(file).lower()), []
            ).append(file["file_id"])
    expected = [
        {
            "file_id": current_id,
            "data": data,
            "previous_file_id": previous_id,
            "copies_change": delta,
        }
        for file_ids in file_versions.values()
        for previous_id, current_id in pairwise(file_ids)
        for data in line_counts[previous_id] | line_counts[current_id]
        if (delta := line_counts[current_id][data] - line_counts[previous_id][data])
    ]
    assert_same_rows(bronze_line_changes(spark, data_dir), expected)


def test_reconciliation(spark, data_dir, files):
    expected = []
    for delivery_id, delivery in model.group_deliveries(files).items():
        line_counts = Counter(
            role
            for role, file in delivery.files
            for _ in model.get_non_blank_lines(file["file_bytes"])[1:]
        )
        for role in line_counts:
            cleaned_rows = delivery.silver(role)
            invalid_count = sum(map(model.is_invalid, cleaned_rows))
            expected.append(
                {
                    "delivery_id": delivery_id,
                    "role": role,
                    "data_lines": line_counts[role],
                    "dropped_rows": line_counts[role] - len(cleaned_rows),
                    "invalid_rows": invalid_count,
                    "held_back_rows": (
                        len(cleaned_rows) - invalid_count if invalid_count else 0
                    ),
                    "loaded_rows": 0 if invalid_count else len(cleaned_rows),
                }
            )
    assert_same_rows(delivery_reconciliation(spark, data_dir), expected)
