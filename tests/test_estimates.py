"""Check that sketch-based estimates stay within their documented error bounds."""

from collections import Counter

import pytest

from feedlake.analytics.patents import approx_patent_term_quantiles
from feedlake.layout import RECORD_TYPES
from feedlake.quality.values import approx_column_profile
from feedlake.quality.volumes import (
    approx_hot_keys,
    approx_patents_by_release,
    hot_applications,
)
from tests.support import line_by_line as model
from tests.support.compare import collect_dicts, select, tuples
from tests.support.inputs import read_table_rows


def _approx_distinct_count(distinct_values: set):
    return (
        pytest.approx(len(distinct_values), rel=0.05, abs=2) if distinct_values else 0
    )


def test_column_profile(spark, data_dir):
    expected = []
    for record_type in RECORD_TYPES:
        rows = read_table_rows(data_dir, record_type.raw_table)
        for field in record_type.fields:
            values = [row[field] for row in rows if row[field] is not None]
            trimmed = [value.strip(model.WHITE_SPACE) for value in values]
            exact_stats = (
                len(rows),
                len(rows) - len(values),
                trimmed.count(""),
                max(map(len, values), default=None),
            )
            expected.append(
                (
                    record_type.raw_table,
                    field,
                    *exact_stats,
                    _approx_distinct_count(set(trimmed)),
                )
            )
    assert len(expected) == 28
    assert tuples(approx_column_profile(spark, data_dir)) == sorted(expected)


def test_patents_by_release(spark, data_dir):
    lines = select(
        data_dir,
        "FROM patent_lines WHERE release_date IS NOT NULL AND patent_number <> ''",
    )
    expected, seen = [], set()
    for release in sorted({line["release_date"] for line in lines}):
        release_lines = [line for line in lines if line["release_date"] == release]
        patents, applications = (
            {line[col] for line in release_lines}
            for col in ("patent_number", "application_number")
        )
        seen |= patents
        expected.append(
            (
                release,
                len(release_lines),
                _approx_distinct_count(patents),
                _approx_distinct_count(applications),
                _approx_distinct_count(seen),
            )
        )
    assert tuples(approx_patents_by_release(spark, data_dir)) == expected


def test_term_quantiles(spark, data_dir):
    listings_sql = """
        SELECT year(min(approval_date)) AS year, max(patent_expiry_date) - min(approval_date) AS term
        FROM products JOIN patents USING (application_number, product_number)
        WHERE patent_number <> ''
        GROUP BY application_number, product_number, patent_number
    """
    terms_by_year = select(
        data_dir,
        f"SELECT year, list(term) AS terms FROM ({listings_sql}) WHERE term IS NOT NULL GROUP BY year",
    )
    expected = [
        (
            row["year"],
            len(terms),
            *(
                terms[(percentile * len(terms) - 1) // 100]
                for percentile in (10, 50, 90)
            ),
        )
        for row in terms_by_year
        for terms in [sorted(row["terms"])]
    ]
    assert tuples(approx_patent_term_quantiles(spark, data_dir)) == sorted(expected)


def _assert_hot_keys(reported: list[dict], counts: Counter) -> None:
    total = counts.total()
    assert {key for key in counts if counts[key] > 0.002 * total} <= {
        row["application_number"] for row in reported
    }
    for row in reported:
        assert counts[row["application_number"]] >= 0.001 * total
        assert row["approx_rows"] == pytest.approx(
            counts[row["application_number"]], abs=0.001 * total
        )
        assert row["total_rows"] == total


def test_hot_keys(spark, data_dir):
    appl_numbers = (row["appl_no"] for row in read_table_rows(data_dir, "past_patents"))
    counts = Counter(
        number.strip(model.WHITE_SPACE).rjust(6, "0")
        for number in appl_numbers
        if number is not None
    )
    _assert_hot_keys(collect_dicts(approx_hot_keys(spark, data_dir)), counts)


def test_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    skewed_key_expr = "CASE WHEN id % 3 = 0 THEN 1 WHEN id % 320 = 1 THEN 2 WHEN id % 700 = 2 THEN 3 ELSE id END"
    df = spark.range(400_000).selectExpr(
        f"CAST(1000000 + {skewed_key_expr} AS string) AS appl_no"
    )
    _assert_hot_keys(
        collect_dicts(hot_applications(df)),
        Counter(row["appl_no"] for row in collect_dicts(df)),
    )
