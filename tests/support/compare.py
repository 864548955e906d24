"""Helpers for comparing query results as multisets of rows."""

import io
from collections import Counter
from collections.abc import Callable
from contextlib import redirect_stdout
from datetime import UTC, datetime

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import Column, DataFrame

from feedlake.definitions import load_query_sql, prepend_cleaning_ctes
from feedlake.sources.tables import SCHEMAS, table_path


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{table_path(data_dir, name)}')"
            )
        return connection.sql(statement).to_arrow_table()


def select(data_dir: str, statement: str) -> list[dict]:
    """Run a SQL statement against the input tables and cleaning CTEs, and return its rows."""
    return run_sql(data_dir, prepend_cleaning_ctes(statement)).to_pylist()


def reference_sql_rows(query: Callable, data_dir: str) -> list[dict]:
    """Run the reference SQL for ``query`` and return its rows."""
    return run_sql(data_dir, load_query_sql(query)).to_pylist()


def collect_dicts(rows: DataFrame) -> list[dict]:
    return rows.toArrow().to_pylist()


def tuples(rows: DataFrame, *columns: Column | str) -> list[tuple]:
    """Collect ``columns`` (all by default) as tuples, sorted with nulls first."""
    values = (
        tuple(row.values()) for row in collect_dicts(rows.select(*columns or "*"))
    )
    return sorted(values, key=lambda row: [(value is not None, value) for value in row])


def explain_plan(rows: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        rows.explain(mode)
    return stdout.getvalue()


def _comparison_key(value):
    """Return a hashable key for a value, treating all floats as equal."""
    if isinstance(value, dict):
        return tuple((name, _comparison_key(value[name])) for name in sorted(value))
    if isinstance(value, list):
        return tuple(map(_comparison_key, value))
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return float if isinstance(value, float) else value


def _sorted_float_values(rows: list[dict]) -> list[float]:
    row_floats = (
        (row, [row[name] for name in sorted(row) if isinstance(row[name], float)])
        for row in rows
    )
    sorted_pairs = sorted(
        (repr(_comparison_key(row)), floats) for row, floats in row_floats if floats
    )
    return [value for _, floats in sorted_pairs for value in floats]


def assert_same_rows(actual: DataFrame, expected: list[dict]) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual_rows = collect_dicts(actual)
    actual_counts = Counter(map(_comparison_key, actual_rows))
    expected_counts = Counter(map(_comparison_key, expected))
    missing = expected_counts - actual_counts
    extra = actual_counts - expected_counts
    assert (
        not missing and not extra
    ), f"{missing.total()} rows missing: {list(missing)[:2]}\n{extra.total()} rows too many: {list(extra)[:2]}"
    assert _sorted_float_values(actual_rows) == pytest.approx(
        _sorted_float_values(expected), rel=1e-9
    )
