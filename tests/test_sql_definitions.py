"""Check that each named query with an SQL definition matches that SQL's rows, column names and types."""

import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from feedlake.definitions import discover_named_queries, load_query_sql
from tests.support.compare import assert_same_rows, run_sql

QUERIES_WITH_SQL = {
    name: query
    for name, query in discover_named_queries().items()
    if load_query_sql(query)
}


def _get_spark_dtypes(schema: pa.Schema) -> list[tuple[str, str]]:
    return [
        (field.name, field.dataType.simpleString())
        for field in from_arrow_schema(schema)
    ]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_definition(spark, data_dir, name):
    actual = QUERIES_WITH_SQL[name](spark, data_dir)
    expected = run_sql(data_dir, load_query_sql(QUERIES_WITH_SQL[name]))
    assert actual.dtypes == _get_spark_dtypes(expected.schema)
    assert_same_rows(actual, expected.to_pylist())
