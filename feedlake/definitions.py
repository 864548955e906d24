"""Discovery of named queries and their DuckDB reference SQL.

A named query is a public function that takes ``(spark, data_dir)`` and returns a DataFrame. If it can be expressed in
SQL, a ``.sql`` file named after the query sits next to its module. The SQL reads the input tables by name and the
cleaning CTEs defined in ``operators/cleaned_rows.sql``. It serves as documentation and as a test oracle.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_CLEANED_ROWS_SQL_PATH = Path(__file__).parent / "operators" / "cleaned_rows.sql"
_QUERY_PACKAGES = (
    "plans",
    "streaming",
    "quality",
    "history",
    "analytics",
    "search",
    "models",
)


def discover_named_queries() -> dict[str, Query]:
    """Return all named queries, keyed by name."""
    queries = {}
    for package in _QUERY_PACKAGES:
        for module in pkgutil.iter_modules(
            [str(Path(__file__).parent / package)], f"feedlake.{package}."
        ):
            functions = inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            )
            queries |= {
                name: f
                for name, f in functions
                if f.__module__ == module.name and _is_query(f)
            }
    return queries


def _is_query(func: Callable) -> bool:
    parameters = inspect.signature(func).parameters.values()
    required = [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
    return required == ["spark", "data_dir"] and not func.__name__.startswith("_")


def prepend_cleaning_ctes(sql: str) -> str:
    """Prepend the cleaning CTEs to ``sql`` to make it a self-contained statement."""
    return f"{_CLEANED_ROWS_SQL_PATH.read_text()}\nSELECT * FROM (\n{sql}\n)"


def load_query_sql(query: Query) -> str | None:
    """Return the reference SQL for ``query``, or None if it has no SQL equivalent."""
    sql_path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return prepend_cleaning_ctes(sql_path.read_text()) if sql_path.exists() else None
