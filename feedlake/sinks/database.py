"""Export the warehouse layers over JDBC, for tools that can only read a relational database such as PostgreSQL."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from feedlake.sinks.warehouse import Warehouse

# A database handles far fewer concurrent writers than a cluster has tasks. Truncating preserves grants and indexes.
DEFAULT_OPTIONS = {"numPartitions": "16", "batchsize": "10000", "truncate": "true"}


def export_layers(
    warehouse: Warehouse,
    url: str,
    bronze_run_id: str | None = None,
    options: Mapping[str, str] | None = None,
) -> list[str]:
    """Append the bronze lines of ``bronze_run_id``, if given, then overwrite the database's silver and gold tables.

    The schemas ``bronze``, ``silver`` and ``gold`` must exist, and the JDBC driver for ``url`` must be on Spark's
    classpath. ``options`` are passed to Spark's JDBC writer. Unlike a load, an export is not atomic, and re-exporting
    a run's bronze lines creates duplicates. Returns the names of the tables written.
    """
    writes: list[tuple[str, str, DataFrame]] = []
    if bronze_run_id:
        bronze = warehouse.bronze()
        lines = (
            bronze.read_load(bronze_run_id)
            .select("*", "raw_content.*")
            .drop("raw_content")
        )
        writes.append((f"bronze.{bronze.name}", "append", lines))
    for layer in ("silver", "gold"):
        writes += [
            (f"{layer}.{table.name}", "overwrite", table.read())
            for table in warehouse.tables(layer)
        ]
    for name, mode, df in writes:
        df.write.jdbc(url, name, mode, {**DEFAULT_OPTIONS, **(options or {})})
    return [name for name, _, _ in writes]
