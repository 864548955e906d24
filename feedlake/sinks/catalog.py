"""Register Parquet folders as external tables in the Spark catalog so that SQL can query them by name."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession

from feedlake.sinks.storage import Location

# Table properties: the DDL an entry was created with, its registered folder and its last published load number.
_LAYOUT = "feedlake.layout"
_FOLDER = "feedlake.folder"
_LOADS = "feedlake.loads"


@dataclass(frozen=True)
class CatalogEntry:
    """The table ``name``, as in ``gold.enriched_products``. Changing an entry never touches a file."""

    spark: SparkSession
    name: str

    def loads_shown(self, folder: str) -> int | None:
        """Return the last published load number for ``folder``, or None if it is not the registered folder."""
        properties = self._properties()
        return int(properties[_LOADS]) if properties.get(_FOLDER) == folder else None

    def mark_shown(self, folder: str, load_number: int) -> None:
        self._alter(
            f"SET TBLPROPERTIES ('{_FOLDER}' = {_sql_string_literal(folder)}, '{_LOADS}' = '{load_number}')"
        )

    def point_at(self, folder: str, schema: str, partition_by: Sequence[str]) -> None:
        """Set the table location to ``folder``.

        This is atomic if the table is unpartitioned and its schema is unchanged; otherwise it is dropped and recreated.
        """
        ddl = f"({schema}) USING parquet" + (
            f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        )
        if self._properties().get(_LAYOUT) == ddl and not partition_by:
            self._alter(
                f"SET LOCATION {_sql_string_literal(Location(self.spark, folder).absolute())}"
            )
            self.spark.catalog.refreshTable(self.name)
            return
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.name.split('.')[0]}")
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")
        self.spark.sql(
            f"CREATE TABLE {self.name} {ddl} LOCATION {_sql_string_literal(Location(self.spark, folder).absolute())}"
            f" TBLPROPERTIES ('{_LAYOUT}' = {_sql_string_literal(ddl)})"
        )

    def add_partitions(
        self, partition_by: Sequence[str], patterns: Iterable[Location]
    ) -> None:
        """Register the partition folders that match any of ``patterns`` in a single statement."""
        partitions = []
        for folder in (folder for pattern in patterns for folder in pattern.matches()):
            partition_spec = (
                segment.split("=", 1)
                for segment in folder.split("/")[-len(partition_by) :]
            )
            partitions.append(
                f"PARTITION ({', '.join(f'{name} = {_sql_string_literal(value)}' for name, value in partition_spec)})"
            )
        if partitions:
            self._alter(f"ADD IF NOT EXISTS {' '.join(partitions)}")

    def _alter(self, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.name} {clause}")

    def _properties(self) -> dict[str, str]:
        if not self.spark.catalog.tableExists(self.name):
            return {}
        properties = dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect())
        if _LAYOUT not in properties:
            raise ValueError(
                f"{self.name} is someone else's table: give the warehouse a catalog prefix"
            )
        return properties


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
