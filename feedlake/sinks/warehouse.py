"""Warehouse tables under a single target location, with one namespace per layer."""

import re
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from feedlake.layout import RecordType
from feedlake.operators.frames import union_by_name
from feedlake.sinks.scratch import create_scratch_folder
from feedlake.sinks.storage import Location
from feedlake.sinks.table import Table

NAMESPACES = ("landing", "bronze", "silver", "gold", "quarantine", "control")
CONCURRENT_WRITES = 4


@dataclass(frozen=True)
class Warehouse:
    """A target location with a folder for each of the ``NAMESPACES``. Tables are created on first write.

    Each write also registers its table in the Spark catalog, e.g. as ``gold.enriched_products``. ``catalog_prefix`` is
    prepended to the namespace to distinguish warehouses; None disables catalog registration.

    Jobs that key a layer differently (by feed, by delivery, by record id) need separate warehouses.
    """

    spark: SparkSession
    location: str
    catalog_prefix: str | None = ""

    @classmethod
    def at(cls, spark: SparkSession, target: str | None) -> "Warehouse":
        """Return the warehouse at ``target`` or, if unset, an empty, unregistered one that is deleted on exit."""
        return (
            cls(spark, target)
            if target
            else cls(spark, create_scratch_folder(spark).uri, catalog_prefix=None)
        )

    def table(self, namespace: str, name: str, **layout) -> Table:
        """Return a handle to a table, which need not exist yet. Only writers need to pass its ``layout``."""
        catalog_name = (
            f"{self.catalog_prefix}{namespace}.{re.sub('[^A-Za-z0-9]', '_', name)}"
        )
        use_catalog = self.catalog_prefix is not None
        location = f"{self.location}/{namespace}/{name}"
        return Table(
            self.spark,
            location,
            catalog_name=catalog_name if use_catalog else None,
            **layout,
        )

    def tables(self, namespace: str, name_pattern: str = "*") -> list[Table]:
        """List the existing tables in a namespace that match the glob ``name_pattern``, sorted by name."""
        folders = sorted(
            Location(
                self.spark, f"{self.location}/{namespace}/{name_pattern}"
            ).matches()
        )
        return [
            table
            for folder in folders
            if (table := self.table(namespace, folder.rsplit("/", 1)[1])).exists()
        ]

    def release_slice(
        self, namespace: str, name: str, release: date, **layout
    ) -> Table:
        """Return one release's slice of a table, stored as a separate table so it can be overwritten independently."""
        return self.table(namespace, f"{name}_{release}", **layout)

    def release_slices(self, namespace: str, name: str) -> list[Table]:
        """List the existing release slices, sorted by release date."""
        return self.tables(namespace, f"{name}_????-??-??")

    def read_release_slices(self, namespace: str, name: str, schema: str) -> DataFrame:
        """Union all release slices, or return an empty DataFrame with ``schema`` if there are none."""
        slice_dfs = [table.read() for table in self.release_slices(namespace, name)]
        return (
            union_by_name(slice_dfs)
            if slice_dfs
            else self.spark.createDataFrame([], schema)
        )

    def publish(self) -> None:
        """Register every table in the session's catalog, which starts empty unless it has a persistent metastore."""
        for namespace in NAMESPACES:
            for table in self.tables(namespace):
                table.publish()

    def bronze(self) -> Table:
        """Return the bronze table, which holds every ingested line, unparsed."""
        return self.table("bronze", "lines", partition_by=["role"])

    def silver(
        self,
        record_type: RecordType,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        **layout,
    ) -> Table:
        """Return the silver table of cleaned, valid rows for a record type."""
        return self.table(
            "silver", record_type.name, key=key, partition_by=partition_by, **layout
        )

    def gold(self, key: Sequence[str] = ()) -> Table:
        """Return the gold table of marketed products joined with their patents and exclusivities."""
        return self.table("gold", "enriched_products", key=key)

    def quarantine(self, record_type: RecordType, key: Sequence[str] = ()) -> Table:
        """Return the quarantine table of raw rows rejected from silver."""
        return self.table("quarantine", record_type.name, key=key)

    def checkpoint(self, stream_name: str) -> str:
        """Return a stream's checkpoint location. It is stored with the tables because neither is usable alone."""
        return f"{self.location}/checkpoints/{stream_name}"

    def write_together(self, writes: Iterable[Callable[[], object]]) -> None:
        """Run independent writes concurrently so that straggler tasks do not leave the cluster idle.

        Waits for all writes to finish, then raises the first failure.
        """
        with ThreadPoolExecutor(CONCURRENT_WRITES) as pool:
            futures = [
                pool.submit(inheritable_thread_target(self.spark)(write))
                for write in writes
            ]
        for future in futures:
            future.result()
