"""Plain Parquet tables with atomic, idempotent writes.

Overwriting a Parquet folder in place exposes partial data to readers and loses the old rows if the job fails.
Instead, each write (a *load*) goes to a new folder and becomes visible only once its commit marker is written::

    gold/enriched_products/v00000002/                  the current version, as ordinary Parquet files
    bronze/lines/v00000001/load=3/                     an append-only table has one partition per load
    bronze/lines/_commits/00000003.<load id>.json      the commit marker

A load id that is already committed is skipped, which lets interrupted jobs and streams resume. Nothing is
ever deleted. A table supports one writer at a time and any number of readers.
"""

import json
import logging
import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from feedlake.operators.joins import hint_semi_join_keys
from feedlake.sinks.catalog import CatalogEntry
from feedlake.sinks.storage import Location

logger = logging.getLogger(__name__)

_LOAD = "load"

# Write options for large tables that are rewritten frequently. Snappy does not compress hex ids.
ZSTD_WRITE_OPTIONS = {"compression": "zstd"}


class _Commit(NamedTuple):
    """Commit marker metadata. ``abandoned`` lists the load numbers of appends that started but never committed."""

    number: int
    version: int
    is_appended: bool
    abandoned: list[int]
    columns: dict[str, str]
    key: list[str]
    partition_by: list[str]

    def schema(self) -> str:
        columns = self.columns | ({_LOAD: "int"} if self.is_appended else {})
        return ", ".join(f"`{name}` {type_name}" for name, type_name in columns.items())


def new_load_id() -> str:
    """Generate a unique load id."""
    return uuid.uuid4().hex


@dataclass(frozen=True)
class Table:
    """A table stored at ``location``. If ``catalog_name`` is set, every load also updates its Spark catalog entry."""

    spark: SparkSession
    location: str
    key: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    write_options: Mapping[str, str] = field(default_factory=dict)
    catalog_name: str | None = None

    @property
    def name(self) -> str:
        return self.location.rsplit("/", 1)[-1]

    def exists(self) -> bool:
        """Return whether any load has been committed."""
        return any(self._markers())

    def load_ids(self) -> list[str]:
        """Return the ids of all committed loads, newest first."""
        return [marker.rsplit(".", 2)[1] for marker in self._markers()]

    def has_load(self, load_id: str) -> bool:
        """Return whether ``load_id`` has been committed."""
        return any(self._markers(load_id))

    def live_folder(self) -> str:
        """Return the current version's Parquet folder, for tools that do not use the Spark catalog."""
        return self._version_folder(self._commit())

    def read(self) -> DataFrame:
        """Read a snapshot of the table. Later loads do not change the returned DataFrame."""
        commit = self._commit()
        df = self.spark.read.schema(commit.schema()).parquet(
            self._version_folder(commit)
        )
        if commit.is_appended:
            df = df.filter(
                (col(_LOAD) <= commit.number) & ~col(_LOAD).isin(commit.abandoned)
            )
        return df.select(*commit.columns)

    def read_load(self, load_id: str) -> DataFrame:
        """Read the rows written by a single load."""
        commit = self._commit(load_id)
        return (
            self.spark.read.schema(commit.schema())
            .parquet(self._load_folder(commit))
            .select(*commit.columns)
        )

    def replace(self, df: DataFrame, load_id: str | None = None) -> None:
        """Overwrite the table with ``df``."""
        self._write(df, load_id, is_appended=False)

    def append(self, df: DataFrame, load_id: str | None = None) -> None:
        """Append ``df`` to an append-only table, creating the table if it does not exist."""
        self._write(df, load_id, is_appended=True)

    def merge(
        self,
        df: DataFrame,
        load_id: str | None = None,
        replacing: DataFrame | None = None,
    ) -> None:
        """Upsert ``df`` by key, rewriting the whole table.

        Existing rows are dropped if their key is in ``replacing``, which defaults to ``df``. Keys need not be unique
        and are compared with null-safe equality.
        """
        if not self.key:
            raise ValueError(f"{self.location} has no key to merge on")
        if self.exists() and not (load_id and self.has_load(load_id)):
            self._require_fit(self._commit(), df.schema)
            keys_df = (df if replacing is None else replacing).select(*self.key)
            join_condition = [
                col(f"stored.{name}").eqNullSafe(col(f"replaced.{name}"))
                for name in self.key
            ]
            retained_df = (
                self.read()
                .alias("stored")
                .join(
                    hint_semi_join_keys(keys_df).alias("replaced"),
                    join_condition,
                    "left_anti",
                )
            )
            df = retained_df.unionByName(df)
        self.replace(df, load_id)

    def also_name(self, load_id: str) -> None:
        """Commit ``load_id`` as an alias of the latest load, without writing any rows."""
        _validate_load_id(load_id)
        if not self.has_load(load_id):
            self._mark(self._commit(), load_id)

    def publish(self) -> None:
        """Sync the table's Spark catalog entry with the latest commit, if ``catalog_name`` is set."""
        if not self.catalog_name:
            return
        commit = self._commit()
        entry = CatalogEntry(self.spark, self.catalog_name)
        folder = self._version_folder(commit)
        partition_by = [_LOAD] * commit.is_appended + commit.partition_by
        last_published = entry.loads_shown(folder)
        if last_published is None:
            entry.point_at(folder, commit.schema(), partition_by)
        if partition_by:
            pattern = "".join(f"/{name}=*" for name in commit.partition_by)
            load_numbers = set(
                range(
                    last_published + 1 if last_published else commit.version,
                    commit.number + 1,
                )
            ) - set(commit.abandoned)
            load_paths = (
                self._load_folder(commit._replace(number=number))
                for number in load_numbers
            )
            entry.add_partitions(
                partition_by,
                (Location(self.spark, path + pattern) for path in load_paths),
            )
        entry.mark_shown(folder, commit.number)

    def superseded_folders(self) -> list[str]:
        """List the folders of earlier versions. A retention policy may expire them once they have no active readers."""
        current_version = self._commit().version
        version_folders = Location(self.spark, f"{self.location}/v*").matches()
        return [
            folder
            for folder in version_folders
            if int(folder.rsplit("/v", 1)[1]) < current_version
        ]

    def _markers(self, load_id: str = "*") -> Iterator[str]:
        return Location(
            self.spark, f"{self.location}/_commits/*.{load_id}.json"
        ).matches()

    def _commit(self, load_id: str = "*") -> _Commit:
        """Read the commit for ``load_id``, or the latest commit by default."""
        marker = next(self._markers(load_id), None)
        if marker is None:
            raise FileNotFoundError(f"{self.location} has no finished load {load_id}")
        return _Commit(**json.loads(Location(self.spark, marker).read_text()))

    def _version_folder(self, commit: _Commit) -> str:
        return f"{self.location}/v{commit.version:08d}"

    def _load_folder(self, commit: _Commit) -> str:
        return self._version_folder(commit) + (
            f"/{_LOAD}={commit.number}" if commit.is_appended else ""
        )

    def _require_fit(self, last_commit: _Commit, schema: StructType) -> None:
        if last_commit.columns != _column_types(schema):
            raise ValueError(
                f"{self.location} is not a table of {_column_types(schema)}"
            )

    def _write(self, df: DataFrame, load_id: str | None, is_appended: bool) -> None:
        load_id = load_id or new_load_id()
        _validate_load_id(load_id)
        if not self.has_load(load_id):
            commit = self._next_commit(df.schema, is_appended)
            df.write.options(**self.write_options).partitionBy(
                *self.partition_by
            ).parquet(self._load_folder(commit))
            self._mark(commit, load_id)
            logger.info("published %s", self._load_folder(commit))
        self.publish()

    def _mark(self, commit: _Commit, load_id: str) -> None:
        marker = Location(
            self.spark, f"{self.location}/_commits/{commit.number:08d}.{load_id}.json"
        )
        marker.publish_text(json.dumps(commit._asdict()))

    def _next_commit(self, schema: StructType, is_appended: bool) -> _Commit:
        """Build the next commit, skipping load numbers whose folder exists so that retries write to a clean folder."""
        new_commit = _Commit(
            0,
            0,
            is_appended,
            [],
            _column_types(schema),
            list(self.key),
            list(self.partition_by),
        )
        last_commit = self._commit() if self.exists() else new_commit
        if last_commit.key != new_commit.key or (
            is_appended
            and (
                not last_commit.is_appended
                or last_commit.partition_by != new_commit.partition_by
            )
        ):
            raise ValueError(
                f"{self.location} is not a table of this kind, with key {new_commit.key}"
            )
        if is_appended:
            self._require_fit(last_commit, schema)
        for number in count(last_commit.number + 1):
            commit = new_commit._replace(number=number, version=number)
            if is_appended and last_commit.number:
                commit = last_commit._replace(
                    number=number,
                    abandoned=[
                        *last_commit.abandoned,
                        *range(last_commit.number + 1, number),
                    ],
                )
            if not Location(self.spark, self._load_folder(commit)).exists():
                return commit


def _validate_load_id(load_id: str) -> None:
    if not re.fullmatch(r"[A-Za-z0-9_-]+", load_id):
        raise ValueError(
            f"a load id may hold only letters, digits, '_' and '-': {load_id!r}"
        )


def _column_types(schema: StructType) -> dict[str, str]:
    return {column.name: column.dataType.simpleString() for column in schema}
