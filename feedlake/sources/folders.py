"""Read a landing folder as the ``landed_archives`` and ``landed_files`` tables, with one row per file.

Partition-style directories such as ``feed_id=3`` anywhere in a file's path set the corresponding column, with
timestamps encoded as epoch microseconds. Without this metadata, a file defaults to feed 0, its landing time is its
modification time, and its ID is a hash of that time and its path. Following Spark's convention, names starting with
``.`` or ``_`` are hidden; use one of these prefixes while a copy is in progress.

Creating and listing a directory costs as much as writing and reading a small file, so metadata can also be given as
comma-terminated name prefixes, as in ``feed_id=3/delivery_id=7,file_id=9,products.txt``.
"""

import os
import re
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    shiftrightunsigned,
    substr,
    timestamp_micros,
    timestamp_millis,
    when,
    xxhash64,
    zeroifnull,
)

from feedlake.functions.text import base_name
from feedlake.operators.frames import get_num_shuffle_partitions
from feedlake.operators.joins import broadcast_if_few
from feedlake.sinks.scratch import stage
from feedlake.sinks.storage import Location, glob_as_regex
from feedlake.sources import mounted
from feedlake.sources.roles import file_name
from feedlake.sources.tables import file_stream

# Spark's size limit for reading a file as a single value: 2 GB unless configured lower.
MAX_BYTES_SETTING = "spark.sql.sources.binaryFile.maxLength"

ARCHIVE_GLOB = "*.[zZ][iI][pP]"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_SCAN_OPTIONS = {
    "recursiveFileLookup": "true",
    "ignoreMissingFiles": "true",
    "ignoreCorruptFiles": "true",
}
_STATUS_SCHEMA = pa.schema(
    {"path": pa.string(), "length": pa.int64(), "modified": pa.int64()}
)
_CONCURRENT_STATUS_CALLS = 32
_GLOB_METACHAR_PATTERN = r"[\[\]{}*?\\]"
_PATH_METADATA_PATTERN = (
    "(?:feed_id|delivery_id|file_id|archive_id|landed_at|fetched_at)=-?[0-9]+[/,]"
)


def read_folder(
    spark: SparkSession, folder: str | Sequence[str], glob: str = "*"
) -> DataFrame:
    """Read each file under ``folder`` once, returning its ``path``, ``modificationTime``, ``length`` and ``content``.

    The content is null if the read fails or the file exceeds the size limit (``is_too_large``). Folders on a shared
    mount are listed and read on executors. Glob patterns, path lists and other file systems use Spark's file source.
    """
    max_bytes = int(spark.conf.get(MAX_BYTES_SETTING))
    if root := _resolve_mounted_path(spark, folder):
        listed = mounted.list_files(spark, root).filter(
            base_name(col("path")).rlike(glob_as_regex(spark, glob))
        )
        files = stage(
            mounted.with_content(listed, max_bytes).select(
                "path", _modification_time(), "length", "content"
            )
        )
    else:
        scan = _scan(spark, folder, glob)
        num_partitions = max(
            get_num_shuffle_partitions(scan), spark.sparkContext.defaultParallelism
        )
        loaded_files = stage(
            scan.filter(col("length") <= max_bytes).coalesce(num_partitions)
        )
        files = loaded_files.unionByName(_skipped_files(scan, loaded_files))
    return files.withColumn("is_too_large", col("length") > max_bytes)


def list_empty_files(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """Return the ``read_folder`` rows for zero-byte files without opening any file."""
    scan = _scan(spark, folder, glob)
    return _skipped_files(scan, scan).filter(col("length") == 0)


def stream_paths(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """Stream the ``path`` of each file that lands under ``folder``, with glob characters escaped for ``read_folder``.

    An empty file triggers a micro-batch but produces no row.
    """
    files = file_stream(spark, _BINARY_FILE_SCHEMA).load(
        folder, "binaryFile", pathGlobFilter=glob, **_SCAN_OPTIONS
    )
    return files.select(
        regexp_replace("path", _GLOB_METACHAR_PATTERN, r"\\$0").alias("path")
    )


def read_archive_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read ZIP files under ``folder`` as landed archives. Empty, unreadable and oversized files count as broken."""
    return as_archives(read_folder(spark, folder, ARCHIVE_GLOB))


def read_file_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read extracted files under ``folder`` as landed files, with null bytes if unreadable or ``is_too_large``."""
    return as_landed_files(read_folder(spark, folder), folder)


def is_archive() -> Column:
    """Return whether a ``read_folder`` row is a downloaded archive rather than a file extracted from one."""
    return lower("path").endswith(".zip") & isnull(
        coalesce(_extract_path_value("file_id"), _extract_path_value("delivery_id"))
    )


def as_archives(files: DataFrame) -> DataFrame:
    """Convert ``read_folder`` rows to landed archives."""
    return files.withColumns(
        {
            "archive_id": coalesce(
                _extract_path_value("archive_id"), xxhash64("path", "modificationTime")
            ),
            "feed_id": zeroifnull(_extract_path_value("feed_id")),
            "fetched_at": coalesce(
                timestamp_micros(_extract_path_value("fetched_at")), "modificationTime"
            ),
            "zip_bytes": col("content"),
        }
    ).drop("modificationTime", "content")


def as_landed_files(files: DataFrame, folder: str) -> DataFrame:
    """Convert ``read_folder`` rows to landed files.

    If the path has no delivery ID, it is derived from the first non-metadata directory below ``folder``, falling back
    to the parent directory. Among files with the same name in a delivery, the last path gets the highest generated ID.
    """
    relative_path = substr(
        "path", lit(len(Location(files.sparkSession, folder).absolute()) + 2)
    )
    delivery_folder = regexp_extract(
        relative_path, f"^(?:{_PATH_METADATA_PATTERN})*+(?:[^/]+/)?", 0
    )
    files = files.withColumn(
        "delivery_id",
        coalesce(_extract_path_value("delivery_id"), xxhash64(delivery_folder)),
    )
    file_path = regexp_replace(
        relative_path, f"(?<![^/])(?:{_PATH_METADATA_PATTERN})++", ""
    )

    last_path = F.max("path").over(
        Window.partitionBy("delivery_id", file_name(file_path))
    )
    files_without_id = files.filter(isnull(_extract_path_value("file_id")))
    shadowed = files_without_id.select(
        "path", (col("path") < last_path).alias("is_shadowed")
    ).filter("is_shadowed")
    generated_id = shiftrightunsigned(xxhash64("path", "modificationTime"), 1)
    output_columns = {
        "file_id": coalesce(
            _extract_path_value("file_id"),
            when(col("is_shadowed"), -generated_id),
            generated_id,
        ),
        "feed_id": zeroifnull(_extract_path_value("feed_id")),
        "landed_at": coalesce(
            timestamp_micros(_extract_path_value("landed_at")), "modificationTime"
        ),
        "file_path": file_path,
        "file_bytes": col("content"),
    }
    flagged_files = files.join(broadcast_if_few(stage(shadowed)), "path", "left")
    # Stage the result: a load scans these rows many times and would otherwise re-evaluate the path regexes each time.
    return stage(
        flagged_files.withColumns(output_columns).drop(
            "modificationTime", "content", "is_shadowed"
        )
    )


def _extract_path_value(column: str) -> Column:
    return regexp_extract(
        "path", f"/(?:{_PATH_METADATA_PATTERN})*?{column}=(-?[0-9]+)[/,]", 1
    ).try_cast("bigint")


def _resolve_mounted_path(
    spark: SparkSession, folder: str | Sequence[str]
) -> str | None:
    """Return the local path of ``folder``, or None unless it is a single literal directory on a mounted file system."""
    if not isinstance(folder, str) or re.search(_GLOB_METACHAR_PATTERN, folder):
        return None
    uri = Location(spark, folder).absolute()
    local_path = uri.removeprefix(mounted.SCHEME)
    return (
        local_path
        if uri.startswith(mounted.SCHEME) and os.path.isdir(local_path)
        else None
    )


def _modification_time() -> Column:
    return timestamp_millis(zeroifnull("modified")).alias("modificationTime")


def _scan(spark: SparkSession, folder: str | Sequence[str], glob: str) -> DataFrame:
    return spark.read.load(
        folder, "binaryFile", _BINARY_FILE_SCHEMA, pathGlobFilter=glob, **_SCAN_OPTIONS
    )


def _skipped_files(scan: DataFrame, loaded_files: DataFrame) -> DataFrame:
    """Return rows for files listed by ``scan`` but missing from ``loaded_files``. Spark skips empty files."""
    spark = scan.sparkSession

    def get_status(path: str) -> dict:
        return dict(
            zip(_STATUS_SCHEMA.names, (path, *Location(spark, path).size_and_time()))
        )

    paths = pa.array(
        [unquote(re.sub("^([^:/]+):///", r"\1:/", uri)) for uri in scan.inputFiles()],
        pa.string(),
    )
    missing = (
        spark.createDataFrame(pa.table({"path": paths}))
        .join(loaded_files, "path", "left_anti")
        .toArrow()
    )
    with ThreadPoolExecutor(_CONCURRENT_STATUS_CALLS) as pool:
        statuses = pa.Table.from_pylist(
            list(pool.map(get_status, missing["path"].to_pylist())), _STATUS_SCHEMA
        )
    return spark.createDataFrame(statuses).select(
        "path",
        _modification_time(),
        "length",
        when(col("length") == 0, lit(b"")).alias("content"),
    )
