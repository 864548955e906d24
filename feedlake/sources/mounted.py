"""Distributed listing and reading of folders on a shared mount, for any number of files.

Spark's file sources collect the full listing on the driver and assign only a few files to each task, however small
they are. Here the listing is a regular DataFrame, and the number of files per task is determined by total size.
"""

import math
import os
import sys
import zlib
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, make_valid_utf8, when, zeroifnull
from pyspark.sql.pandas.types import from_arrow_schema

from feedlake.operators.frames import union_by_name
from feedlake.sinks.scratch import stage

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SCHEME = "file:"

# After visiting this many entries under a folder, a task returns the unvisited subfolders for redistribution.
WALK_ENTRIES = 2000

# Target input size per task, and the estimated cost of opening a file, in bytes.
TASK_BYTES = 64 << 20
OPEN_COST_BYTES = 4 << 10

_BATCH_BYTES = 4 << 20
_BATCH_ENTRIES = 10_000

# ``place`` holds the file system path as raw bytes, which may not be valid UTF-8.
_STATUS = {"place": pa.binary(), "length": pa.int64(), "modified": pa.int64()}
_ENTRY_SCHEMA = pa.schema(_STATUS | {"is_folder": pa.bool_()})
_FILE_SCHEMA = pa.schema(_STATUS | {"path": pa.string(), "content": pa.binary()})


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list non-hidden files with their ``path``, ``place``, ``length`` and ``modified`` (epoch ms)."""
    folders = spark.range(0, 1, 1, 1).select(lit(os.fsencode(folder)).alias("place"))
    results = []
    while True:
        entries = stage(
            folders.mapInArrow(_walk_batches, from_arrow_schema(_ENTRY_SCHEMA))
        )
        results.append(entries.where(~col("is_folder")).drop("is_folder"))
        pending_folders = entries.where("is_folder").select("place")
        if pending_folders.isEmpty():
            path = concat(lit(SCHEME), make_valid_utf8(col("place").cast("string")))
            return union_by_name(results).withColumn("path", path)
        folders = pending_folders.repartition(
            spark.sparkContext.defaultParallelism, "place"
        )


def with_content(files: DataFrame, max_bytes: int) -> DataFrame:
    """Add ``content`` to ``list_files`` rows. It is null if the read fails or the file exceeds ``max_bytes``."""

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, buffered_bytes = [], 0
            for file in batch.to_pylist():
                content = _read_verified_content(
                    file["place"], file["length"], max_bytes
                )
                if rows and buffered_bytes + len(content or b"") > _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _FILE_SCHEMA)
                    rows, buffered_bytes = [], 0
                rows.append(file | {"content": content})
                buffered_bytes += len(content or b"")
            yield pa.RecordBatch.from_pylist(rows, _FILE_SCHEMA)

    read_cost = (
        zeroifnull(when(col("length") <= max_bytes, col("length"))) + OPEN_COST_BYTES
    )
    total_cost = files.agg(zeroifnull(F.sum(read_cost))).first()[0]
    num_partitions = max(
        math.ceil(total_cost / TASK_BYTES),
        files.sparkSession.sparkContext.defaultParallelism,
    )
    partitioned_files = files.repartition(num_partitions, "place").sortWithinPartitions(
        "place"
    )
    return partitioned_files.mapInArrow(read_batches, from_arrow_schema(_FILE_SCHEMA))


def _walk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    entries = (
        entry
        for batch in batches
        for folder in batch["place"].to_pylist()
        for entry in _walk(folder)
    )
    while rows := list(islice(entries, _BATCH_ENTRIES)):
        yield pa.RecordBatch.from_pylist(rows, _ENTRY_SCHEMA)


def _walk(folder: bytes) -> Iterator[dict]:
    pending_folders, num_visited = [folder], 0
    while pending_folders and num_visited < WALK_ENTRIES:
        for entry in _iter_entries(pending_folders.pop()):
            num_visited += 1
            if entry["is_folder"] and num_visited < WALK_ENTRIES:
                pending_folders.append(entry["place"])
            else:
                yield entry
    yield from ({"place": path, "is_folder": True} for path in pending_folders)


def _iter_entries(folder: bytes) -> Iterator[dict]:
    """Yield a folder's non-hidden entries, if it still exists. Inaccessible entries count as unreadable files."""
    try:
        dir_entries = os.scandir(folder)
    except FileNotFoundError:
        return
    with dir_entries:
        for entry in (entry for entry in dir_entries if not _is_hidden(entry.name)):
            try:
                status = entry.stat()
            except FileNotFoundError:
                continue
            except OSError:
                yield {"place": entry.path, "is_folder": False}
            else:
                mtime_ms = status.st_mtime_ns // 1_000_000
                yield {
                    "place": entry.path,
                    "is_folder": entry.is_dir(),
                    "length": status.st_size,
                    "modified": mtime_ms,
                }


def _is_hidden(name: bytes) -> bool:
    return (
        name.startswith(b".")
        or (name.startswith(b"_") and b"=" not in name)
        or name.endswith(b"._COPYING_")
    )


def _read_verified_content(
    place: bytes, length: int | None, max_bytes: int
) -> bytes | None:
    if length is None or length > max_bytes:
        return None
    content = _read(place, length) if length else b""
    return None if content and _fails_checksum(place, content) else content


def _read(place: bytes, length: int = -1) -> bytes | None:
    try:
        with open(place, "rb") as file:
            return file.read(length)
    except OSError:
        return None


def _fails_checksum(place: bytes, content: bytes) -> bool:
    """Check for a mismatch with Hadoop's ``.crc`` sidecar file (magic bytes, chunk size, CRC-32 per chunk), if any."""
    crc_data = _read(b"%s/.%s.crc" % os.path.split(place)) or b""
    chunk_size = int.from_bytes(crc_data[4:8])
    if not crc_data.startswith(b"crc\0") or len(crc_data) < 8 or not chunk_size:
        return False
    actual_crcs = (
        zlib.crc32(content[i : i + chunk_size]).to_bytes(4)
        for i in range(0, len(content), chunk_size)
    )
    return not crc_data.startswith(b"".join(actual_crcs), 8)
