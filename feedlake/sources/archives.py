"""Unpack ZIP archives into rows. Spark has no ZIP codec, so this is the only step of a load that runs in Python.

Members are streamed and emitted in chunks, so task memory does not grow with an archive's uncompressed size and
downstream steps can process a large member in parallel. Lines of listing files are never split, however long. Member
paths are treated purely as data and are never used to create files.
"""

import hashlib
import io
import lzma
import posixpath
import struct
import sys
import zipfile
import zlib
from collections.abc import Callable, Iterator
from functools import cache
from typing import IO

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, timestamp_micros, unix_micros
from pyspark.sql.pandas.types import from_arrow_schema

from feedlake.functions.delimited import BYTE_ORDER_MARK
from feedlake.functions.text import WHITE_SPACE, base_name
from feedlake.layout import COMBINED_PRODUCT_FILE, FILE_ROLES, FILE_STATUSES
from feedlake.operators.frames import repartition_if_small

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHUNK_BYTES = 64 << 10

# Archives up to this uncompressed size are cached in memory so that they are decompressed only once.
IN_MEMORY_BYTES = 16 << 20

# Storage layout for members. Small row groups let many tasks read the chunks of one large archive without a shuffle.
MEMBER_LAYOUT = {
    "partition_by": ["role"],
    "write_options": {
        "parquet.block.size": str(4 << 20),
        "parquet.page.size.row.check.max": "100",
    },
}

# Values of ``state``: per entry, or per archive if it is corrupt or empty.
UNPACKED = "unpacked"
FOLDER = "folder"
UNSAFE_PATH = "unsafe_path"
SUPERSEDED = "superseded"
BROKEN_ARCHIVE = "broken_archive"
EMPTY_ARCHIVE = "empty_archive"

# Exceptions raised by zipfile and its codecs for corrupt, encrypted or unsupported archives.
_ZIP_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

_MEMBER_SCHEMA = pa.schema(
    {
        "archive_id": pa.int64(),
        "feed_id": pa.int64(),
        "fetched_at": pa.int64(),
        "state": pa.string(),
        "problem": pa.string(),
        "member_no": pa.int32(),
        "member_path": pa.string(),
        "size_bytes": pa.int64(),
        "content_md5": pa.string(),
        "piece_no": pa.int64(),
        "lines_before": pa.int64(),
        "earlier_header": pa.string(),
        "content": pa.binary(),
        "role": pa.string(),
    }
)
_CHUNKS_PER_BATCH = 500


def unpack(
    archives: DataFrame, piece_bytes: int = CHUNK_BYTES, listings_only: bool = False
) -> DataFrame:
    """Extract the members of landed archives, each with a ``state`` and, for listing files, a ``role``.

    An unpacked file has one row per ``content`` chunk; concatenating the chunks in ``piece_no`` order gives its exact
    bytes. Chunks of a listing file store their line offset in ``lines_before``, and those after the header store it in
    ``earlier_header``. With ``listings_only``, other files are checked for corruption and get one row without content.
    Each skipped entry, corrupt archive and empty archive gets a single status row.
    """

    def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for archive in (archive for batch in batches for archive in batch.to_pylist()):
            for member in _archive_rows(
                archive.pop("zip_bytes"), piece_bytes, listings_only
            ):
                rows.append(archive | member)
                if len(rows) == _CHUNKS_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(rows, _MEMBER_SCHEMA)
                    rows = []
        yield pa.RecordBatch.from_pylist(rows, _MEMBER_SCHEMA)

    return (
        repartition_if_small(archives, ["archive_id"])
        .select(
            "archive_id",
            "feed_id",
            unix_micros("fetched_at").alias("fetched_at"),
            "zip_bytes",
        )
        .mapInArrow(unpack_batches, from_arrow_schema(_MEMBER_SCHEMA))
        .withColumn("fetched_at", timestamp_micros("fetched_at"))
    )


def unpacked_files(members: DataFrame) -> DataFrame:
    """Return one row per unpacked file in ``members``."""
    first_chunks = members.where((col("state") == UNPACKED) & (col("piece_no") == 0))
    return first_chunks.select(
        "archive_id", "member_path", "member_no", "size_bytes", "content_md5"
    )


def unpacking_problems(members: DataFrame) -> DataFrame:
    """Return the corrupt archives and skipped files in ``members``."""
    problems = members.where(col("state").isin(BROKEN_ARCHIVE, UNSAFE_PATH, SUPERSEDED))
    return problems.select(
        "archive_id", "feed_id", "member_no", "member_path", "state", "problem"
    )


def listing_chunks(members: DataFrame) -> DataFrame:
    """Select the chunks of members that have a role, in the schema expected by ``lines.to_blocks``."""
    return members.where(isnotnull("role")).select(
        "feed_id",
        "archive_id",
        base_name(col("member_path")).alias("source_file"),
        col("content_md5").alias("source_hash"),
        "role",
        "lines_before",
        "earlier_header",
        "content",
    )


def is_safe_path(path: str) -> bool:
    """Return whether a member's path stays within the archive root (no path traversal)."""
    return not path.startswith("/") and posixpath.normpath(path).split("/")[0] != ".."


def _archive_rows(
    zip_bytes: bytes | None, piece_bytes: int, listings_only: bool
) -> Iterator[dict]:
    """Yield an archive's rows. Safe files are checksummed before chunking, as one bad file invalidates the archive."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(zip_bytes or b""))
        entries = dict(enumerate(archive.infolist(), start=1))
        paths = {member_no: entry.filename for member_no, entry in entries.items()}
        safe_files = [
            member_no
            for member_no, path in paths.items()
            if is_safe_path(path) and not path.endswith("/")
        ]
        open_member = _make_member_opener(archive)
        digests = {
            member_no: _digest(open_member(entries[member_no]))
            for member_no in safe_files
        }
    except _ZIP_ERRORS as error:
        yield {
            "state": BROKEN_ARCHIVE,
            "problem": "nothing was downloaded" if zip_bytes is None else ascii(error),
        }
        return

    if not entries:
        yield {"state": EMPTY_ARCHIVE}
    last_member_by_path = {paths[member_no]: member_no for member_no in safe_files}
    roles = _assign_member_roles(
        {
            posixpath.basename(paths[member_no]).lower(): member_no
            for member_no in safe_files
        }
    )
    for member_no, path in paths.items():
        member = {"member_no": member_no, "member_path": path}
        if member_no not in digests:
            yield member | {"state": FOLDER if is_safe_path(path) else UNSAFE_PATH}
        elif last_member_by_path[path] != member_no:
            yield member | {"state": SUPERSEDED}
        else:
            member |= digests[member_no] | {
                "state": UNPACKED,
                "role": roles.get(member_no),
            }
            if member_no in roles:
                chunks = _iter_line_chunks(open_member(entries[member_no]), piece_bytes)
            else:
                chunks = (
                    [{}]
                    if listings_only
                    else _iter_byte_chunks(open_member(entries[member_no]), piece_bytes)
                )
            yield from (
                member | chunk | {"piece_no": chunk_no}
                for chunk_no, chunk in enumerate(chunks)
            )


def _assign_member_roles(last_member_by_name: dict[str, int]) -> dict[int, str]:
    """Map the member numbers of listing files to their roles, following the rules in ``sources.roles``."""
    product_files = {
        COMBINED_PRODUCT_FILE
    } & last_member_by_name.keys() or FILE_STATUSES.keys() & last_member_by_name.keys()
    other_files = (
        FILE_ROLES.keys() - FILE_STATUSES.keys()
    ) & last_member_by_name.keys()
    return (
        {
            last_member_by_name[name]: FILE_ROLES[name]
            for name in product_files | other_files
        }
        if product_files
        else {}
    )


def _make_member_opener(
    archive: zipfile.ZipFile,
) -> Callable[[zipfile.ZipInfo], IO[bytes]]:
    if sum(entry.file_size for entry in archive.infolist()) > IN_MEMORY_BYTES:
        return archive.open
    # Request one byte past the declared size so that the read stays bounded but reaches EOF and validates the entry.
    read_cached = cache(lambda entry: archive.open(entry).read(entry.file_size + 1))
    return lambda entry: io.BytesIO(read_cached(entry))


def _digest(stream: IO[bytes]) -> dict:
    digest = hashlib.md5(usedforsecurity=False)
    size = 0
    while chunk := stream.read(CHUNK_BYTES):
        digest.update(chunk)
        size += len(chunk)
    return {"size_bytes": size, "content_md5": digest.hexdigest()}


def _iter_byte_chunks(stream: IO[bytes], piece_bytes: int) -> Iterator[dict]:
    """Split a file into chunks of at most ``piece_bytes``. An empty file yields one empty chunk."""
    yield {"content": stream.read(piece_bytes)}
    while content := stream.read(piece_bytes):
        yield {"content": content}


def _iter_line_chunks(stream: IO[bytes], piece_bytes: int) -> Iterator[dict]:
    """Split a file at the first line break after every ``piece_bytes``. An empty file yields one empty chunk."""
    # Latin-1 maps bytes to characters one to one, so the reader detects LF, CRLF and CR without altering the data.
    reader = io.TextIOWrapper(stream, encoding="latin-1", newline="")
    contents = iter(
        lambda: (reader.read(piece_bytes) + reader.readline()).encode("latin-1"), b""
    )
    chunk = {"lines_before": 0, "earlier_header": None, "content": next(contents, b"")}
    yield chunk
    for content in contents:
        lines = chunk["content"].splitlines()
        header = chunk["earlier_header"] or _find_header(
            lines, starts_file=chunk["lines_before"] == 0
        )
        chunk = {
            "lines_before": chunk["lines_before"] + len(lines),
            "earlier_header": header,
            "content": content,
        }
        yield chunk


def _find_header(lines: list[bytes], starts_file: bool) -> str | None:
    decoded_lines = [line.decode(errors="replace") for line in lines]
    if starts_file:
        decoded_lines[0] = decoded_lines[0].removeprefix(BYTE_ORDER_MARK)
    return next((line for line in decoded_lines if line.strip(WHITE_SPACE)), None)
