"""Decode file contents into numbered lines.

The unit of work is a *block*: consecutive ``lines`` from one file, with their line offset (``lines_before``) and the
file's ``header`` and ``header_line_number``. Blocks can be numbered and parsed independently, so a large file is
processed in parallel, and no window or join is needed to find a line's number or header.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    element_at,
    isnotnull,
    isnull,
    lit,
    lower,
    md5,
    octet_length,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    size,
    when,
)

from feedlake.functions.delimited import (
    decode,
    get_leading_lines,
    split_lines,
    normalize_line_endings,
    strip_byte_order_mark,
)
from feedlake.functions.text import base_name, map_values
from feedlake.layout import FILE_ROLES, RECORD_TYPES, RecordType
from feedlake.operators.joins import pinned_if_few
from feedlake.sources.roles import assign_roles, file_name

# Files larger than MAX_SINGLE_BLOCK_BYTES are split into blocks of up to BLOCK_LINES lines.
MAX_SINGLE_BLOCK_BYTES = 128 << 10
BLOCK_LINES = 1000


def to_blocks(chunks: DataFrame) -> DataFrame:
    """Decode each file chunk (``content``, ``lines_before``, ``earlier_header``) into one block."""
    return _with_lines(_decode_chunks(chunks))


def file_blocks(files: DataFrame) -> DataFrame:
    """Split each row's ``file_bytes`` into blocks. A null or empty file produces one block with no lines.

    A small file becomes a single block and stays in its input partition. Only blocks from large files are shuffled.
    """
    whole_files = files.withColumns(
        {
            "content": coalesce("file_bytes", lit(b"")),
            "lines_before": lit(0).cast("bigint"),
            "earlier_header": lit(None).cast("string"),
        }
    ).drop("file_bytes")
    is_large = octet_length("content") > MAX_SINGLE_BLOCK_BYTES
    block_texts = regexp_extract_all(
        "text", lit(rf"(?:[^\n]*+\n|[^\n]++){{1,{BLOCK_LINES}}}+"), 0
    )
    large_file_blocks = (
        _decode_chunks(whole_files.filter(is_large))
        .select("*", posexplode(block_texts).alias("block_no", "run"))
        .withColumns(
            {
                "text": col("run"),
                "lines_before": col("block_no").cast("bigint") * BLOCK_LINES,
            }
        )
        .drop("block_no", "run")
        .repartition("file_id", "lines_before")
    )
    return _with_lines(
        _decode_chunks(whole_files.filter(~is_large)).unionByName(large_file_blocks)
    )


def _decode_chunks(chunks: DataFrame) -> DataFrame:
    """Decode chunks and extract their headers without the BOM. The BOM stays on line 1, which is never a data line."""
    text = col("text")
    leading_lines = get_leading_lines(
        when(col("lines_before") == 0, strip_byte_order_mark(text)).otherwise(text)
    )
    header = coalesce("earlier_header", element_at(leading_lines, -1))
    # Keep this non-nullable, or Spark would decode every chunk again for a null check ahead of the line filters.
    header_number = coalesce(
        when(isnull("earlier_header"), col("lines_before") + size(leading_lines)),
        lit(0),
    )
    decoded = chunks.withColumn(
        "text", normalize_line_endings(decode(col("content")))
    ).drop("content")
    return decoded.withColumns(
        {"header": header, "header_line_number": header_number}
    ).drop("earlier_header")


def _with_lines(decoded: DataFrame) -> DataFrame:
    return decoded.withColumn("lines", split_lines(col("text"))).drop("text")


def listing_blocks(
    files: DataFrame,
    record_types: Sequence[RecordType] = RECORD_TYPES,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return blocks of readable landed files whose role matches ``record_types``, retaining the ``keep`` columns.

    Almost every file with a recognised name is assigned its role, so only the IDs of excluded files are anti-joined.
    """
    path = col("file_path")
    names = [
        name
        for name, role in FILE_ROLES.items()
        if any(role == record_type.role for record_type in record_types)
    ]
    excluded_ids = (
        assign_roles(files)
        .filter(lower("source_file").isin(names) & isnull("role"))
        .select("file_id")
    )
    candidates = files.filter(file_name(path).isin(names) & isnotnull("file_bytes"))
    return file_blocks(
        candidates.join(pinned_if_few(excluded_ids), "file_id", "left_anti").select(
            *keep,
            "delivery_id",
            "file_id",
            base_name(path).alias("source_file"),
            md5("file_bytes").alias("source_hash"),
            map_values(file_name(path), FILE_ROLES).alias("role"),
            "file_bytes",
        )
    )


def numbered_lines(blocks: DataFrame) -> DataFrame:
    """Explode blocks into one row per ``line`` with its 1-based ``line_number``. Both are null for an empty block."""
    return (
        blocks.select("*", posexplode_outer("lines").alias("offset", "line"))
        .withColumn("line_number", col("lines_before") + col("offset") + 1)
        .drop("lines", "lines_before", "offset")
    )
