"""The bronze layer: every non-blank line of the listing files, unparsed, with its source and ingestion timestamp."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by, struct

from feedlake.functions.delimited import strip_byte_order_mark
from feedlake.functions.text import WHITE_SPACE, strip
from feedlake.layout import RecordType
from feedlake.operators.joins import join_aggregate
from feedlake.sources.delimited import extract_fields, with_positions
from feedlake.sources.lines import numbered_lines

# Characters trimmed from a bronze line: whitespace and the four ASCII separator control characters.
LINE_PADDING = WHITE_SPACE + "\x1c\x1d\x1e\x1f"


def bronze_line_text() -> Column:
    """Return the trimmed ``line`` as stored in bronze, or '' for a blank line, which is not stored."""
    return strip(col("line"), LINE_PADDING)


def trim_lines(blocks: DataFrame) -> DataFrame:
    """Number the lines of ``blocks`` and add their trimmed text as ``data``. Blank lines are numbered, then dropped."""
    return (
        numbered_lines(blocks)
        .withColumn("data", bronze_line_text())
        .filter(col("data") != "")
    )


def bronze_rows(
    blocks: DataFrame,
    lineage_columns: Sequence[str],
    ingested_at: datetime | None = None,
) -> DataFrame:
    """Build bronze rows with ``lineage_columns`` first and a shared ingestion timestamp, which defaults to now."""
    return trim_lines(blocks).select(
        *lineage_columns,
        "source_file",
        lit(ingested_at or datetime.now(UTC)).alias("ingestion_ts"),
        "source_hash",
        struct("line_number", "data").alias("raw_content"),
        "role",
    )


def parse_bronze_lines(
    bronze: DataFrame, record_type: RecordType, file_key: Sequence[str]
) -> DataFrame:
    """Parse stored bronze lines into raw rows, using each file's first stored line as its header.

    ``file_key`` names the columns that identify a file. If a file was loaded more than once, the latest load is used.
    """
    lines = bronze.filter(col("role") == record_type.role).withColumns(
        {"line_number": col("raw_content.line_number"), "line": col("raw_content.data")}
    )
    headers = lines.groupBy(*file_key).agg(
        F.max("ingestion_ts").alias("last_ingestion"),
        F.min("line_number").alias("header_line_number"),
        strip_byte_order_mark(min_by("line", "line_number")).alias("header"),
    )
    data_lines = join_aggregate(
        lines, with_positions(headers, record_type.silver_fields), file_key
    ).filter(
        (col("ingestion_ts") == col("last_ingestion"))
        & (col("line_number") > col("header_line_number"))
    )
    return extract_fields(
        data_lines.drop("raw_content", "last_ingestion"), record_type.silver_fields
    )
