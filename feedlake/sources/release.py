"""Read a single extracted release, using input splits to support text files of any size."""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    isnotnull,
    lit,
    make_valid_utf8,
    min_by,
    monotonically_increasing_id,
)

from feedlake.functions.text import is_blank
from feedlake.layout import RECORD_TYPES, RecordType, Listing
from feedlake.operators.joins import broadcast_if_few
from feedlake.sinks.scratch import stage
from feedlake.sinks.storage import Location
from feedlake.sources.delimited import is_data_line, extract_fields, with_positions
from feedlake.sources.roles import assign_roles
from feedlake.sources.tables import SCHEMAS

logger = logging.getLogger(__name__)


def read_release_folder(spark: SparkSession, folder: str) -> Listing:
    """Read the raw rows of one release from the extracted text files anywhere under ``folder``.

    If files share a name, the path that sorts last is used. Files that cannot be opened are logged and skipped.
    """
    paths = sorted(Location(spark, folder).files())
    files = spark.createDataFrame(
        list(enumerate(paths)), "file_id bigint, file_path string"
    )
    # Safe to collect: at most five files have a role.
    selected_files = (
        assign_roles(files.withColumn("delivery_id", lit(0)))
        .filter(isnotnull("role"))
        .collect()
    )
    if not selected_files:
        raise FileNotFoundError(f"{folder} holds no product file")
    paths_by_role = {record_type.role: [] for record_type in RECORD_TYPES}
    for path, role in ((paths[file.file_id], file.role) for file in selected_files):
        if Location(spark, path).can_be_read():
            paths_by_role[role].append(path)
        else:
            logger.warning("%s cannot be read, and is left out", path)
    return Listing(
        *(
            _read_text_files(spark, record_type, paths_by_role[record_type.role])
            for record_type in RECORD_TYPES
        )
    )


def _read_text_files(
    spark: SparkSession, record_type: RecordType, paths: list[str]
) -> DataFrame:
    if not paths:
        return spark.createDataFrame([], SCHEMAS[record_type.raw_table])
    lines = _lines_in_order(spark, paths)
    headers = (
        lines.filter(~is_blank(col("line")))
        .groupBy("source_file")
        .agg(
            F.min("line_number").alias("header_line_number"),
            min_by("line", "line_number").alias("header"),
        )
    )
    with_headers = lines.join(
        broadcast(with_positions(headers, record_type.fields)), "source_file"
    )
    return extract_fields(
        with_headers.filter(is_data_line()), record_type.fields
    ).select("line_id", *record_type.fields)


def _lines_in_order(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read lines and number them consecutively across files, starting at 1. Only the per-split counts are sorted."""
    # Stage the lines: the IDs depend on how splits are packed into tasks and must be identical in both uses below.
    lines = stage(
        spark.read.text(paths).select(
            col("_metadata.file_name").alias("source_file"),
            col("_metadata.file_block_start").alias("split_start"),
            monotonically_increasing_id().alias("id"),
            make_valid_utf8("value").alias("line"),
        )
    )
    split_key = ["source_file", "split_start"]
    cumulative_count = F.sum(count("*")).over(Window.orderBy(split_key))
    offsets = lines.groupBy(split_key).agg(
        (cumulative_count - F.max("id")).alias("shift")
    )
    with_offsets = lines.join(broadcast_if_few(offsets), split_key)
    return with_offsets.select(
        "source_file", (col("id") + col("shift")).alias("line_number"), "line"
    )
