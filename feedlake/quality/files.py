"""Data quality checks on landed files: header drift, line counts, and changes since a feed's previous version."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_remove,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    md5,
    nullif,
    octet_length,
    size,
    sort_array,
    when,
)

from feedlake.functions.delimited import (
    BYTE_ORDER_MARK,
    decode,
    parse_header_names,
    get_leading_lines,
    split_fields,
    strip_byte_order_mark,
)
from feedlake.functions.text import is_blank
from feedlake.layout import RECORD_TYPES, header_name
from feedlake.operators.bronze import LINE_PADDING, trim_lines
from feedlake.operators.series import with_previous
from feedlake.operators.validation import CHECKED_FIELDS, is_dropped, is_invalid
from feedlake.sinks.scratch import stage
from feedlake.sources.delimited import is_data_line, raw_rows
from feedlake.sources.lines import file_blocks, listing_blocks, numbered_lines
from feedlake.sources.roles import assign_roles, file_name
from feedlake.sources.tables import read_table

REPLACEMENT_CHARACTER = "\ufffd"


def header_drift(files: DataFrame) -> DataFrame:
    """Return the missing, extra and duplicate column names for each listing file that has a header."""
    leading_lines = get_leading_lines(strip_byte_order_mark(decode(col("file_bytes"))))
    # The header is the only non-blank line among a file's leading lines.
    headers = files.select("file_id", explode(leading_lines).alias("header")).filter(
        ~is_blank(col("header"))
    )
    parsed = headers.select(
        "file_id",
        sort_array(array_remove(parse_header_names(col("header")), "")).alias("names"),
    )
    expected = coalesce(
        *(
            when(
                col("role") == record_type.role,
                lit(sorted(map(header_name, record_type.silver_fields))),
            )
            for record_type in RECORD_TYPES
        )
    )
    duplicates = F.filter(
        "names", lambda name, position: name == get("names", position + 1)
    )
    return parsed.join(assign_roles(files).filter(isnotnull("role")), "file_id").select(
        "file_id",
        "role",
        array_except(expected, "names").alias("missing_columns"),
        array_except("names", expected).alias("extra_columns"),
        array_distinct(duplicates).alias("repeated_columns"),
    )


def file_health(files: DataFrame) -> DataFrame:
    """Return each file's state and its counts of blank lines, ragged lines and lines with decoding errors."""
    content = nullif("file_bytes", lit(BYTE_ORDER_MARK.encode())).alias("file_bytes")
    blocks = file_blocks(
        files.select("file_id", content, isnull("file_bytes").alias("is_unreadable"))
    )
    line = col("line")
    field_count_diff = col("surplus_fields")
    metrics = {
        "total_lines": count(line),
        "blank_lines": count_if(is_blank(line)),
        "data_lines": count(field_count_diff),
        "short_lines": count_if(field_count_diff < 0),
        "long_lines": count_if(field_count_diff > 0),
        "damaged_lines": count_if(line.contains(REPLACEMENT_CHARACTER)),
        "longest_line": coalesce(F.max(length(line)), lit(0)).cast("bigint"),
    }
    state = (
        when(col("is_unreadable"), "unreadable")
        .when(col("blank_lines") == col("total_lines"), "empty")
        .when(col("data_lines") == 0, "header_only")
        .otherwise("data")
    )
    return (
        numbered_lines(
            blocks.withColumn("header_fields", size(split_fields(col("header"))))
        )
        .withColumn(
            "line",
            when(col("line_number") == 1, strip_byte_order_mark(line)).otherwise(line),
        )
        .withColumn(
            "surplus_fields",
            when(is_data_line(), size(split_fields(line)) - col("header_fields")),
        )
        .groupBy("file_id", "is_unreadable")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .select("file_id", state.alias("file_state"), *metrics)
    )


def reconcile_line_counts(files: DataFrame) -> DataFrame:
    """Count the rows dropped, invalid, held back and loaded to silver for each delivery and role with data lines.

    Valid rows are held back if the delivery has an invalid row of the same role.
    """
    dropped, invalid = (
        coalesce(
            *(
                when(col("role") == record_type.role, check(record_type))
                for record_type in RECORD_TYPES
            )
        )
        for check in (is_dropped, is_invalid)
    )
    valid_rows = col("data_lines") - col("dropped_rows") - col("invalid_rows")
    held_back_rows = when(col("invalid_rows") > 0, valid_rows).otherwise(0)
    return (
        raw_rows(listing_blocks(files), fields=CHECKED_FIELDS)
        .groupBy("delivery_id", "role")
        .agg(
            count("*").alias("data_lines"),
            count_if(dropped).alias("dropped_rows"),
            count_if(invalid).alias("invalid_rows"),
        )
        .withColumns(
            {
                "held_back_rows": held_back_rows,
                "loaded_rows": valid_rows - held_back_rows,
            }
        )
    )


def _with_previous_copy(files: DataFrame) -> DataFrame:
    """Add the ``previous`` file that the same feed delivered under the same name."""
    # Stage first so that sampling for range partitioning does not read the file contents again.
    metadata = stage(
        files.withColumn("name", file_name(col("file_path"))).drop(
            "file_path", "file_bytes"
        )
    )
    return with_previous(
        metadata, ["feed_id", "name", "is_readable"], ["landed_at", "file_id"]
    )


def digest_changes(files: DataFrame) -> DataFrame:
    """Return each file's MD5 digest and a ``verdict`` comparing it with the feed's last readable file of that name."""
    hashed_files = files.withColumns(
        {
            "is_readable": isnotnull("file_bytes"),
            "source_hash": md5("file_bytes"),
            "size_bytes": octet_length("file_bytes").cast("bigint"),
        }
    )
    change_status = (
        when(~col("is_readable"), "unreadable")
        .when(isnull("previous"), "first")
        .when(col("source_hash") == col("previous.source_hash"), "same")
        .otherwise("changed")
    )
    return _with_previous_copy(hashed_files).select(
        "file_id",
        "source_hash",
        "size_bytes",
        when(col("is_readable"), col("previous.file_id")).alias("previous_file_id"),
        change_status.alias("verdict"),
    )


def line_changes(files: DataFrame) -> DataFrame:
    """Return each listing file's bronze lines whose count changed since the feed's previous non-empty version."""
    has_lines = col("file_bytes").cast("string").rlike(f"[^{LINE_PADDING}]")
    listing_files = assign_roles(files).filter(isnotnull("role"))
    non_empty = files.filter(has_lines).withColumns(
        {"is_readable": lit(True), "source_hash": md5("file_bytes")}
    )
    comparisons = (
        _with_previous_copy(non_empty.join(listing_files, "file_id", "left_semi"))
        .filter(col("source_hash") != col("previous.source_hash"))
        .select(
            col("file_id").alias("later_id"),
            col("previous.file_id").alias("previous_file_id"),
        )
        .withColumn("file_id", explode(array("later_id", "previous_file_id")))
    )
    # A file is in at most two comparisons: its lines count +1 as the newer version and -1 as the older one.
    compared_files = files.select("file_id", "file_bytes").join(comparisons, "file_id")
    sign = when(col("file_id") == col("later_id"), 1).otherwise(-1)
    return (
        trim_lines(file_blocks(compared_files))
        .groupBy("later_id", "data", "previous_file_id")
        .agg(F.sum(sign).alias("copies_change"))
        .filter(col("copies_change") != 0)
        .withColumnRenamed("later_id", "file_id")
    )


def header_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each landed listing file's header with the columns cleaning expects, to catch silent nulls early."""
    return header_drift(read_table(spark, data_dir, "landed_files"))


def file_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report issues that permissive parsing hides in each landed file: no content, ragged lines and decoding errors."""
    return file_health(read_table(spark, data_dir, "landed_files"))


def file_digest_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each landed file changed since its feed last delivered a file of that name."""
    return digest_changes(read_table(spark, data_dir, "landed_files"))


def bronze_line_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the raw lines added or removed between consecutive deliveries of a file."""
    return line_changes(read_table(spark, data_dir, "landed_files"))


def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the data line counts of every delivery, to explain why silver has fewer rows than were delivered."""
    return reconcile_line_counts(read_table(spark, data_dir, "landed_files"))
