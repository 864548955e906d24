"""Data quality checks on the raw values of the current release, before cleaning normalizes them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnull,
    length,
    lit,
    struct,
    upper,
    when,
    xxhash64,
)

from feedlake.functions.dates import UNDATED_APPROVAL_PREFIX, listing_date
from feedlake.functions.text import strip
from feedlake.layout import RECORD_TYPES, MARKETING_STATUSES, Listing
from feedlake.operators.frames import union_by_name
from feedlake.sources.tables import read_raw_listing

# A sketch of 2^14 registers counts distinct values with a standard error of 0.8%.
SKETCH_BITS = 14


def _is_date(value: Column) -> Column:
    return listing_date(value).isNotNull() | value.contains(UNDATED_APPROVAL_PREFIX)


def _is_flag(value: Column) -> Column:
    return upper(value).isin("Y", "N")


def _is_number(value: Column) -> Column:
    return value.rlike(r"\A[0-9]+\z")


# Validation rule for the trimmed, non-empty values of each fixed-format field.
EXPECTATIONS = {
    "appl_no": _is_number,
    "product_no": _is_number,
    "mkt_type": lambda value: value.isin(*MARKETING_STATUSES),
    "rld": lambda value: upper(value).isin("YES", "NO"),
    "approval_date": _is_date,
    "patent_expire_date_text": _is_date,
    "submission_date": _is_date,
    "exclusivity_date": _is_date,
    "drug_substance_flag": _is_flag,
    "drug_product_flag": _is_flag,
    "delist_flag": _is_flag,
}


def unexpected_values(raw_listing: Listing) -> DataFrame:
    """Return each trimmed value that fails its field's expectation, with its row count and first line id."""
    violations = []
    for record_type, df in zip(RECORD_TYPES, raw_listing):
        checked_fields = [
            field for field in record_type.fields if field in EXPECTATIONS
        ]
        trimmed = df.withColumns({field: strip(col(field)) for field in checked_fields})
        unexpected = {
            field: when(~EXPECTATIONS[field](col(field)), col(field))
            for field in checked_fields
        }
        unpivoted = trimmed.withColumns(unexpected).unpivot(
            "line_id", checked_fields, "column_name", "raw_value"
        )
        violations.append(
            unpivoted.withColumn("table_name", lit(record_type.raw_table))
        )
    return (
        union_by_name(violations)
        .filter(col("raw_value") != "")
        .groupBy("table_name", "column_name", "raw_value")
        .agg(count("*").alias("row_count"), F.min("line_id").alias("first_line_id"))
    )


def column_profile(raw_listing: Listing) -> DataFrame:
    """Profile each text column: exact null and blank counts, maximum length and approximate distinct count."""
    profiles = []
    for record_type, df in zip(RECORD_TYPES, raw_listing):
        trimmed = df.withColumns(
            {f"trimmed_{field}": strip(col(field)) for field in record_type.fields}
        )
        column_stats = trimmed.agg(
            array(*map(_profile, record_type.fields)).alias("columns")
        )
        profiles.append(
            column_stats.select(
                lit(record_type.raw_table).alias("table_name"), inline("columns")
            )
        )
    return union_by_name(profiles)


def _profile(field: str) -> Column:
    trimmed = col(f"trimmed_{field}")
    # Hash the values first because the HLL sketch ignores empty strings.
    sketch = hll_sketch_agg(when(trimmed.isNotNull(), xxhash64(trimmed)), SKETCH_BITS)
    return struct(
        lit(field).alias("column_name"),
        count("*").alias("row_count"),
        count_if(isnull(field)).alias("null_count"),
        count_if(trimmed == "").alias("blank_count"),
        F.max(length(field)).alias("max_length"),
        hll_sketch_estimate(sketch).alias("approx_distinct"),
    )


def unexpected_values_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unexpected raw values that cleaning coerces to null or false, or passes through unvalidated."""
    return unexpected_values(read_raw_listing(spark, data_dir))


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw column in a single pass, for review before a load."""
    return column_profile(read_raw_listing(spark, data_dir))
