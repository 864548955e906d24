"""Volume checks on past releases, and detection of skewed application keys."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_list,
    count,
    explode,
    inline,
    isnotnull,
    lag,
    lit,
    map_from_entries,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from feedlake.functions.bitsets import bitset_word_agg, count_bits, bitset_word_index
from feedlake.functions.dates import is_late_arrival
from feedlake.functions.identifiers import application_number
from feedlake.layout import RECORD_TYPES, PATENTS, Listing
from feedlake.operators.cleaning import clean
from feedlake.operators.frames import union_by_name
from feedlake.quality.values import SKETCH_BITS
from feedlake.sources.tables import read_past_listing, read_table

HOT_KEY_MIN_SHARE = 0.002


def release_volumes(past_listing: Listing) -> DataFrame:
    """Return distinct, re-sent and late line counts and growth per table, for every release found in any table."""
    all_lines = union_by_name(
        lines.select(
            lit(record_type.past_table).alias("table_name"),
            "release_date",
            "line_id",
            "landed_at",
        )
        for record_type, lines in zip(RECORD_TYPES, past_listing)
    )
    line_id = col("line_id")
    late_line_id = when(is_late_arrival(col("landed_at"), col("release_date")), line_id)
    counts = {
        "line_count": count_bits("lines"),
        "resent_rows": F.sum("rows") - count_bits("lines"),
        "late_lines": count_bits("late"),
    }
    metrics = {**counts, "last_landed_at": F.max("landed_at")}
    previous_line_count = lag("line_count").over(
        Window.partitionBy("table_name").orderBy("release_date")
    )
    return (
        all_lines.groupBy("release_date", "table_name", bitset_word_index(line_id))
        .agg(
            count("*").alias("rows"),
            bitset_word_agg(line_id).alias("lines"),
            bitset_word_agg(late_line_id).alias("late"),
            F.max("landed_at").alias("landed_at"),
        )
        .groupBy("release_date", "table_name")
        .agg(
            struct(*(metric.alias(name) for name, metric in metrics.items())).alias(
                "volume"
            )
        )
        .groupBy("release_date")
        .agg(
            map_from_entries(collect_list(struct("table_name", "volume"))).alias(
                "volumes"
            )
        )
        .withColumn(
            "table_name",
            explode(lit([record_type.past_table for record_type in RECORD_TYPES])),
        )
        .withColumn("volume", try_element_at("volumes", "table_name"))
        .select("table_name", "release_date", "volume.*")
        .fillna(0, list(counts))
        .withColumn("growth", try_divide("line_count", previous_line_count))
    )


def distinct_patent_estimates(lines: DataFrame) -> DataFrame:
    """Estimate the distinct patents and applications in each release, and the cumulative distinct patent count.

    A theta sketch keeps the smallest hashes, so estimates are unaffected by row order or duplicates, and the
    cumulative count is a union of the per-release sketches rather than a second pass over the data.
    """
    cumulative_sketch = theta_union_agg("patents", SKETCH_BITS).over(
        Window.orderBy("release_date")
    )
    return (
        clean(PATENTS, lines, keep=["release_date"])
        .filter(col("patent_number") != "")
        .groupBy("release_date")
        .agg(
            count("*").alias("row_count"),
            theta_sketch_agg(xxhash64("patent_number"), SKETCH_BITS).alias("patents"),
            theta_sketch_agg(xxhash64("application_number"), SKETCH_BITS).alias(
                "applications"
            ),
        )
        .select(
            "release_date",
            "row_count",
            theta_sketch_estimate("patents").alias("approx_patents"),
            theta_sketch_estimate("applications").alias("approx_applications"),
            theta_sketch_estimate(cumulative_sketch).alias("approx_patents_so_far"),
        )
    )


def hot_applications(
    lines: DataFrame, min_share: float = HOT_KEY_MIN_SHARE
) -> DataFrame:
    """Return, in one pass, every application with over ``min_share`` of the raw lines and none with under half of that.

    A frequent-items sketch of m counters is off by at most 3.5 / m of all rows, here under a quarter of ``min_share``.
    """
    k = int(2 / min_share) + 1
    max_items_tracked = int(14 / min_share) + 1
    top_k = call_function(
        "approx_top_k", col("application_number"), lit(k), lit(max_items_tracked)
    )
    return (
        lines.filter(isnotnull("appl_no"))
        .select(application_number(col("appl_no")).alias("application_number"))
        .agg(top_k.alias("heaviest"), count("*").alias("total_rows"))
        .select(
            inline("heaviest").alias("application_number", "approx_rows"), "total_rows"
        )
        .filter(col("approx_rows") > 0.75 * min_share * col("total_rows"))
    )


def release_volume_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each past release for completeness by comparing its line counts with the previous release."""
    return release_volumes(read_past_listing(spark, data_dir))


def approx_patents_by_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate distinct patent and application counts per past release, with a cumulative patent count."""
    return distinct_patent_estimates(read_table(spark, data_dir, PATENTS.past_table))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report applications with a disproportionate share of all past patent lines, which cause high fan-out in gold."""
    return hot_applications(read_table(spark, data_dir, PATENTS.past_table))
