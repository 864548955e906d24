"""Left join of the product and patent streams on release, product key and arrival time range.

Spark's stream-stream outer join requires watermarks, so it drops late lines and delays the most recent unmatched
products. Instead, both sides are stored by release, each micro-batch joins its new lines to the other side, and a
product's unmatched row is retracted when its first patent arrives. A batch only touches the releases it contains.
"""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery

from feedlake.functions.dates import SECONDS_PER_DAY
from feedlake.layout import PATENTS, PRODUCT_KEY, PRODUCTS, RecordType
from feedlake.operators.cleaning import clean
from feedlake.operators.frames import union_by_name
from feedlake.operators.gold import is_active
from feedlake.operators.joins import broadcast_if_few
from feedlake.operators.releases import filter_by_release, release_dates
from feedlake.operators.validation import valid_rows
from feedlake.sinks.warehouse import Warehouse
from feedlake.sources.tables import stream_table
from feedlake.streaming.resends import append_unseen
from feedlake.streaming.runner import start_cached_loads

# Maximum difference in arrival time for a product line and a patent line to match.
MAX_GAP_MICROSECONDS = 7 * SECONDS_PER_DAY * 1_000_000

_LINE_COLUMNS = ["line_id", "release_date", "landed_at"]
_JOIN_KEY = ["release_date", *PRODUCT_KEY]
_LABELS = {PRODUCTS: "product", PATENTS: "patent"}
_PAYLOAD_COLUMNS = {
    PRODUCTS: ["record_id"],
    PATENTS: ["patent_number", "patent_expiry_date"],
}
_ROW_KEY = ["product_line_id", "patent_line_id"]
_JOINED_LINES_PATH = ("gold", "product_patent_lines")
_SCHEMA = """
    release_date date, product_line_id bigint, patent_line_id bigint, application_number string, product_number string,
    record_id string, patent_number string, patent_expiry_date date
"""


def read_joined_lines(warehouse: Warehouse) -> DataFrame:
    """Read the current result of the join."""
    return warehouse.read_release_slices(*_JOINED_LINES_PATH, _SCHEMA)


def start_release_join(
    product_lines: DataFrame,
    patent_lines: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that incrementally maintains the left join of active product lines to patent lines."""
    lines_table = warehouse.table(
        "silver", "lines_to_join", partition_by=["kind", "release_date"]
    )

    def update_release(release: date, load_id: str) -> None:
        lines = filter_by_release(lines_table.read(), release)
        is_new = col("load_id") == load_id
        added, retracted = _compute_join_delta(
            lines.filter(~is_new), lines.filter(is_new)
        )
        warehouse.release_slice(*_JOINED_LINES_PATH, release, key=_ROW_KEY).merge(
            added, load_id, replacing=retracted
        )

    def load_batch(batch_df: DataFrame, load_id: str) -> None:
        new_lines = append_unseen(
            lines_table, batch_df.withColumn("load_id", lit(load_id)), load_id
        )
        warehouse.write_together(
            partial(update_release, release, load_id)
            for release in release_dates(new_lines)
        )

    streams_by_type = {
        PRODUCTS: clean(PRODUCTS, product_lines, _LINE_COLUMNS).filter(is_active()),
        PATENTS: clean(PATENTS, valid_rows(PATENTS, patent_lines), _LINE_COLUMNS),
    }
    combined_df = union_by_name(
        df.select(
            lit(record_type.name).alias("kind"),
            *_LINE_COLUMNS,
            *PRODUCT_KEY,
            *_PAYLOAD_COLUMNS[record_type],
        )
        for record_type, df in streams_by_type.items()
    )
    return start_cached_loads(combined_df, warehouse, "release_join", load_batch, every)


def _side(lines: DataFrame, record_type: RecordType) -> DataFrame:
    return lines.filter(col("kind") == record_type.name).select(
        *_JOIN_KEY,
        col("line_id").alias(f"{_LABELS[record_type]}_line_id"),
        unix_micros("landed_at").alias(f"{_LABELS[record_type]}_landed"),
        *_PAYLOAD_COLUMNS[record_type],
    )


def _compute_join_delta(
    old_lines: DataFrame, new_lines: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the rows that ``new_lines`` add to the join of ``old_lines``, and the keys of the rows to retract.

    Matching uses inner joins, the only join type for which adaptive execution can split a skewed key on either side.
    """
    old_products = _side(old_lines, PRODUCTS)
    new_products = _side(new_lines, PRODUCTS)
    new_patents = _side(new_lines, PATENTS)
    all_patents = _side(old_lines.union(new_lines), PATENTS)
    candidate_pairs = [
        broadcast_if_few(new_products).join(all_patents, _JOIN_KEY),
        old_products.join(broadcast_if_few(new_patents), _JOIN_KEY),
    ]
    matches = union_by_name(candidate_pairs).filter(_is_within_max_gap("patent_landed"))
    added = union_by_name(
        [matches, _filter_by_patent_match(new_products, all_patents, "left_anti")]
    )
    retracted = _filter_by_patent_match(
        old_products, new_patents, "left_semi"
    ).withColumn("patent_line_id", lit(None))
    return (
        added.select(
            "release_date",
            *_ROW_KEY,
            *PRODUCT_KEY,
            *_PAYLOAD_COLUMNS[PRODUCTS],
            *_PAYLOAD_COLUMNS[PATENTS],
        ),
        retracted,
    )


def _is_within_max_gap(landed_column: str) -> Column:
    return F.abs(col("product_landed") - col(landed_column)) <= MAX_GAP_MICROSECONDS


def _filter_by_patent_match(
    products: DataFrame, patents: DataFrame, how: str
) -> DataFrame:
    """Return the product lines with (``left_semi``) or without (``left_anti``) a matching patent line.

    If any patent line in a weekly bucket is within the maximum gap, so is the bucket's earliest or latest. Patent
    lines can therefore be pre-aggregated to one row per product and week before the shuffle.
    """
    week_bucket = floor(col("patent_landed") / MAX_GAP_MICROSECONDS)
    weekly_bounds = patents.groupBy(*_JOIN_KEY, week_bucket).agg(
        F.min("patent_landed").alias("first_landed"),
        F.max("patent_landed").alias("last_landed"),
    )
    key_conditions = [
        col(f"product.{name}") == col(f"week.{name}") for name in _JOIN_KEY
    ]
    within_gap = _is_within_max_gap("first_landed") | _is_within_max_gap("last_landed")
    return products.alias("product").join(
        weekly_bounds.hint("merge").alias("week"), [*key_conditions, within_gap], how
    )


def stream_release_join(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Run the streaming join over all historical product and patent lines and return the result."""
    warehouse = Warehouse.at(spark, target)
    products, patents = (
        stream_table(spark, data_dir, record_type.past_table)
        for record_type in (PRODUCTS, PATENTS)
    )
    start_release_join(products, patents, warehouse).awaitTermination()
    return read_joined_lines(warehouse)
