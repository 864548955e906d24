"""Monitor patent line arrivals in tumbling windows that never expire.

Streaming aggregations do not support exact distinct counts. Instead, each micro-batch stores its line IDs per window as
bitsets, and counts for the windows it spans are recomputed from the stored bitsets. A duplicate line sets the same bit.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count,
    timestamp_seconds,
    unix_seconds,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from feedlake.functions.bitsets import bitset_word_agg, count_bits, bitset_word_index
from feedlake.functions.dates import is_late_arrival
from feedlake.layout import PATENTS
from feedlake.operators.validation import is_dropped, is_invalid
from feedlake.sinks.table import Table
from feedlake.sinks.warehouse import Warehouse
from feedlake.sources.tables import stream_table
from feedlake.streaming.runner import start_loads

WINDOW_LENGTH = "6 hours"

_LINE_COUNTS = ("line_count", "late_lines", "unusable_lines")


def arrival_windows(warehouse: Warehouse) -> Table:
    """Return the table of counts for each window with at least one arrival."""
    return warehouse.table("control", "arrival_windows", key=["window_start"])


def start_arrival_windows(
    lines: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain the row count and the distinct, late and unusable line counts for each arrival-time window."""
    bitset_table = warehouse.table("control", "patent_line_arrivals")

    def load_batch(batch: DataFrame, load_id: str) -> None:
        bitset_table.append(_as_bit_sets(batch), load_id)
        min_start, max_start = (
            bitset_table.read_load(load_id)
            .agg(F.min("start_second"), F.max("start_second"))
            .first()
        )
        affected_bitsets = bitset_table.read().filter(
            col("start_second").between(min_start, max_start)
        )
        arrival_windows(warehouse).merge(_count_by_window(affected_bitsets), load_id)

    arrivals = lines.select(
        "line_id",
        unix_seconds(window("landed_at", WINDOW_LENGTH)["start"]).alias("start_second"),
        is_late_arrival(col("landed_at"), col("release_date")).alias("is_late"),
        (is_dropped(PATENTS) | is_invalid(PATENTS)).alias("is_unusable"),
    )
    return start_loads(arrivals, warehouse, "arrival_windows", load_batch, every)


def _as_bit_sets(arrivals: DataFrame) -> DataFrame:
    line_id = col("line_id")
    id_columns = (
        line_id,
        when(col("is_late"), line_id),
        when(col("is_unusable"), line_id),
    )
    return arrivals.groupBy(
        "start_second", bitset_word_index(line_id).alias("word")
    ).agg(
        count("*").alias("row_count"),
        *(
            bitset_word_agg(ids).alias(name)
            for name, ids in zip(_LINE_COUNTS, id_columns)
        )
    )


def _count_by_window(bitsets: DataFrame) -> DataFrame:
    return (
        bitsets.groupBy("start_second", "word")
        .agg(
            F.sum("row_count").alias("row_count"),
            *(bit_or(name).alias(name) for name in _LINE_COUNTS)
        )
        .groupBy(timestamp_seconds("start_second").alias("window_start"))
        .agg(
            F.sum("row_count").alias("row_count"),
            *(count_bits(name).alias(name) for name in _LINE_COUNTS)
        )
    )


def stream_arrival_windows(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream all historical patent lines and return the total, late and unusable counts per six-hour window."""
    warehouse = Warehouse.at(spark, target)
    start_arrival_windows(
        stream_table(spark, data_dir, PATENTS.past_table), warehouse
    ).awaitTermination()
    return arrival_windows(warehouse).read()
