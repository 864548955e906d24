"""Start streaming queries that write each micro-batch as idempotent table loads.

Load ids are derived from the query and batch. When Spark replays a batch after a restart, completed loads are skipped
and the rest are written, giving exactly-once semantics. No stream uses a watermark, because lines can arrive weeks
late and must not be dropped.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedlake.sinks.scratch import staged
from feedlake.sinks.warehouse import Warehouse

# Callback that takes a micro-batch and its load id.
LoadBatch = Callable[[DataFrame, str], object]

# State has a row per product or patent, so keep it on disk in RocksDB and checkpoint only the changelog.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_loads(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    load_batch: LoadBatch,
    every: str | None = None,
) -> StreamingQuery:
    """Run ``load_batch`` on each micro-batch, at an interval (``every="5 minutes"``) or by default until caught up."""

    def load_with_id(batch_df: DataFrame, batch_id: int) -> None:
        # The query id is tied to the checkpoint. Without it, a query with a new checkpoint would skip its first batches.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        load_batch(batch_df, f"{name}-{query_id}-{batch_id}")

    return (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(load_with_id)
        .option("checkpointLocation", warehouse.checkpoint(name))
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .start()
    )


def start_cached_loads(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    load_batch: LoadBatch,
    every: str | None = None,
) -> StreamingQuery:
    """Like ``start_loads``, but cache each batch so that ``load_batch`` can reuse it without rereading the source."""

    def load_cached(batch_df: DataFrame, load_id: str) -> None:
        try:
            load_batch(batch_df.persist(), load_id)
        finally:
            batch_df.unpersist()

    return start_loads(stream_df, warehouse, name, load_cached, every)


def start_aggregate_loads(
    aggregate_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    load_batch: LoadBatch,
    every: str | None = None,
) -> StreamingQuery:
    """Like ``start_loads``, but for a streaming aggregation, where each batch contains the updated groups."""

    def load_staged(batch_df: DataFrame, load_id: str) -> None:
        # Evaluating the batch commits its state, so materialize it exactly once, even if its loads are skipped.
        with staged(warehouse.spark, batch_df) as updated_groups:
            load_batch(updated_groups, load_id)

    with _default_state_settings(warehouse.spark):
        return start_loads(aggregate_df, warehouse, name, load_staged, every)


@contextmanager
def _default_state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store settings, so that a query can copy them at startup."""
    unset_keys = [key for key in STATE_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
