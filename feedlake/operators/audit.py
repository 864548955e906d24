"""Row count audit that blocks a listing that would delete most of a table, as an empty or truncated file would.

Each decision depends on the previous one in the same feed. To avoid processing a large feed in a single task, archives
are range-partitioned and the ranges are audited in parallel. A range is re-audited whenever its initial baseline
changes, until a fixed point is reached. This converges quickly, since two runs agree once both publish the same archive.
"""

import sys
from itertools import pairwise

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    max_by,
    spark_partition_id,
    struct,
    timestamp_micros,
    unix_micros,
)

from feedlake.layout import RECORD_TYPES
from feedlake.operators.gold import ROW_COUNTS
from feedlake.sinks.scratch import stage

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A listing is blocked if any table's row count falls below this fraction of its count in the served listing.
MIN_BASELINE_RATIO = 0.5

_ORDER_COLUMNS = ["feed_id", "fetched_at", "archive_id"]
_ROW_COUNT_COLUMN_BY_TABLE = {
    record_type.name: column for record_type, column in zip(RECORD_TYPES, ROW_COUNTS)
}
_BASELINE_COLUMNS = ["feed_id", "archive_id", *ROW_COUNTS]


def audit_archives(
    archives: DataFrame, min_ratio: float = MIN_BASELINE_RATIO
) -> DataFrame:
    """Decide which valid archives to publish based on their row counts, in chronological order per feed.

    Adds ``baseline_archive_id`` (the previously published archive), ``shrunk_tables`` and ``is_published``. An
    archive with ``is_served`` set always counts as published.
    """
    with_micros = archives.withColumn("fetched_at", unix_micros("fetched_at"))
    partitioned = stage(
        with_micros.repartitionByRange(*_ORDER_COLUMNS).withColumn(
            "range_no", spark_partition_id()
        )
    )
    schema = f"{partitioned.schema.toDDL()}, baseline_archive_id long, shrunk_tables array<string>, is_published boolean"

    def apply_audit(df: DataFrame) -> DataFrame:
        def audit_group(group: pa.Table) -> pa.Table:
            return _audit_range(
                group, baselines.get(group["range_no"][0].as_py()), min_ratio
            )

        return df.groupBy("range_no").applyInArrow(audit_group, schema)

    first_feed_by_range = dict(
        sorted(partitioned.groupBy("range_no").agg(F.min("feed_id")).collect())
    )
    successors = dict(pairwise(first_feed_by_range))
    baselines, pending = {}, list(successors)
    while pending:
        published = apply_audit(
            partitioned.filter(col("range_no").isin(pending))
        ).filter("is_published")
        last_published = (
            published.groupBy("range_no")
            .agg(max_by(struct(*_BASELINE_COLUMNS), struct(*_ORDER_COLUMNS)))
            .collect()
        )
        end_baselines = baselines | {
            range_no: archive.asDict() for range_no, archive in last_published
        }
        propagated = {
            successors[range_no]: end_baselines[range_no] for range_no in pending
        }
        changed = {
            range_no: baseline
            for range_no, baseline in propagated.items()
            if baseline["feed_id"] == first_feed_by_range[range_no]
            and baseline != baselines.get(range_no)
        }
        baselines, pending = baselines | changed, [
            range_no for range_no in changed if range_no in successors
        ]
    return (
        apply_audit(partitioned)
        .withColumn("fetched_at", timestamp_micros("fetched_at"))
        .drop("range_no")
    )


def _audit_range(
    archives: pa.Table, baseline: dict | None, min_ratio: float
) -> pa.Table:
    archives = archives.sort_by([(name, "ascending") for name in _ORDER_COLUMNS])
    baseline_ids, shrunk_tables = [], []
    for archive in (
        row for batch in archives.to_batches(10_000) for row in batch.to_pylist()
    ):
        if baseline and baseline["feed_id"] != archive["feed_id"]:
            baseline = None
        tables = (
            _ROW_COUNT_COLUMN_BY_TABLE if baseline and not archive["is_served"] else {}
        )
        baseline_ids.append(baseline and baseline["archive_id"])
        shrunk_tables.append(
            [
                name
                for name, column in tables.items()
                if archive[column] < min_ratio * baseline[column]
            ]
        )
        baseline = baseline if shrunk_tables[-1] else archive
    return (
        archives.append_column(
            "baseline_archive_id", pa.array(baseline_ids, pa.int64())
        )
        .append_column("shrunk_tables", pa.array(shrunk_tables, pa.list_(pa.string())))
        .append_column(
            "is_published", pa.array([not tables for tables in shrunk_tables])
        )
    )
