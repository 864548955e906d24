"""Deduplicate lines that the publisher resends, however late the duplicates arrive.

Streaming deduplication would keep every line id in state indefinitely. The target table already holds those ids, and
a duplicate has the same release and id as its original, so each batch only needs to scan a narrow range of that table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set

from feedlake.operators.frames import deduplicate
from feedlake.sinks.table import Table


def append_unseen(table: Table, lines: DataFrame, load_id: str) -> DataFrame:
    """Deduplicate ``lines``, append those not already in their table partition, and return the appended rows.

    ``lines`` is evaluated twice, so it should come from a cached batch.
    """
    dedup_key = [*table.partition_by, "line_id"]
    # The deduplication, anti join and partitioned write share one shuffle and one sort order.
    new_lines = deduplicate(lines, dedup_key)
    if table.exists() and not table.has_load(load_id):
        releases, min_id, max_id = lines.agg(
            collect_set("release_date"), F.min("line_id"), F.max("line_id")
        ).first()
        existing = table.read().filter(
            col("release_date").isin(releases) & col("line_id").between(min_id, max_id)
        )
        new_lines = new_lines.join(existing.hint("merge"), dedup_key, "left_anti")
    table.append(new_lines.select(lines.columns), load_id)
    return table.read_load(load_id)
