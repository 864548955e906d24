"""Build the input for a full pipeline run from either archives or extracted deliveries.

Each row has a listing's ``archive_id``, ``feed_id`` and optional ``fetched_at``. Rows with ``lines`` are decoded blocks
of its listing files. The rest are metadata rows recording its arrival, whether it ``is_broken``, or the ``role`` of a
file with no content. A delivery is the content of one download, so its ID is used as the ``archive_id``.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit

from feedlake.functions.text import base_name
from feedlake.operators.frames import last_per_key, union_by_name
from feedlake.operators.joins import join_aggregate, pinned_if_few
from feedlake.sources.archives import BROKEN_ARCHIVE, unpack
from feedlake.sources.lines import listing_blocks, to_blocks
from feedlake.sources.roles import assign_roles


def archive_contents(archives: DataFrame) -> DataFrame:
    """Extract the contents of landed archives. Members without a role are checked for corruption but not returned."""
    chunks = unpack(archives, listings_only=True).select(
        "archive_id",
        "feed_id",
        "fetched_at",
        (col("state") == BROKEN_ARCHIVE).alias("is_broken"),
        base_name(col("member_path")).alias("source_file"),
        col("content_md5").alias("source_hash"),
        "role",
        "lines_before",
        "earlier_header",
        "content",
    )
    return to_blocks(chunks)


def delivery_contents(files: DataFrame) -> DataFrame:
    """Return the contents of each delivery, using the feed ID and landing time of its last file.

    Unreadable files do not cause a failure, but a listing file that ``is_too_large`` marks its delivery as broken:
    its rows exist, so publishing the delivery without them would serve incomplete data.
    """
    is_too_large = (
        col("is_too_large") if "is_too_large" in files.columns else lit(False)
    )
    metadata = files.select(
        "file_id",
        "delivery_id",
        "feed_id",
        "landed_at",
        is_too_large.alias("is_too_large"),
    )
    deliveries = last_per_key(
        metadata.drop("is_too_large"), ["delivery_id"], ["file_id"]
    ).drop("file_id")
    roles = assign_roles(files).join(
        metadata.select("file_id", "is_too_large"), "file_id"
    )
    file_statuses = join_aggregate(roles, deliveries, ["delivery_id"]).select(
        "delivery_id",
        "feed_id",
        col("landed_at").alias("fetched_at"),
        (col("is_too_large") & isnotnull("role")).alias("is_broken"),
        "role",
    )
    # Almost every file already has its delivery's feed ID, so join only the mismatches to avoid shuffling the text.
    with_feed = join_aggregate(
        metadata,
        deliveries.select("delivery_id", col("feed_id").alias("feed")),
        ["delivery_id"],
    )
    feed_overrides = pinned_if_few(
        with_feed.filter(col("feed") != col("feed_id")).select("file_id", "feed")
    )
    blocks = listing_blocks(files, keep=["feed_id"]).join(
        feed_overrides, "file_id", "left"
    )
    blocks = blocks.withColumn("feed_id", coalesce("feed", "feed_id")).drop(
        "feed", "file_id"
    )
    return union_by_name([file_statuses, blocks]).withColumnRenamed(
        "delivery_id", "archive_id"
    )
