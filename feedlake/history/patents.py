"""Change tracking for patent listings across releases. A patent listing is a (product, patent) pair."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, isnotnull, when

from feedlake.layout import PATENT_KEY, PATENTS
from feedlake.operators.cleaning import clean
from feedlake.operators.releases import explode_release_pairs, release_calendar
from feedlake.operators.validation import valid_rows
from feedlake.sources.tables import read_table


def build_patent_change_events(raw_df: DataFrame) -> DataFrame:
    """Diff consecutive releases into one row per listing, release and ``event``, with old and new expiry dates."""
    patents_df = clean(PATENTS, valid_rows(PATENTS, raw_df), keep=["release_date"])
    side_filters = {"old": ~col("is_later"), "new": col("is_later")}
    # Cleaned flags are never null, so a flag is null here if and only if the listing is absent from that release.
    old_flag = col("old_flag")
    new_flag = col("new_flag")
    events = array(
        when(old_flag.isNull(), "added")
        .when(new_flag.isNull(), "removed")
        .when(col("old_expiry") != col("new_expiry"), "expiry_moved"),
        when(new_flag & ~old_flag, "flag_set").when(
            old_flag & ~new_flag, "flag_cleared"
        ),
    )
    return (
        explode_release_pairs(patents_df, release_calendar(raw_df))
        .groupBy(*PATENT_KEY, "release_date")
        .agg(
            *(
                F.max(when(cond, col("is_delisted"))).alias(f"{side}_flag")
                for side, cond in side_filters.items()
            ),
            *(
                F.max(when(cond, col("patent_expiry_date"))).alias(f"{side}_expiry")
                for side, cond in side_filters.items()
            ),
        )
        .select(
            *PATENT_KEY,
            "release_date",
            explode(events).alias("event"),
            "old_expiry",
            "new_expiry",
        )
        .filter(isnotnull("event"))
    )


def patent_release_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return patent listing additions, removals, expiry changes and delist flag changes per historical release."""
    return build_patent_change_events(read_table(spark, data_dir, PATENTS.past_table))
