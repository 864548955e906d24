"""Changes to product protection end dates between consecutive releases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, datediff, greatest, when

from feedlake.analytics.protection import get_active_product_protection
from feedlake.layout import PRODUCT_KEY, Listing
from feedlake.operators.releases import latest_release, release_listing
from feedlake.sources.current import read_current_listing
from feedlake.sources.tables import read_past_listing


def diff_protection_end_dates(old_listing: Listing, new_listing: Listing) -> DataFrame:
    """Return the products that are active in both cleaned listings and whose protection end date changed.

    ``cause`` is the protection type that determines the later of the two dates. Patents take precedence in a tie.
    """
    old_end = col("old.protected_until")
    new_end = col("new.protected_until")
    latest_end = greatest(old_end, new_end)
    latest_patent_expiry = greatest("old.last_patent_expiry", "new.last_patent_expiry")
    return (
        get_active_product_protection(old_listing)
        .alias("old")
        .join(get_active_product_protection(new_listing).alias("new"), PRODUCT_KEY)
        .filter(~old_end.eqNullSafe(new_end))
        .select(
            *PRODUCT_KEY,
            old_end.alias("old_protected_until"),
            new_end.alias("new_protected_until"),
            when(new_end == latest_end, "extended")
            .otherwise("shortened")
            .alias("change"),
            when(latest_patent_expiry == latest_end, "patent")
            .otherwise("exclusivity")
            .alias("cause"),
            datediff(new_end, old_end).alias("days_moved"),
        )
    )


def protection_end_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products whose earliest generic entry date changed between the previous and current releases."""
    past_listing = read_past_listing(spark, data_dir)
    previous_listing = release_listing(
        past_listing, latest_release(past_listing.products)
    )
    return diff_protection_end_dates(
        previous_listing, read_current_listing(spark, data_dir)
    )
