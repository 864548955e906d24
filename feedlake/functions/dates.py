"""Listing date parsing and late-arrival detection. Both are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    find_in_set,
    lit,
    octet_length,
    regexp_extract,
    unix_date,
    unix_seconds,
    upper,
    when,
)

from feedlake.functions.text import substring_bytes

# Matches month, day and year, as in "Jan 5, 2020". Year 0000 is rejected.
DATE_PATTERN = r"(?U)\A\s*([A-Za-z]{3})\s+([0-9]{1,2}),\s+(?!0000)([0-9]{4})\s*\z"
MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)

# Placeholder the publisher uses instead of a date for approvals that predate its records.
UNDATED_APPROVAL_PREFIX = "Approved prior to"

SECONDS_PER_DAY = 24 * 60 * 60


def listing_date(text: Column) -> Column:
    """Parse a date such as 'Jan 5, 2020', ignoring case and extra whitespace. Return null for invalid input.

    Nearly all dates use exactly this format, so positional parsing is tried first. It is five times as fast.
    """
    return coalesce(_parse_date_by_position(text), _parse_date_by_regex(text))


def _parse_date_by_position(text: Column) -> Column:
    num_bytes = octet_length(text)
    month = find_in_set(
        substring_bytes(text, 1, 4), lit(",".join(f"{name} " for name in MONTHS))
    )
    # The cast rejects malformed years and days, except for a sign before the year or trailing text after the day.
    valid_comma_contexts = [
        f"{digit}, {millennium}" for digit in range(10) for millennium in (1, 2)
    ]
    is_canonical = num_bytes.isin(11, 12) & substring_bytes(text, -7, 4).isin(
        valid_comma_contexts
    )
    year_month_day = concat_ws(
        "-",
        substring_bytes(text, -4, 4),
        month,
        substring_bytes(text, 5, num_bytes - 10),
    )
    return when(is_canonical, year_month_day.try_cast("date"))


def _parse_date_by_regex(text: Column) -> Column:
    month_name, day, year = (
        regexp_extract(text, DATE_PATTERN, group) for group in (1, 2, 3)
    )
    month = find_in_set(upper(month_name), lit(",".join(MONTHS).upper()))
    return concat_ws("-", year, month, day).try_cast("date")


def is_late_arrival(landed_at: Column, release_date: Column) -> Column:
    """Check whether a record landed after the end of its release date in UTC."""
    return (
        unix_seconds(landed_at)
        >= (unix_date(release_date).cast("bigint") + 1) * SECONDS_PER_DAY
    )
