"""Release calendar utilities. Releases are identified by date, so their count does not grow with data volume."""

import uuid
from collections.abc import Iterable
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    broadcast,
    col,
    explode,
    isnotnull,
    lag,
    lead,
    lit,
    when,
    xxhash64,
)

from feedlake.functions.bitsets import bitset_word_agg, count_bits, bitset_word_index
from feedlake.layout import Listing
from feedlake.operators.cleaning import clean_listing
from feedlake.operators.frames import union_by_name


class ReleaseSignature(NamedTuple):
    """Fingerprint of the lines received for a release: their distinct count and a hash of their ids."""

    lines: int
    digest: int

    def load_id(self, release: date) -> str:
        """Generate a load id encoding ``release`` and this signature, so both are committed together with the rows."""
        return f"release_{release}_{self.lines}_{self.digest}_{uuid.uuid4().hex}"


def release_signatures(*tables: DataFrame) -> dict[date, ReleaseSignature]:
    """Compute the signature of each release across ``tables``, in date order. Redelivered lines do not affect it."""
    lines = union_by_name(
        df.select("release_date", "line_id", lit(table_index).alias("table"))
        for table_index, df in enumerate(tables)
    )
    line_id = col("line_id")
    words = lines.groupBy(
        "release_date", "table", bitset_word_index(line_id).alias("word")
    ).agg(bitset_word_agg(line_id).alias("bits"))
    releases = words.groupBy("release_date").agg(
        count_bits("bits"), bit_xor(xxhash64("table", "word", "bits"))
    )
    return {
        release: ReleaseSignature(*values)
        for release, *values in sorted(releases.collect())
    }


def loaded_signatures(load_ids: Iterable[str]) -> dict[date, ReleaseSignature]:
    """Parse each release's last loaded signature from a table's ``load_ids``, which must be ordered newest first."""
    signatures = {}
    for load_id in load_ids:
        if load_id.startswith("release_"):
            _, release, line_count, digest, _ = load_id.split("_")
            signatures.setdefault(
                date.fromisoformat(release),
                ReleaseSignature(int(line_count), int(digest)),
            )
    return signatures


def release_dates(lines: DataFrame) -> list[date]:
    """Return the distinct release dates in ``lines``, in ascending order."""
    return sorted(
        row.release_date for row in lines.select("release_date").distinct().collect()
    )


def latest_release(lines: DataFrame) -> date | None:
    """Return the latest release date in ``lines``, or None if it is empty."""
    return lines.agg(F.max("release_date")).first()[0]


def filter_by_release(lines: DataFrame, release: date | None) -> DataFrame:
    """Filter to one release. The date is a literal, so the predicate is pushed down to the scan."""
    return lines.filter(col("release_date") == lit(release))


def release_listing(history: Listing, release: date | None) -> Listing:
    """Return the cleaned listing for one historical release, including late-arriving and redelivered lines."""
    return clean_listing(
        Listing(*(filter_by_release(lines, release) for lines in history))
    )


def release_calendar(lines: DataFrame) -> DataFrame:
    """Return each ``release_date`` with its ``previous_release`` and ``next_release``, marked for broadcast."""
    window = Window.orderBy("release_date")
    adjacent_releases = {
        "previous_release": lag("release_date").over(window),
        "next_release": lead("release_date").over(window),
    }
    return broadcast(
        lines.select("release_date").distinct().withColumns(adjacent_releases)
    )


def explode_release_pairs(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Emit each row once per pair of consecutive releases it belongs to, so one aggregation can compare them.

    A pair is keyed by its later ``release_date``, and ``is_later`` indicates which of the two releases the row is from.
    """
    pairs = array(
        when(isnotnull("previous_release"), col("release_date")),
        col("next_release"),
    )
    return (
        df.join(calendar, "release_date")
        .withColumn("pair", explode(pairs))
        .filter(isnotnull("pair"))
        .withColumns(
            {
                "is_later": col("pair") == col("release_date"),
                "release_date": col("pair"),
            }
        )
        .drop("pair", "previous_release", "next_release")
    )
