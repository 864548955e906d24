"""Column expressions and DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, floor, lit, log2, make_valid_utf8


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing null with '' and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit("")).alias(column)


def heaviest(df: DataFrame, weight: Column, limit: int) -> DataFrame:
    """Return at most ``limit`` top rows by positive ``weight``, using a threshold derived from a histogram.

    Unlike a sort and limit, this avoids collecting ``limit`` rows from every partition in one place.
    """
    bucket = floor(log2(weight) * 8)
    min_bucket = None
    for bucket_id, count in sorted(df.groupBy(bucket).count().collect(), reverse=True):
        limit -= count
        if limit < 0:
            break
        min_bucket = bucket_id
    return df.filter(bucket >= lit(min_bucket))
