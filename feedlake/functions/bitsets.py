"""Exact distinct counts using bitsets, which shuffle one bit per ID instead of one row.

Group by ``bitset_word_index(id)``, aggregate with ``bitset_word_agg``, then sum the groups with ``count_bits``.
Records ingested together have adjacent IDs, so up to 64 rows collapse into one. Sparse IDs cost the same as a regular
distinct count.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    coalesce,
    lit,
    shiftright,
)


def bitset_word_index(ids: Column) -> Column:
    """Return the index of the 64-bit word that holds each ID."""
    return shiftright(ids, 6)


def bitset_word_agg(ids: Column) -> Column:
    """Aggregate IDs into a 64-bit word, setting the bit for each non-null ID."""
    return bit_or(
        call_function(
            "shiftleft", lit(1).cast("bigint"), ids.bitwiseAND(63).cast("int")
        )
    )


def count_bits(words: Column | str) -> Column:
    """Sum the set bits across ``words``, giving the distinct ID count if each word index appears once."""
    return coalesce(F.sum(bit_count(words)), lit(0))
