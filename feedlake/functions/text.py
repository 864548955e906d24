"""String helpers for trimming, padding and flag parsing."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    btrim,
    create_map,
    equal_null,
    greatest,
    least,
    lit,
    lpad,
    nullif,
    regexp_replace,
    split,
    substring,
    substring_index,
    transform,
    try_element_at,
    upper,
    when,
)

# Characters with the Unicode White_Space property. By default, Spark's trim removes only U+0020.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column, characters: str = WHITE_SPACE) -> Column:
    """Trim ``characters``, which must not include visible ASCII, from both ends. Blank input becomes '', not null.

    Nearly every value starts and ends with visible ASCII, and checking two bytes is several times cheaper than
    trimming by a character list.
    """
    encoded = text.cast("binary")
    last_byte = substring(encoded, -1, 1)
    has_visible_ends = (least(encoded, last_byte) >= b"!") & (
        greatest(encoded, last_byte) < b"\x7f"
    )
    return when(has_visible_ends, text).otherwise(btrim(text, lit(characters)))


def substring_bytes(text: Column, start: int, length: Column | int) -> Column:
    """Return a substring by byte position. Equivalent to ``substring`` for ASCII, but avoids a character scan."""
    return substring(text.cast("binary"), start, length).cast("string")


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or only whitespace. Return null for null input."""
    return strip(text) == ""


def null_if_empty(text: Column) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of whitespace with a single space."""
    return regexp_replace(text, r"(?U)\s+", " ")


def zero_pad(text: Column, width: int) -> Column:
    """Left-pad with zeros to ``width``. Unlike ``lpad``, this does not truncate longer values."""
    return when(F.length(text) < width, lpad(text, width, "0")).otherwise(text)


def parse_flag(text: Column, true_value: str) -> Column:
    """Check whether the trimmed text equals ``true_value``, ignoring case. Return false for null input."""
    return equal_null(upper(strip(text)), lit(true_value.upper()))


def pieces(text: Column, separator: str) -> Column:
    """Split on the ``separator`` regex into trimmed, non-empty tokens. Return null for null input."""
    return array_remove(
        transform(split(text, separator), lambda token: strip(token)), ""
    )


def base_name(path: Column) -> Column:
    """Return the part of a path after its last '/'."""
    return substring_index(path, "/", -1)


def map_values(text: Column, mapping: Mapping[str, str]) -> Column:
    """Look up the text in a small ``mapping``, returning null if the key is missing."""
    return try_element_at(
        create_map(*(lit(x) for entry in mapping.items() for x in entry)), text
    )
