"""Product key normalization and record ID generation."""

import uuid
from functools import partial

from pyspark.sql import Column
from pyspark.sql.functions import concat, instr, lit, sha1, substring

from feedlake.functions.text import strip, zero_pad

# UUID namespace for all record IDs. Downstream systems store these IDs, so it must never change.
RECORD_NAMESPACE = uuid.UUID("bc2ddd3e-90a1-58f5-bdab-29da875f6286")

APPLICATION_WIDTH = 6
PRODUCT_WIDTH = 3


def application_number(appl_no: Column) -> Column:
    """Trim and zero-pad an application number for use as a join key across all three record types."""
    return zero_pad(strip(appl_no), APPLICATION_WIDTH)


def product_number(product_no: Column) -> Column:
    """Trim and zero-pad a product number, which identifies a product within its application."""
    return zero_pad(strip(product_no), PRODUCT_WIDTH)


def uuid5(name: Column, namespace: uuid.UUID = RECORD_NAMESPACE) -> Column:
    """Return the UUIDv5 (RFC 9562) of ``name`` as a lowercase, hyphenated string, or null for null input."""
    digest = sha1(concat(lit(namespace.bytes), name.cast("binary"))).cast("binary")
    digits = partial(substring, digest)
    # The variant sets the top two bits of this hex digit to 10.
    variant = substring(
        lit(b"89ab" * 4),
        instr(lit("0123456789abcdef"), digits(17, 1).cast("string")),
        1,
    )
    dash, version = lit(b"-"), lit(b"-5")
    return concat(
        digits(1, 8),
        dash,
        digits(9, 4),
        version,
        digits(14, 3),
        dash,
        variant,
        digits(18, 3),
        dash,
        digits(21, 12),
    ).cast("string")
