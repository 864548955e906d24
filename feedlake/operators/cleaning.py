"""Convert raw text rows to typed silver rows with one filter and one projection, without shuffles or Python UDFs.

Strings are trimmed with case preserved, numbers are zero-padded, unparseable dates become null and unparseable flags
become false. Rows with null key fields are dropped. Duplicate rows are retained.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit

from feedlake.functions.dates import listing_date
from feedlake.functions.identifiers import application_number, product_number, uuid5
from feedlake.functions.text import parse_flag, strip
from feedlake.layout import (
    EXCLUSIVITY,
    RECORD_TYPES,
    PATENTS,
    PRODUCT_KEY,
    PRODUCTS,
    RecordType,
    Listing,
)
from feedlake.operators.validation import is_dropped, require_text_numbers


def clean(kind: RecordType, raw_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return silver rows for one record type, with the raw ``keep`` columns first (trimmed if descriptive)."""
    require_text_numbers(raw_df)
    passthrough_cols = [
        strip(col(name)).alias(name) if name in kind.descriptive_fields else name
        for name in keep
    ]
    return raw_df.filter(~is_dropped(kind)).select(
        *passthrough_cols, *_silver_columns(kind).values()
    )


def clean_listing(raw_listing: Listing, keep: Sequence[str] = ("line_id",)) -> Listing:
    """Clean all three record types."""
    return Listing(
        *(clean(kind, df, keep) for kind, df in zip(RECORD_TYPES, raw_listing))
    )


def with_product_ids(df: DataFrame) -> DataFrame:
    """Derive ``source_id`` and ``record_id`` from cleaned columns. Record ids do not compress, so add them last."""
    return df.withColumns(_product_ids(*map(col, (*PRODUCT_KEY, "marketing_status"))))


def silver_column_names(kind: RecordType) -> list[str]:
    """Return the silver column names for a record type, in schema order."""
    return list(_silver_columns(kind))


@cache
def _silver_columns(kind: RecordType) -> dict[str, Column]:
    build_columns = {
        PRODUCTS: _product_columns,
        PATENTS: _patent_columns,
        EXCLUSIVITY: _exclusivity_columns,
    }[kind]
    return {name: expr.alias(name) for name, expr in build_columns().items()}


def _non_nullable_key(column: Column) -> Column:
    """Mark a cleaned key column as non-nullable so Spark does not re-evaluate it for a null check before joins."""
    return coalesce(column, lit(""))


def _product_columns() -> dict[str, Column]:
    application = _non_nullable_key(application_number(col("appl_no")))
    product = _non_nullable_key(product_number(col("product_no")))
    status = _non_nullable_key(strip(col("mkt_type")))
    return {
        "ingredient": strip(col("ingredient")),
        "trade_name": strip(col("trade_name")),
        "applicant_short": strip(col("applicant")),
        "strength": strip(col("strength")),
        "application_number": application,
        "product_number": product,
        "te_code": strip(col("te_code")),
        "approval_date": listing_date(col("approval_date")),
        "is_rld": parse_flag(col("rld"), "Yes"),
        "marketing_status": status,
        **_product_ids(application, product, status),
    }


def _product_ids(
    application: Column, product: Column, status: Column
) -> dict[str, Column]:
    source_id = concat(application, product, status)
    return {"source_id": source_id, "record_id": uuid5(source_id)}


def _patent_columns() -> dict[str, Column]:
    return {
        "application_number": _non_nullable_key(application_number(col("appl_no"))),
        "product_number": product_number(col("product_no")),
        "patent_number": _non_nullable_key(strip(col("patent_no"))),
        "patent_expiry_date": listing_date(col("patent_expire_date_text")),
        "is_drug_substance": parse_flag(col("drug_substance_flag"), "Y"),
        "is_drug_product": parse_flag(col("drug_product_flag"), "Y"),
        "patent_use_code": strip(col("patent_use_code")),
        "is_delisted": parse_flag(col("delist_flag"), "Y"),
        "submission_date": listing_date(col("submission_date")),
    }


def _exclusivity_columns() -> dict[str, Column]:
    return {
        "application_number": _non_nullable_key(application_number(col("appl_no"))),
        "product_number": product_number(col("product_no")),
        "exclusivity_code": _non_nullable_key(strip(col("exclusivity_code"))),
        "exclusivity_end_date": listing_date(col("exclusivity_date")),
    }
