"""Source feed layout: file names, fields, and the three record types that make up a listing."""

from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

# Recognized file names in a delivery (lowercase), mapped to their roles.
FILE_ROLES = {
    "products.txt": "products",
    "rx.txt": "products",
    "otc.txt": "products",
    "disc.txt": "products",
    "patent.txt": "patent",
    "exclusivity.txt": "exclusivity",
}
COMBINED_PRODUCT_FILE = "products.txt"

# Marketing statuses, and the default status by file name for product files whose header has no Type column.
DISCONTINUED = "DISCN"
MARKETING_STATUSES = ("RX", "OTC", DISCONTINUED)
FILE_STATUSES = {
    "products.txt": "RX",
    "rx.txt": "RX",
    "otc.txt": "OTC",
    "disc.txt": DISCONTINUED,
}

# Application types.
BRAND, GENERIC = "N", "A"

# Fields whose lowercase header name differs from their column name.
HEADER_NAMES = {"df_route": "df;route", "mkt_type": "type"}

# Natural keys of the cleaned records. All three record types share the product key.
# Keys are not unique: the source contains duplicates, and loads preserve them.
PRODUCT_KEY = ["application_number", "product_number"]
PATENT_KEY = [*PRODUCT_KEY, "patent_number"]
EXCLUSIVITY_KEY = [*PRODUCT_KEY, "exclusivity_code"]

# Patent number suffix that marks a pediatric extension of that patent.
PEDIATRIC_SUFFIX = "*PED"

# Release date of the raw_ input tables, and the default as-of date for reports.
CURRENT_RELEASE = date(2026, 1, 1)


@dataclass(frozen=True)
class RecordType:
    """Field definitions for one record type.

    Records missing any of the ``key_fields`` cannot be identified and are dropped. Records with a complete key but
    missing any of the ``required_fields`` are invalid. ``descriptive_fields`` are present in the source but excluded
    from the silver table.
    """

    name: str
    role: str
    key_fields: tuple[str, ...]
    required_fields: tuple[str, ...]
    optional_fields: tuple[str, ...]
    descriptive_fields: tuple[str, ...]

    @property
    def silver_fields(self) -> tuple[str, ...]:
        """The input fields for the cleaning step."""
        return self.key_fields + self.required_fields + self.optional_fields

    @property
    def fields(self) -> tuple[str, ...]:
        return self.silver_fields + self.descriptive_fields

    @property
    def raw_table(self) -> str:
        return f"raw_{self.name}"

    @property
    def past_table(self) -> str:
        return f"past_{self.name}"


PRODUCTS = RecordType(
    name="products",
    role="products",
    key_fields=("appl_no", "product_no", "mkt_type"),
    required_fields=("ingredient", "trade_name", "applicant", "strength"),
    optional_fields=("te_code", "approval_date", "rld"),
    descriptive_fields=("df_route", "appl_type", "applicant_full_name"),
)
PATENTS = RecordType(
    name="patents",
    role="patent",
    key_fields=("appl_no", "patent_no"),
    required_fields=("product_no",),
    optional_fields=(
        "patent_expire_date_text",
        "drug_substance_flag",
        "drug_product_flag",
        "patent_use_code",
        "delist_flag",
        "submission_date",
    ),
    descriptive_fields=("appl_type",),
)
EXCLUSIVITY = RecordType(
    name="exclusivity",
    role="exclusivity",
    key_fields=("appl_no", "exclusivity_code"),
    required_fields=("product_no",),
    optional_fields=("exclusivity_date",),
    descriptive_fields=("appl_type",),
)
RECORD_TYPES = (PRODUCTS, PATENTS, EXCLUSIVITY)


class Listing(NamedTuple):
    """Raw or cleaned DataFrames for the three record types, in ``RECORD_TYPES`` order."""

    products: DataFrame
    patents: DataFrame
    exclusivity: DataFrame


def header_name(field: str) -> str:
    """Return the lowercase source header name for ``field``."""
    return HEADER_NAMES.get(field, field)
