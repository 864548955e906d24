"""Build the gold layer: active products joined to their patents and exclusivities."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    greatest,
    lit,
    sort_array,
    struct,
    zeroifnull,
)

from feedlake.layout import DISCONTINUED, PRODUCT_KEY, Listing
from feedlake.operators.frames import last_per_key, union_by_name
from feedlake.operators.joins import salted_left_join
from feedlake.operators.series import with_position
from feedlake.sinks.scratch import stage

GOLD_SCHEMA = """
    ingredient string, trade_name string, applicant_short string, strength string, application_number string,
    product_number string, te_code string, approval_date date, is_rld boolean, marketing_status string,
    source_id string, record_id string, search_vector_text string,
    patent_number string, patent_expiry_date date, is_drug_substance boolean, is_drug_product boolean,
    patent_use_code string, is_delisted boolean, submission_date date,
    exclusivity_code string, exclusivity_end_date date
"""

# Non-nullable columns in the gold model, in addition to those that cleaning already guarantees.
REQUIRED_COLUMNS = (
    "ingredient",
    "trade_name",
    "applicant_short",
    "strength",
    "search_vector_text",
)

ROW_COUNTS = ("product_rows", "patent_rows", "exclusivity_rows")

# Maximum array length in one output row of ``build_nested_gold_chunks``.
MAX_CHUNK_ENTRIES = 100


def is_active() -> Column:
    """Return whether a cleaned product row is active. Only the exact status 'DISCN' counts as discontinued."""
    return col("marketing_status") != DISCONTINUED


def search_text() -> Column:
    """Concatenate a cleaned product's trade name and ingredient. The result is null if either is null."""
    return concat("trade_name", lit(" "), "ingredient")


def gold_products(products: DataFrame, include_discontinued: bool = False) -> DataFrame:
    """Filter cleaned products to those included in gold and add ``search_vector_text``."""
    filtered = products if include_discontinued else products.filter(is_active())
    return filtered.withColumn("search_vector_text", search_text())


def build_gold(
    listing: Listing,
    scope: Sequence[str] = (),
    *,
    include_discontinued: bool = False,
    drop_copies: bool = False,
) -> DataFrame:
    """Flatten a cleaned listing. A product row with N patents and M exclusivities yields max(N, 1) * max(M, 1) rows.

    The ``scope`` columns, such as a delivery or a release, are added to the join key. All other columns of the
    three inputs are passed through, except ``line_id``, which is used to salt hot product keys.
    With ``drop_copies``, redelivered lines are deduplicated by ``line_id``.
    """
    products = gold_products(listing.products, include_discontinued)
    protections = [listing.patents, listing.exclusivity]
    join_key = [*scope, *PRODUCT_KEY]
    columns = [
        *scope,
        *(name for name in products.columns if name not in (*scope, "line_id")),
    ]
    columns += [
        name
        for df in protections
        for name in df.columns
        if name not in (*join_key, "line_id")
    ]
    if duplicate_cols := [
        name for name, count in Counter(columns).items() if count > 1
    ]:
        raise ValueError(f"more than one input has the columns {duplicate_cols}")
    return salted_left_join(
        products, protections, join_key, "line_id", drop_copies=drop_copies
    ).select(columns)


def build_nested_gold(listing: Listing) -> DataFrame:
    """Build gold without join fan-out: one row per active product, with sorted patent and exclusivity arrays.

    A distributed aggregation first reduces the input to one row per patent or code, so a product's task receives
    only the entries of its two final arrays. If even those may be too large, use ``build_nested_gold_chunks``.
    """
    nested = _product_details(listing)
    for name, entries in _protection_entries(listing).items():
        arrays = entries.groupBy(PRODUCT_KEY).agg(
            sort_array(collect_list(name)).alias(name)
        )
        nested = nested.join(arrays, PRODUCT_KEY, "left").withColumn(
            name, coalesce(name, array())
        )
    return nested


def build_nested_gold_chunks(
    listing: Listing, max_entries: int = MAX_CHUNK_ENTRIES
) -> DataFrame:
    """Like ``build_nested_gold``, but split each product into chunks with at most ``max_entries`` per array.

    Concatenating a product's arrays in order of the 0-based ``piece_no`` gives the arrays of ``build_nested_gold``.
    """
    protections = _protection_entries(listing)
    entries = union_by_name(
        df.withColumn("list", lit(name)) for name, df in protections.items()
    )
    chunk_index = floor(col("position") / max_entries).alias("piece_no")
    numbered = with_position(
        entries.dropna(subset=PRODUCT_KEY), [*PRODUCT_KEY, "list"], list(protections)
    )
    chunks = numbered.groupBy(*PRODUCT_KEY, chunk_index).agg(
        *(sort_array(collect_list(name)).alias(name) for name in protections)
    )
    defaults = {"piece_no": zeroifnull("piece_no")} | {
        name: coalesce(name, array()) for name in protections
    }
    # AQE can split a hot product's chunks across tasks only in an inner join, so left-join first chunks separately.
    products = stage(_product_details(listing))
    first_chunks = products.join(
        chunks.filter(col("piece_no") == 0), PRODUCT_KEY, "left"
    ).withColumns(defaults)
    return first_chunks.unionByName(
        products.join(chunks.filter(col("piece_no") > 0), PRODUCT_KEY)
    )


def _product_details(listing: Listing) -> DataFrame:
    detail_cols = ["trade_name", "ingredient", "marketing_status", "search_vector_text"]
    products = gold_products(listing.products).select(
        *PRODUCT_KEY, "line_id", *detail_cols
    )
    return last_per_key(products, PRODUCT_KEY, ["line_id"]).drop("line_id")


def _protection_entries(listing: Listing) -> dict[str, DataFrame]:
    """Map each array name to its entries: a struct per distinct product patent or code, with its latest end date."""
    protections = {
        "patents": (listing.patents, "patent_number", "patent_expiry_date"),
        "exclusivities": (
            listing.exclusivity,
            "exclusivity_code",
            "exclusivity_end_date",
        ),
    }
    return {
        name: df.groupBy(*PRODUCT_KEY, key)
        .agg(struct(key, F.max(end_col).alias(end_col)).alias(name))
        .drop(key)
        for name, (df, key, end_col) in protections.items()
    }


def gold_rows_per_product_row() -> Column:
    """Compute the number of gold rows per product row from its ``patent_rows`` and ``exclusivity_rows``."""
    return greatest("patent_rows", lit(1)) * greatest("exclusivity_rows", lit(1))


def compute_fan_out(listing: Listing) -> DataFrame:
    """Count each active product's rows by record type and derive its ``gold_rows`` without running the join."""
    inputs = listing._replace(products=listing.products.filter(is_active()))
    return (
        union_by_name(
            df.select(*PRODUCT_KEY, lit(1).alias(count_col))
            for count_col, df in zip(ROW_COUNTS, inputs)
        )
        .groupBy(PRODUCT_KEY)
        .agg(*(F.count(count_col).alias(count_col) for count_col in ROW_COUNTS))
        .filter(col("product_rows") > 0)
        .withColumn("gold_rows", col("product_rows") * gold_rows_per_product_row())
    )
