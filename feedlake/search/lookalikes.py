"""Detection of look-alike brand names: names of different drugs at an edit distance of 1."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count_distinct,
    explode,
    left,
    length,
    levenshtein,
    lit,
    regexp_extract,
    sequence,
    substr,
    upper,
    xxhash64,
)

from feedlake.layout import BRAND, PRODUCT_KEY
from feedlake.operators.gold import is_active
from feedlake.sinks.scratch import stage
from feedlake.sources.current import read_product_details

MIN_NAME_LENGTH = 5

_PAIR = ["name_a", "name_b"]


def find_one_edit_pairs(names: DataFrame) -> DataFrame:
    """Find all pairs of distinct ``name`` values that differ by one insertion, deletion or substitution.

    Each name gets a blocking key for every position where a wildcard can be substituted or inserted. Names join only
    if the prefix and suffix around the wildcard match, so a block has at most one name per possible character and
    every pair in it is a match. Keys and names are hashed so that shuffle size is not quadratic in name length.
    """
    hashed = names.select(xxhash64("name").alias("id"), "name")
    position, width = col("at"), col("width")
    blocking_keys = (
        hashed.withColumn("width", explode(lit([0, 1])))
        .withColumn("at", explode(sequence(lit(0), length("name") - width)))
        .select(
            xxhash64(
                position, left("name", position), substr("name", position + width + 1)
            ),
            "id",
        )
    )
    return (
        blocking_keys.toDF("around_gap", "id_a")
        .join(blocking_keys.toDF("around_gap", "id_b").hint("merge"), "around_gap")
        .filter(col("id_a") != col("id_b"))
        .select("id_a", "id_b")
        .distinct()
        .join(hashed.toDF("id_a", "name_a"), "id_a")
        .join(hashed.toDF("id_b", "name_b"), "id_b")
        # Verify the edit distance to guard against hash collisions between blocking keys or names.
        .filter(
            (col("name_a") < col("name_b")) & (levenshtein(*_PAIR, threshold=1) == 1)
        )
        .select(_PAIR)
    )


def lookalike_names(products: DataFrame) -> DataFrame:
    """Find pairs of active brand trade names (first word only) that are one edit apart and share no ingredient text."""
    brands = stage(
        products.filter(
            (upper("appl_type") == BRAND) & is_active() & (col("ingredient") != "")
        ).select(
            regexp_extract(upper("trade_name"), r"(?U)\A\S*", 0).alias("name"),
            upper("ingredient").alias("ingredient"),
            *PRODUCT_KEY,
        )
    ).filter(length("name") >= MIN_NAME_LENGTH)
    pairs = stage(find_one_edit_pairs(brands.select("name").distinct()))
    ingredients = brands.select("name", "ingredient").distinct()
    same_drug_pairs = pairs.join(
        ingredients.toDF("name_a", "ingredient"), "name_a"
    ).join(
        ingredients.toDF("name_b", "ingredient"), ["name_b", "ingredient"], "left_semi"
    )
    product_counts = brands.groupBy("name").agg(count_distinct(*PRODUCT_KEY))
    return (
        pairs.join(same_drug_pairs, _PAIR, "left_anti")
        .join(product_counts.toDF("name_a", "products_a"), "name_a")
        .join(product_counts.toDF("name_b", "products_b"), "name_b")
        .select(*_PAIR, "products_a", "products_b")
    )


def lookalike_trade_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report current brand names of different drugs that could be confused on a prescription."""
    return lookalike_names(read_product_details(spark, data_dir))
