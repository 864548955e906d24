"""Dense embeddings of the gold search text that place a drug's brand names, generics and misspellings close together.

A term's *n-gram vector* is a signed feature hash of its character n-grams, so a typo changes it only slightly. An
ingredient vector is the IDF-weighted sum of its terms' n-gram vectors. A term's *embedding* is then learned as the mean
ingredient vector of the entries that contain it: a brand name aligns with its ingredient, while a word like "forte"
averages to nearly zero. The model is a table with one row per term, so it need not fit in a single process.
"""

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    col,
    collect_list,
    count,
    explode,
    lit,
    lower,
    sort_array,
    struct,
)

from feedlake.layout import PRODUCTS
from feedlake.operators.frames import repartition_by_key
from feedlake.operators.gold import gold_products
from feedlake.search.index import smoothed_idf, tokenize
from feedlake.sinks.scratch import stage
from feedlake.sources.current import read_current_rows

DIMENSIONS = 128
MAX_NGRAM_LENGTH = 4

# 2^64 divided by the golden ratio, the standard constant for multiplicative hashing.
_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def search_entries(products: DataFrame) -> DataFrame:
    """Return the distinct lowercase (search text, ingredient) pairs of the active cleaned products."""
    text_columns = {
        "doc_text": lower("search_vector_text"),
        "ingredient": lower("ingredient"),
    }
    return stage(
        gold_products(products)
        .withColumns(text_columns)
        .select(*text_columns)
        .distinct()
    )


def learn_term_vectors(entries: DataFrame) -> DataFrame:
    """Learn a ``weight`` (squared IDF) and an embedding ``vector`` for each ``term`` in ``search_entries``."""
    doc_terms = _explode_terms(entries, "doc_text")
    weight = (smoothed_idf(count("*"), lit(entries.count())) ** 2).alias("weight")
    weights = stage(doc_terms.groupBy("term").agg(weight))
    ingredient_terms = _explode_terms(
        entries.select("ingredient").distinct(), "ingredient"
    ).join(weights, "term")
    ingredient_vectors = stage(
        _normalized_vector_sums(
            ingredient_terms.withColumn("vector", lit(None).cast("array<float>")),
            "ingredient",
        )
    )
    mean_vector = vector_to_array(
        Summarizer.mean(array_to_vector(col("vector"))), "float32"
    )
    return stage(
        doc_terms.join(ingredient_vectors, "ingredient")
        .groupBy("term")
        .agg(weight, mean_vector.alias("vector"))
    )


def embed(texts: DataFrame, term_vectors: DataFrame) -> DataFrame:
    """Compute a unit ``vector`` for each distinct lowercase ``doc_text`` that has at least one term.

    An out-of-vocabulary term, such as a new misspelling, falls back to its n-gram vector and gets the maximum weight.
    """
    max_weight = term_vectors.agg(F.max("weight")).first()[0] or 1.0
    doc_terms = _explode_terms(texts.select("doc_text").distinct(), "doc_text").join(
        term_vectors, "term", "left"
    )
    return _normalized_vector_sums(doc_terms.fillna({"weight": max_weight}), "doc_text")


def _explode_terms(df: DataFrame, text_col: str) -> DataFrame:
    return df.withColumn("term", explode(array_distinct(tokenize(text_col))))


def _normalized_vector_sums(terms_df: DataFrame, text_col: str) -> DataFrame:
    """Compute each text's L2-normalized weighted sum of term vectors, using n-gram vectors in place of nulls."""

    def hash_ngrams(terms: list[str]) -> np.ndarray:
        code_points = np.frombuffer(
            "".join(f"<{term}>" for term in terms).encode("utf-32-le"), "<u4"
        )
        term_ids = np.repeat(np.arange(len(terms)), [len(term) + 2 for term in terms])
        counts = np.zeros((len(terms), 2 * DIMENSIONS))
        hashes = code_points.astype(np.uint64) * _HASH_FACTOR
        for offset in range(1, MAX_NGRAM_LENGTH):
            hashes = (hashes[:-1] ^ code_points[offset:]) * _HASH_FACTOR
            is_within_term = term_ids[:-offset] == term_ids[offset:]
            np.add.at(
                counts,
                (term_ids[offset:], (hashes >> 48).astype(int) % (2 * DIMENSIONS)),
                is_within_term,
            )
        # Signed hashing: subtract half of the buckets from the rest so that unrelated terms are orthogonal on average.
        return counts[:, :DIMENSIONS] - counts[:, DIMENSIONS:]

    @arrow_udf("array<float>")
    def sum_and_normalize(term_lists: pa.Array) -> pa.Array:
        terms, weights, vectors = term_lists.flatten().flatten()
        has_vector = vectors.is_valid().to_numpy(zero_copy_only=False)
        term_matrix = np.empty((len(terms), DIMENSIONS))
        term_matrix[has_vector] = vectors.flatten().to_numpy().reshape(-1, DIMENSIONS)
        term_matrix[~has_vector] = hash_ngrams(terms.filter(~has_vector).to_pylist())
        start_offsets = (
            term_lists.offsets.to_numpy()[:-1] - term_lists.offsets[0].as_py()
        )
        sums = np.add.reduceat(term_matrix * weights.to_numpy()[:, None], start_offsets)
        unit_vectors = sums / np.linalg.norm(sums, axis=1, keepdims=True).clip(
            min=1e-30
        )
        return pa.array(list(unit_vectors.astype(np.float32)))

    # Each collected list holds only one text's terms, so its size does not grow with the number of texts.
    sorted_terms = sort_array(collect_list(struct("term", "weight", "vector")))
    grouped_df = (
        repartition_by_key(terms_df, [text_col])
        .groupBy(text_col)
        .agg(sorted_terms.alias("terms"))
    )
    return grouped_df.select(text_col, sum_and_normalize("terms").alias("vector"))


def search_text_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each current gold search text as a dense unit vector, ready for a vector index."""
    entries = search_entries(read_current_rows(spark, data_dir, PRODUCTS))
    return embed(entries, learn_term_vectors(entries))
