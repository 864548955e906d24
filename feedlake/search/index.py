"""Inverted index and keyword search over the gold search text. A document is a distinct lower-cased search text."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_remove,
    arrays_overlap,
    asc,
    avg,
    col,
    count,
    count_if,
    inline,
    lit,
    ln,
    lower,
    regexp_extract_all,
    size,
    sqrt,
    struct,
    transform,
)

from feedlake.layout import PRODUCTS
from feedlake.operators.frames import rank_top_n
from feedlake.operators.gold import gold_products
from feedlake.operators.joins import join_aggregate
from feedlake.sinks.scratch import stage
from feedlake.sinks.warehouse import Warehouse
from feedlake.sources.current import read_current_rows

TERM_PATTERN = r"[\p{L}\p{Nd}]+"

# Standard BM25 parameters: k1 controls term frequency saturation and b controls document length normalization.
BM25_K1 = 1.2
BM25_B = 0.75

DEFAULT_KEYWORDS = ("sodium", "acetate", "xr")


def tokenize(text: Column | str) -> Column:
    """Split text into alphanumeric tokens, preserving order and duplicates."""
    return regexp_extract_all(text, lit(TERM_PATTERN), 0)


def documents(products: DataFrame) -> DataFrame:
    """Return each distinct ``doc_text`` of the active cleaned products with its ``terms``, dropping those with none.

    The documents are staged because every caller reads them several times and they are far fewer than the products.
    """
    texts = (
        gold_products(products)
        .select(lower("search_vector_text").alias("doc_text"))
        .distinct()
    )
    return stage(texts.withColumn("terms", tokenize("doc_text"))).filter(
        size("terms") > 0
    )


def smoothed_idf(doc_count: Column, total_docs: Column) -> Column:
    """Return the smoothed inverse document frequency of a term that appears in ``doc_count`` documents."""
    return 1 + ln((1 + total_docs) / (1 + doc_count))


def tfidf_weights(docs: DataFrame) -> DataFrame:
    """Compute a TF-IDF ``weight`` for each document and distinct term, normalized by the document's L2 ``norm``."""
    term_counts = transform(
        array_distinct("terms"),
        lambda term: struct(
            term.alias("term"),
            (size("terms") - size(array_remove("terms", term))).alias("term_count"),
        ),
    )
    postings = docs.select("doc_text", inline(term_counts))
    doc_counts = postings.groupBy("term").agg(count("*").alias("doc_count"))
    raw_weight = col("term_count") * smoothed_idf(
        col("doc_count"), docs.agg(count("*")).scalar()
    )
    # Sum in term order so that the floating-point result is deterministic.
    doc_window = Window.partitionBy("doc_text").orderBy("term")
    doc_window = doc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        join_aggregate(postings, doc_counts, ["term"])
        .withColumn("weight", raw_weight)
        .withColumn("norm", sqrt(F.sum(col("weight") ** 2).over(doc_window)))
        .withColumn("weight", col("weight") / col("norm"))
        .select("doc_text", "term", "term_count", "doc_count", "weight", "norm")
    )


def bm25_search(
    docs: DataFrame, keywords: Sequence[str], top_k: int = 100
) -> DataFrame:
    """Return the ``top_k`` documents matching any keyword, by BM25 score. Tasks share only one row of statistics."""
    keywords = list(dict.fromkeys(keyword.lower() for keyword in keywords))
    if not keywords:
        raise ValueError("a search needs at least one keyword")
    doc_length = size("terms")
    corpus_stats = struct(
        count("*").alias("documents"),
        avg(doc_length).alias("mean_length"),
        array(
            *(count_if(array_contains("terms", keyword)) for keyword in keywords)
        ).alias("holders"),
    )

    def score_keyword(index: int, keyword: str) -> Column:
        doc_freq = col("corpus.holders")[index]
        term_freq = doc_length - size(array_remove("terms", keyword))
        length_norm = BM25_K1 * (
            1 - BM25_B + BM25_B * doc_length / col("corpus.mean_length")
        )
        idf = ln(1 + (col("corpus.documents") - doc_freq + 0.5) / (doc_freq + 0.5))
        return idf * (BM25_K1 + 1) * term_freq / (term_freq + length_norm)

    scored = (
        docs.filter(arrays_overlap("terms", lit(keywords)))
        .withColumn("corpus", docs.agg(corpus_stats).scalar())
        .select(
            "doc_text",
            sum(
                score_keyword(*indexed_keyword)
                for indexed_keyword in enumerate(keywords)
            ).alias("score"),
        )
    )
    return rank_top_n(scored, [F.round("score", 9).desc(), asc("doc_text")], top_k)


def search_term_weights(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write and return the product search index: the TF-IDF weights of the current gold search text."""
    index = Warehouse.at(spark, target).table("gold", "search_index")
    index.replace(
        tfidf_weights(documents(read_current_rows(spark, data_dir, PRODUCTS))).drop(
            "norm"
        )
    )
    return index.read()


def product_keyword_search(
    spark: SparkSession, data_dir: str, keywords: Sequence[str] = DEFAULT_KEYWORDS
) -> DataFrame:
    """Return the top 100 matches for ``keywords`` in the current gold search text."""
    return bm25_search(
        documents(read_current_rows(spark, data_dir, PRODUCTS)), keywords
    )
