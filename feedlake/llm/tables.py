"""Helpers for reading corpus tables, selecting held-out folds and locating vocabulary files."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, equal_null, lit

from feedlake.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "embeddings": "vec_id bigint, embedding array<float>",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, which is expected to have at least the columns listed in ``SCHEMAS``."""
    return spark.read.parquet(table_path(data_dir, name))


def held_out(n_folds: int, fold: int = 2) -> Column:
    """Return whether a document is held out: the CRC-32 of ``doc_id`` mod ``n_folds`` is ``fold``. False for null."""
    return equal_null(crc32(col("doc_id").cast("string")) % n_folds, lit(fold))


def resolve_vocabulary_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
