"""Corpus pipeline: language ID, quality filtering, near-deduplication, decontamination and sequence packing.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages except the last
preserve their input columns, including any extra ones. Empty input produces empty output.

Both classifiers are trained on the documents and labels in the data directory, so a document's prediction does not
depend on the other rows in the stage's input. A classifier with no labelled training data filters nothing out.

Usage: ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, octet_length, when

from feedlake.llm.decontamination import remove_contamination
from feedlake.llm.language import drop_unknown_languages
from feedlake.llm.near_duplicates import drop_near_duplicates
from feedlake.llm.packing import assemble_sequences
from feedlake.llm.quality import score_quality
from feedlake.llm.queries import (
    QUALITY_THRESHOLD,
    fit_corpus_language_model,
    fit_corpus_quality_model,
    build_training_pieces,
)
from feedlake.llm.tables import read_corpus_table
from feedlake.operators.frames import unused_column_name
from feedlake.session import build_session
from feedlake.sinks.scratch import stage

# Text scoring below this is mostly in an unknown language. An even mix of two known languages scores above it.
MIN_LANGUAGE_SCORE = 0.3


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters or matches no known language. Fill in missing ``lang``."""
    model = fit_corpus_language_model(spark, sf_dir)
    if not model.languages:
        return docs
    return drop_unknown_languages(docs, model, MIN_LANGUAGE_SCORE)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score below the quality threshold. Null text is scored as an empty string."""
    score_col = unused_column_name(docs, "score")
    model = fit_corpus_quality_model(spark, sf_dir)
    if not model.training_rows:
        return docs
    return (
        score_quality(docs, model, score_col)
        .filter(col(score_col) >= QUALITY_THRESHOLD)
        .drop(score_col)
    )


def keep_one_of_each_copy(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per cluster of exact or near duplicates, including identical rows. Keep all texts with no words."""
    return drop_near_duplicates(docs)


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages and update ``n_chars``. Rows with uncontaminated or null text are unchanged."""
    size_col = unused_column_name(docs, "size")
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    decontaminated = remove_contamination(
        docs.withColumn(size_col, octet_length("text")), benchmark
    )
    n_chars = when(octet_length("text") != col(size_col), length("text")).otherwise(
        col("n_chars")
    )
    return decontaminated.withColumn("n_chars", n_chars).drop(size_col)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk in a sequence, with its token IDs. Null text yields only the EOS token."""
    return build_training_pieces(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_classifier", keep_good_quality),
    ("near_dedup", keep_one_of_each_copy),
    ("decontamination", cut_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing intermediate results as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    for _, filter_stage in filter_stages:
        docs = stage(filter_stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a data folder's documents into packed training sequences."
    )
    parser.add_argument("data_dir")
    parser.add_argument("output", help="a new Parquet folder for the sequences")
    options = parser.parse_args()
    assemble_sequences(run(build_session(), options.data_dir)).write.parquet(
        options.output
    )
