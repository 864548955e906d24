"""Queries that run each corpus operator with production settings on the full tables of a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2, size

from feedlake.llm.decontamination import find_contamination
from feedlake.llm.language import LanguageModel, predict_languages, train_language_model
from feedlake.llm.licenses import scan_licenses
from feedlake.llm.likelihood import SubwordModel, score_likelihood
from feedlake.llm.near_duplicates import find_near_duplicate_groups
from feedlake.llm.neighbours import find_nearest_neighbours
from feedlake.llm.packing import pack_documents
from feedlake.llm.quality import (
    QualityFeatures,
    QualityModel,
    score_quality,
    train_quality_model,
)
from feedlake.llm.tables import held_out, read_corpus_table, resolve_vocabulary_path
from feedlake.llm.tokenizing import Encoding
from feedlake.llm.urls import ALLOW, BLOCK, SiteRule, apply_url_rules

# Number of folds per model. One fold is held out from training.
LIKELIHOOD_FOLDS, CLASSIFIER_FOLDS = 7, 4

QUALITY_THRESHOLD = 0.7

# The length bucket is the only metadata feature. Language and source are excluded to avoid biasing the scores.
QUALITY_FEATURES = QualityFeatures(
    metadata=("floor(log2(1 + coalesce(length(text), 0)))",)
)

SITE_RULES = (
    SiteRule(ALLOW, "com"),
    SiteRule(BLOCK, "example.com", "/en/"),
    SiteRule(ALLOW, "www.example.com", "/en/"),
    SiteRule(BLOCK, "net", "/es/"),
    SiteRule(BLOCK, "net", "/fr/"),
)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses each document declares and categorize how permissive they are."""
    scanned = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    return scanned.select(
        "doc_id", "license", "license_category", "licenses", "license_rules"
    )


def document_likelihoods(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Score each document's likelihood under a subword model trained on the corpus."""
    model = SubwordModel.from_sentencepiece(
        resolve_vocabulary_path("piece_bpe_32k.model", tokenizer_dir)
    )
    scores = score_likelihood(
        read_corpus_table(spark, data_dir, "documents"),
        model,
        ~held_out(LIKELIHOOD_FOLDS),
    )
    metric_columns = [
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "bits_per_token",
    ]
    return scores.select(
        "doc_id", (~col("in_training")).alias("held_out"), *metric_columns
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a classifier trained on the quality labels."""
    scored = score_quality(
        read_corpus_table(spark, data_dir, "documents"),
        fit_corpus_quality_model(spark, data_dir),
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", held_out(CLASSIFIER_FOLDS).alias("held_out"), "score", predicted
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences, returning a checksum in place of each piece's token ids."""
    return build_training_pieces(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by its URL."""
    verdicts = apply_url_rules(read_corpus_table(spark, data_dir, "pages"), SITE_RULES)
    return verdicts.select("page_id", "host", "path", "rule", "verdict", "pattern")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact and near-duplicate documents, and flag the one to keep in each group."""
    return find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the word count and spans of each document's overlap with benchmark items."""
    documents, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "spans",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its text."""
    documents = read_corpus_table(spark, data_dir, "documents")
    model = fit_corpus_language_model(spark, data_dir)
    predictions = predict_languages(documents, model, col("doc_id")).withColumnRenamed(
        "key", "doc_id"
    )
    return predictions.select(
        "doc_id", held_out(CLASSIFIER_FOLDS).alias("held_out"), "lang_pred", "score"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours, among all embeddings, of each embedding whose id is divisible by 20."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.filter(col("vec_id") % 20 == 0), k=20
    )


def fit_corpus_language_model(spark: SparkSession, data_dir: str) -> LanguageModel:
    """Train the language identification model on the documents, excluding the held-out fold."""
    return train_language_model(
        read_corpus_table(spark, data_dir, "documents").filter(
            ~held_out(CLASSIFIER_FOLDS)
        )
    )


def fit_corpus_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality model on the labelled documents, excluding the held-out fold."""
    documents, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return train_quality_model(
        documents, labels.filter(~held_out(CLASSIFIER_FOLDS)), features=QUALITY_FEATURES
    )


def build_training_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece with its token ``ids`` and their checksum."""
    encoding = Encoding.from_file(
        resolve_vocabulary_path("word_bpe_49k.json", tokenizer_dir),
        end_id=1,
        by_word=True,
    )
    pieces = pack_documents(documents, encoding, sequence_length=2048)
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
        "ids",
    )
