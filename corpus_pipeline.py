"""Corpus preprocessing pipeline: quality filtering, deduplication, decontamination, PII redaction and tokenization.

The data directory contains the ``documents``, ``labels`` and ``benchmark`` tables. Each stage reads the
previous stage's output, materialized to Parquet, so losing an executor recomputes at most one stage.
Every stage preserves extra columns and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from tallyhouse.functions.columns import unique_column_name
from tallyhouse.llm import bpe, decontamination, pii, quality, simhash
from tallyhouse.llm.jobs import load_vocabulary, read_corpus_table, train_quality_model
from tallyhouse.session import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality model on the labelled documents and drop those it rejects, including null and blank texts."""
    return quality.drop_low_quality(docs, train_quality_model(spark, sf_dir))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate exact duplicates, near duplicates and repeated rows, keeping one row with the smallest id."""
    return simhash.drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose word overlap with the benchmark reaches 5%. Texts without words are kept."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` for changed texts. No rows are dropped."""
    original_col = unique_column_name("original", docs)
    redacted_df = pii.redact_pii(docs.withColumn(original_col, col("text")))
    if "n_chars" in docs.columns:
        is_changed = col("text") != col(original_col)
        redacted_df = redacted_df.withColumn(
            "n_chars", when(is_changed, length("text")).otherwise(col("n_chars"))
        )
    return redacted_df.drop(original_col)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` to every row. Null and empty texts have no tokens."""
    return bpe.encode(docs, load_vocabulary()).withColumn(
        "n_tokens", size("token_ids").cast("long")
    )


STAGES = [
    ("quality", keep_good_documents),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("pii", redact_personal_data),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the remaining rows, redacted and tokenized."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
