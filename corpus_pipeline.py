"""Corpus pipeline: language filtering, deduplication, secret masking, source mixing, tokenization.

Each stage takes a Spark session, the previous stage's output and the data directory. All stages
except the last preserve their input columns. Every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, size, when

from lakeload.llm.byte_bpe import encode_and_decode
from lakeload.llm.corpus import load_documents, sanitized_text
from lakeload.llm.jaccard_join import drop_near_duplicates
from lakeload.llm.language_id import filter_identified_documents, train_language_model
from lakeload.llm.secret_scan import MASK, redact_secrets, train_default_model
from lakeload.llm.source_mixing import mix_documents
from lakeload.workspace import materialize


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in one of the labelled languages, and fill in missing language labels.

    Documents whose text is null or contains no letters are also dropped.
    """
    return filter_identified_documents(docs, train_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 0.8 Jaccard similarity of five-word shingles, keeping the first per group."""
    return drop_near_duplicates(docs, words=5, threshold=0.8)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials and update ``n_chars``. No rows are dropped; clean rows are unchanged."""
    redacted_df = redact_secrets(docs, train_default_model(spark))
    masked_length = when(col("text").contains(MASK), length("text"))
    return redacted_df.withColumn("n_chars", coalesce(masked_length, "n_chars"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources, upsampling or downsampling whole documents to match source weights."""
    return mix_documents(docs)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and flag whether it round-trips. Null text yields no token ids."""
    return encode_and_decode(docs).select(
        "doc_id",
        "lang",
        "source",
        size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        (col("decoded") == sanitized_text().cast("binary")).alias("decodes_to_text"),
    )


STAGES = [
    ("language_id", filter_languages),
    ("near_duplicates", remove_near_duplicates),
    ("secret_scan", mask_secrets),
    ("source_mixing", mix_sources),
    ("byte_bpe", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing a shared Parquet table after each."""
    docs = load_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
