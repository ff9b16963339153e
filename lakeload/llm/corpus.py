"""Corpus table loaders, shared column expressions and the word pattern."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

from lakeload.sources.tables import table_path

# A word is a run of anything but ASCII whitespace. Matches identically in Java, RE2 and Python.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``.

    A single small file often has just one row group, which only one task can read, so it is
    repartitioned across all cores.
    """
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    cores = spark.sparkContext.defaultParallelism
    is_small = len(docs.inputFiles()) == 1 and docs.rdd.getNumPartitions() <= cores
    return docs.repartition(cores) if is_small else docs


def load_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the embeddings table: ``vec_id`` and ``embedding``, a floating-point array."""
    return spark.read.parquet(table_path(data_dir, "embeddings"))


def sanitized_text() -> Column:
    """Sanitize ``text`` for all operators: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def document_id() -> Column:
    """Return the ``doc_id`` column cast to a 64-bit integer."""
    return col("doc_id").cast("long").alias("doc_id")
