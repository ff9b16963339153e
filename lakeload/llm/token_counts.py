"""Per-document token counts, for token budgeting and detecting context window overflow."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length, zeroifnull

from lakeload.llm.corpus import load_documents, sanitized_text
from lakeload.llm.vocabulary import load_vocabulary, get_worker_encoder
from lakeload.llm.workers import Columns, with_arrow_columns


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Add ``n_tokens``, matching the tokenizer library's token count for the full ``text``.

    Texts are split at safe boundaries and encoded in batches of equal byte size, regardless of
    individual text length. Only the counts are returned to the JVM. Does not shuffle.

    Null or empty text has 0 tokens. Rows are counted independently, including duplicates, and empty
    input gives empty output. An existing ``n_tokens`` is overwritten; other columns pass through.
    """
    vocabulary = load_vocabulary(tokenizer)

    def count_batch(texts: pa.Array) -> Columns:
        return {"n_tokens": get_worker_encoder(vocabulary).count(texts)}

    return with_arrow_columns(docs, count_batch, "n_tokens long", sanitized_text())


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = "word_bpe_49k.json",
    max_tokens: int = 2048,
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds ``max_tokens``."""
    return count_tokens(load_documents(spark, data_dir), tokenizer).select(
        "doc_id",
        zeroifnull(octet_length("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > max_tokens).alias("over_limit"),
    )
