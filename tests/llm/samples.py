"""Small synthetic test corpora, including deliberately malformed and mixed-script texts."""

import os
import random
import re
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lakeload.llm.corpus import WORD_PATTERN

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "word",
    "Two words",
    "  padded,  and spaced .\n\n\nThen  more.\n",
    "It's John's; they'd've said 'tis 1,234.50%!",
    "ÉCOLE École école ΟΔΟΣ οδος İstanbul straße J̌",
    "é ́ a b  c\u0085 d  e　 f\x1c g\x00h ﻿i ▁ ▁j",
    "汉字没有空格 かな 한글 ไทย עברית 👩‍👩‍👧 \U0001f9ea ՘x",
    "a<|endoftext|>b <|startoftext|> <s> </s>.<|endoftext|>",
    "12345 !!! ??? ...",
    "same line\nsame line\n\n \n \nsame line\r\n",
    "same line\nsame line\n\n \n \nsame line\r\n",
    "a" * 3000 + " " * 500 + "ab" * 1000,
]

# Names that the operators use for their output and intermediate columns.
CLASHING_NAMES = (
    "block bucket cell count digest epoch end features goal held_out kept keys label lane "
    "lang_pred n_tokens n_words node number offset rank row score script secrets size slot start "
    "target tile token_ids decoded words component_id redacted_text"
).split() + ["a.b c"]


def split_words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def random_words(rng: random.Random, count: int, vocab_size: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def make_document_table(texts: Sequence[str | None], **columns: Sequence) -> pa.Table:
    """Build documents with IDs from 0 and one language and source; ``columns`` overrides these."""
    defaults = {
        "doc_id": range(len(texts)),
        "text": texts,
        "lang": ["en"] * len(texts),
        "source": ["web"] * len(texts),
        "n_chars": [None if text is None else len(text) for text in texts],
    }
    return pa.table(
        list(map(list, (defaults | columns).values())), schema=DOCUMENTS_SCHEMA
    )


def documents(
    spark: SparkSession, texts: Sequence[str | None], **columns: Sequence
) -> DataFrame:
    return spark.createDataFrame(make_document_table(texts, **columns))


def write_documents(
    data_dir: Path, texts: Sequence[str | None], **columns: Sequence
) -> str:
    pq.write_table(
        make_document_table(texts, **columns), data_dir / "documents.parquet"
    )
    return str(data_dir)


def read_rows(data_dir: str, table: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a map column, which Spark can neither sort nor hash, for each of ``CLASHING_NAMES``."""
    return df.withColumns(dict.fromkeys(CLASHING_NAMES, create_map(lit(1), lit(2))))


def reference_token_ids(
    tokenizer_file: str, texts: Sequence[str | None]
) -> list[list[int]]:
    """Encode whole texts with the tokenizer's own library to get reference token IDs."""
    path, texts = os.path.join(os.environ["TOKENIZER_DIR"], tokenizer_file), [
        text or "" for text in texts
    ]
    if tokenizer_file.endswith(".model"):
        return list(map(SentencePieceProcessor(model_file=path).encode, texts))
    encodings = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    return [encoding.ids for encoding in encodings]
