"""Detect and redact credentials in documents.

Broad patterns match candidate secrets, and a random forest trained on labelled findings filters out
false positives such as checksums, ids, identifiers and placeholders.
"""

from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, make_valid_utf8

from lakeload.functions.names import column
from lakeload.llm.corpus import load_documents, sanitized_text
from lakeload.llm.forest import RandomForest, train_forest
from lakeload.llm.secret_examples import generate_synthetic_findings
from lakeload.llm.secret_features import (
    LONGEST_WORD,
    SHORTEST_WORD,
    extract_features,
    find_candidates,
)
from lakeload.llm.vocabulary import vocabulary_words
from lakeload.llm.workers import Columns, with_arrow_columns
from lakeload.workspace import unique_name

SECRETS_TYPE = "array<struct<start: int, end: int, kind: string, score: double>>"
SCAN_SCHEMA = f"n_candidates long, secrets {SECRETS_TYPE}, redacted_text string"
MASK = "<SECRET>"
MIN_SCORE = 0.5


@dataclass(frozen=True)
class SecretModel:
    """A random forest classifier and the dictionary used to extract its training features."""

    forest: RandomForest
    dictionary: frozenset[str]


def train_secret_model(
    findings: DataFrame, dictionary: frozenset[str], max_findings: int = 50_000
) -> SecretModel:
    """Train on findings with ``text``, ``path``, ``start``, ``end`` and the label ``is_secret``.

    Uses at most ``max_findings`` rows. Findings with a null label or an empty or out-of-bounds span
    are skipped. With no valid findings, the model classifies every candidate as a secret.
    """
    valid_findings = findings.where(
        "is_secret IS NOT NULL AND 0 <= start AND start < end"
    ).where(col("end") <= length(sanitized_text()))

    def extract_batch_features(*arrays: pa.Array) -> Columns:
        rows = zip(*[array.to_pylist() for array in arrays])
        return {"features": [extract_features(*row, dictionary) for row in rows]}

    inputs = [sanitized_text(), col("start"), col("end"), _path_column("path")]
    features_df = with_arrow_columns(
        valid_findings, extract_batch_features, "features array<double>", *inputs
    )
    training_df = features_df.selectExpr("features", "boolean(is_secret) AS label")
    return SecretModel(train_forest(training_df, max_findings), dictionary)


def train_default_model(
    spark: SparkSession, tokenizer: str = "byte_bpe_50k.json"
) -> SecretModel:
    """Train a model on synthetic findings, using the tokenizer's words as the dictionary."""
    words = vocabulary_words(tokenizer)
    dictionary = frozenset(
        word for word in words if SHORTEST_WORD <= len(word) <= LONGEST_WORD
    )
    return train_secret_model(
        generate_synthetic_findings(spark, dictionary), dictionary
    )


def _path_column(name: str) -> Column:
    return make_valid_utf8(coalesce(column(name).cast("string"), lit("")))


def _scan_batch(
    model: SecretModel, min_score: float, texts: pa.Array, paths: pa.Array
) -> Columns:
    counts = [0] * len(texts)
    secrets = [[]] * len(texts)
    redacted = [None] * len(texts)
    for row, candidates in groupby(
        find_candidates(texts), lambda candidate: candidate[0]
    ):
        text, path, spans = (
            texts[row].as_py(),
            paths[row].as_py(),
            [span[1:] for span in candidates],
        )
        features = [
            extract_features(text, start, end, path, model.dictionary)
            for start, end, _ in spans
        ]
        scores = model.forest.probabilities(np.array(features))
        detected = [
            (*span, score) for span, score in zip(spans, scores) if score >= min_score
        ]
        counts[row], secrets[row] = len(spans), detected
        if detected:
            boundaries = [
                0,
                *(offset for secret in detected for offset in secret[:2]),
                len(text),
            ]
            redacted[row] = MASK.join(
                text[a:b] for a, b in zip(boundaries[::2], boundaries[1::2])
            )
    return {"n_candidates": counts, "secrets": secrets, "redacted_text": redacted}


def scan_secrets(
    docs: DataFrame,
    model: SecretModel,
    path_col: str = "source",
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Scan the full ``text`` and add ``n_candidates``, ``secrets`` and ``redacted_text``.

    ``secrets`` lists the candidates scoring at least ``min_score``, each with ``start`` and ``end``
    (zero-based code point offsets), ``kind`` and ``score``. ``redacted_text`` replaces each secret
    with ``MASK`` and is null if there are none. ``path_col`` names the column with the source path.

    Null or empty text has no candidates, and a null path is treated as an empty string. Rows are
    scanned independently, including duplicates, and empty input gives empty output. Existing output
    columns are overwritten; other columns pass through. Does not shuffle.
    """
    return with_arrow_columns(
        docs,
        partial(_scan_batch, model, min_score),
        SCAN_SCHEMA,
        sanitized_text(),
        _path_column(path_col),
    )


def redact_secrets(
    docs: DataFrame,
    model: SecretModel,
    path_col: str = "source",
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Mask secrets in ``text``. All rows are kept, and rows without secrets are unchanged."""
    redacted_col = unique_name("redacted")

    def redact_batch(texts: pa.Array, paths: pa.Array) -> Columns:
        return {
            redacted_col: _scan_batch(model, min_score, texts, paths)["redacted_text"]
        }

    scanned = with_arrow_columns(
        docs,
        redact_batch,
        f"{redacted_col} string",
        sanitized_text(),
        _path_column(path_col),
    )
    return scanned.withColumn("text", coalesce(redacted_col, "text")).drop(redacted_col)


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's candidate and secret counts, secret spans as JSON and redacted text."""
    return scan_secrets(
        load_documents(spark, data_dir), train_default_model(spark)
    ).selectExpr(
        "doc_id",
        "n_candidates",
        "bigint(size(secrets)) AS n_secrets",
        "to_json(secrets) AS secrets",
        "redacted_text",
    )
