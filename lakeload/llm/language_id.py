"""Language identification by multinomial naive Bayes over hashed character n-grams."""

import math
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32

from lakeload.functions.names import quote_identifier
from lakeload.llm.arrays import lengths_to_offsets
from lakeload.llm.characters import build_char_class_table, to_code_points
from lakeload.llm.corpus import load_documents, sanitized_text
from lakeload.llm.workers import (
    Columns,
    ddl_to_arrow_schema,
    prepare_workers,
    with_arrow_columns,
)
from lakeload.workspace import unique_name

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
BUCKET_BITS = 17

# Limits the size of the broadcast matrix, which takes half a megabyte per language.
MAX_LANGUAGES = 256

# An n-gram is known to a language if its bucket has at least 1/4 of the uniform probability. This
# covers at least 3/4 of the language's own n-grams, regardless of corpus size.
MIN_KNOWN_LOG_PROB = math.log(0.25 / (1 << BUCKET_BITS))

# Minimum fraction of the expected known-trigram rate for a text to match a single language, and to
# match a mix of two. Related languages reach about half.
LEAST_ALONE, LEAST_MIXED = 0.75, 0.9

# Number of characters whose n-grams are held in memory at once, regardless of text length.
WINDOW = 1 << 17

# 2**32 divided by the golden ratio: an odd multiplier that spreads the bits of a hash.
HASH_MULTIPLIER = np.uint32(0x9E3779B1)

NGRAM_COUNTS_SCHEMA = "language long, bucket long, count long"
SPACE = ord(" ")


@dataclass(frozen=True)
class LanguageModel:
    """Language log priors and per-language bucket log-probabilities (0 for unseen buckets).

    ``own_shares`` is the expected fraction of known trigrams in new text of each language.
    """

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    own_shares: np.ndarray


def _sparse_counts(
    texts: pa.Array, rows: np.ndarray, min_length: int = 1
) -> Iterator[list[np.ndarray]]:
    """Yield partial n-gram counts as sparse (row, bucket, count) arrays, for the caller to sum.

    Text i contributes to row ``rows[i]``. Words are runs of lowercased letters and marks, separated
    and surrounded by single spaces. A space by itself is not counted as an n-gram.
    """
    padded = pc.binary_join_element_wise(
        " ", pc.utf8_lower(texts).cast(pa.string()), " ", ""
    )
    code_points, lengths = to_code_points(padded)
    in_word = build_char_class_table(r"[\p{L}\p{M}]").view(bool).take(code_points)
    keep_mask = in_word | np.roll(in_word, 1)
    keep_mask[lengths_to_offsets(lengths)[:-1]] = True
    code_points = np.where(in_word, code_points, SPACE)[keep_mask]
    rows = np.repeat(rows.astype(np.int32), lengths)[keep_mask]
    for start in range(0, len(code_points), WINDOW):
        chars, row_ids = (
            array[start : start + WINDOW + MAX_NGRAM_LENGTH]
            for array in (code_points, rows)
        )
        row_offsets = row_ids[:WINDOW].astype(np.int64) << BUCKET_BITS
        hashes = np.zeros(len(row_offsets), np.uint32)
        keys = []
        for shift in range(MAX_NGRAM_LENGTH):
            last_chars = chars[shift : shift + WINDOW]
            hashes = (
                (hashes ^ hashes >> 15)[: len(last_chars)] + last_chars
            ) * HASH_MULTIPLIER
            is_valid = (
                row_ids[: len(last_chars)] == row_ids[shift : shift + WINDOW]
                if shift
                else last_chars != SPACE
            )
            keys.append(
                (row_offsets[: len(last_chars)] + (hashes >> 32 - BUCKET_BITS))[
                    is_valid
                ]
            )
        keys, counts = np.unique(
            np.concatenate(keys[min_length - 1 :]), return_counts=True
        )
        yield [keys >> BUCKET_BITS, keys & (1 << BUCKET_BITS) - 1, counts]


def train_language_model(docs: DataFrame, smoothing: float = 0.5) -> LanguageModel:
    """Train on the full ``text`` of every row with a non-null ``lang``, without sampling.

    Tasks pre-aggregate their n-gram counts, so a dominant language does not become a hot key. Only
    the aggregated matrix is collected. Duplicate rows are all counted, languages with no letters
    are omitted, and empty input gives a model with no languages.
    """
    prepare_workers(docs.sparkSession)
    labelled = docs.select(
        col("lang").cast("string"), sanitized_text().alias("text")
    ).dropna()
    doc_counts = dict(labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"a model can tell {MAX_LANGUAGES} languages apart at most")
    languages = sorted(doc_counts)
    arrow_schema = ddl_to_arrow_schema(NGRAM_COUNTS_SCHEMA)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.asarray(pc.index_in(batch["lang"], pa.array(languages)))
            parts = [
                pa.table(part, schema=arrow_schema)
                for part in _sparse_counts(batch["text"], rows)
            ]
            grouped = pa.concat_tables(parts).group_by(
                ["language", "bucket"], use_threads=False
            )
            yield from grouped.aggregate([("count", "sum")]).rename_columns(
                arrow_schema.names
            ).to_batches()

    bucket_counts = (
        labelled.mapInArrow(count_ngrams, NGRAM_COUNTS_SCHEMA)
        .groupBy("language", "bucket")
        .sum("count")
    )
    rows, buckets, sums = (
        column.to_numpy() for column in bucket_counts.toArrow().columns
    )
    counts = np.zeros((len(languages), 1 << BUCKET_BITS), np.float32)
    counts[rows, buckets] = sums

    nonempty_rows = np.flatnonzero(counts.any(axis=1))
    seen = counts.any(axis=0)
    smoothed = counts[nonempty_rows][:, seen] + smoothing
    log_probabilities = np.zeros((len(nonempty_rows), len(seen)), np.float32)
    log_probabilities[:, seen] = np.log(
        smoothed / smoothed.sum(axis=1, keepdims=True, dtype=float)
    )
    names = [languages[row] for row in nonempty_rows]
    log_priors = np.log([doc_counts[name] for name in names])

    # Use singleton n-grams to estimate the unseen mass. Nearly all rare n-grams are trigrams.
    counts = counts[nonempty_rows]
    is_rare = (counts == 1) | ~_is_known_ngram(log_probabilities)
    expected_coverage = 1 - MAX_NGRAM_LENGTH * counts.sum(
        axis=1, where=is_rare
    ) / counts.sum(axis=1)
    return LanguageModel(
        names, log_priors, log_probabilities, expected_coverage.clip(0)
    )


def _is_known_ngram(log_probabilities: np.ndarray) -> np.ndarray:
    return (log_probabilities >= MIN_KNOWN_LOG_PROB) & (log_probabilities < 0)


def _predict(
    model: LanguageModel, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's predicted label, confidence score and per-language logits."""
    num_texts = len(texts)
    if not model.languages:
        return (
            np.full(num_texts, UNDETERMINED, object),
            np.zeros(num_texts),
            np.zeros((0, num_texts)),
        )
    logits, known_counts = np.zeros((2, len(model.languages), num_texts))
    ngram_counts = np.zeros(num_texts)
    for rows, buckets, counts in _sparse_counts(texts, np.arange(num_texts)):
        ngram_counts += np.bincount(rows, counts, num_texts)
        for language, log_probabilities in enumerate(model.log_probabilities):
            ngram_log_probs = log_probabilities[buckets]
            logits[language] += np.bincount(rows, counts * ngram_log_probs, num_texts)
            known_counts[language] += np.bincount(
                rows, counts * _is_known_ngram(ngram_log_probs), num_texts
            )

    # Correct for overlapping n-grams, which count each character once per n-gram length.
    logits = logits / MAX_NGRAM_LENGTH + model.log_priors[:, None]
    posterior = 1 / np.exp(logits - logits.max(axis=0)).sum(axis=0)
    has_letters = np.asarray(pc.match_substring_regex(texts, r"\p{L}"))
    best = logits.argmax(axis=0)
    scores = (
        has_letters
        * posterior
        * known_counts[best, np.arange(num_texts)]
        / np.maximum(ngram_counts, 1)
    )
    labels = np.where(
        has_letters, np.array(model.languages, object)[best], UNDETERMINED
    )
    return labels, scores, logits


def _is_in_distribution(
    model: LanguageModel, texts: pa.Array, logits: np.ndarray
) -> np.ndarray:
    """Check whether each text's top language, or its top two, cover enough of its trigrams."""
    num_texts = len(texts)
    top_two = np.argsort(-logits, axis=0, stable=True)[:2]
    trigram_counts, known_top1, known_top2 = np.zeros((3, num_texts))
    for rows, buckets, counts in _sparse_counts(
        texts, np.arange(num_texts), MAX_NGRAM_LENGTH
    ):
        is_known = _is_known_ngram(
            model.log_probabilities[top_two.take(rows, axis=1), buckets]
        )
        trigram_counts += np.bincount(rows, counts, num_texts)
        known_top1 += np.bincount(rows, counts * is_known[0], num_texts)
        known_top2 += np.bincount(rows, counts * is_known.any(axis=0), num_texts)

    # Allow two standard errors of the overlapping-trigram count, which is more lenient on short texts.
    margin = np.sqrt(MAX_NGRAM_LENGTH * trigram_counts)
    expected = model.own_shares[top_two[0]] * trigram_counts
    return (known_top1 + margin >= LEAST_ALONE * expected) | (
        known_top2 >= LEAST_MIXED * expected
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    label_col: str = "lang_pred",
    score_col: str = "score",
) -> DataFrame:
    """Add the predicted language of the full ``text`` and a confidence score from 0 to 1.

    The score is that language's posterior times the fraction of the text's n-grams known to it, so
    text in an atypical script scores low even if it was in the training data. Ties go to the first
    language by name. Text that is null or has no letters is labelled ``und`` with score 0, as is
    all text if the model has no languages.

    Rows are scored independently, including duplicates, and empty input gives empty output.
    Existing ``label_col`` and ``score_col`` columns are replaced; other columns pass through.
    Requires no shuffle.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> Columns:
        labels, scores, _ = _predict(broadcast_model.value, texts)
        return {label_col: labels, score_col: scores}

    schema = (
        f"{quote_identifier(label_col)} string, {quote_identifier(score_col)} double"
    )
    return with_arrow_columns(docs, predict, schema, sanitized_text())


def filter_identified_documents(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Drop documents whose language can't be identified and fill null ``lang`` with the prediction.

    A text must reach ``min_score`` and have a known-trigram rate close to that of its language's
    labelled texts, because unigrams and bigrams are common across a whole script. Texts that mix
    two trained languages are kept, and very short texts get a wider tolerance.

    If ``languages`` is given, all must be known to the model, and texts predicted as any other
    language are also dropped, regardless of their existing label. A model with no languages drops
    only texts that have no letters.
    """
    if unknown := set(languages or ()) - set(model.languages):
        raise ValueError(f"the model has not learned {', '.join(sorted(unknown))}")
    if not model.languages:
        return docs.where(sanitized_text().rlike(r"\p{L}"))
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    label_col = unique_name("label")
    identified_col = unique_name("told")

    def classify(texts: pa.Array) -> Columns:
        labels, scores, logits = _predict(broadcast_model.value, texts)
        in_distribution = _is_in_distribution(broadcast_model.value, texts, logits)
        return {
            label_col: labels,
            identified_col: (scores >= min_score) & in_distribution,
        }

    identified_docs = with_arrow_columns(
        docs,
        classify,
        f"{label_col} string, {identified_col} boolean",
        sanitized_text(),
    ).where(identified_col)
    if languages is not None:
        identified_docs = identified_docs.where(col(label_col).isin(list(languages)))
    return identified_docs.withColumn("lang", coalesce("lang", label_col)).drop(
        label_col, identified_col
    )


def held_out_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, excluding the 25% marked ``held_out`` from training."""
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    docs = load_documents(spark, data_dir).withColumn(
        "held_out", held_out.eqNullSafe(True)
    )
    model = train_language_model(docs.where("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )
