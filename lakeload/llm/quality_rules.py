"""Text quality rules based on how efficiently a published tokenizer encodes a text.

Prose in a given language has a fairly stable number of tokens per character. Markup, all-caps text
and mojibake need more tokens or trigger byte fallback, and repetitive text has low entropy.
Each metric has lower and upper bounds, fitted per language and script.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    percentile,
    struct,
    when,
)

from lakeload.llm.arrays import (
    flatten_list_array,
    count_row_occurrences,
    lengths_to_segment_ids,
    segment_sums,
    split_words,
)
from lakeload.llm.characters import (
    SCRIPTS,
    build_char_class_table,
    to_code_points,
    build_script_table,
)
from lakeload.llm.corpus import WORD_PATTERN, load_documents, sanitized_text
from lakeload.llm.vocabulary import Vocabulary, load_vocabulary, get_worker_encoder
from lakeload.llm.workers import Columns, with_arrow_columns
from lakeload.workspace import materialize, unique_name

METRICS_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, script string, n_tokens long, chars_per_token double,
    letters_per_token double, fallback_share double, symbol_share double, token_entropy double,
    fingerprint long
"""

SYMBOL_PATTERN = r"[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Fitted bounds extend this many interquartile ranges beyond the quartiles, but no further from
# the median than ``MAX_WIDENING_FACTOR`` times the rule's margin.
IQR_MULTIPLIER = 3
MAX_WIDENING_FACTOR = 1.5

# A fingerprint is the minimum hash over shingles of this many tokens. The multiplier mixes its bits.
FINGERPRINT_TOKENS = 12
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class QualityRule:
    """A metric's minimum margins around the group median, and default bounds if no group matches.

    Margins are fractions of the median if ``relative``, otherwise in the metric's own unit.
    ``medians`` is the plausible range of the median for prose in any script; it clamps the centre.
    """

    below: float
    above: float
    relative: bool
    default: tuple[float, float]
    medians: tuple[float, float] = (-math.inf, math.inf)


RULES = {
    "chars_per_token": QualityRule(
        0.25, 0.5, relative=True, default=(0.25, 12), medians=(0.2, 6)
    ),
    "letters_per_token": QualityRule(
        0.3, 0.5, relative=True, default=(0.25, 12), medians=(0.1, 6)
    ),
    "fallback_share": QualityRule(
        math.inf, 0.1, relative=False, default=(0, 0.5), medians=(0, 1)
    ),
    "symbol_share": QualityRule(
        math.inf, 0.12, relative=False, default=(0, 0.5), medians=(0, 0.2)
    ),
    "token_entropy": QualityRule(
        2.5, math.inf, relative=False, default=(3, math.inf), medians=(4, 11)
    ),
}


def measure_quality(
    docs: DataFrame, tokenizer: str = "piece_bpe_32k.model"
) -> DataFrame:
    """Add the ``METRICS_SCHEMA`` columns, computed over the full ``text`` without a shuffle.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and ``n_repeat_words``
    counts words in any repeated trigram. ``base_failed`` flags texts with fewer than 50 words or
    over half of them repeated. ``script`` is the script with the most letters, ties broken by name.
    Characters per token exclude whitespace. ``fallback_share`` and ``symbol_share`` are the
    fractions of raw-byte tokens and of punctuation- or symbol-only tokens. Entropy is in bits.
    ``fingerprint`` is a MinHash of the text, shared by exact duplicates and most near-duplicates.

    Null or empty text gets 0 for every metric and fails. Rows are measured independently, including
    duplicates, and empty input stays empty. Same-named columns are replaced; others are preserved.
    """
    vocabulary = load_vocabulary(tokenizer)

    def compute_metrics(texts: pa.Array) -> Columns:
        metrics = _compute_word_metrics(texts) | _compute_token_metrics(
            texts, vocabulary
        )
        letter_counts, metrics["n_symbols"] = _count_characters(texts)
        token_counts = np.maximum(metrics["n_tokens"], 1)
        word_counts = metrics["n_words"]
        is_repetitive = (
            100 * metrics["n_repeat_words"] > MAX_REPEATED_PERCENT * word_counts
        )
        return metrics | {
            "n_dup_lines": _count_duplicate_lines(texts),
            "base_failed": (word_counts < MIN_WORDS) | is_repetitive,
            "script": pa.array(SCRIPTS).take(letter_counts.argmax(axis=1)),
            "chars_per_token": metrics["word_chars"] / token_counts,
            "letters_per_token": letter_counts.sum(axis=1) / token_counts,
        }

    return with_arrow_columns(docs, compute_metrics, METRICS_SCHEMA, sanitized_text())


def _compute_word_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
    words, lengths = split_words(texts)
    codes = np.asarray(words.indices)
    doc_indices = lengths_to_segment_ids(lengths)
    starts = np.flatnonzero(doc_indices[:-2] == doc_indices[2:])
    trigram_codes = [codes[starts + offset] for offset in range(3)]
    repeated_starts = starts[
        count_row_occurrences(doc_indices[starts], *trigram_codes) > 1
    ]
    is_repeated = np.zeros(len(codes), bool)
    is_repeated[repeated_starts[:, None] + np.arange(3)] = True
    return {
        "n_words": lengths,
        "word_chars": segment_sums(
            np.asarray(pc.utf8_length(words.dictionary))[codes], lengths
        ),
        "n_repeat_words": segment_sums(is_repeated, lengths),
    }


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(texts, "\n")
    has_word = np.asarray(pc.match_substring_regex(lines.flatten(), WORD_PATTERN))
    doc_indices = lengths_to_segment_ids(np.asarray(lines.value_lengths()))[has_word]
    occurrences = count_row_occurrences(
        doc_indices, np.asarray(lines.flatten().dictionary_encode().indices)[has_word]
    )
    # Weight each of n identical lines by 1 - 1/n, so they sum to n - 1 duplicates.
    return (
        np.bincount(doc_indices, 1 - 1 / occurrences, len(texts))
        .round()
        .astype(np.int64)
    )


def _count_characters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's letter count per script in ``SCRIPTS``, and its symbol count."""
    code_points, lengths = to_code_points(texts)
    end_offsets = np.cumsum(lengths)
    scripts_per_text = np.split(
        build_script_table().take(code_points), end_offsets[:-1]
    )
    letter_counts = np.array(
        [
            np.bincount(script_ids, minlength=len(SCRIPTS))
            for script_ids in scripts_per_text
        ]
    )
    letter_counts[:, 0] = 0
    symbol_offsets = np.flatnonzero(
        build_char_class_table(SYMBOL_PATTERN).take(code_points)
    )
    return letter_counts, np.diff(
        np.searchsorted(symbol_offsets, end_offsets), prepend=0
    )


def _compute_token_metrics(
    texts: pa.Array, vocabulary: Vocabulary
) -> dict[str, np.ndarray]:
    ids, lengths = flatten_list_array(get_worker_encoder(vocabulary).encode(texts))
    doc_token_keys, counts = np.unique(
        lengths_to_segment_ids(lengths) * vocabulary.size + ids, return_counts=True
    )
    doc_indices, tokens = np.divmod(doc_token_keys, vocabulary.size)
    frequencies = counts / lengths[doc_indices]
    is_byte = np.isin(tokens, vocabulary.byte_ids)
    is_symbol = np.isin(tokens, vocabulary.symbol_ids)
    return {
        "n_tokens": lengths,
        "fallback_share": np.bincount(doc_indices, frequencies * is_byte, len(texts)),
        "symbol_share": np.bincount(doc_indices, frequencies * is_symbol, len(texts)),
        "token_entropy": np.bincount(
            doc_indices, frequencies * -np.log2(frequencies), len(texts)
        ),
        "fingerprint": _compute_fingerprints(ids, lengths),
    }


def _compute_fingerprints(ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return each text's MinHash over token shingles, or 0 if it is shorter than one shingle."""
    doc_indices = lengths_to_segment_ids(lengths)
    ids = ids.astype(np.uint64)
    num_shingles = max(len(ids) - FINGERPRINT_TOKENS + 1, 0)
    hashes = np.zeros(num_shingles, np.uint64)
    for offset in range(FINGERPRINT_TOKENS):
        hashes ^= ids[offset : offset + num_shingles]
        hashes *= HASH_MULTIPLIER
    is_within_doc = doc_indices[:num_shingles] == doc_indices[FINGERPRINT_TOKENS - 1 :]
    min_hashes = np.where(lengths < FINGERPRINT_TOKENS, 0, np.iinfo(np.int64).max)
    np.minimum.at(
        min_hashes,
        doc_indices[:num_shingles][is_within_doc],
        hashes.view(np.int64)[is_within_doc],
    )
    return min_hashes


def fit_quality_bounds(
    metrics_df: DataFrame, rules: Mapping[str, QualityRule] = RULES, min_docs: int = 10
) -> DataFrame:
    """Fit each metric's bounds per ``script`` and ``lang``, and per script alone (null ``lang``).

    Bounds use the exact quartiles, to three decimal places, of all documents that have letters and
    pass the base rules. Documents are deduplicated by ``fingerprint``, averaging their distinct
    metrics, so duplicates carry no extra weight. If that column is missing, every row is counted.
    Groups with fewer than ``min_docs`` remaining documents get no bounds of their own.

    Outliers on one side of the median skew that side's quartile, so the spread uses the nearer one.
    ``MAX_WIDENING_FACTOR`` and ``QualityRule.medians`` limit how far the bounds widen and shift.
    Tasks shuffle distinct rows and histograms, so neither a text nor a language becomes a hot key.
    """

    def clamp(value: Column, lower: Column | float, upper: Column | float) -> Column:
        return least(greatest(value, lit(lower)), lit(upper))

    def compute_bounds(metric: str, rule: QualityRule) -> Column:
        quartiles = percentile(metric, [0.25, 0.5, 0.75])
        q1, median, q3 = (quartiles[i] / 1000 for i in range(3))
        fence_distance = (1 + 2 * IQR_MULTIPLIER) * least(median - q1, q3 - median)
        centre = clamp(median, *rule.medians)
        scale = centre if rule.relative else lit(1)
        lower_margin, upper_margin = (
            clamp(fence_distance, margin * scale, MAX_WIDENING_FACTOR * margin * scale)
            for margin in (rule.below, rule.above)
        )
        return struct(
            (centre - lower_margin).alias("low"), (centre + upper_margin).alias("high")
        ).alias(metric)

    lang_groups = expr("explode(array_distinct(array(string(lang), null))) AS lang")
    valid_df = metrics_df.where(f"NOT base_failed AND script != '{SCRIPTS[0]}'")
    # Scale to whole numbers so the mean doesn't depend on summation order.
    scaled_metrics = [F.round(1000 * col(metric)).alias(metric) for metric in rules]
    if "fingerprint" in metrics_df.columns:
        observations_df = (
            valid_df.select("script", lang_groups, "fingerprint", *scaled_metrics)
            .distinct()
            .groupBy("script", "lang", "fingerprint")
            .agg(*[F.round(avg(metric)).alias(metric) for metric in rules])
        )
    else:
        observations_df = valid_df.select("script", lang_groups, *scaled_metrics)
    return materialize(
        observations_df.groupBy("script", "lang")
        .agg(
            count("*").alias("n_docs"),
            *[compute_bounds(metric, rule) for metric, rule in rules.items()],
        )
        .where(col("n_docs") >= min_docs)
    )


def apply_quality_bounds(
    metrics_df: DataFrame,
    bounds_df: DataFrame,
    rules: Mapping[str, QualityRule] = RULES,
) -> DataFrame:
    """Add or replace ``kept`` and ``rejected_by`` (``base`` or the first out-of-bounds metric).

    Each document is checked against the bounds for its language and script, falling back to those
    for its script (e.g. when ``lang`` is null), then to the rule's default. Bounds are inclusive.
    """
    lang_bounds_col = unique_name("language")
    script_bounds_col = unique_name("script")

    def join_bounds(df: DataFrame, alias: str, lang_predicate: str) -> DataFrame:
        join_condition = expr(
            f"{alias}.script = script AND {alias}.lang {lang_predicate}"
        )
        return df.join(
            bounds_df.select(struct("*").alias(alias)), join_condition, "left"
        )

    reason = when(col("base_failed"), "base")
    for metric, rule in rules.items():
        low, high = (
            coalesce(
                col(lang_bounds_col)[metric][bound],
                col(script_bounds_col)[metric][bound],
                lit(float(default)),
            )
            for bound, default in zip(["low", "high"], rule.default)
        )
        reason = reason.when(~col(metric).between(low, high), metric)
    joined_df = join_bounds(
        join_bounds(metrics_df, lang_bounds_col, "= string(lang)"),
        script_bounds_col,
        "IS NULL",
    )
    return joined_df.withColumns({"kept": reason.isNull(), "rejected_by": reason}).drop(
        lang_bounds_col, script_bounds_col
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and filter result, using bounds fitted on the same corpus."""
    docs = load_documents(spark, data_dir).select("doc_id", "lang", "text")
    metrics_df = materialize(measure_quality(docs).drop("text"))
    return apply_quality_bounds(metrics_df, fit_quality_bounds(metrics_df)).select(
        *[
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ],
        *["base_failed", "kept", "rejected_by", "script", "n_tokens", *RULES],
    )
