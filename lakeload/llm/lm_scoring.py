"""Score documents with an n-gram language model using stupid backoff.

A word's score is the relative frequency of the longest observed n-gram ending in it, multiplied by
a fixed factor for each longer unseen n-gram (Brants et al., 2007). Counts cover the whole corpus
without pruning; :mod:`lakeload.llm.ngram_tables` computes and joins them.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_repeat, lit, size

from lakeload.llm.arrays import (
    count_row_occurrences,
    lengths_to_segment_ids,
    segment_sums,
)
from lakeload.llm.corpus import load_documents
from lakeload.llm.ngram_tables import (
    Block,
    choose_bucket_count,
    count_words,
    explode_ngrams,
    join_counts,
    lookup_corpus_counts,
    build_word_blocks,
)
from lakeload.llm.workers import Columns, ddl_to_arrow_schema
from lakeload.workspace import materialize, temporary_tables

SCORES_SCHEMA = (
    "doc_id long, n_words long, n_backed_off long, n_unseen long, log10_score double"
)


def score_documents(
    docs: DataFrame,
    corpus: DataFrame | None = None,
    order: int = 3,
    backoff: float = 0.4,
) -> DataFrame:
    """Score the lowercased words of each ``text`` against the n-gram counts of ``corpus``.

    Without a corpus, scoring is leave-one-out: a document's own n-grams are subtracted from the
    counts, since otherwise they would all count as seen. N-grams don't cross document boundaries,
    and leading words use whatever context is available. An unseen word backs off one extra step
    and is given a count of 1.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_backed_off`` (words scored with less
    than their full context), ``n_unseen``, ``log10_score`` (the sum over words) and ``perplexity``.

    Text that is null or has no words scores 0, with a null perplexity. Long text is not truncated.
    Each row is a separate document, even if duplicated or its id is null, so duplicates raise each
    other's scores. With an empty corpus every word is unseen, and empty ``docs`` return no rows.
    Other columns are ignored.
    """
    if order < 1 or not 0 < backoff <= 1:
        raise ValueError("order must be 1 or more, and backoff above 0 and at most 1")
    arrow_schema = ddl_to_arrow_schema(SCORES_SCHEMA)
    leave_one_out = corpus is None
    with temporary_tables(docs.sparkSession) as store:
        doc_blocks = store(build_word_blocks(docs, _lower))
        corpus_blocks = (
            doc_blocks if leave_one_out else store(build_word_blocks(corpus, _lower))
        )
        num_corpus_words = count_words(corpus_blocks)
        num_buckets = choose_bucket_count(
            doc_blocks,
            num_corpus_words + (0 if leave_one_out else count_words(doc_blocks)),
        )

        def join_ngram_counts(n: int) -> DataFrame:
            chunks = explode_ngrams(doc_blocks, partial(_ngrams, n=n), num_buckets)
            if not leave_one_out:
                query_chunks = chunks.withColumn(
                    "counts", array_repeat(lit(0), size("counts"))
                )
                corpus_chunks = explode_ngrams(
                    corpus_blocks, partial(_ngrams, n=n), num_buckets
                )
                chunks = query_chunks.union(
                    corpus_chunks.withColumn("block", lit(None))
                )
            return store(join_counts(chunks)).withColumn("n", lit(n))

        def score_block(blocks: pa.Table, joined_counts: pa.Table) -> pa.Table:
            block = Block.of(blocks)
            counts = _counts_per_word(
                block, joined_counts, order, num_corpus_words, leave_one_out
            )
            return pa.table(
                _document_scores(block, counts, backoff), schema=arrow_schema
            )

        # Process n-gram orders sequentially so that only one large shuffle is on disk at a time.
        joined_counts = reduce(
            DataFrame.union, map(join_ngram_counts, range(order, 0, -1))
        )
        by_block = doc_blocks.groupBy("block").cogroup(joined_counts.groupBy("block"))
        scores = materialize(by_block.applyInArrow(score_block, SCORES_SCHEMA))
    return scores.selectExpr(
        "*", "pow(10, -log10_score / nullif(n_words, 0)) AS perplexity"
    )


def _lower(texts: pa.Array) -> pa.Array:
    return pc.utf8_lower(texts)


def _ngrams(block: Block, n: int) -> np.ndarray:
    return block.ngram_keys(n)[block.positions() >= n - 1]


def _counts_per_word(
    block: Block,
    joined_counts: pa.Table,
    order: int,
    num_corpus_words: int,
    leave_one_out: bool,
) -> np.ndarray:
    """Return the count of the n-gram ending at each word in row n, and the word total in row 0."""
    positions = block.positions()
    doc_indices = lengths_to_segment_ids(block.lengths)
    counts = np.zeros((order + 1, len(positions)), np.int64)
    counts[0] = np.maximum(
        num_corpus_words - leave_one_out * block.lengths[doc_indices], 1
    )
    for n in range(1, order + 1):
        has_context = positions >= n - 1
        totals, key_indices = lookup_corpus_counts(
            _ngrams(block, n), joined_counts.filter(pc.equal(joined_counts["n"], n))
        )
        in_doc_counts = (
            count_row_occurrences(doc_indices[has_context], key_indices)
            if leave_one_out
            else 0
        )
        counts[n, has_context] = totals - in_doc_counts
    return counts


def _document_scores(block: Block, counts: np.ndarray, backoff: float) -> Columns:
    frequency = 1 / counts[0]
    matched_order = np.zeros(len(block.words), np.int64)
    for n in range(1, len(counts)):
        context_counts = np.roll(counts[n - 1], 1) if n > 1 else counts[0]
        is_seen = (counts[n] > 0) & (context_counts > 0)
        np.divide(counts[n], context_counts, out=frequency, where=is_seen)
        matched_order[is_seen] = n
    backoff_steps = np.minimum(block.positions() + 1, len(counts) - 1) - matched_order
    scores = np.log10(frequency) + backoff_steps * np.log10(backoff)
    return {
        "doc_id": block.doc_ids,
        "n_words": block.lengths,
        "n_backed_off": segment_sums(backoff_steps > 0, block.lengths),
        "n_unseen": segment_sums(matched_order == 0, block.lengths),
        "log10_score": np.bincount(
            lengths_to_segment_ids(block.lengths), scores, len(block.lengths)
        ),
    }


def document_perplexities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model built from all other documents."""
    return score_documents(load_documents(spark, data_dir))


DOCUMENT_PERPLEXITIES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(lower(coalesce(text, '')), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), ngrams AS (
    SELECT *, lag(w3, 2) OVER so_far AS w1, lag(w3) OVER so_far AS w2
    FROM (SELECT doc_id, unnest(words) AS w3, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW so_far AS (PARTITION BY doc_id ORDER BY place)
), counts AS (
    SELECT doc_id, place,
        greatest(count(*) OVER () - count(*) OVER (PARTITION BY doc_id), 1) AS c0,
        count(*) OVER (PARTITION BY w3) - count(*) OVER (PARTITION BY w3, doc_id) AS c1,
        count(w2) OVER (PARTITION BY w2, w3) - count(w2) OVER (PARTITION BY w2, w3, doc_id) AS c2,
        count(w1) OVER (PARTITION BY w1, w2, w3)
            - count(w1) OVER (PARTITION BY w1, w2, w3, doc_id) AS c3
    FROM ngrams
), scores AS (
    SELECT doc_id, c1, least(place, 3) - sign(c1) - sign(c2) - sign(c3) AS steps,
        CASE WHEN c3 > 0 THEN c3 / lag(c2) OVER so_far
             WHEN c2 > 0 THEN c2 / lag(c1) OVER so_far
             ELSE greatest(c1, 1) / c0 END AS frequency
    FROM counts WINDOW so_far AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(steps) AS n_words, count(*) FILTER (steps > 0) AS n_backed_off,
    count(*) FILTER (c1 = 0) AS n_unseen,
    coalesce(sum(log10(frequency * pow(0.4, steps))), 0) AS log10_score,
    pow(10, -log10_score / nullif(n_words, 0)) AS perplexity
FROM texts LEFT JOIN scores USING (doc_id) GROUP BY doc_id
"""
