import random
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from lakeload.llm import jaccard_join
from lakeload.llm.jaccard_join import (
    drop_near_duplicates,
    jaccard_components,
    near_duplicate_components,
)
from lakeload.llm.jaccard_sets import adaptive_prefix
from lakeload.session import session_settings
from tests.comparison import assert_rows_equal, get_physical_plan
from tests.llm.samples import (
    documents,
    random_words,
    read_rows,
    with_clashing_columns,
    split_words,
)


def brute_force_jaccard_join(texts, shingle_size, threshold_percent):
    """Compute the expected components for an id-to-text mapping from all pairwise overlaps."""
    shingle_sets = {}
    inverted_index = defaultdict(list)
    for doc_id, text in texts.items():
        words = split_words(
            re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
        )
        starts = range(max(len(words) - shingle_size, 0) + 1) if words else []
        shingle_sets[doc_id] = {
            tuple(words[start : start + shingle_size]) for start in starts
        }
        for shingle in shingle_sets[doc_id]:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    components, degrees = {doc_id: {doc_id} for doc_id in texts}, Counter()
    for (left, right), overlap in overlaps.items():
        if 100 * overlap >= threshold_percent * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            degrees.update([left, right])
            if components[left] is not components[right]:
                components |= dict.fromkeys(
                    merged := components[left] | components[right], merged
                )
    return [
        (doc_id, len(shingle_sets[doc_id]), min(components[doc_id]), degrees[doc_id])
        for doc_id in texts
    ]


def make_near_duplicate_texts(seed, vocab_size):
    """Generate clusters of texts by chaining small edits; some clusters share boilerplate."""
    rng, texts = random.Random(seed), []
    boilerplate = random_words(rng, 25, vocab_size)
    for num_variants in [150, 40, *[3] * 30]:
        cluster = [random_words(rng, rng.choice([1, 4, 30, 80]), vocab_size)]
        cluster[0] += boilerplate * rng.randrange(2)
        for _ in range(num_variants):
            words = list(rng.choice(cluster))
            pos = rng.randrange(len(cluster[0]))
            words[pos : pos + rng.randrange(3)] = random_words(
                rng, rng.randrange(3), vocab_size
            )
            cluster.append(words)
        texts += map(" ".join, cluster)
    rng.shuffle(texts)
    return texts


def test_components_match_brute_force(spark, corpus_dir):
    texts = {doc["doc_id"]: doc["text"] for doc in read_rows(corpus_dir)}
    assert_rows_equal(
        near_duplicate_components(spark, corpus_dir),
        brute_force_jaccard_join(texts, 3, 90),
    )


@pytest.mark.parametrize(
    "size, percent, distinct, cell_docs",
    [
        (5, 80, 5000, 512),
        (3, 90, 5000, 1),
        (1, 50, 300, 8),
        (2, 35, 12, 16),
        (3, 100, 50, 4),
    ],
)
def test_finds_all_similar_pairs_regardless_of_cell_size(
    spark, monkeypatch, size, percent, distinct, cell_docs
):
    monkeypatch.setattr(jaccard_join, "CELL_DOCS", cell_docs)
    texts = make_near_duplicate_texts(percent, distinct)
    result = jaccard_components(documents(spark, texts), size, percent / 100)
    assert_rows_equal(
        result, brute_force_jaccard_join(dict(enumerate(texts)), size, percent)
    )


def test_handles_threshold_ties_long_texts_and_null_or_duplicate_ids(spark, long_text):
    words = [f"w{i}" for i in range(10)]
    nine_words, ten_words, eight_words = (
        " ".join(words[:count]) for count in (9, 10, 8)
    )
    tail = " ".join(f"tail{i}" for i in range(3000))
    texts = [
        nine_words,
        ten_words,
        eight_words,
        long_text,
        f"{long_text} {tail}",
        "x",
        "X",
        "y",
        "z",
        "z",
    ]
    docs = documents(spark, texts, doc_id=[2, 1, 3, 4, 5, None, 6, None, 7, 7])
    result = jaccard_components(with_clashing_columns(docs), words=1, threshold=0.9)
    singletons = [(doc_id, doc_id, 0) for doc_id in (3, 4, 5, None)]
    connected = [(2, 1, 1), (1, 1, 1), (None, 6, 1), (6, 6, 1), (7, 7, 1), (7, 7, 1)]
    assert_rows_equal(result.drop("n_shingles"), singletons + connected)


def test_large_exact_duplicate_group_avoids_pairwise_comparison(spark):
    # A pairwise comparison would generate 20 billion pairs.
    docs = spark.range(200_000).selectExpr(
        "id AS doc_id",
        "concat('the same', repeat(' ', int(id % 9) + 1), 'few words') AS text",
    )
    result = jaccard_components(docs).drop("doc_id").distinct()
    assert_rows_equal(result, [(1, 0, 199_999)])


def test_large_near_duplicate_cluster_avoids_pairwise_comparison(spark):
    # A pairwise comparison would generate about 2 billion pairs. Each document has a unique
    # number, and three also have extra words.
    template = " ".join(f"w{i}" for i in range(40))
    docs = spark.range(60_000).selectExpr(
        "id AS doc_id",
        f"concat('{template} ', id, if(id < 3, ' a b c d e', '')) AS text",
    )
    result = jaccard_components(docs).drop("doc_id").distinct()
    assert_rows_equal(result, [(37, 0, 59_999), (42, 0, 59_997)])


def test_adaptive_prefix_grows_only_while_posting_lists_are_short():
    def get_required_matches(other_doc_counts):
        return adaptive_prefix(
            np.arange(100), np.array(other_doc_counts), Fraction(9, 10)
        )["matches"]

    assert get_required_matches([1] * 11 + [1000] * 89) == 1
    assert get_required_matches([1] * 13 + [1000] * 87) == 3
    assert get_required_matches([1] * 100) == 8
    assert (
        adaptive_prefix(np.arange(100), np.array([0] * 11 + [1] * 89), Fraction(9, 10))
        is None
    )


def test_dedup_keeps_one_document_per_component_and_preserves_columns(spark):
    words = random_words(random.Random(0), 200)
    original = " ".join(words)
    near_duplicate = " ".join(words[:100] + words[101:])
    texts = [
        near_duplicate,
        original,
        original.upper(),
        "other",
        "other",
        None,
        "",
        "unnamed",
    ]
    docs = with_clashing_columns(
        documents(spark, texts, doc_id=[3, 2, 4, 5, 5, 6, 7, None])
    )
    deduped = drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    expected = [(2, original), (5, "other"), (6, None), (7, ""), (None, "unnamed")]
    assert_rows_equal(
        deduped.select("doc_id", "text", "size"), [(*row, {1: 2}) for row in expected]
    )


def test_dedup_keeps_one_row_per_component_with_null_or_duplicate_ids(spark):
    rng = random.Random(1)
    null_id_text, same_id_text, mixed_id_text, unique_text = (
        " ".join(random_words(rng, 100)) for _ in range(4)
    )
    rows = [
        (None, null_id_text),
        (None, f"{null_id_text} x"),
        (1, same_id_text),
        (1, f"{same_id_text} x"),
    ]
    rows += [
        (None, mixed_id_text),
        (3, f"{mixed_id_text} x"),
        (2, f"{mixed_id_text} y"),
        (3, unique_text),
    ]
    ids, texts = zip(*rows)
    deduped = drop_near_duplicates(documents(spark, texts, doc_id=ids))
    expected = [
        (None, null_id_text),
        (1, same_id_text),
        (2, mixed_id_text),
        (3, unique_text),
    ]
    assert_rows_equal(
        deduped.selectExpr("doc_id", "trim(TRAILING ' xy' FROM text)"), expected
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert get_physical_plan(deduped).count("Exchange hashpartitioning") == 2
