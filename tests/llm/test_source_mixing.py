import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle

import pytest
from hypothesis import given
from hypothesis import strategies as st

from lakeload.llm import source_mixing
from lakeload.llm.source_mixing import (
    MixConfig,
    mix_documents,
    plan_mix,
    source_mix_shares,
)
from lakeload.session import session_settings
from lakeload.workspace import materialize
from tests.comparison import assert_rows_equal, get_physical_plan, collect_rows
from tests.llm.samples import (
    documents,
    random_words,
    read_rows,
    with_clashing_columns,
    split_words,
)


def reference_capped_allocation(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = dict(zip(sources, cycle([5, 2, 1]))), {}
    while True:
        remaining = Fraction(3, 2) * sum(sizes.values()) - sum(capped.values())
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        shares = {
            source: remaining * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source in uncapped
            if shares[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


@pytest.fixture(scope="module")
def three_sources(spark):
    rng = random.Random(0)
    texts = [" ".join(random_words(rng, rng.randint(1, 60))) for _ in range(900)]
    return documents(spark, texts, source=rng.choices("abc", [6, 2, 1], k=900))


@given(st.dictionaries(st.none() | st.text(max_size=2), st.integers(0, 10**15)))
def test_targets_match_reference_allocation(sizes):
    assert MixConfig().targets(sizes) == reference_capped_allocation(sizes)


def test_sampled_word_counts_match_source_targets(spark, corpus_dir):
    docs = {}
    sizes = Counter()
    sampled_words = Counter()
    for doc in read_rows(corpus_dir):
        docs[doc["doc_id"]] = doc["source"], len(split_words(doc["text"]))
        sizes[doc["source"]] += len(split_words(doc["text"]))
    targets = reference_capped_allocation(sizes)
    result = source_mix_shares(spark, corpus_dir).collect()
    assert sorted(row.doc_id for row in result) == sorted(docs)
    for row in result:
        source, size = docs[row.doc_id]
        assert row[1:4] == (size, sizes[source], float(targets[source]))
        assert targets[source] // max(sizes[source], 1) * size <= row.taken <= 2 * size
        sampled_words[source] += row.taken
    assert dict(sampled_words) == {
        source: round(target) for source, target in targets.items()
    }


def test_schedule_interleaves_full_blocks_in_proportion_to_weights(three_sources):
    shares = {"a": 0.5, "b": 0.3, "c": 0.2}
    schedule = plan_mix(
        three_sources, MixConfig(shares, 0.9, 3, block_words=20)
    ).schedule
    assert not any(
        node in get_physical_plan(schedule)
        for node in ("Python", "Arrow", "SinglePartition")
    )
    slots = defaultdict(list)
    segment_lengths = defaultdict(list)
    for segment in schedule.orderBy("slot", "position").collect():
        assert segment.position == sum(
            previous.words for previous in slots[segment.slot]
        )
        assert segment.first_word == sum(segment_lengths[segment.doc_id, segment.epoch])
        slots[segment.slot].append(segment)
        segment_lengths[segment.doc_id, segment.epoch].append(segment.words)
    assert sum(
        sum(segment.words for segment in slot) != 20 for slot in slots.values()
    ) <= len(shares)
    block_counts = Counter()
    for slot in slots.values():
        block_counts.update({segment.source for segment in slot})
        assert all(
            abs(block_counts[source] - share * block_counts.total()) < 5
            for source, share in shares.items()
        )


def test_mix_depends_on_seed_but_not_partitioning(three_sources):
    def get_sampled_counts(docs, seed):
        return sorted(collect_rows(plan_mix(docs, MixConfig(seed=seed)).words_taken()))

    baseline = get_sampled_counts(three_sources, 0)
    assert (
        baseline
        == get_sampled_counts(three_sources.repartition(7), 0)
        != get_sampled_counts(three_sources, 1)
    )


def test_mixed_documents_are_intact_interleaved_and_close_to_targets(three_sources):
    texts = dict(collect_rows(three_sources.select("doc_id", "text")))
    config = MixConfig({"a": 1, "b": 1}, scale=0.6, block_words=50)
    mixed_df = mix_documents(three_sources, config)
    with session_settings(
        mixed_df.sparkSession, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        assert get_physical_plan(mixed_df).count("Exchange hashpartitioning") == 2
    mixed_rows = mixed_df.collect()
    word_counts = Counter()
    for row in mixed_rows:
        assert row.text == texts[row.doc_id]
        word_counts[row.source] += len(split_words(row.text))
    target = 0.3 * sum(len(split_words(text)) for text in texts.values())
    assert word_counts == {
        "a": pytest.approx(target, abs=31),
        "b": pytest.approx(target, abs=31),
    }
    assert {row.source for row in mixed_rows[:12]} == {"a", "b"}


def test_handles_long_texts_duplicates_null_ids_and_extra_columns(spark, long_text):
    texts = [long_text, "a b", "a b", "c", None]
    ids = [None, 1, 1, 1, 2]
    docs = with_clashing_columns(
        documents(spark, texts, doc_id=ids, source=[None, *"aaab"])
    )
    mixed_df = mix_documents(docs, MixConfig(scale=2))
    assert mixed_df.dtypes == docs.dtypes
    expected = [(doc_id, len(text), {1: 2}) for doc_id, text in zip(ids, texts[:4])]
    assert_rows_equal(
        mixed_df.selectExpr("doc_id", "length(text)", "size"), 2 * expected
    )


def test_skew_handling_does_not_change_mix(spark, three_sources, monkeypatch):
    duplicates = documents(
        spark, ["again and again"] * 450, doc_id=[None] * 450, source="b" * 450
    )
    docs = with_clashing_columns(materialize(three_sources.union(duplicates)))
    baseline = mix_documents(docs).collect()
    monkeypatch.setattr(source_mixing, "HOT_REPEATS", 100)
    result = mix_documents(docs)
    assert "Union" in get_physical_plan(result) and result.collect() == baseline


def test_hot_join_key_is_distributed_across_partitions(spark):
    keys = spark.range(60_000, numPartitions=4).selectExpr(
        "if(id % 3 = 0, -1, id) AS key", "id"
    )
    rows = keys.selectExpr("key", "string(key) AS text")
    joined = source_mixing._join_positions_to_rows(materialize(keys), rows, "key")
    hot_key_rows = joined.selectExpr("text", "spark_partition_id() AS task").where(
        "text = '-1'"
    )
    partition_sizes = [
        size for _, size in hot_key_rows.groupBy("task").count().collect()
    ]
    assert (
        sum(partition_sizes) == 20_000
        and max(partition_sizes) <= source_mixing.HOT_REPEATS
    )


def test_rejects_negative_weight():
    with pytest.raises(ValueError, match="negative"):
        MixConfig([1, -1]).targets({"a": 1, "b": 1})
