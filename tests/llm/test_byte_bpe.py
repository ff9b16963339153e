import time
from hashlib import sha256

import pytest
import tiktoken
from hypothesis import given
from hypothesis import strategies as st

from lakeload.llm.byte_bpe import (
    DEFAULT_RANKS,
    SPLIT_PATTERN,
    decode_ids,
    encode_texts,
    merge_bytes,
    parse_ranks,
    round_trip_digests,
)
from lakeload.llm.vocabulary import read_vocabulary_file
from tests.comparison import assert_rows_equal
from tests.llm.samples import documents, read_rows, with_clashing_columns

WORDS = st.text("abc", min_size=1, max_size=40).map(str.encode)


@pytest.fixture(scope="module")
def ranks():
    return parse_ranks(read_vocabulary_file(DEFAULT_RANKS))


def make_reference_encoder(ranks, pattern=SPLIT_PATTERN):
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def naive_bpe_merge(word, ranks):
    parts = [word] if word in ranks else [bytes([value]) for value in word]
    while candidates := [
        (ranks[pair], i)
        for i in range(len(parts) - 1)
        if (pair := parts[i] + parts[i + 1]) in ranks
    ]:
        _, i = min(candidates)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return [ranks[part] for part in parts]


def test_token_ids_match_tiktoken_and_round_trip(spark, corpus_dir, ranks):
    encode = make_reference_encoder(ranks)
    expected = []
    for doc in read_rows(corpus_dir):
        ids = encode(text := doc["text"] or "")
        digests = [
            sha256(part.encode()).hexdigest()
            for part in (",".join(map(str, ids)), text)
        ]
        expected.append((doc["doc_id"], len(ids), *digests))
    assert_rows_equal(round_trip_digests(spark, corpus_dir), expected)


@given(
    WORDS, st.lists(st.text("abc", min_size=2, max_size=4).map(str.encode), unique=True)
)
def test_merges_leftmost_lowest_rank_pair_first(word, tokens):
    ranks = {token: rank for rank, token in enumerate([*tokens, b"a", b"b", b"c"])}
    assert merge_bytes(word, ranks) == naive_bpe_merge(word, ranks)


def test_merges_long_word_in_subquadratic_time(ranks):
    word = "theanderaaaa" * 20_000
    start = time.process_time()
    assert merge_bytes(word.encode(), ranks) == make_reference_encoder(ranks)(word)
    assert time.process_time() - start < 60


def test_long_duplicate_and_null_id_rows_round_trip_with_extra_columns(
    spark, long_text
):
    docs_df = documents(spark, [long_text, "é 1", "é 1"], doc_id=[None, 1, 1])
    decoded_df = decode_ids(encode_texts(with_clashing_columns(docs_df)))
    result_df = decoded_df.selectExpr("doc_id", "decoded = binary(text)", "size")
    assert_rows_equal(result_df, [(doc_id, True, {1: 2}) for doc_id in (None, 1, 1)])


def test_custom_split_pattern_is_applied_to_whole_text(spark, ranks):
    text = "in the end, it is. Yes"
    pattern = r"[^,]{1,7}"
    encoded_df = encode_texts(documents(spark, [text]), pattern=pattern)
    assert encoded_df.first().token_ids == make_reference_encoder(ranks, pattern)(text)


def test_invalid_token_ids_decode_to_null(spark, ranks):
    lead_byte_id = ranks[b"\xc3"]
    id_lists = [
        [],
        [lead_byte_id],
        None,
        [lead_byte_id, None],
        [-1],
        [len(ranks)],
        [2**31 - 1],
    ]
    df = spark.createDataFrame(enumerate(id_lists), "place int, token_ids array<int>")
    expected = enumerate([b"", b"\xc3", *[None] * 5])
    assert_rows_equal(decode_ids(df).select("place", "decoded"), expected)


def test_parse_ranks_rejects_missing_single_byte_tokens():
    with pytest.raises(ValueError, match="each single byte"):
        parse_ranks(b"YQ== 0\n")
