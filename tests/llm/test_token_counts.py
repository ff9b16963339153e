import json

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeload.llm import pieces
from lakeload.llm.pieces import SPLIT_RULES, PieceEncoder
from lakeload.llm.token_counts import count_tokens, document_token_counts
from lakeload.llm.vocabulary import MODELS, load_vocabulary, get_worker_encoder
from tests.comparison import assert_rows_equal, get_physical_plan
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    read_rows,
    with_clashing_columns,
)

TOKENIZERS = ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
FRAGMENTS = [*" \n\t\r.,'sAé1Σ汉▁́  ", "the", "<|endoftext|>", "  "]
EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")
).map("".join)


def test_counts_match_reference_tokenizer(spark, corpus_dir):
    docs = read_rows(corpus_dir)
    encoded = reference_token_ids(TOKENIZERS[0], [doc["text"] for doc in docs])
    expected = [
        (doc["doc_id"], len((doc["text"] or "").encode()), len(ids), len(ids) > 2048)
        for doc, ids in zip(docs, encoded)
    ]
    assert_rows_equal(document_token_counts(spark, corpus_dir), expected)


@pytest.mark.parametrize("name", TOKENIZERS)
def test_piecewise_encoding_matches_full_text_encoding(name):
    vocabulary = load_vocabulary(name)
    assert vocabulary.cut_before == "".join(SPLIT_RULES)
    ids = get_worker_encoder(vocabulary).encode(pa.array(EDGE_CASE_TEXTS).fill_null(""))
    assert ids.to_pylist() == reference_token_ids(name, EDGE_CASE_TEXTS)


@pytest.mark.parametrize("name", TOKENIZERS)
def test_splitting_preserves_token_ids_for_arbitrary_text(name):
    vocabulary = load_vocabulary(name)
    unsplit_encoder = PieceEncoder(
        MODELS[vocabulary.kind](vocabulary.content).tokenize, ""
    )

    @settings(max_examples=100, deadline=None)
    @given(st.lists(EDGE_CASE_TEXT_STRATEGY))
    def assert_encodings_match(texts):
        batch = pa.array(texts, pa.string())
        assert get_worker_encoder(vocabulary).encode(batch) == unsplit_encoder.encode(
            batch
        )

    assert_encodings_match()


def test_text_is_not_split_where_tokens_can_span_the_boundary(tmp_path):
    vocab = {
        token: token_id for token_id, token in enumerate(["x", "y", " ", "x ", "x y"])
    }
    model = {"type": "BPE", "vocab": vocab, "merges": [["x", " "], ["x ", "y"]]}
    (tmp_path / "phrases.json").write_text(
        json.dumps({"version": "1.0", "model": model})
    )
    vocabulary = load_vocabulary(f"{tmp_path}/phrases.json")
    assert " " not in vocabulary.cut_before
    assert get_worker_encoder(vocabulary).count(pa.array(["x y"])).tolist() == [1]


def test_batches_are_balanced_by_bytes_and_cache_is_bounded(monkeypatch):
    monkeypatch.setattr(pieces, "CALL_BYTES", 1000)
    monkeypatch.setattr(pieces, "MEMORY_BYTES", 10_000)
    batch_sizes = []

    def tokenize(batch):
        batch_sizes.append(sum(map(len, batch)))
        return [[len(piece)] for piece in batch]

    encoder = PieceEncoder(tokenize, " ")
    first, second = (" ".join(f"{letter}{n}" for n in range(2000)) for letter in "ab")
    assert encoder.count(pa.array([first, "", first])).tolist() == [2000, 1, 2000]
    assert (
        max(batch_sizes) <= 1010
        and max(batch_sizes) - min(batch_sizes) < 20
        and sum(batch_sizes) < len(first) + 10
    )
    encoder.count(pa.array([second]))
    batch_sizes.clear()
    assert encoder.count(pa.array([second])).tolist() == [2000] and not batch_sizes
    assert encoder.count(pa.array([first])).tolist() == [2000] and batch_sizes


def test_handles_long_texts_duplicates_null_ids_and_extra_columns(spark, long_text):
    docs = documents(spark, [long_text, "a b", "a b"], doc_id=[None, 1, 1])
    result = count_tokens(with_clashing_columns(docs), TOKENIZERS[0])
    [line_ids] = reference_token_ids(TOKENIZERS[0], long_text.splitlines()[:1])
    expected = [(None, 80 * len(line_ids), {1: 2}), (1, 2, {1: 2}), (1, 2, {1: 2})]
    assert_rows_equal(result.select("doc_id", "n_tokens", "size"), expected)
    assert "Exchange" not in get_physical_plan(result)
    assert get_physical_plan(result.where("n_tokens > 1")).count("ArrowEvalPython") == 1


def test_rejects_unsupported_vocabulary_file_extension():
    with pytest.raises(ValueError, match="must end in"):
        load_vocabulary("byte_bpe_50k.tiktoken")
