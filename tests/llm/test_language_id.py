import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from lakeload.llm import language_id
from lakeload.llm.corpus import load_documents
from lakeload.llm.language_id import (
    held_out_languages,
    identify_languages,
    filter_identified_documents,
    train_language_model,
)
from tests.comparison import assert_rows_equal, collect_rows
from tests.llm.samples import (
    documents,
    read_rows,
    with_clashing_columns,
    write_documents,
)

SAMPLES = {
    "en": "the cat and the dog went there with them",
    "de": "der hund und die katze gehen",
}

# Synthetic samples: Italian, Dutch, Portuguese, Finnish, lorem ipsum and a hex dump.
UNSEEN_LANGUAGE_TEXTS = [
    "Il governo ha approvato ieri sera una nuova legge che cambia le regole per le scuole e gli "
    "ospedali di tutto il paese, ma molti cittadini non sono ancora convinti.",
    "De regering heeft gisteravond een nieuwe wet goedgekeurd die de regels voor scholen en "
    "ziekenhuizen in het hele land verandert, maar veel burgers zijn nog niet overtuigd.",
    "O governo aprovou ontem à noite uma nova lei que muda as regras para as escolas e os "
    "hospitais de todo o país, mas muitos cidadãos ainda não estão convencidos.",
    "Hallitus hyväksyi eilen illalla uuden lain, joka muuttaa koulujen ja sairaaloiden sääntöjä "
    "koko maassa, mutta monet kansalaiset eivät ole vielä vakuuttuneita.",
    "Lorem ipsum dolor sit amet, consectetur adipiscing elit, sed do eiusmod tempor incididunt ut "
    "labore et dolore magna aliqua. Ut enim ad minim veniam, quis nostrud exercitation.",
    np.random.default_rng(0).bytes(200).hex(" "),
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(documents(spark, list(SAMPLES.values()), lang=SAMPLES))


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def ngrams(text):
    padded = f" {text} "
    all_ngrams = (
        padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
    )
    return Counter(ngram for ngram in all_ngrams if ngram != " ")


def test_predicts_known_language_or_undetermined_for_every_document(spark, corpus_dir):
    docs = {doc["doc_id"]: doc for doc in read_rows(corpus_dir)}
    training_langs = {
        doc["lang"] for doc_id, doc in docs.items() if not is_held_out(doc_id)
    } - {None}
    predictions = held_out_languages(spark, corpus_dir).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(docs)
    for row in predictions:
        has_letters = any(map(str.isalpha, docs[row.doc_id]["text"] or ""))
        assert row.lang_pred in (training_langs if has_letters else {"und"})
        assert row.held_out == is_held_out(row.doc_id) and 0 <= row.score <= has_letters


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path, prose_corpus):
    docs = read_rows(prose_corpus)
    labels = [
        "wrong" if is_held_out(doc_id) else doc["lang"]
        for doc_id, doc in enumerate(docs)
    ]
    data_dir = write_documents(tmp_path, [doc["text"] for doc in docs], lang=labels)
    predictions = held_out_languages(spark, data_dir).where("held_out").collect()
    assert (
        np.mean([row.lang_pred == docs[row.doc_id]["lang"] for row in predictions])
        > 0.98
    )


def test_score_is_naive_bayes_posterior_scaled_by_vocabulary_coverage(spark, model):
    train_counts = {lang: ngrams(text) for lang, text in SAMPLES.items()}
    query_counts = ngrams("und the")
    vocab = set().union(*train_counts.values())
    known_ngrams = [ngram for ngram in query_counts.elements() if ngram in vocab]
    likelihoods = {
        lang: math.prod(
            (counts[ngram] + 0.5) / (counts.total() + len(vocab) / 2)
            for ngram in known_ngrams
        )
        ** (1 / 3)
        for lang, counts in train_counts.items()
    }
    best_lang = max(likelihoods, key=likelihoods.get)
    score = (
        likelihoods[best_lang]
        / sum(likelihoods.values())
        * len(known_ngrams)
        / query_counts.total()
    )
    prediction = identify_languages(
        documents(spark, ["  UND, 12\nthe!"]), model
    ).first()
    assert (prediction.lang_pred, prediction.score) == (
        best_lang,
        pytest.approx(score, rel=1e-4),
    )


def test_ngram_counts_are_independent_of_window_size(monkeypatch):
    def count_ngrams():
        total = Counter()
        for chunk in language_id._sparse_counts(
            pa.array(["", *SAMPLES.values()]), np.arange(3)
        ):
            total.update({(row, bucket): count for row, bucket, count in zip(*chunk)})
        return total

    baseline = count_ngrams()
    assert baseline.total() == sum(ngrams(text).total() for text in SAMPLES.values())
    for window in (1, 2, 7):
        monkeypatch.setattr(language_id, "WINDOW", window)
        assert count_ngrams() == baseline


def test_long_text_is_not_truncated_and_extra_columns_are_preserved(spark, model):
    text = f"{SAMPLES['en']} " * 10_000 + f"{SAMPLES['de']} " * 100_000
    docs = documents(spark, [text, "the cat", "the cat"], doc_id=[None, 1, 1])
    predictions = identify_languages(with_clashing_columns(docs), model)
    expected = [(None, "de", {1: 2}), (1, "en", {1: 2}), (1, "en", {1: 2})]
    assert_rows_equal(predictions.select("doc_id", "lang_pred", "size"), expected)


def test_ties_break_alphabetically_among_languages_with_ngrams(spark):
    docs = documents(spark, ["same", "same", "123"], lang=["z", "b", "a"])
    predictions = identify_languages(docs, train_language_model(docs))
    assert_rows_equal(
        predictions.select("lang_pred", "score"), [("b", 0.5), ("b", 0.5), ("und", 0.0)]
    )


def test_filter_drops_unidentified_documents_and_fills_null_labels(spark, model):
    texts = ["the dog went", "die katze", None, "404", "совсем другой язык"]
    docs = with_clashing_columns(
        documents(spark, texts, lang=["en", None, "en", "en", None])
    )
    filtered = filter_identified_documents(docs, model)
    assert filtered.dtypes == docs.dtypes
    assert_rows_equal(filtered.select("doc_id", "lang"), [(0, "en"), (1, "de")])
    docs_with_letters = filter_identified_documents(
        docs, train_language_model(docs.limit(0))
    )
    assert collect_rows(docs_with_letters.select("doc_id")) == [(0,), (1,), (4,)]


def test_filter_drops_unseen_languages_in_known_script_but_keeps_short_texts(
    spark, prose_corpus
):
    prose = read_rows(prose_corpus)
    longest_by_lang = {
        doc["lang"]: doc["text"]
        for doc in sorted(prose, key=lambda doc: doc["n_chars"])
    }
    short_texts = [
        " ".join(text.split()[:num_words])
        for text in longest_by_lang.values()
        for num_words in (3, 10)
    ]
    mixed_texts = [
        f"{longest_by_lang['en'][:3000]} {text[:3000]}"
        for text in longest_by_lang.values()
    ]
    valid_texts = [doc["text"] for doc in prose] + short_texts + mixed_texts
    docs = documents(
        spark,
        valid_texts + UNSEEN_LANGUAGE_TEXTS,
        lang=[None] * len(valid_texts + UNSEEN_LANGUAGE_TEXTS),
    )
    filtered = filter_identified_documents(
        docs, train_language_model(load_documents(spark, prose_corpus))
    )
    assert sorted(row.doc_id for row in filtered.collect()) == list(
        range(len(valid_texts))
    )


def test_language_allowlist_applies_to_predictions_not_labels(spark, model):
    docs = documents(
        spark, ["the dog went", "die katze", "der hund"], lang=["de", "en", None]
    )
    filtered = filter_identified_documents(docs, model, languages={"de"})
    assert_rows_equal(filtered.select("doc_id", "lang"), [(1, "en"), (2, "de")])
    assert filter_identified_documents(docs, model, languages=[]).isEmpty()
    with pytest.raises(ValueError, match="has not learned fr"):
        filter_identified_documents(docs, model, languages=["de", "fr"])


@pytest.mark.parametrize("copies", [1, 20])
def test_filter_drops_rare_script_present_in_training_data(spark, copies):
    texts = [f"{SAMPLES['en']} " * 20_000, "the dog went", "совсем другой язык"]
    model = train_language_model(documents(spark, copies * texts))
    assert_rows_equal(
        filter_identified_documents(documents(spark, texts), model).select("doc_id"),
        [(0,), (1,)],
    )


def test_training_rejects_too_many_languages_to_broadcast(spark):
    with pytest.raises(ValueError, match="languages apart"):
        train_language_model(spark.range(300).selectExpr("id AS lang", "'a' AS text"))
