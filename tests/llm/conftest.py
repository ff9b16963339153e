import random

import pytest

from tests.llm.samples import EDGE_CASE_TEXTS, random_words, write_documents


@pytest.fixture(scope="session")
def long_text() -> str:
    """Return a text that exceeds the byte capacity of two Arrow batches."""
    line = " ".join(random_words(random.Random(0), 20_000))
    return "\n".join([line] * 80)


@pytest.fixture(scope="session")
def prose_corpus(shop_dir) -> str:
    return shop_dir


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    indices = range(len(EDGE_CASE_TEXTS))
    return write_documents(
        tmp_path_factory.mktemp("odd_corpus"),
        EDGE_CASE_TEXTS,
        doc_id=[(-7) ** i for i in indices],
        lang=[["en", None, "fr"][i % 3] for i in indices],
        source=[[None, "b", "", "é", "B"][i % 5] for i in indices],
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_documents(tmp_path_factory.mktemp("empty_corpus"), [])


@pytest.fixture(params=["prose", "odd", "empty"])
def corpus_dir(request) -> str:
    """Parametrize a test over the three corpus directories, each with a documents table."""
    return request.getfixturevalue(f"{request.param}_corpus")
