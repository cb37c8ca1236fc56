"""Input directory fixtures for the corpus queries."""

import pytest

from tests.llm.corpus import make_edge_case_documents, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory) -> str:
    return write_corpus(
        tmp_path_factory.mktemp("odd_corpus"), make_edge_case_documents()
    )


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture(params=["odd_corpus", "market_dir", "empty_corpus"])
def corpus_dir(request) -> str:
    """Parametrize a test over the edge-case, 1,000-document and empty corpora."""
    return request.getfixturevalue(request.param)
