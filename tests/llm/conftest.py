import pytest

from tests.llm.corpus import odd_corpus, write_corpus


@pytest.fixture(scope="session")
def odd_corpus_dir(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("odd_corpus"), **odd_corpus())


@pytest.fixture(scope="session")
def empty_corpus_dir(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture(params=["sample", "odd_corpus", "empty_corpus"])
def corpus_dir(request):
    """Parametrize a test over a realistic sample, an edge-case corpus with colliding columns and an empty corpus."""
    return request.getfixturevalue(f"{request.param}_dir")
