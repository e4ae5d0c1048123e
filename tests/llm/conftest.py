import pytest

from staywatch.llm.vocabulary import Vocabulary
from tests.llm import corpora


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary()


@pytest.fixture(scope="session")
def sample_corpus(sample_warehouse) -> str:
    return sample_warehouse


@pytest.fixture(scope="session")
def awkward_corpus(tmp_path_factory) -> str:
    return corpora.write(
        tmp_path_factory.mktemp("awkward-corpus"), **corpora.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return corpora.write(tmp_path_factory.mktemp("empty-corpus"))
