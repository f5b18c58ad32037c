import pytest

from starkiln.llm.tokenizing import Vocabulary


@pytest.fixture(scope="session")
def word_bpe() -> Vocabulary:
    return Vocabulary.load("word_bpe_49k.json")


@pytest.fixture(scope="session")
def byte_bpe() -> Vocabulary:
    return Vocabulary.load("byte_bpe_50k.json")
