"""Shared fixtures for the corpus operator tests."""

import random

import pytest

from tillwatch.llm.queries import WORD_BPE, get_tokenizer_path


@pytest.fixture
def rng():
    return random.Random(11)


@pytest.fixture(scope="session")
def word_bpe():
    return get_tokenizer_path(WORD_BPE)
