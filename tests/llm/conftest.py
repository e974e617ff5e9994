"""Fixtures for the test corpus, the training vocabulary and a reference tokenizer."""

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from tabsmith.llm import jobs
from tabsmith.llm.vocabulary import Vocabulary


@pytest.fixture(scope="session")
def corpus():
    """Return the directory of the supplied corpus tables (1,000 documents)."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.read(jobs.TRAINING_VOCABULARY)


@pytest.fixture(scope="session")
def ids_of():
    """Return a reference encoder that tokenizes a whole text in one call and appends the EOS ID."""
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{jobs.TRAINING_VOCABULARY}"
    )
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        jobs.EOS_TOKEN_ID,
    ]
