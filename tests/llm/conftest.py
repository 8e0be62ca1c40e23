"""Fixtures that load the shared tokenizer with this library and with `tokenizers`."""

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from staylift.llm.vocabulary import Vocabulary


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )
