"""Fixtures for the text operators."""

import os

import pytest
import tokenizers

from waymark.llm import bpe, joins


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            f"set TOKENIZER_DIR to the folder of {bpe.DEFAULT_FILE}", pytrace=False
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_FILE)


@pytest.fixture(scope="session")
def tokenizer(tokenizer_file: str) -> bpe.Tokenizer:
    return bpe.load_tokenizer(tokenizer_file)


@pytest.fixture(scope="session")
def library(tokenizer_file: str) -> tokenizers.Tokenizer:
    """Load the same vocabulary with ``tokenizers``, the reference implementation."""
    return tokenizers.Tokenizer.from_file(tokenizer_file)


@pytest.fixture
def nothing_is_small(monkeypatch: pytest.MonkeyPatch) -> None:
    """Force every lookup to use the salted join for large tables instead of a broadcast join."""
    monkeypatch.setattr(joins, "BROADCAST_ROWS", -1)
