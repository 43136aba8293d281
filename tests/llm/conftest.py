"""Tokenizer fixtures shared by the text operator tests."""

import pytest
import tiktoken

from careledger.llm.queries import BYTE_VOCABULARY
from careledger.llm.vocabularies import RankedBytes, resolve_tokenizer_path


@pytest.fixture(scope="session")
def vocabulary() -> RankedBytes:
    return RankedBytes.from_file(resolve_tokenizer_path(BYTE_VOCABULARY))


@pytest.fixture(scope="session")
def encoding(vocabulary) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
