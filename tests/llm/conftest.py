"""Shared pieces of these tests: the tokenizer file and small tables with odd rows."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def ranks_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="session")
def plain_encoding(ranks_path):
    """The tiktoken library over the same ranks, as an independent encoder."""
    import tiktoken

    from tiffin.llm.bpe import SPLIT_PATTERN, read_ranks

    return tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(ranks_path), special_tokens={})
