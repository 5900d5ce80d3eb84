"""Shared fixtures for the corpus tests."""

from __future__ import annotations

import pytest
import tiktoken

from spendwatch.llm import queries


@pytest.fixture(scope="session")
def vocabulary():
    return queries.multilingual_vocabulary()


@pytest.fixture(scope="session")
def independent_encoder(vocabulary):
    ranks = dict(vocabulary.ranks)
    pattern = vocabulary.pattern
    return tiktoken.Encoding(
        "", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
