"""Shared document and vocabulary fixtures for the corpus tests."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kgrank.llm.bpe import DEFAULT_RANKS_FILE, MULTILINGUAL_RANKS_FILE, read_tokens
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES


@pytest.fixture(scope="session")
def documents(table) -> Callable[..., DataFrame]:
    """Return a factory for documents whose extra columns collide with the operators' own names."""

    def create_documents(
        rows: Iterable[tuple], schema: str = "doc_id bigint, text string"
    ) -> DataFrame:
        df = table(rows, schema)
        extra_columns = [
            name for name in CONFLICTING_COLUMN_NAMES if name not in df.columns
        ]
        return df.select("*", *(F.lit("clash").alias(name) for name in extra_columns))

    return create_documents


@pytest.fixture(scope="session")
def tokens() -> list[bytes]:
    return read_tokens(DEFAULT_RANKS_FILE)


@pytest.fixture(scope="session")
def pieces() -> list[bytes]:
    return read_tokens(MULTILINGUAL_RANKS_FILE)
