"""Shared fixtures for the text operator tests."""

from collections.abc import Iterator

import pytest
import tiktoken
from pyspark.sql import SparkSession

from dwellmark.llm.vocabulary import Vocabulary, load_vocabulary
from tests.support import settings


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return load_vocabulary()


@pytest.fixture(scope="session")
def tiktoken_encoding(vocabulary: Vocabulary) -> tiktoken.Encoding:
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    return tiktoken.Encoding(
        "same ranks",
        pat_str=vocabulary.pattern,
        mergeable_ranks=ranks,
        special_tokens={},
    )


@pytest.fixture(autouse=True)
def few_partitions(spark: SparkSession) -> Iterator[None]:
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield
