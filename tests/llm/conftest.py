"""Shared fixtures for the corpus operator tests."""

import os
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpora import CLASHING_COLUMNS, EDGE_CASE_ROWS, documents


@pytest.fixture(scope="session")
def odd(spark):
    """Return a corpus with null, empty, duplicate and very long rows and colliding column names."""
    extra_columns = (lit("extra").alias(name) for name in CLASHING_COLUMNS)
    return documents(spark, EDGE_CASE_ROWS).select("*", *extra_columns).coalesce(2)


@pytest.fixture(scope="session")
def nothing(spark):
    return documents(spark, [])


@pytest.fixture(scope="session")
def tokenizer_dir():
    return Path(os.environ["TOKENIZER_DIR"])
