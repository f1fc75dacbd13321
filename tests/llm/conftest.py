"""Fixtures for the corpus operator tests."""

import pytest

from rotaledger.llm.bpe import load_vocabulary


@pytest.fixture(autouse=True)
def few_partitions(settings):
    settings({"spark.sql.shuffle.partitions": "3"})


@pytest.fixture(scope="session")
def vocabulary():
    return load_vocabulary()
