"""Fixtures for the corpus tests."""

import pytest

from tests.llm.support import documents, edge_case_rows, with_reserved_columns
from tests.support.fixtures import sample_dir


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def corpus_dir(request):
    return sample_dir(request.param)


@pytest.fixture(scope="session")
def odd_documents(spark):
    return with_reserved_columns(documents(spark, edge_case_rows()))


@pytest.fixture(scope="session")
def no_documents(spark):
    return documents(spark, [])
