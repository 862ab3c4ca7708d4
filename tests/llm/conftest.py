import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, documents


@pytest.fixture(scope="session")
def awkward_docs(spark):
    return documents(spark, EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [])
