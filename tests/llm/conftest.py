import pytest

from tablemend.llm.workers import prepare_session


@pytest.fixture(scope="session")
def spark(spark):
    return prepare_session(spark)
