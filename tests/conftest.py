import os
from pathlib import Path

import pytest

from tablemend.session import create_session
from tests.support import write_database


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {"spark.sql.shuffle.partitions": "3", "spark.driver.memory": "4g"}
    settings["spark.sql.warehouse.dir"] = str(tmp_path_factory.mktemp("warehouse"))
    session = create_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


def get_test_data_path(scale_factor: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def small_tables() -> str:
    return get_test_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return get_test_data_path("sf0.01")


@pytest.fixture
def database(spark, tmp_path_factory):
    """Return a factory that writes a database dump from rows keyed by table name and returns its directory."""
    return lambda **tables: write_database(tmp_path_factory.mktemp("database"), tables)


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")
