import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from starloom.runtime import get_spark_session
from starloom.sources.warehouse import Warehouse
from tests.conditions import large_data_routes, session_settings
from tests.odd_data import EdgeCaseDataGenerator, write_dataset


@pytest.fixture(scope="session")
def spark():
    session = get_spark_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            # Fail on codegen compile errors instead of falling back to slower execution.
            "spark.sql.codegen.fallback": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def odd_tables() -> dict[str, list[tuple]]:
    return EdgeCaseDataGenerator(seed=1).tables()


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory, odd_tables) -> str:
    return write_dataset(tmp_path_factory.mktemp("odd"), **odd_tables)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def settings(spark):
    """Override Spark session settings for one test."""
    with ExitStack() as stack:
        yield lambda overrides: stack.enter_context(session_settings(spark, overrides))


@pytest.fixture
def as_if_large(spark):
    with large_data_routes(spark):
        yield


@pytest.fixture
def landing(tmp_path) -> Path:
    """Return a landing directory whose name contains URI and glob special characters."""
    return tmp_path / "landing [100%]"
