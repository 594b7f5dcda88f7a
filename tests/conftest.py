"""Shared fixtures: the Spark session and the test data directories."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from tests import odd_tables
from tests.brute_force import SavedModels


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Local Spark session that retries failed tasks, as a cluster would."""
    session = (
        SparkSession.builder.master("local[*, 2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Use a fractional-hour UTC offset to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _generated_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytest.ExitCode.USAGE_ERROR,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def small() -> str:
    """Path to the generated dataset with 500 cards."""
    return _generated_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium() -> str:
    """Path to the generated dataset with 5,000 cards, large enough to train models on."""
    return _generated_data_path("sf0.01")


@pytest.fixture(scope="session")
def odd(tmp_path_factory: pytest.TempPathFactory, small: str) -> str:
    """Path to an edge-case dataset with nulls, duplicates, hot keys and boundary values."""
    return odd_tables.write(
        tmp_path_factory.mktemp("odd"), small, odd_tables.make_edge_case_rows()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory, small: str) -> str:
    """Path to a dataset whose tables are all empty except for the saved models."""
    return odd_tables.write(tmp_path_factory.mktemp("empty"), small, {})


@pytest.fixture
def tables(request: pytest.FixtureRequest) -> str:
    """Path to the dataset selected by fixture name through indirect parametrization."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def saved(odd: str) -> SavedModels:
    """Saved models from the edge-case dataset, used to compute expected values independently."""
    return SavedModels(odd)


@pytest.fixture
def folder_of(
    tmp_path_factory: pytest.TempPathFactory, small: str
) -> Callable[..., str]:
    """Factory that writes a data directory from rows keyed by table name."""
    return lambda **rows_by_table: odd_tables.write(
        tmp_path_factory.mktemp("tables"), small, rows_by_table
    )
