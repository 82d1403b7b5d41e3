"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from landloom.operators.skew import HOT_ROWS_SETTING
from landloom.session import build_session
from tests import odd_tables
from tests.rows import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.driver.memory": "3g",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Results must not depend on the session time zone, so test with a large UTC offset.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


def _sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of the smallest sample dataset."""
    return _sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir() -> str:
    """Return the directory of a sample dataset with enough cells and points to train a model."""
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd() -> dict[str, list[dict]]:
    """Return a small set of edge-case rows for every input table."""
    return odd_tables.build()


@pytest.fixture(scope="session")
def odd_dir(
    spark: SparkSession,
    odd: dict[str, list[dict]],
    tmp_path_factory: pytest.TempPathFactory,
) -> str:
    """Write the edge-case rows from ``odd`` to a data directory and return its path."""
    return write_tables(tmp_path_factory.mktemp("odd"), **odd)


@pytest.fixture
def hot_groups(spark: SparkSession) -> Iterator[None]:
    """Lower the hot-key threshold so that small tables exercise both the regular and the skew-handling plan."""
    spark.conf.set(HOT_ROWS_SETTING, "30")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset(HOT_ROWS_SETTING)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture(params=["ordinary", "hot"])
def either_plan(request: pytest.FixtureRequest) -> None:
    """Parametrize a test to run with and without hot keys."""
    if request.param == "hot":
        request.getfixturevalue("hot_groups")
