"""Fixtures that make small tables use the same query plans as large ones."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession


@pytest.fixture
def many_partitions(spark: SparkSession) -> Iterator[None]:
    """Disable AQE partition coalescing so that blocks, groups and links are distributed across multiple tasks."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def no_python_tasks(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> None:
    """Fail the test if it calls ``mapInArrow`` or ``mapInPandas``, which run Python code on the executors."""
    for method in ("mapInArrow", "mapInPandas"):
        monkeypatch.setattr(
            type(spark.range(0)),
            method,
            lambda *_: pytest.fail("Python would run in a task"),
        )
