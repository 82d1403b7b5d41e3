"""Caching of state across tasks in a Python worker."""

from collections.abc import Callable
from typing import TypeVar

from pyspark import cloudpickle
from pyspark.sql import SparkSession

T = TypeVar("T")


def cache_per_worker(spark: SparkSession, factory: Callable[[], T]) -> Callable[[], T]:
    """Return a getter for use in tasks that calls ``factory`` once per worker process and caches the result.

    Closures are deserialized for every task, so a global variable would not persist, but a broadcast value does.
    Anything ``factory`` captures is included in the broadcast and must have a fixed size.
    """
    broadcast_state = spark.sparkContext.broadcast(
        {"build": cloudpickle.dumps(factory)}
    )

    def get_or_create() -> T:
        state = broadcast_state.value
        if "built" not in state:
            state["built"] = cloudpickle.loads(state["build"])()
        return state["built"]

    return get_or_create
