"""Intermediate tables materialized on the cluster's shared storage, so they survive executor loss."""

import atexit
import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landloom.sources.storage import new_scratch_path, resolve_filesystem

# Eagerly materializes a DataFrame and returns it with its lineage truncated.
Store = Callable[[DataFrame], DataFrame]

MAX_BROADCAST_ROWS = 500_000


def stored(rows: DataFrame) -> DataFrame:
    """Eagerly materialize a DataFrame and keep it until the application exits."""
    return _materialize(rows, create_app_temp_dir(rows.sparkSession, "table"))


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like :func:`stored` whose tables are deleted when the context exits."""
    scratch_dir = new_scratch_path(spark, "scratch")
    table_ids = itertools.count()
    try:
        yield lambda rows: _materialize(rows, f"{scratch_dir}/{next(table_ids)}")
    finally:
        _delete_dir(scratch_dir)


def create_app_temp_dir(spark: SparkSession, purpose: str) -> str:
    """Return a new directory path on shared storage that is deleted when the application exits."""
    temp_dir = new_scratch_path(spark, purpose)
    atexit.register(_delete_dir, temp_dir)
    return temp_dir


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count a narrow, materialized table and add a broadcast hint if it is small; larger tables are shuffled."""
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def deduplicate_by_key(rows: DataFrame, duplicate_keys_df: DataFrame) -> DataFrame:
    """Keep one row for each key in the materialized ``duplicate_keys_df``; other rows need no shuffle."""
    if duplicate_keys_df.isEmpty():
        return rows
    key_cols = duplicate_keys_df.columns
    keys_df = broadcast_if_small(duplicate_keys_df)
    return rows.join(keys_df, key_cols, "anti").union(
        rows.join(keys_df, key_cols, "semi").dropDuplicates(key_cols)
    )


def _materialize(rows: DataFrame, location: str) -> DataFrame:
    rows.write.parquet(location, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


def _delete_dir(own_folder: str) -> None:
    with suppress(OSError, pa.ArrowException):
        filesystem, path = resolve_filesystem(own_folder)
        filesystem.delete_dir(path)
