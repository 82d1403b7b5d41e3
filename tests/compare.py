"""Helpers for comparing query results with DuckDB and with expected rows computed in plain Python."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from landloom.sources.tables import SCHEMAS


def run_sql(data_dir: Path | str, query: str) -> pa.Table:
    """Run a DuckDB query against the tables in a data directory."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            location = Path(data_dir) / f"{name}.parquet"
            if location.exists():
                files = location / "*.parquet" if location.is_dir() else location
                connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
        return connection.sql(query).to_arrow_table()


def as_tuples(rows: DataFrame | pa.Table | Iterable) -> list[tuple]:
    """Convert rows to plain tuples."""
    rows = rows.toArrow() if isinstance(rows, DataFrame) else rows
    if isinstance(rows, pa.Table):
        return list(zip(*(column.to_pylist() for column in rows.columns)))
    return [tuple(row) for row in rows]


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that two results contain the same rows in any order, comparing floats within a tolerance."""
    actual, expected = (
        sorted(as_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"found {actual_row}\nwanted {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(actual_df: DataFrame, data_dir: Path | str, query: str) -> int:
    """Assert that a DataFrame matches the schema and rows of the SQL query result, and return the row count."""
    expected = run_sql(data_dir, query)
    assert (
        actual_df.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert_same_rows(
        actual_df,
        expected,
        tolerance=2e-7 if "float" in actual_df.schema.simpleString() else 1e-9,
    )
    return len(expected)


def _sort_key(row: tuple) -> tuple:
    exact = [repr(value) for value in row if not isinstance(value, float | list)]
    floats = [value for value in row if isinstance(value, float)]
    return exact, [
        (math.isnan(value), 0 if math.isnan(value) else round(value, 9))
        for value in floats
    ]


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, tuple | list) and isinstance(expected, tuple | list):
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance / 100
        )
    return actual == expected
