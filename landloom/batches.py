"""Helpers for converting between Arrow batches and numpy inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# A single row keyed by column name, with numeric lists as numpy arrays.
Record = dict[str, Any]
# A columnar batch of rows, with one array per column.
Columns = dict[str, np.ndarray | pa.Array]

_BATCH_BYTES = 32 << 20
_BATCH_ROWS = 8192


def schema_ddl(df: DataFrame, without: Iterable[str] = ()) -> str:
    """Return a DataFrame's schema as a DDL string, excluding the columns in ``without``."""
    excluded = set(without)
    return ", ".join(
        f"`{f.name}` {f.dataType.simpleString()}"
        for f in df.schema
        if f.name not in excluded
    )


def columns_ddl(data_type: str, *names: str) -> str:
    """Return a DDL string for several columns of the same type."""
    return ", ".join(f"{name} {data_type}" for name in names)


def as_numpy(column: pa.Array) -> np.ndarray:
    """Convert a numeric Arrow column to a numpy array, with nulls as NaN."""
    return column.to_numpy(zero_copy_only=False)


def list_lengths(lists: pa.ListArray) -> np.ndarray:
    """Return the length of each list, or 0 for a null list."""
    return as_numpy(lists.value_lengths().fill_null(0))


def list_parent_indices(lists: pa.ListArray) -> np.ndarray:
    """Return the parent row index of each value in the flattened lists."""
    return np.repeat(np.arange(len(lists)), list_lengths(lists))


def flatten_struct_lists(lists: pa.ListArray) -> list[np.ndarray]:
    """Flatten lists of structs into one array per field."""
    return [as_numpy(field) for field in lists.flatten().flatten()]


def group_into_lists(
    parent_indices: np.ndarray, values: np.ndarray | pa.Array, n_lists: int
) -> pa.ListArray:
    """Group values into one list per parent index, preserving order; the inverse of :func:`list_parent_indices`."""
    offsets = np.append(
        0, np.bincount(parent_indices, minlength=n_lists).cumsum()
    ).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, values.take(np.argsort(parent_indices, kind="stable"))
    )


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Compute new columns by applying ``func`` to each Arrow batch.

    Schema columns that ``func`` does not return are passed through from the input. NaN in a numpy result
    becomes null.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def add_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _columns_to_batch(
                dict(zip(batch.schema.names, batch.columns)) | func(batch), arrow_schema
            )

    return df.mapInArrow(add_columns, spark_schema)


def map_records(
    df: DataFrame, func: Callable[[Record], Iterable[Record]], schema: str
) -> DataFrame:
    """Flat-map each large row (a file, a patch or a tile) to zero or more output rows.

    Numeric lists are passed as numpy arrays, so pixel operations stay vectorised. Keys that are not in the
    schema are dropped, and missing columns are null.
    """
    return map_record_stream(
        df, lambda records: (out for row in records for out in func(row)), schema
    )


def map_record_stream(
    df: DataFrame, func: Callable[[Iterator[Record]], Iterable[Record]], schema: str
) -> DataFrame:
    """Like :func:`map_records`, but pass ``func`` an iterator over each partition's rows, in order."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    return df.mapInArrow(
        lambda batches: _to_batches(func(_to_records(batches)), arrow_schema),
        spark_schema,
    )


def map_records_to_columns(
    df: DataFrame, func: Callable[[Record], Columns], schema: str
) -> DataFrame:
    """Explode each large row into the column arrays that ``func`` returns; other columns repeat the input value."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def explode_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _to_records(batches):
            columns = func(row)
            n_rows = len(next(iter(columns.values())))
            repeated = {
                name: pa.repeat(row[name], n_rows)
                for name in arrow_schema.names
                if name not in columns
            }
            yield _columns_to_batch(columns | repeated, arrow_schema)

    return df.mapInArrow(explode_rows, spark_schema)


def _columns_to_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [pa.array(columns[name], from_pandas=True) for name in schema.names]
    return pa.record_batch(arrays, schema.names).cast(schema)


def _to_records(batches: Iterable[pa.RecordBatch]) -> Iterator[Record]:
    for batch in batches:
        names = batch.schema.names
        for values in zip(*map(_to_python_values, batch.columns)):
            yield dict(zip(names, values))


def _to_python_values(column: pa.Array) -> list:
    element_type = column.type.value_type if pa.types.is_list(column.type) else None
    if element_type is None or not (
        pa.types.is_integer(element_type) or pa.types.is_floating(element_type)
    ):
        return column.to_pylist()
    values = as_numpy(column.values)
    offsets = column.offsets.to_pylist()
    validity = column.is_valid().to_pylist()
    return [
        values[start:end] if valid else None
        for start, end, valid in zip(offsets, offsets[1:], validity)
    ]


def _to_batches(
    records: Iterable[Record], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Batch records, flushing on byte size as well as row count because a full-size patch exceeds a megabyte."""
    large_columns = [
        field.name
        for field in schema
        if pa.types.is_list(field.type) or pa.types.is_binary(field.type)
    ]
    names, buffer, n_bytes = schema.names, [], 0
    for record in records:
        buffer.append({name: record.get(name) for name in names})
        n_bytes += sum(
            getattr(v, "nbytes", len(v))
            for v in map(record.get, large_columns)
            if v is not None
        )
        if n_bytes >= _BATCH_BYTES or len(buffer) >= _BATCH_ROWS:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
