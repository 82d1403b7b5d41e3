"""Helpers for running NumPy code over Arrow batches split by text size or at group boundaries."""

import itertools
from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from landloom.batches import as_numpy

# A columnar batch: one array or list per column name.
Columns = Mapping[str, Any]

# Sized so that the per-word arrays of one slice fit in the CPU cache.
SLICE_BYTES = 1 << 19


def text_slices(
    batch: pa.RecordBatch, n_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices of roughly ``n_bytes`` of ``text``, without splitting any individual text."""
    sizes = as_numpy(pc.binary_length(batch["text"]).fill_null(0)).astype(np.int64)
    return (
        batch[row_slice]
        for row_slice in equal_key_slices((sizes.cumsum() - sizes) // n_bytes)
    )


def equal_key_slices(keys: np.ndarray) -> list[slice]:
    """Return a slice for each run of consecutive equal keys."""
    boundaries = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
    return [
        slice(start, end)
        for start, end in itertools.pairwise(boundaries)
        if start < end
    ]


def indices_within_groups(sizes: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its group, given the group sizes."""
    return np.arange(sizes.sum()) - np.repeat(sizes.cumsum() - sizes, sizes)


def as_matrix(lists: pa.ListArray) -> np.ndarray:
    """Convert equal-length lists to a matrix with one row per list."""
    return as_numpy(lists.flatten()).reshape(len(lists), -1)


def release_memory() -> None:
    """Release unused memory to the OS; otherwise a worker retains each allocator's peak usage indefinitely."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to the Arrow batches of each partition and convert its output columns to ``schema``."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    fields = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(
                [pa.array(columns[field.name], field.type) for field in fields],
                schema=fields,
            )
        release_memory()

    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame, func: Callable[[pa.Array], Columns], schema: str
) -> DataFrame:
    """Replace ``text`` with the columns in ``schema``, computed by ``func`` for one slice of texts at a time."""
    passthrough_fields = df.drop("text").schema

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch_slice in itertools.chain.from_iterable(map(text_slices, batches)):
            yield dict(zip(batch_slice.schema.names, batch_slice.columns)) | func(
                batch_slice["text"]
            )

    return map_partitions(
        df,
        process_partition,
        StructType([*passthrough_fields, *StructType.fromDDL(schema)]),
    )


def map_groups(
    df: DataFrame,
    key_col: str,
    func: Callable[[pa.RecordBatch, list[slice]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Group rows by an integer key and call ``func`` with each batch and the slices of its groups.

    Unlike ``applyInArrow``, this amortizes the per-batch overhead over thousands of small groups. Each group must
    fit in memory, so callers split large groups into blocks first.
    """

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in _align_batches_to_groups(batches, key_col):
            if parts := list(func(batch, equal_key_slices(as_numpy(batch[key_col])))):
                yield {
                    name: _concat_parts([part[name] for part in parts])
                    for name in parts[0]
                }

    return map_partitions(
        df.repartition(key_col).sortWithinPartitions(key_col), process_partition, schema
    )


def _concat_parts(parts: list) -> np.ndarray | list:
    values = np.concatenate(parts)
    return list(values) if values.ndim > 1 else values


def _align_batches_to_groups(
    batches: Iterator[pa.RecordBatch], key_col: str
) -> Iterator[pa.RecordBatch]:
    """Yield batches of complete groups, buffering each sorted batch's last group as it may continue in the next."""
    pending, pending_key = [], None
    for batch in batches:
        keys = as_numpy(batch[key_col])
        if keys[-1] != pending_key:
            last_group_start = np.searchsorted(keys, keys[-1])
            if pending or last_group_start:
                yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
            pending_key = keys[-1]
            batch = batch[last_group_start:]
        pending.append(batch)
    if pending:
        yield pa.concat_batches(pending)
