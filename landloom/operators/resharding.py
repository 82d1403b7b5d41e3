"""Assign the ordered patches of each run to size-limited shards.

Greedy packing is sequential: each shard boundary depends on all earlier ones. To parallelize a very
large run, it is split into chunks, and each chunk's packing result is precomputed for every possible
remaining capacity of the shard that is open at its start. Only these summaries are scanned sequentially.
"""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landloom.batches import Record, map_record_stream, map_records, columns_ddl
from landloom.functions import paths
from landloom.functions.arithmetic import alias_columns, zero_pad
from landloom.functions.bands import BANDS
from landloom.operators.patches import PATCH_KEY, filter_valid_patches
from landloom.operators.skew import GroupOps, apply_per_group
from landloom.sources.storage import materialize

BYTES_PER_PIXEL = 4 * len(BANDS)

_CHUNK_KEY = ["run_folder", "stretch"]
_CHUNK_KEY_SCHEMA = "run_folder string, stretch bigint"
_PACKING_COLUMNS = ("room_needed", "n_opened", "last_bytes", "last_records")
_INITIAL_SHARD_STATE = {"open_shard": -1, "open_bytes": 0, "open_records": 0}


def assign_shards(
    patches: DataFrame, limit_bytes: int, stretch_patches: int = 65_536
) -> DataFrame:
    """Assign each distinct valid input patch an index in its run, a new shard and a record number in that shard.

    A patch starts a new shard if adding it would push a non-empty shard over the limit.
    Skewed runs are split into chunks of ``stretch_patches`` patches.
    """
    bigint_columns = ("end_offset", "patch_no", "shard_no", "record_no")

    def pack_shards(df: DataFrame, group_ops: GroupOps) -> DataFrame:
        numbered = group_ops.number(
            group_ops.distinct(df), ["shard", *PATCH_KEY], "patch_no"
        )
        if group_ops.hot:
            chunks = _collect_chunks(
                numbered.withColumn(
                    "stretch", F.floor(F.col("patch_no") / stretch_patches)
                )
            )
            chunks = chunks.join(
                _compute_open_shard_states(chunks, limit_bytes), _CHUNK_KEY
            )
        else:
            chunks = _collect_chunks(numbered.withColumn("stretch", F.lit(0)))
        schema = f"run_folder string, path array<string>, {columns_ddl('array<bigint>', *bigint_columns)}"
        return map_records(
            chunks,
            lambda chunk: _assign_chunk_shards(
                _INITIAL_SHARD_STATE | chunk, limit_bytes
            ),
            schema,
        )

    patch_bytes = F.size(BANDS[0]).cast("bigint") * BYTES_PER_PIXEL
    input_patches = filter_valid_patches(patches.filter(paths.is_input_shard()))
    keys = materialize(
        input_patches.select(
            *PATCH_KEY,
            *alias_columns(paths.run_and_shard()),
            patch_bytes.alias("weight"),
        )
    )
    assigned = apply_per_group(keys, ["run_folder"], pack_shards).select(
        "run_folder", F.inline(F.arrays_zip("path", *bigint_columns))
    )
    new_shard = zero_pad(F.col("shard_no"), paths.SHARD_DIGITS).alias("new_shard")
    return assigned.select(
        *PATCH_KEY, "run_folder", "patch_no", new_shard, F.col("record_no").cast("int")
    )


def _collect_chunks(numbered: DataFrame) -> DataFrame:
    """Return one row per chunk, with ordered parallel arrays of its patch keys and byte sizes."""
    fields = ("patch_no", "weight", *PATCH_KEY)
    chunks = numbered.groupBy(_CHUNK_KEY).agg(
        F.sort_array(F.collect_list(F.struct(*fields))).alias("patches")
    )
    return chunks.select(*_CHUNK_KEY, *(f"patches.{field}" for field in fields))


def _compute_shard_ends(
    patch_bytes: np.ndarray, limit_bytes: int
) -> tuple[np.ndarray, list[int]]:
    """Return the cumulative byte offsets and, for each patch, the exclusive end index of a shard starting there."""
    offsets = np.append(0, np.cumsum(patch_bytes))
    ends = np.searchsorted(offsets, offsets[:-1] + limit_bytes, side="right") - 1
    return offsets, np.maximum(ends, np.arange(1, len(offsets))).tolist()


def _count_fitting_patches(offsets: np.ndarray, state: Record, limit_bytes: int) -> int:
    """Count the leading patches of a chunk that still fit in the open shard."""
    remaining_bytes = (
        max(0, limit_bytes - state["open_bytes"]) if state["open_records"] else 0
    )
    return int(np.searchsorted(offsets, remaining_bytes, side="right")) - 1


def _assign_chunk_shards(chunk: Record, limit_bytes: int) -> Iterator[Record]:
    """Assign shard and record numbers to a chunk's patches, continuing from its open shard."""
    offsets, ends = _compute_shard_ends(chunk["weight"], limit_bytes)
    starts = [-chunk["open_records"]]
    start = _count_fitting_patches(offsets, chunk, limit_bytes)
    while start < len(ends):
        starts.append(start)
        start = ends[start]
    indices = np.arange(len(ends))
    n_opened = np.searchsorted(starts, indices, side="right") - 1
    yield chunk | {
        "shard_no": chunk["open_shard"] + n_opened,
        "record_no": indices - np.array(starts)[n_opened],
    }


def _compute_open_shard_states(chunks: DataFrame, limit_bytes: int) -> DataFrame:
    """Compute the number, byte size and record count of the shard that is open at the start of each chunk."""

    def summarize_chunk(chunk: Record) -> Iterator[Record]:
        offsets, ends = _compute_shard_ends(chunk["weight"], limit_bytes)
        n = len(ends)
        n_opened = [0] * (n + 1)
        last_start = [0] * (n + 1)
        for start in reversed(range(n)):
            n_opened[start] = n_opened[ends[start]] + 1
            last_start[start] = start if ends[start] == n else last_start[ends[start]]
        outcomes = (
            offsets,
            np.array(n_opened),
            offsets[n] - offsets[last_start],
            n - np.array(last_start),
        )
        yield chunk | {
            name: values[offsets <= limit_bytes]
            for name, values in zip(_PACKING_COLUMNS, outcomes)
        }

    def propagate_state(summaries: Iterator[Record]) -> Iterator[Record]:
        for _, run_summaries in groupby(summaries, itemgetter("run_folder")):
            state = _INITIAL_SHARD_STATE
            for summary in run_summaries:
                yield summary | state
                n_fitting = _count_fitting_patches(
                    summary["room_needed"], state, limit_bytes
                )
                base_state = (
                    _INITIAL_SHARD_STATE if summary["n_opened"][n_fitting] else state
                )
                state = {
                    "open_shard": state["open_shard"] + summary["n_opened"][n_fitting],
                    "open_bytes": base_state["open_bytes"]
                    + summary["last_bytes"][n_fitting],
                    "open_records": base_state["open_records"]
                    + summary["last_records"][n_fitting],
                }

    schema = f"{_CHUNK_KEY_SCHEMA}, {columns_ddl('array<bigint>', *_PACKING_COLUMNS)}"
    summaries = map_records(
        chunks.select(*_CHUNK_KEY, "weight"), summarize_chunk, schema
    )
    sorted_summaries = summaries.repartition("run_folder").sortWithinPartitions(
        _CHUNK_KEY
    )
    return map_record_stream(
        sorted_summaries,
        propagate_state,
        f"{_CHUNK_KEY_SCHEMA}, {columns_ddl('bigint', *_INITIAL_SHARD_STATE)}",
    )
