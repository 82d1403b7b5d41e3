"""Best-fit bin packing of pieces into training sequences, with lower bounds and iterative repacking.

A dual-feasible function maps each length to a weight such that the total weight of a sequence never exceeds that of a
full-length piece. The total weight of a set of pieces therefore gives a lower bound on the sequences required. Every
partition uses the function with the highest bound for the whole corpus, so the per-partition bounds are additive.

Each partition is packed with best-fit decreasing. A partition that meets its lower bound is optimal and final. The
others finalize only the sequences filled exactly by two pieces, since some optimal packing also contains those. Their
remaining sequences are reshuffled across partitions and repacked.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landloom.batches import as_numpy
from landloom.llm.tables import Store, scratch_tables, stored
from landloom.llm.tasks import Columns, map_groups

_PLAN_SCHEMA = (
    "partition long, key long, length long, sequence_id long, offset long, open boolean"
)
_MAX_STAIRCASE_STEPS = 16


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    partition_size: int = 50_000,
    min_saving: float = 1e-4,
) -> DataFrame:
    """Pack rows with a ``length`` of 1 to ``capacity`` into as few sequences of that capacity as possible.

    Adds (or replaces) ``sequence_id`` and ``offset``, the piece's position in its sequence, contiguous from 0.
    ``partition_size`` is the number of pieces a task packs together. Repacking stops when fewer than two partitions
    exceed their lower bound, or a round eliminates at most a ``min_saving`` fraction of the reshuffled sequences.

    Repacking shuffles only lengths. Other columns are shuffled once, or not at all for full-length pieces.
    Duplicate rows are separate pieces, ties are broken by input order, and empty input returns no rows. Raises
    ``ValueError`` if a length is null or out of range.
    """
    piece_struct = F.struct("*").alias("piece")
    keyed = pieces.drop("sequence_id", "offset").select(
        piece_struct, F.col("length").cast("long")
    )
    keyed = stored(keyed.withColumn("key", F.monotonically_increasing_id()))
    counts = _length_counts(keyed, capacity)
    short_pieces = keyed.filter(F.col("length") < capacity)
    with scratch_tables(pieces.sparkSession) as store:
        plan = stored(
            _plan_packing(
                short_pieces.select("key", "length"),
                counts,
                partition_size,
                min_saving,
                store,
            )
        )
    full_pieces = keyed.filter(F.col("length") == capacity).withColumns(
        {"sequence_id": F.col("key"), "offset": F.lit(0)}
    )
    packed = short_pieces.join(plan.hint("shuffle_hash"), "key")
    return packed.unionByName(full_pieces).select("piece.*", "sequence_id", "offset")


def sequence_count_and_lower_bound(packed: DataFrame, capacity: int) -> tuple[int, int]:
    """Return a packing's sequence count and a lower bound for any packing of the same pieces."""
    counts = _length_counts(packed, capacity)
    weights = best_dual_feasible_weights(counts)
    return packed.filter(F.col("offset") == 0).count(), _lower_bound(
        int(counts @ weights), weights
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with the concatenated ``ids`` and its pieces' ``doc_ids`` and ``lengths``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    columns = {
        "ids": ids,
        "doc_ids": F.col("parts.doc_id"),
        "lengths": F.col("parts.length"),
    }
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .withColumns(columns)
        .drop("parts")
    )


def best_dual_feasible_weights(counts: np.ndarray) -> np.ndarray:
    """Return the dual-feasible weights with the highest lower bound for a histogram of lengths 0 to capacity.

    The candidates are the identity and the staircase functions, each combined with a threshold: pieces shorter than
    the threshold get zero weight, and pieces that leave less free space than the threshold count as a full sequence.
    Weights are integers, and the last entry is the weight of one full sequence.
    """
    capacity = len(counts) - 1
    lengths = np.arange(len(counts))
    thresholds = np.arange(1, (capacity + 1) // 2 + 1)
    n_rounded_up = counts.sum() - counts.cumsum()[capacity - thresholds]
    best_bound, best_weights = -1.0, lengths
    for weights in (
        lengths,
        *(
            _staircase_weights(capacity, n_steps)
            for n_steps in range(1, _MAX_STAIRCASE_STEPS + 1)
        ),
    ):
        cumulative_weight = (counts * weights).cumsum() / weights[-1]
        bounds = (
            n_rounded_up
            + cumulative_weight[capacity - thresholds]
            - cumulative_weight[thresholds - 1]
        )
        if bounds.max() > best_bound:
            best_bound = bounds.max()
            threshold = thresholds[bounds.argmax()]
            best_weights = np.select(
                [lengths < threshold, lengths > capacity - threshold],
                [0, weights[-1]],
                weights,
            )
    return best_weights


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each piece's 0-based sequence index, placing pieces longest first in the fullest sequence that fits."""
    sequences_by_free_space: dict[int, list[int]] = {}
    free_space_mask, n_sequences = (
        0,
        0,
    )  # Bit r of the mask is set if some sequence has exactly r free slots.
    order = np.argsort(-lengths, kind="stable")
    assignments = []
    for length in lengths[order].tolist():
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            sequence = sequences_by_free_space[free_space].pop()
            if not sequences_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space = capacity
            sequence = n_sequences
            n_sequences = n_sequences + 1
        sequences_by_free_space.setdefault(free_space - length, []).append(sequence)
        free_space_mask |= 1 << (free_space - length)
        assignments.append(sequence)
    return np.array(assignments, np.int64)[order.argsort()]


def _staircase_weights(capacity: int, n_steps: int) -> np.ndarray:
    lengths = np.arange(capacity + 1)
    step, remainder = np.divmod((n_steps + 1) * lengths, capacity)
    return np.where(remainder == 0, n_steps * lengths, step * capacity)


def _lower_bound(total_weight: int, weights: np.ndarray) -> int:
    return -(-total_weight // int(weights[-1]))


def _length_counts(pieces: DataFrame, capacity: int) -> np.ndarray:
    """Count pieces by length, collecting at most ``capacity`` + 1 rows to the driver."""
    length = F.when(F.col("length").between(1, capacity), F.col("length")).otherwise(0)
    counts = np.zeros(capacity + 1, np.int64)
    for value, count in pieces.groupBy(length).count().collect():
        counts[value] = count
    if counts[0]:
        raise ValueError(f"{counts[0]} pieces have no length between 1 and {capacity}")
    return counts


def _plan_packing(
    pieces: DataFrame,
    counts: np.ndarray,
    partition_size: int,
    min_saving: float,
    store: Store,
) -> DataFrame:
    """Map short pieces ``(key, length)`` to ``(key, sequence_id, offset)``. A sequence's ID is its first piece's key."""
    weights = best_dual_feasible_weights(counts)
    pending = pieces.withColumn("sequence_id", F.col("key"))
    finalized = []
    n_pieces = n_input_sequences = int(counts[:-1].sum())
    is_open = F.col("open")
    is_first = F.col("offset") == 0
    while True:
        # Shuffle whole sequences so a partition can keep the existing packing if it finds nothing better.
        salted_hash = F.xxhash64("sequence_id", F.lit(len(finalized)))
        pending = pending.withColumn(
            "partition",
            F.pmod(salted_hash, F.lit(max(1, math.ceil(n_pieces / partition_size)))),
        )
        plan = store(
            map_groups(
                pending,
                "partition",
                lambda *args: _repack(*args, weights),
                _PLAN_SCHEMA,
            )
        )
        open_partition = F.when(is_open, F.col("partition"))
        n_sequences, n_open, n_pieces, has_multiple_open_partitions = plan.agg(
            F.count_if(is_first),
            F.count_if(is_open & is_first),
            F.count_if(is_open),
            F.min(open_partition) < F.max(open_partition),
        ).first()
        if (
            not has_multiple_open_partitions
            or n_input_sequences - n_sequences <= min_saving * n_input_sequences
        ):
            return reduce(DataFrame.union, finalized, plan).select(
                "key", "sequence_id", "offset"
            )
        finalized.append(plan.filter(~is_open))
        pending = plan.filter(is_open).select("key", "length", "sequence_id")
        n_input_sequences = n_open


def _repack(
    batch: pa.RecordBatch, partitions: list[slice], weights: np.ndarray
) -> Iterator[Columns]:
    capacity = len(weights) - 1
    for pieces in (batch[row_slice].sort_by("key") for row_slice in partitions):
        keys = as_numpy(pieces["key"])
        lengths = as_numpy(pieces["length"])
        current_sequences = np.unique(
            as_numpy(pieces["sequence_id"]), return_inverse=True
        )[1]
        sequences = min(
            best_fit_decreasing(lengths, capacity), current_sequences, key=np.max
        )
        exceeds_bound = sequences.max() + 1 > _lower_bound(
            int(weights[lengths].sum()), weights
        )

        order = np.argsort(sequences, kind="stable")
        keys = keys[order]
        lengths = lengths[order]
        sequences = sequences[order]
        first_indices = sequences.searchsorted(sequences)
        start_offsets = lengths.cumsum() - lengths
        is_exact_pair = (np.bincount(sequences, lengths) == capacity) & (
            np.bincount(sequences) == 2
        )
        yield {
            "partition": as_numpy(pieces["partition"]),
            "key": keys,
            "length": lengths,
            "sequence_id": keys[first_indices],
            "offset": start_offsets - start_offsets[first_indices],
            "open": exceeds_bound & ~is_exact_pair[sequences],
        }
