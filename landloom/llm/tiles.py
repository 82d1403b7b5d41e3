"""Partitioning of pairwise comparisons within a group into bounded-size tiles, so no task holds a large group."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BOTH, _LEFT, _RIGHT = 0, -1, 1


def replicate_to_tiles(
    df: DataFrame, group_col: str, block: Column, n_blocks: Column
) -> DataFrame:
    """Replicate each row to the tiles that pair its block with blocks 0 to ``n_blocks`` - 1 of its group.

    Adds ``tile``, a grouping key for :func:`map_groups`, and ``side``, the row's side within that tile.
    """
    replicated_df = df.withColumn("block", block).withColumn(
        "other", F.explode(F.sequence(F.lit(0), n_blocks - 1))
    )
    row_block = F.col("block").cast("long")
    other_block = F.col("other").cast("long")
    tile = F.xxhash64(
        group_col, F.least(row_block, other_block), F.greatest(row_block, other_block)
    )
    side = (
        F.when(row_block < other_block, _LEFT)
        .when(row_block > other_block, _RIGHT)
        .otherwise(_BOTH)
    )
    return replicated_df.withColumns({"tile": tile, "side": side}).drop(
        "block", "other"
    )


def tile_sides(sides: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a tile's left and right row indices, and a mask that selects each pair to compare exactly once."""
    left = np.flatnonzero(sides != _RIGHT)
    right = np.flatnonzero(sides != _LEFT)
    return left, right, (left[:, None] < right) | (sides[0] != _BOTH)
