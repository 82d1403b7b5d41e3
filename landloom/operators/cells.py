"""Group samples by grid cell.

Spark sorts on an eight-byte prefix of the first key and compares full rows only on ties. Packing both
cell coordinates into the single integer ``cell`` avoids those comparisons and makes the rows narrower.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landloom.functions.arithmetic import any_of
from landloom.functions.geometry import (
    CELL,
    Region,
    cell_id,
    cell_id_to_col,
    cell_id_to_row,
)
from landloom.operators.skew import GroupOps, apply_per_group

_MAX_BOUNDING_BOXES = 16


def with_cells(df: DataFrame, grid: Region) -> DataFrame:
    """Add cell columns from ``lon`` and ``lat``, storing the grid in ``grid_col`` metadata for :func:`per_cell`."""
    grid_params = [float(value) for value in (grid.west, grid.north, grid.cell_size)]
    return df.withColumns(grid.cell()).withMetadata("grid_col", {"grid": grid_params})


def pack_cell(df: DataFrame) -> DataFrame:
    """Replace ``grid_col`` and ``grid_row`` with the packed ``cell`` ID."""
    return df.withColumn("cell", cell_id()).drop(*CELL)


def unpack_cell(df: DataFrame) -> DataFrame:
    """Replace ``cell`` with leading ``grid_col`` and ``grid_row`` columns."""
    return df.select(
        cell_id_to_col("cell").alias("grid_col"),
        cell_id_to_row("cell").alias("grid_row"),
        "*",
    ).drop("cell")


def per_cell(
    samples: DataFrame,
    transform: Callable[[DataFrame, GroupOps], DataFrame],
    by: Sequence[str] = (),
    row_cost: float = 1,
) -> DataFrame:
    """Run :func:`landloom.operators.skew.apply_per_group` keyed on ``cell`` and ``by``, then unpack ``cell``.

    If the cells come from :func:`with_cells` and ``lon`` and ``lat`` are still present, the extra scan for hot
    cells is pruned to a few bounding boxes around them.
    """
    grid_params = {"lon", "lat"} <= set(samples.columns) and samples.schema[
        "grid_col"
    ].metadata.get("grid")

    def prune_and_transform(df: DataFrame, group_ops: GroupOps) -> DataFrame:
        if grid_params and group_ops.hot:
            df = df.filter(
                any_of(
                    box.contains()
                    for box in _hot_cell_bounding_boxes(group_ops.members, *grid_params)
                )
            )
        return transform(df, group_ops)

    return unpack_cell(
        apply_per_group(
            pack_cell(samples), ["cell", *by], prune_and_transform, row_cost
        )
    )


def _hot_cell_bounding_boxes(
    hot_groups: DataFrame, west: float, north: float, step: float
) -> Iterator[Region]:
    """Group the bounded set of hot cells into ever coarser buckets until few remain, and yield a bounding box for each.

    Boxes are padded by half a cell on each side so that rounding errors cannot exclude a sample.
    """
    cells = buckets = np.array(unpack_cell(hot_groups).select(*CELL).collect())
    while len(unique_buckets := np.unique(buckets, axis=0)) > _MAX_BOUNDING_BOXES:
        buckets = buckets // 4
    centres = (west, north) + (cells + 0.5) * (step, -step)
    for bucket in unique_buckets:
        bucket_centres = centres[(buckets == bucket).all(axis=1)]
        yield Region(
            *(bucket_centres.min(axis=0) - step).tolist(),
            *(bucket_centres.max(axis=0) + step).tolist(),
        )
