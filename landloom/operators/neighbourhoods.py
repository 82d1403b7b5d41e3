"""Focal map operations that derive a pixel's class from its neighbours.

Each tile is processed as an array, with a margin of cells from the adjacent tiles.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landloom.batches import Record, map_records, columns_ddl
from landloom.functions.classes import N_CLASSES, map_class
from landloom.operators.maps import PIXEL_KEY, select_classified_pixels
from landloom.operators.tiling import ABSENT, HOLE, MAP_TILE_KEY_SCHEMA, Tiling
from landloom.sources.storage import materialize

_CLASSES = np.arange(N_CLASSES, dtype=np.int8)[:, None, None]


def majority_filter(map_pixels: DataFrame, tile_side: int = 256) -> DataFrame:
    """Assign each classified pixel the majority class of its 3 x 3 neighbourhood; ties favour its current class."""
    tiling = Tiling(tile_side, margin=1)
    output_columns = ("old_class", "new_class", "n_voters")

    def smooth_tile(tile: Record) -> Iterator[Record]:
        window = tiling.class_window(tile)
        position = np.flatnonzero((window != ABSENT) & tiling.core_mask())
        old = window.take(position)
        votes = _count_neighbourhood_classes(window).reshape(N_CLASSES, -1)[:, position]
        # Add half a vote to the current class to break ties in its favour.
        new = (2 * votes + (old == _CLASSES[:, 0])).argmax(axis=0)
        yield tile | dict(
            zip(output_columns, np.array([old, new, votes.sum(axis=0)], np.int32)),
            position=position,
        )

    schema = f"{MAP_TILE_KEY_SCHEMA}, position array<bigint>, {columns_ddl('array<int>', *output_columns)}"
    tiles = map_records(
        tiling.gather_classes(select_classified_pixels(map_pixels)), smooth_tile, schema
    )
    return tiling.scatter(tiles, output_columns, kept=["time_start"])


def _count_neighbourhood_classes(window: np.ndarray) -> np.ndarray:
    """Count the occurrences of each class in every cell's 3 x 3 neighbourhood, including the cell itself."""
    one_hot = np.zeros((N_CLASSES, window.shape[0] + 2, window.shape[1] + 2), np.int8)
    one_hot[:, 1:-1, 1:-1] = window == _CLASSES
    vertical_sums = one_hot[:, :-2] + one_hot[:, 1:-1] + one_hot[:, 2:]
    return (
        vertical_sums[:, :, :-2] + vertical_sums[:, :, 1:-1] + vertical_sums[:, :, 2:]
    )


def fill_holes(map_pixels: DataFrame, tile_side: int = 256) -> DataFrame:
    """Fill unclassified pixels by dilating the surrounding classes one layer at a time until convergence.

    A margin of m cells lets a pass fill m layers exactly. Later passes only need to process the frontier:
    the remaining holes and the most recently filled layer.
    """
    pixels = map_pixels.select(
        *PIXEL_KEY, F.coalesce(map_class(), F.lit(HOLE)).alias("land_class")
    )
    # Most holes are shallow, so use a narrow margin for the initial full pass and a wide one for later passes.
    tiling = Tiling(tile_side, margin=max(1, tile_side // 16))
    depth = 0
    filled_dfs = []
    layer = F.col("filled_round")
    while True:
        holes = materialize(_run_fill_pass(pixels, tiling, depth))
        depth += tiling.margin
        if holes.filter(layer == depth).isEmpty():
            return reduce(DataFrame.union, filled_dfs, holes)
        filled_dfs.append(holes.filter(layer.isNotNull()))
        frontier = holes.filter(layer.isNull() | (layer == depth))
        pixels = frontier.select(
            *PIXEL_KEY, F.coalesce("filled_class", F.lit(HOLE)).alias("land_class")
        )
        tiling = Tiling(tile_side, margin=max(1, tile_side // 2))


def _run_fill_pass(pixels: DataFrame, tiling: Tiling, depth: int) -> DataFrame:
    def fill_tile(tile: Record) -> Iterator[Record]:
        window = tiling.class_window(tile)
        position = np.flatnonzero((window == HOLE) & tiling.core_mask())
        if len(position):
            classes, layers = _dilate_classes(window, tiling.margin)
            yield tile | {
                "position": position,
                "filled": classes.take(position),
                "layer": layers.take(position),
            }

    schema = f"{MAP_TILE_KEY_SCHEMA}, position array<bigint>, filled array<tinyint>, layer array<int>"
    tiles = map_records(tiling.gather_classes(pixels), fill_tile, schema)
    is_filled = F.col("layer") > 0
    return tiling.scatter(tiles, ["filled", "layer"], kept=["time_start"]).select(
        *PIXEL_KEY,
        F.when(is_filled, F.col("filled").cast("int")).alias("filled_class"),
        F.when(is_filled, F.col("layer") + depth).alias("filled_round"),
    )


def _dilate_classes(window: np.ndarray, n_layers: int) -> tuple[np.ndarray, np.ndarray]:
    """Fill up to ``n_layers`` layers of holes; return the window and each cell's layer (0 if it was not filled)."""
    padded = np.pad(window, 1, constant_values=ABSENT)
    layers = np.zeros(padded.shape, np.int32)
    holes = np.flatnonzero(padded == HOLE)
    neighbour_offsets = (
        np.arange(-1, 2)[:, None] * len(padded) + np.arange(-1, 2)
    ).reshape(-1, 1)
    for layer in range(1, n_layers + 1):
        votes = (padded.take(holes + neighbour_offsets) == _CLASSES).sum(axis=1)
        fillable = votes.any(axis=0)
        if not fillable.any():
            break
        padded.put(holes[fillable], votes[:, fillable].argmax(axis=0))
        layers.put(holes[fillable], layer)
        neighbours = holes[fillable] + neighbour_offsets
        holes = np.unique(neighbours[padded.take(neighbours) == HOLE])
    return padded[1:-1, 1:-1], layers[1:-1, 1:-1]
