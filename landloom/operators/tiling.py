"""Partition a grid into square tiles with an overlapping margin (halo), used by all neighbourhood operations.

Each cell occurs once per image, so the row count of a tile is bounded regardless of image size or content.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landloom.batches import Record
from landloom.functions.geometry import AXIS_BITS, AXIS_CENTRE, CELL

TILE_KEY = ("tile_col", "tile_row")
TILE_KEY_SCHEMA = "tile_col bigint, tile_row bigint"
MAP_TILE_KEY = ("time_start", *TILE_KEY)
MAP_TILE_KEY_SCHEMA = f"time_start date, {TILE_KEY_SCHEMA}"
# Sentinel values that a class map tile can hold in addition to classes 0 to 2.
ABSENT, HOLE = -1, 3

_CLASS_CODES = HOLE + 1


@dataclass(frozen=True)
class Tiling:
    """A tiling scheme in which each tile's window is a ``side`` x ``side`` core padded by ``margin`` cells.

    A cell's ``position`` is its row-major index within the window.
    """

    side: int = 256
    margin: int = 0

    def __post_init__(self) -> None:
        if self.side < 1 or self.margin < 0:
            raise ValueError(f"not a tiling: {self}")

    @property
    def window(self) -> int:
        """The side length of a tile, including its margin."""
        return self.side + 2 * self.margin

    def core_mask(self) -> np.ndarray:
        """Return a window-sized boolean mask that is true for core cells."""
        return np.pad(np.ones((self.side, self.side), bool), self.margin)

    def assign_home(self, cells: DataFrame) -> DataFrame:
        """Add ``tile_col``, ``tile_row`` and ``position`` for the tile whose core contains each cell."""
        tile_indices = {
            tile_axis: F.floor(F.col(axis) / self.side)
            for tile_axis, axis in zip(TILE_KEY, CELL)
        }
        return cells.withColumns(tile_indices).withColumn("position", self._position())

    def assign(self, cells: DataFrame) -> DataFrame:
        """Assign tiles as in :meth:`assign_home`, but emit one row for every window that contains the cell."""
        if not self.margin:
            return self.assign_home(cells)
        for tile_axis, axis in zip(TILE_KEY, CELL):
            first, last = (
                F.floor((F.col(axis) + offset) / self.side)
                for offset in (-self.margin, self.margin)
            )
            cells = cells.withColumn(tile_axis, F.explode(F.sequence(first, last)))
        return cells.withColumn("position", self._position())

    def _position(self) -> Column:
        col, row = (
            F.col(axis) - F.col(tile_axis) * self.side + self.margin
            for tile_axis, axis in zip(TILE_KEY, CELL)
        )
        return (row * self.window + col).cast("int")

    def cell_at_position(self) -> list[Column]:
        """Return ``grid_col`` and ``grid_row`` columns derived from the row's tile key and ``position``."""
        offsets = (
            F.col("position") % self.window,
            F.floor(F.col("position") / self.window),
        )
        origin = (F.col(tile_axis) * self.side - self.margin for tile_axis in TILE_KEY)
        return [
            (start + offset).alias(axis)
            for axis, start, offset in zip(CELL, origin, offsets)
        ]

    def gather(self, cells: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Collect cells into one row per tile, with a ``position`` array and a parallel array per column."""
        fields = ("position", *columns)
        tiles = (
            self.assign(cells)
            .groupBy(*TILE_KEY)
            .agg(F.collect_list(F.struct(*fields)).alias("cells"))
        )
        return tiles.select(*TILE_KEY, *(f"cells.{field}" for field in fields))

    def scatter(
        self, tiles: DataFrame, array_cols: Sequence[str], kept: Sequence[str] = ()
    ) -> DataFrame:
        """Explode ``position`` and the parallel ``array_cols`` into cell rows; the inverse of :meth:`gather`."""
        cells = tiles.select(
            *kept, *TILE_KEY, F.inline(F.arrays_zip("position", *array_cols))
        )
        return cells.select(*kept, *self.cell_at_position(), *array_cols)

    def gather_classes(self, pixels: DataFrame) -> DataFrame:
        """Collect pixels by ``time_start`` and tile, packing each position and ``land_class`` into four bytes."""
        code = F.col("position") * _CLASS_CODES + F.col("land_class")
        return (
            self.assign(pixels)
            .groupBy(*MAP_TILE_KEY)
            .agg(F.collect_list(code).alias("codes"))
        )

    def class_window(self, tile: Record) -> np.ndarray:
        """Decode a row from :meth:`gather_classes` into a dense 2D array of classes."""
        window = np.full((self.window, self.window), ABSENT, np.int8)
        window.put(*np.divmod(tile["codes"], _CLASS_CODES))
        return window

    def cell_ids(self, tile: Record, positions: np.ndarray) -> np.ndarray:
        """Return the packed cell IDs for the given positions in a tile."""
        rows, cols = np.divmod(positions.astype(np.int64), self.window)
        left, top = (tile[axis] * self.side - self.margin for axis in TILE_KEY)
        if max(abs(top), abs(left)) + self.window >= AXIS_CENTRE:
            raise ValueError(
                f"cell ({left}, {top}) lies far outside any grid of the Earth"
            )
        return ((rows + top) << AXIS_BITS) + cols + left + AXIS_CENTRE
