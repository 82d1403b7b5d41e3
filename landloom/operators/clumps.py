"""Distributed connected-component labelling. A clump is a 4-connected set of same-class pixels in one map.

A clump may span a continent, so it is never collected in one task. Each tile labels its local components, or *pieces*.
Pieces that touch across a tile border are linked, and :mod:`landloom.operators.links` resolves the links into clumps.
A piece or clump is identified by the ID of its first cell in row-major order.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landloom.batches import Columns, Record, group_into_lists, map_records_to_columns
from landloom.functions.classes import N_CLASSES, WATER
from landloom.functions.geometry import (
    CELL,
    cells_to_hectares,
    cell_id_to_col,
    cell_id_to_row,
)
from landloom.operators.links import (
    MAX_LINKS_PER_TASK,
    find_component_roots,
    resolve_links,
)
from landloom.operators.maps import PIXEL_KEY, select_classified_pixels, map_dates
from landloom.operators.skew import GroupOps, apply_per_group
from landloom.operators.tiling import (
    ABSENT,
    MAP_TILE_KEY,
    MAP_TILE_KEY_SCHEMA,
    TILE_KEY,
    Tiling,
)
from landloom.sources.storage import materialize

_PIECE_KEY = ["time_start", "piece"]
_CLUMP_KEY = ["time_start", "clump"]


def label_connected_components(window: np.ndarray) -> np.ndarray:
    """Label each cell with the flat index of the first cell in its 4-connected component of equal values.

    The graph's nodes are horizontal runs of equal values, with edges between vertically adjacent matching runs.
    """
    is_run_start = np.ones(window.shape, bool)
    is_run_start[:, 1:] = window[:, 1:] != window[:, :-1]
    run_ids = is_run_start.cumsum().reshape(window.shape) - 1
    is_linked = (window[1:] == window[:-1]) & (is_run_start[1:] | is_run_start[:-1])
    root_runs = find_component_roots(
        run_ids[-1, -1] + 1, run_ids[1:][is_linked], run_ids[:-1][is_linked]
    )
    return np.flatnonzero(is_run_start)[root_runs][run_ids]


@dataclass(frozen=True)
class LabelledTile:
    """A tile's class window and each cell's piece index (-1 if absent or outside the tile core)."""

    tile: Record
    tiling: Tiling
    classes: np.ndarray
    pieces: np.ndarray
    n_pieces: int

    def positions(self) -> Columns:
        """Build the ``positions`` column, which lists the flat cell indices of each piece."""
        cell_indices = np.flatnonzero(self.pieces >= 0)
        return {
            "positions": group_into_lists(
                self.pieces.take(cell_indices),
                cell_indices.astype(np.int32),
                self.n_pieces,
            )
        }

    def seams(self) -> pa.ListArray:
        """Return the IDs of the tile border segments each piece crosses. Adjacent tiles compute matching IDs."""
        first = self.tiling.margin
        last = self.tiling.margin + self.tiling.side - 1
        core_range = np.arange(first, last + 1)
        classes = self.classes.ravel()
        piece_indices, seam_ids = [], []
        for is_vertical, (normal_stride, border_stride) in enumerate(
            [(self.tiling.window, 1), (1, self.tiling.window)]
        ):
            for border, outward_step in (
                (first, -normal_stride),
                (last, normal_stride),
            ):
                border_cells = border * normal_stride + core_range * border_stride
                shared_classes = np.where(
                    classes[border_cells] == classes[border_cells + outward_step],
                    classes[border_cells],
                    ABSENT,
                )
                seam_starts = border_cells[
                    (shared_classes != ABSENT)
                    & (np.diff(shared_classes, prepend=ABSENT) != 0)
                ]
                piece_indices.append(self.pieces.take(seam_starts))
                seam_ids.append(
                    2
                    * self.tiling.cell_ids(
                        self.tile, seam_starts + max(outward_step, 0)
                    )
                    + is_vertical
                )
        return group_into_lists(
            np.concatenate(piece_indices), np.concatenate(seam_ids), self.n_pieces
        )


def find_clumps(
    pixels: DataFrame,
    tiling: Tiling,
    build_extra_columns: Callable[[LabelledTile], Columns],
    extra_schema: str,
    max_links: int = MAX_LINKS_PER_TASK,
) -> DataFrame:
    """Return one row per piece with its tile key, ``piece``, ``land_class``, ``clump`` and ``clump_size``.

    ``build_extra_columns`` returns additional columns for a tile's pieces, matching ``extra_schema``.
    """

    def label_tile(tile: Record) -> Columns:
        classes = tiling.class_window(tile)
        core_classes = np.where(tiling.core_mask(), classes, ABSENT)
        labels = label_connected_components(core_classes)
        is_root = (labels.ravel() == np.arange(labels.size)) & (
            core_classes.ravel() != ABSENT
        )
        root_cells = np.flatnonzero(is_root)
        pieces = np.where(core_classes == ABSENT, -1, is_root.cumsum()[labels] - 1)
        labelled = LabelledTile(tile, tiling, classes, pieces, len(root_cells))
        return build_extra_columns(labelled) | {
            "piece": tiling.cell_ids(tile, root_cells),
            "land_class": classes.take(root_cells),
            "n_cells": np.bincount(pieces[pieces >= 0]),
            "seams": labelled.seams(),
        }

    def with_totals(df: DataFrame, group_ops: GroupOps) -> DataFrame:
        return group_ops.attach(df, total=F.sum("n_cells")).drop("n_cells")

    schema = f"{MAP_TILE_KEY_SCHEMA}, piece bigint, land_class int, n_cells bigint, seams array<bigint>, {extra_schema}"
    pieces = materialize(
        map_records_to_columns(tiling.gather_classes(pixels), label_tile, schema)
    )
    piece_seams = pieces.select(*_PIECE_KEY, F.explode("seams").alias("seam"))
    links = (
        piece_seams.groupBy("time_start", "seam")
        .agg(F.min("piece").alias("a"), F.max("piece").alias("b"))
        .drop("seam")
    )
    border_pieces = pieces.filter(F.size("seams") > 0).select(*_PIECE_KEY, "n_cells")
    piece_roots = materialize(
        border_pieces.join(resolve_links(links, tiling.side, max_links), _PIECE_KEY)
    )
    return (
        pieces.join(
            apply_per_group(piece_roots, ["time_start", "root"], with_totals),
            _PIECE_KEY,
            "left",
        )
        .withColumns(
            {
                "clump": F.coalesce("root", "piece"),
                "clump_size": F.coalesce("total", "n_cells"),
            }
        )
        .drop("seams", "root", "total")
    )


def sieve(
    map_pixels: DataFrame,
    min_size: int = 6,
    tile_side: int = 256,
    max_links: int = MAX_LINKS_PER_TASK,
) -> DataFrame:
    """Reassign each clump under ``min_size`` pixels to the class of its largest neighbour of at least that size.

    A margin of ``min_size`` ensures a tile's window fully contains every small clump in or adjacent to its core.
    All tiles therefore assign it the same ID, and large pieces can reference the small clumps they touch.
    """
    tiling = Tiling(tile_side, margin=max(1, min_size))

    def build_extra_columns(labelled: LabelledTile) -> Columns:
        labels = label_connected_components(labelled.classes).ravel()
        pieces = labelled.pieces.ravel()
        is_small = (np.bincount(labels)[labels] < min_size) & (
            labelled.classes.ravel() != ABSENT
        )
        small_clump_cells = np.flatnonzero(is_small)
        neighbours = np.clip(
            small_clump_cells
            + np.array([[-1], [1], [-tiling.window], [tiling.window]]),
            0,
            len(pieces) - 1,
        )
        adjacent_pairs = (pieces[neighbours] * len(labels) + labels[small_clump_cells])[
            (pieces[neighbours] >= 0) & ~is_small[neighbours]
        ]
        piece_indices, root_cells = np.divmod(np.unique(adjacent_pairs), len(labels))
        adjacent_clumps = group_into_lists(
            piece_indices, tiling.cell_ids(labelled.tile, root_cells), labelled.n_pieces
        )
        return labelled.positions() | {"touched": adjacent_clumps}

    extra_schema = "positions array<int>, touched array<bigint>"
    pieces = find_clumps(
        select_classified_pixels(map_pixels),
        tiling,
        build_extra_columns,
        extra_schema,
        max_links,
    )
    candidates = pieces.select(
        "time_start", F.explode("touched").alias("clump"), "clump_size", "land_class"
    )
    priority = F.col("clump_size") * N_CLASSES - F.col("land_class")
    replacements = candidates.groupBy(_CLUMP_KEY).agg(
        F.max_by("land_class", priority).alias("taken")
    )
    cells = pieces.join(replacements, _CLUMP_KEY, "left").select(
        *MAP_TILE_KEY,
        F.col("land_class").alias("old_class"),
        "clump_size",
        F.coalesce("taken", "land_class").alias("new_class"),
        F.explode("positions").alias("position"),
    )
    return cells.select(
        "time_start", *tiling.cell_at_position(), "old_class", "clump_size", "new_class"
    )


def track_water_bodies(
    map_pixels: DataFrame, tile_side: int = 256, max_links: int = MAX_LINKS_PER_TASK
) -> DataFrame:
    """Find connected bodies of cells ever classified as water, and count their observed and water cells per map."""
    tiling = Tiling(tile_side, margin=1)
    is_water = F.col("land_class") == WATER
    classified = select_classified_pixels(map_pixels).select(*PIXEL_KEY, "land_class")
    # Merge the water cells of all maps under a single placeholder date.
    water_extent = (
        classified.filter(is_water)
        .withColumn("time_start", F.date_from_unix_date(F.lit(0)))
        .distinct()
    )
    pieces = find_clumps(
        water_extent, tiling, LabelledTile.positions, "positions array<int>", max_links
    )

    body_cols = ("clump", "clump_size")
    body_cells = pieces.select(
        *TILE_KEY, *body_cols, F.explode("positions").alias("position")
    )
    observed_cells = (
        body_cells.select(*body_cols, *tiling.cell_at_position())
        .join(classified, list(CELL))
        .drop(*CELL)
    )
    bodies = pieces.filter(F.col("piece") == F.col("clump"))
    date_spine = bodies.select(
        *body_cols, F.explode(map_dates(map_pixels)).alias("time_start")
    )
    counts = (
        observed_cells.unionByName(date_spine, allowMissingColumns=True)
        .groupBy(*body_cols, "time_start")
        .agg(
            F.count("land_class").alias("n_seen"), F.count_if(is_water).alias("n_water")
        )
    )
    return counts.select(
        cell_id_to_col("clump").alias("body_col"),
        cell_id_to_row("clump").alias("body_row"),
        "time_start",
        F.col("clump_size").alias("n_cells"),
        "n_seen",
        "n_water",
        cells_to_hectares("n_water").alias("water_ha"),
    )
