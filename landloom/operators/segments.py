"""Object-based classification: group spectrally similar cells into compact segments and classify each segment.

Segments are superpixels around a regular grid of seeds. Each step runs once and reads a fixed radius around
a cell, so a tile with a wide enough margin yields the same segments for its cells as the whole image would.
"""

import math
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landloom.batches import Record, map_records, columns_ddl
from landloom.functions.arithmetic import nan_as_null
from landloom.functions.bands import BANDS, has_all_bands
from landloom.model import Model, classify
from landloom.operators.clumps import label_connected_components
from landloom.operators.tiling import TILE_KEY_SCHEMA, Tiling

# A cell's result depends on the component it merges into, the other merge candidates for that component's fragments
# and the seeds around those. Each of these three dependencies spans three squares of the seed grid.
_MARGIN_SQUARES = 9
_SEGMENT_COLUMNS = ("segment_id", "n_cells", "prediction")


def classify_segments(
    composite: DataFrame,
    model: Model,
    spacing: int = 4,
    compactness: float = 0.03,
    min_cells: int = 3,
    seeds_per_tile_side: int = 64,
) -> DataFrame:
    """Assign each cell that has all bands to a segment, with the class and confidence of the segment's mean spectrum.

    Seeds are ``spacing`` cells apart. ``compactness`` is the spectral distance equivalent to a spatial
    distance of one spacing. Segments are 4-connected and identified by the ID of their first cell.
    A segment under ``min_cells`` merges into the most similar adjacent one of at least that size, if any.
    Results do not depend on the tile size.
    """
    tiling = Tiling(
        spacing * seeds_per_tile_side,
        spacing * (_MARGIN_SQUARES + math.ceil(2 * min_cells / spacing)),
    )

    def segment_tile(tile: Record) -> Iterator[Record]:
        order = np.argsort(tile["position"])
        position = tile["position"][order]
        spectra = np.stack([tile[band][order] for band in BANDS])
        in_core = tiling.core_mask().take(position)
        if not in_core.any():
            return
        label_grid = np.full((tiling.window, tiling.window), -1)
        label_grid.put(
            position,
            _find_nearest_seeds(
                position, spectra / compactness, tiling.window, spacing
            ),
        )
        label_grid.put(
            position,
            np.unique(
                label_connected_components(label_grid).take(position),
                return_inverse=True,
            )[1],
        )
        _merge_small_components(label_grid, position, spectra, min_cells)
        _, first_idx, labels, sizes = np.unique_all(label_grid.take(position))
        classes, probabilities = classify(
            model, _mean_by_group(spectra, labels, len(sizes))
        )
        segments = dict(
            zip(
                _SEGMENT_COLUMNS,
                (tiling.cell_ids(tile, position[first_idx]), sizes, classes),
            )
        )
        segments["confidence"] = probabilities.max(axis=0)
        yield tile | {"position": position[in_core]} | {
            name: values[labels[in_core]] for name, values in segments.items()
        }

    arrays_ddl = f"position array<int>, {columns_ddl('array<bigint>', *_SEGMENT_COLUMNS)}, confidence array<double>"
    tiles = tiling.gather(composite.filter(has_all_bands()), BANDS)
    segmented = map_records(tiles, segment_tile, f"{TILE_KEY_SCHEMA}, {arrays_ddl}")
    cells = tiling.scatter(segmented, [*_SEGMENT_COLUMNS, "confidence"])
    return cells.withColumn("confidence", nan_as_null(F.col("confidence")))


def _mean_by_group(
    values: np.ndarray, group_ids: np.ndarray, n_groups: int
) -> np.ndarray:
    """Return the per-group mean of each row of ``values``, or 0 for an empty group."""
    sizes = np.maximum(np.bincount(group_ids, minlength=n_groups), 1)
    return np.array([np.bincount(group_ids, row, n_groups) / sizes for row in values])


def _argmin_by_group(group_ids: np.ndarray, *sort_keys: np.ndarray) -> np.ndarray:
    """Return the index of each non-empty group's minimum element, comparing ``sort_keys`` lexicographically."""
    order = np.lexsort(sort_keys[::-1])
    return order[np.unique(group_ids[order], return_index=True)[1]]


def _find_nearest_seeds(
    position: np.ndarray, spectra: np.ndarray, window_size: int, spacing: int
) -> np.ndarray:
    """Return the grid square, own or adjacent, whose seed is nearest each cell by spectral and spatial distance.

    A seed lies at the middle of its square and takes the spectrum of the cell closest to the square's mean.
    Unlike the mean itself, this represents a real land cover even when a boundary crosses the square.
    """
    (square_rows, rows), (square_cols, cols) = (
        np.divmod(axis, spacing) for axis in np.divmod(position, window_size)
    )
    grid_width = window_size // spacing + 2
    square_ids = (square_rows + 1) * grid_width + square_cols + 1
    medoid_idx = _argmin_by_group(
        square_ids,
        (
            (
                spectra
                - _mean_by_group(spectra, square_ids, grid_width**2)[:, square_ids]
            )
            ** 2
        ).sum(axis=0),
    )
    seeds = np.full((len(spectra), grid_width**2), np.inf)
    seeds[:, square_ids[medoid_idx]] = spectra[:, medoid_idx]

    dy, dx = np.mgrid[-1:2, -1:2].reshape(2, -1, 1)
    candidates = square_ids + dy * grid_width + dx
    midpoint = (spacing - 1) / 2
    distances = (dy + (midpoint - rows) / spacing) ** 2 + (
        dx + (midpoint - cols) / spacing
    ) ** 2
    distances += sum(
        (seed_band.take(candidates) - cell_band) ** 2
        for seed_band, cell_band in zip(seeds, spectra)
    )
    return candidates[distances.argmin(axis=0), np.arange(len(square_ids))]


def _merge_small_components(
    label_grid: np.ndarray, position: np.ndarray, spectra: np.ndarray, min_cells: int
) -> None:
    """Merge each component under ``min_cells`` into the most similar adjacent one of at least that size, in place."""
    labels = label_grid.take(position)
    is_small = np.bincount(labels) < min_cells
    pairs = np.hstack(
        [
            [label_grid[:, :-1].ravel(), label_grid[:, 1:].ravel()],
            [label_grid[:-1].ravel(), label_grid[1:].ravel()],
        ]
    )
    pairs = pairs[:, pairs.min(axis=0) >= 0]
    pairs = np.hstack([pairs, pairs[::-1]])
    fragment, neighbour = pairs[:, is_small[pairs[0]] & ~is_small[pairs[1]]]
    means = _mean_by_group(spectra, labels, len(is_small))
    label_map = np.arange(len(is_small))
    best_idx = _argmin_by_group(
        fragment,
        ((means[:, fragment] - means[:, neighbour]) ** 2).sum(axis=0),
        neighbour,
    )
    label_map[fragment[best_idx]] = neighbour[best_idx]
    label_grid.put(position, label_map[labels])
