"""Shortest-path distance to water across classified pixels.

Each tile computes its shortest paths locally and emits candidates for the border of its core and for the halo
cells just outside it. A tile that receives a better candidate is recomputed. Each iteration stores only the
improved border cells and propagates distances by a whole tile. All paths are optimal once no halo candidate wins.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landloom.batches import Record, map_records, columns_ddl
from landloom.functions.classes import WATER
from landloom.functions.geometry import cell_id_to_col, cell_id_to_row
from landloom.operators.cells import pack_cell, unpack_cell
from landloom.operators.maps import PIXEL_KEY, select_classified_pixels
from landloom.operators.skew import MAX_BROADCAST_ROWS
from landloom.operators.tiling import (
    ABSENT,
    MAP_TILE_KEY,
    MAP_TILE_KEY_SCHEMA,
    TILE_KEY,
    Tiling,
)
from landloom.sources.storage import materialize

_UNREACHED = np.iinfo(np.int64).max
_BLOCKED = -1
_NO_WAY = -1
_PASSES_BETWEEN_MERGES = 16
_WALK = ("position", "steps", "water")


def distance_to_water(map_pixels: DataFrame, tile_side: int = 256) -> DataFrame:
    """Find each classified pixel's nearest water cell and its distance in steps across classified pixels.

    Ties between water cells are broken by lowest row, then lowest column.
    """
    tiling = Tiling(tile_side, margin=max(1, tile_side // 8))
    tiles = materialize(tiling.gather_classes(select_classified_pixels(map_pixels)))

    def compute_tile_distances(tile: Record) -> Iterator[Record]:
        window = tiling.class_window(tile)
        position = np.flatnonzero((window != ABSENT) & tiling.core_mask())
        if len(position):
            steps, water_ids = _compute_shortest_paths(tile, tiling, window, position)
            yield tile | {"position": position, "steps": steps, "water": water_ids}

    with_borders = tiles.join(
        _converge_tile_borders(tiles, tiling), list(MAP_TILE_KEY), "left"
    )
    distances = map_records(
        with_borders,
        compute_tile_distances,
        f"{MAP_TILE_KEY_SCHEMA}, {columns_ddl('array<bigint>', *_WALK)}",
    )
    is_reachable = F.col("steps") != _NO_WAY
    return tiling.scatter(distances, ["steps", "water"], kept=["time_start"]).select(
        *PIXEL_KEY,
        F.when(is_reachable, F.col("steps").cast("int")).alias("steps"),
        F.when(is_reachable, cell_id_to_col("water")).alias("water_col"),
        F.when(is_reachable, cell_id_to_row("water")).alias("water_row"),
    )


def _converge_tile_borders(tiles: DataFrame, tiling: Tiling) -> DataFrame:
    updates = [materialize(_select_best_candidates(_rim_claims(tiles, tiling)))]
    while True:
        known_paths = reduce(DataFrame.unionByName, updates)
        active_keys = (
            tiling.assign_home(unpack_cell(updates[-1].filter("offered")))
            .select(*MAP_TILE_KEY)
            .distinct()
        )
        n_active = active_keys.count()
        if not n_active:
            return _group_borders_by_tile(_select_best_candidates(known_paths), tiling)
        if len(updates) >= _PASSES_BETWEEN_MERGES:
            updates = [known_paths := materialize(_select_best_candidates(known_paths))]
        updates.append(
            materialize(
                _compute_distance_updates(
                    tiles, active_keys, n_active, known_paths, tiling
                )
            )
        )


def _compute_distance_updates(
    tiles: DataFrame,
    active_keys: DataFrame,
    n_active: int,
    known_paths: DataFrame,
    tiling: Tiling,
) -> DataFrame:
    """Recompute the active tiles and return candidates that improve the known paths in them or their neighbours."""

    def filter_by_tile(df: DataFrame, tile_keys: DataFrame) -> DataFrame:
        can_broadcast = 9 * n_active <= MAX_BROADCAST_ROWS
        return df.join(
            F.broadcast(tile_keys) if can_broadcast else tile_keys,
            list(MAP_TILE_KEY),
            "semi",
        )

    neighbourhood_keys = active_keys
    for axis in TILE_KEY:
        neighbourhood_keys = neighbourhood_keys.withColumn(
            axis, F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1))
        )
    keyed_paths = pack_cell(tiling.assign_home(unpack_cell(known_paths)))
    borders = _group_borders_by_tile(
        _select_best_candidates(
            filter_by_tile(keyed_paths, active_keys).select(known_paths.columns)
        ),
        tiling,
    )
    candidates = _rim_claims(
        filter_by_tile(tiles, active_keys).join(borders, list(MAP_TILE_KEY)), tiling
    ).withColumn("new", F.lit(True))
    existing = (
        filter_by_tile(keyed_paths, neighbourhood_keys)
        .select(known_paths.columns)
        .withColumn("new", F.lit(False))
    )
    return (
        _select_best_candidates(existing.unionByName(candidates))
        .filter("new")
        .drop("new")
    )


def _select_best_candidates(candidates: DataFrame) -> DataFrame:
    """Select the minimum candidate per date and cell, comparing the remaining columns in order.

    On a tie, a tile's own candidate takes precedence over one from a neighbouring tile.
    """
    best = F.min(F.struct(candidates.drop("time_start", "cell").columns))
    return (
        candidates.groupBy("time_start", "cell")
        .agg(best.alias("best"))
        .select("time_start", "cell", "best.*")
    )


def _rim_claims(tiles: DataFrame, tiling: Tiling) -> DataFrame:
    """Compute candidate paths for each tile's border cells and its one-cell halo, flagging the latter ``offered``."""
    centre_offsets = np.abs(2 * np.arange(tiling.window) + 1 - tiling.window)
    boundary_positions = np.flatnonzero(
        np.abs(np.maximum.outer(centre_offsets, centre_offsets) - tiling.side) == 1
    )

    def emit_candidates(tile: Record) -> Iterator[Record]:
        window = tiling.class_window(tile)
        if (window[tiling.core_mask()] != ABSENT).any():
            position = boundary_positions[window.take(boundary_positions) != ABSENT]
            steps, water_ids = _compute_shortest_paths(tile, tiling, window, position)
            is_halo = ~tiling.core_mask().take(position)
            arrays = {
                "cell": tiling.cell_ids(tile, position),
                "steps": steps,
                "water": water_ids,
                "offered": is_halo,
            }
            yield tile | {name: values[steps > 0] for name, values in arrays.items()}

    schema = f"time_start date, {columns_ddl('array<bigint>', 'cell', 'steps', 'water')}, offered array<boolean>"
    candidates = map_records(tiles, emit_candidates, schema)
    return candidates.select(
        "time_start", F.inline(F.arrays_zip("cell", "steps", "water", "offered"))
    )


def _group_borders_by_tile(border_paths: DataFrame, tiling: Tiling) -> DataFrame:
    cells = tiling.assign_home(unpack_cell(border_paths))
    path_structs = F.collect_list(F.struct(*_WALK))
    array_columns = (path_structs[name].alias(f"rim_{name}") for name in _WALK)
    return cells.groupBy(*MAP_TILE_KEY).agg(*array_columns)


def _compute_shortest_paths(
    tile: Record, tiling: Tiling, window: np.ndarray, position: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the step count and nearest water cell ID for each index in ``position``.

    The search is seeded from the water cells in the window and any known border paths. A path's cost is its step
    count times the number of water cells plus the rank of its own water cell, so comparing costs also breaks ties.
    """
    sources = np.flatnonzero(window == WATER)
    steps = np.zeros(len(sources), np.int64)
    water_ids = tiling.cell_ids(tile, sources)
    if tile.get("rim_position") is not None:
        border_paths = (tile["rim_position"], tile["rim_steps"], tile["rim_water"])
        sources, steps, water_ids = map(
            np.append, (sources, steps, water_ids), border_paths
        )
    if not len(sources):
        return np.full(len(position), _NO_WAY), np.full(len(position), _NO_WAY)
    unique_ids, ranks = np.unique(water_ids, return_inverse=True)
    costs = np.where(window == ABSENT, _BLOCKED, _UNREACHED)
    costs.put(sources, steps * len(unique_ids) + ranks)
    min_costs = _relax_costs(costs, step_cost=len(unique_ids)).take(position)
    return (
        np.where(min_costs == _UNREACHED, _NO_WAY, min_costs // len(unique_ids)),
        unique_ids[min_costs % len(unique_ids)],
    )


def _relax_costs(costs: np.ndarray, step_cost: int) -> np.ndarray:
    """Relax each cell's cost against its four neighbours, adding ``step_cost`` per step, until convergence."""
    padded = np.pad(costs, 1, constant_values=_BLOCKED)
    flat_costs = padded.ravel()
    offsets = np.array([[-1], [1], [-len(padded)], [len(padded)]])
    frontier = np.flatnonzero((flat_costs != _BLOCKED) & (flat_costs != _UNREACHED))
    last_update = np.zeros(flat_costs.size, np.int32)
    while len(frontier):
        targets = (frontier + offsets).ravel()
        new_costs = np.tile(flat_costs[frontier] + step_cost, len(offsets))
        improved = new_costs < flat_costs[targets]
        targets = targets[improved]
        update_ids = np.arange(np.count_nonzero(improved))
        np.minimum.at(flat_costs, targets, new_costs[improved])
        # Deduplicate the updated cells without the sort that np.unique would need.
        last_update[targets] = update_ids
        frontier = targets[last_update[targets] == update_ids]
    return padded[1:-1, 1:-1]
