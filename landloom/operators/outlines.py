"""Vectorization of clumps into polygons.

Each tile traces its part of every boundary and serializes it as text. Most rings close within one tile; the
rest are emitted as open chains, and only those are sent back to Python to be joined end to end per clump.
The single task that builds a large polygon therefore handles its text and chain endpoints, never its pixels.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landloom.batches import Columns, Record, group_into_lists, list_lengths
from landloom.functions.geometry import cell_id_to_col, cell_id_to_row
from landloom.operators.clumps import LabelledTile, find_clumps
from landloom.operators.links import MAX_LINKS_PER_TASK
from landloom.operators.maps import select_classified_pixels
from landloom.operators.tiling import TILE_KEY, Tiling

# An edge heads east, south, west or north (0 to 3) with its cell on the right; row indices increase downwards.
# An edge chain stores its minimum vertex ID, the vertex and heading at each end, and all points except the last.
_RING = "least: bigint, begin: bigint, first_heading: bigint, points: string"
_CHAIN = f"{_RING}, end: bigint, last_heading: bigint, closed: boolean"
# Where a clump touches itself at a vertex, turning left keeps the two rings separate, as valid polygons require.
_LEFT_STRAIGHT_RIGHT = (3, 0, 1)


def vectorize(
    map_pixels: DataFrame, tile_side: int = 256, max_links: int = MAX_LINKS_PER_TASK
) -> DataFrame:
    """Return one row per clump with its size, perimeter and outline as a WKT polygon in grid units."""
    boundary_schema = f"perimeter bigint, chains array<struct<{_CHAIN}>>"
    pieces = find_clumps(
        select_classified_pixels(map_pixels),
        Tiling(tile_side, margin=1),
        _trace_boundaries,
        boundary_schema,
        max_links,
    )
    clumps = pieces.groupBy("time_start", "clump", "land_class", "clump_size").agg(
        F.sum("perimeter").alias("perimeter"),
        F.flatten(F.collect_list("chains")).alias("chains"),
    )
    return clumps.withColumn("outline", _to_wkt_polygon(F.col("chains"))).select(
        "time_start",
        cell_id_to_col("clump").alias("first_col"),
        cell_id_to_row("clump").alias("first_row"),
        F.col("land_class").alias("prediction"),
        F.col("clump_size").alias("n_cells"),
        "perimeter",
        "outline",
    )


def _trace_boundaries(labelled: LabelledTile) -> Columns:
    """Return each piece's perimeter and its boundary edges linked into chains."""
    tiling = labelled.tiling
    width = labelled.tiling.window
    cell, heading, next_edge = _link_boundary_edges(labelled)
    order, starts = _traverse_edge_chains(next_edge)
    ends = np.append(starts, len(order))[1:] - 1
    cell, heading = cell[order], heading[order]
    vertices = cell + np.array([0, 1, width + 1, width])[heading]
    end_vertices = vertices[ends] + np.array([1, width, -1, -width])[heading[ends]]

    is_turn = np.diff(heading, prepend=-1) != 0
    is_turn[starts] = True
    left, top = (labelled.tile[axis] * tiling.side - tiling.margin for axis in TILE_KEY)
    xs = [f"{left + i} " for i in range(width)]
    ys = [str(top + i) for i in range(width)]
    points = [
        xs[vertex % width] + ys[vertex // width]
        for vertex in vertices[is_turn].tolist()
    ]
    offsets = np.append(0, is_turn.cumsum()[ends]).tolist()
    vertex_ids = tiling.cell_ids(labelled.tile, vertices)
    chains = {
        "least": np.minimum.reduceat(vertex_ids, starts),
        "begin": vertex_ids[starts],
        "first_heading": heading[starts],
        "points": pa.array(
            [
                ", ".join(points[start:stop])
                for start, stop in zip(offsets, offsets[1:])
            ],
            pa.string(),
        ),
        "end": tiling.cell_ids(labelled.tile, end_vertices),
        "last_heading": heading[ends],
        "closed": next_edge[order[ends]] == order[starts],
    }
    piece_ids = labelled.pieces.take(cell)
    return {
        "perimeter": np.bincount(piece_ids, minlength=labelled.n_pieces),
        "chains": group_into_lists(
            piece_ids[starts],
            pa.record_batch(chains).to_struct_array(),
            labelled.n_pieces,
        ),
    }


def _link_boundary_edges(
    labelled: LabelledTile,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the cell, heading and successor index of every boundary edge.

    The index is -1 where it cannot be resolved within the tile: at the tile border, and at a vertex shared
    with another piece of the same class, which may or may not belong to the same clump.
    """
    classes = labelled.classes.ravel()
    pieces = labelled.pieces.ravel()
    width = labelled.tiling.window
    forward_offsets = np.array([1, width, -1, -width])
    left_offsets = np.roll(forward_offsets, 1)
    is_boundary = np.stack(
        [
            (pieces >= 0) & (classes != np.roll(classes, -offset))
            for offset in left_offsets
        ],
        axis=1,
    )
    edges = np.flatnonzero(is_boundary)
    cell, heading = np.divmod(edges, 4)
    ahead = cell + forward_offsets[heading]
    diagonal = ahead + left_offsets[heading]
    conditions = [
        classes[diagonal] == classes[cell],
        classes[ahead] == classes[cell],
        True,
    ]
    next_cell = np.select(conditions, [diagonal, ahead, cell])
    next_heading = (heading + np.select(conditions, _LEFT_STRAIGHT_RIGHT)) % 4
    next_edge = np.searchsorted(edges, next_cell * 4 + next_heading)
    return cell, heading, np.where(pieces[next_cell] == pieces[cell], next_edge, -1)


def _traverse_edge_chains(next_edge: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the edge indices in traversal order, open chains first, and the start offset of each chain."""
    n_edges = len(next_edge)
    heads = np.flatnonzero(
        np.bincount(next_edge[next_edge >= 0], minlength=n_edges) == 0
    )
    successors = next_edge.tolist()
    unvisited = [True] * n_edges + [False]
    order = []
    starts = []
    for edge in (*heads.tolist(), *range(n_edges)):
        if unvisited[edge]:
            starts.append(len(order))
        while unvisited[edge]:
            unvisited[edge] = False
            order.append(edge)
            edge = successors[edge]
    return np.array(order, np.int64), np.array(starts, np.int64)


def _to_wkt_polygon(chains: Column) -> Column:
    """Format a clump's chains as a WKT polygon. The exterior ring has the minimum vertex ID, so it sorts first."""

    @F.arrow_udf(f"array<struct<{_RING}>>")
    def close_rings(open_chains: pa.Array) -> pa.Array:
        rings = [[]] * len(open_chains)
        for clump in np.flatnonzero(list_lengths(open_chains)):
            rings[clump] = list(_join_chains(open_chains[clump].as_py()))
        return pa.array(
            rings, pa.list_(pa.struct(open_chains.type.value_type.fields[:4]))
        )

    def format_ring(ring: Column) -> Column:
        return F.format_string(
            "(%s, %s)", ring.points, F.substring_index(ring.points, ",", 1)
        )

    closed = F.transform(
        F.filter(chains, lambda c: c.closed),
        lambda c: c.dropFields("end", "last_heading", "closed"),
    )
    rings = F.sort_array(
        F.concat(closed, close_rings(F.filter(chains, lambda chain: ~chain.closed)))
    )
    return F.concat(
        F.lit("POLYGON ("),
        F.array_join(F.transform(rings, format_ring), ", "),
        F.lit(")"),
    )


def _join_chains(chains: list[Record]) -> Iterator[Record]:
    """Join a clump's open chains into rings, each starting with the chain that has its minimum vertex ID."""
    by_start = {(chain["begin"], chain["first_heading"]): chain for chain in chains}
    for first_chain in sorted(
        chains,
        key=lambda chain: (chain["least"], chain["begin"], chain["first_heading"]),
    ):
        chain, points = first_chain, []
        while "points" in chain:
            points.append(chain.pop("points"))
            candidates = (
                (chain["end"], (chain["last_heading"] + turn) % 4)
                for turn in _LEFT_STRAIGHT_RIGHT
            )
            chain = next(by_start[start] for start in candidates if start in by_start)
        if points:
            yield first_chain | {"points": ", ".join(points)}
