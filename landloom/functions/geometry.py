"""Regions, their export grids, and point-in-polygon tests."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

CELL = ("grid_col", "grid_row")
CELL_SCHEMA = "grid_col bigint, grid_row bigint"
# Side length in degrees and nominal area of a 30 m cell.
CELL_DEGREES = 0.0002695
CELL_HECTARES = 0.09

# Cell ids sort in row-major order. At 30 m resolution, a global grid needs 22 of these bits per axis.
AXIS_BITS = 30
AXIS_CENTRE = 1 << (AXIS_BITS - 1)

_MIN_CELL_DEGREES = 360 / AXIS_CENTRE
_EDGE_FIELDS = ("low_lat", "low_lon", "high_lat", "high_lon")


def cells_to_hectares(count_col: str) -> Column:
    """Convert a cell count to an area in hectares."""
    return F.col(count_col) * CELL_HECTARES


def cell_id() -> Column:
    """Encode ``grid_row`` and ``grid_col`` as a cell id."""
    return F.shiftleft("grid_row", AXIS_BITS) + F.col("grid_col") + AXIS_CENTRE


def cell_id_to_col(cell_id_col: str) -> Column:
    """Extract ``grid_col`` from a cell id."""
    return F.pmod(cell_id_col, 1 << AXIS_BITS) - AXIS_CENTRE


def cell_id_to_row(cell_id_col: str) -> Column:
    """Extract ``grid_row`` from a cell id."""
    return F.shiftright(cell_id_col, AXIS_BITS)


def grid_block(block_size: int = 2048) -> Column:
    """Return the key of the square block containing the row's cell; tables keyed by cell are rewritten per block."""
    return F.concat_ws(
        "_", *(F.floor(F.col(axis) / block_size).cast("string") for axis in CELL)
    )


def ring_edges(ring: Column) -> Column:
    """Return the edges of a ring of ``(lon, lat)`` vertices, each oriented from south to north.

    Ordering the endpoints by latitude makes results independent of winding order. Horizontal edges are
    dropped because a horizontal ray never crosses them.
    """

    def build_edge(vertex: Column, index: Column) -> Column:
        next_vertex = ring[(index + 1) % F.size(ring)]
        upward = vertex.lat < next_vertex.lat
        low = F.when(upward, vertex).otherwise(next_vertex)
        high = F.when(upward, next_vertex).otherwise(vertex)
        coords = (low.lat, low.lon, high.lat, high.lon)
        return F.struct(
            *(value.alias(name) for name, value in zip(_EDGE_FIELDS, coords))
        )

    return F.filter(
        F.transform(ring, build_edge), lambda edge: edge.low_lat < edge.high_lat
    )


def ray_crosses_edge(edge: Column) -> Column:
    """True if a ray cast east from the row's ``lon`` and ``lat`` crosses the edge; null for a null edge."""
    lat = F.col("lat")
    low_lat = edge.low_lat
    low_lon = edge.low_lon
    high_lat = edge.high_lat
    crossing_lon = low_lon + (lat - low_lat) * (edge.high_lon - low_lon) / (
        high_lat - low_lat
    )
    return (low_lat <= lat) & (lat < high_lat) & (crossing_lon > F.col("lon"))


def point_in_polygon(edges: Column) -> Column:
    """True if a ray cast east from the row's ``lon`` and ``lat`` crosses an odd number of edges (even-odd rule)."""
    return F.aggregate(
        edges, F.lit(False), lambda inside, edge: inside != ray_crosses_edge(edge)
    )


@dataclass(frozen=True)
class Region:
    """An inclusive bounding box in degrees, optionally clipped to a polygon inside it.

    The grid origin is the north-west corner; columns increase eastward and rows increase southward.
    """

    west: float
    south: float
    east: float
    north: float
    cell_size: float = CELL_DEGREES
    outline: tuple[tuple[float, float], ...] = ()

    def __post_init__(self) -> None:
        values = (self.west, self.south, self.east, self.north, self.cell_size)
        bounds_ordered = self.west <= self.east and self.south <= self.north
        if not (
            all(map(math.isfinite, values))
            and bounds_ordered
            and self.cell_size > _MIN_CELL_DEGREES
        ):
            raise ValueError(f"not a region: {self}")

    @classmethod
    def from_polygon(
        cls, vertices: Sequence[Sequence[float]], cell_size: float = CELL_DEGREES
    ) -> "Region":
        """Create a region from a ring of ``(lon, lat)`` vertices."""
        outline = tuple((float(lon), float(lat)) for lon, lat in vertices)
        lons, lats = zip(*outline)
        return cls(min(lons), min(lats), max(lons), max(lats), cell_size, outline)

    @property
    def width(self) -> int:
        """The number of grid columns."""
        return math.floor((self.east - self.west) / self.cell_size) + 1

    @property
    def height(self) -> int:
        """The number of grid rows."""
        return math.floor((self.north - self.south) / self.cell_size) + 1

    def contains(self) -> Column:
        """Build a predicate on ``lon`` and ``lat`` whose bounding box is pushed down to the Parquet scan."""
        in_bbox = F.col("lon").between(self.west, self.east) & F.col("lat").between(
            self.south, self.north
        )
        return in_bbox & point_in_polygon(self._edges()) if self.outline else in_bbox

    def cell(self) -> dict[str, Column]:
        """Compute ``grid_col`` and ``grid_row`` from the row's ``lon`` and ``lat``."""
        return {
            "grid_col": F.floor((F.col("lon") - self.west) / self.cell_size),
            "grid_row": F.floor((self.north - F.col("lat")) / self.cell_size),
        }

    def centre(self) -> dict[str, Column]:
        """Compute ``lon`` and ``lat`` for the centre of the row's cell."""
        return {
            "lon": self.west + (F.col("grid_col") + 0.5) * self.cell_size,
            "lat": self.north - (F.col("grid_row") + 0.5) * self.cell_size,
        }

    def _edges(self) -> Column:
        """Return the outline's edges as a literal in the format of :func:`ring_edges`."""
        vertices = [(lat, lon) for lon, lat in self.outline]
        edges = [
            (*min(endpoints), *max(endpoints))
            for endpoints in zip(vertices, vertices[1:] + vertices[:1])
        ]
        return F.arrays_zip(
            *(
                F.lit(list(values)).alias(name)
                for name, values in zip(_EDGE_FIELDS, zip(*edges))
            )
        )


EARTH = Region(west=-180.0, south=-90.0, east=180.0, north=90.0)
# The bounding box mapped by the yearly run.
EXPORT_REGION = Region(
    west=-122.6465380286344,
    south=37.24966450365536,
    east=-119.4605028723844,
    north=39.04658449307978,
)
