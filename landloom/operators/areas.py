"""Point-in-polygon joins and zonal statistics for areas of interest."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landloom.functions.arithmetic import is_finite, alias_columns
from landloom.functions.bands import is_clear, ndvi
from landloom.functions.classes import (
    CLASS_COUNTS,
    CLASS_NAMES,
    count_by_class,
    map_class,
    total_count,
)
from landloom.functions.dates import month_start
from landloom.functions.geometry import (
    CELL,
    EARTH,
    EXPORT_REGION,
    Region,
    ray_crosses_edge,
    point_in_polygon,
    cells_to_hectares,
    ring_edges,
)
from landloom.operators.cells import per_cell
from landloom.operators.observations import SAMPLE_KEY
from landloom.operators.skew import (
    GroupOps,
    deduplicate_and_cluster,
    apply_per_group,
    target_rows_per_partition,
    sizing_sample_fraction,
)
from landloom.sources.storage import materialize

# The index has at most _STRIPS_PER_EDGE + 2 entries per edge, so this limit keeps it under 100 MB.
MAX_BROADCAST_EDGES = 100_000
_STRIPS_PER_EDGE = 8
_MIN_STRIP_DEGREES = 1e-9
_UNROLLED_EDGES = 4
# A scene's rows sort and compress best together, but fewer scenes per split would skew partition sizes.
_MIN_SCENES_PER_SPLIT = 4


def join_areas(
    points: DataFrame,
    areas: DataFrame,
    max_broadcast_edges: int = MAX_BROADCAST_EDGES,
    fraction: float = 1,
) -> DataFrame:
    """Join each row to every area that contains its ``lon`` and ``lat``, adding ``area_id``.

    Polygon edges are indexed by latitude strip. Each point is equi-joined to its strip and tested against
    only the few edges in it, regardless of the polygon's vertex count. The index is broadcast if it has at most
    ``max_broadcast_edges`` edges and shuffled otherwise, with skewed strips spread across many tasks.
    The bounding box of all areas is pushed down to the scan, even when sampling a ``fraction`` for an estimate.
    """
    edges = _area_edges(areas)
    low_lat = _clamp_latitude("edge.low_lat")
    high_lat = _clamp_latitude("edge.high_lat")
    west = F.min(F.least("edge.low_lon", "edge.high_lon"))
    east = F.max(F.greatest("edge.low_lon", "edge.high_lon"))
    bounds = (
        F.array(west, east),
        F.array(F.min("edge.low_lat"), F.max("edge.high_lat")),
    )
    n_edges, mean_lat_span, lon_range, lat_range = edges.agg(
        F.count("*"), F.avg(high_lat - low_lat), *bounds
    ).first()
    points = points.filter(
        F.col("lon").between(*lon_range) & F.col("lat").between(*lat_range)
    )
    if fraction < 1:
        points = points.sample(fraction, seed=0)
    strip_height = max((mean_lat_span or 0) / _STRIPS_PER_EDGE, _MIN_STRIP_DEGREES)
    edge_index = (
        edges.withColumn(
            "strip",
            F.explode(
                F.sequence(
                    F.floor(low_lat / strip_height), F.floor(high_lat / strip_height)
                )
            ),
        )
        .groupBy("strip", "area_id")
        .agg(
            west.alias("west"),
            east.alias("east"),
            F.collect_list("edge").alias("edges"),
        )
    )
    keyed_points = points.withColumn(
        "strip", F.floor(_clamp_latitude("lat") / strip_height)
    )
    if n_edges <= max_broadcast_edges:
        candidates = keyed_points.join(F.broadcast(edge_index), "strip")
    else:
        candidates = apply_per_group(
            keyed_points,
            ["strip"],
            lambda df, group_ops: group_ops.join_many(df, edge_index),
        )
    is_inside = (
        F.col("lon").between(F.col("west"), F.col("east")) & _inside_strip_edges()
    )
    return candidates.filter(is_inside).drop("strip", "west", "east", "edges")


def clip_observations(observations: DataFrame, areas: DataFrame) -> DataFrame:
    """Join observations to their containing areas, deduplicate, and cluster them for writing by ``area_id``.

    Large areas are split across tasks: by scene if scenes are small, and by row otherwise.
    """
    clipped = join_areas(observations, areas)
    sizes = materialize(_estimate_clipped_sizes(observations, areas))
    all_scenes_small = sizes.filter(
        F.col("largest_scene")
        > target_rows_per_partition(clipped) / _MIN_SCENES_PER_SPLIT
    ).isEmpty()
    return deduplicate_and_cluster(
        clipped,
        ["area_id"],
        sizes,
        deal_by=["scene_id"] if all_scenes_small else SAMPLE_KEY,
    )


def area_bounding_boxes(areas: DataFrame, grid: Region = EXPORT_REGION) -> DataFrame:
    """Compute each area's bounding box in grid cells: ``origin_col``, ``origin_row``, ``width`` and ``height``.

    Width and height are doubles because an outlier vertex could overflow an integer.
    """
    cells = (
        _valid_rings(areas).select("area_id", F.inline("ring")).withColumns(grid.cell())
    )
    origin = (
        F.min(axis).alias(name)
        for axis, name in zip(CELL, ("origin_col", "origin_row"))
    )
    sizes = (
        (F.max(axis) + 1.0 - F.min(axis)).alias(name)
        for axis, name in zip(CELL, ("width", "height"))
    )
    return cells.groupBy("area_id").agg(*origin, *sizes)


def _estimate_clipped_sizes(observations: DataFrame, areas: DataFrame) -> DataFrame:
    """Estimate each area's row count, largest scene size and maximum duplicate count from a small sample."""
    fraction = sizing_sample_fraction(observations)
    sample = join_areas(observations.select(*SAMPLE_KEY), areas, fraction=fraction)
    key_counts = sample.groupBy("area_id", *SAMPLE_KEY).agg(
        (F.count("*") / fraction).alias("copies")
    )
    scene_counts = key_counts.groupBy("area_id", "scene_id").agg(
        F.sum("copies").alias("n"), F.max("copies").alias("copies")
    )
    size_aggs = {
        "n_rows": F.sum("n"),
        "largest_scene": F.max("n"),
        "most_copies": F.max("copies"),
    }
    return scene_counts.groupBy("area_id").agg(*alias_columns(size_aggs))


def _inside_strip_edges() -> Column:
    """Build the point-in-polygon test. Most strips have few edges, so that case is unrolled to enable codegen."""
    edges = F.col("edges")
    crossings = (
        ray_crosses_edge(F.get(edges, i)).eqNullSafe(True)
        for i in range(_UNROLLED_EDGES)
    )
    return F.when(
        F.size(edges) <= _UNROLLED_EDGES, reduce(operator.ne, crossings)
    ).otherwise(point_in_polygon(edges))


def _valid_rings(areas: DataFrame) -> DataFrame:
    rings = areas.select("area_id", F.explode("rings").alias("ring"))
    return rings.filter(
        F.forall("ring", lambda vertex: is_finite(vertex.lon, vertex.lat))
    )


def _area_edges(areas: DataFrame) -> DataFrame:
    return _valid_rings(areas).select(
        "area_id", F.explode(ring_edges(F.col("ring"))).alias("edge")
    )


def _clamp_latitude(lat_col: str) -> Column:
    return F.least(F.greatest(lat_col, F.lit(EARTH.south)), F.lit(EARTH.north))


def summarize_clipped_scenes(clipped: DataFrame) -> DataFrame:
    """Compute counts and bounds per area and scene from deduplicated observations already joined to areas."""
    return clipped.groupBy("area_id", "scene_id").agg(
        F.count("*").alias("n_observations"),
        F.count_if(is_clear()).alias("n_clear"),
        F.min("lon").alias("min_lon"),
        F.max("lon").alias("max_lon"),
        F.min("lat").alias("min_lat"),
        F.max("lat").alias("max_lat"),
    )


def area_ndvi_series(samples: DataFrame, areas: DataFrame) -> DataFrame:
    """Compute monthly mean NDVI per area, weighting cells equally regardless of their observation count."""
    area_month_key = ("area_id", "month_start")

    def compute_cell_means(df: DataFrame, group_ops: GroupOps) -> DataFrame:
        by_cell = join_areas(group_ops.distinct(df), areas).groupBy(
            "cell", *area_month_key
        )
        return by_cell.agg(F.count("*").alias("n"), F.avg("ndvi").alias("ndvi"))

    ndvi_samples = samples.select(
        *CELL, *SAMPLE_KEY, month_start(), F.when(is_clear(), ndvi()).alias("ndvi")
    )
    cell_means = per_cell(ndvi_samples, compute_cell_means)
    series = cell_means.groupBy(*area_month_key).agg(
        F.sum("n").alias("n_observations"),
        F.count("ndvi").alias("n_cells"),
        F.avg("ndvi").alias("mean_ndvi"),
    )
    with_names = series.join(areas.select("area_id", "area_name"), "area_id")
    return with_names.select(
        *area_month_key, "area_name", "n_observations", "n_cells", "mean_ndvi"
    )


def class_hectares(
    map_pixels: DataFrame, areas: DataFrame, region: Region = EXPORT_REGION
) -> DataFrame:
    """Compute land cover per area and map. A pixel counts towards every area that contains its centre."""
    centres = map_pixels.withColumns(region.centre()).select(
        "time_start", "lon", "lat", map_class().alias("class")
    )
    return (
        join_areas(centres, areas)
        .groupBy("area_id", "time_start")
        .agg(
            *count_by_class("class"), F.count_if(F.isnull("class")).alias("n_unclassed")
        )
        .withColumns(
            {
                f"{name}_ha": cells_to_hectares(count)
                for name, count in zip(CLASS_NAMES, CLASS_COUNTS)
            }
        )
        .withColumn("veg_share", F.try_divide("n_veg", total_count()))
    )
