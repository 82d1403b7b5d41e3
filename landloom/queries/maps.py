"""Queries on the published maps: statistics, change detection, post-processing and vectorization."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from landloom.functions.bands import is_scorable
from landloom.operators import areas, clumps, distance, maps, neighbourhoods, outlines
from landloom.operators.scoring import score_pixels
from landloom.queries import sql_terms as t
from landloom.queries.inputs import (
    RUN_DATE,
    load_deployed_model,
    build_yearly_composite,
)
from landloom.sources.storage import new_scratch_path
from landloom.sources.tables import rebalance_by, read_table, write_table

_CLASS_COUNTS = (
    "count(*) FILTER (class = 0) AS n_bare, count(*) FILTER (class = 1) AS n_veg, "
    "count(*) FILTER (class = 2) AS n_water"
)


def _read_map_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "map_pixels")


def class_hectares_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hectares per land cover class for each area of interest and map."""
    return areas.class_hectares(
        _read_map_pixels(spark, data_dir), read_table(spark, data_dir, "export_areas")
    )


CLASS_HECTARES_BY_AREA_SQL = f"""
SELECT area_id, time_start, {_CLASS_COUNTS}, count(*) - count(class) AS n_unclassed, n_bare * 0.09e0 AS bare_ha,
       n_veg * 0.09e0 AS veg_ha, n_water * 0.09e0 AS water_ha, n_veg / nullif(count(class), 0) AS veg_share
FROM {t.join_containing_areas(f"(SELECT *, {t.CENTRE_LON} AS lon, {t.CENTRE_LAT} AS lat FROM {t.PIXELS})")}
GROUP BY area_id, time_start"""


def land_cover_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the area of each class-to-class transition between consecutive maps."""
    return maps.count_class_transitions(_read_map_pixels(spark, data_dir))


LAND_COVER_TRANSITIONS_SQL = f"""
SELECT from_date, a.class AS from_class, b.class AS to_class, to_date, count(*) AS n_cells,
       count(*) * 0.09e0 AS hectares, count(*) / sum(count(*)) OVER (PARTITION BY from_date, a.class) AS share
FROM (SELECT time_start AS from_date, lead(time_start) OVER (ORDER BY time_start) AS to_date
      FROM (SELECT DISTINCT time_start FROM map_pixels))
JOIN {t.CLASSIFIED_PIXELS} a ON a.time_start = from_date
JOIN {t.CLASSIFIED_PIXELS} b ON b.time_start = to_date AND a.grid_col = b.grid_col AND a.grid_row = b.grid_row
GROUP BY from_date, to_date, a.class, b.class"""


def lasting_class_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cells and dates of persistent land cover changes, ignoring classes that last for only one map."""
    return maps.find_persistent_changes(_read_map_pixels(spark, data_dir))


LASTING_CLASS_CHANGES_SQL = f"""
SELECT grid_col, grid_row, min(time_start) AS changed_on, lag(max(time_start)) OVER spells AS last_before,
       lag(class) OVER spells AS from_class, class AS to_class, count(*)::INT AS n_maps
FROM (SELECT *, row_number() OVER ({t.PARTITION_BY_CELL} ORDER BY time_start)
                - row_number() OVER ({t.PARTITION_BY_CELL}, class ORDER BY time_start) AS spell FROM {t.CLASSIFIED_PIXELS})
GROUP BY grid_col, grid_row, class, spell HAVING count(*) > 1
WINDOW spells AS ({t.PARTITION_BY_CELL} ORDER BY min(time_start)) QUALIFY from_class != to_class"""


def majority_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove speckle with a 3x3 majority filter and write the smoothed maps."""
    smoothed = neighbourhoods.majority_filter(_read_map_pixels(spark, data_dir))
    return write_table(
        smoothed, new_scratch_path(spark, "majority"), "maps", ["time_start"]
    )


MAJORITY_FILTER_SQL = f"""
WITH votes AS (
    SELECT time_start, grid_col + d % 3 - 1 AS grid_col, grid_row + d // 3 - 1 AS grid_row, {_CLASS_COUNTS}
    FROM (SELECT *, unnest(range(9)) AS d FROM {t.CLASSIFIED_PIXELS}) GROUP BY ALL)
SELECT time_start, grid_col, grid_row, class AS old_class,
       CASE WHEN [n_bare, n_veg, n_water][class + 1] = greatest(n_bare, n_veg, n_water) THEN class
            ELSE {t.argmax_class("n_bare", "n_veg", "n_water")} END AS new_class,
       (n_bare + n_veg + n_water)::INT AS n_voters
FROM {t.CLASSIFIED_PIXELS} JOIN votes USING (time_start, grid_col, grid_row)"""


def build_overview_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write eight downsampled overview levels for each map."""
    overviews = rebalance_by(
        maps.overview_pyramid(_read_map_pixels(spark, data_dir)), "time_start", "level"
    )
    return write_table(
        overviews,
        new_scratch_path(spark, "pyramid"),
        "overviews",
        ["time_start", "level"],
    )


BUILD_OVERVIEW_PYRAMID_SQL = f"""
SELECT * EXCLUDE (n_bare, n_veg, n_water), {t.argmax_class("n_bare", "n_veg", "n_water")} AS mode_class
FROM (SELECT time_start, level::INT AS level, floor(grid_col / 2 ** level)::BIGINT AS block_col,
             floor(grid_row / 2 ** level)::BIGINT AS block_row, count(*) AS n_pixels, avg(bare_prob) AS bare_prob,
             avg(veg_prob) AS veg_prob, avg(water_prob) AS water_prob, {_CLASS_COUNTS}
      FROM (SELECT *, unnest(range(1, 9)) AS level FROM {t.CLASSIFIED_PIXELS}) GROUP BY ALL)"""


def latest_map_mosaic(
    spark: SparkSession, data_dir: str, as_of: date = date(2022, 6, 30)
) -> DataFrame:
    """Return each cell's latest valid prediction on or before ``as_of``."""
    return maps.mosaic_as_of(_read_map_pixels(spark, data_dir), as_of)


LATEST_MAP_MOSAIC_SQL = f"""
SELECT grid_col, grid_row, time_start, class::BIGINT AS prediction, bare_prob, veg_prob, water_prob,
       (DATE '2022-06-30' - time_start)::INT AS age_days
FROM {t.CLASSIFIED_PIXELS} WHERE age_days >= 0 QUALIFY row_number() OVER ({t.PARTITION_BY_CELL} ORDER BY time_start DESC) = 1"""


def preview_map_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the run year's map with the latest published classes, as a check before publishing."""
    new_map = score_pixels(
        build_yearly_composite(spark, data_dir).filter(is_scorable()),
        load_deployed_model(spark, data_dir),
    )
    return maps.changes_since_published(
        new_map, _read_map_pixels(spark, data_dir), RUN_DATE
    )


PREVIEW_MAP_CHANGES_SQL = f"""
SELECT published_class, prediction AS new_class, count(*) AS n_cells, avg(list_max(p)) AS mean_confidence,
       count(*) / sum(count(*)) OVER (PARTITION BY published_class) AS share
FROM {t.with_predictions(t.COMPOSITE)}
LEFT JOIN (SELECT grid_col, grid_row, arg_max(class, time_start)::BIGINT AS published_class FROM {t.CLASSIFIED_PIXELS}
           WHERE time_start <= '2025-01-01' GROUP BY ALL) USING (grid_col, grid_row)
WHERE p IS NOT NULL GROUP BY published_class, prediction"""


def least_confident_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 pixels per map and class with the smallest margin between the top two probabilities."""
    return maps.select_least_confident(_read_map_pixels(spark, data_dir))


LEAST_CONFIDENT_PIXELS_SQL = f"""
SELECT time_start, class::BIGINT AS prediction,
       (row_number() OVER (PARTITION BY time_start, class ORDER BY margin, grid_row, grid_col))::INT AS place,
       grid_col, grid_row, margin, ranked[2].code AS runner_up
FROM (SELECT *, list_sort([{{minus: -bare_prob, code: 0}}, {{minus: -veg_prob, code: 1}},
                           {{minus: -water_prob, code: 2}}]) AS ranked,
             ranked[2].minus::DOUBLE - ranked[1].minus AS margin
      FROM {t.CLASSIFIED_PIXELS})
QUALIFY place <= 100"""


def draw_survey_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic stratified sample of 50 pixels per map and class, with weights, for field validation."""
    return maps.stratified_sample(_read_map_pixels(spark, data_dir))


DRAW_SURVEY_SAMPLE_SQL = f"""
SELECT time_start, grid_col, grid_row, class::BIGINT AS prediction, {t.CENTRE_LON} AS lon, {t.CENTRE_LAT} AS lat,
       count(*) OVER stratum / least(count(*) OVER stratum, 50) AS weight
FROM {t.CLASSIFIED_PIXELS} WINDOW stratum AS (PARTITION BY time_start, class)
QUALIFY row_number() OVER (
    stratum ORDER BY md5(concat_ws(',', time_start, grid_col, grid_row)), grid_row, grid_col) <= 50"""


def track_water_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify connected water bodies across all maps and track the area of each over time."""
    return clumps.track_water_bodies(_read_map_pixels(spark, data_dir))


def sieve_small_clumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each connected component under half a hectare into its largest neighbour and write the maps."""
    return write_table(
        clumps.sieve(_read_map_pixels(spark, data_dir)),
        new_scratch_path(spark, "sieve"),
        "maps",
        ["time_start"],
    )


def vectorize_land_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the maps to WKT polygons, one per connected component of a class."""
    return outlines.vectorize(_read_map_pixels(spark, data_dir))


def distance_to_water(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pixel's distance to the nearest water, in grid steps through mapped cells."""
    return distance.distance_to_water(_read_map_pixels(spark, data_dir))


def fill_map_holes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute classes for cloud gaps by propagating the neighbouring classes inward."""
    return neighbourhoods.fill_holes(_read_map_pixels(spark, data_dir))
