"""Queries that load, mask, resample, clip and summarise the scene collection."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from landloom.functions.dates import trailing_year
from landloom.operators import areas, observations, sketches
from landloom.plans import ingest
from landloom.queries import sql_terms as t
from landloom.queries.inputs import read_samples
from landloom.sources.storage import new_scratch_path
from landloom.sources.tables import read_table, write_table


def ingest_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw samples into a date-partitioned collection and count the duplicate, quarantined and stored rows."""
    raw_df = read_table(
        spark, data_dir, "observations", required=observations.REQUIRED_COLUMNS
    )
    return ingest.ingest(raw_df, new_scratch_path(spark, "ingest"))


INGEST_OBSERVATIONS_SQL = f"""
SELECT acquired, sum(n)::BIGINT AS n_read, sum(n - 1)::BIGINT AS n_repeats, count(*) FILTER (bad) AS n_quarantined,
       count(*) FILTER (NOT bad) AS n_stored, count(DISTINCT scene_id) FILTER (NOT bad) AS n_scenes
FROM (SELECT *, count(*) AS n, pixel_qa IS NULL OR ({t.format_per_band("{b} IS NULL", " AND ")})
                 OR NOT (abs(lon) <= 180 AND abs(lat) <= 90) AS bad
      FROM observations GROUP BY ALL)
GROUP BY acquired"""


def mask_and_scale(
    spark: SparkSession, data_dir: str, run_date: date = date(2024, 2, 29)
) -> DataFrame:
    """Mask clouds and shadows and scale bands to reflectance for observations in the year before ``run_date``."""
    return observations.mask_and_scale(
        read_table(spark, data_dir, "observations"), trailing_year(run_date)
    )


MASK_AND_SCALE_SQL = f"""
SELECT DISTINCT scene_id, lon, lat, acquired, {t.IS_CLEAR} AS is_clear,
       {t.format_per_band("CASE WHEN is_clear THEN {b} / 1e4 END AS {b}")}
FROM observations WHERE acquired >= '2023-02-28' AND acquired < '2024-02-29'"""


def clip_to_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the observations clipped to each area of interest, and summarise them by area and scene."""
    observations_df = read_table(spark, data_dir, "observations")
    areas_df = read_table(spark, data_dir, "export_areas")
    clipped_df = areas.clip_observations(observations_df, areas_df)
    stored_df = write_table(
        clipped_df, new_scratch_path(spark, "clip"), "observations", ["area_id"]
    )
    return areas.summarize_clipped_scenes(stored_df)


CLIP_TO_AREAS_SQL = f"""
SELECT area_id, scene_id, count(*) AS n_observations, count(*) FILTER ({t.IS_CLEAR}) AS n_clear,
       min(lon) AS min_lon, max(lon) AS max_lon, min(lat) AS min_lat, max(lat) AS max_lat
FROM {t.join_containing_areas("(SELECT DISTINCT * FROM observations)")} GROUP BY ALL"""


def snap_to_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each scene to the 30 m export grid, using the sample nearest to each cell's centre."""
    return observations.snap_to_grid(read_table(spark, data_dir, "observations"))


SNAP_TO_GRID_SQL = f"""
SELECT scene_id, grid_col, grid_row, count(*) OVER (PARTITION BY scene_id, grid_col, grid_row) AS n_samples,
       lon, lat, pixel_qa, {t.format_per_band("{b}")}
FROM (SELECT DISTINCT *, {t.CELL_COORDS} FROM observations WHERE abs(lon) <= 180 AND abs(lat) <= 90)
QUALIFY row_number() OVER (PARTITION BY scene_id, grid_col, grid_row
                           ORDER BY pow(lon - {t.CENTRE_LON}, 2) + pow(lat - {t.CENTRE_LAT}, 2), lon, lat) = 1"""


def scene_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each scene's cloud, shadow and usable observation counts, and its arrival delay."""
    return observations.summarise_scene_quality(
        read_table(spark, data_dir, "observations")
    )


SCENE_QUALITY_REPORT_SQL = f"""
SELECT scene_id, min(acquired) AS acquired, count(*) AS n_observations,
       count(*) FILTER (pixel_qa & 32 > 0) AS n_cloud, count(*) FILTER (pixel_qa & 8 > 0) AS n_shadow,
       count(*) FILTER (pixel_qa IS NULL) AS n_unknown, count(*) FILTER ({t.IS_CLEAR}) AS n_clear,
       count(*) FILTER ({t.IS_CLEAR} AND {t.HAS_ALL_BANDS}) AS n_complete, n_clear / n_observations AS clear_share,
       (max({t.ARRIVAL_DAY}) - min(acquired))::INT AS delay_days
FROM (SELECT DISTINCT * FROM observations) GROUP BY scene_id"""


def widen_cloud_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clear observations that would be masked by dilating each scene's cloud mask by one cell."""
    return observations.widen_cloud_mask(read_samples(spark, data_dir))


WIDEN_CLOUD_MASK_SQL = f"""
SELECT s.scene_id, lon, lat, s.grid_col, s.grid_row, count(*)::INT AS n_cloudy_cells
FROM {t.SAMPLES} s JOIN (SELECT DISTINCT scene_id, grid_col, grid_row FROM {t.SAMPLES} WHERE pixel_qa & 40 > 0) c
  ON s.scene_id = c.scene_id AND abs(s.grid_col - c.grid_col) <= 1 AND abs(s.grid_row - c.grid_row) <= 1
WHERE clear GROUP BY ALL"""


def find_missed_clouds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find observations flagged as clear whose blue band is far above the cell's median."""
    return observations.detect_missed_clouds(read_samples(spark, data_dir))


FIND_MISSED_CLOUDS_SQL = f"""
SELECT scene_id, lon, lat, acquired, b2, median_b2, median(abs(b2 - median_b2)) OVER ({t.PARTITION_BY_CELL}) AS mad_b2
FROM (SELECT *, median(b2::DOUBLE) OVER ({t.PARTITION_BY_CELL}) AS median_b2 FROM {t.SAMPLES} WHERE clear AND b2 IS NOT NULL)
QUALIFY count(*) OVER ({t.PARTITION_BY_CELL}) >= 5 AND b2 - median_b2 > 5 * greatest(mad_b2, 50)"""


def area_ndvi_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly mean NDVI for each area of interest."""
    return areas.area_ndvi_series(
        read_samples(spark, data_dir), read_table(spark, data_dir, "export_areas")
    )


AREA_NDVI_SERIES_SQL = f"""
SELECT area_id, month_start, area_name, sum(n)::BIGINT AS n_observations, count(ndvi) AS n_cells, avg(ndvi) AS mean_ndvi
FROM (SELECT area_id, {t.MONTH} AS month_start, grid_col, grid_row, count(*) AS n, avg({t.NDVI}) FILTER (clear) AS ndvi
      FROM {t.join_containing_areas(t.SAMPLES)} GROUP BY ALL)
JOIN export_areas USING (area_id) GROUP BY ALL"""


def approx_band_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each band's monthly 2%, 50% and 98% reflectance quantiles for contrast stretching and sensor checks."""
    return sketches.estimate_band_quantiles(read_table(spark, data_dir, "observations"))


def approx_clear_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct cells with a clear observation in each month and its trailing year."""
    return sketches.estimate_clear_coverage(read_samples(spark, data_dir))
