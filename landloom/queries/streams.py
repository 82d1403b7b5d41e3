"""Queries that run a streaming job over all available input and return its output table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from landloom.queries import sql_terms as t
from landloom.queries.inputs import load_deployed_model
from landloom.sources.storage import new_scratch_path
from landloom.sources.tables import read_table, stream_table
from landloom.streaming.imagery import (
    IngestMonitor,
    LatestLandCover,
    MonthlyComposites,
    VegetationLossAlerts,
)
from landloom.streaming.runs import PatchAssembler, RunTracker


def stream_assemble_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buffer streaming pixel scores and emit each patch once it is complete."""
    job = PatchAssembler(spark, new_scratch_path(spark, "assembly"))
    scores = stream_table(spark, data_dir, "pixel_scores")
    job.start(scores, read_table(spark, data_dir, "run_files")).awaitTermination()
    return job.completed()


STREAM_ASSEMBLE_PATCHES_SQL = f"""
SELECT run_folder, shard, end_offset, list(prediction ORDER BY idx) AS prediction,
       (count(*) FILTER (status = 'blank'))::INT AS n_blank, max(scored_at) AS completed_at
FROM {t.WELL_FORMED_SCORES} JOIN {t.LAYOUTS} USING (run_folder) WHERE idx < patch_size ** 2
GROUP BY run_folder, shard, end_offset, patch_size HAVING count(*) = patch_size ** 2"""


def stream_run_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each run's stage as new objects arrive, so downstream steps do not need to poll."""
    job = RunTracker(spark, new_scratch_path(spark, "readiness"))
    job.start(stream_table(spark, data_dir, "run_files")).awaitTermination()
    return job.status.read()


STREAM_RUN_READINESS_SQL = f"""
SELECT run_folder, count(DISTINCT shard) FILTER (exported) AS n_shards,
       count(DISTINCT shard) FILTER (exported AND scored) AS n_scored,
       CASE WHEN NOT bool_or(kind = 'json') OR n_shards = 0 THEN 'exporting'
            WHEN n_scored < n_shards THEN 'scoring' ELSE 'ready' END AS stage, max(created_at) AS last_change
FROM (SELECT *, kind = 'input_shard' AND shard != '' AS exported,
             bool_or(kind = 'output_shard' AND size_bytes > 0) OVER (PARTITION BY run_folder, shard) AS scored
      FROM {t.OBJECTS} WHERE kind != 'stray')
GROUP BY run_folder"""


def stream_latest_land_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a land cover map that classifies each cell from its latest clear observation."""
    job = LatestLandCover(spark, new_scratch_path(spark, "latest"))
    job.start(
        stream_table(spark, data_dir, "observations"),
        load_deployed_model(spark, data_dir),
    ).awaitTermination()
    return job.current()


_NEWEST_SAMPLES = f"""(
    SELECT * REPLACE ({t.SCALED_BANDS}), {t.NDVI} AS ndvi FROM {t.SAMPLES} WHERE clear AND {t.IS_SCORABLE}
    QUALIFY row_number() OVER ({t.PARTITION_BY_CELL} ORDER BY acquired DESC, scene_id DESC, lon, lat) = 1)"""
STREAM_LATEST_LAND_COVER_SQL = f"""
SELECT grid_col, grid_row, scene_id, acquired, ndvi, prediction, list_max(p) AS confidence
FROM {t.with_predictions(_NEWEST_SAMPLES)}"""


def stream_ingest_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain weekly ingestion metrics per tile: volume, duplicates, cloud cover and late arrivals."""
    job = IngestMonitor(spark, new_scratch_path(spark, "monitor"))
    job.start(stream_table(spark, data_dir, "observations")).awaitTermination()
    return job.weekly.read()


STREAM_INGEST_MONITOR_SQL = f"""
SELECT tile_id, date_trunc('week', {t.ARRIVAL_DAY})::DATE AS week_start, sum(n)::BIGINT AS n_rows,
       count(*) AS n_distinct, count(*) FILTER ({t.IS_CLEAR}) AS n_clear,
       count(*) FILTER ({t.ARRIVAL_DAY} - acquired > 30) AS n_late
FROM (SELECT *, count(*) AS n FROM observations GROUP BY ALL) GROUP BY ALL"""


def stream_monthly_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain monthly median composites; samples arriving after the grace period are excluded and counted as late."""
    job = MonthlyComposites(spark, new_scratch_path(spark, "monthly"))
    job.start(stream_table(spark, data_dir, "observations")).awaitTermination()
    return job.composites.read()


STREAM_MONTHLY_COMPOSITE_SQL = f"""
SELECT grid_col, grid_row, month_start, count(*) FILTER (timely) AS n_used, count(*) FILTER (NOT timely) AS n_late,
       {t.format_per_band("median({b}::DOUBLE) FILTER (timely) / 1e4 AS {b}")}
FROM (SELECT *, {t.MONTH} AS month_start, {t.ARRIVAL_DAY} < month_start + INTERVAL '1 month 14 days' AS timely
      FROM {t.SAMPLES} WHERE clear)
GROUP BY ALL"""


def stream_vegetation_loss_alerts(
    spark: SparkSession, data_dir: str, map_date: date = date(2023, 1, 1)
) -> DataFrame:
    """Maintain an alert for each cell mapped as vegetation that has low NDVI on three consecutive clear days."""
    job = VegetationLossAlerts(spark, new_scratch_path(spark, "alerts"))
    observations = stream_table(spark, data_dir, "observations")
    job.start(
        observations, read_table(spark, data_dir, "map_pixels"), map_date
    ).awaitTermination()
    return job.alerts.read()


STREAM_VEGETATION_LOSS_ALERTS_SQL = f"""
WITH days AS (
    SELECT grid_col, grid_row, acquired, max({t.NDVI}) AS v FROM {t.SAMPLES} JOIN {t.CLASSIFIED_PIXELS} USING (grid_col, grid_row)
    WHERE clear AND class = 1 AND time_start = '2023-01-01' AND acquired >= time_start AND {t.NDVI} IS NOT NULL
    GROUP BY ALL),
triples AS (
    SELECT grid_col, grid_row, acquired AS first_low, lead(acquired, 2) OVER cell AS alert_day,
           greatest(v, lead(v) OVER cell, lead(v, 2) OVER cell) AS max_ndvi
    FROM days WINDOW cell AS ({t.PARTITION_BY_CELL} ORDER BY acquired))
SELECT * FROM triples WHERE alert_day IS NOT NULL AND max_ndvi < 0.25
QUALIFY row_number() OVER ({t.PARTITION_BY_CELL} ORDER BY first_low) = 1"""
