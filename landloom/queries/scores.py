"""Queries that turn raw pixel scores into patches, files, images and maps."""

from pyspark.sql import DataFrame, SparkSession

from landloom.operators import layout, pixel_scores, seams
from landloom.operators.sidecars import parse_run_layouts
from landloom.plans import publish, rewrite
from landloom.queries import sql_terms as t
from landloom.sources.storage import new_scratch_path
from landloom.sources.tables import read_table, write_table


def label_pixel_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw model output into typed rows with a class label; also write malformed rows to a quarantine table."""
    scores = read_table(spark, data_dir, "pixel_scores")
    write_table(
        pixel_scores.select_malformed_scores(scores),
        new_scratch_path(spark, "label"),
        "quarantine",
    )
    return (
        pixel_scores.label_scores(scores).drop("probabilities", "scored_at").distinct()
    )


LABEL_PIXEL_SCORES_SQL = f"SELECT * EXCLUDE (scored_at) FROM {t.SCORES}"


def assemble_prediction_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group unordered pixel scores into one row per patch, sorted by pixel index."""
    return pixel_scores.assemble_patches(read_table(spark, data_dir, "pixel_scores"))


ASSEMBLE_PREDICTION_PATCHES_SQL = f"""
SELECT run_folder, shard, end_offset, count(*)::INT AS n_pixels, max(idx) = count(*) - 1 AS gapless,
       list(idx ORDER BY idx) AS idx, list(prediction ORDER BY idx) AS prediction,
       list(bare_prob ORDER BY idx) AS bare_prob, list(veg_prob ORDER BY idx) AS veg_prob,
       list(water_prob ORDER BY idx) AS water_prob
FROM {t.WELL_FORMED_SCORES} GROUP BY run_folder, shard, end_offset"""


def write_prediction_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one sorted prediction file per shard, then read back and summarize each record."""
    scores = read_table(spark, data_dir, "pixel_scores")
    return rewrite.describe_prediction_shards(
        rewrite.write_prediction_shards(scores, new_scratch_path(spark, "shards"))
    )


WRITE_PREDICTION_SHARDS_SQL = f"""
SELECT run_folder || '/predict/' || shard || '.tfrecord' AS path,
       (row_number() OVER (PARTITION BY run_folder, shard ORDER BY end_offset) - 1)::INT AS record_no, end_offset,
       count(*)::INT AS n_pixels, (count(*) FILTER (status = 'blank'))::INT AS n_blank,
       list(prediction ORDER BY idx) AS prediction, coalesce(sum(veg_prob::DOUBLE), 0) AS veg_sum
FROM {t.WELL_FORMED_SCORES} GROUP BY run_folder, shard, end_offset"""


def audit_score_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each run's scored pixels against its sidecar to detect missing patches and pixels before upload."""
    layouts = parse_run_layouts(read_table(spark, data_dir, "run_files"))
    return layout.audit_runs(read_table(spark, data_dir, "pixel_scores"), layouts)


AUDIT_SCORE_COMPLETENESS_SQL = f"""
WITH runs AS (SELECT run_folder, count(*) FILTER (prefix(status, 'bad')) AS n_malformed FROM {t.SCORES} GROUP BY ALL),
patches AS (SELECT run_folder, shard, end_offset, count(*) AS n, max(idx) AS top FROM {t.WELL_FORMED_SCORES} GROUP BY ALL)
SELECT run_folder, n_malformed, coalesce(sum(n), 0)::BIGINT AS n_pixels, count(DISTINCT shard) AS n_shards,
       count(n) AS n_patches, total_patches::BIGINT AS expected_patches,
       CASE WHEN total_patches > 0 THEN count(*) FILTER (n != patch_size::BIGINT * patch_size OR top != n - 1) END
           AS n_broken_patches,
       CASE WHEN total_patches IS NULL THEN 'no_layout' WHEN n_patches != total_patches THEN 'wrong_patch_count'
            WHEN n_broken_patches > 0 THEN 'broken_patches' ELSE 'complete' END AS status
FROM runs LEFT JOIN patches USING (run_folder) LEFT JOIN {t.LAYOUTS} USING (run_folder)
GROUP BY run_folder, n_malformed, total_patches"""


def upload_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each fully scored run as one dated, georeferenced image."""
    images = publish.ImageCollection(spark, new_scratch_path(spark, "upload"))
    images.upload_scores(
        read_table(spark, data_dir, "pixel_scores"),
        read_table(spark, data_dir, "run_files"),
    )
    return images.read()


UPLOAD_PREDICTIONS_SQL = f"""
SELECT run_folder, x, y, split_part(run_folder, '/', 4)::DATE AS time_start, lon, lat, prediction,
       bare_prob, veg_prob, water_prob
FROM (SELECT *, {t.LAYOUT_POSITION}
      FROM (SELECT *, dense_rank() OVER (PARTITION BY run_folder ORDER BY shard, end_offset) - 1 AS n
            FROM {t.WELL_FORMED_SCORES})
      JOIN {t.LAYOUTS} USING (run_folder))
WHERE status = 'ok'
  AND run_folder IN (SELECT run_folder FROM ({AUDIT_SCORE_COMPLETENESS_SQL}) WHERE status = 'complete')"""


def audit_patch_seams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare class mismatch rates across patch borders and within patches to detect out-of-order patches."""
    layouts = parse_run_layouts(read_table(spark, data_dir, "run_files"))
    placement = layout.place_scores(
        read_table(spark, data_dir, "pixel_scores"), layouts
    )
    return seams.compute_seam_contrast(placement.pixels, layouts)


AUDIT_PATCH_SEAMS_SQL = f"""
WITH pixels AS ({UPLOAD_PREDICTIONS_SQL}),
pairs AS (SELECT a.run_folder, b.x AS line, (a.prediction != b.prediction)::INT AS differ
          FROM pixels a JOIN pixels b ON a.run_folder = b.run_folder AND a.y = b.y AND a.x + 1 = b.x
          UNION ALL SELECT a.run_folder, b.y, (a.prediction != b.prediction)::INT
          FROM pixels a JOIN pixels b ON a.run_folder = b.run_folder AND a.x = b.x AND a.y + 1 = b.y)
SELECT run_folder, count(*) FILTER (seam) AS n_seam_pairs, avg(differ) FILTER (seam) AS seam_mismatch,
       count(*) FILTER (NOT seam) AS n_inner_pairs, avg(differ) FILTER (NOT seam) AS inner_mismatch,
       seam_mismatch - inner_mismatch AS excess
FROM (SELECT *, line % patch_size = 0 AS seam FROM pairs JOIN {t.LAYOUTS} USING (run_folder)
      WHERE line % patch_size IN (0, patch_size // 2))
GROUP BY run_folder"""


def merge_into_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the newly scored runs into a stored copy of the published maps."""
    scores = read_table(spark, data_dir, "pixel_scores")
    objects = read_table(spark, data_dir, "run_files")
    collection_dir = new_scratch_path(spark, "collection")
    publish.store_maps(read_table(spark, data_dir, "map_pixels"), collection_dir)
    return publish.merge_into_collection(scores, objects, collection_dir).pixels


MERGE_INTO_COLLECTION_SQL = f"""
WITH winners AS (
    SELECT *, {t.CELL_COORDS} FROM ({UPLOAD_PREDICTIONS_SQL})
    QUALIFY row_number() OVER (PARTITION BY time_start, grid_col, grid_row ORDER BY run_folder DESC, y, x) = 1)
SELECT time_start, grid_col, grid_row, coalesce(w.bare_prob, if(isnan(m.bare_prob), NULL, m.bare_prob)) AS bare_prob,
       coalesce(w.veg_prob, if(isnan(m.veg_prob), NULL, m.veg_prob)) AS veg_prob,
       coalesce(w.water_prob, if(isnan(m.water_prob), NULL, m.water_prob)) AS water_prob,
       CASE WHEN run_folder IS NULL THEN 'kept' WHEN mapped THEN 'updated' ELSE 'inserted' END AS action, run_folder
FROM (SELECT *, true AS mapped FROM map_pixels) m FULL JOIN winners w USING (time_start, grid_col, grid_row)"""
