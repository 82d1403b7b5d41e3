"""Queries that validate maps against ground truth and fit models on the composite."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landloom.functions.bands import BANDS, has_all_bands
from landloom.functions.classes import PROBABILITIES
from landloom.functions.geometry import CELL
from landloom.model import load_model
from landloom.operators import accuracy, learning, segments, spectra, surveys
from landloom.operators.scoring import score_pixels
from landloom.queries import sql_terms as t
from landloom.queries.inputs import (
    load_deployed_model,
    points,
    read_samples,
    build_yearly_composite,
)
from landloom.sources.storage import materialize, new_scratch_path, write_json
from landloom.sources.tables import read_table

# Hold out every fifth point as the test set.
HOLD_OUT_EVERY = 5


def map_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each map's confusion matrix and per-class accuracy against the field points."""
    return accuracy.confusion_matrix(
        points(spark, data_dir), read_table(spark, data_dir, "map_pixels")
    )


MAP_ACCURACY_SQL = f"""
WITH kept AS (
    SELECT time_start, land_class, class AS map_class, point_id
    FROM (SELECT *, (SELECT max(time_start) FROM map_pixels WHERE time_start <= surveyed_on) AS time_start
          FROM {t.POINTS})
    JOIN {t.CLASSIFIED_PIXELS} USING (time_start, grid_col, grid_row)),
pairs AS (SELECT time_start, (k // 3)::INT AS land_class, (k % 3)::INT AS map_class
          FROM (SELECT *, unnest(range(9)) AS k FROM (SELECT DISTINCT time_start FROM kept)))
SELECT *, n_points / nullif(sum(n_points) OVER (PARTITION BY time_start, land_class), 0) AS share_of_surveyed,
       n_points / nullif(sum(n_points) OVER (PARTITION BY time_start, map_class), 0) AS share_of_mapped,
       sum(n_points * (land_class = map_class)::INT) OVER whole / sum(n_points) OVER whole AS overall_accuracy
FROM (SELECT time_start, land_class, map_class, count(point_id) AS n_points
      FROM pairs LEFT JOIN kept USING (time_start, land_class, map_class) GROUP BY ALL)
WINDOW whole AS (PARTITION BY time_start)"""


def estimate_class_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate error-adjusted hectares per map and class from the field points, with a 95% margin of error."""
    return accuracy.estimate_class_areas(
        points(spark, data_dir), read_table(spark, data_dir, "map_pixels")
    )


ESTIMATE_CLASS_AREAS_SQL = f"""
WITH mapped AS (SELECT time_start, class AS map_class, count(*) * 0.09e0 AS area FROM {t.CLASSIFIED_PIXELS} GROUP BY ALL),
strata AS (SELECT *, sum(n_points) OVER (PARTITION BY time_start, map_class) AS n, share_of_mapped AS p
           FROM ({MAP_ACCURACY_SQL}) JOIN mapped USING (time_start, map_class))
SELECT time_start, land_class, coalesce(max(area) FILTER (land_class = map_class), 0) AS mapped_ha,
       CASE WHEN min(n) >= 2 THEN sum(area * p) END AS estimated_ha,
       CASE WHEN min(n) >= 2 THEN 1.96e0 * sqrt(sum(area * area * p * (1 - p) / (n - 1))) END AS margin_ha
FROM strata GROUP BY time_start, land_class"""


def calibrate_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the scaling needed to calibrate each map's probabilities against the field points."""
    return accuracy.calibrate(
        points(spark, data_dir), read_table(spark, data_dir, "map_pixels")
    )


def sample_composite_at_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract model features at each field point from a composite of the year before its survey date."""
    return surveys.composite_at_points(
        points(spark, data_dir), read_samples(spark, data_dir)
    )


SAMPLE_COMPOSITE_AT_POINTS_SQL = f"""
SELECT *, {t.NDVI} AS ndvi FROM (
    SELECT point_id, p.grid_col, p.grid_row, land_class, count(acquired) AS n_clear, {t.BAND_MEDIANS}
    FROM {t.POINTS} p LEFT JOIN {t.SAMPLES} s ON p.grid_col = s.grid_col AND p.grid_row = s.grid_row AND clear
         AND acquired >= surveyed_on - INTERVAL 1 YEAR AND acquired < surveyed_on
    WHERE surveyed_on IS NOT NULL GROUP BY ALL)"""


def train_land_cover_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload a new classifier, then compare it with the deployed model on held-out points."""
    examples = materialize(
        learning.build_training_examples(
            points(spark, data_dir), build_yearly_composite(spark, data_dir)
        )
    )
    is_held_out = F.col("point_id") % HOLD_OUT_EVERY == 0
    [trained_model] = learning.fit_classifiers(examples, [~is_held_out])
    model_path = f"{new_scratch_path(spark, 'training')}/model.json"
    (trained_model or learning.build_linear_model()).save(spark, model_path)

    baseline = score_pixels(
        examples.filter(is_held_out), load_deployed_model(spark, data_dir)
    )
    baseline = baseline.select(
        "point_id",
        "land_class",
        F.col("prediction").cast("int").alias("deployed_class"),
        *BANDS,
    )
    comparison = score_pixels(baseline, load_model(spark, model_path))
    return comparison.select(
        "point_id", "land_class", "deployed_class", "prediction", *PROBABILITIES
    )


def cross_validate_by_blocks(
    spark: SparkSession, data_dir: str, n_folds: int = 5, block_side: int = 8
) -> DataFrame:
    """Return an out-of-fold prediction for each field point using spatial block cross-validation."""
    examples = learning.build_training_examples(
        points(spark, data_dir), build_yearly_composite(spark, data_dir)
    )
    return learning.cross_validate(
        materialize(learning.assign_folds(examples, n_folds, block_side)), n_folds
    )


def _load_complete_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        build_yearly_composite(spark, data_dir)
        .filter(has_all_bands())
        .select(*CELL, *BANDS)
    )


def cluster_composite_spectra(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the composite's pixels into eight spectral clusters with k-means, and save the cluster centres."""
    cells = materialize(_load_complete_cells(spark, data_dir))
    centres = spectra.fit_kmeans_centres(cells)
    write_json(
        f"{new_scratch_path(spark, 'clusters')}/centres.json",
        {"bands": BANDS, "centres": centres.tolist()},
    )
    return cells.withColumn("cluster", spectra.nearest_centre(centres))


def band_principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project composite pixels onto the first three principal components, and save the components and band means."""
    cells = materialize(_load_complete_cells(spark, data_dir))
    components = spectra.fit_principal_components(cells)
    pca_params = {
        name: values.tolist() for name, values in components._asdict().items()
    }
    write_json(
        f"{new_scratch_path(spark, 'components')}/components.json",
        {"bands": BANDS} | pca_params,
    )
    return spectra.project(cells, components)


def flag_unfamiliar_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag composite pixels that are spectral outliers relative to surveyed cells; their predictions are unreliable."""
    cells = spectra.mark_surveyed(
        _load_complete_cells(spark, data_dir), points(spark, data_dir)
    )
    return spectra.flag_spectral_outliers(materialize(cells))


def segment_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the composite into compact, spectrally similar segments, and assign each cell its segment's class."""
    return segments.classify_segments(
        build_yearly_composite(spark, data_dir), load_deployed_model(spark, data_dir)
    )
