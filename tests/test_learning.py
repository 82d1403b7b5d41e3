"""Tests for models fitted to composites and field points, using NumPy references and held-out accuracy."""

import json
import random
from collections import Counter
from datetime import date
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from landloom.batches import columns_ddl
from landloom.functions.bands import BANDS
from landloom.functions.classes import PROBABILITIES
from landloom.functions.geometry import CELL, CELL_SCHEMA
from landloom.model import DenseModel
from landloom.operators import accuracy, learning, segments, spectra, surveys
from landloom.queries import models
from landloom.queries.inputs import points, build_yearly_composite
from tests.compare import as_tuples, assert_same_rows
from tests.rows import (
    SPECTRA,
    map_pixel,
    model_weights,
    reference_prediction,
    grid_to_lon_lat,
    table,
    write_tables,
)


def make_cells(spark, spectra_by_cell):
    rows = [
        (*cell, *map(float, spectrum)) for cell, spectrum in spectra_by_cell.items()
    ]
    return spark.createDataFrame(
        rows, f"{CELL_SCHEMA}, {columns_ddl('double', *BANDS)}"
    )


def to_array_by_cell(df):
    return np.array(sorted(as_tuples(df)), float)[:, len(CELL) :]


def read_latest_saved_json(spark, name):
    files = Path(spark.conf.get("spark.checkpoint.dir")).glob(f"*/{name}")
    return json.loads(max(files, key=lambda file: file.stat().st_mtime_ns).read_text())


def make_labelled_points(spark, point_labels):
    rows = [
        {
            "point_id": point_id,
            "surveyed_on": date(year, 6, 1),
            "land_class": land_class,
        }
        | grid_to_lon_lat(col, 0)
        for point_id, (year, col, land_class) in enumerate(point_labels)
    ]
    return surveys.select_labelled_points(table(spark, "field_points", rows))


@pytest.fixture(scope="module")
def sample_spectra(spark, larger_sample_dir):
    return to_array_by_cell(
        build_yearly_composite(spark, larger_sample_dir).select(*CELL, *BANDS).dropna()
    )


def test_trained_model_held_out_accuracy_is_comparable_to_deployed_model(
    spark, larger_sample_dir
):
    result = models.train_land_cover_model(spark, larger_sample_dir).toPandas()
    probabilities = result[list(PROBABILITIES)].to_numpy()
    assert len(result) >= 100 and (result.point_id % 5 == 0).all()
    assert (
        probabilities.sum(axis=1) == pytest.approx(1)
        and (probabilities.argmax(axis=1) == result.prediction).all()
    )
    assert (result.prediction == result.land_class).mean() >= (
        result.deployed_class == result.land_class
    ).mean() - 0.05


def test_held_out_labels_do_not_affect_the_model(spark, odd, odd_dir, tmp_path):
    relabelled = [
        (
            point | {"land_class": 2 - point["land_class"]}
            if point["point_id"] % 5 == 0 and point["land_class"] in (0, 1, 2)
            else point
        )
        for point in odd["field_points"]
    ]
    relabelled_dir = write_tables(tmp_path, **odd | {"field_points": relabelled})
    first, second = (
        models.train_land_cover_model(spark, data_dir).drop("land_class")
        for data_dir in (odd_dir, relabelled_dir)
    )
    assert first.count() > 10
    assert_same_rows(first, second, tolerance=1e-6)


def test_cross_validation_beats_majority_class_baseline(spark, larger_sample_dir):
    result = models.cross_validate_by_blocks(spark, larger_sample_dir)
    examples = result.join(
        points(spark, larger_sample_dir).drop("land_class"), "point_id"
    ).toPandas()
    baseline_accuracy = examples.land_class.value_counts(normalize=True).max()
    assert len(examples) >= 500
    assert (
        examples.fold == (examples.grid_col // 8 + 2 * (examples.grid_row // 8)) % 5
    ).all()
    assert (examples.prediction == examples.land_class).mean() >= (
        1 + baseline_accuracy
    ) / 2


def test_cross_validation_predictions_are_out_of_fold(spark):
    cells = make_cells(
        spark, {(col, 0): np.divide(SPECTRA[0], 10_000) for col in (0, 1, 8, 9)}
    )
    examples = learning.assign_folds(cells, 5, 8).withColumns(
        {"point_id": F.col("grid_col"), "land_class": F.col("fold")}
    )
    assert_same_rows(
        learning.cross_validate(examples, 5),
        [(0, 0, 0, 1), (1, 0, 0, 1), (8, 1, 1, 0), (9, 1, 1, 0)],
    )
    assert_same_rows(
        learning.cross_validate(examples.where("fold = 1"), 5),
        [(8, 1, 1, None), (9, 1, 1, None)],
    )


def test_kmeans_clusters_are_compact_converged_and_independent_of_partitioning(
    spark, larger_sample_dir, sample_spectra
):
    result = models.cluster_composite_spectra(spark, larger_sample_dir)
    labels = to_array_by_cell(result)[:, -1].astype(int)
    centres = np.array(
        [sample_spectra[labels == cluster].mean(axis=0) for cluster in range(8)]
    )
    distances = ((sample_spectra[:, None] - centres) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.97
    assert (
        distances[np.arange(len(labels)), labels].mean()
        <= 0.15 * sample_spectra.var(axis=0).sum()
    )
    np.testing.assert_allclose(
        read_latest_saved_json(spark, "centres.json")["centres"], centres, atol=0.005
    )
    refitted_cluster = spectra.nearest_centre(
        spectra.fit_kmeans_centres(result.drop("cluster").repartition(3))
    )
    assert result.where(refitted_cluster != F.col("cluster")).isEmpty()


def test_principal_components_match_numpy(spark, larger_sample_dir, sample_spectra):
    centred = sample_spectra - sample_spectra.mean(axis=0)
    _, singular_values, directions = np.linalg.svd(centred, full_matrices=False)
    components = [row if row.max() > -row.min() else -row for row in directions[:3]]
    result = to_array_by_cell(
        models.band_principal_components(spark, larger_sample_dir)
    )
    np.testing.assert_allclose(
        result[:, :3], centred @ np.transpose(components), atol=1e-10
    )
    np.testing.assert_allclose(
        read_latest_saved_json(spark, "components.json")["directions"][:3],
        components,
        atol=1e-10,
    )
    np.testing.assert_allclose(
        result[:, 3], (singular_values[:3] ** 2).sum() / (singular_values**2).sum()
    )


def test_mahalanobis_distances_match_numpy(spark, larger_sample_dir, sample_spectra):
    result = models.flag_unfamiliar_pixels(spark, larger_sample_dir)
    surveyed_cells = set(as_tuples(points(spark, larger_sample_dir).select(*CELL)))
    assert all(row.surveyed == (row[:2] in surveyed_cells) for row in result.collect())
    is_surveyed, distance, is_outlier = to_array_by_cell(result).T
    surveyed_spectra = sample_spectra[is_surveyed == 1]
    centred = sample_spectra - surveyed_spectra.mean(axis=0)
    np.testing.assert_allclose(
        distance,
        (centred @ np.linalg.inv(np.cov(surveyed_spectra.T)) * centred).sum(axis=1),
        rtol=1e-8,
    )
    assert (is_outlier == (distance > 22.46)).all()


def test_identical_spectra_yield_one_cluster_and_null_explained_variance_and_distance(
    spark,
):
    cells = make_cells(
        spark, {(col, 0): [0.1, 0.2, 0.3, 0.4, 0.5, 0.6] for col in range(9)}
    )
    assert len(spectra.fit_kmeans_centres(cells)) == 1
    assert (
        spectra.project(cells, spectra.fit_principal_components(cells))
        .first()
        .explained
        is None
    )
    assert spectra.flag_spectral_outliers(spectra.mark_surveyed(cells, cells)).first()[
        2:
    ] == (True, None, None)


def test_calibration_minimizes_log_loss_including_at_search_bounds(spark):
    rng = np.random.default_rng(0)
    probabilities = np.vstack([rng.dirichlet([1, 1, 1], 200), [0, 0.5, 0.5]])
    examples_by_year = {
        2020: [
            (values, rng.choice(3, p=values**2 / (values**2).sum()))
            for values in probabilities
        ],
        2021: [((0.6, 0.3, 0.1), 0)],
        2022: [((0.6, 0.4, 0.0), 2)],
        2023: [((0.25, 0.25, 0.25), 1)],
    }
    pixels, point_labels, expected = [], [], []
    for year, examples in examples_by_year.items():
        for col, (values, land_class) in enumerate(examples):
            pixels.append(
                map_pixel(col, 0, None, year) | dict(zip(PROBABILITIES, values))
            )
            point_labels += [(year, col, int(land_class))] * 2
        values, labels = (np.array(column) for column in zip(*examples))
        exponents = np.append(1, np.geomspace(0.1, 10, 20_001))
        powers = (
            np.maximum(values.astype(np.float32).astype(float), 1e-6)
            ** exponents[:, None, None]
        )
        losses = (
            -np.log(powers[:, range(len(labels)), labels] / powers.sum(axis=2))
            .mean(axis=1)
            .round(13)
        )
        expected.append(
            (2 * len(examples), exponents[losses.argmin()], losses[0], losses.min())
        )
    result = accuracy.calibrate(
        make_labelled_points(spark, point_labels), table(spark, "map_pixels", pixels)
    )
    actual = np.array([row[1:] for row in sorted(result.collect())])
    expected = np.array(expected)
    assert actual[1:, 1].tolist() == [10, 0.1, 1]
    np.testing.assert_allclose(actual[:, :2], expected[:, :2], rtol=2e-4)
    np.testing.assert_allclose(actual[:, 2:], expected[:, 2:], rtol=1e-7)


def test_area_estimates_correct_for_misclassification_using_field_labels(spark):
    pixels = [map_pixel(col, 0, int(col >= 100)) for col in range(200)]
    point_labels = [
        (2020, col, land_class)
        for col, land_class in {0: 0, 1: 0, 2: 0, 3: 1, 100: 1, 101: 1}.items()
    ]
    areas = accuracy.estimate_class_areas(
        make_labelled_points(spark, point_labels), table(spark, "map_pixels", pixels)
    )
    margin = 1.96 * 9 * (0.75 * 0.25 / 3) ** 0.5
    assert_same_rows(
        areas.drop("time_start"),
        [(0, 9.0, 6.75, margin), (1, 9.0, 11.25, margin), (2, 0.0, 0.0, 0.0)],
    )


def test_segments_are_compact_homogeneous_and_classified_by_mean_spectrum(spark):
    rng, weights = random.Random(0), model_weights()
    land_cover = {
        (col, row): (col + 2 * row > 9) + (col > 13)
        for col in range(-6, 22)
        for row in range(14)
    }
    spectra_by_cell = {
        cell: [v / 10_000 + rng.gauss(0, 0.002) for v in SPECTRA[code]]
        for cell, code in land_cover.items()
    }
    cells = make_cells(spark, spectra_by_cell)
    result = segments.classify_segments(
        cells, DenseModel(weights), min_cells=1, seeds_per_tile_side=4
    ).collect()
    assert sorted(row[:2] for row in result) == sorted(land_cover)
    sizes = Counter(row.segment_id for row in result)
    assert len(land_cover) / 32 < len(sizes) < len(land_cover) / 6
    for segment_id, size in sizes.items():
        segment_rows = [row for row in result if row.segment_id == segment_id]
        coords = [row[:2] for row in segment_rows]
        prediction, *probabilities = reference_prediction(
            weights, np.mean([spectra_by_cell[cell] for cell in coords], axis=0)
        )
        assert_same_rows(
            {row[3:] for row in segment_rows}, [(size, prediction, max(probabilities))]
        )
        assert len({land_cover[cell] for cell in coords}) == 1
        assert np.ptp(coords, axis=0).max() < 12
    assert (
        segments.classify_segments(cells, DenseModel(weights), min_cells=5)
        .agg(F.min("n_cells"))
        .first()[0]
        >= 5
    )


def test_segments_are_independent_of_tile_size(spark):
    rng = random.Random(1)
    model = DenseModel(model_weights())
    coords = [
        (col, row)
        for col in range(-70, 70)
        for row in range(-9, 21)
        if rng.random() > 0.05
    ]
    spectra_by_cell = {
        (x, y): [v / 10_000 + rng.gauss(0, 0.01) for v in SPECTRA[(x + y) // 23 % 3]]
        for x, y in coords
    }
    cells = make_cells(spark, spectra_by_cell)
    small_tile_rows, large_tile_rows = (
        segments.classify_segments(cells, model, seeds_per_tile_side=n).collect()
        for n in (3, 64)
    )
    assert_same_rows(small_tile_rows, large_tile_rows)
    west_ids, east_ids = (
        {row.segment_id for row in small_tile_rows if row.grid_col == col}
        for col in (-1, 0)
    )
    assert west_ids & east_ids


@pytest.mark.parametrize("seed", range(3))
def test_kmeans_finds_cluster_for_rare_distinct_class(spark, seed):
    true_centres = np.vstack(
        [np.random.default_rng(seed).uniform(0, 0.3, (7, 6)), np.full(6, 0.6)]
    )
    class_index = F.when(F.col("id") < 20, 7).otherwise(F.col("id") % 7).cast("int")
    bands = (
        F.lit(values)[class_index] + 0.005 * F.randn(100 * (6 * seed + n))
        for n, values in enumerate(true_centres.T.tolist())
    )
    centres = spectra.fit_kmeans_centres(
        spark.range(100_020).select(*bands).toDF(*BANDS)
    )
    assert (
        np.linalg.norm(true_centres[:, None] - centres, axis=2).min(axis=1).max() < 0.01
    )


def test_fit_classifiers_raises_on_non_convergence(spark, monkeypatch):
    monkeypatch.setattr(learning, "_MAX_PASSES", 2)
    examples = make_cells(
        spark, {(code, 0): [v / 10_000 for v in SPECTRA[code]] for code in range(3)}
    )
    with pytest.raises(RuntimeError, match="not settled"):
        learning.fit_classifiers(
            examples.withColumn("land_class", F.col("grid_col")), [F.lit(True)]
        )
