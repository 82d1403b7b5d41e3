"""Tests for composites, time series and sketches against hand-computed cases and pure Python references."""

import math
import random
import statistics
from collections import defaultdict
from datetime import date
from fractions import Fraction

import numpy as np
import pytest

from landloom.functions.bands import BANDS, float_bands, has_all_bands
from landloom.functions.geometry import CELL
from landloom.operators import composites, patches, series, sketches
from landloom.operators.observations import select_samples
from tests.compare import assert_same_rows
from tests.rows import clear_samples_by_cell, observation, table


def make_samples(spark, rows):
    return select_samples(table(spark, "observations", rows))


def flat(scene_id, value, col=0, **overrides):
    return observation(scene_id, col, 0, [value] * 6, **overrides)


def tail_fractions(values, estimate):
    values = np.array(values) / 10_000
    return np.mean(values <= estimate + 1e-9), np.mean(values >= estimate - 1e-9)


@pytest.fixture(scope="module")
def deep_stack():
    rng = random.Random(1)
    return [
        flat(scene, int(rng.lognormvariate(7, 1)), col=20)
        for scene in range(1000, 6000)
    ]


def test_median_ignores_duplicates_clouds_and_nulls_but_keeps_cloudy_cells(spark):
    rows = [
        flat(1, 100),
        flat(2, 200),
        flat(3, 300),
        *[flat(4, 1000)] * 5,
        flat(5, None),
        flat(6, 9000, pixel_qa=32),
    ]
    composite = composites.median_composite(
        make_samples(spark, [*rows, flat(1, 100, col=1, pixel_qa=8)])
    )
    assert_same_rows(
        composite, [(0, 0, 6, 5, *[0.025] * 6, 0.0), (1, 0, 1, 0, *[None] * 7)]
    )


@pytest.mark.usefixtures("either_plan")
def test_sigma_clipping_matches_exact_arithmetic(spark, odd):
    # With 25 copies of one value and 4 of another, the 4 lie exactly 2.5 sigma from the mean and are not clipped.
    boundary_rows = [
        flat(scene, 100 if scene < 25 else 390, col=30) for scene in range(29)
    ]
    multi_round_rows = [
        flat(scene, value, col=31)
        for scene, value in enumerate([100] * 20 + [200, 2000, 20_000])
    ]
    rows = odd["observations"] + boundary_rows + multi_round_rows
    expected = []
    for cell, stack in clear_samples_by_cell(rows).items():
        retained = initial = [
            [row[band] for band in BANDS]
            for row in stack
            if all(row[band] is not None for band in BANDS)
        ]
        n_rounds = 0
        while retained:
            blue = [Fraction(values[0]) for values in retained]
            mean, threshold = statistics.mean(blue), Fraction(
                25, 4
            ) * statistics.pvariance(blue)
            inliers = [
                values for values in retained if (values[0] - mean) ** 2 <= threshold
            ]
            if inliers == retained:
                expected.append(
                    (
                        *cell,
                        len(initial),
                        len(retained),
                        n_rounds,
                        *(np.mean(retained, axis=0) / 10_000).tolist(),
                    )
                )
                break
            retained, n_rounds = inliers, n_rounds + 1
    assert {(30, 0, 29, 29, 0), (31, 0, 23, 20, 3)} <= {row[:5] for row in expected}
    assert_same_rows(
        composites.sigma_clipped_composite(make_samples(spark, rows)), expected
    )


@pytest.mark.usefixtures("either_plan")
def test_approximate_median_rank_error_is_within_two_percent(spark, odd, deep_stack):
    rows = odd["observations"] + deep_stack
    samples_by_cell = clear_samples_by_cell(rows)
    result = composites.approximate_median_composite(
        make_samples(spark, rows)
    ).collect()
    assert {row[:2]: row.n_clear for row in result} == {
        cell: len(stack) for cell, stack in samples_by_cell.items()
    }
    for row in result:
        for band in BANDS:
            values = [
                sample[band]
                for sample in samples_by_cell[row[:2]]
                if sample[band] is not None
            ]
            assert (
                min(tail_fractions(values, row[band])) >= 0.48
                if values
                else row[band] is None
            )


@pytest.mark.usefixtures("either_plan")
def test_seasonal_fit_matches_numpy_least_squares(spark, odd):
    epoch, expected = date(2024, 1, 1), []
    for cell, stack in clear_samples_by_cell(odd["observations"]).items():
        ndvi_by_day = defaultdict(list)
        for row in stack:
            if None not in (row["b4"], row["b5"]) and row["b4"] + row["b5"]:
                ndvi_by_day[(row["acquired"] - epoch).days].append(
                    (row["b5"] - row["b4"]) / (row["b5"] + row["b4"])
                )
        if len(ndvi_by_day) >= 12 and max(ndvi_by_day) - min(ndvi_by_day) >= 365:
            years = np.array(list(ndvi_by_day)) / 365.25
            values = [statistics.mean(ndvi) for ndvi in ndvi_by_day.values()]
            design = np.column_stack(
                [years**0, years, np.cos(2 * np.pi * years), np.sin(2 * np.pi * years)]
            )
            coefficients, [rss], *_ = np.linalg.lstsq(design, values)
            amplitude = math.hypot(*coefficients[2:])
            rmse = math.sqrt(rss / len(ndvi_by_day))
            expected.append(
                (*cell, len(ndvi_by_day), *coefficients.tolist(), amplitude, rmse)
            )
    assert len(expected) > 5
    assert_same_rows(
        series.fit_seasonal_model(make_samples(spark, odd["observations"]), epoch),
        expected,
    )


def test_band_quantile_rank_error_is_within_half_a_percent(spark, deep_stack):
    rows = deep_stack + deep_stack[:1] * 3000
    rows += [flat(1, 5, acquired=date(2024, 1, 31), b7=None), flat(2, 5, pixel_qa=8)]
    result = sketches.estimate_band_quantiles(
        table(spark, "observations", rows)
    ).collect()
    january = [tuple(row) for row in result if row.month_start == date(2024, 1, 1)]
    assert_same_rows(
        january,
        [
            (date(2024, 1, 1), f"B{band}", 1, 0.0005, 0.0005, 0.0005)
            for band in range(2, 7)
        ],
    )
    june = [row for row in result if row.month_start == date(2024, 6, 1)]
    assert [row.n_values for row in june] == [5000] * 6
    for name, level in sketches.QUANTILES.items():
        below, above = tail_fractions([row["b2"] for row in deep_stack], june[0][name])
        assert below >= level - 0.005 and above >= 1 - level - 0.005


def test_coverage_counts_distinct_cells_per_month_and_trailing_year(spark):
    cols_by_month = {
        date(2023, 1, 1): range(0, 6000),
        date(2023, 12, 1): range(3000, 9000),
        date(2024, 1, 1): range(2),
    }
    rows = [
        observation(n, col, acquired=day)
        for day, cols in cols_by_month.items()
        for col in cols
        for n in (1, 2)
    ]
    result = sorted(
        sketches.estimate_clear_coverage(
            make_samples(spark, [*rows, observation(3, pixel_qa=32)])
        ).collect()
    )
    assert [row.month_start for row in result] == list(cols_by_month)
    assert [row.month_cells for row in result] == pytest.approx(
        [6000, 6000, 2], rel=0.03
    )
    assert [row.year_cells for row in result] == pytest.approx(
        [6000, 9000, 6002], rel=0.03
    )


@pytest.mark.parametrize("side", [3, 256])
def test_patch_round_trip_preserves_complete_cells(spark, odd, side):
    composite = composites.clear_composite(
        make_samples(spark, [*odd["observations"], flat(1, 5, col=6, b7=None)])
    )
    complete_df = (
        composite.filter(has_all_bands())
        .withColumns(float_bands())
        .select(*CELL, *BANDS)
    )
    assert_same_rows(
        patches.unpack_patches(patches.pack_patches(composite, side), side),
        complete_df,
        tolerance=0,
    )
