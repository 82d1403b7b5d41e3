"""Tests for row-level functions against hand-computed values."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from landloom.functions import bands, classes, paths
from landloom.functions.arithmetic import alias_columns, zero_pad
from landloom.functions.dates import Period, trailing_year, utc_day
from landloom.functions.geometry import EXPORT_REGION, Region
from tests.compare import as_tuples
from tests.rows import INF, NAN, utc

RUN = "store://my_bucket.eu/2024-02-29"


def evaluate(spark, column, schema, rows):
    return [
        value
        for [value] in spark.createDataFrame(rows, schema).select(column).collect()
    ]


def test_is_clear_masks_only_cloud_shadow_and_unknown_quality(spark):
    expected_by_qa = {
        0: True,
        2: True,
        0b1111010111: True,
        8: False,
        32: False,
        40: False,
        -1: False,
        None: False,
    }
    assert evaluate(
        spark, bands.is_clear(), "pixel_qa int", [[value] for value in expected_by_qa]
    ) == list(expected_by_qa.values())


def test_float_ndvi_matches_float32_arithmetic_exactly(spark):
    edge_cases = [
        (0, 0),
        (-0.5, 0.5),
        (0.5, -0.5),
        (NAN, 1),
        (INF, 1),
        (3e38, 3e38),
        (1e-45, 3e-45),
    ]
    pairs = np.vstack(
        [np.random.default_rng(0).uniform(-0.1, 1, (2000, 2)), edge_cases]
    ).astype(np.float32)
    actual = evaluate(
        spark,
        bands.float_ndvi(F.col("b4"), F.col("b5")),
        "b4 float, b5 float",
        pairs.tolist(),
    )
    red, near_infrared = pairs.T
    with np.errstate(all="ignore"):
        np.testing.assert_array_equal(
            np.float32(actual), (near_infrared - red) / (near_infrared + red)
        )


def test_map_class_breaks_ties_by_lowest_class_and_is_null_for_invalid_pixels(spark):
    rows = [
        (0.4, 0.4, 0.2),
        (0.2, 0.4, 0.4),
        (0.4, 0.2, 0.4),
        (0.1, 0.2, 0.7),
        (NAN, 0.2, 0.7),
        (0.1, None, 0.7),
    ]
    actual = evaluate(
        spark,
        classes.map_class(),
        "bare_prob float, veg_prob float, water_prob float",
        rows,
    )
    assert actual == [0, 1, 0, 2, None, None]


def test_trailing_year_from_leap_day_starts_on_february_28():
    assert trailing_year(date(2024, 2, 29)) == Period(
        date(2023, 2, 28), date(2024, 2, 29)
    )


def test_utc_day_handles_midnight_and_pre_epoch_timestamps(spark):
    timestamps = [
        [utc(2024, 12, 31, 23, 59, 59, 999_999)],
        [utc(2025, 1, 1)],
        [utc(1969, 12, 31, 23)],
    ]
    actual = evaluate(spark, utc_day("moment"), "moment timestamp", timestamps)
    assert actual == [date(2024, 12, 31), date(2025, 1, 1), date(1969, 12, 31)]


def test_zero_pad_does_not_truncate(spark):
    assert evaluate(spark, zero_pad(F.col("n"), 5), "n bigint", [[7], [123_456]]) == [
        "00007",
        "123456",
    ]


def test_export_region_has_expected_dimensions():
    assert (EXPORT_REGION.width, EXPORT_REGION.height) == (11_823, 6_668)


@pytest.mark.parametrize(
    "bounds", [(1, 0, 0, 1), (0, 1, 1, 0), (0, 0, NAN, 1), (0, 0, 1, 1, 0)]
)
def test_invalid_region_is_rejected(bounds):
    with pytest.raises(ValueError, match="not a region"):
        Region(*bounds)


def test_cell_indices_are_negative_west_and_north_of_region(spark):
    points_df = spark.createDataFrame(
        [(0.0, 10.0), (-0.1, 10.1), (2.5, 6.5)], "lon double, lat double"
    )
    assert as_tuples(
        points_df.select(alias_columns(Region(0, 0, 10, 10, cell_size=1).cell()))
    ) == [(0, 0), (-1, -1), (2, 3)]


def test_region_contains_handles_concave_polygon(spark):
    region = Region.from_polygon([(0, 0), (4, 0), (4, 4), (2, 1), (0, 4)])
    points = [(2.0, 0.5), (2.0, 2.0), (0.5, 3.0), (3.5, 3.0), (5.0, 0.5), (NAN, 0.5)]
    inside = evaluate(spark, region.contains(), "lon double, lat double", points)
    assert inside == [True, False, True, True, False, False]


def test_shard_key_depends_only_on_file_name(spark):
    keys = {
        "image_00003.tfrecord.gz": "00003",
        "image_.tfrecord.gz": "",
        "7.tfrecord": "7",
        "a_b.c_d.e": "d",
        "x": "x",
    }
    rows = [[f"{RUN}/download/{name}"] for name in keys]
    assert evaluate(spark, paths.shard_key(), "path string", rows) == list(
        keys.values()
    )


def test_run_object_path_round_trips_through_location(spark):
    object_paths = [
        f"{RUN}/download/{name}"
        for name in ("image_1.tfrecord.gz", "a b+c%20*?[é].gz", "..", "_hidden")
    ]
    objects_df = spark.createDataFrame(
        [[path] for path in [*object_paths, "store://../2024-01-01/predict/x"]],
        "path string",
    )
    locations_df = objects_df.withColumn(
        "location", F.concat(F.lit("/root/"), paths.relative_location())
    )
    assert all(
        path == restored
        for path, restored in locations_df.select("path", paths.object_path()).collect()
    )


def test_relative_location_prevents_path_traversal_hidden_files_and_collisions(spark):
    object_paths = [
        "../../etc/x",
        "/absolute",
        "",
        "store://../2024-01-01/download/..",
        f"{RUN}/download/_x",
    ]
    object_paths += [
        f"{RUN}/download/%5Fx",
        f"{RUN}/download/{'x' * 300}",
        f"{RUN}/download/{'x' * 301}",
    ]
    locations = evaluate(
        spark,
        paths.relative_location(),
        "path string",
        [[path] for path in object_paths],
    )
    assert len(set(locations)) == len(object_paths)
    for segments in (location.split("/") for location in locations):
        assert len(segments) == 4
        assert all(
            0 < len(segment) <= 255 and segment[0] not in "._" for segment in segments
        )
