"""Test that streaming jobs match batch results regardless of micro-batch boundaries and restarts."""

import gzip
import random
from datetime import date

import pyarrow.parquet as pq
import pytest

from landloom.model import DenseModel
from landloom.sources.tables import read_table, stream_table
from landloom.streaming.imagery import MonthlyComposites, VegetationLossAlerts
from tests.compare import assert_same_rows
from tests.plain_records import encode_band_example, encode_frames
from tests.rows import (
    SPECTRA,
    map_pixel,
    model_weights,
    observation,
    sidecar,
    table,
    utc,
    write_tables,
)

WEIGHTS = model_weights()
MODEL = DenseModel(WEIGHTS)
MAP_DATE = date(2023, 1, 1)


def test_monthly_composites_scan_each_batch_only_twice(spark, tmp_path):
    job = MonthlyComposites(spark, f"{tmp_path}/job")
    for scene in (1, 2):
        input_dir = write_tables(
            tmp_path / "inbox",
            observations=[observation(scene, col) for col in range(10)],
        )
        query = job.start(stream_table(spark, input_dir, "observations"))
        query.awaitTermination()
        # One scan stores the batch and the other stores its late rows.
        assert sum(progress.numInputRows for progress in query.recentProgress) == 2 * 10
        assert [row.n_used for row in job.composites.read().collect()] == [scene] * 10


def test_monthly_composites_handle_duplicate_undated_and_cloudy_observations(
    spark, tmp_path
):
    job = MonthlyComposites(spark, f"{tmp_path}/job")
    may = date(2024, 5, 1)

    def process_batch(*rows):
        input_dir = write_tables(tmp_path / "inbox", observations=rows)
        job.start(stream_table(spark, input_dir, "observations")).awaitTermination()
        return job.composites.read().select("grid_col", "month_start", "n_used", "b2")

    clear = observation(1, b2=100)
    undated = observation(2, acquired=None)
    cloudy = observation(3, pixel_qa=32)
    june = clear["acquired"]
    assert_same_rows(process_batch(cloudy), [])
    assert_same_rows(
        process_batch(clear, clear, undated, observation(None, 1)),
        [(0, june, 1, 0.01), (1, june, 1, 0.03)],
    )
    expected = [(0, june, 2, 0.02), (1, june, 1, 0.03), (0, may, 1, 0.03)]
    assert_same_rows(
        process_batch(
            clear, clear | {"b2": 300}, undated, observation(4, acquired=may)
        ),
        expected,
    )
    assert_same_rows(process_batch(cloudy), expected)


def test_late_arriving_vegetated_scene_retracts_alert(spark, tmp_path):
    job = VegetationLossAlerts(spark, f"{tmp_path}/job")
    vegetation = table(spark, "map_pixels", [map_pixel(0, 0, 1, MAP_DATE.year)])

    def process_batch(spectrum, *days):
        scenes = [
            observation(day, spectrum=spectrum, acquired=date(2024, 5, day))
            for day in days
        ]
        input_dir = write_tables(tmp_path / "inbox", observations=scenes)
        job.start(
            stream_table(spark, input_dir, "observations"), vegetation, MAP_DATE
        ).awaitTermination()
        return [
            (alert.first_low.day, alert.alert_day.day)
            for alert in job.alerts.read().collect()
        ]

    assert process_batch(SPECTRA[0], 1, 3, 5) == [(1, 5)]
    assert process_batch(SPECTRA[1], 4) == []
