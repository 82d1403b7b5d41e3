"""Tests for the stored output and rerun behaviour of jobs that read observations."""

import json
from dataclasses import replace
from datetime import date

import pytest

from landloom.functions.geometry import EXPORT_REGION, Region
from landloom.model import DenseModel
from landloom.operators.composites import clear_composite
from landloom.operators.maps import count_class_transitions
from landloom.plans import backfill, export, ingest, score, yearly
from landloom.plans.publish import (
    Catalog,
    open_map_collection,
    store_maps,
    upload_run_folders,
)
from landloom.plans.refresh import StoredComposite
from landloom.queries.imagery import ingest_observations
from landloom.queries.inputs import RUN_DATE, RUN_YEAR, read_samples
from landloom.sources.tables import read_table
from tests.compare import as_tuples, assert_same_rows
from tests.plain_records import parse_example, read_payloads
from tests.rows import (
    NAN,
    SPECTRA,
    snapshot_file_stats,
    map_pixel,
    model_weights,
    observation,
    grid_to_lon_lat,
    table,
    utc,
)

MODEL = DenseModel(model_weights())
OTHER_MODEL = DenseModel(model_weights("other"))
SMALL_FILE_LAYOUT = export.ExportLayout(patch_side=4, max_file_bytes=1200)


def corner_layout(width, height):
    """Return a layout for the north-west corner of the export region, with two 4 x 4 patches per file."""
    east, south = grid_to_lon_lat(width - 1, height - 1).values()
    return export.ExportLayout(
        Region(EXPORT_REGION.west, south, east, EXPORT_REGION.north), 4, 1200
    )


def read_valid_pixel_positions(export_dir):
    """Return the indices of each record's non-fill pixels, grouped by shard key."""
    patches_by_shard = {
        file.name[6:11]: map(parse_example, read_payloads(file))
        for file in export_dir.glob("*.gz")
    }
    return {
        key: [[i for i, v in enumerate(patch["B2"]) if v] for patch in patches]
        for key, patches in patches_by_shard.items()
    }


@pytest.fixture
def observations(spark, odd_dir):
    return read_table(spark, odd_dir, "observations")


def make_observations(spark, *cells):
    return table(spark, "observations", [observation(1, *cell) for cell in cells])


def test_ingest_deduplicates_overlapping_loads(spark, odd, observations, tmp_path):
    date_filter = "acquired BETWEEN '2024-05-01' AND '2024-07-01'"
    ingest.ingest(
        table(spark, "observations", odd["observations"][::2]).filter(date_filter),
        str(tmp_path),
    )
    report = ingest.ingest(observations.filter(date_filter), str(tmp_path)).collect()
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine")
    stored_df = ingest.read_collection(spark, str(tmp_path)).unionByName(
        quarantine_df.drop("reason")
    )
    assert_same_rows(stored_df, observations.filter(date_filter).distinct())
    assert all(
        row.n_read == row.n_repeats + row.n_quarantined + row.n_stored for row in report
    )
    assert {row.reason for row in quarantine_df.collect()} == {
        "no_quality_flags",
        "no_bands",
        "impossible_position",
    }
    assert (tmp_path / "collection/month=2024-06-01/acquired=2024-06-01").is_dir()


def test_ingest_drops_only_exact_duplicates_with_null_or_shared_keys(spark, tmp_path):
    base_row = observation(1, b3=None)
    null_scene = observation(None)
    null_date = observation(2, acquired=None)
    nan_lon = observation(3, lon=NAN)
    negative_zero_lon = observation(4, lon=-0.0)
    rows = [base_row, null_scene, null_date, nan_lon, negative_zero_lon] * 2 + [
        base_row | {"b2": 1},
        negative_zero_lon | {"lon": 0.0},
    ]
    report = ingest.ingest(table(spark, "observations", rows), str(tmp_path))
    assert_same_rows(
        report, [(base_row["acquired"], 10, 6, 1, 4, 2), (None, 2, 1, 0, 0, 0)]
    )
    stored_df = ingest.read_collection(spark, str(tmp_path))
    assert_same_rows(
        stored_df,
        table(
            spark,
            "observations",
            [base_row, base_row | {"b2": 1}, null_scene, null_date, negative_zero_lon],
        ),
    )
    assert str(stored_df.filter("scene_id = 4").first().lon) == "0.0"


def test_ingest_fails_on_missing_band_column(spark, observations, tmp_path):
    observations.drop("b5").write.parquet(f"{tmp_path}/observations.parquet")
    with pytest.raises(ValueError, match="lacks the columns b5"):
        ingest_observations(spark, str(tmp_path))


def test_standard_layout_has_expected_patch_counts():
    layout = export.STANDARD_LAYOUT
    assert (layout.patches_per_row, layout.total_patches, layout.patches_per_shard) == (
        47,
        1269,
        63,
    )


def test_export_layout_rejects_oversized_region_and_patch():
    with pytest.raises(ValueError, match="at most 1,000,000,000,000"):
        export.ExportLayout(Region(-180, -90, 180, 90, cell_size=0.0001))
    with pytest.raises(ValueError, match="does not fit"):
        export.ExportLayout(max_file_bytes=1_000_000)


def test_export_writes_all_patches_in_order_within_shard_size_limit(spark, tmp_path):
    export_dir = tmp_path / "2025-01-01/download"
    export.export_imagery(
        make_observations(spark, (5, 2), (0, 0), (15, 3)),
        RUN_DATE,
        str(tmp_path),
        corner_layout(20, 4),
    )
    assert read_valid_pixel_positions(export_dir) == {
        "00000": [[0], [9]],
        "00001": [[], [15]],
        "00002": [[]],
    }
    assert all(file.stat().st_size < 1200 for file in export_dir.glob("*.gz"))
    [sidecar] = export_dir.glob("*.json")
    assert (
        json.loads(sidecar.read_text()).items()
        >= {"patchSize": 4, "totalPatches": 5}.items()
    )


def test_interrupted_export_invalidates_sidecar_and_smaller_rerun_clears_stale_patches(
    spark, tmp_path, monkeypatch
):
    export_dir = tmp_path / "2025-01-01/download"
    export.export_imagery(
        make_observations(spark, (0, 0)), RUN_DATE, str(tmp_path), corner_layout(4, 4)
    )
    with monkeypatch.context() as mp:
        mp.setattr(export, "_close_export", lambda *_: None)
        export.export_imagery(
            make_observations(spark, (15, 3)),
            RUN_DATE,
            str(tmp_path),
            corner_layout(16, 4),
        )
    assert (export_dir / export.SIDECAR_NAME).read_text() == ""

    export.export_imagery(
        make_observations(spark, (1, 0)), RUN_DATE, str(tmp_path), corner_layout(4, 4)
    )
    assert read_valid_pixel_positions(export_dir) == {"00000": [[1]], "00001": []}
    assert (
        json.loads((export_dir / export.SIDECAR_NAME).read_text())["totalPatches"] == 1
    )


def test_area_export_uses_per_polygon_origin_and_rerun_clears_areas_without_imagery(
    spark, tmp_path
):
    def make_area(area_id, *vertices):
        return {
            "area_id": area_id,
            "rings": [[grid_to_lon_lat(*vertex) for vertex in vertices]],
        }

    triangle = make_area(1, (-2, -1), (7, -1), (-2, 5))
    unobserved_area = make_area(2, (50, 50), (52, 50), (50, 52))
    areas = table(
        spark,
        "export_areas",
        [triangle, unobserved_area, make_area(3, (-9, -9), (1e7, -9), (-9, 2e5))],
    )
    export.export_areas(
        make_observations(spark, (-1, 0), (3, 1), (6, 4)),
        areas,
        RUN_DATE,
        str(tmp_path),
        SMALL_FILE_LAYOUT,
    )
    export_dir = tmp_path / "1/2025-01-01/download"
    assert read_valid_pixel_positions(export_dir) == {
        "00000": [[5], [9]],
        "00001": [[], []],
        "00002": [[], []],
    }
    sidecar = json.loads((export_dir / export.SIDECAR_NAME).read_text())
    assert [sidecar["originLon"], sidecar["originLat"]] == pytest.approx(
        [*grid_to_lon_lat(-2.5, -1.5).values()], abs=1e-10
    )
    assert (sidecar["patchesPerRow"], sidecar["totalPatches"]) == (3, 6)
    assert {entry.name for entry in tmp_path.iterdir()} == {"1", "refused_areas"}
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/refused_areas").drop("job"), [(3, "too_large")]
    )

    export.export_areas(
        make_observations(spark), areas, RUN_DATE, str(tmp_path), SMALL_FILE_LAYOUT
    )
    assert not any(file.stat().st_size for file in export_dir.iterdir())


def test_yearly_runs_share_grid_with_existing_maps_and_cloudy_run_registers_asset(
    spark, tmp_path
):
    output_dir, (west, north), (east, south) = (
        str(tmp_path),
        grid_to_lon_lat(1.5, -0.5).values(),
        grid_to_lon_lat(9, 9).values(),
    )
    water = observation(1, 3, 1, SPECTRA[2], acquired=date(2022, 6, 1))
    scenes = [
        water,
        observation(2, 3, 1, acquired=date(2023, 6, 1)),
        observation(3, 3, 1, pixel_qa=32),
    ]
    observations = table(spark, "observations", scenes)
    store_maps(
        table(
            spark, "map_pixels", [map_pixel(3, 1, 0, 2022), map_pixel(8, 8, 0, 2023)]
        ),
        output_dir,
    )
    yearly.run_year(
        observations, date(2023, 1, 1), MODEL, output_dir, SMALL_FILE_LAYOUT
    )
    shifted_layout = export.ExportLayout(Region(west, south, east, north))
    yearly.run_year(observations, date(2024, 1, 1), MODEL, output_dir, shifted_layout)
    yearly.run_year(
        observations, date(2025, 1, 1), MODEL, output_dir, SMALL_FILE_LAYOUT
    )

    transitions = count_class_transitions(
        open_map_collection(spark, output_dir).read()
    ).collect()
    assert sorted(
        (row.to_date.year, row.from_class, row.to_class) for row in transitions
    ) == [(2023, 0, 2), (2024, 2, 1)]
    assets = Catalog(spark, output_dir).assets.read().collect()
    assert sorted((row.time_start.year, row.n_files) for row in assets) == [
        (2022, 0),
        (2023, 1),
        (2024, 1),
        (2025, 0),
    ]


def test_backfill_recomputes_date_when_model_or_region_changes(spark, tmp_path):
    def backfill_confidences(model, region=EXPORT_REGION):
        land_cover = backfill.backfill(
            make_observations(spark, (0, 0), (9, 0)),
            [RUN_DATE],
            model,
            str(tmp_path),
            region,
        )
        return [row.confidence for row in land_cover.collect()]

    first = backfill_confidences(MODEL)
    second = backfill_confidences(OTHER_MODEL)
    assert len(first) == len(second) == 2 and first != second
    assert backfill_confidences(OTHER_MODEL, corner_layout(4, 4).region) == second[:1]


def test_backfill_rejects_mismatched_cell_size(spark, tmp_path):
    coarse_region = replace(EXPORT_REGION, cell_size=0.01)
    with pytest.raises(ValueError, match="degrees"):
        backfill.backfill(
            make_observations(spark, (0, 0)),
            [RUN_DATE],
            MODEL,
            str(tmp_path),
            coarse_region,
        )
    assert not open_map_collection(spark, str(tmp_path)).versions()


def test_patch_table_export_overwrites_only_its_run_date_partition(spark, tmp_path):
    export.export_patch_table(
        make_observations(spark, (0, 0)),
        date(2024, 12, 1),
        str(tmp_path),
        SMALL_FILE_LAYOUT,
    )
    export.export_patch_table(
        make_observations(spark, (4, 0), (8, 0)),
        RUN_DATE,
        str(tmp_path),
        SMALL_FILE_LAYOUT,
    )
    export.export_patch_table(
        make_observations(spark, (12, 0)), RUN_DATE, str(tmp_path), SMALL_FILE_LAYOUT
    )
    stored_df = spark.read.parquet(str(tmp_path)).select("run_date", "patch_col")
    assert_same_rows(stored_df, [(date(2024, 12, 1), 0), (RUN_DATE, 3)])
    assert (
        json.loads((tmp_path / "run_date=2025-01-01/_layout.json").read_text())[
            "patchSize"
        ]
        == 4
    )


def test_failed_stage_aborts_run_and_restart_skips_completed_stages(spark, tmp_path):
    bucket = tmp_path / "bucket"
    empty_df = make_observations(spark)

    def run(observations, model=MODEL):
        return as_tuples(
            yearly.run_year(
                observations, RUN_DATE, model, str(bucket), SMALL_FILE_LAYOUT
            )
        )

    first = run(make_observations(spark, (0, 0), (15, 3)))
    file_stats = snapshot_file_stats(bucket)
    published_versions = open_map_collection(spark, str(bucket)).versions()
    assert len(first) == 2
    assert run(empty_df) == first
    assert snapshot_file_stats(bucket) == file_stats

    # Simulate a corrupt shard. A run with a different model reads it when rescoring the export.
    shard = bucket / "2025-01-01/download/image_00001.tfrecord.gz"
    content = shard.read_bytes()
    shard.write_bytes(content[:-5])
    with pytest.raises(RuntimeError, match="bad_gzip"):
        run(empty_df, OTHER_MODEL)
    assert open_map_collection(spark, str(bucket)).versions() == published_versions

    shard.write_bytes(content)
    second = run(empty_df, OTHER_MODEL)
    assert sorted(row[:5] for row in second) == sorted(row[:5] for row in first)
    assert sorted(second) != sorted(first)
    assets = (
        Catalog(spark, str(bucket))
        .assets.read()
        .select("asset_id", "time_start", "n_files")
    )
    assert_same_rows(assets, [("bucket/image_predict_2025-01-01", RUN_DATE, 2)])


def test_yearly_run_does_not_reuse_output_overwritten_by_another_job(spark, tmp_path):
    bucket = f"{tmp_path}/bucket"
    layout = corner_layout(8, 4)
    observations = make_observations(spark, (5, 1))

    def run(model):
        return as_tuples(yearly.run_year(observations, RUN_DATE, model, bucket, layout))

    (first,) = run(MODEL)
    # A full export inserts a patch with no observations before the one the yearly run wrote.
    export.export_imagery(observations, RUN_DATE, bucket, layout)
    (second,) = run(OTHER_MODEL)
    assert second[:5] == first[:5] and None not in second

    store_maps(table(spark, "map_pixels", [map_pixel(7, 7, 0, RUN_DATE.year)]), bucket)
    score.score_record_files(spark, f"{bucket}/*/download/*.gz", str(tmp_path), MODEL)
    assert run(OTHER_MODEL) == [second]


def test_reuploading_run_removes_its_stale_pixels(spark, tmp_path):
    bucket = f"{tmp_path}/bucket"
    publish_dir = f"{tmp_path}/published"
    store_maps(
        table(spark, "map_pixels", [map_pixel(7, 7, 0, RUN_DATE.year)]), publish_dir
    )
    for cell in (0, 0), (5, 1):
        export.export_imagery(
            make_observations(spark, cell), RUN_DATE, bucket, corner_layout(8, 4)
        )
        score.score_record_files(
            spark, f"{bucket}/*/download/*.gz", str(tmp_path), MODEL
        )
        upload_run_folders(spark, f"{bucket}/{RUN_DATE}", publish_dir)
        assert_same_rows(
            open_map_collection(spark, publish_dir)
            .read()
            .select("grid_col", "grid_row"),
            [cell, (7, 7)],
        )


def test_backfill_skips_completed_dates_and_matches_single_date_runs(
    spark, observations, tmp_path
):
    dates = [date(2019, 1, 1), date(2024, 2, 29), RUN_DATE]
    single_date_rows = as_tuples(
        backfill.backfill(
            observations, dates[:2], MODEL, f"{tmp_path}/a", dates_per_pass=1
        )
    )
    file_stats = snapshot_file_stats(tmp_path / "a", "*.parquet")
    resumed_df = backfill.backfill(observations, dates, MODEL, f"{tmp_path}/a")
    assert snapshot_file_stats(tmp_path / "a", "*.parquet").items() > file_stats.items()
    assert len(list(tmp_path.rglob("part=2024-02-29"))) == 1
    assert_same_rows(resumed_df.filter("run_date < '2025'"), single_date_rows)
    assert_same_rows(
        resumed_df, backfill.backfill(observations, dates, MODEL, f"{tmp_path}/b")
    )


@pytest.mark.usefixtures("either_plan")
def test_composite_refresh_matches_full_rebuild_and_is_idempotent(
    spark, odd_dir, observations, tmp_path
):
    composite = StoredComposite(spark, str(tmp_path), RUN_DATE)
    composite.build(observations)
    initial_versions = composite.table.versions()
    composite.refresh(observations)
    refreshed_versions = composite.table.versions()
    assert (
        {
            block
            for block in initial_versions
            if initial_versions[block] != refreshed_versions[block]
        }
        == {"0_0"}
        < initial_versions.keys()
    )
    rebuilt_df = clear_composite(read_samples(spark, odd_dir, RUN_YEAR)).drop("n_clear")
    assert_same_rows(composite.read().select(rebuilt_df.columns), rebuilt_df)

    composite.refresh(observations)
    assert composite.table.versions() == refreshed_versions
    late_arriving_row = observation(5000, 3000, 0, ingested_at=utc(2026, 1, 1))
    composite.refresh(
        observations.union(table(spark, "observations", [late_arriving_row]))
    )
    assert composite.table.versions().items() > refreshed_versions.items()
