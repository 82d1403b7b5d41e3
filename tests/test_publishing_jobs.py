"""Tests for the catalog, image collection, merge and retention jobs, with a focus on reruns."""

import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from landloom.operators import layout, seams
from landloom.operators.sidecars import parse_run_layouts
from landloom.plans import publish, retention, rewrite
from landloom.sources.tables import read_table
from tests import odd_tables
from tests.compare import as_tuples, assert_same_rows
from tests.rows import listing_entry, map_pixel, pixel_score, sidecar, table, utc

RUN_A = "store://a/2020-01-01"
RUN_B = "store://b/2021-01-01"
ONE_HOT = [(1.0, 0.0, 0.0), (0.0, 1.0, 0.0), (0.0, 0.0, 1.0)]


def make_one_pixel_runs(spark, class_by_run):
    return table(
        spark,
        "pixel_scores",
        [
            pixel_score(run, "0,1,0", ONE_HOT[code])
            for run, code in class_by_run.items()
        ],
    )


@pytest.fixture
def one_pixel_layouts(spark):
    return table(spark, "run_files", [sidecar(run, 1, 1, 1) for run in (RUN_A, RUN_B)])


def test_republishing_replaces_asset_and_its_files(spark, tmp_path):
    outputs = [
        listing_entry(f"{run}/predict/{shard}.tfrecord")
        for run in (RUN_A, RUN_B)
        for shard in (0, 1)
    ]
    sidecars = [
        sidecar(run, 1, 1, 1) for run in (RUN_A, RUN_B, "store://unscored/2020-01-01")
    ]
    publish.publish_runs(
        table(spark, "run_files", (outputs + sidecars) * 2), str(tmp_path)
    )
    publish.publish_runs(
        table(spark, "run_files", [outputs[0], sidecars[0]]), str(tmp_path)
    )

    catalog = publish.Catalog(spark, str(tmp_path))
    expected_assets = [
        (
            "a/image_predict_2020-01-01",
            date(2020, 1, 1),
            RUN_A,
            sidecars[0]["path"],
            1,
            100,
        ),
        (
            "b/image_predict_2021-01-01",
            date(2021, 1, 1),
            RUN_B,
            sidecars[1]["path"],
            2,
            200,
        ),
    ]
    assert_same_rows(catalog.assets.read(), expected_assets)
    assert_same_rows(
        catalog.files.read().select("path"), [[outputs[i]["path"]] for i in (0, 2, 3)]
    )
    failures = publish.read_unpublished_runs(spark, str(tmp_path))
    assert_same_rows(failures, [("store://unscored/2020-01-01", "no_predictions")])


def test_reupload_overwrites_only_its_own_run(spark, one_pixel_layouts, tmp_path):
    images = publish.ImageCollection(spark, str(tmp_path))
    images.upload_scores(
        make_one_pixel_runs(spark, {RUN_A: 0, RUN_B: 1}), one_pixel_layouts
    )
    images.upload_scores(make_one_pixel_runs(spark, {RUN_A: 2}), one_pixel_layouts)
    assert_same_rows(
        images.read().select("run_folder", "prediction"), [(RUN_A, 2), (RUN_B, 1)]
    )
    assert (
        len(
            [
                file
                for file in images.read([date(2020, 1, 1)]).inputFiles()
                if "/pixels/" in file
            ]
        )
        == 1
    )


def test_run_stays_rejected_until_reuploaded(spark, one_pixel_layouts, tmp_path):
    images = publish.ImageCollection(spark, str(tmp_path))
    images.upload_scores(
        make_one_pixel_runs(spark, {RUN_A: 0, RUN_B: 1}), one_pixel_layouts.limit(0)
    )
    images.upload_scores(make_one_pixel_runs(spark, {RUN_A: 0}), one_pixel_layouts)
    assert_same_rows(
        publish.read_rejected_runs(spark, str(tmp_path)), [(RUN_B, "no_layout")]
    )


def test_file_and_score_uploads_produce_same_images_and_rejections(
    spark, odd_dir, tmp_path
):
    # Exclude the extra pixel: files do not store idx, so it would mask the missing pixel.
    scores = read_table(spark, odd_dir, "pixel_scores").filter(
        "run_folder LIKE 'store:%' AND pixel_key != '10,97,4'"
    )
    listing = read_table(spark, odd_dir, "run_files")
    files = (
        rewrite.write_prediction_shards(scores, f"{tmp_path}/store")
        .select("path", "location")
        .distinct()
    )
    from_scores, from_files = (
        publish.ImageCollection(spark, f"{tmp_path}/{name}") for name in "ab"
    )
    expected_rejections = [
        (odd_tables.SHORT_RUN, "wrong_patch_count"),
        (odd_tables.HOLED_RUN, "broken_patches"),
        (odd_tables.BARE_RUN, "no_layout"),
    ]
    assert_same_rows(from_scores.upload_scores(scores, listing), expected_rejections)
    assert_same_rows(from_files.upload_files(files, listing), expected_rejections)
    assert_same_rows(from_files.read(), from_scores.read())


def test_merge_is_idempotent_and_leaves_other_maps_unchanged(
    spark, one_pixel_layouts, tmp_path
):
    pixels = [
        map_pixel(0, 0, 0, 2019),
        map_pixel(0, 0, 0, 2020),
        map_pixel(1, 0, None, 2020),
    ]
    publish.store_maps(table(spark, "map_pixels", pixels), str(tmp_path))
    collection = publish.open_map_collection(spark, str(tmp_path))
    scores = make_one_pixel_runs(spark, {RUN_A: 1, RUN_B: 2})
    original_version = collection.versions()["2019-01-01"]

    merged = publish.merge_into_collection(
        scores, one_pixel_layouts, str(tmp_path)
    ).pixels.collect()
    actions = {(row.time_start.year, row.grid_col): row.action for row in merged}
    assert actions == {
        (2019, 0): "kept",
        (2020, 0): "updated",
        (2020, 1): "kept",
        (2021, 0): "inserted",
    }
    after_first_merge = as_tuples(collection.read())
    publish.merge_into_collection(scores, one_pixel_layouts, str(tmp_path))
    assert_same_rows(collection.read(), after_first_merge)
    assert collection.versions()["2019-01-01"] == original_version


def test_places_all_pixels_of_oversized_patch(spark):
    patch_size, idx = 300, F.col("id")
    scores = spark.range(patch_size * patch_size).select(
        F.lit(RUN_A).alias("run_folder"),
        F.concat(F.lit("0,1,"), idx).alias("pixel_key"),
        F.array(idx * 1.0, F.lit(0.0), F.lit(0.0)).alias("probabilities"),
    )
    pixels = layout.place_scores(
        scores,
        parse_run_layouts(
            table(spark, "run_files", [sidecar(RUN_A, patch_size, 1, 1)])
        ),
    ).pixels
    assert (
        pixels.filter(
            F.col("bare_prob") == F.col("y") * patch_size + F.col("x")
        ).count()
        == patch_size * patch_size
    )


def test_seam_contrast_detects_out_of_order_patches(spark):
    def generate_checkerboard_scores(run, patch_order):
        for position, patch_no in enumerate(patch_order):
            for idx in range(16):
                x = patch_no % 6 * 4 + idx % 4
                y = patch_no // 6 * 4 + idx // 4
                yield pixel_score(
                    run, f"0,{position},{idx}", ONE_HOT[(x // 7 + y // 7) % 3]
                )

    scores = [
        *generate_checkerboard_scores(RUN_A, range(36)),
        *generate_checkerboard_scores(RUN_B, random.Random(0).sample(range(36), 36)),
    ]
    layouts = parse_run_layouts(
        table(spark, "run_files", [sidecar(run, 4, 6, 36) for run in (RUN_A, RUN_B)])
    )
    pixels = layout.place_scores(table(spark, "pixel_scores", scores), layouts).pixels
    excess_by_run = {
        row.run_folder: row.excess
        for row in seams.compute_seam_contrast(pixels, layouts).collect()
    }
    assert excess_by_run[RUN_A] <= 0 and excess_by_run[RUN_B] > 0.3


def test_extending_retention_clears_previously_planned_deletions(spark, tmp_path):
    listing = table(
        spark,
        "run_files",
        [listing_entry("old", created_at=utc(2023, 1, 1)), listing_entry("new")],
    )
    retention.plan_expiry(listing, date(2025, 1, 1), str(tmp_path))
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/objects/fate=delete").select("path"), [["old"]]
    )
    expiry_plan = retention.plan_expiry(
        listing, date(2025, 1, 1), str(tmp_path), retention_days=1000
    )
    assert_same_rows(
        expiry_plan.select("path", "fate"), [("old", "keep"), ("new", "keep")]
    )
