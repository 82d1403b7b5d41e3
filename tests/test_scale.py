"""Tests for query plan properties that affect performance on large and skewed tables."""

import io
import re
from contextlib import redirect_stdout
from datetime import date

import pytest
from pyspark.sql import functions as F

from landloom.functions.geometry import CELL
from landloom.operators import areas, cells, scoring, skew, surveys
from landloom.operators.composites import compute_band_medians, median_composite
from landloom.operators.maps import overview_pyramid
from landloom.operators.observations import detect_missed_clouds, select_samples
from landloom.operators.skew import apply_per_group, skew_join
from landloom.plans import export, score
from landloom.queries import composites, imagery, maps, models, scores
from landloom.queries.inputs import RUN_DATE, load_deployed_model
from landloom.sources.tables import read_table
from tests.compare import assert_same_rows
from tests.rows import observation, grid_to_lon_lat, table


def get_query_plan(df, mode="simple"):
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def count_pushed_bbox_filters(df):
    """Count the bounding box filters pushed down to each scan, based on their lower longitude bounds."""
    pushed_filters = re.findall("PushedFilters: (.*)", get_query_plan(df, "formatted"))
    return [filters.count("GreaterThanOrEqual(lon,") for filters in pushed_filters]


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame of 3000 rows: a third have key 0 and the rest have unique keys."""
    return spark.range(3000).withColumn(
        "key", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    )


@pytest.fixture
def small_tasks(spark):
    """Target 100 rows per task and disable automatic broadcast joins."""
    settings = {
        "spark.landloom.taskRows": "100",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def make_sample_stacks(spark, n_cells):
    """Build ten synthetic samples per cell: eight dark samples and a duplicated bright sample from scene 0."""
    scene_b2_pairs = [
        (0, 3000),
        (0, 3000),
        *((scene, 300 + scene) for scene in range(1, 9)),
    ]
    rows = [
        observation(scene, col, b2=b2)
        for col in range(n_cells)
        for scene, b2 in scene_b2_pairs
    ]
    return select_samples(table(spark, "observations", rows))


def cell_shuffle_partition_counts(df):
    """Return the partition count of each shuffle keyed by cell."""
    return [
        int(n)
        for n in re.findall(
            r"Exchange hashpartitioning\(cell#\w+, (\d+)\)", get_query_plan(df)
        )
    ]


def test_composite_pushes_down_date_and_region_filters_and_prunes_columns(
    spark, sample_dir
):
    plan = get_query_plan(composites.median_composite(spark, sample_dir), "formatted")
    pushed_filters, read_schema = (
        re.search(f"{label}: (.*)", plan)[1]
        for label in ("PushedFilters", "ReadSchema")
    )
    for predicate in (
        "GreaterThanOrEqual(acquired,2024-01-01)",
        "LessThan(acquired,2025-01-01)",
        "LessThanOrEqual(lon,",
    ):
        assert predicate in pushed_filters
    assert not re.search("b10|tile_id|ingested_at", read_schema)


@pytest.mark.parametrize(
    "query",
    [
        composites.median_composite,
        composites.medoid_composite,
        composites.greenest_pixel_composite,
        composites.gap_filled_composite,
        composites.clear_view_gaps,
        imagery.find_missed_clouds,
        imagery.snap_to_grid,
        maps.lasting_class_changes,
        scores.assemble_prediction_patches,
    ],
)
def test_plan_has_one_shuffle_and_no_python_udfs(spark, sample_dir, query):
    plan = get_query_plan(query(spark, sample_dir))
    assert plan.count("Exchange") == 1
    assert not re.search("Python|Arrow|Pandas", plan)


def test_export_shuffles_twice_and_defers_padding_until_write(spark, sample_dir):
    observations = read_table(spark, sample_dir, "observations")
    plan = get_query_plan(
        export.build_region_patches(observations, RUN_DATE, export.STANDARD_LAYOUT)
    )
    assert plan.count("Exchange") == 2
    assert not re.search("Python|Arrow|Pandas", plan)


def test_patch_deduplication_matches_with_and_without_broadcast(
    spark, odd_dir, monkeypatch
):
    patches = read_table(spark, odd_dir, "band_patches")
    model = load_deployed_model(spark, odd_dir)
    broadcast_df = scoring.score_patches(patches, model)
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    shuffled_df = scoring.score_patches(patches, model)
    assert "Broadcast" not in get_query_plan(shuffled_df)
    assert_same_rows(shuffled_df, broadcast_df)


def test_file_contents_are_not_shuffled_before_scoring(
    spark, sample_dir, tmp_path, monkeypatch
):
    plans, score_shards = [], score.score_shards
    monkeypatch.setattr(
        score,
        "score_shards",
        lambda *args: plans.append(get_query_plan(args[0])) or score_shards(*args),
    )
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        files = read_table(spark, sample_dir, "shard_files")
        model = load_deployed_model(spark, sample_dir)
        score.resume_scoring(
            files, str(tmp_path), model, read_table(spark, sample_dir, "run_files")
        )
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert " Exchange" not in plans[0]


def test_area_bounds_are_pushed_down_to_scan(spark, sample_dir):
    clipped = areas.join_areas(
        *(
            read_table(spark, sample_dir, name)
            for name in ("observations", "export_areas")
        )
    )
    pushed_filters = re.search(
        "PushedFilters: (.*)", get_query_plan(clipped, "formatted")
    )[1]
    assert all(
        f"{op}OrEqual({axis}," in pushed_filters
        for op in ("GreaterThan", "LessThan")
        for axis in ("lon", "lat")
    )


def test_hot_key_is_detected_despite_small_file_size(spark, tmp_path):
    spark.range(400_000).select(F.lit(0).alias("key")).write.parquet(f"{tmp_path}/rows")
    df = spark.read.parquet(f"{tmp_path}/rows")
    flagged = apply_per_group(
        df, ["key"], lambda subset, groups: subset.withColumn("hot", F.lit(groups.hot))
    )
    assert flagged.distinct().collect() == [(0, True)]


@pytest.mark.usefixtures("small_tasks")
@pytest.mark.parametrize("n_cells", [60, 360])
def test_cells_per_partition_stay_bounded_as_table_grows(spark, n_cells):
    clouds = detect_missed_clouds(make_sample_stacks(spark, n_cells))
    expected = [
        (0, grid_to_lon_lat(col, 0)["lon"], 3000, 305.0, 2.0) for col in range(n_cells)
    ]
    assert_same_rows(
        clouds.select("scene_id", "lon", "b2", "median_b2", "mad_b2"), expected
    )
    assert (
        max(
            row["count"]
            for row in clouds.groupBy(F.spark_partition_id()).count().collect()
        )
        <= 20
    )


@pytest.mark.usefixtures("small_tasks", "hot_groups")
def test_partition_count_for_regular_keys_excludes_hot_key_rows(lopsided):
    def add_partition_id(df, groups):
        return groups.together(df).withColumn("task", F.spark_partition_id())

    rows = apply_per_group(lopsided, ["key"], add_partition_id).collect()
    assert len(rows) == 3000 and len({row.task for row in rows if row.key}) == 20


@pytest.mark.usefixtures("small_tasks")
def test_cell_filter_and_median_aggregation_share_partitioning(spark):
    samples = make_sample_stacks(spark, 100)
    selected_cells = samples.where(F.col("grid_col") < 50).select(*CELL).distinct()
    medians = compute_band_medians(
        samples, {}, {"b2": F.col("b2")}, only=selected_cells
    )
    assert cell_shuffle_partition_counts(medians) == [10, 10]
    assert_same_rows(medians, [(col, 0, 9, 0.0305) for col in range(50)])


@pytest.mark.usefixtures("small_tasks")
def test_survey_join_preserves_sample_partition_count(spark):
    point = {
        "point_id": 1,
        "surveyed_on": date(2024, 7, 1),
        "land_class": 1,
    } | grid_to_lon_lat(3, 0)
    points = surveys.select_labelled_points(table(spark, "field_points", [point]))
    features = surveys.composite_at_points(points, make_sample_stacks(spark, 100))
    assert cell_shuffle_partition_counts(features)[:2] == [10, 10]
    assert_same_rows(features.select("point_id", "n_clear", "b2"), [(1, 9, 0.0305)])


def test_pyramid_levels_share_one_shuffle(spark, sample_dir):
    assert (
        get_query_plan(
            overview_pyramid(read_table(spark, sample_dir, "map_pixels"))
        ).count("Exchange")
        == 1
    )


def test_rank_limit_is_applied_before_shuffle(spark, sample_dir):
    pre_shuffle_plan = get_query_plan(
        maps.least_confident_pixels(spark, sample_dir)
    ).partition("Exchange")[2]
    assert re.search("WindowGroupLimit.*Partial", pre_shuffle_plan)


def test_area_join_falls_back_to_equivalent_shuffle_join_above_edge_limit(
    spark, odd_dir
):
    positions, polygons = (
        read_table(spark, odd_dir, name) for name in ("observations", "export_areas")
    )
    broadcast_df = areas.join_areas(positions, polygons)
    shuffled_df = areas.join_areas(positions, polygons, 0)
    assert "BroadcastHashJoin" in get_query_plan(
        broadcast_df
    ) and "Broadcast" not in get_query_plan(shuffled_df)
    assert_same_rows(shuffled_df, broadcast_df)


@pytest.mark.usefixtures("hot_groups")
def test_shuffled_area_join_splits_skewed_strip_across_partitions(spark):
    square = [
        {"lon": lon, "lat": lat}
        for lon, lat in [(0.0, 0.0), (1.0, 0.0), (1.0, 1.0), (0.0, 1.0)]
    ]
    polygons = table(
        spark,
        "export_areas",
        [{"area_id": n, "area_name": None, "rings": [square]} for n in (1, 2)],
    )
    lat = F.when(F.col("id") < 1000, 0.5).otherwise(0.1)
    positions = spark.range(1003).withColumns({"lon": F.lit(0.5), "lat": lat})
    joined = areas.join_areas(positions, polygons, max_broadcast_edges=0)
    assert_same_rows(
        joined.select("id", "area_id"),
        [(n, area) for n in range(1003) for area in (1, 2)],
    )
    assert (
        max(
            row["count"]
            for row in joined.groupBy(F.spark_partition_id()).count().collect()
        )
        < 1600
    )


@pytest.mark.usefixtures("hot_groups")
def test_median_composite_pushes_down_hot_cell_bbox(spark, sample_dir):
    samples = select_samples(read_table(spark, sample_dir, "observations"))
    baseline = median_composite(samples.withMetadata("grid_col", {}))
    pruned = median_composite(samples)
    (regular_count, hot_count), baseline_counts = count_pushed_bbox_filters(
        pruned
    ), count_pushed_bbox_filters(baseline)
    assert regular_count == 1 < hot_count and baseline_counts == [1, 1]
    assert_same_rows(pruned, baseline)


@pytest.mark.usefixtures("hot_groups")
@pytest.mark.parametrize(
    "query",
    [
        composites.gap_filled_composite,
        composites.monthly_ndvi_series,
        composites.fit_ndvi_seasons,
        imagery.find_missed_clouds,
        models.sample_composite_at_points,
    ],
)
def test_per_cell_queries_push_down_hot_cell_bbox(spark, sample_dir, query):
    assert max(count_pushed_bbox_filters(query(spark, sample_dir))) > 1


def test_distant_hot_cell_clusters_get_separate_bboxes(spark):
    hot_cells = [
        (offset + col, row - offset)
        for offset in (-5000, 0, 9000)
        for col in range(-3, 4)
        for row in range(-3, 4)
    ]
    packed = cells.pack_cell(
        spark.createDataFrame(hot_cells, "grid_col bigint, grid_row bigint")
    )
    boxes = list(cells._hot_cell_bounding_boxes(packed, west=0.0, north=0.0, step=1.0))
    assert 3 <= len(boxes) <= 16 and all(
        box.east - box.west <= 8 and box.north - box.south <= 8 for box in boxes
    )
    for col, row in hot_cells:
        assert any(
            box.west < col < box.east - 1 and box.south + 1 < -row < box.north
            for box in boxes
        )


@pytest.mark.usefixtures("hot_groups")
def test_hot_key_is_split_across_partitions(lopsided):
    def add_partition_info(df, groups):
        return groups.distinct(df).withColumns(
            {"hot": F.lit(groups.hot), "task": F.spark_partition_id()}
        )

    partitioned = apply_per_group(lopsided, ["key"], add_partition_info)
    assert partitioned.count() == 3000
    assert partitioned.where(F.col("hot") != (F.col("key") == 0)).isEmpty()
    assert (
        max(
            row["count"]
            for row in partitioned.where("hot").groupBy("task").count().collect()
        )
        < 400
    )


@pytest.mark.usefixtures("hot_groups")
def test_hot_key_row_numbers_are_consecutive_across_partitions(lopsided):
    numbered = apply_per_group(
        lopsided, ["key"], lambda df, groups: groups.number(df, ["id"], "place")
    )
    assert_same_rows(
        numbered.select("id", "place"),
        [(n, 0 if n % 3 else n // 3) for n in range(3000)],
    )


@pytest.mark.usefixtures("hot_groups")
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_skew_join_matches_standard_join(spark, lopsided, how):
    even_keys = spark.range(0, 3000, 2).select(
        F.col("id").alias("key"), (-F.col("id")).alias("value")
    )
    assert_same_rows(
        skew_join(lopsided, even_keys, ["key"], how),
        lopsided.join(even_keys, "key", how),
    )
