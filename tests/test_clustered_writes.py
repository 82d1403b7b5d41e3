"""Test that jobs that deduplicate and write partitioned output shuffle once and split large partitions across tasks."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from landloom.operators import areas
from landloom.plans import ingest
from landloom.queries.imagery import clip_to_areas
from tests.compare import assert_same_rows
from tests.rows import NAN, observation, grid_to_lon_lat, table, write_tables
from tests.test_scale import get_query_plan, count_pushed_bbox_filters


@pytest.fixture
def written(monkeypatch):
    """Capture the last DataFrame written to each Parquet table, keyed by directory name."""
    written_dfs = {}
    original_parquet = DataFrameWriter.parquet

    def capture_write(writer, path):
        written_dfs[path.rpartition("/")[2]] = writer._df
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_write)
    return written_dfs


@pytest.fixture(autouse=True)
def small_partitions(spark):
    """Size AQE partitions to a few thousand rows and disable automatic broadcast joins and partition coalescing."""
    settings = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    settings["spark.sql.adaptive.coalescePartitions.enabled"] = "false"
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def make_large_scene(spark, n_rows, lon_step, **overrides):
    """Generate synthetic observations for one scene, spaced ``lon_step`` degrees apart from west to east."""
    df = table(spark, "observations", [observation(1, **overrides)]).crossJoin(
        spark.range(n_rows)
    )
    return df.withColumn("lon", F.col("lon") + F.col("id") * lon_step).drop("id")


def make_square_area(area_id, side):
    vertices = [(-1, -1), (side, -1), (side, side), (-1, side)]
    return {
        "area_id": area_id,
        "rings": [[grid_to_lon_lat(*vertex) for vertex in vertices]],
    }


def assert_one_shuffle_and_one_sort(plan):
    assert (
        plan.count("- Exchange"),
        plan.count("- Sort "),
        plan.count("Aggregate"),
    ) == (1, 1, 0)


def test_ingesting_new_day_shuffles_once(spark, tmp_path, written):
    for day in (date(2024, 6, 1), date(2024, 6, 2)):
        df = table(
            spark,
            "observations",
            [observation(day.day, col % 10, acquired=day) for col in range(20)],
        )
        assert ingest.ingest(df, str(tmp_path)).collect() == [(day, 20, 10, 0, 10, 1)]
        assert_one_shuffle_and_one_sort(get_query_plan(written["collection"]))
    assert len(list(tmp_path.glob("collection/*/*/*.parquet"))) == 2


@pytest.mark.parametrize("day", [date(2024, 6, 1), None])
def test_large_date_partition_is_deduplicated_and_split_across_tasks(
    spark, tmp_path, day
):
    scene = make_large_scene(spark, 120_000, 1e-9, acquired=day)
    ingest.ingest(scene.union(scene), str(tmp_path))
    rows_per_file = [
        pq.read_metadata(file).num_rows
        for file in tmp_path.glob("collection/*/*/*.parquet")
    ]
    assert (
        sum(rows_per_file)
        == ingest.read_collection(spark, str(tmp_path)).distinct().count()
        == 120_000
    )
    assert max(rows_per_file) < 50_000


def test_heavily_duplicated_row_is_deduplicated_before_shuffle(
    spark, tmp_path, written
):
    report = ingest.ingest(make_large_scene(spark, 30_000, 0), str(tmp_path))
    assert report.drop("acquired").collect() == [(30_000, 29_999, 0, 1, 1)]
    assert (
        "HashAggregate"
        in get_query_plan(written["collection"]).rpartition("- Exchange")[2]
    )


def test_clipping_shuffles_observations_once(spark, tmp_path, written):
    rows = [observation(1, col % 10) for col in range(20)]
    data_dir = write_tables(
        tmp_path,
        observations=rows,
        export_areas=[make_square_area(1, 2.5), make_square_area(2, 4.5)],
    )
    assert_same_rows(
        clip_to_areas(spark, data_dir).select("area_id", "n_observations"),
        [(1, 3), (2, 5)],
    )
    plan_without_area_index = get_query_plan(written["observations"]).partition(
        "BroadcastExchange"
    )[0]
    assert_one_shuffle_and_one_sort(plan_without_area_index)


def test_clipping_drops_only_exact_duplicates_with_null_and_shared_keys(
    spark, tmp_path
):
    base_row = observation(1, b3=None)
    invalid_coord_rows = [observation(2, lon=NAN), observation(2, lat=None)]
    rows = [base_row, observation(None), *invalid_coord_rows] * 2 + [
        base_row | {"pixel_qa": None}
    ]
    data_dir = write_tables(
        tmp_path,
        observations=rows,
        export_areas=[
            make_square_area(1, 2),
            make_square_area(None, 2),
            {"area_id": 3},
        ],
    )
    expected = [
        (area_id, *scene_stats)
        for area_id in (1, None)
        for scene_stats in ((1, 2, 1), (None, 1, 1))
    ]
    assert_same_rows(
        clip_to_areas(spark, data_dir).select(
            "area_id", "scene_id", "n_observations", "n_clear"
        ),
        expected,
    )


def test_large_area_is_split_across_tasks_and_small_area_is_not(spark):
    scene = make_large_scene(spark, 120_000, 1e-6)
    polygons = table(
        spark, "export_areas", [make_square_area(1, 500), make_square_area(2, 2)]
    )
    partition_counts = (
        areas.clip_observations(scene.union(scene), polygons)
        .groupBy("area_id", F.spark_partition_id())
        .count()
    )
    large_counts, small_counts = (
        [row["count"] for row in partition_counts.collect() if row.area_id == area_id]
        for area_id in (1, 2)
    )
    assert (
        sum(large_counts) == 120_000
        and max(large_counts) < 50_000
        and len(small_counts) == 1
    )


def test_small_scenes_in_large_area_are_not_split_across_tasks(spark):
    df = make_large_scene(spark, 120_000, 1e-6).withColumn(
        "scene_id", F.pmod(F.xxhash64("lon"), F.lit(400))
    )
    clipped = areas.clip_observations(
        df.union(df), table(spark, "export_areas", [make_square_area(1, 500)])
    )
    partition_stats = clipped.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.count_distinct("scene_id")
    )
    _, n_rows, n_scenes = zip(*partition_stats.collect())
    assert sum(n_rows) == 120_000 and max(n_rows) < 50_000 and sum(n_scenes) == 400


def test_sampled_area_join_pushes_bbox_filter_down_to_scan(spark, tmp_path):
    df = spark.read.parquet(
        f"{write_tables(tmp_path, observations=[observation(1)])}/observations.parquet"
    )
    assert count_pushed_bbox_filters(
        areas.join_areas(
            df, table(spark, "export_areas", [make_square_area(1, 2)]), fraction=0.5
        )
    ) == [1]
