"""Test the built-in queries against their reference SQL and on empty tables."""

import sys

import pytest

from landloom.cli import get_builtin_queries
from landloom.sources.tables import SCHEMAS
from tests.compare import assert_matches_sql
from tests.rows import model_weights, write_tables

QUERIES = get_builtin_queries()
SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
    )
}
# One query for each operation that uses a separate plan for hot keys.
SKEW_HANDLING_QUERIES = [
    "median_composite",
    "greenest_pixel_composite",
    "medoid_composite",
    "gap_filled_composite",
    "monthly_ndvi_series",
    "area_ndvi_series",
    "find_missed_clouds",
    "widen_cloud_mask",
    "snap_to_grid",
    "classify_scenes_and_vote",
    "backfill_land_cover",
    "sample_composite_at_points",
    "expire_old_objects",
    "upload_predictions",
    "stream_assemble_patches",
]


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    tables = dict.fromkeys(SCHEMAS, ()) | {"model_weights": [model_weights()]}
    return write_tables(tmp_path_factory.mktemp("empty"), **tables)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_matches_sql_on_sample_tables(spark, sample_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, sample_dir), sample_dir, SQL_STATEMENTS[name]
    )


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_matches_sql_on_edge_cases(spark, odd_dir, name):
    assert (
        assert_matches_sql(QUERIES[name](spark, odd_dir), odd_dir, SQL_STATEMENTS[name])
        > 0
    )


@pytest.mark.usefixtures("hot_groups")
@pytest.mark.parametrize("name", SKEW_HANDLING_QUERIES)
def test_matches_sql_with_hot_keys(spark, odd_dir, name):
    assert_matches_sql(QUERIES[name](spark, odd_dir), odd_dir, SQL_STATEMENTS[name])


def test_export_without_observations_contains_only_fill_values(spark, empty_dir):
    assert assert_matches_sql(
        QUERIES["export_imagery"](spark, empty_dir),
        empty_dir,
        SQL_STATEMENTS["export_imagery"],
    )


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - {"export_imagery"}))
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
