"""Query tests on small synthetic inputs, with expected results computed by hand independently of the SQL."""

import json
import math
from datetime import date

import pytest

from landloom.cli import get_builtin_queries
from landloom.functions.bands import BANDS
from tests.compare import assert_same_rows
from tests.rows import (
    listing_entry,
    map_pixel,
    model_weights,
    observation,
    grid_to_lon_lat,
    utc,
    write_tables,
)

RUN = "store://b/2024-01-01"
# Suffixes that make a JSON object invalid as a single value, but may be accepted if a parser wraps the input.
JSON_INJECTION_SUFFIXES = [
    '], "x": [1',
    '],"closed":true} junk',
    "} junk",
    ', "x": 1',
    ', "x"]',
    " {}",
    ",",
]


@pytest.fixture
def check(spark, tmp_path):
    """Return a helper that runs a query on the given tables and asserts the selected columns match expected rows."""

    def assert_query_result(query_name, columns, expected, **tables):
        result_df = get_builtin_queries()[query_name](
            spark, write_tables(tmp_path, **tables)
        )
        assert_same_rows(result_df.select(columns.split()), expected, tolerance=1e-7)

    return assert_query_result


def year_start(year):
    return date(year, 1, 1)


def make_class_histories(*classes_by_cell):
    """Build yearly map pixels from 2018, one string per cell: digit = class, ``?`` = null class, space = no row."""
    entries = (
        (col, 2018 + i, char)
        for col, history in enumerate(classes_by_cell)
        for i, char in enumerate(history)
    )
    return [
        map_pixel(col, 0, None if char == "?" else int(char), year)
        for col, year, char in entries
        if char != " "
    ]


def constant_model(name, *probabilities):
    biases = [math.log(probability) for probability in probabilities]
    return model_weights(name) | {
        "output_weights": [[0.0] * 3] * 8,
        "output_bias": biases,
    }


def patch(path, values):
    return {"path": path, "end_offset": 1} | dict.fromkeys(BANDS, values)


def test_plan_requested_runs_flags_duplicate_and_invalid_requests(check):
    bodies = [
        '{"input":"a"}',
        ' {"x": [1], "input": "a"} ',
        '{"input":"A"}',
        '{"input":7}',
        '[{"input":"a"}]',
        None,
    ]
    bodies += [bodies[0] + suffix for suffix in JSON_INJECTION_SUFFIXES]
    rows = [
        {"request_id": i, "requested_at": utc(2024, 2, 29, 23), "body": body}
        for i, body in enumerate(bodies)
    ]
    run = (date(2023, 2, 28), "a/image_predict_2024-02-29")
    expected = [
        (0, "planned", *run),
        (1, "repeat", *run),
        *((i, "rejected", None, None) for i in range(2, len(rows))),
    ]
    check(
        "plan_requested_runs",
        "request_id status window_start asset_id",
        expected,
        run_requests=rows,
    )


def test_read_sidecars_computes_bounds_and_flags_missing_or_invalid_files(check):
    metadata = {"originLon": 10, "originLat": 50, "pixelSize": 0.5}
    metadata |= {"patchSize": 4, "patchesPerRow": 3, "totalPatches": 4}
    bodies = [
        json.dumps(metadata) + suffix for suffix in ("", *JSON_INJECTION_SUFFIXES)
    ]
    files = [
        listing_entry(f"store://b{i}/2024-01-01/download/a.json", body=body)
        for i, body in enumerate(bodies)
    ]
    expected = [
        ("valid", 12, 8, 16.0, 46.0),
        ("missing", *[None] * 4),
        *[("invalid", *[None] * 4)] * len(files[1:]),
    ]
    check(
        "read_sidecars",
        "status width height east south",
        expected,
        run_files=[*files, listing_entry(f"{RUN}/predict/x")],
    )


def test_reconcile_run_shards_assigns_status_per_shard(check):
    inputs = [
        listing_entry(f"{RUN}/download/{name}.tfrecord.gz")
        for name in "a_ a_1 a_2 a_3 a_4 a_5 b_5".split()
    ]
    outputs = [("1", 9), ("2", 0), ("3", 9, utc(2024, 2, 1)), ("04", 9)]
    files = inputs * 2 + [
        listing_entry(f"{RUN}/predict/{key}.tfrecord", *metadata)
        for key, *metadata in outputs
    ]
    statuses = {
        "": "no_key",
        "1": "done",
        "2": "empty",
        "3": "outdated",
        "4": "missing",
        "04": "orphan",
    }
    check(
        "reconcile_run_shards",
        "shard status",
        [*statuses.items(), ("5", "collision")],
        run_files=files,
    )


def test_time_run_stages_computes_durations_and_throughput(check):
    names = [
        "download/a_0.tfrecord.gz",
        "download/a_1.tfrecord.gz",
        "predict/0.tfrecord",
    ]
    files = [
        listing_entry(f"{RUN}/{name}", 300, utc(2024, 1, 1, 0, minute))
        for name, minute in zip(names, (0, 2, 7))
    ]
    columns = "input_bytes output_bytes export_seconds scoring_seconds bytes_per_second"
    check(
        "time_run_stages", columns, [(600, 300, 120.0, 300.0, 2.0)], run_files=files * 2
    )


def test_medoid_composite_breaks_ties_by_highest_scene_id(check):
    rows = [
        observation(scene_id, spectrum=[value] * 6)
        for scene_id, value in enumerate([100, 200, 400, 900])
    ]
    rows += [rows[0], observation(8, pixel_qa=32), observation(9, b7=None)]
    # The median is 300, so scenes 1 and 2 tie at a distance of 6 * 100**2; the higher scene ID is selected.
    check(
        "medoid_composite",
        "n_candidates scene_id distance b2",
        [(4, 2, 60_000.0, 0.04)],
        observations=rows,
    )


def test_greenest_pixel_composite_selects_highest_valid_ndvi(check):
    rows = [
        observation(1, b4=100, b5=300, acquired=date(2024, 7, 1)),
        observation(2, b4=200, b5=600),
    ]
    rows += [
        observation(3, b4=400, b5=500),
        observation(4, b4=1, b5=999, pixel_qa=8),
        observation(5, b4=-5, b5=5),
    ]
    check(
        "greenest_pixel_composite",
        "n_candidates scene_id ndvi b5",
        [(3, 1, 0.5, 0.03)],
        observations=rows,
    )


def test_dilate_cloud_mask_counts_cloudy_neighbors_within_scene(check):
    cloudy = [
        observation(1, 5, 5, pixel_qa=32),
        observation(1, 7, 7, pixel_qa=8),
        observation(1, 2, 5, pixel_qa=None),
    ]
    clear = [
        observation(1, 6, 6),
        observation(1, 5.2, 5),
        observation(1, 3, 5),
        observation(2, 6, 5),
    ]
    columns = "scene_id grid_col grid_row n_cloudy_cells"
    check(
        "widen_cloud_mask",
        columns,
        [(1, 6, 6, 2), (1, 5, 5, 1)],
        observations=cloudy + clear * 2,
    )


def test_land_cover_transitions_computes_area_and_share(check):
    expected = [
        (year_start(2018), 0, 1, 2, 0.18, 2 / 3),
        (year_start(2018), 0, 0, 1, 0.09, 1 / 3),
    ]
    columns = "from_date from_class to_class n_cells hectares share"
    check(
        "land_cover_transitions",
        columns,
        expected,
        map_pixels=make_class_histories("01", "01", "00", "2 1", "2?1"),
    )


def test_lasting_class_changes_ignores_transient_changes(check):
    expected = [
        (0, year_start(2021), year_start(2019), 0, 1, 3),
        (2, year_start(2021), year_start(2020), 2, 0, 2),
    ]
    columns = "grid_col changed_on last_before from_class to_class n_maps"
    check(
        "lasting_class_changes",
        columns,
        expected,
        map_pixels=make_class_histories("002111", "00100", "2?20 0", "0001"),
    )


def test_map_accuracy_computes_confusion_matrix(check):
    surveys = enumerate([(0, 0), (0, 0), (0, 1), (1, 1), (2, 2)])
    defaults = {"surveyed_on": date(2019, 5, 1)}
    points = [
        {"point_id": i, "land_class": label} | defaults | grid_to_lon_lat(col, 0)
        for i, (col, label) in surveys
    ]
    expected = [
        (0, 0, 2, 1.0, 2 / 3),
        (0, 1, 0, 0.0, 0.0),
        (0, 2, 0, 0.0, None),
        (1, 0, 1, 0.5, 1 / 3),
    ]
    expected += [
        (1, 1, 1, 0.5, 1.0),
        (1, 2, 0, 0.0, None),
        (2, 0, 0, None, 0.0),
        (2, 1, 0, None, 0.0),
    ]
    expected = [(*row, 0.75) for row in (*expected, (2, 2, 0, None, None))]
    columns = "land_class map_class n_points share_of_surveyed share_of_mapped overall_accuracy"
    check(
        "map_accuracy",
        columns,
        expected,
        field_points=points,
        map_pixels=make_class_histories("20", "21", "2?"),
    )


def test_preview_map_changes_compares_published_and_predicted_classes(check):
    tables = {
        "observations": [observation(1, col) for col in range(3)],
        "map_pixels": make_class_histories("02", "2?"),
    }
    tables["model_weights"] = [constant_model("deployed", 0.1, 0.6, 0.3)]
    columns = "published_class new_class n_cells mean_confidence"
    check("preview_map_changes", columns, [(2, 1, 2, 0.6), (None, 1, 1, 0.6)], **tables)
