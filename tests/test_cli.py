"""End-to-end tests for the CLI."""

import json

import pytest

from landloom.cli import main, get_builtin_queries
from landloom.plans.publish import Catalog, ImageCollection, open_map_collection
from landloom.plans.score import read_scoring_report
from tests.rows import (
    SPECTRA,
    model_weights,
    observation,
    grid_to_lon_lat,
    write_tables,
)


@pytest.fixture
def landloom(spark, tmp_path):
    """Return a function that runs a CLI command against a directory with four observations and a model."""
    cells = [(0, 0), (1, 3), (9, 0), (2, 6)]
    rows = [observation(1, *cell, SPECTRA[i % 3]) for i, cell in enumerate(cells)]
    write_tables(tmp_path, observations=rows, model_weights=[model_weights()])
    (west, north), (east, south) = (
        grid_to_lon_lat(-0.5, -0.5).values(),
        grid_to_lon_lat(11, 7).values(),
    )
    placeholders = {
        "imagery": f"--observations {tmp_path}/observations.parquet",
        "model": f"--model {tmp_path}/model_weights.parquet",
        "layout": f"--run-date 2025-01-01 --patch-side 4 --max-file-bytes 1200 --region {west} {south} {east} {north}",
    }
    return lambda command, *extra_args: main(
        [*command.format(here=tmp_path, **placeholders).split(), *extra_args]
    )


def test_corrupt_shard_fails_scoring_and_excludes_run_from_catalog(
    spark, landloom, tmp_path, capsys
):
    landloom("export {imagery} {layout} --output {here}/store/bucket")
    (tmp_path / "store/bucket/2025-01-01/download/image_00001.tfrecord.gz").write_bytes(
        b"made-up damage"
    )
    assert (
        landloom(
            "score --input {here}/store/*/*/download/*.gz {model} --output {here}/store --resume"
        )
        == 1
    )
    assert "bad_gzip" in capsys.readouterr().out
    assert (
        landloom("upload --input {here}/store/bucket/* --output {here}/published") == 1
    )
    assert "wrong_patch_count" in capsys.readouterr().out
    assert Catalog(spark, f"{tmp_path}/published").assets.read().isEmpty()


def test_stale_predictions_are_not_published(spark, landloom, tmp_path, capsys):
    score_cmd = (
        "score --input {here}/store/*/*/download/*.gz {model} --output {here}/store"
    )
    upload_cmd = "upload --input {here}/store/bucket/* --output {here}/published"
    export_cmd = "export {imagery} {layout} --output {here}/store/bucket"
    assert [landloom(command) for command in (export_cmd, score_cmd, export_cmd)] == [
        0,
        0,
        0,
    ]
    assert landloom(upload_cmd) == 1 and "outdated" in capsys.readouterr().out

    (tmp_path / "store/bucket/2025-01-01/download/image_00000.tfrecord.gz").write_bytes(
        b"made-up damage"
    )
    assert landloom(score_cmd) == 1
    assert (
        tmp_path / "store/bucket/2025-01-01/predict/00000.tfrecord"
    ).read_bytes() == b""
    assert landloom(upload_cmd) == 1 and "wrong_patch_count" in capsys.readouterr().out
    assert open_map_collection(spark, f"{tmp_path}/published").read().isEmpty()


def test_scoring_preserves_reports_of_other_runs(spark, landloom, tmp_path):
    for bucket in "ab":
        shard = tmp_path / f"store/{bucket}/2025-01-01/download/image_0.tfrecord.gz"
        shard.parent.mkdir(parents=True)
        shard.write_bytes(b"made-up damage")
        assert landloom("score {model} --output {here}/store --input", str(shard)) == 1
    assert read_scoring_report(spark, f"{tmp_path}/store").rejected().count() == 2


@pytest.mark.parametrize(
    ("command", "message"),
    [
        (
            "export --observations {here}/model_weights.parquet --output {here}/out",
            "lacks the columns scene_id",
        ),
        ("export {imagery} --region 1 0 0 1 --output {here}/out", "not a region"),
        (
            "run {imagery} {model} --model-name typo --output {here}/out",
            "model named 'typo'",
        ),
        ("run {imagery} --model {here} --output {here}/out", "unknown model format"),
        (
            "run {imagery} --model {here}/absent.onnx --output {here}/out",
            "there is no model",
        ),
        (
            "score --input {here}/absent/*.gz {model} --output {here}/out",
            "no file matches",
        ),
        ("upload --input {here} --output {here}/out", "no folder BUCKET/DATE"),
    ],
)
def test_invalid_input_reports_error_and_writes_nothing(
    landloom, tmp_path, capsys, command, message
):
    assert landloom(command) == 2
    assert message in capsys.readouterr().err
    assert not (tmp_path / "out").exists()


def test_backfill_can_be_limited_to_polygon(spark, landloom, tmp_path):
    triangle = json.dumps(
        [
            list(grid_to_lon_lat(*vertex).values())
            for vertex in ((-1, -1), (12, -1), (-1, 5))
        ]
    )
    assert (
        landloom(
            "backfill {imagery} {model} --run-dates 2025-01-01 --output {here}/maps --polygon",
            triangle,
        )
        == 0
    )
    assert open_map_collection(spark, f"{tmp_path}/maps").read().count() == 3


def test_queries_are_listed_with_descriptions_and_run_by_name(
    spark, landloom, tmp_path, capsys
):
    with pytest.raises(SystemExit):
        landloom("query --help")
    help_text = capsys.readouterr().out
    assert all(
        f"{name}\n    {query.__doc__[:30]}" in help_text
        for name, query in get_builtin_queries().items()
    )
    assert landloom("query median_composite --data {here} --output {here}/result") == 0
    assert spark.read.parquet(f"{tmp_path}/result").count() == 4
