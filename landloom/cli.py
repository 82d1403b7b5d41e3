"""Land-cover mapping on Spark: run the yearly job, one of its stages, or any built-in query."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from landloom.functions.geometry import EXPORT_REGION, Region
from landloom.model import DEPLOYED, Model, load_model
from landloom.operators.listing import RETENTION_DAYS
from landloom.operators.observations import REQUIRED_COLUMNS
from landloom.plans import backfill, export, ingest, publish, retention, score, yearly
from landloom.queries import (
    composites,
    imagery,
    maps,
    models,
    patches,
    runs,
    scores,
    streams,
)
from landloom.session import build_session
from landloom.sources.files import list_run_objects, list_runs
from landloom.sources.tables import SCHEMAS, read_parquet, require_columns
from landloom.streaming.runs import ShardScorer

Query = Callable[[SparkSession, str], DataFrame]
# A command returns a DataFrame of failures, or None if it does not report any.
Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]

_QUERY_MODULES = (runs, imagery, composites, patches, scores, maps, models, streams)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if any files or runs were rejected, and 2 for invalid input."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("landloom").setLevel(logging.INFO)
    try:
        failures = options.command(build_session(), options)
    except (FileNotFoundError, ValueError) as error:
        print(f"landloom: error: {error}", file=sys.stderr)
        return 2
    if failures is None or failures.isEmpty():
        return 0
    print(f"{failures.count()} set aside:")
    failures.show(truncate=False)
    return 1


def get_builtin_queries() -> dict[str, Query]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Add raw scene samples to OUTPUT/collection, dropping duplicate and invalid rows."""
    ingest.ingest(_read_observations(spark, options), options.output).orderBy(
        "acquired"
    ).show()


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export, score and publish the year before the run date; a restart skips finished stages."""
    observations = _read_observations(spark, options)
    model = _load_model(spark, options)
    land_cover = yearly.run_year(
        observations,
        options.run_date,
        model,
        options.output,
        _build_export_layout(options),
    )
    land_cover.filter("valid").groupBy("prediction").count().orderBy(
        "prediction"
    ).show()


def _export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the year's cloud-free composite to OUTPUT/DATE/download as record files with a sidecar."""
    index = export.export_imagery(
        _read_observations(spark, options),
        options.run_date,
        options.output,
        _build_export_layout(options),
    )
    index.groupBy("location").count().orderBy("location").show(truncate=False)


def _score(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Classify exported record files into OUTPUT/BUCKET/DATE/predict, one file per shard."""
    job = score.resume_scoring if options.resume else score.score_files
    report = job(
        list_run_objects(spark, options.input),
        options.output,
        _load_model(spark, options),
    )
    report.files.groupBy("action").count().orderBy("action").show()
    return report.rejected()


def _upload(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Turn the prediction files of run folders into dated, georeferenced images and register them."""
    results = publish.upload_run_folders(spark, options.input, options.output)
    results.groupBy("status").count().orderBy("status").show()
    return results.filter(results.status != "published")


def _backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Produce the maps of many past run dates in one job; a restart skips finished dates."""
    observations = _read_observations(spark, options)
    model = _load_model(spark, options)
    land_cover = backfill.backfill(
        observations, options.run_dates, model, options.output, _region(options)
    )
    land_cover.groupBy("run_date").count().orderBy("run_date").show()


def _watch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Score each exported record file once as it arrives, into the table OUTPUT/predictions."""
    ShardScorer(spark, options.output).start(
        options.input, _load_model(spark, options), options.interval
    ).awaitTermination()


def _expire(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the objects of run folders that are past the retention period; nothing is deleted."""
    objects = retention.plan_expiry(
        list_runs(spark, options.input), options.today, options.output, options.days
    )
    objects.groupBy("fate").count().orderBy("fate").show()


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a built-in query on a folder of input tables."""
    result = get_builtin_queries()[options.name](spark, options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _read_observations(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    require_columns(spark.read.parquet(options.observations), REQUIRED_COLUMNS)
    return read_parquet(spark, SCHEMAS["observations"], options.observations)


def _load_model(spark: SparkSession, options: argparse.Namespace) -> Model:
    return load_model(spark, options.model, options.model_name)


def _region(options: argparse.Namespace) -> Region:
    if options.polygon:
        return Region.from_polygon(options.polygon)
    return Region(*options.region) if options.region else EXPORT_REGION


def _build_export_layout(options: argparse.Namespace) -> export.ExportLayout:
    return export.ExportLayout(
        _region(options), options.patch_side, options.max_file_bytes
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="landloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, *groups: Callable[[argparse.ArgumentParser], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for add_options in groups:
            add_options(subparser)
        return subparser

    add_command("ingest", _ingest, _imagery_options)
    add_command("run", _run, _imagery_options, _model_options, _export_options)
    add_command("export", _export, _imagery_options, _export_options)

    score_parser = add_command("score", _score, _model_options)
    _add_file_options(
        score_parser, "a pattern such as 'ROOT/BUCKET/DATE/download/*.tfrecord.gz'"
    )
    score_parser.add_argument(
        "--resume",
        action="store_true",
        help="skip shards whose prediction file is up to date",
    )

    _add_file_options(
        add_command("upload", _upload),
        "a run folder ROOT/BUCKET/DATE, or a pattern for several",
    )

    backfill_parser = add_command(
        "backfill", _backfill, _imagery_options, _model_options, _region_options
    )
    backfill_parser.add_argument(
        "--run-dates", type=date.fromisoformat, nargs="+", required=True, metavar="DATE"
    )

    watch_parser = add_command("watch", _watch, _model_options)
    _add_file_options(watch_parser, "the folder ROOT in which exports appear")
    watch_parser.add_argument(
        "--interval", help="such as '1 minute'; without it, score what is new and end"
    )

    expire_parser = add_command("expire", _expire)
    _add_file_options(expire_parser, "a pattern for run folders, such as 'ROOT/*/*'")
    expire_parser.add_argument(
        "--today", type=date.fromisoformat, default=_today(), metavar="DATE"
    )
    expire_parser.add_argument(
        "--days", type=int, default=RETENTION_DAYS, help="the retention period"
    )

    add_command("query", _query, _query_options)
    return parser


def _today() -> date:
    return datetime.now(timezone.utc).date()


def _imagery_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--observations", required=True, help="a Parquet table of scene samples"
    )
    parser.add_argument("--output", required=True, help="the folder to write to")


def _add_file_options(parser: argparse.ArgumentParser, input_help: str) -> None:
    parser.add_argument("--input", required=True, help=input_help)
    parser.add_argument("--output", required=True, help="the folder to write to")


def _model_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--model",
        required=True,
        help="an .onnx, .json or .npz file, or a table of weights",
    )
    parser.add_argument(
        "--model-name", default=DEPLOYED, help="which model of a table of weights"
    )


def _region_options(parser: argparse.ArgumentParser) -> None:
    region_group = parser.add_mutually_exclusive_group()
    region_group.add_argument(
        "--region", type=float, nargs=4, metavar=("WEST", "SOUTH", "EAST", "NORTH")
    )
    region_group.add_argument(
        "--polygon", type=json.loads, help="a ring as JSON: [[lon, lat], ...]"
    )


def _export_options(parser: argparse.ArgumentParser) -> None:
    _region_options(parser)
    parser.add_argument(
        "--run-date",
        type=date.fromisoformat,
        default=_today(),
        metavar="DATE",
        help="default: today",
    )
    parser.add_argument(
        "--patch-side", type=int, default=export.PATCH_SIDE, metavar="PIXELS"
    )
    parser.add_argument(
        "--max-file-bytes", type=int, default=export.MAX_FILE_BYTES, metavar="BYTES"
    )


def _query_options(parser: argparse.ArgumentParser) -> None:
    queries = get_builtin_queries()
    parser.formatter_class = argparse.RawDescriptionHelpFormatter
    parser.epilog = "\n".join(
        f"{name}\n    {inspect.getdoc(query).splitlines()[0]}"
        for name, query in queries.items()
    )
    parser.add_argument(
        "name", choices=queries, metavar="NAME", help="one of the queries below"
    )
    parser.add_argument(
        "--data", required=True, help="the folder that holds the input tables"
    )
    parser.add_argument(
        "--output",
        help="a new folder for the result; without it, the first rows are shown",
    )
