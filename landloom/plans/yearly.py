"""End-to-end yearly pipeline: export the composite, score it and publish the map for the run date."""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landloom.batches import Record
from landloom.functions import paths
from landloom.functions.arithmetic import all_of, alias_columns
from landloom.functions.bands import BANDS
from landloom.functions.classes import BARE, is_classified, probabilities_without_nan
from landloom.functions.dates import trailing_year
from landloom.functions.geometry import CELL
from landloom.model import Model, fingerprint
from landloom.operators.observations import select_samples
from landloom.operators.scoring import PREDICTION_COLUMNS
from landloom.operators.tiling import TILE_KEY, TILE_KEY_SCHEMA, Tiling
from landloom.plans.export import (
    SIDECAR_NAME,
    STANDARD_LAYOUT,
    ExportLayout,
    build_composite_tiles,
    write_observed_patches,
)
from landloom.plans.publish import Catalog, as_map_rows, open_map_collection
from landloom.plans.score import REPORT_SCHEMA, ScoringReport, score_shards
from landloom.sources.examples import PREDICTION_FEATURES, decode_patch
from landloom.sources.record_files import PREDICTION_LISTS, read_indexed_records
from landloom.sources.storage import (
    fingerprint_files,
    materialize,
    qualify_path,
    read_json,
    write_json,
)
from landloom.sources.tables import read_parquet, write_table

logger = logging.getLogger(__name__)

# Per-patch metadata not stored in the record files: observed pixel positions, clear counts and band completeness.
_COVERAGE_SCHEMA = (
    f"patch_no bigint, {TILE_KEY_SCHEMA}, position array<int>, n_clear array<bigint>, complete array<boolean>, "
    "shard string, end_offset bigint, source string"
)


def run_year(
    observations: DataFrame,
    run_date: date,
    model: Model,
    output: str,
    layout: ExportLayout = STANDARD_LAYOUT,
) -> DataFrame:
    """Export, score and publish the layout's region for the year before ``run_date``, and return the map.

    The map uses the output collection's grid and overwrites any existing map with the same date.
    A failed stage raises, so downstream stages do not run. Completed stages are checkpointed with their settings
    and output version, and are skipped on restart. If the settings have changed, or another job has overwritten
    the output, that stage and all downstream stages are rerun.
    """
    spark = observations.sparkSession
    run = YearlyRun(spark, run_date, qualify_path(spark, output), layout)
    stages = [
        ("export", repr(layout), lambda: run.export(observations), run.current_export),
        (
            "score",
            fingerprint(model),
            lambda: run.score(model),
            run.current_predictions,
        ),
        ("publish", "", run.publish, run.current_map),
    ]
    checkpoint_path = f"{run.folder}/_stages.json"
    completed_stages = read_json(checkpoint_path) or []
    for stage_index, (name, settings, run_stage, get_output_version) in enumerate(
        stages
    ):
        entry = {"stage": name, "settings": settings}
        if entry | {"output": get_output_version()} in completed_stages:
            logger.info("%s: %s is already finished", run.folder, name)
            continue
        logger.info("%s: starting %s", run.folder, name)
        completed_stages = completed_stages[:stage_index]
        write_json(checkpoint_path, completed_stages)
        run_stage()
        completed_stages.append(entry | {"output": get_output_version()})
        write_json(checkpoint_path, completed_stages)
    land_cover = open_map_collection(spark, output).read([run_date.isoformat()])
    return land_cover.select(
        *CELL, "time_start", "n_clear", "valid", *PREDICTION_COLUMNS
    )


@dataclass(frozen=True)
class YearlyRun:
    """The stages of a yearly run. They share data only through storage, so a run can resume from any stage."""

    spark: SparkSession
    run_date: date
    output: str
    layout: ExportLayout

    @property
    def folder(self) -> str:
        """The run's output directory."""
        return f"{self.output}/{self.run_date}"

    @property
    def sidecar(self) -> str:
        """The path to the run's sidecar file."""
        return f"{self.folder}/{paths.INPUT_STAGE}/{SIDECAR_NAME}"

    def current_export(self) -> str:
        """Return a fingerprint of the current export, based on the sidecar that every export rewrites."""
        return fingerprint_files(f"{self.folder}/{paths.INPUT_STAGE}", SIDECAR_NAME)

    def current_predictions(self) -> str:
        """Return a fingerprint of the prediction files in the run directory."""
        return fingerprint_files(
            f"{self.folder}/{paths.OUTPUT_STAGE}", paths.OUTPUT_SUFFIX
        )

    def current_map(self) -> str | None:
        """Return the version of the published map for the run date, if any."""
        return (
            open_map_collection(self.spark, self.output)
            .versions()
            .get(self.run_date.isoformat())
        )

    def export(self, observations: DataFrame) -> None:
        """Write the input shards, the sidecar and the per-patch coverage table."""
        samples = select_samples(
            observations, trailing_year(self.run_date), self.layout.region
        )
        tiles = materialize(build_composite_tiles(samples, self.layout))
        records = write_observed_patches(tiles, self.folder, self.layout).select(
            "patch_no",
            "shard",
            F.col("frame_end").alias("end_offset"),
            F.col("location").alias("source"),
        )
        is_complete = F.transform(
            F.arrays_zip(*BANDS),
            lambda pixel: all_of(pixel[band].isNotNull() for band in BANDS),
        )
        coverage = tiles.select(
            "patch_no", *TILE_KEY, "position", "n_clear", is_complete.alias("complete")
        )
        write_table(coverage.join(records, "patch_no", "left"), self.folder, "coverage")

    def score(self, model: Model) -> None:
        """Write a prediction file for each exported shard, one per task. Raise if any shard is corrupt."""
        shards = (
            self._coverage()
            .select("shard", F.col("source").alias("path"))
            .dropna()
            .distinct()
        )
        scoring_tasks = (
            shards.repartition(max(1, shards.count()))
            .withColumns({"location": F.col("path"), "run_folder": F.lit(self.folder)})
            .withColumn("output", paths.output_shard_path())
        )
        report = ScoringReport(
            write_table(
                score_shards(scoring_tasks, model), self.folder, "scoring_report"
            )
        )
        if rejected_shard := report.rejected().first():
            raise RuntimeError(
                f"cannot score {rejected_shard.path}: {rejected_shard.reason}"
            )

    def publish(self) -> None:
        """Write the map for the run date and register it in the catalog, even if no pixel is classified."""
        report = ScoringReport(
            read_parquet(self.spark, REPORT_SCHEMA, f"{self.folder}/scoring_report")
        )
        pixels = self._map(report.record_index()).withColumn(
            "run_folder", F.lit(self.folder)
        )
        maps = open_map_collection(self.spark, self.output)
        catalog = Catalog(self.spark, self.output)
        partition_date = self.run_date.isoformat()
        previous_version = maps.versions().get(partition_date)
        maps.replace(as_map_rows(pixels, self.layout.region), [partition_date])
        if previous_version or maps.versions()[partition_date]:
            files = report.written().withColumn("time_start", F.lit(self.run_date))
            catalog.register_maps(
                [self.run_date], files, run_folder=self.folder, sidecar=self.sidecar
            )

    def _map(self, record_index: DataFrame) -> DataFrame:
        """Return the observed cells with their predictions, dropping padding before exploding patches into rows."""

        def decode_observed_pixels(patch: Record, payload: bytes) -> Iterator[Record]:
            predictions = decode_patch(payload, PREDICTION_FEATURES)
            yield {
                name: values[patch["position"]] for name, values in predictions.items()
            }

        coverage = self._coverage()
        exported = coverage.join(record_index, ["shard", "end_offset"])
        scored = read_indexed_records(
            exported,
            decode_observed_pixels,
            f"{_COVERAGE_SCHEMA}, {PREDICTION_LISTS}",
            compressed=False,
        )
        unscored = coverage.filter(F.isnull("shard")).withColumns(
            dict.fromkeys(PREDICTION_COLUMNS, F.array())
        )
        patches = scored.unionByName(unscored)
        cells = Tiling(self.layout.patch_side).scatter(
            patches, ("n_clear", "complete", *PREDICTION_COLUMNS)
        )
        return cells.select(
            *CELL,
            F.lit(self.run_date).alias("time_start"),
            "n_clear",
            (F.col("complete") & is_classified()).alias("valid"),
            F.coalesce("prediction", F.lit(BARE)).alias("prediction"),
            *alias_columns(probabilities_without_nan()),
        )

    def _coverage(self) -> DataFrame:
        return read_parquet(self.spark, _COVERAGE_SCHEMA, f"{self.folder}/coverage")
