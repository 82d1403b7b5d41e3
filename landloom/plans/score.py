"""Score exported record files, writing one prediction file per shard.

A single task reads, validates, scores and writes each shard record by record. This avoids shuffling pixels,
preserves record order and keeps only one patch in memory at a time.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landloom.batches import Record, columns_ddl
from landloom.functions import paths
from landloom.functions.arithmetic import alias_columns
from landloom.functions.classes import CLASS_COUNTS, N_CLASSES
from landloom.model import Model
from landloom.operators.scoring import predict_patch
from landloom.operators.skew import broadcast_if_small, is_broadcastable
from landloom.sources.examples import PREDICTION_FEATURES, decode_bands, encode_patch
from landloom.sources.files import list_run_objects, location_under
from landloom.sources.framing import CorruptRecordError, frame
from landloom.sources.record_files import iter_records, map_files, read_predictions
from landloom.sources.storage import materialize, replacing, truncate_if_exists
from landloom.sources.tables import append_report, read_latest_reports

SHARD = ("run_folder", "shard")
COUNTS = ("n_patches", *CLASS_COUNTS, "n_unscorable")

_REPORTS = "scoring_reports"
_RECORD_PLACES = ("end_offset", "stored_at", "stored_bytes")
REPORT_SCHEMA = (
    f"{columns_ddl('string', 'path', *SHARD, 'action', 'reason', 'output')}, "
    f"{columns_ddl('bigint', *COUNTS, 'output_bytes')}, {columns_ddl('array<bigint>', *_RECORD_PLACES)}"
)


class ScoringReport(NamedTuple):
    """One row per input file with its ``action``: scored, skipped, quarantined or ignored."""

    files: DataFrame

    def written(self) -> DataFrame:
        """Return the ``path``, ``location`` and ``size_bytes`` of each prediction file that was written."""
        return self.files.filter(F.col("action") == "scored").select(
            paths.output_shard_path().alias("path"),
            F.col("output").alias("location"),
            F.col("output_bytes").alias("size_bytes"),
        )

    def rejected(self) -> DataFrame:
        """Return the quarantined and ignored files, with the reason."""
        return self.files.filter(F.isnotnull("reason")).select("path", "reason")

    def record_index(self) -> DataFrame:
        """Return an index mapping each input record, identified by ``end_offset``, to its stored predictions."""
        return self.files.select(
            *SHARD,
            F.col("output").alias("location"),
            F.inline(F.arrays_zip(*_RECORD_PLACES)),
        )

    def predictions(self) -> DataFrame:
        """Read the prediction patches back from the written files."""
        return read_predictions(
            self.record_index(),
            kept="run_folder string, shard string, end_offset bigint",
        )


def read_scoring_report(spark: SparkSession, output: str) -> ScoringReport:
    """Read the latest report entry for each file, across all runs scored into ``output``."""
    return ScoringReport(read_latest_reports(spark, output, _REPORTS, "path"))


def score_record_files(
    spark: SparkSession, pattern: str, output: str, model: Model
) -> ScoringReport:
    """Score the input shards that match a pattern into ``output/BUCKET/DATE/predict/SHARD.tfrecord``."""
    return score_files(list_run_objects(spark, pattern), output, model)


def resume_scoring(
    files: DataFrame, output: str, model: Model, listing: DataFrame | None = None
) -> ScoringReport:
    """Like :func:`score_files`, but skip shards that are already scored.

    A shard is already scored if a non-empty prediction file that is not older than the shard exists under
    ``output`` or appears in ``listing``. Such a file is complete, because it is renamed into place after writing.
    """
    pattern = f"{output}/*/*/{paths.OUTPUT_STAGE}/*{paths.OUTPUT_SUFFIX}"
    output_files = list_run_objects(files.sparkSession, pattern, required=False)
    known_outputs = output_files.select(
        "path", "size_bytes", F.col("modified_at").alias("created_at")
    )
    return score_files(
        files,
        output,
        model,
        (
            known_outputs
            if listing is None
            else known_outputs.union(listing.select(known_outputs.columns))
        ),
    )


def score_files(
    files: DataFrame, output: str, model: Model, known_outputs: DataFrame | None = None
) -> ScoringReport:
    """Score the input shards in ``files``, whose rows must have ``content`` or a ``location``.

    The report is appended to ``output/scoring_reports``; see :func:`read_scoring_report`.
    """
    plan = materialize(plan_shards(files, known_outputs))
    pending_files = _select_pending_files(files, plan).withColumns(
        paths.run_and_shard()
    )
    pending_files = pending_files.withColumn("output", paths.output_shard_path())
    pending_files = pending_files.withColumn(
        "output", location_under(files.sparkSession, output, "output")
    )
    report = score_shards(pending_files, model).unionByName(
        plan.filter(F.isnotnull("action")), allowMissingColumns=True
    )
    return ScoringReport(append_report(report, output, _REPORTS))


def _select_pending_files(files: DataFrame, plan: DataFrame) -> DataFrame:
    """Select the files to score, broadcasting the excluded or pending paths to avoid shuffling file content."""
    excluded_paths, pending_paths = (
        plan.filter(predicate("action")).select("path")
        for predicate in (F.isnotnull, F.isnull)
    )
    if is_broadcastable(excluded_paths):
        return files.join(F.broadcast(excluded_paths), "path", "anti")
    return files.join(broadcast_if_small(pending_paths), "path", "semi")


def plan_shards(files: DataFrame, known_outputs: DataFrame | None = None) -> DataFrame:
    """Determine which files need scoring from paths and timestamps alone; the others get a non-null ``action``.

    A shard is ignored if it has no key or shares its run and key with a path that sorts earlier, because it
    has no unique prediction path.
    """
    file_metadata = files.select(
        "path",
        "modified_at",
        *alias_columns(paths.run_and_shard()),
        paths.is_input_shard().alias("is_shard"),
    )
    deduplicated_shards = (
        file_metadata.filter("is_shard")
        .groupBy(paths.output_shard_path().alias("output"))
        .agg(
            F.min("path").alias("path"),
            F.min_by("modified_at", "path").alias("exported_at"),
        )
    )
    if known_outputs is None:
        is_finished = F.lit(False)
    else:
        outputs = known_outputs.filter(F.col("size_bytes") > 0).groupBy(
            F.col("path").alias("output")
        )
        deduplicated_shards = deduplicated_shards.join(
            outputs.agg(F.max("created_at").alias("scored_at")), "output", "left"
        )
        is_finished = (F.col("scored_at") >= F.col("exported_at")).eqNullSafe(True)
    reason = (
        F.when(~F.col("is_shard"), "not_an_input_shard")
        .when(F.col("shard") == "", "no_shard_key")
        .when(F.isnull("finished"), "shared_shard_key")
    )
    action = F.when(reason.isNotNull(), "ignored").when(F.col("finished"), "skipped")
    plan = file_metadata.join(
        deduplicated_shards.select("path", is_finished.alias("finished")),
        "path",
        "left",
    )
    return plan.select("path", *SHARD, action.alias("action"), reason.alias("reason"))


def score_shards(work: DataFrame, model: Model) -> DataFrame:
    """Score each file into its ``output`` location. Files are written lazily, when the result is evaluated.

    A single invalid record quarantines the whole file, because skipping it would shift all later patches.
    Predictions from a previous version of that file are truncated.
    """

    def score(file: Record) -> Iterator[Record]:
        try:
            yield file | _score_file(file, model) | {"action": "scored"}
        except CorruptRecordError:
            truncate_if_exists(file["output"])
            raise

    return map_files(work, score, REPORT_SCHEMA).fillna({"action": "quarantined"})


def _score_file(file: Record, model: Model) -> Record:
    end_offsets = []
    sizes = []
    counts = np.zeros(N_CLASSES + 1, np.int64)
    with replacing(file["output"]) as stream:
        for end_offset, payload in iter_records(file):
            patch = predict_patch(model, decode_bands(payload))
            sizes.append(stream.write(frame(encode_patch(patch, PREDICTION_FEATURES))))
            end_offsets.append(end_offset)
            class_bins = np.where(
                np.isnan(patch["bare_prob"]), N_CLASSES, patch["prediction"]
            )
            counts += np.bincount(class_bins, minlength=len(counts))
    record_index = dict(
        zip(_RECORD_PLACES, (end_offsets, np.cumsum([0, *sizes])[:-1], sizes))
    )
    return (
        record_index
        | dict(zip(COUNTS, [len(sizes), *counts.tolist()]))
        | {"output_bytes": sum(sizes)}
    )
