"""Write patch and pixel score tables back to ordered record files.

The writers return the index of the written records, whose ``location`` is each file's full path.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landloom.batches import Record, map_records
from landloom.functions import paths
from landloom.operators.patches import (
    PATCH_KEY,
    PATCH_KEY_SCHEMA,
    deduplicate_patches,
    filter_valid_patches,
    select_rejected_patches,
)
from landloom.operators.pixel_scores import assemble_patches, pixel_key_part
from landloom.operators.resharding import assign_shards
from landloom.operators.scoring import PREDICTION_COLUMNS
from landloom.operators.skew import GroupOps, broadcast_if_small, apply_per_group
from landloom.plans.export import remove_stale_shards
from landloom.sources.examples import BAND_FEATURES, PREDICTION_FEATURES, decode_patch
from landloom.sources.files import location_under
from landloom.sources.record_files import describe_payload, read_indexed_records
from landloom.sources.record_writer import write_examples, write_examples_in_parts
from landloom.sources.storage import materialize, truncate_if_exists
from landloom.sources.tables import write_table

# Cost weights for skew detection: a file becomes a hot key at a few thousand full-size patches (several gigabytes).
_PATCH_COST, _PIXEL_COST = 100, 0.001


def write_patch_records(patches: DataFrame, output: str) -> DataFrame:
    """Write each path's valid patches to one gzip file under ``output``, and invalid patches to its quarantine table.

    If a path no longer has any valid patches, its existing file is truncated.
    """
    rejected = write_table(select_rejected_patches(patches), output, "quarantine")
    location = location_under(patches.sparkSession, output, gzip=True)

    def write_groups(df: DataFrame, group_ops: GroupOps) -> DataFrame:
        writer = write_examples_in_parts if group_ops.hot else write_examples
        valid_patches = (
            filter_valid_patches(deduplicate_patches(df))
            .drop("n_copies")
            .withColumn("location", location)
        )
        return writer(valid_patches, BAND_FEATURES, ["end_offset"], compress=True)

    def truncate_file(file: Record) -> Iterator[Record]:
        truncate_if_exists(file["location"])
        yield file

    index = apply_per_group(patches, ["path"], write_groups, _PATCH_COST)
    fully_rejected_paths = (
        rejected.select("path")
        .distinct()
        .join(index.filter(F.col("record_no") == 0), "path", "anti")
    )
    map_records(
        fully_rejected_paths.select(location.alias("location")),
        truncate_file,
        "location string",
    ).count()
    return index


def describe_patch_records(index: DataFrame) -> DataFrame:
    """Read back each patch record from its file and return its offset, length and SHA-256 digest."""
    schema = f"{PATCH_KEY_SCHEMA}, record_no int, payload_bytes bigint, frame_end bigint, payload_sha256 string"
    records = read_indexed_records(
        index, lambda _, payload: [describe_payload(payload)], schema, compressed=True
    )
    return records.withColumnRenamed("frame_end", "new_end_offset")


def reshard(patches: DataFrame, limit_bytes: int, output: str) -> DataFrame:
    """Rewrite each run's patches, preserving order, as new input shards with at most ``limit_bytes`` of pixel data.

    Stale shards left under ``output`` by a previous sharding of the run are truncated.
    """

    def clean_up_run(run: Record) -> Iterator[Record]:
        remove_stale_shards(run["location"].rpartition("/")[0], range(run["n_shards"]))
        yield run

    resharded_patches = (
        deduplicate_patches(patches)
        .drop("n_copies")
        .join(
            broadcast_if_small(materialize(assign_shards(patches, limit_bytes))),
            list(PATCH_KEY),
        )
        .withColumn("new_path", paths.input_shard_path("new_shard"))
        .withColumn(
            "location", location_under(patches.sparkSession, output, "new_path")
        )
    )
    index = write_examples(
        resharded_patches, BAND_FEATURES, ["patch_no"], compress=True
    )
    n_shards = F.count_if(F.col("record_no") == 0).alias("n_shards")
    runs = index.groupBy("run_folder").agg(
        F.min("location").alias("location"), n_shards
    )
    map_records(runs, clean_up_run, "run_folder string").count()
    return index


def write_prediction_shards(scores: DataFrame, output: str) -> DataFrame:
    """Write pixel scores to one uncompressed file per run and shard, preserving patch and pixel order."""
    location = location_under(scores.sparkSession, output)

    def write_groups(df: DataFrame, group_ops: GroupOps) -> DataFrame:
        writer = write_examples_in_parts if group_ops.hot else write_examples
        patches = assemble_patches(df).select(
            paths.output_shard_path().alias("path"), "end_offset", *PREDICTION_COLUMNS
        )
        return writer(
            patches.withColumn("location", location),
            PREDICTION_FEATURES,
            ["end_offset"],
            compress=False,
        )

    return apply_per_group(
        scores.withColumn("shard", pixel_key_part(1)),
        ["run_folder", "shard"],
        write_groups,
        _PIXEL_COST,
    )


def describe_prediction_shards(index: DataFrame) -> DataFrame:
    """Read back each record and return its predicted classes, blank pixel count and vegetation probability sum."""

    def compute_prediction_stats(_: Record, payload: bytes) -> Iterator[Record]:
        features = decode_patch(payload, PREDICTION_FEATURES)
        veg_probs = features["veg_prob"].astype(np.float64)
        n_blank = np.count_nonzero(np.isnan(veg_probs))
        yield features | {
            "n_pixels": len(veg_probs),
            "n_blank": n_blank,
            "veg_sum": np.nansum(veg_probs),
        }

    stats_schema = "n_pixels int, n_blank int, prediction array<bigint>, veg_sum double"
    return read_indexed_records(
        index,
        compute_prediction_stats,
        f"path string, record_no int, end_offset bigint, {stats_schema}",
        compressed=False,
    )
