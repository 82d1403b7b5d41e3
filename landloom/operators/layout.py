"""Georeferencing of patches from their run's layout.

Patches carry no coordinates. A patch's index within its run, ordered by shard and then by numeric end
offset, determines its position in the layout described by the run's sidecar. A missing patch would shift all
later ones, so a run is placed only if it has exactly the expected patch count.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landloom.batches import schema_ddl
from landloom.functions import paths
from landloom.functions.arithmetic import is_finite, alias_columns
from landloom.functions.bands import BANDS, is_fill
from landloom.functions.classes import PROBABILITIES, is_classified
from landloom.functions.geometry import CELL, EXPORT_REGION, Region
from landloom.operators.patches import (
    PATCH_KEY,
    deduplicate_patches,
    explode_lists,
    filter_valid_patches,
)
from landloom.operators.pixel_scores import (
    SCORE_PATCH_KEY,
    collect_pixel_chunks,
    compute_patch_sizes,
    compute_chunked_patch_sizes,
)
from landloom.operators.scoring import PREDICTION_COLUMNS
from landloom.operators.sidecars import LAYOUT_COLUMNS
from landloom.operators.skew import GroupOps, broadcast_if_small, apply_per_group
from landloom.sources.record_files import index_predictions, read_predictions
from landloom.sources.storage import materialize

_PLACEMENT_COLUMNS = ("run_folder", "patch_no", *LAYOUT_COLUMNS)


class PlacementResult(NamedTuple):
    """Georeferenced pixels, the ``run_folder`` of each accepted run, and rejected runs with their ``reason``."""

    pixels: DataFrame
    accepted: DataFrame
    refused: DataFrame


def pixels_per_patch() -> Column:
    """Return the pixel count of a complete patch in the row's layout."""
    return F.col("patch_size").cast("bigint") * F.col("patch_size")


def georeference(pixels: DataFrame) -> DataFrame:
    """Add ``x``, ``y``, ``lon`` and ``lat`` to rows with ``patch_no``, ``idx`` and the layout columns."""
    patch_no, idx, patches_per_row, patch_size = map(
        F.col, ("patch_no", "idx", "patches_per_row", "patch_size")
    )
    x = patch_no % patches_per_row * patch_size + idx % patch_size
    y = F.floor(patch_no / patches_per_row) * patch_size + F.floor(idx / patch_size)
    lon = F.col("west") + (x + 0.5) * F.col("pixel_size")
    lat = F.col("north") - (y + 0.5) * F.col("pixel_size")
    return pixels.withColumns({"x": x, "y": y, "lon": lon, "lat": lat})


def mosaic_patches(patches: DataFrame, layouts: DataFrame) -> PlacementResult:
    """Mosaic exported patches into pixel rows, dropping fill. Invalid patches keep their index but yield no pixels."""
    exported = patches.filter(paths.is_input_shard())
    keys = exported.select(*PATCH_KEY, *alias_columns(paths.run_and_shard()))
    numbered = _number_patches(
        keys, ["shard", *PATCH_KEY], layouts, is_broken=F.lit(False)
    )
    positioned = _join_patch_positions(
        filter_valid_patches(deduplicate_patches(exported)), numbered
    )
    pixels = explode_lists(
        positioned.filter(F.size(BANDS[0]) == pixels_per_patch()),
        BANDS,
        kept=_PLACEMENT_COLUMNS,
    ).filter(~is_fill())
    finite_bands = {band: F.when(is_finite(band), F.col(band)) for band in BANDS}
    return _build_placement_result(
        georeference(pixels).select(
            "run_folder", "x", "y", "lon", "lat", *alias_columns(finite_bands)
        ),
        numbered,
    )


def place_scores(scores: DataFrame, layouts: DataFrame) -> PlacementResult:
    """Georeference the non-blank pixels of fully scored runs and add their run date."""
    chunks = materialize(collect_pixel_chunks(scores))
    is_broken = ~F.col("gapless") | (F.col("n_pixels") != pixels_per_patch())
    numbered = _number_patches(
        compute_chunked_patch_sizes(chunks), ["shard", "end_offset"], layouts, is_broken
    )
    pixels = chunks.join(_filter_accepted_runs(numbered), list(SCORE_PATCH_KEY)).select(
        *_PLACEMENT_COLUMNS, F.inline("pixels")
    )
    return _build_placement_result(
        _to_image_rows(pixels.filter(F.isnotnull("bare_prob"))), numbered
    )


def place_predictions(files: DataFrame, layouts: DataFrame) -> PlacementResult:
    """Georeference prediction files with a ``location``, like :func:`place_scores`. Reject runs with a corrupt file.

    Only an index of the records is numbered. The pixels are then read from the files and never shuffled.
    """
    index = materialize(index_predictions(files))
    keys = index.select(*PATCH_KEY, "n_pixels", *alias_columns(paths.run_and_shard()))
    is_broken = ~F.col("n_pixels").eqNullSafe(pixels_per_patch())
    numbered = _number_patches(keys, ["shard", *PATCH_KEY], layouts, is_broken)
    positions = materialize(
        index.join(_filter_accepted_runs(numbered), list(PATCH_KEY))
    )
    predictions = read_predictions(
        positions, kept=schema_ddl(positions.select(*_PLACEMENT_COLUMNS))
    )
    return _build_placement_result(
        _to_image_rows(
            explode_lists(
                predictions, PREDICTION_COLUMNS, kept=_PLACEMENT_COLUMNS
            ).filter(is_classified())
        ),
        numbered,
    )


def audit_runs(scores: DataFrame, layouts: DataFrame) -> DataFrame:
    """Validate each run's pixel scores against its layout, checking that all patches are present and complete.

    Patch counts are pre-aggregated by run and size, so no run becomes a hot key in the join with the layouts.
    """
    patches = materialize(compute_patch_sizes(scores))
    n_pixels = F.col("n_pixels")
    totals = patches.groupBy("run_folder").agg(
        F.sum(F.when(F.isnull("shard"), n_pixels).otherwise(0)).alias("n_malformed"),
        F.sum(F.when(F.isnotnull("shard"), n_pixels).otherwise(0)).alias("n_pixels"),
        F.count_distinct("shard").alias("n_shards"),
        F.count("shard").alias("n_patches"),
    )
    gapless_counts = (
        patches.filter("gapless")
        .groupBy("run_folder", n_pixels.alias("length"))
        .count()
    )
    expected = layouts.select(
        "run_folder", "total_patches", pixels_per_patch().alias("length")
    )
    runs = totals.join(expected, "run_folder", "left").join(
        gapless_counts, ["run_folder", "length"], "left"
    )
    n_broken = F.when(
        F.isnotnull("total_patches"), F.col("n_patches") - F.coalesce("count", F.lit(0))
    )
    return runs.withColumn("n_broken_patches", n_broken).select(
        *totals.columns,
        F.col("total_patches").cast("bigint").alias("expected_patches"),
        "n_broken_patches",
        _rejection_reason().otherwise("complete").alias("status"),
    )


def deduplicate_overlapping_pixels(
    pixels: DataFrame, region: Region = EXPORT_REGION
) -> DataFrame:
    """Keep one pixel per date and grid cell, preferring the greatest run folder, then the lowest ``y`` and ``x``."""
    sort_keys = (
        "run_folder",
        F.negative("y").alias("upward"),
        F.negative("x").alias("leftward"),
    )
    by_cell = pixels.withColumns(region.cell()).groupBy("time_start", *CELL)
    deduplicated = by_cell.agg(
        F.max(F.struct(*sort_keys, *PROBABILITIES)).alias("winner")
    )
    return deduplicated.select(
        "time_start",
        *CELL,
        *(f"winner.{name}" for name in (*PROBABILITIES, "run_folder")),
    )


def _rejection_reason() -> Column:
    """Return a run's rejection reason based on its layout and patch counts, or null if the run is valid."""
    return (
        F.when(F.isnull("total_patches"), "no_layout")
        .when(F.col("n_patches") != F.col("total_patches"), "wrong_patch_count")
        .when(F.col("n_broken_patches") > 0, "broken_patches")
    )


def _number_patches(
    keys: DataFrame, order_by: Sequence[str], layouts: DataFrame, is_broken: Column
) -> DataFrame:
    """Add ``patch_no``, the run's layout and its rejection ``reason``, if any, to each patch key.

    Only the keys are sorted; pixels are joined afterwards. A key with a null shard is a placeholder
    that keeps its run in the report and does not count as a patch.
    """

    def assign_patch_numbers(df: DataFrame, group_ops: GroupOps) -> DataFrame:
        with_layout = group_ops.join(
            group_ops.distinct(df), layouts, "left"
        ).withColumn("no_patch", F.isnull("shard"))
        numbered = group_ops.number(with_layout, ["no_patch", *order_by], "patch_no")
        n_broken = F.count_if(~F.col("no_patch") & is_broken)
        return group_ops.attach(
            numbered, n_patches=F.count("shard"), n_broken_patches=n_broken
        )

    return materialize(
        apply_per_group(keys, ["run_folder"], assign_patch_numbers).select(
            *_PLACEMENT_COLUMNS, *order_by, _rejection_reason().alias("reason")
        )
    )


def _filter_accepted_runs(df: DataFrame) -> DataFrame:
    return df.filter(F.isnull("reason")).drop("reason")


def _join_patch_positions(patches: DataFrame, numbered: DataFrame) -> DataFrame:
    return patches.join(
        broadcast_if_small(_filter_accepted_runs(numbered)), list(PATCH_KEY)
    )


def _build_placement_result(pixels: DataFrame, numbered: DataFrame) -> PlacementResult:
    runs = numbered.filter(F.col("patch_no") == 0).select("run_folder", "reason")
    return PlacementResult(
        pixels, _filter_accepted_runs(runs), runs.filter(F.isnotnull("reason"))
    )


def _to_image_rows(pixels: DataFrame) -> DataFrame:
    time_start = paths.run_date("run_folder").alias("time_start")
    return georeference(pixels).select(
        "run_folder", "x", "y", time_start, "lon", "lat", *PREDICTION_COLUMNS
    )
