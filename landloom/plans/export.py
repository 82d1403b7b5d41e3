"""Export the yearly composite as patches, either to record files with a sidecar or to a table."""

import math
from collections.abc import Container, Iterator, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landloom.batches import Record, schema_ddl, map_records
from landloom.functions import paths
from landloom.functions.arithmetic import zero_pad
from landloom.functions.bands import BANDS, mask_bands, float_bands, is_clear
from landloom.functions.dates import trailing_year
from landloom.functions.geometry import CELL, EXPORT_REGION, Region
from landloom.operators.areas import area_bounding_boxes, join_areas
from landloom.operators.cells import with_cells
from landloom.operators.composites import compute_band_medians, clear_composite
from landloom.operators.observations import select_samples
from landloom.operators.patches import to_dense_array, pack_patches
from landloom.operators.skew import skew_join
from landloom.operators.tiling import TILE_KEY, Tiling
from landloom.sources.examples import (
    BAND_FEATURES,
    decode_example,
    encode_example,
    encode_patch,
)
from landloom.sources.framing import FRAME_OVERHEAD
from landloom.sources.record_files import read_indexed_records
from landloom.sources.record_writer import write_sorted_records
from landloom.sources.storage import (
    list_dir,
    materialize,
    qualify_path,
    truncate_if_exists,
    write_json,
)
from landloom.sources.tables import append_report, write_table
from landloom.workers import cache_per_worker

# Export limits: patch side length, bytes per file and pixels per region.
PATCH_SIDE = 256
MAX_FILE_BYTES = 100_000_000
MAX_PIXELS = 10**12

SIDECAR_NAME = f"{paths.INPUT_PREFIX}layout{paths.SIDECAR_SUFFIX}"


@dataclass(frozen=True)
class ExportLayout:
    """Defines how a region is tiled into patches, numbered in row-major order, and how they are assigned to shards."""

    region: Region = EXPORT_REGION
    patch_side: int = PATCH_SIDE
    max_file_bytes: int = MAX_FILE_BYTES

    def __post_init__(self) -> None:
        n_pixels = self.region.width * self.region.height
        if n_pixels > MAX_PIXELS:
            raise ValueError(
                f"the region has {n_pixels:,} pixels; an export takes at most {MAX_PIXELS:,}"
            )
        if self.patch_side < 1 or self.patches_per_shard < 1:
            raise ValueError(
                f"a patch of side {self.patch_side} does not fit in {self.max_file_bytes:,} bytes"
            )

    @property
    def patches_per_row(self) -> int:
        """Number of patches from west to east."""
        return math.ceil(self.region.width / self.patch_side)

    @property
    def total_patches(self) -> int:
        """Number of patches covering the region, including those without observations."""
        return self.patches_per_row * math.ceil(self.region.height / self.patch_side)

    def blank_payload(self) -> bytes:
        """Return the encoded all-zero record for a patch without observations."""
        return encode_example(
            dict.fromkeys(BAND_FEATURES, np.zeros(self.patch_side**2, np.float32))
        )

    @cached_property
    def patches_per_shard(self) -> int:
        """Maximum number of patches that fit under the file size limit, even if gzip achieves no compression."""
        framed_bytes = len(self.blank_payload()) + FRAME_OVERHEAD
        worst_gzip_overhead = framed_bytes // 1000 + 64
        return (self.max_file_bytes - 1) // (framed_bytes + worst_gzip_overhead)

    def sidecar(self) -> dict[str, Any]:
        """Return the metadata needed to georeference the patches."""
        return {
            "crs": "EPSG:4326",
            "originLon": self.region.west,
            "originLat": self.region.north,
            "pixelSize": self.region.cell_size,
            "patchSize": self.patch_side,
            "patchesPerRow": self.patches_per_row,
            "totalPatches": self.total_patches,
        }


STANDARD_LAYOUT = ExportLayout()


def export_imagery(
    observations: DataFrame,
    run_date: date,
    output: str,
    layout: ExportLayout = STANDARD_LAYOUT,
) -> DataFrame:
    """Composite the layout's region over the year before ``run_date`` and write it to ``output/DATE/download``.

    Empty patches are written too, because record order alone determines a patch's position. Returns the index of
    the written records.
    """
    spark = observations.sparkSession
    folder = f"{qualify_path(spark, output)}/{run_date}/{paths.INPUT_STAGE}"
    patches = build_region_patches(observations, run_date, layout)
    _invalidate_sidecar(folder)
    index = _write_patches(patches, F.lit(folder), layout)
    _close_export(
        folder,
        layout.sidecar(),
        range(math.ceil(layout.total_patches / layout.patches_per_shard)),
    )
    return index


def build_region_patches(
    observations: DataFrame, run_date: date, layout: ExportLayout
) -> DataFrame:
    """Build all patches of the region's composite, unpadded and in write order, using two shuffles."""
    composite = clear_composite(
        select_samples(observations, trailing_year(run_date), layout.region)
    )
    cells = _with_patch_no(
        composite.withColumns(float_bands()), F.lit(layout.patches_per_row), layout
    )
    all_patch_keys = observations.sparkSession.range(layout.total_patches).toDF(
        "patch_no"
    )
    return _group_into_patches(
        cells.unionByName(all_patch_keys, allowMissingColumns=True), [], BANDS, layout
    )


def export_areas(
    observations: DataFrame,
    areas: DataFrame,
    run_date: date,
    output: str,
    layout: ExportLayout = STANDARD_LAYOUT,
) -> DataFrame:
    """Export each polygon that has a clear observation as a separate run to ``output/AREA_ID/DATE/download``.

    An area's patches cover its bounding box on the layout's grid, even outside the layout's region. All areas are
    processed in one pass. Oversized areas are reported under ``output/refused_areas``. Returns the record index.
    """
    grid = layout.region
    side = layout.patch_side
    output = qualify_path(observations.sparkSession, output)
    folder = F.concat_ws(
        "/", F.lit(output), "area_id", F.lit(f"{run_date}/{paths.INPUT_STAGE}")
    )
    boxes = materialize(area_bounding_boxes(areas, grid))
    within_limit = F.col("width") * F.col("height") <= MAX_PIXELS
    append_report(
        boxes.filter(~within_limit).select(
            "area_id", F.lit("too_large").alias("reason")
        ),
        output,
        "refused_areas",
    )

    clear_observations = observations.filter(
        trailing_year(run_date).contains() & is_clear()
    )
    samples = with_cells(
        join_areas(
            clear_observations,
            areas.join(boxes.filter(within_limit), "area_id", "semi"),
        ),
        grid,
    )
    composite = materialize(
        clear_composite(samples, by=["area_id"]).withColumns(float_bands())
    )
    per_row = F.ceil(F.col("width") / side)
    counts = {"per_row": per_row, "n_patches": per_row * F.ceil(F.col("height") / side)}
    area_layouts = materialize(
        boxes.join(composite.select("area_id").distinct(), "area_id").withColumns(
            counts
        )
    )

    keys = ["area_id", "origin_col", "origin_row"]
    relative_coords = {
        axis: F.col(axis) - F.col(origin) for axis, origin in zip(CELL, keys[1:])
    }
    cells = skew_join(composite, area_layouts, ["area_id"]).withColumns(relative_coords)
    all_patch_keys = area_layouts.select(
        *keys, F.explode(F.sequence(F.lit(0), F.col("n_patches") - 1)).alias("patch_no")
    )
    cells = _with_patch_no(cells, F.col("per_row"), layout).unionByName(
        all_patch_keys, allowMissingColumns=True
    )

    def invalidate_area_sidecar(area: Record) -> Iterator[Record]:
        _invalidate_sidecar(area["folder"])
        yield area

    def finalize_area_export(area: Record) -> Iterator[Record]:
        sidecar = area["n_patches"] and layout.sidecar() | {
            "originLon": grid.west + area["origin_col"] * grid.cell_size,
            "originLat": grid.north - area["origin_row"] * grid.cell_size,
            "patchesPerRow": area["per_row"],
            "totalPatches": area["n_patches"],
        }
        _close_export(
            area["folder"],
            sidecar,
            range(math.ceil((area["n_patches"] or 0) / layout.patches_per_shard)),
        )
        yield area

    runs = areas.select("area_id", folder.alias("folder"))
    map_records(runs, invalidate_area_sidecar, "area_id bigint").count()
    index = _write_patches(
        _group_into_patches(cells, keys, BANDS, layout), folder, layout
    )
    map_records(
        runs.join(area_layouts, "area_id", "left"),
        finalize_area_export,
        "area_id bigint",
    ).count()
    return index


def build_composite_tiles(samples: DataFrame, layout: ExportLayout) -> DataFrame:
    """Build the observed patches in write order, as sparse arrays of positions, ``n_clear`` counts and band values."""
    clear_mask = is_clear()
    composite = compute_band_medians(
        samples, {"n_clear": clear_mask}, mask_bands(clear_mask)
    )
    cells = _with_patch_no(
        composite.withColumns(float_bands()), F.lit(layout.patches_per_row), layout
    )
    return _group_into_patches(
        cells, [], ("n_clear", *BANDS), layout, per_patch=TILE_KEY
    )


def write_observed_patches(
    tiles: DataFrame, run_folder: str, layout: ExportLayout
) -> DataFrame:
    """Write only the tiles from :func:`build_composite_tiles` that have a clear observation.

    The caller must keep the returned index: if any tile is omitted, patch positions cannot be recovered from the
    files alone, and an upload of those files is rejected.
    """
    folder = f"{qualify_path(tiles.sparkSession, run_folder)}/{paths.INPUT_STAGE}"
    _invalidate_sidecar(folder)
    index = _write_patches(
        tiles.filter(F.array_max("n_clear") > 0).drop("n_clear"), F.lit(folder), layout
    )
    _close_export(
        folder,
        layout.sidecar(),
        {int(row.shard) for row in index.select("shard").distinct().collect()},
    )
    return index


def _with_patch_no(
    cells: DataFrame, per_row: Column, layout: ExportLayout
) -> DataFrame:
    tiled_cells = Tiling(layout.patch_side).assign_home(cells)
    return tiled_cells.withColumn(
        "patch_no", F.col("tile_row") * per_row + F.col("tile_col")
    )


def _group_into_patches(
    cells: DataFrame,
    run: Sequence[str],
    value_cols: Sequence[str],
    layout: ExportLayout,
    per_patch: Sequence[str] = (),
) -> DataFrame:
    """Repartition cells by output file, which also co-locates each patch's cells, and aggregate them into patches.

    A row with a null position is a placeholder for its patch. The partition count is explicit because task cost
    depends on the padded patch size, so Spark must not coalesce partitions by input size.
    """
    shard = zero_pad(
        F.floor(F.col("patch_no") / layout.patches_per_shard), paths.SHARD_DIGITS
    )
    n_partitions = int(cells.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fields = ("position", *value_cols)
    cells_with_file = cells.withColumn(
        "file", F.floor(F.col("patch_no") / layout.patches_per_shard)
    )
    pixels = F.collect_list(F.when(F.isnotnull("position"), F.struct(*fields))).alias(
        "pixels"
    )
    patches = (
        cells_with_file.repartition(n_partitions, *run, "file")
        .groupBy(*run, "file", "patch_no", *per_patch)
        .agg(pixels)
    )
    columns = (
        *run,
        "patch_no",
        *per_patch,
        shard.alias("shard"),
        *(f"pixels.{field}" for field in fields),
    )
    return patches.sortWithinPartitions(*run, "patch_no").select(*columns)


def _write_patches(
    patches: DataFrame, folder: Column, layout: ExportLayout
) -> DataFrame:
    """Write patches to compressed record files, deferring the padding of each patch until it is written."""
    tiling = Tiling(layout.patch_side)
    get_blank_payload = cache_per_worker(patches.sparkSession, layout.blank_payload)

    def encode(patch: Record) -> bytes:
        if len(patch["position"]):
            return encode_patch(
                {band: to_dense_array(patch, band, tiling) for band in BANDS},
                BAND_FEATURES,
            )
        return get_blank_payload()

    location = F.concat(
        folder, F.lit(f"/{paths.INPUT_PREFIX}"), "shard", F.lit(paths.INPUT_SUFFIX)
    )
    return write_sorted_records(
        patches.withColumn("location", location),
        encode,
        ("position", *BANDS),
        compress=True,
    )


def _invalidate_sidecar(folder: str) -> None:
    """Truncate the sidecar so that a partially overwritten export is not mistaken for a complete one."""
    truncate_if_exists(f"{folder}/{SIDECAR_NAME}")


def _close_export(
    folder: str, sidecar: dict[str, Any] | None, current_shards: Container[int]
) -> None:
    """Truncate stale shards, then write the sidecar, if any. It is written last because it marks completion."""
    remove_stale_shards(folder, current_shards)
    if sidecar:
        write_json(f"{folder}/{SIDECAR_NAME}", sidecar)


def remove_stale_shards(folder: str, current_shards: Container[int]) -> None:
    """Truncate numbered input shards not in ``current_shards``, left over from earlier completed or failed jobs."""
    for entry in list_dir(folder):
        key = entry.base_name.removeprefix(paths.INPUT_PREFIX).removesuffix(
            paths.INPUT_SUFFIX
        )
        is_shard = (
            key.isdecimal()
            and entry.base_name == f"{paths.INPUT_PREFIX}{key}{paths.INPUT_SUFFIX}"
        )
        if is_shard and entry.size and int(key) not in current_shards:
            truncate_if_exists(f"{folder}/{entry.base_name}")


def describe_export(index: DataFrame) -> DataFrame:
    """Read back the written records and add counts, a sum and an order-sensitive checksum per patch and band."""

    def compute_band_stats(_: Record, payload: bytes) -> Iterator[Record]:
        for band, band_values in decode_example(payload).items():
            nonzero_indices = np.flatnonzero(band_values != 0)
            nonzero_values = band_values[nonzero_indices].astype(np.float64)
            counts = {
                "band": band,
                "n_values": len(band_values),
                "n_nonzero": len(nonzero_values),
            }
            yield counts | {
                "value_sum": nonzero_values.sum(),
                "weighted_sum": nonzero_values @ (nonzero_indices + 1.0),
            }

    stats_schema = "band string, n_values int, n_nonzero int, value_sum double, weighted_sum double"
    return read_indexed_records(
        index,
        compute_band_stats,
        f"{schema_ddl(index)}, {stats_schema}",
        compressed=True,
    )


def export_patch_table(
    observations: DataFrame, run_date: date, output: str, layout: ExportLayout
) -> DataFrame:
    """Write the composite's padded patches to ``output/run_date=DATE``, with grid metadata in ``_layout.json``."""
    output = qualify_path(observations.sparkSession, output)
    composite = clear_composite(
        select_samples(observations, trailing_year(run_date), layout.region)
    )
    patches = write_table(
        pack_patches(composite, layout.patch_side), output, f"run_date={run_date}"
    )
    write_json(f"{output}/run_date={run_date}/_layout.json", layout.sidecar())
    return patches
