"""Operations on patches: square blocks of pixels stored as one row-major array per band."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landloom.batches import (
    Columns,
    Record,
    as_numpy,
    list_lengths,
    map_batches,
    map_records,
    columns_ddl,
)
from landloom.functions import paths
from landloom.functions.arithmetic import is_finite
from landloom.functions.bands import (
    BANDS,
    NEAR_INFRARED,
    RED,
    float_bands,
    float_ndvi,
    is_scorable,
    ndvi,
    patch_validation_error,
)
from landloom.functions.geometry import CELL
from landloom.model import scorable_mask
from landloom.operators.skew import is_broadcastable
from landloom.operators.tiling import TILE_KEY, TILE_KEY_SCHEMA, Tiling
from landloom.sources.record_files import BAND_LISTS
from landloom.sources.storage import materialize

# Rows that share this key are duplicates of the same patch.
PATCH_KEY = ("path", "end_offset")
PATCH_KEY_SCHEMA = "path string, end_offset bigint"
# The nodata value that exports write for unobserved pixels.
FILL_VALUE = 0.0

_PATCH_COORDS = ("patch_col", "patch_row")
_MOMENTS = ("mean", "variance", "low", "high")


class PatchBatch:
    """The pixels of a batch of valid patches, concatenated for vectorized NumPy operations.

    A row whose arrays are all null is treated as an empty patch.
    """

    def __init__(self, batch: pa.RecordBatch) -> None:
        self.bands = np.stack([as_numpy(batch[band].flatten()) for band in BANDS])
        self.lengths = list_lengths(batch[BANDS[0]])
        self._offsets = np.append(0, self.lengths.cumsum()).astype(np.int32)

    def lists(self, values: np.ndarray) -> pa.ListArray:
        """Split per-pixel values into one list per patch."""
        return pa.ListArray.from_arrays(self._offsets, values)

    def per_patch(self, values: np.ndarray, reducer: np.ufunc = np.add) -> np.ndarray:
        """Reduce per-pixel values along the last axis to one value per patch, or 0 for an empty patch."""
        reduced = np.zeros((*values.shape[:-1], len(self.lengths)))
        has_pixels = self.lengths > 0
        reduced[..., has_pixels] = reducer.reduceat(
            values, self._offsets[:-1][has_pixels], axis=-1, dtype=np.float64
        )
        return reduced

    def means(self, values: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """Return each patch's mean over the pixels where ``mask`` is true, or NaN if there are none."""
        counts = self.per_patch(mask)
        return self.per_patch(np.where(mask, values, 0)) / np.where(
            counts > 0, counts, np.nan
        )


def to_dense_array(
    tile: Record, column: str, tiling: Tiling, fill_value: float = FILL_VALUE
) -> np.ndarray:
    """Convert a sparse tile column to a dense float32 array, using ``fill_value`` for missing values."""
    values = np.full(tiling.window**2, fill_value, np.float32)
    values[tile["position"]] = np.where(
        np.isnan(tile[column]), fill_value, tile[column]
    )
    return values


def pack_patches(
    composite: DataFrame, side: int, fill_value: float = FILL_VALUE
) -> DataFrame:
    """Pack a composite into padded patches with a ``valid`` mask of the pixels that have all six bands.

    Only occupied cells are shuffled; the padding is added afterwards.
    """
    tiling = Tiling(side)

    def pad_tile(tile: Record) -> Iterator[Record]:
        valid = np.zeros(side * side, bool)
        valid[tile["position"]] = ~np.isnan([tile[band] for band in BANDS]).any(axis=0)
        bands = {band: to_dense_array(tile, band, tiling, fill_value) for band in BANDS}
        yield tile | bands | {"valid": valid, "n_valid": int(valid.sum())}

    tiles = tiling.gather(composite.withColumns(float_bands()), BANDS)
    patches = map_records(
        tiles,
        pad_tile,
        f"{TILE_KEY_SCHEMA}, {BAND_LISTS}, valid array<boolean>, n_valid int",
    )
    return patches.withColumnsRenamed(dict(zip(TILE_KEY, _PATCH_COORDS)))


def unpack_patches(patches: DataFrame, side: int) -> DataFrame:
    """Unpack patches into one row per valid pixel, keyed by grid cell."""
    tiles = patches.withColumnsRenamed(dict(zip(_PATCH_COORDS, TILE_KEY)))
    pixels = explode_lists(tiles, ("valid", *BANDS), kept=TILE_KEY).withColumnRenamed(
        "idx", "position"
    )
    return pixels.filter("valid").select(*Tiling(side).cell_at_position(), *BANDS)


def ndvi_patches_with_margin(composite: DataFrame, side: int, margin: int) -> DataFrame:
    """Build overlapping NDVI patches for models that use neighbouring pixels."""
    tiling = Tiling(side, margin)
    in_core = tiling.core_mask().ravel()

    def pad_tile(tile: Record) -> Iterator[Record]:
        if n_core := int(in_core[tile["position"]].sum()):
            counts = {"n_core": n_core, "n_margin": len(tile["position"]) - n_core}
            yield tile | counts | {"ndvi": to_dense_array(tile, "ndvi", tiling)}

    values = composite.select(*CELL, ndvi().cast("float").alias("ndvi")).filter(
        F.isnotnull("ndvi")
    )
    schema = f"{TILE_KEY_SCHEMA}, ndvi array<float>, n_core int, n_margin int"
    return map_records(
        tiling.gather(values, ["ndvi"]), pad_tile, schema
    ).withColumnsRenamed(dict(zip(TILE_KEY, _PATCH_COORDS)))


def filter_valid_patches(patches: DataFrame) -> DataFrame:
    """Return the valid patches without deduplicating, for jobs that reduce each patch before shuffling it."""
    return patches.filter(patch_validation_error().isNull())


def deduplicate_by_patch_key(df: DataFrame) -> DataFrame:
    """Keep one row per patch key. Intended for rows that are small enough to shuffle."""
    return df.dropDuplicates(list(PATCH_KEY))


def deduplicate_patches(patches: DataFrame) -> DataFrame:
    """Deduplicate patches and add ``n_copies``.

    Duplicates are detected from the keys alone. Unique patches skip the shuffle if the duplicate keys can be broadcast.
    """
    key = list(PATCH_KEY)
    n_copies = F.count("*").alias("n_copies")
    value_columns = patches.drop(*key).columns

    def merge_duplicates(df: DataFrame) -> DataFrame:
        return df.groupBy(key).agg(
            n_copies, *(F.first(name).alias(name) for name in value_columns)
        )

    duplicate_keys = materialize(
        patches.groupBy(key).agg(n_copies).filter(F.col("n_copies") > 1).select(key)
    )
    if not is_broadcastable(duplicate_keys):
        return merge_duplicates(patches)
    unique, duplicates = (
        patches.join(F.broadcast(duplicate_keys), key, how) for how in ("anti", "semi")
    )
    return unique.select(*key, F.lit(1).alias("n_copies"), *value_columns).union(
        merge_duplicates(duplicates)
    )


def validate_patches(patches: DataFrame) -> DataFrame:
    """Deduplicate patches, adding ``n_copies`` and a rejection ``reason`` that is null for valid patches."""
    return deduplicate_patches(patches.select(*PATCH_KEY, *BANDS)).withColumn(
        "reason", patch_validation_error()
    )


def select_rejected_patches(patches: DataFrame) -> DataFrame:
    """Return the deduplicated invalid patches with their rejection ``reason``."""
    return deduplicate_by_patch_key(
        patches.withColumn("reason", patch_validation_error()).filter(
            F.isnotnull("reason")
        )
    )


def count_pixels(patches: DataFrame, kept: str = PATCH_KEY_SCHEMA) -> DataFrame:
    """Count the fill, scorable and other pixels of valid patches, passing through the columns in the schema ``kept``."""

    def count_batch(batch: pa.RecordBatch) -> Columns:
        pixels = PatchBatch(batch)
        n_fill = pixels.per_patch((pixels.bands == 0).all(axis=0))
        n_scorable = pixels.per_patch(scorable_mask(pixels.bands))
        n_other = pixels.lengths - n_fill - n_scorable
        return {
            "n_pixels": pixels.lengths,
            "n_fill": n_fill,
            "n_scorable": n_scorable,
            "n_other": n_other,
        }

    return map_batches(
        patches,
        count_batch,
        f"{kept}, n_pixels int, n_fill int, n_scorable int, n_other int",
    )


def add_ndvi_band(patches: DataFrame) -> DataFrame:
    """Compute an NDVI band for each valid patch, with the count and range of its finite values."""
    ndvi_band = F.zip_with(RED, NEAR_INFRARED, float_ndvi)
    with_ndvi = deduplicate_by_patch_key(
        filter_valid_patches(patches).select(*PATCH_KEY, ndvi_band.alias("ndvi"))
    )
    stats = {
        "n_finite": F.size("finite"),
        "min_ndvi": F.array_min("finite"),
        "max_ndvi": F.array_max("finite"),
    }
    return (
        with_ndvi.withColumn("finite", F.filter("ndvi", lambda v: is_finite(v)))
        .withColumns(stats)
        .drop("finite")
    )


def explode_lists(
    patches: DataFrame, array_columns: Sequence[str], kept: Sequence[str]
) -> DataFrame:
    """Explode parallel arrays into one row per pixel with the ``kept`` columns, ``idx`` and a value from each array."""
    pixels = patches.select(
        *kept, F.posexplode(F.arrays_zip(*array_columns)).alias("idx", "pixel")
    )
    return pixels.select(*kept, "idx", "pixel.*")


def explode_keyed_pixels(patches: DataFrame, array_columns: Sequence[str]) -> DataFrame:
    """Explode patches into one row per pixel, with a ``pixel_key`` (``SHARD,END_OFFSET,IDX``) for reassembly."""
    pixels = explode_lists(
        patches.withColumn("patch_key", paths.patch_key()),
        array_columns,
        kept=[*PATCH_KEY, "patch_key"],
    )
    pixel_key = F.concat("patch_key", F.lit(","), F.col("idx").cast("string"))
    return pixels.select(
        *PATCH_KEY, "idx", pixel_key.alias("pixel_key"), *array_columns
    )


def build_pixel_features(patches: DataFrame) -> DataFrame:
    """Build keyed pixel rows with the seven model features, which are null for unscorable pixels."""
    scorable = F.col("scorable")
    return (
        explode_keyed_pixels(filter_valid_patches(deduplicate_patches(patches)), BANDS)
        .withColumn("scorable", is_scorable())
        .withColumn(
            "ndvi", F.when(scorable, float_ndvi(F.col(RED), F.col(NEAR_INFRARED)))
        )
        .withColumn("features", F.when(scorable, F.array(*BANDS, "ndvi")))
        .drop(*BANDS)
    )


def compute_band_drift(patches: DataFrame) -> DataFrame:
    """Compute each band's mean and standard deviation per run, and its standardized shift from the bucket's previous run.

    Patches are reduced to their moments map-side, so no pixels are shuffled.
    """
    exported = filter_valid_patches(patches.filter(paths.is_input_shard()))
    schema = f"{PATCH_KEY_SCHEMA}, n bigint, {columns_ddl('array<double>', *_MOMENTS)}"
    moments = deduplicate_by_patch_key(
        map_batches(exported, _compute_band_moments, schema).filter(F.col("n") > 0)
    )
    by_band = F.arrays_zip(
        F.lit([band.upper() for band in BANDS]).alias("band"), *_MOMENTS
    )

    n, mean = F.col("n"), F.col("mean")
    overall_mean = F.sum(n * mean) / F.sum(n)
    within_variance = F.sum(n * F.col("variance")) / F.sum(n)
    between_variance = F.greatest(
        F.sum(n * mean**2) / F.sum(n) - overall_mean**2, F.lit(0.0)
    )
    stddev = F.when(F.min("low") == F.max("high"), 0.0).otherwise(
        F.sqrt(within_variance + between_variance)
    )
    run_stats = (
        moments.select("path", "n", F.inline(by_band))
        .groupBy(
            paths.bucket().alias("bucket"), paths.run_date().alias("run_date"), "band"
        )
        .agg(
            F.sum(n).alias("n_pixels"),
            overall_mean.alias("mean_value"),
            stddev.alias("sd_value"),
        )
    )
    run_window = Window.partitionBy("bucket", "band").orderBy("run_date")
    shift = F.try_divide(
        F.col("mean_value") - F.lag("mean_value").over(run_window),
        F.lag("sd_value").over(run_window),
    )
    return run_stats.withColumns(
        {"previous_date": F.lag("run_date").over(run_window), "shift": shift}
    )


def _compute_band_moments(batch: pa.RecordBatch) -> Columns:
    """Compute the count and moments of each patch's scorable pixels; each moment has one value per band."""
    pixels = PatchBatch(batch)
    scorable = scorable_mask(pixels.bands)
    values = np.where(scorable, pixels.bands, np.nan)
    means = pixels.means(values, scorable)
    variances = pixels.means(
        (values - means.repeat(pixels.lengths, axis=1)) ** 2, scorable
    )
    moments = (
        means,
        variances,
        pixels.per_patch(values, np.fmin),
        pixels.per_patch(values, np.fmax),
    )
    return {"n": pixels.per_patch(scorable)} | {
        name: pa.array(list(moment.T)) for name, moment in zip(_MOMENTS, moments)
    }
