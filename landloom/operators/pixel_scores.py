"""Operations on raw model output: one row per pixel, keyed by ``SHARD,END_OFFSET,IDX``, unordered and with duplicates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landloom.functions.arithmetic import all_of, is_finite
from landloom.functions.classes import BARE, N_CLASSES, PROBABILITIES, argmax_class

SCORE_PATCH_KEY = ("run_folder", "shard", "end_offset")

_PIXEL_KEY_PATTERN = r"\A[0-9]+,(?:0|[1-9][0-9]{0,17}),(?:0|[1-9][0-9]{0,8})\z"
# A standard-size patch fits in one chunk; only oversized or corrupt patches span several.
_CHUNK_PIXELS = 256 * 256


def pixel_key_part(position: int) -> Column:
    """Extract the ``pixel_key`` field at ``position`` (1 to 3) as a string."""
    return F.substring_index(F.substring_index("pixel_key", ",", position), ",", -1)


def _probability_columns() -> list[Column]:
    return [F.get("probabilities", index) for index in range(N_CLASSES)]


def _with_status(scores: DataFrame) -> DataFrame:
    values = _probability_columns()
    has_three_values = F.size("probabilities").eqNullSafe(N_CLASSES) & all_of(
        map(F.isnotnull, values)
    )
    status = (
        F.when(~F.col("pixel_key").rlike(_PIXEL_KEY_PATTERN), "bad_key")
        .when(~has_three_values, "bad_probabilities")
        .when(~is_finite(*values), "blank")
        .otherwise("ok")
    )
    return scores.withColumn("status", status)


def is_well_formed() -> Column:
    """Return whether a labelled row has a valid key and three probabilities."""
    return F.col("status").isin("ok", "blank")


def label_scores(scores: DataFrame) -> DataFrame:
    """Add a ``status``, the parsed key fields, the predicted class and the probability columns. Does not deduplicate.

    Blank rows were scored from fill values; they get class 0 and null probabilities.
    """
    status = F.col("status")
    values = _probability_columns()
    has_valid_key = status != "bad_key"
    is_ok = status == "ok"
    labels = {
        "shard": F.when(has_valid_key, pixel_key_part(1)),
        "end_offset": F.when(has_valid_key, pixel_key_part(2).try_cast("bigint")),
        "idx": F.when(has_valid_key, pixel_key_part(3).try_cast("int")),
        "prediction": F.when(is_ok, argmax_class(*values))
        .when(status == "blank", BARE)
        .cast("bigint"),
    }
    probabilities = {
        name: F.when(is_ok, value.cast("float"))
        for name, value in zip(PROBABILITIES, values)
    }
    return _with_status(scores).withColumns(labels | probabilities)


def select_malformed_scores(scores: DataFrame) -> DataFrame:
    """Return the deduplicated malformed rows with their original values and a rejection ``reason``."""
    malformed = _with_status(scores).filter(~is_well_formed())
    return malformed.dropDuplicates(["run_folder", "pixel_key"]).withColumnRenamed(
        "status", "reason"
    )


def _with_patch_keys(scores: DataFrame) -> DataFrame:
    """Label scores and null the key fields of malformed rows, so they form one group per run and every run is reported."""
    well_formed = is_well_formed()
    key_columns = {
        name: F.when(well_formed, F.col(name))
        for name in ("shard", "end_offset", "idx")
    }
    return label_scores(scores).withColumns(key_columns)


def _collect_ordered_pixels() -> Column:
    """Return the sorted ``pixels`` aggregate, which deduplicates and packs pixels into an array before the shuffle."""
    pixel = F.when(is_well_formed(), F.struct("idx", "prediction", *PROBABILITIES))
    return F.sort_array(F.collect_set(pixel)).alias("pixels")


def _last_idx() -> Column:
    return F.try_element_at("pixels", F.lit(-1))["idx"]


def assemble_patches(scores: DataFrame) -> DataFrame:
    """Return one row per patch with parallel arrays in the original pixel order; missing pixels are not padded."""
    n_pixels = F.size("pixels")
    patches = (
        _with_patch_keys(scores)
        .groupBy(*SCORE_PATCH_KEY)
        .agg(_collect_ordered_pixels())
        .filter(n_pixels > 0)
    )
    array_columns = (f"pixels.{name}" for name in ("idx", "prediction", *PROBABILITIES))
    return patches.select(
        *SCORE_PATCH_KEY, *_patch_size_columns(n_pixels, _last_idx()), *array_columns
    )


def collect_pixel_chunks(scores: DataFrame) -> DataFrame:
    """Collect each patch's ``pixels`` into bounded-size chunks, plus a null-shard row for a run's malformed rows."""
    chunk = F.floor(F.col("idx") / _CHUNK_PIXELS).alias("chunk")
    return (
        _with_patch_keys(scores)
        .groupBy(*SCORE_PATCH_KEY, chunk)
        .agg(_collect_ordered_pixels())
        .drop("chunk")
    )


def compute_chunked_patch_sizes(chunks: DataFrame) -> DataFrame:
    """For each patch from :func:`collect_pixel_chunks`, compute ``n_pixels`` and whether ``idx`` is ``gapless``."""
    return chunks.groupBy(*SCORE_PATCH_KEY).agg(
        *_patch_size_columns(F.sum(F.size("pixels")), F.max(_last_idx()))
    )


def compute_patch_sizes(scores: DataFrame) -> DataFrame:
    """Compute sizes like :func:`compute_chunked_patch_sizes` from raw rows; the null-shard row counts malformed rows."""
    malformed_key = F.when(~is_well_formed(), F.col("pixel_key"))
    pixel_keys = (
        _with_patch_keys(scores)
        .select(*SCORE_PATCH_KEY, "idx", malformed_key.alias("malformed_key"))
        .distinct()
    )
    return pixel_keys.groupBy(*SCORE_PATCH_KEY).agg(
        *_patch_size_columns(F.count("*"), F.max("idx"))
    )


def _patch_size_columns(n_pixels: Column, last_idx: Column) -> list[Column]:
    return [
        n_pixels.alias("n_pixels"),
        last_idx.eqNullSafe(n_pixels - 1).alias("gapless"),
    ]
