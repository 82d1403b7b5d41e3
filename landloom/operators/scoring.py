"""Score pixel rows and patches with a per-pixel model.

Patches are scored as arrays, thousands of pixels per model call. They are not exploded into rows first,
which avoids a shuffle and preserves pixel order.
"""

import math
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landloom.batches import Columns, Record, as_numpy, map_batches, columns_ddl
from landloom.functions.bands import (
    BANDS,
    mask_bands,
    is_clear,
    is_scorable,
    reflectance_columns,
)
from landloom.functions.classes import (
    CLASS_COUNTS,
    CLASS_NAMES,
    N_CLASSES,
    PROBABILITIES,
    majority_class,
    count_by_class,
    probabilities_without_nan,
    total_count,
)
from landloom.functions.geometry import CELL
from landloom.model import Model, classify, scorable_mask
from landloom.operators.cells import per_cell
from landloom.operators.observations import SAMPLE_KEY
from landloom.operators.patches import (
    PATCH_KEY,
    PATCH_KEY_SCHEMA,
    PatchBatch,
    count_pixels,
    explode_lists,
    filter_valid_patches,
    explode_keyed_pixels,
    deduplicate_by_patch_key,
    validate_patches,
)
from landloom.operators.skew import GroupOps
from landloom.sources.record_files import PREDICTION_LISTS

PREDICTION_COLUMNS = ("prediction", *PROBABILITIES)

_MEAN_COLUMNS = tuple(f"mean_{name}" for name in CLASS_NAMES)


def score_pixels(pixels: DataFrame, model: Model) -> DataFrame:
    """Add ``prediction``, the three probabilities and ``confidence`` to rows with six reflectance bands.

    Unscorable pixels get class 0 and null probabilities.
    """
    field_names = (*PREDICTION_COLUMNS, "confidence")

    @F.arrow_udf(
        f"prediction bigint, {columns_ddl('double', *PROBABILITIES, 'confidence')}"
    )
    def predict(*bands: pa.Array) -> pa.Array:
        classes, probabilities = classify(
            model, np.stack([as_numpy(band) for band in bands])
        )
        columns = (classes, *probabilities, probabilities.max(axis=0))
        return pa.StructArray.from_arrays(
            [pa.array(column, from_pandas=True) for column in columns], field_names
        )

    return (
        pixels.withColumn("score", predict(*BANDS)).select("*", "score.*").drop("score")
    )


def score_patches(patches: DataFrame, model: Model) -> DataFrame:
    """Return class and probability arrays for each distinct patch, with mean probabilities over its scorable pixels.

    Invalid patches get a ``reason`` and empty arrays.
    """

    def score_batch(batch: pa.RecordBatch) -> Columns:
        pixels = PatchBatch(batch)
        classes, probabilities = classify(model, pixels.bands)
        scorable = ~np.isnan(probabilities[0])
        arrays = dict(
            zip(
                PREDICTION_COLUMNS,
                map(pixels.lists, (classes, *probabilities.astype(np.float32))),
            )
        )
        return (
            arrays
            | dict(zip(_MEAN_COLUMNS, pixels.means(probabilities, scorable)))
            | {"n_scorable": pixels.per_patch(scorable)}
        )

    schema = f"{PATCH_KEY_SCHEMA}, {PREDICTION_LISTS}, n_scorable int, {columns_ddl('double', *_MEAN_COLUMNS)}, reason string"
    return map_batches(
        validate_patches(patches).withColumns(mask_bands(F.isnull("reason"))),
        score_batch,
        schema,
    )


def predict_patch(model: Model, bands: np.ndarray) -> Record:
    """Return one patch's class and probability arrays, with the count and mean confidence of its scorable pixels."""
    classes, probabilities = classify(model, bands)
    confidences = probabilities.max(axis=0)[~np.isnan(probabilities[0])]
    arrays = dict(zip(PREDICTION_COLUMNS, (classes, *probabilities.astype(np.float32))))
    return arrays | {
        "n_scorable": len(confidences),
        "mean_confidence": confidences.mean() if len(confidences) else None,
    }


def explode_predictions(patches: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    """Explode prediction patches to one row per pixel, replacing the NaNs of unscorable pixels with null."""
    return explode_lists(patches, PREDICTION_COLUMNS, keep_columns).withColumns(
        probabilities_without_nan()
    )


def predict_keyed_pixels(patches: DataFrame, model: Model) -> DataFrame:
    """Return one scored row per pixel of the valid patches, with a ``pixel_key`` that identifies its position."""
    return explode_keyed_pixels(
        score_patches(patches, model), PREDICTION_COLUMNS
    ).withColumns(probabilities_without_nan())


def compare_models(
    patches: DataFrame, models: Mapping[str, Model], baseline: str
) -> DataFrame:
    """Compute each model's confusion matrix against the baseline, with the mean probability gap per class pair.

    All models score a patch in a single pass, so only the small per-patch matrices are shuffled.
    """
    if baseline not in models:
        raise ValueError(f"there is no model named {baseline!r}")
    challengers = [name for name in models if name != baseline]
    n_pairs = N_CLASSES**2

    def compare_batch(batch: pa.RecordBatch) -> Columns:
        pixels = PatchBatch(batch)
        scorable = scorable_mask(pixels.bands)
        bands = pixels.bands[:, scorable]
        patch_idx = np.arange(len(batch)).repeat(pixels.lengths)[scorable]
        base_classes, base_probabilities = classify(models[baseline], bands)
        counts, gaps = np.zeros((2, len(batch), len(challengers) * n_pairs))
        for model_idx, name in enumerate(challengers):
            classes, probabilities = classify(models[name], bands)
            flat_idx = (
                (patch_idx * len(challengers) + model_idx) * n_pairs
                + base_classes * N_CLASSES
                + classes
            )
            np.add.at(counts.reshape(-1), flat_idx, 1.0)
            np.add.at(
                gaps.reshape(-1),
                flat_idx,
                np.abs(probabilities - base_probabilities).max(axis=0),
            )
        return {"n": pa.array(list(counts)), "gap": pa.array(list(gaps))}

    matrices = map_batches(
        filter_valid_patches(patches),
        compare_batch,
        f"{PATCH_KEY_SCHEMA}, n array<bigint>, gap array<double>",
    )
    entries = explode_lists(
        deduplicate_by_patch_key(matrices), ["n", "gap"], kept=[]
    ).where(F.col("n") > 0)
    flat_idx, n_pixels = F.col("idx"), F.sum("n")
    totals = entries.groupBy(
        F.get(
            F.lit(challengers).cast("array<string>"),
            F.floor(flat_idx / n_pairs).cast("int"),
        ).alias("model_name"),
        F.floor(flat_idx % n_pairs / N_CLASSES).cast("int").alias("deployed_class"),
        (flat_idx % N_CLASSES).alias("other_class"),
    ).agg(n_pixels.alias("n_pixels"), (F.sum("gap") / n_pixels).alias("mean_gap"))
    share = F.col("n_pixels") / F.sum("n_pixels").over(Window.partitionBy("model_name"))
    return totals.select(
        "model_name",
        "deployed_class",
        "other_class",
        "n_pixels",
        share.alias("share"),
        "mean_gap",
    )


def estimate_class_shares(
    patches: DataFrame, model: Model, sample_size: int = 25_000
) -> DataFrame:
    """Estimate the class shares of scorable pixels from a reproducible simple random sample.

    The sample consists of the pixels with the lowest key hashes. Since the population size is known, nearly
    all others are filtered out during the scan; a margin of ten standard deviations leaves enough candidates.
    """
    valid_patches = filter_valid_patches(patches)
    population = (
        deduplicate_by_patch_key(count_pixels(valid_patches))
        .agg(F.sum("n_scorable"))
        .first()[0]
        or 0
    )
    fraction = (sample_size + 10 * math.sqrt(sample_size)) / max(population, 1)
    pixels = explode_lists(
        valid_patches.withColumn("seed", F.xxhash64(*PATCH_KEY)), BANDS, kept=["seed"]
    )
    uniform_hash = F.xxhash64("seed", "idx") / 2.0**64 + 0.5
    sample = (
        pixels.where((uniform_hash <= fraction) & is_scorable())
        .distinct()
        .orderBy(uniform_hash, "seed", "idx")
        .limit(sample_size)
    )
    totals = score_pixels(sample, model).agg(
        F.count("*").alias("n_scored"), *count_by_class("prediction")
    )
    class_counts = totals.select(
        "n_scored", F.posexplode(F.array(*CLASS_COUNTS)).alias("code", "n")
    )
    return class_counts.where(F.col("n_scored") > 0).select(
        F.col("code").cast("bigint").alias("prediction"),
        F.lit(population).cast("bigint").alias("n_population"),
        "n_scored",
        (F.col("n") / F.col("n_scored")).alias("share"),
    )


def vote_by_cell(samples: DataFrame, model: Model) -> DataFrame:
    """Classify clear observations and return each cell's class counts, majority class and number of class changes.

    Changes are counted within each slice of a cell's time series, then across slice boundaries.
    """
    order_by = ["acquired", *SAMPLE_KEY]
    prediction = F.col("prediction")
    slice_window = Window.partitionBy("cell", "slice").orderBy(order_by)
    cell_window = Window.partitionBy("cell").orderBy("slice")

    def count_votes(df: DataFrame, group_ops: GroupOps) -> DataFrame:
        votes = score_pixels(df.withColumns(reflectance_columns()), model).select(
            "cell", *order_by, "prediction"
        )
        transitions = group_ops.slices(group_ops.distinct(votes), order_by).withColumns(
            {
                "earlier": F.lag(prediction).over(slice_window),
                "later": F.lead(prediction).over(slice_window),
            }
        )
        slices = transitions.groupBy("cell", "slice").agg(
            *count_by_class("prediction"),
            F.count_if(prediction != F.col("earlier")).alias("n_switches"),
            F.max(F.when(F.isnull("earlier"), prediction)).alias("opening"),
            F.max(F.when(F.isnull("later"), prediction)).alias("closing"),
        )
        flagged_slices = slices.withColumn(
            "switched", F.col("opening") != F.lag("closing").over(cell_window)
        )
        n_switches = F.sum("n_switches") + F.count_if("switched")
        return flagged_slices.groupBy("cell").agg(
            *(F.sum(name).alias(name) for name in CLASS_COUNTS),
            n_switches.alias("n_switches"),
        )

    scorable_samples = samples.where(is_clear() & is_scorable()).select(
        *CELL, *order_by, *BANDS
    )
    return per_cell(scorable_samples, count_votes).select(
        *CELL,
        *CLASS_COUNTS,
        majority_class().alias("majority_class"),
        (F.col("n_water") / total_count()).alias("water_share"),
        "n_switches",
    )
