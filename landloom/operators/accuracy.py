"""Evaluate published maps against labelled field points: accuracy, bias-corrected areas and calibration."""

from collections.abc import Iterator

from numpy.polynomial import chebyshev
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landloom.batches import Record, map_records
from landloom.functions.arithmetic import sum_columns
from landloom.functions.classes import (
    CLASS_COUNTS,
    CLASS_NAMES,
    N_CLASSES,
    PROBABILITIES,
    count_by_class,
)
from landloom.functions.geometry import cells_to_hectares
from landloom.operators.maps import select_classified_pixels
from landloom.operators.surveys import match_with_maps

MIN_PROBABILITY = 0.000001
# Calibration exponents lie in [1 / MAX_EXPONENT, MAX_EXPONENT].
MAX_EXPONENT = 10.0
# Half-width of a 95% confidence interval, in standard errors.
Z_SCORE_95 = 1.96

# Chebyshev nodes on [-1, 1], which maps to the exponent range on a log scale.
_CHEBYSHEV_NODES = chebyshev.chebpts2(49)


def confusion_matrix(points: DataFrame, map_pixels: DataFrame) -> DataFrame:
    """Compute each map's 3x3 confusion matrix of surveyed versus mapped class, with accuracy metrics."""
    n_points = F.col("n_points")
    n_correct = F.when(F.col("land_class") == F.col("map_class"), n_points)
    metrics = {
        "share_of_surveyed": F.try_divide(
            n_points, _sum_over_map(n_points, "land_class")
        ),
        "share_of_mapped": F.try_divide(n_points, _sum_over_map(n_points, "map_class")),
        "overall_accuracy": _sum_over_map(n_correct) / _sum_over_map(n_points),
    }
    return _confusion_counts(points, map_pixels).withColumns(metrics)


def estimate_class_areas(points: DataFrame, map_pixels: DataFrame) -> DataFrame:
    """Compute the mapped area, bias-corrected area and 95% margin of error for each map and class.

    Pixel counts are biased unless classification errors cancel out. This uses the post-stratified estimator of
    Olofsson et al. (2014): each mapped class's area is allocated in proportion to the true classes surveyed
    within it. The estimate and margin are null unless every class present in the map has at least two points.
    """
    n_cells = F.get(F.array(*CLASS_COUNTS), "map_class")
    mapped_counts = (
        select_classified_pixels(map_pixels)
        .groupBy("time_start")
        .agg(*count_by_class("land_class"))
    )
    strata = _confusion_counts(points, map_pixels).join(mapped_counts, "time_start")
    strata = strata.withColumns(
        {"n_cells": n_cells, "n_checked": _sum_over_map(F.col("n_points"), "map_class")}
    )

    area = cells_to_hectares("n_cells")
    proportion = F.try_divide("n_points", "n_checked")
    variance = F.try_divide(
        area**2 * proportion * (1 - proportion), F.col("n_checked") - 1
    )
    has_enough_points = F.bool_and((F.col("n_checked") >= 2) | (F.col("n_cells") == 0))
    return strata.groupBy("time_start", "land_class").agg(
        F.max(F.when(F.col("land_class") == F.col("map_class"), area)).alias(
            "mapped_ha"
        ),
        F.when(has_enough_points, F.sum(area * proportion)).alias("estimated_ha"),
        F.when(has_enough_points, Z_SCORE_95 * F.sqrt(F.sum(variance))).alias(
            "margin_ha"
        ),
    )


def _confusion_counts(points: DataFrame, map_pixels: DataFrame) -> DataFrame:
    pair_index = F.col("land_class") * N_CLASSES + F.col("map_class")
    pair_counts = F.array(
        *(F.sum(F.when(pair_index == i, F.col("n"))) for i in range(N_CLASSES**2))
    )
    counts_by_map = (
        match_with_maps(points, map_pixels)
        .groupBy("time_start")
        .agg(pair_counts.alias("tallies"))
    )
    return counts_by_map.select(
        "time_start", F.posexplode("tallies").alias("pair", "n")
    ).select(
        "time_start",
        F.floor(F.col("pair") / N_CLASSES).cast("int").alias("land_class"),
        (F.col("pair") % N_CLASSES).alias("map_class"),
        F.zeroifnull("n").alias("n_points"),
    )


def _sum_over_map(value: Column, *partition_cols: str) -> Column:
    """Sum over a window of a map's nine confusion matrix rows, optionally partitioned further by ``partition_cols``."""
    return F.sum(value).over(Window.partitionBy("time_start", *partition_cols))


def calibrate(points: DataFrame, map_pixels: DataFrame) -> DataFrame:
    """Fit each map's probability exponent (inverse temperature) to minimize log loss on the surveyed points.

    The loss is convex and very smooth in the exponent. Its value and gradient at 49 Chebyshev nodes determine
    the whole curve to about ten digits, so a single pass over the points replaces an iterative search.
    """
    log_probs = [
        F.ln(F.greatest(name, F.lit(MIN_PROBABILITY))) for name in PROBABILITIES
    ]
    shifted_logits = {
        f"{name}_gap": value - F.greatest(*log_probs)
        for name, value in zip(CLASS_NAMES, log_probs)
    }
    exponents = F.lit((MAX_EXPONENT**_CHEBYSHEV_NODES).tolist())
    matched_points = match_with_maps(points, map_pixels).withColumns(shifted_logits)
    trials = matched_points.select(
        "*", F.posexplode(exponents).alias("node", "exponent")
    )

    n = F.col("n")
    exponent = F.col("exponent")
    logits = [F.col(name) for name in shifted_logits]
    true_logit = F.get(F.array(logits), "land_class")
    weights = [F.exp(exponent * logit) for logit in logits]
    loss = F.ln(sum_columns(weights)) - exponent * true_logit
    gradient = sum_columns(
        (logit - true_logit) * weight for logit, weight in zip(logits, weights)
    ) / sum_columns(weights)
    node_metrics = trials.groupBy("time_start", "node").agg(
        F.sum(n).alias("n_points"),
        (F.sum(n * loss) / F.sum(n)).alias("loss"),
        (F.sum(n * gradient) / F.sum(n)).alias("slope"),
    )
    curve = F.sort_array(F.collect_list(F.struct("node", "loss", "slope")))
    curves = node_metrics.groupBy("time_start", "n_points").agg(
        curve["loss"].alias("loss"), curve["slope"].alias("slope")
    )
    schema = "time_start date, n_points bigint, exponent double, loss_before double, loss_after double"
    return map_records(curves, _minimize_loss, schema)


def _minimize_loss(curve: Record) -> Iterator[Record]:
    """Find the root of the interpolated gradient by bisection, falling back to the endpoint with the lower loss."""
    loss, gradient = (
        chebyshev.Chebyshev.fit(
            _CHEBYSHEV_NODES, curve[name], len(_CHEBYSHEV_NODES) - 1
        )
        for name in ("loss", "slope")
    )
    low, high = -1.0, 1.0
    if not curve["slope"].any():
        low = high = 0.0
    elif curve["slope"][0] >= 0:
        high = low
    elif curve["slope"][-1] <= 0:
        low = high
    while high - low > 1e-14:
        mid = (low + high) / 2
        low, high = (low, mid) if gradient(mid) > 0 else (mid, high)
    min_loss = max(0.0, min(loss(low), loss(0.0)))
    yield curve | {
        "exponent": MAX_EXPONENT**low,
        "loss_before": loss(0.0),
        "loss_after": min_loss,
    }
