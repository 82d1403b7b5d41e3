"""Spectral analysis of composites: k-means clustering, PCA and outlier detection.

Each method fits a few dozen parameters from distributed aggregates and then applies them to every cell
without a shuffle. The cells are scanned more than once, so they should be materialized.
"""

from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landloom.batches import as_numpy
from landloom.functions.arithmetic import sum_columns
from landloom.functions.bands import BANDS
from landloom.functions.geometry import CELL
from landloom.sources.storage import materialize

# The 99.9th percentile of the chi-squared distribution with six degrees of freedom.
OUTLIER_DISTANCE_THRESHOLD = 22.46

# A component with less than this fraction of the largest variance is only numerical noise.
_MIN_VARIANCE_RATIO = 1e-13
_SEED_ROUNDS = 5
_SEEDS_PER_CLUSTER = 4
_SEED_ATTEMPTS = 32
# Fixed-point scale: summing integer multiples of this unit makes the result independent of addition order.
_SUM_UNIT = 1e-6


class Moments(NamedTuple):
    """The cell count, and the means and population covariance of the six bands."""

    n: int
    means: np.ndarray
    covariance: np.ndarray


def compute_band_moments(cells: DataFrame) -> Moments:
    """Compute the moments of cells with no missing bands in one aggregation. All are zero for empty input."""
    covariances = (
        F.covar_pop(a, b) for a, b in combinations_with_replacement(BANDS, 2)
    )
    n, *stats = cells.agg(F.count("*"), *map(F.avg, BANDS), *covariances).first()
    stats = np.nan_to_num(np.array(stats, float))
    covariance = np.zeros((len(BANDS), len(BANDS)))
    covariance[np.triu_indices(len(BANDS))] = stats[len(BANDS) :]
    return Moments(n, stats[: len(BANDS)], covariance + np.triu(covariance, 1).T)


def _projection_columns(means: np.ndarray, directions: np.ndarray) -> list[Column]:
    """Return columns that project the six mean-centred bands onto each direction."""
    centred = [F.col(band) - mean for band, mean in zip(BANDS, means.tolist())]
    return [
        sum_columns(value * weight for value, weight in zip(centred, direction))
        for direction in directions.tolist()
    ]


class PrincipalComponents(NamedTuple):
    """Band means and unit eigenvectors (one per row), ordered by descending variance."""

    means: np.ndarray
    directions: np.ndarray
    variances: np.ndarray


def fit_principal_components(cells: DataFrame) -> PrincipalComponents:
    """Fit PCA on the six bands, signing each component so that its largest-magnitude loading is positive."""
    moments = compute_band_moments(cells)
    variances, eigenvectors = np.linalg.eigh(moments.covariance)
    directions = np.array(
        [
            vector * np.sign(vector[np.abs(vector).argmax()])
            for vector in eigenvectors.T[::-1]
        ]
    )
    return PrincipalComponents(
        moments.means, directions, np.maximum(variances[::-1], 0)
    )


def project(
    cells: DataFrame, components: PrincipalComponents, n_components: int = 3
) -> DataFrame:
    """Project each cell onto the leading components and add their total explained variance ratio."""
    total_variance = components.variances.sum()
    directions = components.directions[:n_components]
    explained_ratio = (
        float(components.variances[:n_components].sum() / total_variance)
        if total_variance
        else None
    )
    scores = (
        score.alias(f"pc{n}")
        for n, score in enumerate(_projection_columns(components.means, directions), 1)
    )
    return cells.select(
        *CELL, *scores, F.lit(explained_ratio).cast("double").alias("explained")
    )


def mark_surveyed(cells: DataFrame, points: DataFrame) -> DataFrame:
    """Add a ``surveyed`` flag that is true for cells containing at least one of the points."""
    surveyed_cells = points.select(*CELL).distinct().withColumn("surveyed", F.lit(True))
    return cells.join(surveyed_cells, list(CELL), "left").fillna({"surveyed": False})


def flag_spectral_outliers(
    cells: DataFrame, threshold: float = OUTLIER_DISTANCE_THRESHOLD
) -> DataFrame:
    """Compute each cell's squared Mahalanobis distance from the surveyed cells and flag those above ``threshold``.

    The distance and flag are null if the covariance of the surveyed cells is not full rank.
    """
    n, means, covariance = compute_band_moments(cells.filter("surveyed"))
    variances, eigenvectors = np.linalg.eigh(covariance)
    distance = F.lit(None).cast("double")
    if n > len(BANDS) and variances[0] > _MIN_VARIANCE_RATIO * variances[-1]:
        whitening = eigenvectors / np.sqrt(variances * n / (n - 1))
        distance = sum_columns(
            projection**2 for projection in _projection_columns(means, whitening.T)
        )
    scored = cells.select(*CELL, "surveyed", distance.alias("distance"))
    return scored.withColumn("unfamiliar", F.col("distance") > threshold)


def nearest_centre(centres: np.ndarray) -> Column:
    """Return the index of the cluster centre nearest to the row's six bands, or null if there are no centres."""

    @F.arrow_udf("int")
    def assign_cluster(*bands: pa.Array) -> pa.Array:
        points = np.stack([as_numpy(band) for band in bands]).T
        return pa.array(_squared_distances(points, centres).argmin(axis=0), pa.int32())

    return assign_cluster(*BANDS) if len(centres) else F.lit(None).cast("int")


def fit_kmeans_centres(
    cells: DataFrame, k: int = 8, tolerance: float = 0.01
) -> np.ndarray:
    """Fit k-means centres on all cells, iterating until the fraction that change cluster is at most ``tolerance``.

    Initialization samples all cells by distance from earlier seeds (k-means||), so a rare but distinct land cover
    gets a centre. Sampling is hash-based and sums are exact, so unlike with MLlib's initialization the result is
    independent of partitioning and row order. Fewer than k centres are returned if there are too few distinct spectra.
    """
    spectra = materialize(cells.groupBy(*BANDS).count())
    seeds = no_centres = np.empty((0, len(BANDS)))
    for _ in range(_SEED_ROUNDS):
        seeds = _sample_additional_seeds(spectra, seeds, _SEEDS_PER_CLUSTER * k)
    if len(seeds) <= k:
        return seeds
    counts, _, sums = _aggregate_cluster_stats(cells, seeds, no_centres)
    centres = _choose_initial_centres(sums / counts[:, None], counts, k)
    prev_centres = no_centres
    while True:
        counts, n_reassigned, sums = _aggregate_cluster_stats(
            cells, centres, prev_centres
        )
        if not counts.all():
            centres = _sample_additional_seeds(
                spectra, centres[counts > 0], int((counts == 0).sum())
            )
            prev_centres = no_centres
        elif len(prev_centres) and n_reassigned <= tolerance * counts.sum():
            return prev_centres
        else:
            centres, prev_centres = sums / counts[:, None], centres


def _sample_additional_seeds(
    spectra: DataFrame, seeds: np.ndarray, n: int
) -> np.ndarray:
    """Append up to n spectra, sampled in proportion to cell count times squared distance from the nearest seed."""

    @F.arrow_udf("double")
    def min_squared_distance(*bands: pa.Array) -> pa.Array:
        return pa.array(
            _squared_distances(
                np.stack([as_numpy(band) for band in bands]).T, seeds
            ).min(axis=0)
        )

    weight = F.col("count") * (
        min_squared_distance(*BANDS) if len(seeds) else F.lit(1.0)
    )
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(len(seeds)), *BANDS), 12) + 0.5
    ) / 2**52
    ranked = spectra.select((weight / -F.log(uniform)).alias("speed"), *BANDS).orderBy(
        F.desc("speed"), *BANDS
    )
    return np.vstack(
        [seeds, *(spectrum for priority, *spectrum in ranked.take(n) if priority > 0)]
    )


def _aggregate_cluster_stats(
    cells: DataFrame, centres: np.ndarray, prev_centres: np.ndarray
) -> tuple[np.ndarray, int, np.ndarray]:
    """Return the cell count per cluster, the total number of reassigned cells and the band sums per cluster."""
    assigned = cells.withColumns(
        {"cluster": nearest_centre(centres), "before": nearest_centre(prev_centres)}
    )
    sums = (F.sum(F.rint(F.col(band) / _SUM_UNIT).cast("bigint")) for band in BANDS)
    totals = assigned.groupBy("cluster").agg(
        F.count("*"), F.count_if(F.col("cluster") != F.col("before")), *sums
    )
    stats = np.zeros((len(centres), 2 + len(BANDS)))
    for cluster, *values in totals.collect():
        stats[cluster] = values
    return stats[:, 0], int(stats[:, 1].sum()), stats[:, 2:] * _SUM_UNIT


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return sum(
        (points[:, band] - centres[:, band, None]) ** 2
        for band in range(points.shape[1])
    )


def _choose_initial_centres(
    seeds: np.ndarray, weights: np.ndarray, k: int
) -> np.ndarray:
    """Run k-means++ repeatedly on the seeds, weighted by cell count, and return the lowest-cost centres."""
    rng, solutions = np.random.default_rng(0), []

    def compute_costs(centres: np.ndarray) -> np.ndarray:
        return (
            weights * _squared_distances(seeds, centres).min(axis=0)
            if len(centres)
            else weights
        )

    for _ in range(_SEED_ATTEMPTS):
        centres, prev_cost = seeds[:0], np.inf
        while len(centres) < k and (seed_costs := compute_costs(centres)).any():
            centres = np.vstack(
                [centres, rng.choice(seeds, p=seed_costs / seed_costs.sum())]
            )
        while (cost := compute_costs(centres).sum()) < prev_cost:
            membership = weights * (
                _squared_distances(seeds, centres).argmin(axis=0)
                == np.arange(len(centres))[:, None]
            )
            sizes = membership.sum(axis=1, keepdims=True)
            centres, prev_cost = (
                np.where(sizes > 0, membership @ seeds / np.maximum(sizes, 1), centres),
                cost,
            )
        solutions.append(centres)
    return min(solutions, key=lambda centres: compute_costs(centres).sum())
