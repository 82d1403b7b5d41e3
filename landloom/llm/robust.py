"""Minimum covariance determinant (MCD) estimates and Mahalanobis distances for many groups of any size.

A group's estimate is the mean and covariance of its support: the fixed fraction of rows whose covariance has the
smallest determinant. Rows outside the support do not affect it. It is found by concentration steps (C-steps): select
the rows nearest to the current estimate, refit on them, and repeat while the determinant decreases.

Groups are split into shards, and each shard is fitted in memory from several initial estimates. For groups with
multiple shards, the best shard's estimate is then refined by C-steps over all rows, each run as a Spark aggregation.
"""

import itertools
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landloom.batches import as_numpy
from landloom.llm.probability import chi_squared_quantile, chi_squared_cdf
from landloom.llm.tables import Store
from landloom.llm.tasks import Columns, as_matrix, map_groups

_ESTIMATE_SCHEMA = (
    "group long, centre array<double>, precision array<double>, log_det double"
)
_CONVERGENCE_TOLERANCE = 1e-3
# A distributed C-step ranks rows by log-scale bins of squared distance, each 2% wider than the previous one.
_BINS_PER_LOG_UNIT = 50


class Estimate(NamedTuple):
    """A centre, its precision matrix (inverse covariance), and the log-determinant of the covariance."""

    centre: np.ndarray
    precision: np.ndarray
    log_det: float

    def as_row(self, group: int) -> Columns:
        """Return the estimate as a single row in columnar form."""
        values = {
            "group": group,
            "centre": self.centre,
            "precision": self.precision.ravel(),
            "log_det": self.log_det,
        }
        return {name: [value] for name, value in values.items()}


@dataclass(frozen=True)
class RobustEstimator:
    """Regularized minimum covariance determinant estimator.

    ``floors`` are the minimum standard deviations of the features. Their squares are added to the covariance diagonal,
    which keeps it invertible when a feature is mostly constant or a group is tiny. ``support`` is the fraction of
    rows used for the estimate.
    """

    floors: Sequence[float]
    support: float = 0.75
    n_starts: int = 4
    shard_rows: int = 500

    def __post_init__(self) -> None:
        if min(self.floors) <= 0 or not 0.5 <= self.support < 1:
            raise ValueError(
                "floors must be positive, and the support at least a half and less than 1"
            )

    def fit(self, df: DataFrame, store: Store) -> DataFrame:
        """Fit an estimate per ``group`` from rows with ``features``, the group size ``n_rows`` and a random ``draw``."""
        n_shards = F.ceil(F.col("n_rows") / self.shard_rows)
        shards = df.select(
            F.xxhash64("group", F.pmod("draw", n_shards)).alias("shard"),
            "group",
            "draw",
            "features",
        )
        shard_estimates = map_groups(
            shards, "shard", self._solve_shards, _ESTIMATE_SCHEMA
        )
        best_estimate = F.min(F.struct("log_det", "centre", "precision"))
        estimates = shard_estimates.groupBy("group").agg(
            best_estimate.alias("best"), (F.count("*") == 1).alias("settled")
        )
        # Reset log_det, since a shard's determinant is not comparable to that of the whole group.
        estimates = estimates.select("group", "best.*", "settled").withColumn(
            "log_det", F.lit(math.inf)
        )
        converged = []
        while True:
            estimates = store(estimates)
            converged.append(estimates.filter("settled"))
            unconverged = estimates.filter(~F.col("settled"))
            if unconverged.isEmpty():
                return reduce(DataFrame.unionByName, converged).select(
                    "group", "centre", "precision"
                )
            previous = unconverged.select("group", F.col("log_det").alias("earlier"))
            updated = self._step(df.join(unconverged, "group")).join(previous, "group")
            estimates = updated.withColumn(
                "settled", F.col("log_det") > F.col("earlier") - _CONVERGENCE_TOLERANCE
            ).drop("earlier")

    def squared_distance(self) -> Column:
        """Return the squared Mahalanobis distance of ``features`` from the estimate in the same row."""
        n = len(self.floors)
        residuals = [F.col("features")[i] - F.col("centre")[i] for i in range(n)]
        pairs = itertools.combinations_with_replacement(range(n), 2)
        return sum(
            residuals[i]
            * residuals[j]
            * F.col("precision")[i * n + j]
            * (1 if i == j else 2)
            for i, j in pairs
        )

    def solve(self, points: np.ndarray) -> Estimate:
        """Fit randomly ordered points in memory, initializing from their median and from small subsets."""
        subset_size = len(self.floors) + 1
        subset_starts = range(
            0, min(len(points), subset_size * (self.n_starts - 1)), subset_size
        )
        initial_estimates = [
            self._estimate(np.median(points, axis=0), 0),
            *(self._moments(points[i : i + subset_size]) for i in subset_starts),
        ]
        return min(
            (self._concentrate(points, initial) for initial in initial_estimates),
            key=lambda estimate: estimate.log_det,
        )

    def _concentrate(self, points: np.ndarray, initial: Estimate) -> Estimate:
        n_support = math.ceil(self.support * len(points))
        current = initial._replace(log_det=math.inf)
        while True:
            residuals = points - current.centre
            distances = np.einsum("ij,ij->i", residuals @ current.precision, residuals)
            previous = current
            current = self._moments(
                points[distances.argpartition(n_support - 1)[:n_support]]
            )
            if current.log_det > previous.log_det - _CONVERGENCE_TOLERANCE:
                return current

    def _moments(self, points: np.ndarray) -> Estimate:
        centre = points.mean(axis=0)
        residuals = points - centre
        return self._estimate(centre, residuals.T @ residuals / len(points))

    def _estimate(self, centre: np.ndarray, covariance: np.ndarray | float) -> Estimate:
        """Apply the consistency correction for normal data to the support's covariance and add the squared floors."""
        n = len(self.floors)
        consistency_factor = self.support / chi_squared_cdf(
            chi_squared_quantile(self.support, n), n + 2
        )
        covariance = consistency_factor * covariance + np.diag(np.square(self.floors))
        return Estimate(
            centre, np.linalg.inv(covariance), np.linalg.slogdet(covariance)[1]
        )

    def _solve_shards(
        self, batch: pa.RecordBatch, shards: list[slice]
    ) -> Iterator[Columns]:
        groups = as_numpy(batch["group"])
        random_keys = as_numpy(batch["draw"])
        points = as_matrix(batch["features"])
        return (
            self.solve(points[row_slice][random_keys[row_slice].argsort()]).as_row(
                groups[row_slice.start]
            )
            for row_slice in shards
        )

    def _step(self, df: DataFrame) -> DataFrame:
        """Run one distributed C-step by aggregating counts, feature sums and cross-products per distance bin."""
        terms = [F.lit(1.0), *(F.col("features")[i] for i in range(len(self.floors)))]
        sums = F.array(
            *(
                F.sum(a * b)
                for a, b in itertools.combinations_with_replacement(terms, 2)
            )
        )
        distance_bin = F.floor(F.log1p(self.squared_distance()) * _BINS_PER_LOG_UNIT)
        bins = df.groupBy("group", distance_bin.alias("ring")).agg(sums.alias("sums"))
        return map_groups(bins, "group", self._estimate_from_rings, _ESTIMATE_SCHEMA)

    def _estimate_from_rings(
        self, batch: pa.RecordBatch, groups: list[slice]
    ) -> Iterator[Columns]:
        upper_indices = np.triu_indices(len(self.floors) + 1)
        for bins in (batch[row_slice].sort_by("ring") for row_slice in groups):
            sums = as_matrix(bins["sums"])
            counts = sums[:, 0]
            n_support = self.support * sums[:, 0].sum()
            bin_weights = np.clip((n_support - counts.cumsum()) / counts + 1, 0, 1)
            moments = np.zeros((len(self.floors) + 1,) * 2)
            moments[upper_indices] = moments.T[upper_indices] = (
                bin_weights @ sums / n_support
            )
            centre = moments[0, 1:]
            yield self._estimate(
                centre, moments[1:, 1:] - np.outer(centre, centre)
            ).as_row(bins["group"][0].as_py())
