"""Cloud-free compositing: aggregate each cell's observations into a single pixel.

All functions take the result of :func:`landloom.operators.observations.select_samples`.
"""

from collections.abc import Mapping, Sequence
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landloom.batches import (
    Columns,
    flatten_struct_lists,
    list_parent_indices,
    map_batches,
    columns_ddl,
)
from landloom.functions.arithmetic import sum_columns, any_of, alias_columns
from landloom.functions.bands import (
    BANDS,
    BLUE,
    REFLECTANCE_SCALE,
    mask_bands,
    has_all_bands,
    has_ndvi,
    is_clear,
    ndvi,
    to_reflectance,
    reflectance_columns,
)
from landloom.functions.dates import trailing_year
from landloom.functions.geometry import CELL, CELL_SCHEMA
from landloom.operators.cells import pack_cell, per_cell
from landloom.operators.observations import SAMPLE_KEY
from landloom.operators.skew import GroupOps


def compute_band_medians(
    samples: DataFrame,
    count_conditions: Mapping[str, Column],
    bands: Mapping[str, Column],
    by: Sequence[str] = (),
    only: DataFrame | None = None,
) -> DataFrame:
    """Compute the distinct sample count ``n``, conditional counts and median reflectances per cell and ``by``.

    ``only`` optionally lists the groups to keep and must not contain duplicates. Filtering, deduplication and
    aggregation share one shuffle. Values are scaled afterwards, so only integers are shuffled.
    """

    def compute_medians(df: DataFrame, group_ops: GroupOps) -> DataFrame:
        filtered = (
            df
            if only is None
            else group_ops.join(df, group_ops.together(pack_cell(only)), "semi")
        )
        return group_ops.medians(
            group_ops.together(filtered), list(bands), flags=list(count_conditions)
        )

    projected = samples.select(
        *CELL, *by, *SAMPLE_KEY, *alias_columns(count_conditions), *alias_columns(bands)
    )
    return per_cell(projected, compute_medians, by).withColumns(
        reflectance_columns(bands)
    )


def clear_composite(
    samples: DataFrame, by: Sequence[str] = (), bands: Sequence[str] = BANDS
) -> DataFrame:
    """Compute the median composite and ``n_clear`` for cells with at least one clear observation."""
    composite = compute_band_medians(
        samples.filter(is_clear()), {}, {band: F.col(band) for band in bands}, by
    )
    return composite.withColumnRenamed("n", "n_clear")


def median_composite(samples: DataFrame) -> DataFrame:
    """Compute the median composite and its NDVI. Cells with no clear observation are kept with null bands."""
    clear = is_clear()
    composite = compute_band_medians(samples, {"n_clear": clear}, mask_bands(clear))
    return composite.withColumnRenamed("n", "n_observations").withColumn("ndvi", ndvi())


def quarterly_composites(samples: DataFrame) -> DataFrame:
    """Compute a median composite for each calendar quarter."""
    with_quarter = samples.withColumn("quarter_start", F.trunc("acquired", "quarter"))
    return clear_composite(with_quarter, by=["quarter_start"]).withColumn(
        "ndvi", ndvi()
    )


def trailing_year_composites(
    samples: DataFrame, run_dates: Sequence[date]
) -> DataFrame:
    """Compute a trailing-year composite per run date. Samples are shuffled once, then exploded by run date."""
    date_filters = {
        run_date: trailing_year(run_date).contains() for run_date in run_dates
    }
    matching_dates = F.array(
        *(
            F.when(in_range, F.lit(run_date))
            for run_date, in_range in date_filters.items()
        )
    )

    def compute_medians(df: DataFrame, group_ops: GroupOps) -> DataFrame:
        exploded = (
            group_ops.together(df)
            .withColumn("run_date", F.explode(matching_dates))
            .filter(F.isnotnull("run_date"))
        )
        return group_ops.medians(exploded.drop("acquired"), BANDS, by=["run_date"])

    clear_samples = samples.filter(is_clear() & any_of(date_filters.values())).select(
        *CELL, *SAMPLE_KEY, "acquired", *BANDS
    )
    return (
        per_cell(clear_samples, compute_medians)
        .withColumnRenamed("n", "n_clear")
        .withColumns(reflectance_columns())
    )


def approximate_median_composite(
    samples: DataFrame, rank_error: float = 0.005
) -> DataFrame:
    """Compute the composite with quantile sketches, whose size depends on ``rank_error``, not the sample count."""
    approx_medians = {
        band: to_reflectance(F.percentile_approx(band, 0.5, round(1 / rank_error)))
        for band in BANDS
    }

    def compute_medians(df: DataFrame, group_ops: GroupOps) -> DataFrame:
        return (
            group_ops.distinct(df)
            .groupBy("cell")
            .agg(F.count("*").alias("n_clear"), *alias_columns(approx_medians))
        )

    return per_cell(
        samples.filter(is_clear()).select(*CELL, *SAMPLE_KEY, *BANDS), compute_medians
    )


def _select_complete_samples(samples: DataFrame) -> DataFrame:
    return samples.filter(is_clear() & has_all_bands()).select(
        *CELL, *SAMPLE_KEY, "acquired", *BANDS
    )


def recency_sort_keys() -> list[Column | str]:
    """Return struct fields that sort observations from oldest to latest, breaking ties deterministically."""
    return [
        "acquired",
        "scene_id",
        F.negative("lon").alias("westward"),
        F.negative("lat").alias("southward"),
    ]


def greenest_composite(samples: DataFrame) -> DataFrame:
    """Select each cell's clear observation with the highest NDVI, taking all bands from that observation."""

    def select_max_ndvi(df: DataFrame, group_ops: GroupOps) -> DataFrame:
        return _select_best_observation(group_ops.distinct(df), merit=ndvi())

    return per_cell(
        _select_complete_samples(samples).filter(has_ndvi()), select_max_ndvi
    ).withColumnRenamed("merit", "ndvi")


def medoid_composite(samples: DataFrame) -> DataFrame:
    """Select each cell's clear observation nearest to its median spectrum, so every pixel is an observed spectrum."""
    medians = {f"median_{band}": F.median(band) for band in BANDS}
    squared_distance = sum_columns(
        (F.col(band) - F.col(median)) ** 2 for band, median in zip(BANDS, medians)
    )

    def select_medoid(df: DataFrame, group_ops: GroupOps) -> DataFrame:
        return _select_best_observation(
            group_ops.attach(group_ops.distinct(df), **medians), merit=-squared_distance
        )

    medoids = per_cell(_select_complete_samples(samples), select_medoid)
    return medoids.withColumn("merit", F.abs("merit")).withColumnRenamed(
        "merit", "distance"
    )


def _select_best_observation(candidates: DataFrame, merit: Column) -> DataFrame:
    """Select the candidate with the highest ``merit`` per cell, breaking ties by recency."""
    best = F.max(F.struct(merit.alias("merit"), *recency_sort_keys(), *BANDS))
    cells = candidates.groupBy("cell").agg(
        F.count("*").alias("n_candidates"), best.alias("best")
    )
    fields = (f"best.{name}" for name in ("scene_id", "acquired", "merit", *BANDS))
    return cells.select("cell", "n_candidates", *fields).withColumns(
        reflectance_columns()
    )


def gap_filled_composite(samples: DataFrame, min_samples: int = 8) -> DataFrame:
    """Compute a median composite, extending each cell's lookback by whole calendar years to reach ``min_samples``."""
    year_desc_window = Window.partitionBy("cell").orderBy(F.desc("year"))

    def filter_to_lookback(df: DataFrame, group_ops: GroupOps) -> DataFrame:
        if not group_ops.hot:
            ranked = df.withColumn("rank", F.rank().over(year_desc_window))
            return group_ops.attach(
                ranked.filter(F.col("rank") <= min_samples).drop("rank"),
                first_year=F.min("year"),
            )
        n_later = F.sum("count").over(year_desc_window) - F.col("count")
        years = (
            df.groupBy("cell", "year")
            .count()
            .withColumn("n_later", n_later)
            .filter(F.col("n_later") < min_samples)
        )
        first_years = years.groupBy("cell").agg(F.min("year").alias("first_year"))
        return group_ops.join(df, first_years).filter(
            F.col("year") >= F.col("first_year")
        )

    def compute_medians(df: DataFrame, group_ops: GroupOps) -> DataFrame:
        return group_ops.medians(
            filter_to_lookback(group_ops.distinct(df), group_ops).drop("year"),
            BANDS,
            by=["first_year"],
        )

    with_year = (
        _select_complete_samples(samples)
        .withColumn("year", F.year("acquired"))
        .drop("acquired")
        .dropna(subset="year")
    )
    output_columns = {
        "n_used": F.col("n"),
        "enough": F.col("n") >= min_samples,
    } | reflectance_columns()
    return per_cell(with_year, compute_medians).select(
        *CELL, "first_year", *alias_columns(output_columns)
    )


def sigma_clipped_composite(samples: DataFrame, n_sigma: float = 2.5) -> DataFrame:
    """Compute each cell's mean spectrum after iterative sigma clipping on the blue band.

    Samples with equal blue values are kept or dropped together, so each cell is pre-aggregated to one histogram
    bin per value. This bounds its size by the sensor's range, and clipping needs no further shuffle.
    """
    bin_aggs = {"n": F.count("*")} | {f"sum_{band}": F.sum(band) for band in BANDS}

    def build_histograms(df: DataFrame, group_ops: GroupOps) -> DataFrame:
        bins = (
            group_ops.distinct(df).groupBy("cell", BLUE).agg(*alias_columns(bin_aggs))
        )
        return bins.groupBy("cell").agg(
            F.collect_list(F.struct(BLUE, *bin_aggs)).alias("tallies")
        )

    def compute_clipped_means(batch: pa.RecordBatch) -> Columns:
        cell_idx = list_parent_indices(batch["tallies"])
        blue, counts, *band_sums = flatten_struct_lists(batch["tallies"])
        inliers, n_iterations = _clip_outliers(cell_idx, blue, counts, n_sigma)
        n_inliers = np.bincount(cell_idx, counts * inliers)
        means = (
            np.bincount(cell_idx, band_sum * inliers) / n_inliers / REFLECTANCE_SCALE
            for band_sum in band_sums
        )
        return {
            "n_start": np.bincount(cell_idx, counts),
            "n_kept": n_inliers,
            "n_rounds": n_iterations,
        } | dict(zip(BANDS, means))

    histograms = per_cell(
        _select_complete_samples(samples).drop("acquired"), build_histograms
    )
    schema = f"{CELL_SCHEMA}, n_start bigint, n_kept bigint, n_rounds int, {columns_ddl('double', *BANDS)}"
    return map_batches(histograms, compute_clipped_means, schema)


def _clip_outliers(
    cell_idx: np.ndarray, values: np.ndarray, counts: np.ndarray, n_sigma: float
) -> tuple[np.ndarray, np.ndarray]:
    """Sigma-clip all cells in a batch at once.

    Return the mask of retained bins and, per cell, the number of iterations that removed outliers.
    """
    values = values.astype(np.float64)
    inliers = np.ones(len(cell_idx), bool)
    n_iterations = np.zeros(cell_idx[-1] + 1, np.int32)
    while True:
        weights = counts * inliers
        n_inliers = np.bincount(cell_idx, weights)[cell_idx]
        # Deviations scaled by the count are integers, so the comparison is exact for values at the threshold.
        squared_devs = (
            n_inliers * values - np.bincount(cell_idx, weights * values)[cell_idx]
        ) ** 2
        outliers = inliers & (
            n_inliers * squared_devs
            > n_sigma**2 * np.bincount(cell_idx, weights * squared_devs)[cell_idx]
        )
        if not outliers.any():
            return inliers, n_iterations
        inliers &= ~outliers
        n_iterations[np.unique(cell_idx[outliers])] += 1
