"""Per-cell time series analysis: coverage, NDVI series, trends and change detection.

All functions take the result of :func:`landloom.operators.observations.select_samples`.
"""

from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landloom.batches import (
    Columns,
    flatten_struct_lists,
    list_lengths,
    list_parent_indices,
    map_batches,
    columns_ddl,
)
from landloom.functions.arithmetic import any_of, alias_columns
from landloom.functions.bands import NEAR_INFRARED, RED, has_ndvi, is_clear, ndvi
from landloom.functions.dates import Period, month_start
from landloom.functions.geometry import CELL, CELL_SCHEMA
from landloom.operators.cells import pack_cell, per_cell, unpack_cell
from landloom.operators.composites import compute_band_medians
from landloom.operators.observations import SAMPLE_KEY
from landloom.operators.skew import GroupOps
from landloom.sources.storage import materialize

DAYS_PER_YEAR = 365.25

_HARMONIC_TERMS = ("level", "trend", "cos_term", "sin_term")
# Approximate quantiles at these levels and this accuracy are guaranteed to bracket the exact median.
_AROUND_MEDIAN = [0.4995, 0.5005]
_SKETCH_ACCURACY = 10_000


def compute_clear_view_gaps(samples: DataFrame, period: Period) -> DataFrame:
    """Count each cell's clear days and months in a bounded period and find its longest gap without a clear view."""

    def gap_struct(start: Column, end: Column) -> Column:
        return F.struct(
            F.datediff(start, end).alias("minus_length"), start.alias("first")
        )

    clear_days = F.sort_array(F.collect_set(F.when(is_clear(), F.col("acquired"))))
    cells = unpack_cell(
        pack_cell(samples).groupBy("cell").agg(clear_days.alias("days"))
    )
    gap_starts = F.array_prepend(
        F.transform("days", lambda day: day + 1), F.lit(period.start)
    )
    gap_ends = F.array_append("days", F.lit(period.end))
    gap_length = -F.col("longest.minus_length")
    return cells.withColumn(
        "longest", F.array_min(F.zip_with(gap_starts, gap_ends, gap_struct))
    ).select(
        *CELL,
        F.size("days").alias("n_clear_days"),
        F.size(
            F.array_distinct(F.transform("days", lambda day: F.trunc(day, "month")))
        ).alias("n_clear_months"),
        gap_length.alias("longest_gap"),
        F.when(gap_length > 0, F.col("longest.first")).alias("gap_start"),
    )


def _select_clear_ndvi(samples: DataFrame, time_column: Column) -> DataFrame:
    return samples.filter(is_clear() & has_ndvi()).select(
        *CELL, *SAMPLE_KEY, time_column, ndvi().alias("ndvi")
    )


def monthly_ndvi(samples: DataFrame) -> DataFrame:
    """Compute each cell's monthly median NDVI, interpolating months without a clear observation."""

    def compute_medians(df: DataFrame, group_ops: GroupOps) -> DataFrame:
        df = group_ops.together(df)
        if group_ops.hot:
            # Unlike a band, NDVI has unbounded cardinality. Clamping to a narrow range around the median
            # preserves the median and leaves few distinct values to count.
            bounds = F.percentile_approx("ndvi", _AROUND_MEDIAN, _SKETCH_ACCURACY)
            df = group_ops.attach(df, "month_start", bounds=bounds)
            df = df.withColumn(
                "ndvi",
                F.least(F.greatest("ndvi", F.get("bounds", 0)), F.get("bounds", 1)),
            )
        return _interpolate_missing_months(
            group_ops.medians(df, ["ndvi"], by=["month_start"])
        )

    return per_cell(_select_clear_ndvi(samples, month_start()), compute_medians)


def _interpolate_missing_months(months: DataFrame) -> DataFrame:
    """Fill the gaps between each cell's observed months by linear interpolation."""
    cell_window = Window.partitionBy("cell").orderBy("month_start")
    span = F.months_between(
        F.lead("month_start").over(cell_window), "month_start"
    ).cast("int")
    spans = months.withColumns(
        {
            "span": F.coalesce(span, F.lit(1)),
            "next_ndvi": F.lead("ndvi").over(cell_window),
        }
    )
    step, value = F.col("step"), F.col("ndvi")
    is_interpolated = step > 0
    return spans.withColumn(
        "step", F.explode(F.sequence(F.lit(0), F.col("span") - 1))
    ).select(
        "cell",
        F.add_months("month_start", step).alias("month_start"),
        F.when(is_interpolated, 0).otherwise(F.col("n")).alias("n_clear"),
        F.when(
            is_interpolated, value + (F.col("next_ndvi") - value) * step / F.col("span")
        )
        .otherwise(value)
        .alias("ndvi"),
        is_interpolated.alias("interpolated"),
    )


def ndvi_change(samples: DataFrame, before: Period, after: Period) -> DataFrame:
    """Compute each cell's NDVI change between two composites and its z-score across all cells.

    Both composites are computed in one shuffle, each from its own masked copy of the two bands.
    """
    period_filters = {"before": before.contains(), "after": after.contains()}
    masked_bands = {
        f"{band}_{name}": F.when(in_period, F.col(band))
        for name, in_period in period_filters.items()
        for band in (RED, NEAR_INFRARED)
    }
    ndvi_columns = {
        f"ndvi_{name}": ndvi(f"{RED}_{name}", f"{NEAR_INFRARED}_{name}")
        for name in period_filters
    }
    composites = compute_band_medians(
        samples.filter(is_clear() & any_of(period_filters.values())), {}, masked_bands
    )
    changes = composites.select(*CELL, *alias_columns(ndvi_columns)).withColumn(
        "change", F.col("ndvi_after") - F.col("ndvi_before")
    )
    changes = materialize(changes.filter(F.isnotnull("change")))
    change = F.col("change")
    mean, stddev, has_variance = changes.agg(
        F.avg(change), F.stddev_pop(change), F.min(change) < F.max(change)
    ).first()
    return changes.withColumn(
        "z_score",
        (change - mean) / stddev if has_variance else F.lit(None).cast("double"),
    )


def fit_seasonal_model(
    samples: DataFrame, epoch: date, min_days: int = 12, min_span: int = 365
) -> DataFrame:
    """Fit a harmonic regression to each cell's daily NDVI: intercept at ``epoch``, trend per year and annual cycle.

    Samples are averaged by day first, so the list collected for a cell is bounded by the number of days.
    """

    def collect_daily_series(df: DataFrame, group_ops: GroupOps) -> DataFrame:
        daily = (
            group_ops.distinct(df)
            .groupBy("cell", "day")
            .agg(F.avg("ndvi").alias("ndvi"))
        )
        span = F.max("day") - F.min("day")
        return daily.groupBy("cell").agg(
            F.collect_list(F.struct("day", "ndvi")).alias("days"), span.alias("span")
        )

    cells = per_cell(
        _select_clear_ndvi(samples, F.datediff("acquired", F.lit(epoch)).alias("day")),
        collect_daily_series,
    )
    eligible_cells = cells.filter(
        (F.size("days") >= min_days) & (F.col("span") >= min_span)
    )
    schema = f"{CELL_SCHEMA}, n_days int, {columns_ddl('double', *_HARMONIC_TERMS, 'amplitude', 'rmse')}"
    return map_batches(eligible_cells, _fit_harmonics, schema)


def _fit_harmonics(batch: pa.RecordBatch) -> Columns:
    """Solve the normal equations for all cells in a batch at once."""
    cell_idx = list_parent_indices(batch["days"])
    n_days = list_lengths(batch["days"])
    days, values = flatten_struct_lists(batch["days"])
    years = days / DAYS_PER_YEAR
    design = np.stack(
        [
            np.ones_like(years),
            years,
            np.cos(2 * np.pi * years),
            np.sin(2 * np.pi * years),
        ]
    )
    gram = np.array(
        [[np.bincount(cell_idx, a * b) for a in design] for b in design]
    ).transpose(2, 0, 1)
    inverse = np.linalg.pinv(gram, hermitian=True)
    coefficients, residuals = np.zeros((len(design), len(batch))), values
    # Iterative refinement recovers the precision lost when a cell's observation days are close together.
    for _ in range(2):
        coefficients += np.einsum(
            "cij,jc->ic",
            inverse,
            [np.bincount(cell_idx, term * residuals) for term in design],
        )
        residuals = values - (design * coefficients[:, cell_idx]).sum(axis=0)
    fit = dict(zip(_HARMONIC_TERMS, coefficients))
    rmse = np.sqrt(np.bincount(cell_idx, residuals**2) / n_days)
    return fit | {
        "n_days": n_days,
        "amplitude": np.hypot(fit["cos_term"], fit["sin_term"]),
        "rmse": rmse,
    }
