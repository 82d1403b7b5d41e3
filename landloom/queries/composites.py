"""Queries that build composites and per-cell time series."""

from pyspark.sql import DataFrame, SparkSession

from landloom.functions.dates import Period, trailing_year
from landloom.operators import composites, scoring, series
from landloom.plans.refresh import StoredComposite
from landloom.queries import sql_terms as t
from landloom.queries.inputs import (
    RUN_DATE,
    RUN_YEAR,
    load_deployed_model,
    read_samples,
)
from landloom.sources.storage import new_scratch_path
from landloom.sources.tables import rebalance_by, read_table, write_table

_NEWEST_FIRST = "acquired DESC, scene_id DESC, lon, lat"


def median_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the yearly cloud-masked median composite, with NDVI and observation counts."""
    return composites.median_composite(read_samples(spark, data_dir, RUN_YEAR))


MEDIAN_COMPOSITE_SQL = f"""
SELECT *, {t.NDVI} AS ndvi FROM (
    SELECT grid_col, grid_row, count(*) AS n_observations, count(*) FILTER (clear) AS n_clear,
           {t.format_per_band("median({b}::DOUBLE) FILTER (clear) / 1e4 AS {b}")}
    FROM {t.SAMPLES} WHERE year(acquired) = 2024 GROUP BY ALL)"""


def approx_median_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the yearly composite from quantile sketches, which bound memory regardless of observation count."""
    return composites.approximate_median_composite(
        read_samples(spark, data_dir, RUN_YEAR)
    )


def seasonal_composites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a median composite for each calendar quarter."""
    quarterly_composites = rebalance_by(
        composites.quarterly_composites(read_samples(spark, data_dir)), "quarter_start"
    )
    return write_table(
        quarterly_composites,
        new_scratch_path(spark, "seasons"),
        "composites",
        ["quarter_start"],
    )


SEASONAL_COMPOSITES_SQL = f"""
SELECT *, {t.NDVI} AS ndvi FROM (
    SELECT grid_col, grid_row, date_trunc('quarter', acquired)::DATE AS quarter_start, count(*) AS n_clear, {t.BAND_MEDIANS}
    FROM {t.SAMPLES} WHERE clear GROUP BY ALL)"""


def greenest_pixel_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each cell's clear observation with the highest NDVI in the run year."""
    return composites.greenest_composite(read_samples(spark, data_dir, RUN_YEAR))


GREENEST_PIXEL_COMPOSITE_SQL = f"""
SELECT grid_col, grid_row, count(*) OVER ({t.PARTITION_BY_CELL}) AS n_candidates, scene_id, acquired, ndvi, {t.SCALED_BANDS}
FROM (SELECT *, {t.NDVI} AS ndvi FROM {t.CLEAR_2024} WHERE {t.IS_SCORABLE})
QUALIFY row_number() OVER ({t.PARTITION_BY_CELL} ORDER BY ndvi DESC, {_NEWEST_FIRST}) = 1"""


def medoid_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each cell's clear observation closest to its median spectrum in the run year."""
    return composites.medoid_composite(read_samples(spark, data_dir, RUN_YEAR))


MEDOID_COMPOSITE_SQL = f"""
SELECT grid_col, grid_row, count(*) OVER ({t.PARTITION_BY_CELL}) AS n_candidates, scene_id, acquired, distance, {t.SCALED_BANDS}
FROM (SELECT *, {t.format_per_band("pow({b} - median({b}::DOUBLE) OVER cell, 2)", " + ")} AS distance
      FROM {t.CLEAR_2024} WHERE {t.HAS_ALL_BANDS} WINDOW cell AS ({t.PARTITION_BY_CELL}))
QUALIFY row_number() OVER ({t.PARTITION_BY_CELL} ORDER BY distance, {_NEWEST_FIRST}) = 1"""


def gap_filled_composite(
    spark: SparkSession, data_dir: str, needed: int = 8
) -> DataFrame:
    """Build the yearly composite, adding earlier years for cells with fewer than ``needed`` usable observations."""
    return composites.gap_filled_composite(
        read_samples(spark, data_dir, Period(end=RUN_DATE)), needed
    )


GAP_FILLED_COMPOSITE_SQL = f"""
WITH ranked AS (SELECT *, row_number() OVER ({t.PARTITION_BY_CELL} ORDER BY acquired DESC) AS place
                FROM {t.SAMPLES} WHERE clear AND {t.HAS_ALL_BANDS} AND acquired < '2025-01-01'),
reach AS (SELECT *, (min(year(acquired)) FILTER (place <= 8) OVER ({t.PARTITION_BY_CELL}))::INT AS first_year FROM ranked)
SELECT grid_col, grid_row, first_year, count(*) AS n_used, count(*) >= 8 AS enough, {t.BAND_MEDIANS}
FROM reach WHERE year(acquired) >= first_year GROUP BY ALL"""


def sigma_clipped_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the yearly mean composite, removing outliers by iterative sigma clipping."""
    return composites.sigma_clipped_composite(read_samples(spark, data_dir, RUN_YEAR))


def refresh_composite_for_late_scenes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the composite as of the run date, then upsert the cells affected by late-arriving scenes."""
    observations = read_table(spark, data_dir, "observations")
    composite = StoredComposite(spark, new_scratch_path(spark, "refresh"), RUN_DATE)
    composite.build(observations)
    composite.refresh(observations)
    return composite.read()


REFRESH_COMPOSITE_FOR_LATE_SCENES_SQL = f"""
SELECT grid_col, grid_row, count(*) FILTER ({t.ARRIVAL_DAY} < '2025-01-01') AS n_early, count(*) - n_early AS n_late,
       CASE WHEN n_late = 0 THEN 'kept' WHEN n_early = 0 THEN 'inserted' ELSE 'updated' END AS action, {t.BAND_MEDIANS}
FROM {t.CLEAR_2024} GROUP BY grid_col, grid_row"""


def clear_view_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each cell's gaps between clear observations in the run year, an indicator of composite reliability."""
    return series.compute_clear_view_gaps(
        read_samples(spark, data_dir, RUN_YEAR), RUN_YEAR
    )


CLEAR_VIEW_GAPS_SQL = f"""
WITH days AS (SELECT grid_col, grid_row, acquired AS seen FROM {t.CLEAR_2024}
              UNION SELECT grid_col, grid_row, DATE '2023-12-31' FROM {t.SAMPLES} WHERE year(acquired) = 2024),
gaps AS (SELECT *, lead(seen, 1, DATE '2025-01-01') OVER ({t.PARTITION_BY_CELL} ORDER BY seen) - seen - 1 AS gap FROM days)
SELECT grid_col, grid_row, (count(*) - 1)::INT AS n_clear_days,
       (count(DISTINCT date_trunc('month', seen)) - 1)::INT AS n_clear_months, max(gap)::INT AS longest_gap,
       first(seen + 1 ORDER BY gap DESC, seen) FILTER (gap > 0) AS gap_start
FROM gaps GROUP BY ALL"""


def monthly_ndvi_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a monthly NDVI time series per cell, interpolating months with no clear observations."""
    return series.monthly_ndvi(read_samples(spark, data_dir))


MONTHLY_NDVI_SERIES_SQL = f"""
WITH seen AS (SELECT grid_col, grid_row, year(acquired) * 12 + month(acquired) - 1 AS m, count(*) AS n,
                     median({t.NDVI}) AS v
              FROM {t.SAMPLES} WHERE clear AND {t.NDVI} IS NOT NULL GROUP BY ALL),
months AS (SELECT grid_col, grid_row, unnest(range(min(m), max(m) + 1)) AS m FROM seen GROUP BY grid_col, grid_row)
SELECT c.grid_col, c.grid_row, make_date(c.m // 12, c.m % 12 + 1, 1) AS month_start,
       CASE WHEN a.m = c.m THEN a.n ELSE 0 END AS n_clear,
       CASE WHEN a.m = c.m THEN a.v ELSE a.v + (b.v - a.v) * (c.m - a.m) / (b.m - a.m) END AS ndvi,
       a.m != c.m AS interpolated
FROM months c
ASOF JOIN seen a ON a.grid_col = c.grid_col AND a.grid_row = c.grid_row AND a.m <= c.m
ASOF JOIN seen b ON b.grid_col = c.grid_col AND b.grid_row = c.grid_row AND b.m >= c.m"""


def ndvi_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cell's year-over-year change in composite NDVI and its z-score."""
    previous_year = trailing_year(RUN_YEAR.start)
    renames = {
        "ndvi_before": f"ndvi_{previous_year.start.year}",
        "ndvi_after": f"ndvi_{RUN_YEAR.start.year}",
    }
    return series.ndvi_change(
        read_samples(spark, data_dir), previous_year, RUN_YEAR
    ).withColumnsRenamed(renames)


NDVI_YEAR_CHANGE_SQL = f"""
WITH years AS (SELECT grid_col, grid_row, y, {t.NDVI} AS ndvi FROM (
    SELECT grid_col, grid_row, year(acquired) AS y, {t.BAND_MEDIANS} FROM {t.SAMPLES} WHERE clear GROUP BY ALL)),
changes AS (SELECT grid_col, grid_row, a.ndvi AS ndvi_2023, b.ndvi AS ndvi_2024, b.ndvi - a.ndvi AS change
            FROM years a JOIN years b USING (grid_col, grid_row) WHERE a.y = 2023 AND b.y = 2024)
SELECT *, (change - avg(change) OVER ()) / nullif(stddev_pop(change) OVER (), 0) AS z_score
FROM changes WHERE change IS NOT NULL"""


def fit_ndvi_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a trend and an annual cycle to each cell's NDVI to separate long-term change from seasonality."""
    return series.fit_seasonal_model(
        read_samples(spark, data_dir), epoch=RUN_YEAR.start
    )


def classify_scenes_and_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the run year's observations individually and return each cell's majority class and water frequency."""
    return scoring.vote_by_cell(
        read_samples(spark, data_dir, RUN_YEAR), load_deployed_model(spark, data_dir)
    )


CLASSIFY_SCENES_AND_VOTE_SQL = f"""
SELECT grid_col, grid_row, count(*) FILTER (prediction = 0) AS n_bare, count(*) FILTER (prediction = 1) AS n_veg,
       count(*) FILTER (prediction = 2) AS n_water, {t.argmax_class("n_bare", "n_veg", "n_water")} AS majority_class,
       n_water / count(*) AS water_share, count(*) FILTER (prediction != earlier) AS n_switches
FROM (SELECT *, lag(prediction) OVER ({t.PARTITION_BY_CELL} ORDER BY acquired, scene_id, lon, lat) AS earlier
      FROM {t.with_predictions(f"(SELECT * REPLACE ({t.SCALED_BANDS}) FROM {t.CLEAR_2024} WHERE {t.IS_SCORABLE})")})
GROUP BY grid_col, grid_row"""
