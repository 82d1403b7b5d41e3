"""Join ground-truth field points with maps and imagery."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landloom.batches import Record, map_records
from landloom.functions.arithmetic import alias_columns
from landloom.functions.bands import BANDS, is_clear, ndvi, reflectance_columns
from landloom.functions.classes import N_CLASSES
from landloom.functions.dates import year_earlier
from landloom.functions.geometry import CELL, EXPORT_REGION, Region
from landloom.operators.cells import pack_cell, per_cell
from landloom.operators.maps import PIXEL_KEY, select_classified_pixels, map_dates
from landloom.operators.observations import SAMPLE_KEY
from landloom.operators.skew import GroupOps, skew_join

# Approximate join fan-out: the number of survey dates matched by each sample in a frequently surveyed cell.
_VISITS_PER_SAMPLE = 20


def select_labelled_points(
    field_points: DataFrame, region: Region = EXPORT_REGION
) -> DataFrame:
    """Select the points inside the region that have a valid land class, and add their grid cell."""
    is_labelled = region.contains() & F.col("land_class").between(0, N_CLASSES - 1)
    return field_points.filter(is_labelled).withColumns(region.cell())


def match_with_maps(points: DataFrame, map_pixels: DataFrame) -> DataFrame:
    """Join labelled points to their pixel in the latest map as of the survey date, if that pixel is classified.

    Points with the same map, cell and class are pre-aggregated into one row with count ``n``.
    """
    latest_map_date = F.array_max(
        F.filter(map_dates(map_pixels), lambda day: day <= F.col("surveyed_on"))
    )
    point_counts = points.groupBy(
        latest_map_date.alias("time_start"), *CELL, "land_class"
    ).agg(F.count("*").alias("n"))
    return point_counts.join(
        select_classified_pixels(map_pixels).withColumnRenamed(
            "land_class", "map_class"
        ),
        list(PIXEL_KEY),
    )


def composite_at_points(points: DataFrame, samples: DataFrame) -> DataFrame:
    """For each labelled point with a survey date, compute its cell's median composite over the preceding year.

    Points with the same cell and date share a composite, so a sample matches at most one year of dates regardless
    of the number of points. Hot cells avoid this fan-out by using a sliding window over their history.
    """
    points = points.filter(F.isnotnull("surveyed_on"))
    survey_dates = (
        pack_cell(points)
        .groupBy("cell")
        .agg(F.sort_array(F.collect_set("surveyed_on")).alias("days"))
    )
    in_year_before = (F.col("acquired") >= year_earlier("surveyed_on")) & (
        F.col("acquired") < F.col("surveyed_on")
    )

    def compute_medians(df: DataFrame, ops: GroupOps) -> DataFrame:
        if ops.hot:
            return _sliding_medians(ops.distinct(df), survey_dates)
        joined = ops.join(ops.together(df), ops.together(survey_dates))
        window_samples = joined.select(
            *df.columns, F.explode("days").alias("surveyed_on")
        ).filter(in_year_before)
        return ops.medians(window_samples.drop("acquired"), BANDS, by=["surveyed_on"])

    clear_samples = samples.filter(is_clear()).select(
        *CELL, *SAMPLE_KEY, "acquired", *BANDS
    )
    composites = per_cell(
        clear_samples, compute_medians, row_cost=_VISITS_PER_SAMPLE
    ).withColumns(reflectance_columns())
    return skew_join(points, composites, (*CELL, "surveyed_on"), "left").select(
        "point_id",
        *CELL,
        "land_class",
        F.zeroifnull("n").alias("n_clear"),
        *BANDS,
        ndvi().alias("ndvi")
    )


def _sliding_medians(samples: DataFrame, survey_dates: DataFrame) -> DataFrame:
    """Compute medians from per-band (day, value) histograms, whose size is bounded by the date and sensor ranges."""
    band_values = samples.select(
        "cell",
        F.unix_date("acquired").alias("day"),
        F.posexplode(F.array(*BANDS)).alias("band", "value"),
    )
    histograms = (
        band_values.groupBy(band_values.columns)
        .count()
        .groupBy("cell", "band")
        .agg(
            F.sort_array(F.collect_list(F.struct("day", "value", "count"))).alias(
                "tally"
            )
        )
    )
    histories = histograms.join(survey_dates, "cell").select(
        "cell",
        "band",
        "tally.day",
        "tally.value",
        "tally.count",
        "days",
        F.transform("days", lambda day: F.unix_date(year_earlier(day))).alias("starts"),
        F.transform("days", F.unix_date).alias("ends"),
    )
    medians = map_records(
        histories,
        _compute_window_medians,
        "cell bigint, surveyed_on date, band int, n bigint, median double",
    )
    pivot_cols = {
        band: F.max(F.when(F.col("band") == index, F.col("median")))
        for index, band in enumerate(BANDS)
    }
    return medians.groupBy("cell", "surveyed_on").agg(
        F.max("n").alias("n"), *alias_columns(pivot_cols)
    )


def _compute_window_medians(history: Record) -> Iterator[Record]:
    """Yield a band's median for each survey date, maintaining value counts over a one-year sliding window."""
    values, codes = np.unique(history["value"].astype(np.float64), return_inverse=True)
    starts, ends = np.searchsorted(history["day"], [history["starts"], history["ends"]])
    counts = np.zeros(len(values), np.int64)
    prev_end = 0
    prev_start = 0
    for survey_date, start, end in zip(history["days"], starts, ends):
        np.add.at(counts, codes[prev_end:end], history["count"][prev_end:end])
        np.subtract.at(
            counts, codes[prev_start:start], history["count"][prev_start:start]
        )
        prev_end, prev_start = end, start
        cum_counts = np.cumsum(counts * ~np.isnan(values))
        median_indices = np.searchsorted(
            cum_counts, [(cum_counts[-1] - 1) // 2, cum_counts[-1] // 2], side="right"
        )
        median = values[median_indices].mean() if cum_counts[-1] else None
        yield history | {
            "surveyed_on": survey_date,
            "n": counts.sum(),
            "median": median,
        }
