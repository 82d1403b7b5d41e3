"""Analyses of the published maps that do not depend on neighbouring cells."""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from landloom.functions.arithmetic import alias_columns
from landloom.functions.classes import (
    CLASS_COUNTS,
    PROBABILITIES,
    majority_class,
    count_by_class,
    argmax_class,
    is_classified,
    most_probable_class,
    map_class,
    total_count,
)
from landloom.functions.geometry import CELL, EXPORT_REGION, Region, cells_to_hectares

PIXEL_KEY = ("time_start", *CELL)
STRATUM_KEY = ("time_start", "prediction")

# Up to this limit, Spark applies a partial top-N in each task before shuffling for a ranking window.
_PARTIAL_LIMIT = 1000
_RANKING_SALTS = 4096
# A block at this level has 17 million pixels, which a single task can still aggregate.
_MAX_PYRAMID_LEVELS = 12


def select_classified_pixels(map_pixels: DataFrame) -> DataFrame:
    """Select the pixels whose three probabilities are finite and add their ``land_class``."""
    return map_pixels.filter(is_classified()).withColumn(
        "land_class", most_probable_class()
    )


def map_dates(map_pixels: DataFrame) -> Column:
    """Collect the distinct map dates into a sorted array literal; there is at most one per calendar day."""
    dates = sorted(
        row.time_start for row in map_pixels.select("time_start").distinct().collect()
    )
    return F.lit(dates).cast("array<date>")


def _cell_history_window() -> WindowSpec:
    """Return a per-cell window ordered by date. A cell has at most one row per map, which bounds partition size."""
    return Window.partitionBy(*CELL).orderBy("time_start")


def count_class_transitions(map_pixels: DataFrame) -> DataFrame:
    """Count the cells for each class-to-class transition between consecutive maps."""
    dates = map_dates(map_pixels)
    cell_window = _cell_history_window()
    transitions = select_classified_pixels(map_pixels).select(
        F.col("time_start").alias("from_date"),
        F.col("land_class").alias("from_class"),
        F.lead("land_class").over(cell_window).alias("to_class"),
        F.lead("time_start").over(cell_window).alias("to_date"),
    )
    next_date = F.get(dates, F.array_position(dates, F.col("from_date")).cast("int"))
    counts = (
        transitions.groupBy(transitions.columns)
        .agg(F.count("*").alias("n_cells"))
        .filter(F.col("to_date") == next_date)
    )
    share = F.col("n_cells") / F.sum("n_cells").over(
        Window.partitionBy("from_date", "from_class")
    )
    return counts.withColumns(
        {"hectares": cells_to_hectares("n_cells"), "share": share}
    )


def count_cover_changes(
    map_pixels: DataFrame, unclassified: int = -1, absent: int = -2
) -> DataFrame:
    """Count transitions like :func:`count_class_transitions`, including cells unclassified or absent in either map."""
    dates = map_dates(map_pixels)
    cell_window = _cell_history_window()
    day = F.col("time_start")
    land_class = F.col("land_class")
    history = map_pixels.withColumn(
        "land_class", F.coalesce(map_class(), F.lit(unclassified))
    ).select(
        day,
        land_class,
        F.lag(day).over(cell_window).alias("seen_before"),
        F.lead(day).over(cell_window).alias("seen_next"),
        F.lead(land_class).over(cell_window).alias("next_class"),
    )
    date_position = F.array_position(dates, day).cast("int")
    prev_date = F.get(dates, date_position - 2)
    next_date = F.get(dates, date_position)

    def to_struct(*values: Column) -> Column:
        return F.struct(
            *alias_columns(
                dict(zip(("from_date", "from_class", "to_class", "to_date"), values))
            )
        )

    outgoing = to_struct(
        day,
        land_class,
        F.when(F.col("seen_next") == next_date, F.col("next_class")).otherwise(absent),
        next_date,
    )
    incoming = F.when(
        ~F.col("seen_before").eqNullSafe(prev_date),
        to_struct(prev_date, F.lit(absent), land_class, day),
    )
    changes = (
        history.groupBy(history.columns)
        .count()
        .select(F.inline(F.array(outgoing, incoming)), "count")
        .dropna()
    )
    return changes.groupBy(changes.drop("count").columns).agg(
        F.sum("count").alias("n_cells")
    )


def find_persistent_changes(map_pixels: DataFrame, min_maps: int = 2) -> DataFrame:
    """Find class changes between same-class runs of at least ``min_maps`` maps, ignoring shorter runs as noise."""
    cell_window = _cell_history_window()
    prev_class = F.lag("land_class").over(cell_window)
    class_runs = (
        select_classified_pixels(map_pixels)
        .withColumn("changed", F.col("land_class") != prev_class)
        .withColumn("spell", F.count_if("changed").over(cell_window))
        .groupBy(*CELL, "spell", "land_class")
        .agg(
            F.min("time_start").alias("time_start"),
            F.max("time_start").alias("last_seen"),
            F.count("*").cast("int").alias("n_maps"),
        )
    )
    changes = class_runs.filter(F.col("n_maps") >= min_maps).select(
        *CELL,
        F.col("time_start").alias("changed_on"),
        F.lag("last_seen").over(cell_window).alias("last_before"),
        prev_class.alias("from_class"),
        F.col("land_class").alias("to_class"),
        "n_maps",
    )
    return changes.filter(F.col("from_class") != F.col("to_class"))


def overview_pyramid(map_pixels: DataFrame, levels: int = 8) -> DataFrame:
    """Build zoom levels 1 to ``levels``, each halving the resolution, with mean probabilities and the majority class.

    Pixels are repartitioned once by their coarsest block, and all levels are aggregated without another shuffle.
    Sums and counts are rolled up, so every level is exact with respect to the original pixels.
    """
    if not 1 <= levels <= _MAX_PYRAMID_LEVELS:
        raise ValueError(
            f"a pyramid has 1 to {_MAX_PYRAMID_LEVELS} levels, not {levels}"
        )
    block_key = ("block_col", "block_row")
    sums = [F.sum(name).alias(name) for name in PROBABILITIES]
    top_coords = {f"top_{axis}": F.shiftright(axis, levels) for axis in CELL}
    base_coords = (
        F.shiftright(axis, 1).alias(name) for name, axis in zip(block_key, CELL)
    )
    level_coords = (
        F.call_function("shiftright", F.col(name), F.col("level") - 1).alias(name)
        for name in block_key
    )
    blocks = (
        select_classified_pixels(map_pixels)
        .withColumns(top_coords)
        .repartition("time_start", *top_coords)
        .groupBy("time_start", *top_coords, *base_coords)
        .agg(*count_by_class("land_class"), *sums)
        .withColumn("level", F.explode(F.sequence(F.lit(1), F.lit(levels))))
        .groupBy("time_start", *top_coords, "level", *level_coords)
        .agg(*(F.sum(count).alias(count) for count in CLASS_COUNTS), *sums)
    )
    n_pixels = total_count()
    means = {name: F.col(name) / n_pixels for name in PROBABILITIES}
    stats = {"n_pixels": n_pixels} | means | {"mode_class": majority_class()}
    return blocks.select("time_start", "level", *block_key, *alias_columns(stats))


def mosaic_as_of(map_pixels: DataFrame, as_of: date) -> DataFrame:
    """Return each cell's latest classified pixel on or before ``as_of``; older maps fill gaps in newer ones."""
    eligible_pixels = map_pixels.filter(
        (F.col("time_start") <= F.lit(as_of)) & is_classified()
    )
    latest_values = {"time_start": F.max("time_start")} | {
        name: F.max_by(name, "time_start") for name in PROBABILITIES
    }
    cells = eligible_pixels.groupBy(*CELL).agg(*alias_columns(latest_values))
    return cells.select(
        *CELL,
        "time_start",
        most_probable_class().cast("bigint").alias("prediction"),
        *PROBABILITIES,
        F.datediff(F.lit(as_of), "time_start").alias("age_days"),
    )


def changes_since_published(
    new_map: DataFrame, map_pixels: DataFrame, as_of: date
) -> DataFrame:
    """Compare a new map's scored cells with the published mosaic as of a date, by published and new class.

    The published class is null for cells that were never mapped. Many low-confidence changes indicate
    bad imagery or a bad model rather than real land cover change.
    """
    published = mosaic_as_of(map_pixels, as_of).select(
        *CELL, F.col("prediction").alias("published_class")
    )
    counts = (
        new_map.join(published, list(CELL), "left")
        .groupBy("published_class", F.col("prediction").alias("new_class"))
        .agg(
            F.count("*").alias("n_cells"), F.avg("confidence").alias("mean_confidence")
        )
    )
    return counts.withColumn(
        "share",
        F.col("n_cells") / F.sum("n_cells").over(Window.partitionBy("published_class")),
    )


def _assign_strata(map_pixels: DataFrame) -> DataFrame:
    return select_classified_pixels(map_pixels).withColumn(
        "prediction", F.col("land_class").cast("bigint")
    )


def select_least_confident(map_pixels: DataFrame, per_stratum: int = 100) -> DataFrame:
    """Select the pixels with the smallest margin between their top two probabilities, per map and class."""
    other_probs = [
        F.when(F.col("land_class") == code, -math.inf).otherwise(F.col(name))
        for code, name in enumerate(PROBABILITIES)
    ]
    margin = F.greatest(*PROBABILITIES).cast("double") - F.greatest(*other_probs)
    pixels = _assign_strata(map_pixels).withColumns(
        {"margin": margin, "runner_up": argmax_class(*other_probs)}
    )
    return _top_n_per_stratum(pixels, "margin", per_stratum).select(
        *STRATUM_KEY, "place", *CELL, "margin", "runner_up"
    )


def stratified_sample(
    map_pixels: DataFrame, per_stratum: int = 50, region: Region = EXPORT_REGION
) -> DataFrame:
    """Draw a deterministic, equal-size sample per map and class, weighted by the pixel count each row represents."""
    key_hash = F.md5(
        F.concat_ws(",", *(F.col(name).cast("string") for name in PIXEL_KEY))
    )
    pixels = _assign_strata(map_pixels).withColumn("ticket", key_hash)
    sample = _top_n_per_stratum(pixels, "ticket", per_stratum).join(
        pixels.groupBy(*STRATUM_KEY).count(), list(STRATUM_KEY)
    )
    weight = F.col("count") / F.least("count", F.lit(per_stratum))
    return sample.select(
        *PIXEL_KEY,
        "prediction",
        *alias_columns(region.centre()),
        weight.alias("weight"),
    )


def _top_n_per_stratum(pixels: DataFrame, order_by: str, limit: int) -> DataFrame:
    """Return each stratum's first ``limit`` pixels, ranked in ``place``, without shuffling a whole stratum to one task."""

    def take_top_n(df: DataFrame, partition_keys: Sequence[Column | str]) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*partition_keys).orderBy(
                order_by, "grid_row", "grid_col"
            )
        )
        return df.withColumn("place", rank).filter(F.col("place") <= limit)

    if limit > _PARTIAL_LIMIT:
        pixels = take_top_n(
            pixels, (*STRATUM_KEY, F.pmod(F.hash(*CELL), _RANKING_SALTS))
        )
    return take_top_n(pixels, STRATUM_KEY)
