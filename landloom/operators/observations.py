"""Filtering, masking and resampling of satellite scene samples."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landloom.functions.arithmetic import sum_columns, alias_columns
from landloom.functions.bands import (
    BANDS,
    BLUE,
    CLOUD_FLAG,
    SHADOW_FLAG,
    mask_bands,
    has_all_bands,
    has_flag,
    is_clear,
    is_cloudy,
    reflectance_columns,
)
from landloom.functions.dates import ALL_DATES, Period, utc_day
from landloom.functions.geometry import CELL, EARTH, EXPORT_REGION, Region
from landloom.operators.cells import per_cell, with_cells
from landloom.operators.skew import GroupOps, skew_join
from landloom.operators.tiling import TILE_KEY, Tiling

# Rows that share this key are duplicates, so any projection that includes it can be deduplicated.
SAMPLE_KEY = ("scene_id", "lon", "lat")
SAMPLE_KEY_SCHEMA = "scene_id bigint, lon double, lat double"
# Columns an observations table must have to be composited.
REQUIRED_COLUMNS = (*SAMPLE_KEY, "acquired", "pixel_qa", *BANDS)

# A tile of 6 x 6 cells with a margin of one fills the 8 x 8 bits of a bigint.
_BITMAP_TILING = Tiling(side=6, margin=1)
# Bitmask for the bitmap's first 3 x 3 neighbourhood, and the bit position of its centre.
_NINE_CELLS, _THEIR_MIDDLE = 0x070707, 9


def select_samples(
    observations: DataFrame, period: Period = ALL_DATES, region: Region = EXPORT_REGION
) -> DataFrame:
    """Filter observations by period and region and add their grid cells. Does not deduplicate."""
    return with_cells(
        observations.filter(period.contains() & region.contains()), region
    )


def mask_and_scale(observations: DataFrame, period: Period) -> DataFrame:
    """Deduplicate a period's observations and scale them to reflectances, which are null under cloud or shadow."""
    clear = is_clear()
    masked_columns = {"is_clear": clear} | mask_bands(clear)
    selected = observations.filter(period.contains()).select(
        *SAMPLE_KEY, "acquired", *alias_columns(masked_columns)
    )
    return selected.distinct().withColumns(reflectance_columns())


def snap_to_grid(observations: DataFrame, region: Region = EXPORT_REGION) -> DataFrame:
    """Resample each scene onto the region's grid by nearest neighbour, without clipping to the region's bounds."""
    value_columns = ("lon", "lat", "pixel_qa", *BANDS)
    distance = sum_columns(
        (F.col(axis) - centre) ** 2 for axis, centre in region.centre().items()
    )
    aggregates = {
        "n_samples": F.count("*"),
        "chosen": F.min(F.struct("distance", *value_columns)),
    }

    def select_nearest(samples: DataFrame, groups: GroupOps) -> DataFrame:
        return (
            groups.distinct(samples)
            .groupBy(groups.keys)
            .agg(*alias_columns(aggregates))
        )

    gridded = with_cells(observations.filter(EARTH.contains()), region)
    snapped = per_cell(
        gridded.select("scene_id", *CELL, *value_columns, distance.alias("distance")),
        select_nearest,
        by=["scene_id"],
    )
    return snapped.select("scene_id", *CELL, "n_samples", "chosen.*").drop("distance")


def summarise_scene_quality(observations: DataFrame) -> DataFrame:
    """Return each scene's cloud, shadow, unknown, clear and complete sample counts, and its ingestion delay."""
    clear = is_clear()
    samples = observations.select(
        *SAMPLE_KEY,
        "acquired",
        "ingested_at",
        "pixel_qa",
        has_all_bands().alias("whole")
    )
    return (
        samples.distinct()
        .groupBy("scene_id")
        .agg(
            F.min("acquired").alias("acquired"),
            F.count("*").alias("n_observations"),
            F.count_if(has_flag(CLOUD_FLAG)).alias("n_cloud"),
            F.count_if(has_flag(SHADOW_FLAG)).alias("n_shadow"),
            F.count_if(F.isnull("pixel_qa")).alias("n_unknown"),
            F.count_if(clear).alias("n_clear"),
            F.count_if(clear & F.col("whole")).alias("n_complete"),
            (F.count_if(clear) / F.count("*")).alias("clear_share"),
            F.datediff(utc_day(F.max("ingested_at")), F.min("acquired")).alias(
                "delay_days"
            ),
        )
    )


def widen_cloud_mask(samples: DataFrame) -> DataFrame:
    """Return the clear samples within one cell of a cloud or shadow in the same scene.

    The mask is aggregated into one 64-bit bitmap per tile, so a sample's 3 x 3 neighbourhood is
    counted with a shift and a bit count instead of a ninefold join.
    """
    join_key = ("scene_id", *TILE_KEY)
    position = F.col("position")
    cloudy = _BITMAP_TILING.assign(samples.filter(is_cloudy()))
    bitmaps = cloudy.groupBy(*join_key).agg(
        F.bit_or(_shift_left(1, position)).alias("bitmap")
    )
    clear = _BITMAP_TILING.assign_home(
        samples.filter(is_clear()).select(*SAMPLE_KEY, *CELL)
    )
    n_cloudy = F.bit_count(
        F.col("bitmap").bitwiseAND(_shift_left(_NINE_CELLS, position - _THEIR_MIDDLE))
    )
    cloud_adjacent = skew_join(clear, bitmaps, join_key).filter(n_cloudy > 0)
    return cloud_adjacent.select(
        *SAMPLE_KEY, *CELL, n_cloudy.alias("n_cloudy_cells")
    ).distinct()


def _shift_left(value: int, n_bits: Column) -> Column:
    return F.call_function("shiftleft", F.lit(value).cast("bigint"), n_bits)


def detect_missed_clouds(
    samples: DataFrame, min_history: int = 5, n_mads: int = 5, min_mad: int = 50
) -> DataFrame:
    """Find clear samples whose blue band is over ``n_mads`` median absolute deviations above their cell's median."""
    deviation = F.col(BLUE) - F.col("median_b2")

    def find_outliers(df: DataFrame, groups: GroupOps) -> DataFrame:
        with_median = groups.attach(
            groups.distinct(df), n=F.count("*"), median_b2=F.median(BLUE)
        )
        with_mad = groups.attach(
            with_median.filter(F.col("n") >= min_history),
            mad_b2=F.median(F.abs(deviation)),
        )
        return with_mad.filter(
            deviation > n_mads * F.greatest("mad_b2", F.lit(min_mad))
        )

    blue_samples = samples.filter(is_clear() & F.isnotnull(BLUE)).select(
        *CELL, *SAMPLE_KEY, "acquired", BLUE
    )
    return per_cell(blue_samples, find_outliers).select(
        *SAMPLE_KEY, "acquired", BLUE, "median_b2", "mad_b2"
    )
