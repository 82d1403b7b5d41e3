"""Spectral band expressions: cloud masking, reflectance, NDVI and patch validation."""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from landloom.functions.arithmetic import all_of, any_of, is_finite

# Model input bands, in feature order; NDVI is appended as the seventh feature.
BANDS = ("b2", "b3", "b4", "b5", "b6", "b7")
# Sensor encoding: QA flags for cloud shadow (bit 3) and cloud (bit 5), and the raw value
# that corresponds to a reflectance of 1.
SHADOW_FLAG = 8
CLOUD_FLAG = 32
REFLECTANCE_SCALE = 10000

BLUE, RED, NEAR_INFRARED = "b2", "b4", "b5"


def has_flag(flags: int) -> Column:
    """True if any of the flags is set in ``pixel_qa``; null if ``pixel_qa`` is null."""
    return F.col("pixel_qa").bitwiseAND(flags) != 0


def is_cloudy() -> Column:
    """True if the pixel is flagged as cloud or cloud shadow; null if ``pixel_qa`` is null."""
    return has_flag(SHADOW_FLAG | CLOUD_FLAG)


def is_clear() -> Column:
    """True if ``pixel_qa`` is non-null and flags neither cloud nor shadow; never returns null."""
    return is_cloudy().eqNullSafe(False)


def has_all_bands() -> Column:
    """True if none of the six bands is null."""
    return all_of(map(F.isnotnull, BANDS))


def has_ndvi() -> Column:
    """True if the red and near-infrared bands are non-null and their sum is nonzero."""
    return F.col(NEAR_INFRARED).cast("double") + F.col(RED) != 0


def is_scorable() -> Column:
    """True if a model can score the pixel: its bands are finite and its NDVI is defined."""
    return is_finite(*(F.col(band).cast("double") for band in BANDS)) & has_ndvi()


def is_fill() -> Column:
    """True if all six bands are 0, the fill value that exports write for no-data pixels."""
    return all_of(F.col(band) == 0 for band in BANDS)


def mask_bands(condition: Column) -> dict[str, Column]:
    """Return the six bands, set to null in rows that do not satisfy ``condition``."""
    return {band: F.when(condition, F.col(band)) for band in BANDS}


def to_reflectance(raw_value: Column) -> Column:
    """Scale a raw band value to reflectance; negative and saturated values are not clamped."""
    return raw_value / REFLECTANCE_SCALE


def reflectance_columns(bands: Iterable[str] = BANDS) -> dict[str, Column]:
    """Scale raw bands to reflectance, for ``withColumns``."""
    return {band: to_reflectance(F.col(band)) for band in bands}


def float_bands() -> dict[str, Column]:
    """Cast the six bands to the 32-bit floats used in exports, for ``withColumns``."""
    return {band: F.col(band).cast("float") for band in BANDS}


def ndvi(red: str = RED, near_infrared: str = NEAR_INFRARED) -> Column:
    """Compute NDVI in double precision; null where the two bands sum to 0."""
    red_col = F.col(red)
    nir_col = F.col(near_infrared).cast("double")
    return F.try_divide(nir_col - red_col, nir_col + red_col)


def float_ndvi(red: Column, near_infrared: Column) -> Column:
    """Compute NDVI from two floats with IEEE 754 32-bit semantics: 0/0 is NaN and x/0 is infinite.

    Spark divides in double precision, but casting the quotient gives exactly the 32-bit result.
    """
    difference = near_infrared - red
    total = near_infrared + red
    return (
        F.when(total == 0, difference * math.inf)
        .otherwise(difference / total)
        .cast("float")
    )


def patch_validation_error() -> Column:
    """Return the reason a patch (a row of six band arrays) cannot be scored, or null if it is valid."""
    length, *other_lengths = map(F.size, BANDS)
    return (
        F.when(~has_all_bands(), "missing_band")
        .when(any_of(other != length for other in other_lengths), "uneven")
        .when(length == 0, "empty")
        .when(any_of(F.exists(band, F.isnull) for band in BANDS), "null_value")
    )
