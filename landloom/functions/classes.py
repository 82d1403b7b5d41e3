"""Land-cover classes and their probabilities."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from landloom.functions.arithmetic import sum_columns, is_finite, nan_as_null

# Land-cover classes, in model output order.
BARE, VEGETATION, WATER = 0, 1, 2
CLASS_NAMES = ("bare", "veg", "water")

N_CLASSES = len(CLASS_NAMES)
PROBABILITIES = tuple(f"{name}_prob" for name in CLASS_NAMES)
CLASS_COUNTS = tuple(f"n_{name}" for name in CLASS_NAMES)


def argmax_class(bare: Column, vegetation: Column, water: Column) -> Column:
    """Return the class with the highest score; ties go to the lowest class code."""
    return (
        F.when(bare >= F.greatest(vegetation, water), BARE)
        .when(vegetation >= water, VEGETATION)
        .otherwise(WATER)
    )


def most_probable_class() -> Column:
    """Return the class with the highest probability in the row."""
    return argmax_class(*map(F.col, PROBABILITIES))


def is_classified() -> Column:
    """True if a map pixel's three probabilities are finite."""
    return is_finite(*PROBABILITIES)


def map_class() -> Column:
    """Return the class of a map pixel, or null if it is unclassified."""
    return F.when(is_classified(), most_probable_class())


def probabilities_without_nan() -> dict[str, Column]:
    """Replace NaN with null in the three probability columns, for ``withColumns``."""
    return {name: nan_as_null(F.col(name)) for name in PROBABILITIES}


def count_by_class(class_col: str) -> list[Column]:
    """Return the per-class count aggregates ``n_bare``, ``n_veg`` and ``n_water``."""
    return [
        F.count_if(F.col(class_col) == code).alias(name)
        for code, name in enumerate(CLASS_COUNTS)
    ]


def majority_class() -> Column:
    """Return the class with the highest count in the row."""
    return argmax_class(*map(F.col, CLASS_COUNTS))


def total_count() -> Column:
    """Sum the row's three class counts."""
    return sum_columns(map(F.col, CLASS_COUNTS))
