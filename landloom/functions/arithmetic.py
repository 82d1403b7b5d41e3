"""Column expression helpers; all behave the same with ANSI mode on or off."""

import math
import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR."""
    return reduce(operator.or_, conditions)


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns."""
    return reduce(operator.add, columns)


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column to its key, for ``select`` and ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def is_finite(*columns: Column | str) -> Column:
    """True if no column is null, NaN or infinite; never returns null."""
    return all_of(F.abs(column) < math.inf for column in columns).eqNullSafe(True)


def nan_as_null(column: Column) -> Column:
    """Replace NaN with null, preserving the data type."""
    return F.when(~F.isnan(column), column)


def zero_pad(number: Column, width: int) -> Column:
    """Zero-pad an integer to at least ``width`` digits; ``lpad`` would truncate longer values."""
    return F.format_string(f"%0{width}d", number)
