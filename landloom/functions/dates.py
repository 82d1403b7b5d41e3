"""Date helpers. All dates are in UTC, regardless of the session time zone."""

from dataclasses import dataclass
from datetime import date, datetime, time, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(timestamp) / MICROS_PER_DAY).cast("int")
    )


def utc_midnight(day: date) -> Column:
    """Return a timestamp literal for 00:00 UTC on the given date."""
    return F.lit(datetime.combine(day, time.min, timezone.utc))


def year_earlier(day: Column | str) -> Column:
    """Subtract one year from a date; 29 February becomes 28 February."""
    return F.add_months(day, -12)


def month_start() -> Column:
    """Truncate ``acquired`` to the first day of its month, aliased as ``month_start``."""
    return F.trunc("acquired", "month").alias("month_start")


@dataclass(frozen=True)
class Period:
    """A date range from ``start`` (inclusive) to ``end`` (exclusive); ``None`` means unbounded."""

    start: date | None = None
    end: date | None = None

    def contains(self, column: str = "acquired") -> Column:
        """Build a range predicate with literal bounds, which allows partition and row group pruning."""
        lower_bound = F.col(column) >= F.lit(self.start) if self.start else F.lit(True)
        upper_bound = F.col(column) < F.lit(self.end) if self.end else F.lit(True)
        return lower_bound & upper_bound


ALL_DATES = Period()


def trailing_year(run_date: date) -> Period:
    """Return the one-year lookback window for a run's scenes, excluding the run date."""
    is_leap_day = (run_date.month, run_date.day) == (2, 29)
    return Period(
        run_date.replace(
            year=run_date.year - 1, day=28 if is_leap_day else run_date.day
        ),
        run_date,
    )
