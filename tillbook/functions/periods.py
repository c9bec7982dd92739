"""Calendar and fiscal period expressions and date range filters."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

FISCAL_START_MONTH = 4
MONTH_NAMES = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)


@dataclass(frozen=True)
class Period:
    """An inclusive date range from `first` to `last`, with no lower bound if `first` is None."""

    first: date | None
    last: date

    @classmethod
    def until(cls, last: date) -> "Period":
        return cls(None, last)

    @classmethod
    def months(cls, year: int, month: int, count: int) -> "Period":
        """Return `count` full months starting at `month`. Values of `month` above 12 roll over into later years."""

        def get_month_start(month_number: int) -> date:
            return date(year + (month_number - 1) // 12, (month_number - 1) % 12 + 1, 1)

        return cls(
            get_month_start(month), get_month_start(month + count) - timedelta(days=1)
        )

    @classmethod
    def year(cls, year: int, with_prior: bool = False) -> "Period":
        """Return a calendar year, optionally including the prior year."""
        return cls.months(year - 1, 1, 24) if with_prior else cls.months(year, 1, 12)

    @classmethod
    def fiscal_year(cls, fy: int, with_prior: bool = False) -> "Period":
        """Return the fiscal year ending in `fy`, optionally including the prior fiscal year."""
        years = 2 if with_prior else 1
        return cls.months(fy - years, FISCAL_START_MONTH, 12 * years)

    @classmethod
    def fiscal_quarter(cls, fy: int, quarter: int) -> "Period":
        return cls.months(fy - 1, FISCAL_START_MONTH + 3 * (quarter - 1), 3)

    def holds(self, date_col: str) -> Column:
        """Build a range predicate for this period. Unlike `year(date_col) = y`, it can be pushed down to Parquet."""
        if self.first is None:
            return F.col(date_col) <= date_literal(self.last)
        return F.col(date_col).between(
            date_literal(self.first), date_literal(self.last)
        )


def date_literal(value: date) -> Column:
    """Return a date literal that is independent of the Python and JVM time zones."""
    return F.lit(value.isoformat()).cast("date")


def timestamp_ntz_to_micros(timestamp_col: str) -> Column:
    """Convert a `timestamp_ntz` column to microseconds since 1970-01-01, regardless of the session time zone."""
    elapsed = F.col(timestamp_col) - F.lit("1970-01-01").cast("timestamp_ntz")
    return (elapsed.cast("decimal(19,6)") * 1_000_000).cast("long")


def month_start(date_col: Column | str) -> Column:
    """Return the first day of the month, which is a cheaper grouping key than the month label."""
    return F.trunc(date_col, "month")


def month_label(date_col: Column | str) -> Column:
    """Format a date as `YYYY-MM`."""
    return F.date_format(date_col, "yyyy-MM")


def month_diff(start: Column | str, end: Column | str) -> Column:
    """Return the number of month boundaries from `start` to `end`, negative if `end` is in an earlier month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def _shift_to_fiscal_calendar(date_col: Column | str, start_month: int) -> Column:
    """Shift a date forward so that the first fiscal month maps to January of the year the fiscal year ends in."""
    return F.add_months(date_col, (13 - start_month) % 12)


def fiscal_year(
    date_col: Column | str, start_month: int = FISCAL_START_MONTH
) -> Column:
    """Return the calendar year in which the date's fiscal year ends."""
    return F.year(_shift_to_fiscal_calendar(date_col, start_month))


def fiscal_quarter(
    date_col: Column | str, start_month: int = FISCAL_START_MONTH
) -> Column:
    return F.quarter(_shift_to_fiscal_calendar(date_col, start_month))


def fiscal_month(
    date_col: Column | str, start_month: int = FISCAL_START_MONTH
) -> Column:
    return F.month(_shift_to_fiscal_calendar(date_col, start_month))


def fiscal_month_name(month_number: Column) -> Column:
    """Return the abbreviated name of a fiscal month, from `Apr` (1) to `Mar` (12)."""
    return F.lit(list(MONTH_NAMES))[(month_number + FISCAL_START_MONTH - 2) % 12]


def fiscal_year_label(
    date_col: Column | str, start_month: int = FISCAL_START_MONTH
) -> Column:
    """Format the date's fiscal year with its start and end years: `FY 23-24`."""
    years = (
        F.year(F.add_months(date_col, 1 - start_month)),
        fiscal_year(date_col, start_month),
    )
    start_year, end_year = (F.right(year.cast("string"), F.lit(2)) for year in years)
    return F.concat(F.lit("FY "), start_year, F.lit("-"), end_year)
