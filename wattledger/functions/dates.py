"""Calendar attributes as column expressions, avoiding a join to the date dimension."""

import calendar
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

FIN_YEAR_FIRST_MONTH = 4
SUMMER_MONTHS = (3, 4, 5, 6)
MONSOON_MONTHS = (7, 8, 9)
WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
DAYS_PER_YEAR = 365.25

_SECONDS_PER_DAY = 86_400


def fin_year_start(day: Column | str) -> Column:
    """Return the calendar year in which the date's financial year begins."""
    return F.year(day) - (F.month(day) < FIN_YEAR_FIRST_MONTH).cast("int")


def fin_year_label(start_year: Column) -> Column:
    """Format a financial year label, such as 2024-2025."""
    return F.concat(
        start_year.cast("string"), F.lit("-"), (start_year + 1).cast("string")
    )


def fin_year_end(start_year: Column) -> Column:
    """Return the last day of a financial year."""
    return F.date_sub(
        F.make_date(start_year + 1, F.lit(FIN_YEAR_FIRST_MONTH), F.lit(1)), 1
    )


def fin_year(day: Column | str) -> Column:
    """Return the financial year label for a date."""
    return fin_year_label(fin_year_start(day))


def season(day: Column | str) -> Column:
    """Return the season for a date: Summer, Monsoon or Winter."""
    month = F.month(day)
    return (
        F.when(month.isin(*SUMMER_MONTHS), "Summer")
        .when(month.isin(*MONSOON_MONTHS), "Monsoon")
        .otherwise("Winter")
    )


def is_weekend(day: Column | str) -> Column:
    """Return whether the date is a Saturday or Sunday."""
    return F.weekday(day) >= WEEKDAYS.index("Saturday")


def weekday_name(weekday_index: Column) -> Column:
    """Return the English name for a weekday index, where Monday is 0."""
    return F.get(F.lit(list(WEEKDAYS)), weekday_index)


def explode_date_range(start_date: Column, end_date: Column) -> Column:
    """Explode an inclusive range into one row per day. Null or reversed bounds yield no rows."""
    return F.explode(F.when(start_date <= end_date, F.sequence(start_date, end_date)))


def to_utc_date(timestamp: Column | str) -> Column:
    """Convert a timestamp to its UTC date, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def subtract_year(day: date, keep_month_end: bool = False) -> date:
    """Return the same date one year earlier.

    Set `keep_month_end` for period end dates, so that year-over-year comparisons cover all of
    February in both years, including any leap day.
    """
    month_length = calendar.monthrange(day.year - 1, day.month)[1]
    use_month_end = (
        keep_month_end and day.day == calendar.monthrange(day.year, day.month)[1]
    )
    return date(
        day.year - 1,
        day.month,
        month_length if use_month_end else min(day.day, month_length),
    )
