"""Calendar attributes of a date."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DAYS_PER_YEAR = 365.25


def season_year(day: Column | str = "date") -> Column:
    """Return the reporting season, defined as the calendar year regardless of the source's season value."""
    return F.year(day).alias("season_year")


def season_label(day: Column | str) -> Column:
    """Format the reporting season as a label, such as ``1999/00`` for any date in 1999."""
    year = F.year(day)
    return F.format_string("%d/%02d", year, (year + 1) % 100)


def is_weekend(day: Column | str) -> Column:
    """Return true if the date is a Saturday or Sunday."""
    return F.weekday(day) >= 5


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before the date."""
    return F.trunc(day, "week")


def completed_years(birth_date: Column | str, day: Column | str) -> Column:
    """Return the age in completed years; a 29 February birthday falls on 1 March in non-leap years."""

    def month_and_day(date: Column | str) -> Column:
        return F.month(date) * 100 + F.dayofmonth(date)

    return (
        F.year(day)
        - F.year(birth_date)
        - (month_and_day(day) < month_and_day(birth_date)).cast("int")
    )


def years_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional number of years from ``start`` to ``end``."""
    return F.datediff(end, start) / DAYS_PER_YEAR
