"""Date and hour helpers. Hours are numbered 1 to 24 on every day, and hour 24 does not roll over to the next date."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_from_unix_date,
    floor,
    format_string,
    last_day,
    lit,
    make_date,
    pmod,
    raise_error,
    regexp_extract,
    unix_date,
    weekday,
    when,
)

from kilocast.columns import HOURS_PER_DAY
from kilocast.functions.numeric import as_column


def parse_hour(label: Column | str) -> Column:
    """Extract the hour from a label such as ``h17``, or return null if there is no match."""
    return regexp_extract(label, r"h([0-9]+)", 1).try_cast("int")


def build_date(
    year: Column | str = "year",
    month: Column | str = "month",
    day: Column | str = "day",
) -> Column:
    """Build a date from its parts. An invalid date fails the job; use ``try_build_date`` to get null instead."""
    has_all_parts = (
        as_column(year).isNotNull()
        & as_column(month).isNotNull()
        & as_column(day).isNotNull()
    )
    invalid_date_error = raise_error(
        format_string("Impossible date: %d-%d-%d", year, month, day)
    )
    return when(
        has_all_parts, coalesce(try_build_date(year, month, day), invalid_date_error)
    )


def try_build_date(
    year: Column | str = "year",
    month: Column | str = "month",
    day: Column | str = "day",
) -> Column:
    """Build a date from its parts, or return null if it is not a valid Gregorian date in years 1 to 9999."""
    year = as_column(year)
    month = as_column(month)
    day = as_column(day)
    month_start = make_date(
        when(year.between(1, 9999), year), when(month.between(1, 12), month), lit(1)
    )
    return when(
        day.between(1, F.day(last_day(month_start))), date_add(month_start, day - 1)
    )


def is_before(date: dt.date) -> Column:
    """Test whether ``year``, ``month`` and ``day`` precede ``date``, in a form that supports predicate pushdown."""
    year = col("year")
    month = col("month")
    day = col("day")
    is_earlier_in_year = (month < date.month) | (
        (month == date.month) & (day < date.day)
    )
    return (year < date.year) | ((year == date.year) & is_earlier_in_year)


def date_parts(date: Column | str = "date") -> dict[str, Column]:
    """Return the ``year``, ``month`` and ``day`` of a date as a mapping for ``withColumns``."""
    return {"year": F.year(date), "month": F.month(date), "day": F.day(date)}


def add_calendar_features(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Derive ``year``, ``month``, ``day`` and ``dayofweek`` (Monday is 0) from a date column."""
    return df.withColumns({**date_parts(date_col), "dayofweek": weekday(date_col)})


def to_epoch_hour(date: Column | str, hour: Column | str) -> Column:
    """Convert to hours since the Unix epoch, so consecutive hours differ by one even across midnight."""
    return unix_date(date).cast("long") * HOURS_PER_DAY + as_column(hour) - 1


def from_epoch_hour(epoch_hour: Column) -> tuple[Column, Column]:
    """Convert an epoch hour to a date and hour. Inverse of ``to_epoch_hour``."""
    date = date_from_unix_date(floor(epoch_hour / HOURS_PER_DAY).cast("int"))
    return date, (pmod(epoch_hour, lit(HOURS_PER_DAY)) + 1).cast("int")
