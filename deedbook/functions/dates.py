"""Column expressions for parsing sale dates and deriving calendar keys."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_format,
    lit,
    lpad,
    month,
    quarter,
    rlike,
    trunc,
    try_to_date,
    when,
    year,
)

# Matches exactly 'yyyy-MM-dd HH:mm', zero-padded and with a valid time of day.
_TRANSFER_DATE_PATTERN = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} (?:[01][0-9]|2[0-3]):[0-5][0-9]\z"
)


def parse_date_prefix(text: Column | str) -> Column:
    """Leniently parse the date at the start of a string, returning null if it is invalid."""
    return try_to_date(text)


def parse_transfer_date(text: Column | str) -> Column:
    """Parse a strict 'yyyy-MM-dd HH:mm' string to a date, returning null if it is invalid.

    Unlike a timestamp pattern, a regex check followed by a cast gives the same result under every
    session time zone and parser policy.
    """
    return when(rlike(text, lit(_TRANSFER_DATE_PATTERN)), parse_date_prefix(text))


def sale_year(date: Column | str) -> Column:
    """Return the year as a four-digit string."""
    return lpad(year(date).cast("string"), 4, "0")


def month_start(date: Column | str) -> Column:
    """Truncate a date to the month. Group by this before applying ``year_month`` to format far fewer rows."""
    return trunc(date, "month")


def year_month(date: Column | str) -> Column:
    """Format a date as 'yyyy-MM'."""
    return date_format(date, "yyyy-MM")


def year_quarter(date: Column | str) -> Column:
    """Format a date as its year and quarter, e.g. '2021-Q3'."""
    return concat(sale_year(date), lit("-Q"), quarter(date).cast("string"))


def month_number(date: Column | str) -> Column:
    """Return the number of months since January of year zero, so consecutive months differ by one."""
    return year(date) * 12 + month(date) - 1


def months_apart(start_date: Column | str, end_date: Column | str) -> Column:
    """Return the number of calendar months between two dates, ignoring the day of the month."""
    return month_number(end_date) - month_number(start_date)
