"""Clean raw records into sales. All transformations are row-level, so they work in both batch and streaming."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when

from deedbook import schemas
from deedbook.functions.dates import parse_date_prefix, parse_transfer_date, sale_year
from deedbook.functions.postcodes import normalize_postcode, postcode_district
from deedbook.periods import DEFAULT_CALENDAR, PolicyCalendar

RULES = ("status", "price", "postcode", "date", "too_early")


def _is_active() -> Column:
    return col("record_status") == "A"


def _has_positive_price() -> Column:
    return col("price") > 0


def _has_postcode() -> Column:
    return col("postcode").isNotNull()


def _has_valid_date() -> Column:
    return parse_transfer_date("transfer_date").isNotNull()


def _is_on_or_after(start: date) -> Column:
    return parse_date_prefix("transfer_date") >= start


def keep_active(records: DataFrame) -> DataFrame:
    """Keep records whose status is exactly 'A' (added)."""
    return records.filter(_is_active())


def keep_positive_price(records: DataFrame) -> DataFrame:
    """Keep records with a price above zero."""
    return records.filter(_has_positive_price())


def keep_with_postcode(records: DataFrame) -> DataFrame:
    """Keep records with a non-null postcode. Blank postcodes pass and map to the district ''."""
    return records.filter(_has_postcode())


def keep_valid_date(records: DataFrame) -> DataFrame:
    """Keep records whose date is a valid timestamp in the exact format 'yyyy-MM-dd HH:mm'."""
    return records.filter(_has_valid_date())


def keep_since(records: DataFrame, start: date = DEFAULT_CALENDAR.start) -> DataFrame:
    """Keep records with a transfer date on or after ``start``."""
    return records.filter(_is_on_or_after(start))


def filter_valid_records(
    records: DataFrame, calendar: PolicyCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return the records that pass all cleaning rules, with their raw values unchanged."""
    return (
        records.transform(keep_active)
        .transform(keep_positive_price)
        .transform(keep_with_postcode)
        .transform(keep_valid_date)
        .transform(keep_since, calendar.start)
    )


def first_failed_rule(calendar: PolicyCalendar = DEFAULT_CALENDAR) -> Column:
    """Return the first of ``RULES`` that a record fails, or null if ``filter_valid_records`` keeps it."""
    checks = (
        _is_active(),
        _has_positive_price(),
        _has_postcode(),
        _has_valid_date(),
        _is_on_or_after(calendar.start),
    )
    return coalesce(
        *(
            when(check, None).otherwise(rule)
            for rule, check in zip(RULES, checks, strict=True)
        )
    )


def add_period_flags(
    sales: DataFrame, calendar: PolicyCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Add the calendar's four overlapping period flags."""
    transfer_date = col("transfer_date")
    return sales.withColumns(
        {flag: span.holds(transfer_date) for flag, span in calendar.flags.items()}
    )


def to_sales(
    valid_records: DataFrame, calendar: PolicyCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Parse the date and normalise the postcode of valid records, then add district, year and period flags."""
    return (
        valid_records.withColumns(
            {
                "transfer_date": parse_date_prefix("transfer_date"),
                "postcode": normalize_postcode("postcode"),
            }
        )
        .withColumns(
            {
                "postcode_district": postcode_district("postcode"),
                "year": sale_year("transfer_date"),
            }
        )
        .transform(add_period_flags, calendar)
    )


def clean_sales(
    records: DataFrame, calendar: PolicyCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return one sale per valid record, with all columns. Duplicates, missing ids and outliers are kept."""
    return to_sales(filter_valid_records(records, calendar), calendar)


def select_silver(sales: DataFrame) -> DataFrame:
    """Select the silver table's columns, which exclude the house and flat identifiers, locality and record status."""
    return sales.select(*schemas.SILVER.names)
