"""Column expressions for postcodes and postcode districts."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    length,
    lit,
    overlay,
    regexp_replace,
    rlike,
    substring_index,
    trim,
    upper,
    when,
)

# The two parts of a UK postcode, such as 'WA14' and '1AA'.
_OUTWARD_CODE = "[A-Z]{1,2}[0-9][A-Z0-9]?"
_INWARD_CODE = "[0-9][A-Z]{2}"


def normalize_postcode(postcode: Column | str) -> Column:
    """Uppercase a postcode and trim surrounding spaces. Tabs and other whitespace are preserved."""
    return trim(upper(postcode))


def postcode_district(postcode: Column | str) -> Column:
    """Return the text before the first space of a normalised postcode, or the whole string if it has no space."""
    return substring_index(postcode, " ", 1)


def is_well_formed_district(district: Column | str) -> Column:
    """Check whether the whole string is an uppercase outward code. Returns false for null."""
    return coalesce(rlike(district, lit(rf"\A{_OUTWARD_CODE}\z")), lit(False))


def compact_postcode(postcode: Column | str) -> Column:
    """Remove everything except ASCII letters and digits, and uppercase the result."""
    return upper(regexp_replace(postcode, "[^A-Za-z0-9]", ""))


def is_spaced_postcode(postcode: Column | str) -> Column:
    """Check for space-separated outward and inward codes, ignoring case and surrounding spaces."""
    return rlike(postcode, lit(rf"(?i)\A *{_OUTWARD_CODE} +{_INWARD_CODE} *\z"))


def format_postcode(compact: Column) -> Column:
    """Convert ``compact_postcode`` output to the standard postcode format, returning null if it is invalid."""
    is_valid = compact.rlike(rf"\A{_OUTWARD_CODE}{_INWARD_CODE}\z")
    return when(is_valid, overlay(compact, lit(" "), length(compact) - 2, 0))
