"""Column expressions for standardising address lines."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    left,
    length,
    lit,
    map_from_arrays,
    regexp_replace,
    substring_index,
    trim,
    try_element_at,
    upper,
    when,
)

# Common UK street suffix abbreviations.
_STREET_TYPES = {
    "AV": "AVENUE",
    "AVE": "AVENUE",
    "CL": "CLOSE",
    "CRES": "CRESCENT",
    "CT": "COURT",
    "DR": "DRIVE",
    "GDNS": "GARDENS",
    "GR": "GROVE",
    "LN": "LANE",
    "PL": "PLACE",
    "RD": "ROAD",
    "SQ": "SQUARE",
    "ST": "STREET",
    "TER": "TERRACE",
}


def normalize_text(text: Column) -> Column:
    """Uppercase and trim text, drop apostrophes and collapse other separators to one space. Null becomes ''."""
    is_normalized = text.rlike(r"\A[A-Z0-9 ]*\z") & ~text.contains("  ")
    normalized = regexp_replace(
        regexp_replace(upper(text), "['’]", ""), r"[^\p{L}\p{M}\p{N}]+", " "
    )
    return coalesce(trim(when(is_normalized, text).otherwise(normalized)), lit(""))


def standardize_house(house: Column) -> Column:
    """Strip a leading 'NO' or 'NUMBER' from a house number. Expects ``normalize_text`` output."""
    return when(
        house.startswith("N"), regexp_replace(house, "^(?:NO|NUMBER) ?(?=[0-9])", "")
    ).otherwise(house)


def standardize_flat(flat: Column) -> Column:
    """Replace a full or abbreviated flat or apartment prefix with 'FLAT'. Expects ``normalize_text`` output."""
    return regexp_replace(
        flat, "^(?:FLAT|FLT|APARTMENT|APT)(?: NO)?(?: |(?=[0-9]))", "FLAT "
    )


def standardize_street(street: Column) -> Column:
    """Expand the street suffix in ``normalize_text`` output. Only the last word changes: a leading 'ST' means Saint."""
    last_word = substring_index(street, " ", -1)
    street_types = map_from_arrays(
        lit([*_STREET_TYPES]), lit([*_STREET_TYPES.values()])
    )
    name = left(street, length(street) - length(last_word))
    return coalesce(concat(name, try_element_at(street_types, last_word)), street)
