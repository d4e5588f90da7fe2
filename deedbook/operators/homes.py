"""Identify homes by their normalised address."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, trim, upper

# Postcode, house number or name (PAON), and flat (SAON).
HOME_KEY = ("postcode", "paon", "saon")


def normalize_address(sales: DataFrame) -> DataFrame:
    """Uppercase and trim ``paon`` and ``saon``, as for cleaned postcodes, and replace nulls with empty strings."""
    return sales.withColumns(
        {column: coalesce(trim(upper(column)), lit("")) for column in ("paon", "saon")}
    )


def identify_homes(sales: DataFrame) -> DataFrame:
    """Return the cleaned sales whose normalised ``HOME_KEY`` has a non-empty ``postcode`` and ``paon``."""
    return normalize_address(sales).filter(
        (col("postcode") != "") & (col("paon") != "")
    )
