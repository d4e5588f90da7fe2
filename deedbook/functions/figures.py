"""Column expressions for prices, counts and percentages."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    covar_pop,
    greatest,
    least,
    lit,
    stddev_pop,
    try_divide,
    try_subtract,
    when,
)


def parse_price(text: Column) -> Column:
    """Parse an optionally signed 32-bit integer, returning null if it is malformed or out of range."""
    return when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("int"))


def transaction_indicator() -> Column:
    """Return 1 if the sale has a transaction id, else 0. Sales without one count towards prices but not volumes."""
    return col("transaction_id").isNotNull().cast("long")


def pct_change(new: Column | str, old: Column | str) -> Column:
    """Return the percent change rounded to two decimals for reporting, or null if ``old`` is zero."""
    return F.round(try_divide(try_subtract(new, old), old) * 100, 2)


def growth_pct(new: Column | str, old: Column | str) -> Column:
    """Return the unrounded percent change for downstream analysis, or null if ``old`` is zero."""
    return (try_divide(new, old) - 1) * 100


def value_where(condition: Column, column: str) -> Column:
    """Aggregate: return ``column`` from the group's single matching row, or null if no row matches."""
    return F.max(when(condition, col(column)))


def correlation(x: str, y: str) -> Column:
    """Aggregate: return the Pearson correlation, or null if either series is constant."""
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return when(both_vary, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)))


def clamp(value: Column, bound: float) -> Column:
    """Clamp a value to the range ``[-bound, bound]``."""
    return least(greatest(value, lit(-bound)), lit(bound))
