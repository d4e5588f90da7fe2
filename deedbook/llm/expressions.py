"""Native Spark column expressions over words and arrays, for operators that avoid Python UDFs."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    floor,
    greatest,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    transform,
    when,
)

# In Spark regexes, whitespace means the space and the control characters from tab to carriage return.
WORD_PATTERN = r"\S+"


def find_matches(text: Column, pattern: str) -> Column:
    """Return all non-overlapping regex matches, scanning left to right."""
    return regexp_extract_all(text, lit(pattern), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it on every lambda call."""
    return transform(array(value), lambda bound: body(bound))[0]


def doubling_steps(size: Column) -> Column:
    """Return the powers of two from 1 up to ``size``: the stride for each pass of a doubling algorithm."""
    max_exponent = floor(log2(greatest(size, lit(1)))).cast("int")
    return transform(
        sequence(lit(0), max_exponent), lambda exponent: F.pow(2, exponent).cast("int")
    )


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan with an associative function, in a logarithmic number of passes.

    Appending to an array inside ``aggregate`` would take quadratic time.
    """

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc, lambda x, i: when(i < stride, x).otherwise(combine(acc[i - stride], x))
        )

    return let(
        values,
        lambda initial: aggregate(doubling_steps(F.size(initial)), initial, scan_step),
    )
