"""Recency-weighted linear trends in log price, for short-term extrapolation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, greatest, lit

from deedbook.functions.figures import clamp

# Sale prices vary by about 25% and local trends by about 2.5% a year. The squared ratio of the two is the ridge
# penalty that shrinks a slope estimated from little data towards zero by the right amount.
_SLOPE_PENALTY = 100.0

# The national trend can change within months; a district's relative price level changes over years.
NATIONAL_HALF_LIFE_YEARS = 0.5
LOCAL_HALF_LIFE_YEARS = 2.5

_MAX_YEARS_AHEAD = 3.0


def fit_recent_trend(
    points: DataFrame, keys: Sequence[str], half_life_years: float
) -> DataFrame:
    """Fit a line to each group's ``value`` over ``time`` in years, weighted by the sale count ``n`` and by recency.

    Returns the ``level`` at time zero and the ``slope`` per year. Time should be zero at the latest point.
    """
    time, value = col("time"), col("value")
    weight = col("n") * F.pow(2.0, greatest(time / half_life_years, lit(-500.0)))
    mean_time, mean_value = (
        F.sum(weight * column) / F.sum(weight) for column in (time, value)
    )
    sum_cross_products = (
        F.sum(weight * time * value) - F.sum(weight) * mean_time * mean_value
    )
    sum_squares = F.sum(weight * time * time) - F.sum(weight) * mean_time * mean_time
    slope = sum_cross_products / (sum_squares + _SLOPE_PENALTY)
    return points.groupBy(*keys).agg(
        (mean_value - slope * mean_time).alias("level"), slope.alias("slope")
    )


def extrapolate_trend(level: Column, slope: Column, time: Column) -> Column:
    """Evaluate the trend at ``time``, clamped to a few years because the slope is unreliable beyond that."""
    return level + slope * clamp(time, _MAX_YEARS_AHEAD)


def to_pounds(log_price: Column) -> Column:
    """Convert a log price to whole pounds, at least one. Rounding also masks noise from Spark's summation order."""
    return greatest(F.round(exp(log_price)), lit(1.0))
