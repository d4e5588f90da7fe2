"""Exact ranks, medians and quantiles for groups of any size.

Spark's built-in exact percentile holds all distinct values of a group in one task's memory. This module first
reduces each group to value counts, which are combined map-side, and computes ranks as running sums of the counts.
Unless the whole input, or every group, is small, values are also bucketed into bands. The band totals identify
the bands that contain the requested ranks, and only those are ranked value by value. Each task then processes either
one row per band of a group or the values of one band. For 32-bit prices that is at most 65,536 rows, regardless of skew.
"""

from collections.abc import Callable, Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    col,
    explode,
    floor,
    lit,
    pmod,
    size,
    xxhash64,
)

from deedbook import limits
from deedbook.operators.joins import join_lookup
from deedbook.sources.files import input_size_at_most
from deedbook.sources.scratch import checkpointed

BandingFn = Callable[[Column], Column]
RegroupFn = Callable[[DataFrame], DataFrame]

_MAX_UNBANDED_VALUES = 65_536
_BYTES_PER_VALUE = 128
_GROUP_BUCKETS = 16_384


def linear_bands(value: Column) -> Column:
    """Bucket integer values, such as prices, into fixed-width bands."""
    return floor(value / 32_768)


def relative_bands(value: Column) -> Column:
    """Bucket ratios and other continuous values into bands whose width is about 0.1% of the value."""
    return floor(asinh(value) * 1024)


def count_values(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    weight: Column | str | None = None,
    totals: Mapping[str, Column | str] | None = None,
) -> DataFrame:
    """Aggregate to one row per group and value, with the row count (or summed weight) as ``weight``.

    ``totals`` maps output column names to additional expressions to sum.
    """
    sum_exprs = {"weight": lit(1) if weight is None else weight, **(totals or {})}
    return df.groupBy(*keys, value).agg(
        *(F.sum(expr).alias(name) for name, expr in sum_exprs.items())
    )


def rank_values(
    counts: DataFrame,
    keys: Sequence[str],
    value: str,
    rank_filter: Column | str = "true",
    *,
    totals: Sequence[str] = (),
    bands: BandingFn = linear_bands,
    regroup: RegroupFn | None = None,
    stored: bool = False,
) -> DataFrame:
    """Rank each value from ``count_values`` within its group. Values must not be null.

    ``below`` is the total weight of smaller values, ``upto`` also includes the current value's weight, and ``size``
    is the group's total weight. The ``totals`` columns are summed over the group. ``rank_filter`` is a predicate on
    ``below``, ``upto`` and ``size`` that tests whether the range ``(below, upto]`` contains a requested rank.

    ``regroup`` maps counts to their target groups, such as overlapping windows. It is applied to the band
    totals first, so the rows it replicates are shuffled only if their band passes ``rank_filter``.

    Banding reads the counts twice, so they are checkpointed first unless ``stored`` marks them as already materialised.
    """
    is_simple_grouping = keys and regroup is None
    max_bytes = limits.UNBANDED_BYTES.of(counts.sparkSession)
    if is_simple_grouping and input_size_at_most(counts, max_bytes):
        return _running_sums(counts, keys, value, totals).filter(rank_filter)

    counts = counts if stored else checkpointed(counts)
    if is_simple_grouping and _groups_have_at_most(
        counts, keys, min(_MAX_UNBANDED_VALUES, max_bytes // _BYTES_PER_VALUE)
    ):
        return _running_sums(counts, keys, value, totals).filter(rank_filter)

    regroup = regroup or (lambda df: df)
    input_keys = counts.drop(value, "weight", *totals).columns
    sum_exprs = {name: name for name in totals}
    banded = counts.withColumn("band", bands(col(value)))
    band_totals = regroup(count_values(banded, input_keys, "band", "weight", sum_exprs))
    ranked_bands = _running_sums(
        count_values(band_totals, keys, "band", "weight", sum_exprs),
        keys,
        "band",
        totals,
    )
    return _rank_within_bands(
        ranked_bands.filter(rank_filter), regroup(banded), keys, value, totals
    ).filter(rank_filter)


def medians(
    counts: DataFrame,
    keys: Sequence[str],
    value: str,
    *,
    totals: Sequence[str] = (),
    bands: BandingFn = linear_bands,
    regroup: RegroupFn | None = None,
    stored: bool = False,
) -> DataFrame:
    """Compute the ``median``, ``size`` and totals of each group with non-zero weight.

    The two middle values are averaged for even-sized groups. See ``rank_values`` for the parameters.
    """
    median_filter = "below < upto AND 2 * below <= size AND size <= 2 * upto"
    middle_values = rank_values(
        counts,
        keys,
        value,
        median_filter,
        totals=totals,
        bands=bands,
        regroup=regroup,
        stored=stored,
    )
    return middle_values.groupBy(*keys).agg(
        ((F.min(value).cast("double") + F.max(value)) / 2).alias("median"),
        *(F.max(name).alias(name) for name in ["size", *totals]),
    )


def quantiles(
    counts: DataFrame, keys: Sequence[str], value: str, fractions: Sequence[float]
) -> DataFrame:
    """Return, per group and ``fraction``, the smallest value whose cumulative share is at least that fraction.

    Fractions are converted to exact decimals so that floating-point error cannot shift a rank.
    """
    if not all(0 < fraction <= 1 for fraction in fractions):
        raise ValueError(
            f"fractions must be above 0 and at most 1, not {list(fractions)}"
        )
    matching_fractions = F.filter(
        array(*(lit(Decimal(str(fraction))) for fraction in fractions)),
        lambda fraction: (col("below") < fraction * col("size"))
        & (fraction * col("size") <= col("upto")),
    )
    ranked = rank_values(counts, keys, value, size(matching_fractions) > 0)
    return ranked.select(*keys, explode(matching_fractions).alias("fraction"), value)


def _groups_have_at_most(counts: DataFrame, keys: Sequence[str], max_rows: int) -> bool:
    """Return whether every group is guaranteed to have at most ``max_rows`` rows.

    Counting by hash bucket instead of by group gives an upper bound and keeps the shuffle small.
    """
    bucket_counts = counts.groupBy(pmod(xxhash64(*keys), lit(_GROUP_BUCKETS))).count()
    return (bucket_counts.agg(F.max("count")).first()[0] or 0) <= max_rows


def _running_sums(
    counts: DataFrame, keys: Sequence[str], value: str, totals: Sequence[str]
) -> DataFrame:
    """Rank all values using a single window partition per group."""
    ordered_window = Window.partitionBy(*keys).orderBy(value)
    group_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_sums = {
        "upto": F.sum("weight").over(
            ordered_window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        "size": F.sum("weight").over(group_window),
        **{name: F.sum(name).over(group_window) for name in totals},
    }
    return counts.withColumns(window_sums).select(
        *keys, value, F.expr("upto - weight AS below"), *window_sums
    )


def _rank_within_bands(
    ranked_bands: DataFrame,
    counts: DataFrame,
    keys: Sequence[str],
    value: str,
    totals: Sequence[str],
) -> DataFrame:
    """Rank the values in the given bands, offsetting each band by the cumulative weight of all lower bands."""
    band_keys = [*keys, "band"]
    band_cols = [*band_keys, "below_band", "size", *totals]
    lookup = ranked_bands.withColumnRenamed("below", "below_band").select(*band_cols)
    running_window = (
        Window.partitionBy(*band_keys)
        .orderBy(value)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        count_values(
            join_lookup(counts.drop(*totals), lookup, band_keys),
            band_cols,
            value,
            "weight",
        )
        .withColumn("upto", col("below_band") + F.sum("weight").over(running_window))
        .select(*keys, value, F.expr("upto - weight AS below"), "upto", "size", *totals)
    )
