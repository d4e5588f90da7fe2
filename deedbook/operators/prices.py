"""Exact median price aggregations and the price comparisons shared by most reports."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, explode, lit, when

from deedbook.functions.figures import growth_pct, value_where
from deedbook.operators.enrichment import filter_periods
from deedbook.operators.joins import join_lookup
from deedbook.operators.quantiles import RegroupFn, count_values, medians
from deedbook.periods import BASELINE, BNO_ONLY
from deedbook.sources.scratch import checkpointed

# Maps each column prefix to its period in a before-and-after comparison.
COMPARED_PERIODS_BY_PREFIX = {"baseline": BASELINE, "bno": BNO_ONLY}

_PRICE_COLUMN_NAMES = {"median": "median_price", "size": "sale_count"}


def median_price(
    sales: DataFrame,
    keys: Sequence[str],
    weight: Column | str | None = None,
    **totals: Column | str,
) -> DataFrame:
    """Compute the exact ``median_price``, the ``sale_count`` and the sum of each ``totals`` expression per group.

    If ``weight`` is given, each row represents that many sales at its price.
    """
    counts = count_values(sales, keys, "price", weight, totals)
    return medians(counts, keys, "price", totals=list(totals)).withColumnsRenamed(
        _PRICE_COLUMN_NAMES
    )


def median_price_from_stored_counts(
    counts: DataFrame, keys: Sequence[str], totals: Sequence[str]
) -> DataFrame:
    """Compute ``median_price`` from a materialised table with one row, and its ``weight``, per group and price."""
    return medians(
        counts, keys, "price", totals=totals, stored=True
    ).withColumnsRenamed(_PRICE_COLUMN_NAMES)


def regrouped_median_price(
    counts: DataFrame, keys: Sequence[str], regroup: RegroupFn
) -> DataFrame:
    """Compute ``median_price`` for the groups that ``regroup`` builds from pre-aggregated price counts."""
    return medians(counts, keys, "price", regroup=regroup).withColumnsRenamed(
        _PRICE_COLUMN_NAMES
    )


def median_price_by_level(
    sales: DataFrame,
    levels: Mapping[str, Sequence[str]],
    weight: Column | str | None = None,
    **totals: Column | str,
) -> DataFrame:
    """Compute ``median_price`` for several grouping sets in one pass.

    ``level`` identifies each row's grouping set. Keys outside that set are null.
    """
    keys = list(dict.fromkeys(key for grouping in levels.values() for key in grouping))
    masked_keys = {
        key: when(
            col("level").isin(
                [level for level, grouping in levels.items() if key in grouping]
            ),
            col(key),
        )
        for key in keys
    }
    counts = count_values(sales, keys, "price", weight, totals)
    counts_by_level = counts.withColumn(
        "level", explode(lit(list(levels)))
    ).withColumns(masked_keys)
    return median_price(
        counts_by_level, ["level", *keys], "weight", **{name: name for name in totals}
    )


def tier_and_national_medians(
    sales: DataFrame, group_col: str, weight: Column | str | None = None
) -> DataFrame:
    """Compute ``median_price`` per tier and ``group_col``, adding the national median price and sale count."""
    stats = median_price_by_level(
        sales, {"tier": [group_col, "hk_concentration"], "nation": [group_col]}, weight
    )
    is_national = col("level") == "nation"
    group_window = Window.partitionBy(group_col)
    national_metrics = {
        f"national_{metric}": value_where(is_national, metric).over(group_window)
        for metric in ("median_price", "sale_count")
    }
    return stats.withColumns(national_metrics).filter(~is_national).drop("level")


def district_and_national_medians(
    sales: DataFrame, group_col: str, **totals: Column
) -> DataFrame:
    """Compute ``median_price`` per district and ``group_col``, adding the national median price and sale count.

    Unlike ``tier_and_national_medians``, this uses a join because there are too many districts for one window
    partition. The tier column is preserved if the input has one.
    """
    district_keys = [
        name
        for name in ("postcode_district", "hk_concentration")
        if name in sales.columns
    ]
    levels = {"district": [group_col, *district_keys], "nation": [group_col]}
    stats = checkpointed(median_price_by_level(sales, levels, **totals))
    national_stats = stats.filter(col("level") == "nation").select(
        group_col,
        col("median_price").alias("national_median_price"),
        col("sale_count").alias("national_sale_count"),
    )
    return join_lookup(
        stats.filter(col("level") == "district").drop("level"),
        national_stats,
        [group_col],
    )


def pivot_periods(
    stats: DataFrame,
    keys: Sequence[str],
    metrics: Sequence[str] = ("median_price", "sale_count"),
    periods_by_prefix: Mapping[str, str] = COMPARED_PERIODS_BY_PREFIX,
) -> DataFrame:
    """Pivot one row per group and ``period`` into one row per group with ``<prefix>_<metric>`` columns.

    Metrics are null for periods in which the group has no row.
    """
    return stats.groupBy(*keys).agg(
        *(
            value_where(col("period") == period, metric).alias(f"{prefix}_{metric}")
            for prefix, period in periods_by_prefix.items()
            for metric in metrics
        )
    )


def compute_uplift_from_medians(stats: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pivot each group's baseline and BNO-only medians and sale counts into columns, and add ``price_uplift_pct``.

    If a period has no sales, its count is zero, and its median and the uplift are null.
    """
    counts = {
        f"{prefix}_sale_count": coalesce(f"{prefix}_sale_count", lit(0))
        for prefix in COMPARED_PERIODS_BY_PREFIX
    }
    uplift = growth_pct("bno_median_price", "baseline_median_price")
    return pivot_periods(stats, keys).withColumns(
        {**counts, "price_uplift_pct": uplift}
    )


def price_uplift(sales: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Apply ``compute_uplift_from_medians`` to each group with sales in the baseline or BNO-only period."""
    return compute_uplift_from_medians(
        median_price(filter_periods(sales), [*keys, "period"]), keys
    )


def price_uplift_by_level(
    sales: DataFrame, levels: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Compute ``price_uplift`` for several grouping sets, identified by ``level``, in one pass over the sales."""
    stats = median_price_by_level(
        filter_periods(sales),
        {level: [*keys, "period"] for level, keys in levels.items()},
    )
    return compute_uplift_from_medians(
        stats, stats.drop("period", "median_price", "sale_count").columns
    )
