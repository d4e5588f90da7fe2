"""Price and volume breakdowns by policy flag, period, custom window, geography and tax threshold."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, explode, lit, try_divide, when

from deedbook import periods
from deedbook.functions.figures import transaction_indicator, growth_pct, value_where
from deedbook.operators.prices import (
    district_and_national_medians,
    median_price,
    median_price_by_level,
)
from deedbook.operators.windows import join_windows

# Column prefix for each period, in chronological order.
PERIOD_PREFIXES = dict(
    zip(("baseline", "lotr", "overlap", "bno", "post"), periods.PERIODS, strict=True)
)

# Prices above which a higher stamp duty rate applied in England; 500,000 applied during the 2020-21 tax holiday.
STAMP_DUTY_THRESHOLDS = (125_000, 250_000, 500_000, 925_000, 1_500_000)

_GEOGRAPHY = {
    "nation": ["period"],
    "county": ["period", "county"],
    "authority": ["period", "county", "district"],
    "postcode_district": ["period", "county", "district", "postcode_district"],
}


def period_flag_stats(sales: DataFrame) -> DataFrame:
    """Compute median, volume and change from baseline per tier and policy flag; overlap sales count for both flags."""
    active_flag = explode(array(*(when(col(flag), flag) for flag in periods.FLAGS)))
    flagged = sales.withColumn("flag", active_flag).filter(col("flag").isNotNull())
    stats = median_price(
        flagged, ["flag", "hk_concentration"], txn_volume=transaction_indicator()
    )
    baseline = value_where(col("flag") == "is_baseline", "median_price").over(
        Window.partitionBy("hk_concentration")
    )
    return stats.drop("sale_count").withColumn(
        "change_pct", growth_pct("median_price", baseline)
    )


def period_medians(sales: DataFrame, min_sales: int = 1) -> DataFrame:
    """Pivot to one row per district with a ``<prefix>_median`` column per period, null below ``min_sales`` sales."""
    district_keys = ["postcode_district", "hk_concentration"]
    stats = median_price(sales, [*district_keys, "period"]).filter(
        col("sale_count") >= min_sales
    )
    return stats.groupBy(*district_keys).agg(
        *(
            value_where(col("period") == period, "median_price").alias(
                f"{prefix}_median"
            )
            for prefix, period in PERIOD_PREFIXES.items()
        )
    )


def period_step_changes(sales: DataFrame) -> DataFrame:
    """Return ``period_medians`` with period-over-period percentage changes."""
    change_cols = {
        f"{current}_change_pct": growth_pct(f"{current}_median", f"{previous}_median")
        for previous, current in pairwise(PERIOD_PREFIXES)
    }
    return period_medians(sales).withColumns(change_cols)


def window_price_stats(sales: DataFrame, windows: DataFrame) -> DataFrame:
    """Compute median, volume and premium over the national median per district and window. Windows may overlap."""
    windowed_sales = join_windows(sales, windows)
    return district_and_national_medians(
        windowed_sales, "window_name", txn_volume=transaction_indicator()
    ).select(
        "window_name",
        "postcode_district",
        "hk_concentration",
        "median_price",
        "txn_volume",
        "national_median_price",
        growth_pct("median_price", "national_median_price").alias("premium_pct"),
    )


def geography_rollup(sales: DataFrame) -> DataFrame:
    """Compute exact median, volume and value per period at national, county, local authority and district level."""
    stats = median_price_by_level(
        sales, _GEOGRAPHY, txn_volume=transaction_indicator(), total_value=col("price")
    )
    return stats.withColumnRenamed("level", "geo_level").drop("sale_count")


def threshold_bunching(
    sales: DataFrame, thresholds: Sequence[int] = STAMP_DUTY_THRESHOLDS, pct: int = 5
) -> DataFrame:
    """Count sales within ``pct`` percent of each tax threshold per period, split into at-or-below and above.

    ``bunching_ratio`` is ``just_below / just_above``. A spike in one period indicates prices driven by tax, not demand.
    """
    price = col("price").cast("long")
    threshold = col("threshold")
    return (
        sales.withColumn("threshold", explode(lit(list(thresholds))))
        .filter(F.abs(price - threshold) <= threshold / 100 * pct)
        .groupBy("threshold", "period")
        .agg(
            count_if(price <= threshold).alias("just_below"),
            count_if(price > threshold).alias("just_above"),
        )
        .withColumn("bunching_ratio", try_divide("just_below", "just_above"))
    )
