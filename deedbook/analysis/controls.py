"""Comparisons of community districts with control groups that match them better than the whole country does."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expm1,
    expr,
    least,
    lit,
    log,
    sqrt,
    struct,
    var_samp,
    when,
)

from deedbook.functions.dates import year_quarter
from deedbook.functions.figures import growth_pct, value_where
from deedbook.operators.enrichment import NO_TIER, filter_community, filter_tiers
from deedbook.operators.joins import join_lookup
from deedbook.operators.neighbours import nearest_by_value
from deedbook.operators.prices import median_price, price_uplift
from deedbook.periods import BASELINE, DEFAULT_CALENDAR, PolicyCalendar
from deedbook.sources.scratch import checkpointed


def county_peer_premium(sales: DataFrame) -> DataFrame:
    """Compute each community district's premium over non-community sales in the same county, per period."""
    pooled = sales.filter(col("county").isNotNull()).withColumn(
        "postcode_district", when(col("is_hk_community"), col("postcode_district"))
    )
    group_keys = ["postcode_district", "county", "period", "hk_concentration"]
    is_peer = col("hk_concentration") == NO_TIER
    county_window = Window.partitionBy("county", "period")
    comparison = median_price(pooled, group_keys).select(
        *group_keys,
        "median_price",
        coalesce(value_where(is_peer, "sale_count").over(county_window), lit(0)).alias(
            "peer_sale_count"
        ),
        value_where(is_peer, "median_price")
        .over(county_window)
        .alias("peer_median_price"),
    )
    return filter_tiers(comparison).withColumn(
        "premium_pct", growth_pct("median_price", "peer_median_price")
    )


def matched_control_districts(
    sales: DataFrame, num_controls: int = 5, min_sales: int = 5
) -> DataFrame:
    """Match each community district to the non-community districts nearest in baseline price, with both uplifts.

    Districts need at least ``min_sales`` sales in both periods. Controls are matched with replacement.
    """
    uplifts = price_uplift(sales, ["postcode_district", "hk_concentration"])
    eligible = checkpointed(
        uplifts.filter(least("baseline_sale_count", "bno_sale_count") >= min_sales)
    )
    community = filter_tiers(eligible)
    candidates = filter_tiers(eligible, [NO_TIER])
    return nearest_by_value(
        community,
        candidates,
        "postcode_district",
        "baseline_median_price",
        num_controls,
    ).select(
        "postcode_district",
        "hk_concentration",
        "match_rank",
        col("candidate.postcode_district").alias("control_district"),
        col("gap").alias("price_gap"),
        "price_uplift_pct",
        col("candidate.price_uplift_pct").alias("control_uplift_pct"),
    )


def difference_in_differences(
    sales: DataFrame, time_col: str = "period", base: Column | str = BASELINE
) -> DataFrame:
    """Estimate each tier's change in mean log price since ``base``, relative to non-community districts.

    ``time_col`` names the period column, and ``base`` is its reference value. The standard error assumes
    independent sales, and each estimate requires at least two sales in each of its four cells.
    """
    cells = _estimate_group_means(sales, ["hk_concentration", time_col], log("price"))
    changes = _subtract_reference(
        cells, col(time_col) == base, within=["hk_concentration"]
    )
    effects = _subtract_reference(
        changes, col("hk_concentration") == NO_TIER, within=[time_col]
    )
    return effects.select(
        "hk_concentration",
        time_col,
        col("cell.n").alias("sale_count"),
        *_effect_columns(),
    )


def district_level_effect(sales: DataFrame, min_sales: int = 5) -> DataFrame:
    """Estimate each tier's mean change in district log median price, relative to non-community districts.

    Sales within a district are correlated, so sale-level standard errors are too small. Instead, each district
    with at least ``min_sales`` sales in both periods is a single observation.
    """
    uplifts = price_uplift(sales, ["postcode_district", "hk_concentration"])
    eligible = uplifts.filter(
        least("baseline_sale_count", "bno_sale_count") >= min_sales
    )
    cells = _estimate_group_means(
        eligible,
        ["hk_concentration"],
        expr("ln(bno_median_price / baseline_median_price)"),
    )
    cells_with_counts = cells.withColumn("district_count", col("cell.n"))
    effects = _subtract_reference(
        cells_with_counts, col("hk_concentration") == NO_TIER, within=[]
    )
    control_count = expr("cell.n - district_count AS control_count")
    return effects.select(
        "hk_concentration", "district_count", control_count, *_effect_columns()
    )


def event_study(
    sales: DataFrame, calendar: PolicyCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Run ``difference_in_differences`` by quarter, using the last baseline quarter as the reference.

    Effects before that quarter should be near zero; otherwise the parallel trends assumption does not hold.
    """
    base = year_quarter(lit(calendar.periods[BASELINE].last))
    return difference_in_differences(
        sales.withColumn("quarter", year_quarter("transfer_date")), "quarter", base
    )


def spillover_uplift(sales: DataFrame, min_share: float = 0.1) -> DataFrame:
    """Compute uplift by proximity ring: community districts, same local authority, same county and elsewhere.

    Demand spillover raises nearby prices, so using those sales as controls understates the effect. A community district
    is assigned to each county and authority pair with at least ``min_share`` of its sales; rarer pairs count as noise.
    """
    located_sales = filter_community(sales).dropna(subset=["county", "district"])
    share = col("count") / F.sum("count").over(Window.partitionBy("postcode_district"))
    shares = (
        located_sales.groupBy("postcode_district", "county", "district")
        .count()
        .withColumn("share", share)
    )
    locations = checkpointed(
        shares.filter(col("share") >= min_share).select("county", "district").distinct()
    )
    counties = locations.select("county", lit(True).alias("same_county")).distinct()
    authorities = locations.withColumn("same_authority", lit(True))
    ring = (
        when(col("is_hk_community"), "community")
        .when(col("same_authority"), "same_authority")
        .when(col("same_county"), "same_county")
        .otherwise("elsewhere")
    )
    joined = join_lookup(
        join_lookup(sales, counties, ["county"], "left"),
        authorities,
        ["county", "district"],
        "left",
    )
    return price_uplift(joined.withColumn("ring", ring), ["ring"])


def _estimate_group_means(
    df: DataFrame, keys: Sequence[str], value: Column
) -> DataFrame:
    """Return a ``cell`` struct of count, mean and variance of the mean for each group with at least two rows."""
    n = count("*")
    cell = struct(
        n.alias("n"), avg(value).alias("mean"), (var_samp(value) / n).alias("variance")
    )
    return df.groupBy(*keys).agg(cell.alias("cell")).filter(col("cell.n") > 1)


def _effect_columns() -> list[Column]:
    return [
        col("cell.mean").alias("effect"),
        sqrt("cell.variance").alias("std_error"),
        (expm1("cell.mean") * 100).alias("effect_pct"),
    ]


def _subtract_reference(
    cells: DataFrame, is_reference: Column, within: Sequence[str]
) -> DataFrame:
    """Subtract the reference cell's mean from every other cell in its group, summing counts and variances."""
    difference = struct(
        expr("cell.n + yardstick.n AS n"),
        expr("cell.mean - yardstick.mean AS mean"),
        expr("cell.variance + yardstick.variance AS variance"),
    )
    return (
        cells.withColumn(
            "yardstick",
            value_where(is_reference, "cell").over(Window.partitionBy(*within)),
        )
        .filter(~is_reference & col("yardstick").isNotNull())
        .withColumn("cell", difference)
        .drop("yardstick")
    )
