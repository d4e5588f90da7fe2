"""Detailed analyses of the uplift from the baseline to the BNO-only period. Percentages are not rounded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide, when

from deedbook.functions.figures import growth_pct, value_where
from deedbook.operators.enrichment import NO_TIER, filter_periods, filter_tiers
from deedbook.operators.joins import join_lookup
from deedbook.operators.prices import (
    COMPARED_PERIODS_BY_PREFIX,
    price_uplift,
    price_uplift_by_level,
    pivot_periods,
)
from deedbook.operators.quantiles import (
    count_values,
    quantiles,
    rank_values,
    relative_bands,
)
from deedbook.periods import DEFAULT_CALENDAR, PolicyCalendar
from deedbook.sources.scratch import checkpointed

DISTRICT_KEYS = ("postcode_district", "hk_concentration")


def excess_uplift(sales: DataFrame) -> DataFrame:
    """Return each community district's uplift minus the national uplift, and its percent rank among untiered districts."""
    uplifts = price_uplift_by_level(sales, {"district": DISTRICT_KEYS, "nation": []})
    uplifts = checkpointed(
        uplifts.select("level", *DISTRICT_KEYS, "price_uplift_pct").dropna(
            subset="price_uplift_pct"
        )
    )
    national = (
        uplifts.filter(col("level") == "nation").select("price_uplift_pct").scalar()
    )
    districts = uplifts.filter(col("level") == "district")

    is_untiered = (col("hk_concentration") == NO_TIER).cast("int")
    untiered_counts = count_values(
        districts, [], "price_uplift_pct", weight=is_untiered
    )
    ranks = rank_values(untiered_counts, [], "price_uplift_pct", bands=relative_bands)
    return join_lookup(ranks, filter_tiers(districts), ["price_uplift_pct"]).select(
        *DISTRICT_KEYS,
        "price_uplift_pct",
        national.alias("national_uplift_pct"),
        (col("price_uplift_pct") - national).alias("excess_points"),
        try_divide("below", "size").alias("share_of_others_below"),
    )


def volume_rate_change(
    sales: DataFrame, calendar: PolicyCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return the percent change in sales per day for each district and nationally. A constant rate gives zero."""
    transactions = filter_periods(sales).filter(col("transaction_id").isNotNull())
    counts = transactions.groupBy(*DISTRICT_KEYS).agg(
        *(
            count_if(col("period") == period).alias(prefix)
            for prefix, period in COMPARED_PERIODS_BY_PREFIX.items()
        )
    )
    days = {
        prefix: calendar.periods[period].days
        for prefix, period in COMPARED_PERIODS_BY_PREFIX.items()
    }
    national = counts.agg(
        growth_pct(F.sum("bno") / days["bno"], F.sum("baseline") / days["baseline"])
    )
    rates = counts.select(
        *DISTRICT_KEYS,
        *(
            (col(prefix) / days[prefix]).alias(f"{prefix}_per_day")
            for prefix in COMPARED_PERIODS_BY_PREFIX
        ),
    )
    return rates.withColumns(
        {
            "rate_change_pct": growth_pct("bno_per_day", "baseline_per_day"),
            "national_rate_change_pct": national.scalar(),
        }
    )


def uplift_by_property_type(sales: DataFrame) -> DataFrame:
    """Return each tier's uplift by property type, new-build status and tenure."""
    group_keys = ["hk_concentration", "property_type", "old_new", "duration"]
    metric_cols = [
        f"{prefix}_{metric}"
        for prefix in COMPARED_PERIODS_BY_PREFIX
        for metric in ("sale_count", "median_price")
    ]
    return price_uplift(sales, group_keys).select(
        *group_keys, *metric_cols, "price_uplift_pct"
    )


def mix_adjusted_uplift(sales: DataFrame) -> DataFrame:
    """Return each district's raw uplift and its uplift at the baseline property type mix (a Laspeyres index).

    The index only includes property types with sales in both periods.
    """
    uplifts = price_uplift_by_level(
        sales, {"cell": [*DISTRICT_KEYS, "property_type"], "district": DISTRICT_KEYS}
    )
    weight = when(col("level") == "cell", col("baseline_sale_count"))
    weighted_sums = {
        prefix: F.sum(weight * col(f"{prefix}_median_price"))
        for prefix in COMPARED_PERIODS_BY_PREFIX
    }
    return (
        uplifts.dropna(subset="price_uplift_pct")
        .groupBy(*DISTRICT_KEYS)
        .agg(
            count(weight).cast("int").alias("cell_count"),
            growth_pct(weighted_sums["bno"], weighted_sums["baseline"]).alias(
                "adjusted_uplift_pct"
            ),
            value_where(col("level") == "district", "price_uplift_pct").alias(
                "raw_uplift_pct"
            ),
        )
        .filter(col("cell_count") > 0)
    )


def decile_uplift(sales: DataFrame) -> DataFrame:
    """Return each tier's uplift at the nine price deciles, to compare growth across the price distribution."""
    group_keys = ["hk_concentration", "period"]
    counts = count_values(filter_periods(sales), group_keys, "price")
    deciles = quantiles(
        counts, group_keys, "price", [decile / 10 for decile in range(1, 10)]
    )
    numbered = deciles.withColumn("decile", (col("fraction") * 10).cast("int"))
    pivoted = pivot_periods(
        numbered, ["hk_concentration", "decile"], ["price"]
    ).dropna()
    return pivoted.withColumn(
        "price_uplift_pct", growth_pct("bno_price", "baseline_price")
    )
