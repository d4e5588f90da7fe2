"""Like-for-like price growth from repeat sales of the same home."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    expr,
    lag,
    struct,
    unix_date,
    when,
)

from deedbook.functions.figures import growth_pct, value_where
from deedbook.functions.postcodes import postcode_district
from deedbook.operators.enrichment import filter_periods
from deedbook.operators.homes import HOME_KEY, identify_homes
from deedbook.operators.quantiles import count_values, medians, relative_bands
from deedbook.periods import BASELINE, BNO_ONLY


def repeat_sale_pairs(sales: DataFrame) -> DataFrame:
    """Pair each sale with the previous sale of the same home. Input sales do not need a tier column.

    Same-day sales of a home are deduplicated, keeping the highest price. This limits each window partition
    to one row per day, however often the address is recorded.
    """
    daily_sales = (
        identify_homes(sales)
        .groupBy(*HOME_KEY, "transfer_date")
        .agg(F.max("price").alias("price"))
    )
    return _successive_sales(
        daily_sales.withColumn("postcode_district", postcode_district("postcode")),
        HOME_KEY,
    )


def resolved_sale_pairs(sales: DataFrame) -> DataFrame:
    """Build ``repeat_sale_pairs`` keyed by ``home_id``, from clean sales processed by ``with_resolved_homes``.

    The output uses the canonical address. A home identified by street has no postcode, so its district falls back to
    the one recorded on the later sale.
    """
    district = coalesce(postcode_district("home_postcode"), "postcode_district")
    daily_sales = (
        sales.dropna(subset="home_id")
        .groupBy(
            "home_id",
            *(col(f"home_{key}").alias(key) for key in HOME_KEY),
            "transfer_date",
        )
        .agg(F.max("price").alias("price"), F.max(district).alias("postcode_district"))
    )
    return _successive_sales(daily_sales, ["home_id", *HOME_KEY])


def _successive_sales(daily_sales: DataFrame, home_keys: Sequence[str]) -> DataFrame:
    home_window = Window.partitionBy(*home_keys).orderBy("transfer_date")
    pairs = daily_sales.select(
        *home_keys,
        "postcode_district",
        lag("transfer_date").over(home_window).alias("first_date"),
        lag("price").over(home_window).alias("first_price"),
        col("transfer_date").alias("second_date"),
        col("price").alias("second_price"),
    )
    return pairs.filter(col("first_date").isNotNull()).withColumns(
        {
            "holding_days": datediff("second_date", "first_date"),
            "gain_pct": growth_pct("second_price", "first_price"),
        }
    )


def repeat_sale_uplift(sales: DataFrame) -> DataFrame:
    """Compute median gain and holding time per district, from each home's last baseline to first BNO-only sale."""
    district_keys = ["postcode_district", "hk_concentration"]
    day = unix_date("transfer_date")
    period = col("period")
    home_metrics = (
        identify_homes(filter_periods(sales))
        .groupBy(*district_keys, *HOME_KEY)
        .agg(
            F.max(when(period == BASELINE, struct(day.alias("day"), "price"))).alias(
                "before"
            ),
            F.max(
                when(period == BNO_ONLY, struct((-day).alias("earliness"), "price"))
            ).alias("after"),
        )
        .filter(col("before").isNotNull() & col("after").isNotNull())
        .select(
            *district_keys,
            growth_pct("after.price", "before.price").alias("gain_pct"),
            expr("double(-after.earliness - before.day)").alias("holding_days"),
        )
    )
    measures = ["gain_pct", "holding_days"]
    group_keys = [*district_keys, "measure"]
    counts = count_values(
        home_metrics.unpivot(district_keys, measures, "measure", "value"),
        group_keys,
        "value",
    )
    return (
        medians(counts, group_keys, "value", bands=relative_bands)
        .groupBy(*district_keys)
        .agg(
            F.max("size").alias("home_count"),
            *(
                value_where(col("measure") == name, "median").alias(f"median_{name}")
                for name in measures
            ),
        )
    )
