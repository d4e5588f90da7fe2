"""Monthly time series per tier and per district."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    explode,
    expr,
    lag,
    lead,
    lit,
    sequence,
    try_divide,
    when,
)

from deedbook.functions.dates import month_number, month_start, months_apart, year_month
from deedbook.functions.figures import correlation, growth_pct
from deedbook.operators.prices import (
    district_and_national_medians,
    median_price,
    regrouped_median_price,
    tier_and_national_medians,
)
from deedbook.operators.quantiles import count_values
from deedbook.periods import DEFAULT_CALENDAR, PolicyCalendar
from deedbook.sources.scratch import checkpointed

_DISTRICT_MONTH_KEYS = ["postcode_district", "month"]


def with_month(sales: DataFrame) -> DataFrame:
    """Add the first day of the month of sale as ``month``."""
    return sales.withColumn("month", month_start("transfer_date"))


def monthly_premium(sales: DataFrame) -> DataFrame:
    """Compute each tier's monthly median price, premium over the national median and share of all sales."""
    return tier_and_national_medians(with_month(sales), "month").select(
        year_month("month").alias("year_month"),
        "hk_concentration",
        "median_price",
        "national_median_price",
        growth_pct("median_price", "national_median_price").alias("premium_pct"),
        "sale_count",
        try_divide("sale_count", "national_sale_count").alias("volume_share"),
    )


def rolling_median(sales: DataFrame, months: int = 12) -> DataFrame:
    """Compute the exact median price over the trailing ``months`` for each district and month with sales.

    Pre-aggregated price counts, rather than individual sales, are exploded into every window that includes them.
    """

    def explode_to_windows(counts: DataFrame) -> DataFrame:
        return counts.withColumn(
            "month", explode(sequence("month", col("month") + (months - 1)))
        )

    sales_with_month = sales.withColumn("month", month_number("transfer_date"))
    counts = checkpointed(count_values(sales_with_month, _DISTRICT_MONTH_KEYS, "price"))
    medians = regrouped_median_price(counts, _DISTRICT_MONTH_KEYS, explode_to_windows)

    trailing_window = (
        Window.partitionBy("postcode_district")
        .orderBy("month")
        .rangeBetween(1 - months, 0)
    )
    active_months = count("*").over(trailing_window).cast("int")
    months_with_sales = (
        counts.select(*_DISTRICT_MONTH_KEYS)
        .distinct()
        .withColumn("active_months", active_months)
    )
    return medians.join(months_with_sales, _DISTRICT_MONTH_KEYS).select(
        "postcode_district",
        year_month(expr("make_date(month DIV 12, month % 12 + 1, 1)")).alias(
            "year_month"
        ),
        col("median_price").alias("rolling_median_price"),
        col("sale_count").alias("rolling_sale_count"),
        "active_months",
    )


def monthly_series_filled(sales: DataFrame) -> DataFrame:
    """Return gap-filled monthly medians per district, with a forward-filled price and year-over-year change."""
    district_window = Window.partitionBy("postcode_district").orderBy("month")
    months_to_next = coalesce(
        months_apart("month", lead("month").over(district_window)), lit(1)
    )
    has_sales = col("ahead") == 0
    gap_filled = (
        median_price(with_month(sales), _DISTRICT_MONTH_KEYS)
        .withColumn("until_next", months_to_next)
        .withColumn("ahead", explode(sequence(lit(0), col("until_next") - 1)))
        .select(
            "postcode_district",
            add_months("month", col("ahead")).alias("month"),
            when(has_sales, col("sale_count")).otherwise(0).alias("sale_count"),
            when(has_sales, col("median_price")).alias("median_price"),
            col("median_price").alias("filled_price"),
        )
    )
    return (
        gap_filled.withColumn(
            "yoy_pct",
            growth_pct("median_price", lag("median_price", 12).over(district_window)),
        )
        .withColumn("month", year_month("month"))
        .withColumnRenamed("month", "year_month")
    )


def district_policy_correlation(
    sales: DataFrame, min_months: int = 12, calendar: PolicyCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Correlate each district's price and volume, relative to national figures, with a BNO scheme indicator.

    Each month with sales up to the scheme's end is one observation, flagged if the scheme was open on its first day.
    """
    sales_through_bno = with_month(
        sales.filter(col("transfer_date") <= calendar.bno_last)
    )
    observations = district_and_national_medians(
        sales_through_bno, "month"
    ).withColumns(
        {
            "is_open": (col("month") >= calendar.bno_first).cast("double"),
            "relative_price": try_divide("median_price", "national_median_price"),
            "volume_share": try_divide("sale_count", "national_sale_count"),
        }
    )
    return (
        observations.groupBy("postcode_district", "hk_concentration")
        .agg(
            count("*").cast("int").alias("month_count"),
            correlation("is_open", "relative_price").alias("price_correlation"),
            correlation("is_open", "volume_share").alias("volume_correlation"),
        )
        .filter(col("month_count") >= min_months)
    )
