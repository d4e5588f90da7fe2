"""Forecasts of each district's monthly median price."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, count, explode, lit, sequence

from deedbook.analysis.timeseries import with_month
from deedbook.functions.dates import months_apart, year_month
from deedbook.functions.figures import clamp
from deedbook.models import trends
from deedbook.operators.prices import district_and_national_medians


def forecast_district_prices(
    sales: DataFrame, first_month: date, horizon: int = 12, min_months: int = 12
) -> DataFrame:
    """Forecast ``horizon`` months from ``first_month`` using only earlier sales, and join the actual medians.

    A forecast is the trend of the national median times the trend of the district's ratio to it. Both average
    over many months, whereas a district's latest median is based on only a few sales. Districts need sales in
    at least ``min_months`` earlier months.
    """
    if first_month.day != 1:
        raise ValueError(
            f"a forecast starts on the first day of a month, not on {first_month}"
        )
    monthly = district_and_national_medians(with_month(sales), "month")
    time = (months_apart(lit(first_month), "month") + 1) / 12
    history = monthly.filter(col("month") < first_month).withColumn("time", time)

    national_points = history.selectExpr(
        "time", "ln(national_median_price) AS value", "national_sale_count AS n"
    )
    national_trend = trends.fit_recent_trend(
        national_points.distinct(), [], trends.NATIONAL_HALF_LIFE_YEARS
    ).first()
    ratios = history.selectExpr(
        "*", "ln(median_price / national_median_price) AS value", "sale_count AS n"
    )
    district_trends = trends.fit_recent_trend(
        _clip_outlier_months(ratios),
        ["postcode_district", "months"],
        trends.LOCAL_HALF_LIFE_YEARS,
    )

    log_price = trends.extrapolate_trend(
        col("level") + national_trend.level, col("slope") + national_trend.slope, time
    )
    month_offset = explode(sequence(lit(0), lit(horizon - 1)))
    return (
        district_trends.filter(col("months") >= min_months)
        .withColumn("ahead", month_offset)
        .withColumn("month", add_months(lit(first_month), col("ahead")))
        .join(monthly, ["postcode_district", "month"], "left")
        .select(
            "postcode_district",
            year_month("month").alias("year_month"),
            trends.to_pounds(log_price).alias("forecast_price"),
            col("median_price").alias("actual_median_price"),
        )
    )


def _clip_outlier_months(points: DataFrame, max_deviation: float = 0.7) -> DataFrame:
    """Clip monthly log ratios far from the district's median; such months often have one sale at a nominal price.

    Also adds the district's month count as ``months``.
    """
    district_window = Window.partitionBy("postcode_district")
    median = F.median("value").over(district_window)
    clipped = median + clamp(col("value") - median, max_deviation)
    return points.withColumns(
        {"value": clipped, "months": count("*").over(district_window)}
    )
