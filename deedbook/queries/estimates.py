"""Queries based on sketches, sampling and fitted models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from deedbook.analysis import estimates
from deedbook.models import forecast, indexes, markets, synthetic
from deedbook.models.valuation import ValuationModel
from deedbook.plans.register import HISTORY
from deedbook.plans.summaries import PriceSummaries
from deedbook.queries.inputs import load_sales_with_period, load_enriched_sales
from deedbook.sources.dataset import Dataset
from deedbook.sources.scratch import new_workspace

# Models are trained on sales before this date and evaluated on sales on or after it.
HOLDOUT_START = date(2025, 1, 1)


def price_quantile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 99.5th price percentile at three rank errors and report what each cap would remove."""
    return estimates.approximate_caps(load_sales_with_period(spark, data_dir))


def approx_period_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fast approximate price quartiles per district and period."""
    return estimates.approx_period_quartiles(load_sales_with_period(spark, data_dir))


def approx_distinct_homes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct homes sold per county and year, and overall."""
    return estimates.approx_distinct_homes(load_sales_with_period(spark, data_dir))


def price_summary_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a compact price summary per county and month, and estimate yearly medians from the summaries alone."""
    summaries = PriceSummaries(spark, new_workspace(spark))
    summaries.add(load_sales_with_period(spark, data_dir), HISTORY)
    return summaries.yearly_medians()


def stratified_sales_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible, weighted sample of 20 sales per district and period."""
    return estimates.stratified_sample(load_sales_with_period(spark, data_dir))


def uplift_bootstrap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each district's uplift."""
    return estimates.uplift_bootstrap_interval(load_sales_with_period(spark, data_dir))


def district_month_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a national monthly price index, controlling for district price levels."""
    return indexes.district_month_effects(load_sales_with_period(spark, data_dir))


def hedonic_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a price index per tier and period, controlling for district and property characteristics."""
    return indexes.hedonic_price_index(load_enriched_sales(spark, data_dir))


def repeat_sales_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a quarterly repeat-sales price index for each tier."""
    return indexes.repeat_sales_index(
        load_sales_with_period(spark, data_dir), Dataset(spark, data_dir).areas()
    )


def comoving_district_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group districts whose prices move together relative to the national trend."""
    return markets.comoving_district_groups(load_sales_with_period(spark, data_dir))


def district_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster districts into five segments with similar price trends across the policy periods."""
    return markets.district_segments(load_enriched_sales(spark, data_dir))


def synthetic_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a weighted combination of other districts to each community district's baseline prices."""
    return synthetic.synthetic_control(load_enriched_sales(spark, data_dir))


def synthetic_control_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median price gap between each community district and its synthetic control, per period."""
    sales = load_enriched_sales(spark, data_dir)
    return synthetic.synthetic_gaps(sales, synthetic.synthetic_control(sales))


def district_price_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each district's monthly median price for 2025 and return it with the actuals."""
    return forecast.forecast_district_prices(
        load_sales_with_period(spark, data_dir), HOLDOUT_START
    )


def price_valuation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a valuation model on sales before 2025, then score the holdout sales."""
    sales = load_sales_with_period(spark, data_dir)
    is_training = col("transfer_date") < HOLDOUT_START
    model = ValuationModel(spark, new_workspace(spark)).fit(sales.filter(is_training))
    sale_columns = [
        "transaction_id",
        "transfer_date",
        "postcode_district",
        "property_type",
        "price",
    ]
    return model.score(sales.filter(~is_training)).select(
        *sale_columns, "predicted_price"
    )
