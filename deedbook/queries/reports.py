"""Reports comparing price and volume changes in community districts with other districts, with robustness checks."""

from pyspark.sql import DataFrame, SparkSession

from deedbook.analysis import (
    breakdowns,
    controls,
    repeat_sales,
    sensitivity,
    timeseries,
    uplift,
)
from deedbook.operators.cleaning import clean_sales
from deedbook.quality.addresses import resolve_addresses, with_resolved_homes
from deedbook.queries.inputs import load_sales_with_period, load_enriched_sales
from deedbook.sources.areas import flatten_areas
from deedbook.sources.dataset import Dataset


def excess_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each community district's uplift with the national uplift and measure how unusual the gap is."""
    return uplift.excess_uplift(load_enriched_sales(spark, data_dir))


def volume_rate_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each district's change in sales per day, which adjusts for unequal period lengths."""
    return uplift.volume_rate_change(load_enriched_sales(spark, data_dir))


def uplift_by_property_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tier's uplift by property type, new-build status and tenure."""
    return uplift.uplift_by_property_type(load_enriched_sales(spark, data_dir))


def mix_adjusted_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute district uplift with the baseline mix of property types held fixed."""
    return uplift.mix_adjusted_uplift(load_enriched_sales(spark, data_dir))


def decile_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tier's uplift at every price decile."""
    return uplift.decile_uplift(load_enriched_sales(spark, data_dir))


def period_flag_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate prices and volumes per tier for each of the four overlapping policy flags."""
    return breakdowns.period_flag_stats(load_enriched_sales(spark, data_dir))


def period_step_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each district's median price in all five periods, with period-over-period changes."""
    return breakdowns.period_step_changes(load_enriched_sales(spark, data_dir))


def window_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute district prices, volumes and premiums for each study window."""
    return breakdowns.window_price_stats(
        load_enriched_sales(spark, data_dir), Dataset(spark, data_dir).windows()
    )


def geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up prices and volumes per period at national, county, local authority and district level."""
    return breakdowns.geography_rollup(load_sales_with_period(spark, data_dir))


def stamp_duty_bunching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the bunching of sales just below each stamp duty threshold, per period."""
    return breakdowns.threshold_bunching(load_sales_with_period(spark, data_dir))


def monthly_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median price, premium and share of sales per tier and month."""
    return timeseries.monthly_premium(load_enriched_sales(spark, data_dir))


def rolling_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each district's exact median price over a trailing twelve-month window."""
    return timeseries.rolling_median(load_sales_with_period(spark, data_dir))


def monthly_series_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-free monthly series per district, with forward-filled prices and year-on-year change."""
    return timeseries.monthly_series_filled(load_sales_with_period(spark, data_dir))


def district_policy_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each district's relative prices and volumes with the BNO period."""
    return timeseries.district_policy_correlation(load_enriched_sales(spark, data_dir))


def repeat_sale_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each sale with the previous sale of the same home."""
    return repeat_sales.repeat_sale_pairs(load_sales_with_period(spark, data_dir))


def resolved_repeat_sale_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair repeat sales after address resolution, so that spelling variants of an address still match."""
    history = Dataset(spark, data_dir).history()
    return repeat_sales.resolved_sale_pairs(
        clean_sales(with_resolved_homes(history, resolve_addresses(history)))
    )


def repeat_sale_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute district uplift using only homes that sold in both compared periods."""
    return repeat_sales.repeat_sale_uplift(load_enriched_sales(spark, data_dir))


def county_peer_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each community district with non-community sales in the same county."""
    return controls.county_peer_premium(load_enriched_sales(spark, data_dir))


def matched_control_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each community district with the five control districts closest in baseline price."""
    return controls.matched_control_districts(load_enriched_sales(spark, data_dir))


def difference_in_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each tier's price change since the baseline relative to control districts, with a standard error."""
    return controls.difference_in_differences(load_enriched_sales(spark, data_dir))


def district_level_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each tier's excess growth from district-level observations, for a more reliable standard error."""
    return controls.district_level_effect(load_enriched_sales(spark, data_dir))


def event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tier's quarterly price gap to control districts, to check whether it predates the schemes."""
    return controls.event_study(load_enriched_sales(spark, data_dir))


def spillover_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute uplift for the community, the rest of its local authorities, the rest of its counties and elsewhere."""
    return controls.spillover_uplift(load_enriched_sales(spark, data_dir))


def confounder_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tier's uplift, excluding one tax, credit or policy window at a time."""
    return sensitivity.confounder_sensitivity(
        load_enriched_sales(spark, data_dir), Dataset(spark, data_dir).windows()
    )


def area_list_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tier's uplift under every proposed area list."""
    proposed_areas = flatten_areas(Dataset(spark, data_dir).area_documents())
    return sensitivity.area_list_sensitivity(
        load_sales_with_period(spark, data_dir), proposed_areas
    )
