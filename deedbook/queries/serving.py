"""Serving queries for dashboard panels and exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from deedbook import periods, schemas
from deedbook.analysis import dashboard
from deedbook.operators import gold
from deedbook.operators.enrichment import (
    HIGH,
    MEDIUM,
    NO_TIER,
    filter_periods,
    filter_tiers,
)
from deedbook.operators.records import union_by_name
from deedbook.plans import gold as gold_jobs
from deedbook.plans.dashboard import build_dashboard_panels, union_panels
from deedbook.queries.inputs import load_enriched_sales
from deedbook.sources.areas import flatten_areas
from deedbook.sources.dataset import Dataset
from deedbook.sources.exports import read_export
from deedbook.sources.lake import Lake
from deedbook.sources.scratch import checkpointed, new_workspace

# Two example dashboard filter selections, as (periods, tiers).
_SELECTIONS = {
    "default": (periods.COMPARED_PERIODS, (HIGH, MEDIUM)),
    "other": (
        (periods.LOTR_ONLY, periods.OVERLAP, periods.POST_WAVE),
        (MEDIUM, NO_TIER),
    ),
}


def dashboard_from_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the gold tables once and build every panel from them for two sets of period and tier filters."""
    gold_dir = new_workspace(spark)
    areas = Dataset(spark, data_dir).areas()
    gold_jobs.build_gold(load_enriched_sales(spark, data_dir), gold_dir)
    return union_by_name(
        union_panels(build_dashboard_panels(gold_dir, areas, *filters)).select(
            lit(name).alias("selection"), "*"
        )
        for name, filters in _SELECTIONS.items()
    )


def price_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly median prices for the first six high-tier districts."""
    high_tier_sales = filter_tiers(load_enriched_sales(spark, data_dir), [HIGH])
    return dashboard.price_timeline(
        checkpointed(gold.price_monthly_timeseries(high_tier_sales))
    )


def top_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 districts by median price uplift from the baseline to the BNO-only period."""
    return dashboard.top_uplift(
        gold.uplift_summary(load_enriched_sales(spark, data_dir))
    )


def uplift_with_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each community district's uplift with its area's town and coordinates, for the map."""
    uplift = gold.uplift_summary(filter_tiers(load_enriched_sales(spark, data_dir)))
    return dashboard.uplift_with_coordinates(uplift, Dataset(spark, data_dir).areas())


def premium_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return community and national medians and the premium for the two compared periods, with display labels."""
    return dashboard.premium_table(
        gold.hk_vs_national_comparison(
            filter_periods(load_enriched_sales(spark, data_dir))
        )
    )


def area_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return map markers for the community areas: coordinates, label, description and colour."""
    return dashboard.area_labels(Dataset(spark, data_dir).areas())


def tier_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listed districts and the districts with sales for each community tier."""
    return dashboard.tier_districts(
        load_enriched_sales(spark, data_dir), Dataset(spark, data_dir).areas()
    )


def read_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per area from every proposed area list that can be parsed."""
    return flatten_areas(Dataset(spark, data_dir).area_documents())


def export_gold_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the four gold tables as CSV and read back the monthly export."""
    lake = Lake(new_workspace(spark))
    gold_jobs.build_gold(load_enriched_sales(spark, data_dir), lake.gold)
    paths = gold_jobs.export_gold(spark, lake.gold, lake.exports)
    return read_export(
        spark, paths[schemas.MONTHLY_TABLE], schemas.GOLD[schemas.MONTHLY_TABLE]
    )


def gold_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build only the period and monthly tables, then report which gold tables contain data."""
    gold_dir = new_workspace(spark)
    gold_jobs.build_gold(
        load_enriched_sales(spark, data_dir),
        gold_dir,
        [schemas.PERIOD_TABLE, schemas.MONTHLY_TABLE],
    )
    return gold_jobs.gold_availability(spark, gold_dir)
