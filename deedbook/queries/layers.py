"""Queries that build the medallion layers: landing to bronze, bronze to silver, silver to gold."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from deedbook import schemas
from deedbook.operators import gold, outliers
from deedbook.operators.enrichment import enrich, filter_tiers
from deedbook.periods import COMPARED_PERIODS
from deedbook.plans import bronze, refresh, silver
from deedbook.plans import gold as gold_jobs
from deedbook.queries.inputs import (
    load_sales_with_period,
    restore_lake,
    load_enriched_sales,
)
from deedbook.sources.areas import write_areas
from deedbook.sources.dataset import Dataset
from deedbook.sources.lake import (
    Lake,
    read_bronze_parts,
    read_gold,
    read_silver,
    write_bronze_parts,
    write_gold,
    write_silver,
)
from deedbook.sources.landing import HISTORICAL, MONTHLY
from deedbook.sources.scratch import new_workspace

BACKFILL_YEARS = range(2017, 2026)

_TRIMMED_COLUMNS = (
    "transaction_id",
    "price",
    "transfer_date",
    "postcode_district",
    "county",
    "price_cap",
)


def historical_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the bronze history from the yearly CSV files for 2017 to 2025."""
    lake = restore_lake(spark, data_dir, [HISTORICAL])
    return bronze.backfill_history(
        spark, lake.landing, lake.bronze_history, BACKFILL_YEARS
    ).read()


def union_bronze_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history and monthly updates as parts of one bronze directory, and read them as one table."""
    dataset = Dataset(spark, data_dir)
    bronze_dir = new_workspace(spark)
    write_bronze_parts(
        {"history": dataset.history(), "monthly": dataset.updates()}, bronze_dir
    )
    return read_bronze_parts(spark, bronze_dir)


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job over the historical CSV files."""
    lake = restore_lake(spark, data_dir, [HISTORICAL])
    silver.bronze_to_silver(spark, lake.landing, lake.silver)
    return read_silver(spark, lake.silver)


def bronze_to_silver_deduped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job, deduplicating by transaction id and trimming at the exact 99.5th price percentile."""
    path = new_workspace(spark)
    silver.build_silver(
        Dataset(spark, data_dir).history(),
        path,
        silver.SilverOptions(deduplicate=True, rank_error=0),
    )
    return read_silver(spark, path)


def enrich_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned sales with their district, period flags, period and community tier."""
    return load_enriched_sales(spark, data_dir).select(*schemas.ENRICHED.names)


def trim_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop sales above the exact national 99.5th price percentile."""
    return outliers.trim_outliers(load_sales_with_period(spark, data_dir)).select(
        *_TRIMMED_COLUMNS
    )


def trim_outliers_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop sales above their county's exact 99.5th price percentile."""
    return outliers.trim_outliers_by(
        load_sales_with_period(spark, data_dir), ["county"]
    ).select(*_TRIMMED_COLUMNS)


def silver_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read community sales for the two compared periods from silver, pruning the other year partitions."""
    path = new_workspace(spark)
    write_silver(load_sales_with_period(spark, data_dir), path)
    sales = filter_tiers(
        enrich(
            read_silver(spark, path, COMPARED_PERIODS), Dataset(spark, data_dir).areas()
        )
    )
    sale_columns = [
        "transaction_id",
        "price",
        "transfer_date",
        "postcode_district",
        "property_type",
        "county",
    ]
    return sales.select(
        *sale_columns, col("year").cast("int"), "period", "hk_concentration"
    )


def price_by_postcode_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold table of median price, volume and mean price per district, county and period."""
    return _round_trip_gold(
        gold.price_by_postcode_period(load_enriched_sales(spark, data_dir)),
        schemas.PERIOD_TABLE,
    )


def price_monthly_timeseries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold table of monthly median price and sale count per district and county."""
    return _round_trip_gold(
        gold.price_monthly_timeseries(load_enriched_sales(spark, data_dir)),
        schemas.MONTHLY_TABLE,
    )


def uplift_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold table of median price and volume changes from the baseline to the BNO-only period."""
    return _round_trip_gold(
        gold.uplift_summary(load_enriched_sales(spark, data_dir)), schemas.UPLIFT_TABLE
    )


def hk_vs_national_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold table of each community tier's premium over the national median, per period."""
    return _round_trip_gold(
        gold.hk_vs_national_comparison(load_enriched_sales(spark, data_dir)),
        schemas.COMPARISON_TABLE,
    )


def national_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the national median price and sale count per period, including periods without community sales."""
    return gold.national_median(load_sales_with_period(spark, data_dir))


def community_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median price and sale count per community tier and period."""
    return gold.community_median(load_enriched_sales(spark, data_dir))


def silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the aggregation job over the silver table and return the control totals of the four gold tables."""
    lake = Lake(new_workspace(spark))
    write_silver(load_sales_with_period(spark, data_dir), lake.silver)
    write_areas(Dataset(spark, data_dir).areas(), lake.areas)
    gold_jobs.silver_to_gold(spark, lake.silver, lake.areas, lake.gold)
    return gold_jobs.control_totals(spark, lake.gold)


def full_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver and gold from the historical CSV files and return the uplift table."""
    lake = restore_lake(spark, data_dir, [HISTORICAL])
    write_areas(Dataset(spark, data_dir).areas(), lake.areas)
    refresh.full_rebuild(spark, lake.root)
    return read_gold(spark, lake.gold, schemas.UPLIFT_TABLE)


def monthly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the monthly CSV files, merge them into the history, refresh all tables and return the monthly table."""
    lake = restore_lake(spark, data_dir, [HISTORICAL, MONTHLY])
    write_areas(Dataset(spark, data_dir).areas(), lake.areas)
    refresh.monthly_refresh(spark, lake.root)
    return read_gold(spark, lake.gold, schemas.MONTHLY_TABLE)


def _round_trip_gold(df: DataFrame, name: str) -> DataFrame:
    gold_dir = new_workspace(df.sparkSession)
    write_gold(df, gold_dir, name)
    return read_gold(df.sparkSession, gold_dir, name)
