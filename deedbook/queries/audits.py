"""Data quality queries for validating a load or an area list before use."""

from pyspark.sql import DataFrame, SparkSession

from deedbook.plans.bronze import quarantine_lines
from deedbook.quality import addresses, geography, prices, records
from deedbook.queries.inputs import load_sales_with_period
from deedbook.sources.dataset import Dataset
from deedbook.sources.scratch import new_workspace


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records dropped by each cleaning rule to reconcile bronze with silver."""
    return records.cleaning_funnel(Dataset(spark, data_dir).history())


def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every landed CSV line that fails cleaning, with its source file and rejection reason."""
    return quarantine_lines(
        Dataset(spark, data_dir).landed_lines(), new_workspace(spark)
    ).read()


def bronze_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column: null, blank and distinct counts, maximum length and mode."""
    return records.profile_columns(Dataset(spark, data_dir).history())


def duplicate_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales registered under multiple transaction ids, which deduplication by id misses."""
    return records.find_duplicate_registrations(load_sales_with_period(spark, data_dir))


def postcode_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find malformed postcodes that map to the wrong district, with a repaired value where possible."""
    return records.find_malformed_postcodes(Dataset(spark, data_dir).history())


def address_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each raw address to a single home, allowing for abbreviations and typos."""
    return addresses.resolve_addresses(Dataset(spark, data_dir).history())


def district_county_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find districts that span multiple counties, and the district-county pairs that the uplift table drops."""
    return geography.district_county_conflicts(load_sales_with_period(spark, data_dir))


def area_config_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find errors in the proposed area lists that would break or distort tier assignment."""
    return geography.validate_area_documents(Dataset(spark, data_dir).area_documents())


def area_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each listed district has sales and whether they match the listed county."""
    return geography.area_coverage(
        load_sales_with_period(spark, data_dir), Dataset(spark, data_dir).areas()
    )


def local_price_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales whose price differs from their district's yearly median by more than a factor of five."""
    return prices.find_local_anomalies(load_sales_with_period(spark, data_dir))


def iterative_outlier_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute robust district prices by iteratively clipping outliers until none remain."""
    return prices.clipped_district_prices(load_sales_with_period(spark, data_dir))
