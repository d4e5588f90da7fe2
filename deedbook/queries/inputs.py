"""Shared query helpers for loading sales and setting up lake directories."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from deedbook.operators.cleaning import clean_sales
from deedbook.operators.enrichment import enrich, label_period
from deedbook.sources.dataset import Dataset
from deedbook.sources.lake import Lake
from deedbook.sources.landing import restore_landing
from deedbook.sources.scratch import new_workspace


def load_sales_with_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load cleaned historical sales with their period, for queries that don't need the tier."""
    return label_period(clean_sales(Dataset(spark, data_dir).history()))


def load_enriched_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load cleaned historical sales with their period and tier."""
    dataset = Dataset(spark, data_dir)
    return enrich(clean_sales(dataset.history()), dataset.areas())


def restore_lake(spark: SparkSession, data_dir: str, subdirs: Sequence[str]) -> Lake:
    """Create a lake and restore the archived CSV files for the given landing subdirectories."""
    lake = Lake(new_workspace(spark))
    restore_landing(Dataset(spark, data_dir).landed_lines(), lake.landing, subdirs)
    return lake
