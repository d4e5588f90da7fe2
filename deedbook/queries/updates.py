"""Queries that merge monthly batches into the history and report the resulting changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from deedbook import schemas
from deedbook.analysis import registration, sensitivity
from deedbook.operators import records
from deedbook.operators.cleaning import clean_sales
from deedbook.plans.compaction import compact_silver
from deedbook.plans.live_gold import LiveGoldTable
from deedbook.plans.register import Register
from deedbook.plans.silver import append_batches, upsert_silver
from deedbook.plans.versions import store_versions
from deedbook.quality import batches
from deedbook.sources.dataset import Dataset
from deedbook.sources.lake import Lake, read_silver, write_silver
from deedbook.sources.scratch import new_workspace


def dedupe_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw records by transaction id and include the original record count for each id."""
    return records.dedupe_transactions(Dataset(spark, data_dir).history())


def merge_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the register table from the history and merge the monthly inserts and deletes into it."""
    dataset = Dataset(spark, data_dir)
    register = Register(spark, new_workspace(spark)).open(dataset.history())
    register.merge_batches(dataset.updates())
    return register.read()


def merge_with_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the register table, also applying the registry's change records."""
    dataset = Dataset(spark, data_dir)
    register = Register(spark, new_workspace(spark), records.WITH_CORRECTIONS).open(
        dataset.history()
    )
    register.merge_batches(dataset.updates())
    return register.read()


def silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver from the history and upsert the monthly batches into it."""
    dataset = Dataset(spark, data_dir)
    return upsert_silver(
        dataset.history(), dataset.updates(), new_workspace(spark)
    ).read()


def silver_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver, append every monthly batch and compact the resulting small files."""
    dataset = Dataset(spark, data_dir)
    silver_dir = new_workspace(spark)
    write_silver(clean_sales(dataset.history()), silver_dir)
    append_batches(dataset.updates(), silver_dir)
    compact_silver(spark, silver_dir)
    return read_silver(spark, silver_dir)


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the period table without the latest batch, then refresh only the groups affected by that batch."""
    dataset = Dataset(spark, data_dir)
    lake = Lake(new_workspace(spark))
    updates = dataset.updates()
    is_latest = col("batch_date") == lit(updates.agg(F.max("batch_date")).first()[0])
    register = Register(spark, lake.register).open(
        dataset.history(), updates.filter(~is_latest)
    )
    gold = LiveGoldTable(
        register, dataset.areas(), lake.gold, schemas.PERIOD_TABLE
    ).open()
    gold.apply_batches(updates.filter(is_latest))
    return gold.table.read()


def sale_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every version of each sale with its effective date range (SCD Type 2)."""
    dataset = Dataset(spark, data_dir)
    return store_versions(
        dataset.history(), dataset.updates(), new_workspace(spark)
    ).read()


def batch_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inserts, replacements, deletes and no-op records per monthly batch."""
    dataset = Dataset(spark, data_dir)
    return batches.batch_change_summary(dataset.history(), dataset.updates())


def gold_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published monthly medians and counts revised by late-arriving, corrected or deleted sales."""
    dataset = Dataset(spark, data_dir)
    return batches.monthly_revisions(dataset.history(), dataset.updates())


def uplift_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tier's uplift as of every monthly batch to show how stable the estimate is."""
    dataset = Dataset(spark, data_dir)
    return sensitivity.uplift_vintages(
        dataset.history(), dataset.updates(), dataset.areas()
    )


def registration_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lag, in months, before new sales appear in the monthly files."""
    dataset = Dataset(spark, data_dir)
    return registration.registration_lag(dataset.history(), dataset.updates())


def late_registration_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate final sale counts for the last twelve months, which are still incomplete."""
    dataset = Dataset(spark, data_dir)
    return registration.late_registration_nowcast(
        dataset.history(), dataset.updates(), dataset.areas()
    )
