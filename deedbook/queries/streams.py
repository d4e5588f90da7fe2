"""Streaming queries that run until all available monthly batches have been processed."""

from pyspark.sql import DataFrame, SparkSession

from deedbook import schemas
from deedbook.plans.live_gold import LiveGoldTable
from deedbook.plans.register import Register
from deedbook.queries.inputs import restore_lake
from deedbook.sources.dataset import Dataset
from deedbook.sources.lake import Lake
from deedbook.sources.landing import MONTHLY
from deedbook.sources.scratch import new_workspace
from deedbook.streaming import ingest, monitors, upserts


def monthly_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each landed monthly CSV file to bronze exactly once, tagged with its arrival month."""
    lake = restore_lake(spark, data_dir, [MONTHLY])
    return ingest.ingest_monthly(spark, lake.landing, lake.bronze_monthly).read()


def stream_silver_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and enrich incoming monthly records and append them to a table partitioned by year."""
    dataset = Dataset(spark, data_dir)
    return ingest.append_silver(
        dataset.update_stream(), dataset.areas(), new_workspace(spark)
    ).read()


def stream_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate incoming records, regardless of how often or how late they are redelivered."""
    table = ingest.append_deduplicated(
        Dataset(spark, data_dir).update_stream(), new_workspace(spark)
    )
    return table.read().select(*schemas.RECORD.names)


def stream_register_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a stream of inserts and deletes, which may arrive out of order, into the register table."""
    dataset = Dataset(spark, data_dir)
    register = Register(spark, new_workspace(spark)).open(dataset.history())
    upserts.upsert_register(dataset.update_stream(), register)
    return register.read()


def stream_monthly_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain exact medians in the monthly gold table as sales are inserted, updated and deleted."""
    dataset = Dataset(spark, data_dir)
    lake = Lake(new_workspace(spark))
    register = Register(spark, lake.register).open(dataset.history())
    gold = LiveGoldTable(
        register, dataset.areas(), lake.gold, schemas.MONTHLY_TABLE
    ).open()
    upserts.upsert_gold(dataset.update_stream(), gold)
    return gold.table.read()


def stream_monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the running count and total value of newly published sales per district and sale month."""
    totals = monitors.monthly_volume(Dataset(spark, data_dir).update_stream())
    return monitors.write_running_totals(totals, new_workspace(spark)).read_or_empty()


def stream_batch_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running counts of valid records and of rejected records by reason, per monthly batch."""
    totals = monitors.batch_quality(Dataset(spark, data_dir).update_stream())
    return monitors.write_running_totals(totals, new_workspace(spark)).read_or_empty()
