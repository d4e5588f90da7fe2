"""End-to-end pipelines for a single lake. Stages run in order, and the first failure aborts the run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from deedbook.operators import records
from deedbook.plans.gold import silver_to_gold
from deedbook.plans.register import Register
from deedbook.plans.silver import SilverOptions, bronze_to_silver, build_silver
from deedbook.plans.versions import store_versions
from deedbook.sources import scratch
from deedbook.sources.lake import Lake
from deedbook.sources.landing import HISTORICAL, read_bronze
from deedbook.sources.tables import Table
from deedbook.streaming.ingest import ingest_monthly

EXACT_CAP = SilverOptions(rank_error=0.0)


def full_rebuild(
    spark: SparkSession, root: str, options: SilverOptions = SilverOptions()
) -> dict[str, int]:
    """Rebuild silver and gold from the historical files only.

    Returns the number of rows written to each table.
    """
    lake = Lake(root)
    sale_count = bronze_to_silver(spark, lake.landing, lake.silver, options)
    return {
        "silver": sale_count,
        **silver_to_gold(spark, lake.silver, lake.areas, lake.gold),
    }


def monthly_refresh(
    spark: SparkSession, root: str, options: SilverOptions = EXACT_CAP
) -> dict[str, int]:
    """Ingest new monthly files, merge all monthly batches into the history, and rebuild silver and gold.

    Only ingestion is stateful. The price cap depends on every sale, so downstream layers are fully recomputed,
    and an interrupted run needs no recovery step. Returns the number of rows written to each table.
    """
    lake = Lake(root)
    sale_count = build_silver(
        records.merge_monthly(*_load_history_and_updates(spark, lake)),
        lake.silver,
        options,
    )
    return {
        "silver": sale_count,
        **silver_to_gold(spark, lake.silver, lake.areas, lake.gold),
    }


def update_register(
    spark: SparkSession, root: str, corrections: bool = False
) -> Register:
    """Ingest new monthly files and merge them incrementally into the lake's stored register.

    The first run loads the history. ``corrections`` (whether change records apply) must be the same in every run.
    """
    lake = Lake(root)
    history, updates = _load_history_and_updates(spark, lake)
    statuses = records.WITH_CORRECTIONS if corrections else records.DEFAULT_STATUSES
    register = Register(spark, lake.register, statuses)
    if not register.deliveries():
        # The initial load scans the history several times. Stage it as Parquet so the CSV files are parsed only once.
        with scratch.temporary_workspace(spark) as workspace:
            register.open(scratch.written(history, workspace))
    register.merge_batches(updates)
    return register


def compact_register(spark: SparkSession, root: str) -> None:
    """Compact the merged deliveries of the lake's register into its yearly files."""
    Register(spark, Lake(root).register).compact()


def update_versions(spark: SparkSession, root: str) -> Table:
    """Ingest new monthly files and rebuild the lake's sale version history table."""
    lake = Lake(root)
    history, updates = _load_history_and_updates(spark, lake)
    # The history is scanned several times. Stage it as Parquet so the CSV files are parsed only once.
    with scratch.temporary_workspace(spark) as workspace:
        return store_versions(
            scratch.written(history, workspace), updates, lake.versions
        )


def _load_history_and_updates(
    spark: SparkSession, lake: Lake
) -> tuple[DataFrame, DataFrame]:
    """Ingest new monthly files into bronze, then return the landed history and all monthly records."""
    monthly = ingest_monthly(spark, lake.landing, lake.bronze_monthly).read()
    updates = monthly.withColumn("batch_date", col("batch_month").cast("date"))
    return read_bronze(spark, f"{lake.landing}/{HISTORICAL}"), updates
