"""Build, check and export the stored gold tables."""

import logging
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from deedbook import schemas
from deedbook.analysis.dashboard import listed_districts_by_tier
from deedbook.operators import gold
from deedbook.operators.enrichment import enrich
from deedbook.operators.records import union_by_name
from deedbook.plans.concurrency import run_concurrently
from deedbook.sources import scratch
from deedbook.sources.areas import read_areas
from deedbook.sources.exports import export_csv
from deedbook.sources.lake import read_gold, read_silver, write_gold

log = logging.getLogger(__name__)

# Display titles for the downloadable exports.
EXPORT_TITLES = {
    schemas.PERIOD_TABLE: "Price by Postcode & Period",
    schemas.MONTHLY_TABLE: "Monthly Timeseries",
    schemas.UPLIFT_TABLE: "Uplift Summary",
    schemas.COMPARISON_TABLE: "HK vs National",
}

# The (median, volume) columns summed for each table's control totals.
_CONTROL_COLUMNS = {
    schemas.PERIOD_TABLE: ("median_price", "txn_volume"),
    schemas.MONTHLY_TABLE: ("median_price", "txn_count"),
    schemas.UPLIFT_TABLE: ("bno_median_price", "bno_txn_volume"),
    schemas.COMPARISON_TABLE: ("hk_median_price", None),
}


def build_gold(
    sales: DataFrame, folder: str, table_names: Collection[str] = tuple(schemas.GOLD)
) -> dict[str, int]:
    """Rebuild the named gold tables (all four by default) from enriched sales and return their row counts.

    The uplift table is derived from the stored period table, so requesting it also rebuilds the period table.
    """
    spark = sales.sparkSession
    base_names = {
        schemas.PERIOD_TABLE if name == schemas.UPLIFT_TABLE else name
        for name in table_names
    }
    with scratch.temporary_workspace(spark) as workspace:
        tables = gold.build_gold_tables(sales, workspace)
        rows_written = run_concurrently(
            spark,
            sorted(base_names),
            lambda name: write_gold(tables[name], folder, name),
        )
    if schemas.UPLIFT_TABLE in table_names:
        uplift = gold.join_periods(read_gold(spark, folder, schemas.PERIOD_TABLE))
        rows_written[schemas.UPLIFT_TABLE] = write_gold(
            uplift, folder, schemas.UPLIFT_TABLE
        )
    log.info("wrote %s to %s", rows_written, folder)
    return rows_written


def silver_to_gold(
    spark: SparkSession, silver: str, config: str, folder: str
) -> dict[str, int]:
    """Run the aggregation job: enrich silver sales from a JSON area list and overwrite all four gold tables."""
    areas = scratch.checkpointed(read_areas(spark, config))
    log.info("%s lists %d areas", config, areas.count())
    for tier in listed_districts_by_tier(areas).collect():
        log.info("%s tier: %s", tier.hk_concentration, ", ".join(tier.listed_districts))
    return build_gold(enrich(read_silver(spark, silver), areas), folder)


def export_gold(spark: SparkSession, folder: str, destination: str) -> dict[str, str]:
    """Export every stored gold table as CSV and return the path of each export."""

    def export_table(name: str) -> str:
        return export_csv(
            read_gold(spark, folder, name), destination, EXPORT_TITLES[name]
        )

    return run_concurrently(spark, EXPORT_TITLES, export_table)


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table with its row count, column count and a ``has_data`` flag."""
    counts = union_by_name(
        df.agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            lit(len(df.columns)).alias("column_count"),
        )
        for name, df in tables.items()
    )
    return counts.withColumn("has_data", col("row_count") > 0)


def gold_availability(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``row_counts`` for the four gold tables, with ``dashboard_ready`` true if the monthly table has data."""
    tables = {name: read_gold(spark, folder, name) for name in schemas.GOLD}
    return row_counts(tables).withColumn(
        "dashboard_ready", lit(not tables[schemas.MONTHLY_TABLE].isEmpty())
    )


def control_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stored gold table's row count and the sums of its medians and volumes, for reconciling runs."""
    return union_by_name(
        read_gold(spark, folder, name).agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            F.sum(median_col).alias("median_total"),
            (F.sum(volume_col) if volume_col else lit(None).cast("long")).alias(
                "volume_total"
            ),
        )
        for name, (median_col, volume_col) in _CONTROL_COLUMNS.items()
    )
