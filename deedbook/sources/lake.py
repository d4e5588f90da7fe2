"""Data lake layout, with readers and writers for the bronze, silver and gold layers."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from deedbook import schemas
from deedbook.periods import DEFAULT_CALENDAR, PolicyCalendar, overlaps_year
from deedbook.sources.tables import JournaledTable, Table


class Lake:
    """Storage paths for one data lake, all under a common root."""

    def __init__(self, root: str) -> None:
        self.root = root
        self.landing = f"{root}/landing"
        self.areas = f"{root}/config/community_areas.json"
        self.bronze_history = f"{root}/bronze/history"
        self.bronze_monthly = f"{root}/bronze/monthly"
        self.register = f"{root}/register"
        self.versions = f"{root}/versions"
        self.silver = f"{root}/silver"
        self.gold = f"{root}/gold"
        self.exports = f"{root}/exports"


def write_bronze_parts(parts: Mapping[str, DataFrame], bronze_dir: str) -> None:
    """Write each part to ``<bronze_dir>/<name>`` with its own schema."""
    for name, part_df in parts.items():
        Table(part_df.sparkSession, f"{bronze_dir}/{name}", part_df.schema).replace(
            part_df
        )


def read_bronze_parts(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Read all Parquet parts under ``bronze_dir`` into one DataFrame, filling missing columns with null.

    Parquet resolves columns by name, so an explicit schema avoids reading every file's footer to merge schemas.
    """
    return (
        spark.read.schema(schemas.BATCH_RECORD)
        .option("recursiveFileLookup", True)
        .parquet(bronze_dir)
    )


def silver_table(spark: SparkSession, path: str) -> JournaledTable:
    """Return the silver table of cleaned sales at ``path``."""
    return JournaledTable(spark, path, schemas.SILVER, "year")


def write_silver(sales_df: DataFrame, path: str, grouped_by_year: bool = False) -> int:
    """Overwrite the silver table, partitioned by year, and return the number of rows written."""
    table = silver_table(sales_df.sparkSession, path)
    return table.replace(sales_df if grouped_by_year else table.gathered(sales_df))


def read_silver(
    spark: SparkSession,
    path: str,
    periods: Sequence[str] | None = None,
    calendar: PolicyCalendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Read the silver table, optionally filtered to ``periods`` with partition pruning on year."""
    silver_df = silver_table(spark, path).read()
    if periods is None:
        return silver_df
    spans = [calendar.periods[period] for period in periods]
    in_periods = reduce(
        or_, (span.holds(col("transfer_date")) for span in spans), lit(False)
    )
    return silver_df.filter(overlaps_year(spans, col("year")) & in_periods)


def gold_table(spark: SparkSession, gold_dir: str, name: str) -> Table:
    """Return the named gold table under ``gold_dir``."""
    if name not in schemas.GOLD:
        raise ValueError(
            f"no gold table is called {name!r}; choose from {', '.join(schemas.GOLD)}"
        )
    return Table(spark, f"{gold_dir}/{name}", schemas.GOLD[name])


def write_gold(df: DataFrame, gold_dir: str, name: str) -> int:
    """Overwrite an unpartitioned gold table and return the number of rows written."""
    return gold_table(df.sparkSession, gold_dir, name).replace(df)


def read_gold(spark: SparkSession, gold_dir: str, name: str) -> DataFrame:
    """Read the named gold table, or return an empty DataFrame with its schema if it has not been written."""
    return gold_table(spark, gold_dir, name).read_or_empty()
