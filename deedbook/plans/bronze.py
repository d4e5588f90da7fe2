"""Load landing files into bronze and quarantine the lines that cleaning would drop."""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from deedbook.quality.records import rejected_lines
from deedbook.sources import landing as landed
from deedbook.sources.tables import Table

log = logging.getLogger(__name__)


def backfill_history(
    spark: SparkSession, landing: str, bronze: str, years: Iterable[int]
) -> Table:
    """Load the selected yearly files into the bronze history table, partitioned by ``file_year``.

    Reloading a year overwrites only that partition. Years without a file are left unchanged.
    """
    history = Table(spark, bronze, landed.YEARLY_RECORD, "file_year")
    available_years = landed.landed_years(spark, landing, years)
    history.replace_partitions(
        landed.read_years(spark, landing, available_years), available_years
    )
    log.info("loaded the years %s into %s", available_years, bronze)
    return history


def quarantine_lines(lines: DataFrame, path: str) -> Table:
    """Overwrite the quarantine table with the lines that are not valid sales and their rejection reasons."""
    rejected = rejected_lines(lines)
    quarantine = Table(lines.sparkSession, path, rejected.schema)
    log.info("quarantined %d lines in %s", quarantine.replace(rejected), path)
    return quarantine


def quarantine_landing(spark: SparkSession, landing: str, quarantine: str) -> Table:
    """Quarantine the lines in a landing folder that cleaning would drop."""
    return quarantine_lines(landed.read_lines(spark, landing), quarantine)
