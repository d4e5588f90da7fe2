"""Build the silver table of cleaned sales and update it incrementally from monthly batches."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from deedbook.functions.dates import parse_date_prefix, sale_year
from deedbook.operators import records
from deedbook.operators.cleaning import (
    clean_sales,
    select_silver,
    to_sales,
    filter_valid_records,
)
from deedbook.operators.outliers import CAP_QUANTILE, trim_outliers
from deedbook.periods import DEFAULT_CALENDAR, PolicyCalendar
from deedbook.plans.register import HISTORY, batch_dates, batch_labels, filter_batches
from deedbook.sources import scratch
from deedbook.sources.lake import silver_table, write_silver
from deedbook.sources.landing import HISTORICAL, read_bronze
from deedbook.sources.tables import JournaledTable, Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SilverOptions:
    """Options for transforming valid records into the silver table.

    The default ``rank_error`` exceeds the fraction of sales above ``cap_quantile``, so the maximum price qualifies
    as the cap and no outliers are removed. Lower ``rank_error`` to remove them, or set it to 0 for an exact quantile.
    """

    deduplicate: bool = False
    cap_quantile: float = CAP_QUANTILE
    rank_error: float = 0.01
    calendar: PolicyCalendar = DEFAULT_CALENDAR

    @property
    def cap_is_highest_price(self) -> bool:
        return self.cap_quantile + self.rank_error >= 1


def build_silver(
    bronze: DataFrame,
    silver: str,
    options: SilverOptions = SilverOptions(),
    grouped_by_year: bool = False,
) -> int:
    """Clean raw records, overwrite the silver table and return the number of rows written.

    Set ``grouped_by_year`` to write without a shuffle when the input is already grouped, as the yearly files are.
    """
    valid = filter_valid_records(bronze, options.calendar)
    if options.deduplicate:
        valid = records.dedupe_transactions(valid)
        grouped_by_year = False
    sales = select_silver(to_sales(valid, options.calendar))
    if options.cap_is_highest_price:
        row_count = write_silver(sales, silver, grouped_by_year)
    else:
        # Computing the cap takes an extra pass. Materialise to Parquet so it scans one column and repeats no shuffle.
        with scratch.temporary_workspace(bronze.sparkSession) as workspace:
            trimmed = trim_outliers(
                scratch.written(sales, workspace),
                options.cap_quantile,
                options.rank_error,
            )
            row_count = write_silver(trimmed, silver, grouped_by_year)
    log.info("wrote %d sales to %s", row_count, silver)
    return row_count


def bronze_to_silver(
    spark: SparkSession,
    landing: str,
    silver: str,
    options: SilverOptions = SilverOptions(),
) -> int:
    """Run the cleaning job: overwrite the silver table with the valid sales from all historical CSV files."""
    return build_silver(
        read_bronze(spark, f"{landing}/{HISTORICAL}"),
        silver,
        options,
        grouped_by_year=True,
    )


def append_batches(
    updates: DataFrame, silver: str, calendar: PolicyCalendar = DEFAULT_CALENDAR
) -> None:
    """Append each monthly batch's valid sales to the silver table as separate files. Existing rows are unchanged."""
    table = silver_table(updates.sparkSession, silver)
    table.recover()
    for (batch_date,) in sorted(updates.select("batch_date").distinct().collect()):
        table.append(
            table.gathered(clean_sales(filter_batches(updates, [batch_date]), calendar))
        )


def upsert_silver(
    history: DataFrame,
    updates: DataFrame,
    silver: str,
    calendar: PolicyCalendar = DEFAULT_CALENDAR,
) -> Table:
    """Apply pending monthly batches to the silver table, rewriting only the affected year partitions.

    The first run loads the history, deduplicated by id and without a price cap, so that the table always equals
    the cleaned register. Silver stores no tombstones, so a batch that arrives out of order, or is redelivered
    with different records, raises a ValueError.
    """
    table = silver_table(history.sparkSession, silver)
    applied_labels = table.recover()
    if not applied_labels:
        _store_history(table, history, calendar)
    pending_labels = batch_labels(updates) - applied_labels
    if pending_labels:
        dates = batch_dates(pending_labels)
        latest_applied = max(batch_dates(applied_labels), default=date.min)
        if min(dates) <= latest_applied:
            raise ValueError(
                f"records of batch {min(dates)} arrived after batch {latest_applied}; rebuild {silver}"
            )
        _apply_batches(table, filter_batches(updates, dates), pending_labels, calendar)
    return table


def _store_history(
    table: JournaledTable, history: DataFrame, calendar: PolicyCalendar
) -> None:
    transfer_date = parse_date_prefix("transfer_date")
    year = when(transfer_date >= calendar.start, sale_year(transfer_date))
    non_conflicting, winners, file_rows = records.resolve_history(
        records.union_history_and_updates(history), partition=year
    )
    table.start(
        clean_sales(non_conflicting, calendar),
        [HISTORY],
        file_rows,
        scattered=clean_sales(winners, calendar),
    )


def _apply_batches(
    table: JournaledTable,
    updates: DataFrame,
    labels: set[str],
    calendar: PolicyCalendar,
) -> None:
    """Delete every id affected by the batches, then reinsert those whose winning record is a valid addition."""
    stored = table.read()
    with scratch.temporary_workspace(table.spark) as workspace:
        winners = scratch.written(records.deciding_records(updates), workspace)
        change = records.ChangeSet(
            winners, added=select_silver(clean_sales(winners, calendar))
        )
        years = table.partitions_of(change.added)
        # Partitions with inserts are rewritten anyway, so only scan the others for rows to delete.
        years += table.partitions_of(
            change.removed_from(stored.filter(~col("year").isin(years)))
        )
        table.commit(
            change.applied_to(stored.filter(col("year").isin(years)), table.gathered),
            years,
            labels,
        )
    log.info(
        "applied the batches %s to the years %s of %s",
        sorted(labels),
        years,
        table.path,
    )
