"""Running totals over incoming records. The aggregations support both batch and streaming DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from deedbook.functions.dates import month_start, months_apart, year_month
from deedbook.operators.cleaning import clean_sales, first_failed_rule
from deedbook.operators.records import DELETED
from deedbook.sources.tables import Table
from deedbook.streaming.runs import for_each_available

USUAL_LAG_MONTHS = 6

# Maps the first cleaning rule a record fails to the output column that counts it.
_FAILURE_COLUMNS = {
    "status": "other_status",
    "price": "bad_price",
    "postcode": "no_postcode",
    "date": "bad_date",
    "too_early": "too_early",
}


def monthly_volume(
    updates: DataFrame, usual_lag_months: int = USUAL_LAG_MONTHS
) -> DataFrame:
    """Aggregate the count, total value and late-arrival count of additions by district and month of sale."""
    is_late = months_apart("transfer_date", "batch_date") > usual_lag_months
    return (
        clean_sales(updates)
        .groupBy("postcode_district", month_start("transfer_date").alias("year_month"))
        .agg(
            count("transaction_id").alias("txn_count"),
            F.sum("price").alias("total_value"),
            count_if(is_late).alias("late_records"),
            F.max("batch_date").alias("last_batch_date"),
        )
        .withColumn("year_month", year_month("year_month"))
    )


def batch_quality(updates: DataFrame) -> DataFrame:
    """Count the records, deletions, failures per cleaning rule and accepted sales in each monthly batch."""
    outcome = col("outcome")
    return (
        updates.withColumn(
            "outcome",
            when(col("record_status") == DELETED, DELETED).otherwise(
                first_failed_rule()
            ),
        )
        .groupBy("batch_date")
        .agg(
            count("*").alias("record_count"),
            count_if(outcome == DELETED).alias("deletions"),
            *(
                count_if(outcome == rule).alias(column)
                for rule, column in _FAILURE_COLUMNS.items()
            ),
            count_if(outcome.isNull()).alias("accepted"),
        )
    )


def write_running_totals(totals_df: DataFrame, output_dir: str) -> Table:
    """Write a streaming aggregate to ``<output_dir>/totals`` in complete output mode.

    Spark's state store holds the totals, one row per group. The table is a snapshot that is overwritten after
    each micro-batch, so replaying a batch after a failure does not double-count.
    """
    table = Table(totals_df.sparkSession, f"{output_dir}/totals", totals_df.schema)
    for_each_available(
        totals_df,
        lambda batch_df, _: table.replace(batch_df),
        f"{output_dir}/checkpoint",
        "complete",
    )
    return table
