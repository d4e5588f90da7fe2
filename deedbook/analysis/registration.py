"""Registration lag and the effect of late-arriving sales on recent monthly counts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lit,
    sequence,
    struct,
    try_divide,
)

from deedbook.functions.dates import (
    parse_date_prefix,
    month_start,
    months_apart,
    year_month,
)
from deedbook.operators.cleaning import clean_sales
from deedbook.operators.enrichment import tag_concentration
from deedbook.operators.joins import join_lookup
from deedbook.operators.records import ID, merge_monthly


def registration_lag(history: DataFrame, updates: DataFrame) -> DataFrame:
    """Compute the distribution of lag, in calendar months, from a new sale to the first batch containing it.

    A sale is new if its id is absent from the history. Subsequent changes and deletions are ignored.
    """
    additions = clean_sales(updates).filter(col(ID).isNotNull())
    # Semi-join the history to the incoming ids, which avoids shuffling it as long as the id set is small.
    existing_ids = join_lookup(
        history.select(ID), additions.select(ID).distinct(), [ID], "left_semi"
    ).distinct()
    first_seen = additions.groupBy(ID).agg(
        F.min(struct("batch_date", "transfer_date")).alias("first")
    )
    lag_counts = (
        first_seen.join(existing_ids, ID, "left_anti")
        .groupBy(
            months_apart("first.transfer_date", "first.batch_date").alias("lag_months")
        )
        .agg(count("*").alias("sale_count"))
    )
    # Unpartitioned windows are safe here: the input has only one row per month of lag.
    lag_window = Window.orderBy("lag_months")
    total = F.sum("sale_count").over(
        lag_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return lag_counts.withColumns(
        {
            "share": col("sale_count") / total,
            "cumulative_share": F.sum("sale_count").over(lag_window) / total,
        }
    )


def late_registration_nowcast(
    history: DataFrame, updates: DataFrame, areas: DataFrame, months: int = 12
) -> DataFrame:
    """Return the registered sale count and the expected final count per tier and recent month.

    A month's completeness is estimated as the share of new sales whose lag is at most that month's age.
    """
    lags = registration_lag(history, updates)
    completeness = (
        lags.withColumn("age_months", explode(sequence(lit(1), lit(months))))
        .groupBy("age_months")
        .agg(
            expr(
                "sum(if(lag_months <= age_months, sale_count, 0)) / sum(sale_count)"
            ).alias("completeness")
        )
    )
    latest_batch = lit(updates.agg(F.max("batch_date")).first()[0]).cast("date")
    is_recent = months_apart(parse_date_prefix("transfer_date"), latest_batch).between(
        1, months
    )
    # Skip history for ids with no recent row: they can only enter the range through an update, which supersedes it.
    relevant_history = join_lookup(
        history, history.filter(is_recent).select(ID).distinct(), [ID], "left_semi"
    )
    registered_counts = (
        tag_concentration(
            clean_sales(merge_monthly(relevant_history, updates).filter(is_recent)),
            areas,
        )
        .groupBy("hk_concentration", month_start("transfer_date").alias("month"))
        .agg(count(ID).alias("txn_count"))
        .withColumns(
            {
                "year_month": year_month("month"),
                "age_months": months_apart("month", latest_batch),
            }
        )
        .select("hk_concentration", "year_month", "age_months", "txn_count")
    )
    with_completeness = join_lookup(
        registered_counts, completeness, ["age_months"], "left"
    )
    return with_completeness.withColumn(
        "expected_txn_count", try_divide("txn_count", "completeness")
    )
