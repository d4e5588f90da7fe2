"""Audit how monthly batches change the register and previously published metrics."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    inline,
    isnotnull,
    lag,
    lead,
    lit,
    struct,
    when,
)

from deedbook.functions.dates import month_start, year_month
from deedbook.functions.figures import transaction_indicator, value_where
from deedbook.operators import records
from deedbook.operators.cleaning import clean_sales
from deedbook.operators.prices import median_price
from deedbook.operators.records import ADDED, ID, SALE_FIELDS

CHANGE_TYPES = ("inserted", "replaced", "unchanged", "deleted", "orphan_deletes")


def classify_batch_changes(history: DataFrame, updates: DataFrame) -> DataFrame:
    """Classify the change to each id in each batch, setting ``effect`` to one of ``CHANGE_TYPES``.

    ``before`` and ``sale`` hold the sale before and after the batch, and are null when the id is not in the register.
    """
    sale, before = col("sale"), col("before")
    change_type = (
        when(
            sale.isNull(), when(before.isNull(), "orphan_deletes").otherwise("deleted")
        )
        .when(before.isNull(), "inserted")
        .when(sale == before, "unchanged")
        .otherwise("replaced")
    )
    return (
        _batch_winners(records.union_history_and_updates(history, updates))
        .select(
            ID, "batch_date", when(col("record_status") == ADDED, sale).alias("sale")
        )
        .withColumn(
            "before", lag(sale).over(Window.partitionBy(ID).orderBy("batch_date"))
        )
        .withColumn("effect", change_type)
    )


def _batch_winners(all_records: DataFrame) -> DataFrame:
    """Return the winning record per id and batch, with its fields in the ``sale`` struct, partitioned by id.

    Updates are deduplicated per id and batch before ``collect_list``, so the much larger history is
    shuffled only once.
    """
    record = col("record")
    is_history = col("batch_date").isNull()
    sort_key = struct(
        "batch_date", "record_status", struct(*SALE_FIELDS).alias("sale")
    ).alias("record")
    candidates = (
        records.effective_records(all_records)
        .filter(isnotnull(ID))
        .select(ID, "batch_date", sort_key)
    )
    update_winners = (
        candidates.filter(~is_history)
        .groupBy(ID, "batch_date")
        .agg(F.max(record).alias("record"))
    )
    history_record = F.max(when(is_history, record))
    update_records = collect_list(when(~is_history, record))
    by_id = candidates.filter(is_history).unionByName(update_winners).groupBy(ID)
    return by_id.agg(
        inline(array_compact(array_append(update_records, history_record)))
    )


def build_register_changelog(history: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the register's insertions (``move`` = 1) and retractions (``move`` = -1) with their ``batch_date``."""
    changes = classify_batch_changes(history, updates).filter(
        col("effect") != "unchanged"
    )
    keyed_changes = (
        changes.selectExpr(
            ID, "batch_date", "stack(2, 1, sale, -1, before) AS (move, record)"
        )
        .filter(col("record").isNotNull())
        .select(ID, "record.*", lit(ADDED).alias("record_status"), "batch_date", "move")
    )
    null_id_records = records.effective_records(
        records.union_history_and_updates(history, updates)
    ).filter(col(ID).isNull())
    return keyed_changes.unionByName(null_id_records.withColumn("move", lit(1)))


def sale_versions(history: DataFrame, updates: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of every sale with an id, using batch dates as the validity bounds.

    ``valid_from`` is null for versions from ``history``, and ``valid_to`` is null for current versions. A record
    that is redelivered unchanged does not create a new version.

    An addition with a unique id is that sale's only version, so only records with duplicate ids are shuffled.
    """
    duplicate_ids = records.DuplicateIds(
        records.effective_records(records.union_history_and_updates(history, updates))
    )
    unique_history, conflicting_history = duplicate_ids.screen(history)
    unique_updates, conflicting_updates = duplicate_ids.screen(updates)
    unique_records = records.union_history_and_updates(unique_history, unique_updates)
    single_versions = unique_records.filter(
        isnotnull(ID) & (col("record_status") == ADDED)
    ).select(
        ID,
        lit(1).alias("version_no"),
        *SALE_FIELDS,
        col("batch_date").alias("valid_from"),
        lit(None).cast("date").alias("valid_to"),
        lit(None).cast("string").alias("end_reason"),
    )
    return single_versions.unionByName(
        _build_versions_from_batches(conflicting_history, conflicting_updates)
    )


def _build_versions_from_batches(history: DataFrame, updates: DataFrame) -> DataFrame:
    """Build ``sale_versions`` rows from each id's changes in batch order."""
    changes = classify_batch_changes(history, updates).filter(
        col("effect").isin("inserted", "replaced", "deleted")
    )
    id_window = Window.partitionBy(ID).orderBy("batch_date")
    with_validity = changes.withColumns(
        {
            "version_no": count("sale").over(id_window).cast("int"),
            "valid_from": col("batch_date"),
            "valid_to": lead("batch_date").over(id_window),
            "end_reason": lead("effect").over(id_window),
        }
    )
    versions = with_validity.filter(col("sale").isNotNull())
    return versions.select(
        ID, "version_no", "sale.*", "valid_from", "valid_to", "end_reason"
    )


def get_versions_as_of(versions: DataFrame, day: date) -> DataFrame:
    """Return the ``sale_versions`` rows that were current at the end of ``day``."""
    has_started = col("valid_from").isNull() | (col("valid_from") <= day)
    return versions.filter(
        has_started & (col("valid_to").isNull() | (col("valid_to") > day))
    )


def batch_change_summary(history: DataFrame, updates: DataFrame) -> DataFrame:
    """Count ids by change type, null-id additions, ignored records and resulting register rows per monthly batch."""
    status = col("record_status")
    record_effect = (
        when(
            status.isNull() | ~status.isin(*records.DEFAULT_STATUSES), "ignored_records"
        )
        .when(col(ID).isNull() & (status == ADDED), "null_id_added")
        .alias("effect")
    )
    record_events = records.union_history_and_updates(history, updates).select(
        "batch_date", record_effect
    )
    events = (
        classify_batch_changes(history, updates)
        .select("batch_date", "effect")
        .unionByName(record_events)
    )
    per_batch = events.groupBy("batch_date").agg(
        *(
            count_if(col("effect") == name).alias(name)
            for name in (*CHANGE_TYPES, "null_id_added", "ignored_records")
        )
    )
    # The unpartitioned window is safe because its input has only one row per batch.
    register_rows = F.sum(expr("inserted + null_id_added - deleted")).over(
        Window.orderBy("batch_date")
    )
    return per_batch.withColumn("register_rows", register_rows).filter(
        col("batch_date").isNotNull()
    )


def monthly_revisions(history: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the monthly medians and counts per district and county that the updates add, remove or revise."""
    effective = records.effective_records(
        records.union_history_and_updates(history, updates)
    )
    record = records.precedence_key()
    is_history = col("batch_date").isNull()
    per_sale = records.greatest_per_sale(
        effective, old=when(is_history, record), new=when(~is_history, record)
    )
    unpivoted = per_sale.withColumn("new", coalesce("new", "old")).unpivot(
        ID, ["old", "new"], "side", "record"
    )
    sales = clean_sales(unpivoted.select(ID, "side", "record.*")).withColumn(
        "month", month_start("transfer_date")
    )

    group_keys = ["postcode_district", "county", "month"]
    metrics = [
        value_where(col("side") == side, metric).alias(f"{side}_{metric}")
        for metric in ("median_price", "txn_count")
        for side in ("old", "new")
    ]
    comparison = (
        median_price(sales, [*group_keys, "side"], txn_count=transaction_indicator())
        .groupBy(*group_keys)
        .agg(*metrics)
    )
    change = (
        when(col("old_median_price").isNull(), "added")
        .when(col("new_median_price").isNull(), "removed")
        .when(
            expr(
                "old_median_price != new_median_price OR old_txn_count != new_txn_count"
            ),
            "revised",
        )
    )
    return comparison.select(
        "postcode_district",
        "county",
        year_month("month").alias("year_month"),
        change.alias("change"),
        *comparison.drop(*group_keys).columns,
    ).filter(col("change").isNotNull())
