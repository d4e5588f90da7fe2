"""Deduplication and conflict resolution for published records that share a transaction id.

Conflicts resolve to the maximum record, comparing whole rows column by column with nulls lowest.
The result is therefore independent of row order, and because it is an aggregate, heavily duplicated ids
are partially aggregated before the shuffle. Records with a null id are never deduplicated.
"""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_repeat,
    col,
    count,
    explode,
    greatest,
    lit,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from deedbook import schemas
from deedbook.operators.joins import Lookup

ID = "transaction_id"

# Precedence within a batch follows the sort order of the codes: deletion > correction > addition.
ADDED = "A"
CHANGED = "C"
DELETED = "D"
DEFAULT_STATUSES = (ADDED, DELETED)
WITH_CORRECTIONS = (ADDED, CHANGED, DELETED)

SALE_FIELDS = tuple(
    name for name in schemas.RECORD.names if name not in (ID, "record_status")
)

# Takes records with a ``contested`` flag and the estimated rows per file, writes them, and returns both subsets.
StoreFn = Callable[[DataFrame, float], tuple[DataFrame, DataFrame]]


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def greatest_per_sale(records: DataFrame, **expressions: Column) -> DataFrame:
    """Return the maximum of each named expression and the row count (``copies``) per id and per null-id record.

    Grouping by id alone would send all null ids to one skewed key. They are instead counted by content and input
    partition, which distributes even identical rows across the cluster, and then exploded back to their count.
    """
    is_null_id = col(ID).isNull()
    null_id_salt = when(is_null_id, struct(spark_partition_id(), *records.columns))
    repeat_count = when(is_null_id, col("copies")).otherwise(1).cast("int")
    return (
        records.groupBy(ID, null_id_salt.alias("apart"))
        .agg(
            count("*").alias("copies"),
            *(F.max(expr).alias(name) for name, expr in expressions.items())
        )
        .withColumn("repeat", explode(array_repeat(lit(True), repeat_count)))
        .select(
            ID,
            *expressions,
            when(is_null_id, 1).otherwise(col("copies")).alias("copies")
        )
    )


def dedupe_transactions(records: DataFrame, order_by: Sequence[str] = ()) -> DataFrame:
    """Deduplicate by id, keeping all null-id records, and add the original row count as ``copies``.

    The maximum record is kept, comparing the ``order_by`` columns first and then the rest in schema order.
    """
    sort_columns = dict.fromkeys([*order_by, *records.drop(ID).columns])
    deduped = greatest_per_sale(records, kept=struct(*sort_columns)).select(
        ID, "kept.*", "copies"
    )
    return deduped.select(*records.columns, "copies")


def union_history_and_updates(
    history: DataFrame, updates: DataFrame | None = None
) -> DataFrame:
    """Union the history with the monthly updates. History rows get a null ``batch_date``."""
    history_batch = history.withColumn("batch_date", lit(None).cast("date")).select(
        *schemas.BATCH_RECORD.names
    )
    return (
        history_batch
        if updates is None
        else history_batch.unionByName(updates.select(*schemas.BATCH_RECORD.names))
    )


def precedence_key() -> Column:
    """Return a struct of the non-id columns that sorts highest for the record that takes precedence."""
    return struct("batch_date", "record_status", *SALE_FIELDS)


def effective_records(
    records: DataFrame, statuses: Sequence[str] = DEFAULT_STATUSES
) -> DataFrame:
    """Filter to the given statuses. Null ids cannot be referenced, so only additions are kept for them."""
    status = col("record_status")
    return records.filter(
        status.isin(*statuses) & (col(ID).isNotNull() | (status == ADDED))
    )


def deciding_records(
    records: DataFrame, statuses: Sequence[str] = DEFAULT_STATUSES
) -> DataFrame:
    """Return the top-precedence record of each id's latest batch, including deletions, and all null-id additions."""
    latest = greatest_per_sale(
        effective_records(records, statuses), winner=precedence_key()
    ).select(ID, "winner.*")
    return latest.select(*schemas.BATCH_RECORD.names)


class DuplicateIds:
    """Detects duplicate ids by counting their hashes, without shuffling full records.

    Given each record's target ``partition`` (null if it has none), the same pass also computes ``file_rows``:
    the estimated number of non-duplicate ids per output file if the records are written without a shuffle.
    """

    def __init__(self, records: DataFrame, partition: Column | None = None) -> None:
        hashed = records.dropna(subset=ID).withColumn("_id_hash", xxhash64(ID))
        observation = Observation()
        if partition is None:
            counts = hashed.groupBy("_id_hash").count()
        else:
            file_key = when(
                partition.isNotNull(), F.hash(spark_partition_id(), partition)
            )
            by_id = hashed.withColumn("file", file_key).groupBy("_id_hash")
            counts = by_id.agg(
                count("*").alias("count"),
                when(count("*") == 1, F.min("file")).alias("file"),
            )
            avg_rows_per_file = count("file") / greatest(
                approx_count_distinct("file"), lit(1)
            )
            counts = counts.observe(observation, avg_rows_per_file.alias("file_rows"))
        self._hashes = Lookup(
            counts.filter(col("count") > 1).select("_id_hash"), ["_id_hash"]
        )
        self.file_rows = 0 if partition is None else observation.get["file_rows"]

    def screen(self, records: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split records into unique records and possible duplicates. Records with the same id stay together."""
        unique, possible_duplicates = self._hashes.screen(
            records.withColumn("_id_hash", xxhash64(ID))
        )
        return unique.drop("_id_hash"), possible_duplicates.drop("_id_hash")

    def mark(self, records: DataFrame) -> DataFrame:
        """Add a ``contested`` flag that is true for possible duplicates."""
        return self._hashes.mark(
            records.withColumn("_id_hash", xxhash64(ID)), "contested"
        ).drop("_id_hash")


class ResolvedHistory(NamedTuple):
    """The unique records that bypassed deduplication, and the records kept after deduplicating the rest.

    ``file_rows`` is the estimated number of rows per output file when writing without a shuffle.
    """

    unrivalled: DataFrame
    winners: DataFrame
    file_rows: float


def resolve_history(
    records: DataFrame,
    statuses: Sequence[str] = DEFAULT_STATUSES,
    *,
    partition: Column,
    store: StoreFn | None = None
) -> ResolvedHistory:
    """Compute ``deciding_records`` for a large table that is cheaper to scan three times than to shuffle.

    Possible duplicates are found by counting id hashes, and only those are shuffled and deduplicated.
    The same pass estimates the rows per file from each record's target ``partition``.

    With ``store``, two scans can be enough, because the duplicates can be read back from the written data.
    """
    effective = effective_records(records, statuses).select(*schemas.BATCH_RECORD.names)
    duplicate_ids = DuplicateIds(effective, partition)
    if store is None:
        unique, possible_duplicates = duplicate_ids.screen(effective)
    else:
        unique, possible_duplicates = store(
            duplicate_ids.mark(effective), duplicate_ids.file_rows
        )
    return ResolvedHistory(
        unique, deciding_records(possible_duplicates, statuses), duplicate_ids.file_rows
    )


def merge_monthly(
    history: DataFrame, updates: DataFrame, statuses: Sequence[str] = DEFAULT_STATUSES
) -> DataFrame:
    """Merge all monthly batches into the history and return the current register. No cleaning is applied."""
    return deciding_records(
        union_history_and_updates(history, updates), statuses
    ).filter(col("record_status") != DELETED)


class ChangeSet:
    """A change that deletes all rows whose id appears in ``decided`` and inserts the ``added`` rows."""

    def __init__(self, decided: DataFrame, added: DataFrame) -> None:
        self.added = added
        self._ids = Lookup(decided.select(ID).dropna(), [ID])

    def removed_from(self, stored: DataFrame) -> DataFrame:
        """Return the stored rows that this change deletes or replaces."""
        return self._ids.matched(stored)

    def applied_to(
        self,
        stored: DataFrame,
        repartition: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Return the stored rows with this change applied.

        ``repartition`` is applied to new and shuffled rows only. The rest keep their stored partitioning.
        """
        unshuffled, *shuffled = self._ids.unmatched(stored)
        new_and_shuffled = reduce(
            lambda left, right: left.unionByName(right), shuffled, self.added
        )
        return unshuffled.unionByName(
            new_and_shuffled if repartition is None else repartition(new_and_shuffled)
        )
