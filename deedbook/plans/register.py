"""The persisted register: the current raw record for each transaction id."""

import logging
from collections.abc import Callable, Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)

from deedbook import schemas
from deedbook.functions.dates import parse_date_prefix, sale_year
from deedbook.operators import records
from deedbook.operators.records import DELETED, ID, ChangeSet
from deedbook.periods import DateRange, overlaps_year
from deedbook.sources.tables import JournaledTable

log = logging.getLogger(__name__)

HISTORY = "history"

# Updates a derived table just before the register commits. Receives the change set and the post-merge journal labels.
ChangeCallback = Callable[[ChangeSet, set[str]], None]

_STORED_RECORD = schemas.struct_of(schemas.BATCH_RECORD, section=schemas.STRING)

# Staging partition that holds records with duplicate ids until they are resolved during the initial load.
_CONFLICT_SECTION = "contested"


def batch_labels(updates: DataFrame) -> set[str]:
    """Return a journal label for each monthly batch in ``updates``, made of its date, row count and checksum.

    A batch that is redelivered with additional or different records therefore gets a new label.
    """
    checksum = F.sum(
        xxhash64(to_json(struct(*schemas.RECORD.names))).cast("decimal(38, 0)")
    )
    batches = updates.groupBy("batch_date").agg(count("*"), checksum)
    return {
        f"{batch_date.isoformat()} {row_count} {digest}"
        for batch_date, row_count, digest in batches.collect()
    }


def batch_dates(labels: Collection[str]) -> set[date]:
    """Parse the dates from monthly batch labels, ignoring all other labels."""
    return {
        date.fromisoformat(label.partition(" ")[0])
        for label in labels
        if label[0].isdigit()
    }


def filter_batches(df: DataFrame, dates: Collection[date]) -> DataFrame:
    """Return the records whose ``batch_date`` is in ``dates``."""
    return df.filter(col("batch_date").isin(sorted(dates)))


class Register:
    """A merge-on-read Parquet table, partitioned by year of sale, with one delta per subsequent merge.

    A merge only appends the winning records, so its cost scales with the incoming data. Reads apply the deltas to the
    base partitions, and ``compact`` merges them in permanently. Winning deletions are stored as tombstones. ``read``
    excludes them, but they stop an older addition from restoring the sale, so batches can arrive in any order and be
    split in any way.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        statuses: Sequence[str] = records.DEFAULT_STATUSES,
    ) -> None:
        self.table = JournaledTable(spark, path, _STORED_RECORD, "section")
        self.statuses = statuses

    def read(self, date_ranges: Collection[DateRange] | None = None) -> DataFrame:
        """Return the current sales with their ``batch_date``, optionally only for years overlapping ``date_ranges``."""
        stored = self.table.read()
        pending = self._pending_change()
        current = stored if pending is None else pending.applied_to(stored)
        predicate = (
            col("section") != "deleted"
            if date_ranges is None
            else overlaps_year(date_ranges, col("section"))
        )
        return current.filter(predicate).drop("section")

    def deliveries(self) -> set[str]:
        """Complete any interrupted compaction and return the labels of everything merged so far."""
        return self.table.recover()

    def open(self, history: DataFrame, updates: DataFrame | None = None) -> "Register":
        """Run the initial load from the history and any updates, unless the register already exists."""
        if not self.deliveries():
            labels = {HISTORY} if updates is None else {HISTORY, *batch_labels(updates)}
            all_records = records.union_history_and_updates(history, updates)
            resolved = records.resolve_history(
                all_records, self.statuses, partition=_section(), store=self._store
            )
            winner_count = self.table.complete(
                _CONFLICT_SECTION,
                _with_section(resolved.winners),
                labels,
                resolved.file_rows,
            )
            log.info(
                "opened %s, keeping %d of its contested records",
                self.table.path,
                winner_count,
            )
        return self

    def merge_batches(
        self, updates: DataFrame, on_change: ChangeCallback | None = None
    ) -> None:
        """Merge the monthly batches in ``updates`` that are new or have changed since they were merged.

        For a redelivered batch, records with a null id are added only in excess of the copies already stored.
        """
        merged_labels = self.deliveries()
        pending_labels = batch_labels(updates) - merged_labels
        incoming = filter_batches(updates, batch_dates(pending_labels)).select(
            *schemas.BATCH_RECORD.names
        )
        if redelivered_dates := batch_dates(pending_labels) & batch_dates(
            merged_labels
        ):
            has_no_id = col(ID).isNull()
            existing = (
                filter_batches(self._all_versions(), redelivered_dates)
                .filter(has_no_id)
                .drop("section")
            )
            incoming = incoming.filter(~has_no_id).unionByName(
                incoming.filter(has_no_id).exceptAll(existing)
            )
        self.merge(incoming, pending_labels, on_change)

    def merge(
        self,
        updates: DataFrame,
        labels: Collection[str],
        on_change: ChangeCallback | None = None,
    ) -> None:
        """Apply the upserts and deletes in ``updates`` as one delta, unless all ``labels`` are already merged."""
        merged_labels = self.deliveries()
        if merged_labels.issuperset(labels):
            log.info("nothing new to merge into %s", self.table.path)
            return
        all_newer = _are_newer_batches(labels, merged_labels)
        winners = (
            records.deciding_records(updates, self.statuses)
            if all_newer
            else self._beating_stored(updates)
        )
        delta = self.table.stage_delta(_with_section(winners))
        if on_change is not None:
            added = delta.read().drop("section")
            on_change(
                ChangeSet(decided=added, added=added), merged_labels.union(labels)
            )
        self.table.commit_delta(delta, labels)
        log.info("merged %s into %s", sorted(labels), self.table.path)

    def compact(self) -> None:
        """Merge the deltas into the affected partitions, so that any Parquet reader sees all records."""
        self.table.recover()
        stored = self.table.read()
        change = self._pending_change()
        if change is not None:
            partitions = self.table.partitions_of(
                change.removed_from(stored).unionByName(change.added)
            )
            rewritten = change.applied_to(
                stored.filter(col("section").isin(partitions))
            )
            self.table.commit(self.table.gathered(rewritten), partitions)
            log.info("compacted the sections %s of %s", partitions, self.table.path)

    def _store(
        self, flagged: DataFrame, file_rows: float
    ) -> tuple[DataFrame, DataFrame]:
        """Write non-conflicting records to their partitions and conflicting ones to staging, and return both."""
        section = when(col("contested"), _CONFLICT_SECTION).otherwise(_section())
        df = flagged.withColumn("section", section).drop("contested")
        is_conflict = col("section") == _CONFLICT_SECTION
        if self.table.fills_files(file_rows):
            self.table.start(df, labels=[], file_rows=file_rows)
            df = self.table.read()
        else:
            # This write shuffles. Re-read the conflicting records instead of staging them to avoid skew from hot ids.
            self.table.start(df.filter(~is_conflict), labels=[])
        return df.filter(~is_conflict).drop("section"), df.filter(is_conflict).drop(
            "section"
        )

    def _pending_change(self) -> ChangeSet | None:
        """Return any uncompacted deltas as a change set. Each delta record supersedes those stored before it."""
        deltas = self.table.read_deltas()
        if deltas is None:
            return None
        # Ids are unique within a delta, so a single delta needs no deduplication.
        resolve = (
            records.effective_records
            if self.table.delta_count() == 1
            else records.deciding_records
        )
        return ChangeSet(
            decided=deltas,
            added=_with_section(resolve(deltas, records.WITH_CORRECTIONS)),
        )

    def _all_versions(self) -> DataFrame:
        """Return all stored records, including those superseded by a delta."""
        stored = self.table.read()
        deltas = self.table.read_deltas()
        return stored if deltas is None else stored.unionByName(deltas)

    def _beating_stored(self, updates: DataFrame) -> DataFrame:
        """Return the highest-precedence incoming record per sale, if it also supersedes the stored records.

        Stored records from earlier batches always have lower precedence. Only those from the same or a later
        batch need comparing, and they are selected with predicate pushdown.
        """
        min_batch_date = updates.agg(F.min("batch_date")).first()[0]
        existing = (
            self._all_versions()
            .filter(col("batch_date") >= lit(min_batch_date))
            .dropna(subset=ID)
        )
        candidates = records.effective_records(
            records.union_by_name([existing, updates]), self.statuses
        )
        record = records.precedence_key()
        is_stored = col("section").isNotNull()
        latest = records.greatest_per_sale(
            candidates, rival=when(is_stored, record), arrival=when(~is_stored, record)
        )
        return latest.filter(
            col("rival").isNull() | (col("arrival") > col("rival"))
        ).select(ID, "arrival.*")


def _are_newer_batches(labels: Collection[str], merged_labels: set[str]) -> bool:
    """Return whether the labels alone show that all incoming batches are newer than all stored ones."""
    stored_labels = merged_labels - {HISTORY}
    all_dated = all(batch_dates([label]) for label in stored_labels.union(labels))
    return all_dated and min(batch_dates(labels)) > max(
        batch_dates(stored_labels), default=date.min
    )


def _section() -> Column:
    year = coalesce(sale_year(parse_date_prefix("transfer_date")), lit("undated"))
    return when(col("record_status") == DELETED, "deleted").otherwise(year)


def _with_section(df: DataFrame) -> DataFrame:
    return df.withColumn("section", _section())
