"""Append-only streaming ingestion jobs."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64

from deedbook import schemas
from deedbook.operators.cleaning import clean_sales
from deedbook.operators.enrichment import enrich
from deedbook.operators.joins import Lookup, join_null_safe
from deedbook.periods import DEFAULT_CALENDAR, PolicyCalendar
from deedbook.sources.landing import MONTHLY_RECORD, stream_monthly_files
from deedbook.sources.tables import Table, empty_table
from deedbook.streaming.runs import (
    append_available,
    for_each_available,
    get_checkpoint_path,
)

_INGESTED_SALE = schemas.struct_of(schemas.ENRICHED, batch_date=schemas.DATE)
_DEDUPED_RECORD = schemas.struct_of(
    schemas.RECORD, fingerprint=schemas.LONG, micro_batch=schemas.LONG
)


def ingest_monthly(
    spark: SparkSession, landing: str, bronze: str, files_per_trigger: int | None = None
) -> Table:
    """Append each new monthly CSV file to the bronze table exactly once, partitioned by arrival month.

    Files are tracked by path, so a file that is corrected in place is not reprocessed.
    """
    table = Table(spark, bronze, MONTHLY_RECORD, "batch_month")
    append_available(stream_monthly_files(spark, landing, files_per_trigger), table)
    return table


def append_silver(
    updates_df: DataFrame,
    areas_df: DataFrame,
    path: str,
    calendar: PolicyCalendar = DEFAULT_CALENDAR,
) -> Table:
    """Clean and enrich incoming additions and append them to a table partitioned by year. Rows are never retracted."""
    table = Table(updates_df.sparkSession, path, _INGESTED_SALE, "year")
    append_available(enrich(clean_sales(updates_df, calendar), areas_df), table)
    return table


def append_deduplicated(updates_df: DataFrame, path: str) -> Table:
    """Append each distinct record once, no matter how late its duplicates arrive.

    Records are deduplicated against the target table. A state store would keep a second copy of it indefinitely
    and shuffle all duplicates of a record to one task instead of dropping them map-side. A stored hash narrows
    the search to a few candidates, and only those are read in full and compared column by column.
    """
    table = Table(updates_df.sparkSession, path, _DEDUPED_RECORD, "micro_batch")
    record_cols = schemas.RECORD.names

    def append_new_records(batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = batch_df.select(
            *record_cols, xxhash64(*record_cols).alias("fingerprint")
        )
        new_df = incoming_df.distinct()
        if batch_id > 0:
            candidates_df = _read_fingerprint_matches(table, batch_id, incoming_df)
            new_df = join_null_safe(
                new_df, candidates_df.select(*record_cols), record_cols, "left_anti"
            )
        table.replace_partitions(
            new_df.withColumn("micro_batch", lit(batch_id)), [batch_id]
        )

    for_each_available(updates_df, append_new_records, get_checkpoint_path(table))
    return table


def _read_fingerprint_matches(
    table: Table, batch_id: int, incoming_df: DataFrame
) -> DataFrame:
    """Read prior micro-batch records matching an incoming fingerprint, scanning that column first to prune files."""
    fingerprints = Lookup(incoming_df.select("fingerprint").distinct(), ["fingerprint"])
    probe_df = table.spark.read.schema("fingerprint long, micro_batch long").parquet(
        table.path
    )
    prior_df = probe_df.filter(col("micro_batch") < batch_id).select(
        "fingerprint", "_metadata.file_path"
    )
    matched_files_df = (
        fingerprints.join(prior_df, "left_semi").select("file_path").distinct()
    )
    paths = [unquote(path) for path, in matched_files_df.collect()]
    if not paths:
        return empty_table(table.spark, table.schema)
    return fingerprints.join(
        table.spark.read.schema(table.schema).parquet(*paths), "left_semi"
    )
