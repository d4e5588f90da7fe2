"""Compact the small files that monthly appends create in the silver table."""

import logging
import math
from collections.abc import Iterator, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from deedbook.operators.records import union_by_name
from deedbook.sources import files
from deedbook.sources.lake import silver_table
from deedbook.sources.tables import Table, empty_table

log = logging.getLogger(__name__)

TARGET_BYTES = 128 * 2**20


class PartitionLayout(NamedTuple):
    """The file count, size in bytes and row count of one year partition."""

    files: int
    size: int
    rows: int


def compact_silver(
    spark: SparkSession, silver: str, target_bytes: int = TARGET_BYTES
) -> dict[str, tuple[PartitionLayout, PartitionLayout]]:
    """Compact the silver year partitions that have too many files into files of about the target size.

    Partitions with at most one file per ``target_bytes / 2`` of data are skipped. New files are committed through the
    table's journal, so an interruption cannot lose or duplicate rows. Returns each year's layout before and after.
    """
    table = silver_table(spark, silver)
    table.recover()
    before = _get_partition_layouts(table)
    fragmented = {
        year: layout
        for year, layout in before.items()
        if layout.files > math.ceil(2 * layout.size / target_bytes)
    }
    if fragmented:
        compacted_dfs = [
            df
            for year in fragmented
            for df in _repartition_for_compaction(table, year, target_bytes)
        ]
        # Spark runs a union as one task if every input has a single partition. The empty DataFrame prevents that.
        table.commit(
            union_by_name([empty_table(spark, table.schema), *compacted_dfs]),
            fragmented,
        )
    after = _get_partition_layouts(table) if fragmented else before
    for year in before:
        log.info(
            "year %s of %s: %s before, %s after",
            year,
            silver,
            before[year],
            after[year],
        )
    return {year: (before[year], after[year]) for year in before}


def _repartition_for_compaction(
    table: Table, year: str, target_bytes: int
) -> Iterator[DataFrame]:
    """Yield a year's rows with one Spark partition per output file. Only files that need splitting are shuffled."""
    file_sizes = files.data_file_sizes(table.spark, f"{table.path}/year={year}")
    for paths in _group_files_by_size(file_sizes, target_bytes):
        df = (
            table.spark.read.schema(table.schema)
            .parquet(*paths)
            .withColumn("year", lit(year))
        )
        num_output_files = math.ceil(
            sum(file_sizes[path] for path in paths) / target_bytes
        )
        yield (
            df.repartition(num_output_files)
            if len(paths) == 1 and num_output_files > 1
            else df.coalesce(1)
        )


def _group_files_by_size(
    file_sizes: Mapping[str, int], target_bytes: int
) -> list[list[str]]:
    """Bin-pack files into balanced groups of at most 1.5x the target. Files over half the target get their own."""
    small_files = {
        path: size for path, size in file_sizes.items() if 2 * size <= target_bytes
    }
    groups = [
        [] for _ in range(max(1, math.ceil(sum(small_files.values()) / target_bytes)))
    ]
    group_sizes = [0] * len(groups)
    for path in sorted(small_files, key=small_files.get, reverse=True):
        smallest_index = group_sizes.index(min(group_sizes))
        groups[smallest_index].append(path)
        group_sizes[smallest_index] += small_files[path]
    return [group for group in groups if group] + [
        [path] for path in file_sizes if path not in small_files
    ]


def _get_partition_layouts(table: Table) -> dict[str, PartitionLayout]:
    layouts = {}
    for year, row_count in sorted(
        table.read_or_empty().groupBy("year").count().collect()
    ):
        file_sizes = files.data_file_sizes(table.spark, f"{table.path}/year={year}")
        layouts[year] = PartitionLayout(
            len(file_sizes), sum(file_sizes.values()), row_count
        )
    return layouts
