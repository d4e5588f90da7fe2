"""Tables stored as plain Parquet directories with an explicit schema, compatible with any Parquet reader."""

import json
import uuid
from collections.abc import Collection, Iterable, Iterator
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from deedbook import limits
from deedbook.sources import files

_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_OPEN_FILES = 64


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.range(0).select(
        *(lit(None).cast(field.dataType).alias(field.name) for field in schema)
    )


@dataclass(frozen=True)
class Table:
    """A Parquet table, optionally partitioned by one low-cardinality column."""

    spark: SparkSession
    path: str
    schema: StructType
    partition: str | None = None

    def read(self) -> DataFrame:
        """Read the table. Fails if its directory does not exist."""
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .select(*self.schema.names)
        )

    def read_or_empty(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist. Other errors propagate."""
        return (
            self.read()
            if files.exists(self.spark, self.path)
            else empty_table(self.spark, self.schema)
        )

    def replace(self, df: DataFrame) -> int:
        """Overwrite the whole table with ``df`` and return the number of rows written."""
        files.ensure_replaceable(self.spark, self.path, self.partition)
        observation = Observation()
        observed_df = df.select(*self.schema.names).observe(
            observation, count("*").alias("rows")
        )
        observed_df.write.option("partitionOverwriteMode", "static").parquet(
            self.path, "overwrite", self.partition
        )
        return observation.get["rows"]

    def rewrite(self, df: DataFrame) -> None:
        """Overwrite the table via a sibling staging directory, so ``df`` can safely read from the table itself."""
        files.ensure_replaceable(self.spark, self.path, self.partition)
        with files.temporary_folder(self.spark, f"{self.path}/..") as staging_dir:
            Table(self.spark, staging_dir, self.schema, self.partition).replace(df)
            self.replace(empty_table(self.spark, self.schema))
            for name in files.list_names(self.spark, staging_dir):
                if name[0] not in "._":
                    files.move(
                        self.spark, f"{staging_dir}/{name}", f"{self.path}/{name}"
                    )

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to the table as new files."""
        df.select(*self.schema.names).write.parquet(self.path, "append", self.partition)

    def replace_partitions(self, df: DataFrame, partition_values: Collection) -> None:
        """Overwrite the given partitions with ``df``, leaving the others unchanged."""
        partition_dirs = [
            f"{self.path}/{self.partition}={value}" for value in partition_values
        ]
        old_files = {
            partition_dir: files.list_names(self.spark, partition_dir)
            for partition_dir in partition_dirs
        }
        writer = df.select(*self.schema.names).write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self.path, "overwrite", self.partition)

        # Dynamic overwrite skips partitions with no incoming rows. Only those keep their old files, so truncate them.
        for partition_dir, file_names in old_files.items():
            if file_names and file_names == files.list_names(self.spark, partition_dir):
                empty_df = empty_table(self.spark, self.schema).drop(self.partition)
                Table(self.spark, partition_dir, empty_df.schema).replace(empty_df)

    def gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` by the partition column to avoid small files. Large partitions are still split."""
        return df.select(*self.schema.names).hint("rebalance", self.partition)

    def fills_files(self, file_rows: float) -> bool:
        """Return whether ``file_rows``, the average rows per task and partition, is enough to skip rebalancing."""
        return file_rows >= limits.FILE_ROWS.of(self.spark)

    def partitions_of(self, df: DataFrame) -> list:
        """Return the sorted distinct partition values in ``df``."""
        return sorted(row[0] for row in df.select(self.partition).distinct().collect())


class JournaledTable(Table):
    """A partitioned, single-writer table with a write-ahead journal for read-modify-write updates.

    Partition overwrites are not atomic, so a job that fails midway would destroy its own input. New rows are
    therefore staged and logged in a journal inside the table directory, with labels identifying the batches
    they contain. ``recover`` completes an interrupted commit and tells the next job which batches to skip.

    Superseded partitions are retained in the journal under ``*/before`` and are never read again.
    """

    def start(
        self,
        df: DataFrame,
        labels: Iterable[str],
        file_rows: float = 0,
        scattered: DataFrame | None = None,
    ) -> None:
        """Overwrite the table with ``df`` and ``scattered``, and log their batch labels in a new journal.

        ``df`` is written without a shuffle if ``file_rows`` is enough to fill a file. All other rows are rebalanced.
        """
        if self.fills_files(file_rows):
            direct_df = df.select(*self.schema.names)
            with _use_concurrent_writers(self.spark):
                self.replace(
                    direct_df
                    if scattered is None
                    else direct_df.unionByName(self.gathered(scattered))
                )
        else:
            self.replace(
                self.gathered(df if scattered is None else df.unionByName(scattered))
            )
        self._note(labels)

    def complete(
        self,
        temp_partition: str,
        df: DataFrame,
        labels: Iterable[str],
        file_rows: float,
    ) -> int:
        """Append ``df`` to a table started without labels, drop ``temp_partition``, and return the appended row count.

        As in ``start``, only a large ``file_rows`` enables unsorted writes, which changes a session setting.
        Labels are logged last, so after a failure the table still has none and is rebuilt from scratch.
        """
        observation = Observation()
        with (
            _use_concurrent_writers(self.spark)
            if self.fills_files(file_rows)
            else nullcontext()
        ):
            self.append(
                self.gathered(df).observe(observation, count("*").alias("rows"))
            )
        self._publish(uuid.uuid4().hex, [temp_partition], labels)
        return observation.get["rows"]

    def recover(self) -> set[str]:
        """Complete any interrupted commit and return the labels of all batches in the table."""
        latest_entry = self._latest()
        if "staged" in latest_entry:
            self._publish(
                latest_entry["staged"],
                latest_entry["partitions"],
                latest_entry["labels"],
            )
        return set(latest_entry.get("labels", ()))

    def commit(
        self, df: DataFrame, partition_values: Collection, labels: Iterable[str] = ()
    ) -> None:
        """Replace the given partitions and all deltas with ``df``, and add the batch labels.

        After a failure, the commit is recovered in full or not at all. Rows are written once, then moved into place.
        """
        labels = self.recover().union(labels)
        commit_id = uuid.uuid4().hex
        if partition_values:
            Table(
                self.spark,
                f"{self._journal}/{commit_id}/after",
                self.schema,
                self.partition,
            ).replace(df)
            self._note(labels, staged=commit_id, partitions=list(partition_values))
        self._publish(commit_id, partition_values, labels)

    def stage_delta(self, df: DataFrame) -> Table:
        """Stage ``df`` as a delta in the journal directory. It is not visible until ``commit_delta``."""
        delta = Table(
            self.spark, f"{self._journal}/delta-{uuid.uuid4().hex}", self.schema
        )
        delta.replace(df)
        return delta

    def commit_delta(self, delta: Table, labels: Iterable[str]) -> None:
        """Atomically commit a staged delta and its labels without modifying any partition."""
        labels = self.recover().union(labels)
        self._note(
            labels,
            deltas=[*self._latest().get("deltas", ()), delta.path.rpartition("/")[2]],
        )

    def read_deltas(self) -> DataFrame | None:
        """Read all deltas since the last ``commit``, which ``read`` excludes. Return None if there are none."""
        paths = [f"{self._journal}/{name}" for name in self._latest().get("deltas", ())]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else None

    def delta_count(self) -> int:
        """Return the number of deltas that ``read_deltas`` reads."""
        return len(self._latest().get("deltas", ()))

    @property
    def _journal(self) -> str:
        return f"{self.path}/_journal"

    def _entries(self) -> list[str]:
        return [
            name
            for name in files.list_names(self.spark, self._journal)
            if name.endswith(".json")
        ]

    def _latest(self) -> dict:
        entries = self._entries()
        return (
            json.loads(files.read_text(self.spark, f"{self._journal}/{entries[-1]}"))
            if entries
            else {}
        )

    def _note(self, labels: Iterable[str], **state: object) -> None:
        entry = json.dumps({"labels": sorted(labels), **state})
        files.create_text(
            self.spark, f"{self._journal}/{len(self._entries()):08d}.json", entry
        )

    def _publish(
        self, commit_id: str, partition_values: Collection, labels: Iterable[str]
    ) -> None:
        """Swap in the staged partitions. Each step is idempotent, so a retry resumes where the last attempt failed."""
        for value in partition_values:
            name = f"{self.partition}={value}"
            partition_dir = f"{self.path}/{name}"
            old_dir, new_dir = (
                f"{self._journal}/{commit_id}/{version}/{name}"
                for version in ("before", "after")
            )
            if not files.exists(self.spark, old_dir):
                files.make_folder(self.spark, partition_dir)
                files.move(self.spark, partition_dir, old_dir)
            if files.exists(self.spark, new_dir):
                files.move(self.spark, new_dir, partition_dir)
        self._note(labels)


@contextmanager
def _use_concurrent_writers(spark: SparkSession) -> Iterator[None]:
    """Temporarily let each task keep one file open per partition, avoiding a sort that would spill to disk.

    A task that exceeds the open file limit sorts its remaining rows. An existing session setting is not overridden.
    """
    if spark.conf.get(_OPEN_FILES_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_OPEN_FILES_SETTING, _MAX_OPEN_FILES)
    try:
        yield
    finally:
        spark.conf.unset(_OPEN_FILES_SETTING)
