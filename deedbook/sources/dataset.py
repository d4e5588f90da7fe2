"""Readers for input tables, each stored as a Parquet file or directory named ``<table>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from deedbook import schemas


@dataclass(frozen=True)
class Dataset:
    spark: SparkSession
    folder: str

    def history(self) -> DataFrame:
        """Read ``price_paid``, the raw records from the yearly files."""
        return self._read("price_paid", schemas.RECORD)

    def updates(self) -> DataFrame:
        """Read ``monthly_updates``, the raw records from the monthly files with their ``batch_date``."""
        return self._read("monthly_updates", schemas.BATCH_RECORD)

    def update_stream(self, bytes_per_trigger: int = 256 * 2**30) -> DataFrame:
        """Read ``monthly_updates`` as a streaming file source."""
        reader = self.spark.readStream.schema(schemas.BATCH_RECORD).option(
            "maxBytesPerTrigger", bytes_per_trigger
        )
        # The streaming file source rejects a single file path but accepts a glob that matches one file.
        return reader.parquet(f"{self.folder}/{{monthly_updates.parquet}}")

    def landed_lines(self) -> DataFrame:
        """Read ``landed_lines``, an archived landing directory with one row per line of each CSV file."""
        return self._read("landed_lines", schemas.LANDED_LINE)

    def areas(self) -> DataFrame:
        """Read ``community_areas``, the active area list."""
        return self._read("community_areas", schemas.AREA)

    def area_documents(self) -> DataFrame:
        """Read ``area_documents``, the proposed alternative area lists as raw JSON."""
        return self._read("area_documents", schemas.TEXT_FILE)

    def windows(self) -> DataFrame:
        """Read ``study_windows``, a calendar of additional policy, tax and credit periods."""
        return self._read("study_windows", schemas.STUDY_WINDOW)

    def _read(self, table_name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            f"{self.folder}/{table_name}.parquet"
        )
