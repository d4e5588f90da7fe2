"""Spreadsheet-compatible CSV exports that round-trip without losing numeric precision."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from deedbook.sources import files

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_csv(df: DataFrame, output_dir: str, title: str) -> str:
    """Overwrite the export directory named after ``title`` and return its path. Each part file has a header."""
    path = f"{output_dir}/{title.lower().replace(' ', '_')}.csv"
    files.ensure_replaceable(df.sparkSession, path)
    df.write.options(**_CSV_OPTIONS).csv(path, "overwrite")
    return path


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV export. Empty strings become null, and a header that does not match the schema is an error."""
    return spark.read.options(
        multiLine=True, enforceSchema=False, mode="FAILFAST", **_CSV_OPTIONS
    ).csv(path, schema)
