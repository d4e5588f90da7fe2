"""Readers for the landing directory, which holds headerless CSV files as published by the registry.

    historical/pp-YYYY.csv            historical records, one file per year
    monthly/YYYY-MM/pp-YYYY-MM.csv    additions, corrections and deletions, one file per month

Each path may also be a directory of part files. Blank lines are skipped, empty and missing
fields are null, extra fields are ignored, and a malformed price is null rather than an error.
"""

from collections.abc import Iterable, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    from_csv,
    inline,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    replace,
    transform,
    when,
)

from deedbook import schemas
from deedbook.functions.figures import parse_price
from deedbook.sources import files
from deedbook.sources.tables import empty_table

HISTORICAL = "historical"
MONTHLY = "monthly"

YEARLY_RECORD = schemas.struct_of(schemas.RECORD, file_year=schemas.INT)
MONTHLY_RECORD = schemas.struct_of(schemas.RECORD, batch_month=schemas.STRING)

# The registry's CSV dialect: no header, and a quote inside a quoted field is doubled.
_MAX_PARSER_COLUMNS = 20_480
_CSV_OPTIONS = {"quote": '"', "escape": '"', "maxColumns": str(_MAX_PARSER_COLUMNS)}
# A quote counts as an opening quote only at the start of a field.
_QUOTED_FIELD_PATTERN = '"(?:[^"]++|"")*+'
_TEXT_FIELDS = schemas.struct_of(**dict.fromkeys(schemas.RECORD.names, schemas.STRING))
_MONTH_GLOB = "[0-9][0-9][0-9][0-9]-[0-9][0-9]"


def read_bronze(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read the records from all CSV files at or under ``paths``."""
    return parse_lines(read_lines(spark, paths)).select(*schemas.RECORD.names)


def landed_years(
    spark: SparkSession, landing_dir: str, years: Iterable[int]
) -> list[int]:
    """Return the sorted subset of ``years`` that have a file in the landing directory."""
    file_names = files.list_names(spark, f"{landing_dir}/{HISTORICAL}")
    return sorted(year for year in set(years) if f"pp-{year}.csv" in file_names)


def read_years(
    spark: SparkSession, landing_dir: str, years: Iterable[int]
) -> DataFrame:
    """Read the files for ``years`` in a single scan and add ``file_year``. Missing files are skipped."""
    paths = [
        f"{landing_dir}/{HISTORICAL}/pp-{year}.csv"
        for year in landed_years(spark, landing_dir, years)
    ]
    if not paths:
        return empty_table(spark, YEARLY_RECORD)
    file_year = _extract_from_file_path(rf".*/{HISTORICAL}/pp-(\d+)\.csv")
    return parse_lines(read_lines(spark, paths)).select(
        *schemas.RECORD.names, file_year.cast("int").alias("file_year")
    )


def stream_monthly_files(
    spark: SparkSession, landing_dir: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Stream records from the monthly files, adding the arrival month as ``batch_month``."""
    # The default maxFileAge skips files over a week older than the newest one, such as a restored month.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    records_df = parse_lines(
        _as_lines(
            reader.text(f"{landing_dir}/{MONTHLY}/{_MONTH_GLOB}/pp-{_MONTH_GLOB}.csv")
        )
    )
    return records_df.select(
        *schemas.RECORD.names,
        _extract_from_file_path(rf".*/{MONTHLY}/([\d-]+)/pp-").alias("batch_month"),
    )


def read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read the raw lines of all files at or under ``paths`` as ``file_path`` and ``line_text``."""
    return _as_lines(spark.read.text(paths, recursiveFileLookup=True))


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each non-blank ``line_text`` into sixteen columns and flag lines with too few fields as ``is_short``.

    A line is short if its last field parses as null but becomes non-null once the line is padded with extra fields.
    """
    line = col("line_text")
    last_field = schemas.RECORD.names[-1]
    # Use a generator so each line is parsed once, however many filters reference its fields.
    parsed_df = lines_df.filter(line.rlike(r"\S")).select(
        "*", inline(array(_parse_fields(line)))
    )
    # The quote in the first padding field closes any unterminated quoted field.
    padded_fields = _parse_fields(concat(line, lit(',x"' + ",x" * len(schemas.RECORD))))
    is_short = col(last_field).isNull() & padded_fields[last_field].isNotNull()
    return parsed_df.withColumns(
        {"price": parse_price(col("price")), "is_short": is_short}
    )


def restore_landing(
    lines_df: DataFrame,
    landing_dir: str,
    subdirs: Sequence[str] = (HISTORICAL, MONTHLY),
) -> None:
    """Restore archived lines (``file_path``, ``line_text``) into ``subdirs`` of a new landing directory.

    Each file becomes a directory of part files, written in parallel. Paths outside ``subdirs`` are skipped.
    """
    spark = lines_df.sparkSession
    path = col("file_path")
    is_allowed = path.rlike(rf"\A({'|'.join(subdirs)})(/[^/]+)+\z") & ~path.rlike(
        r"/\.\.?(/|\z)"
    )
    for subdir in subdirs:
        files.make_folder(spark, f"{landing_dir}/{subdir}")
    with files.temporary_folder(spark, landing_dir) as staging_dir:
        lines_df.filter(is_allowed).select("file_path", "line_text").write.partitionBy(
            "file_path"
        ).text(staging_dir)
        for name in files.list_names(spark, staging_dir):
            if name.startswith("file_path="):
                files.move(
                    spark,
                    f"{staging_dir}/{name}",
                    f"{landing_dir}/{unquote(name.removeprefix('file_path='))}",
                )


def _as_lines(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        col("_metadata.file_path").alias("file_path"), col("value").alias("line_text")
    )


def _parse_fields(line: Column) -> Column:
    """Parse a CSV line, first dropping extra fields if it is long enough to exceed the parser's ``maxColumns``."""
    safe_line = when(octet_length(line) < _MAX_PARSER_COLUMNS, line).otherwise(
        _drop_extra_fields(line)
    )
    return from_csv(safe_line, _TEXT_FIELDS.simpleString(), _CSV_OPTIONS)


def _drop_extra_fields(line: Column) -> Column:
    """Truncate a line to its first sixteen fields, quoting each so the parser cannot split it further."""

    def quote_field(field: Column) -> Column:
        escaped = concat(lit('"'), replace(field, lit('"'), lit('""')), lit('"'))
        return when(field.rlike(rf'\A{_QUOTED_FIELD_PATTERN}"\z'), field).otherwise(
            escaped
        )

    fields = regexp_extract_all(
        concat(lit(","), line), lit(f",((?:{_QUOTED_FIELD_PATTERN})?[^,]*+)")
    )
    return array_join(
        transform(F.slice(fields, 1, len(schemas.RECORD)), quote_field), ","
    )


def _extract_from_file_path(pattern: str) -> Column:
    return regexp_extract("file_path", pattern, 1)
