"""Test data builders and assertion helpers. All IDs, addresses and places are synthetic."""

import csv
import io
import json
import math
import uuid
from collections.abc import Callable, Iterable, Sequence
from datetime import date
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from deedbook import schemas
from deedbook.operators.cleaning import clean_sales
from deedbook.operators.enrichment import enrich

BASELINE_DAY = "2018-05-04"
BNO_DAY = "2022-03-10"

INPUT_TABLE_NAMES = (
    "price_paid",
    "monthly_updates",
    "landed_lines",
    "community_areas",
    "area_documents",
    "study_windows",
)


def make_record(
    transaction_id="id", price=100_000, day=BASELINE_DAY, postcode="N1 1AA", **other
) -> dict:
    """Build a raw record whose default values pass all cleaning rules."""
    return {
        **dict.fromkeys(schemas.RECORD.names),
        "transaction_id": transaction_id,
        "price": price,
        "transfer_date": f"{day} 00:00",
        "postcode": postcode,
        "property_type": "D",
        "old_new": "N",
        "duration": "F",
        "paon": "1",
        "street": "MILL ROAD",
        "town_city": "OAKHAM",
        "district": "VALE",
        "county": "SHIRE",
        "ppd_type": "A",
        "record_status": "A",
        **other,
    }


def update(month: int, transaction_id="id", status="A", **other) -> dict:
    """Build an update record with a batch date in the given month of 2026."""
    return make_record(
        transaction_id, record_status=status, batch_date=date(2026, month, 1), **other
    )


def make_area(tier, *postcodes, **other) -> dict:
    location = {
        "county": "SHIRE",
        "town": "Oakham",
        "latitude": 52.5,
        "longitude": -1.5,
    }
    return {
        **dict.fromkeys(schemas.AREA.names),
        **location,
        "hk_concentration": tier,
        "postcodes": [*postcodes],
        **other,
    }


AREAS = [make_area("high", "H1", "H2", "H3"), make_area("medium", "M1", "M2")]


def create_df(
    spark: SparkSession, rows: Sequence, schema: StructType | str = schemas.RECORD
) -> DataFrame:
    """Create a DataFrame from dicts or tuples."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_batch_df(spark: SparkSession, rows: Sequence[dict]) -> DataFrame:
    return create_df(spark, rows, schemas.BATCH_RECORD)


def create_sales_df(
    spark: SparkSession, records: Sequence[dict], areas: Sequence[dict] = AREAS
) -> DataFrame:
    """Create a cleaned and enriched sales DataFrame from raw records."""
    return enrich(
        clean_sales(create_df(spark, records)), create_df(spark, areas, schemas.AREA)
    )


def write_parquet(path: Path, rows: Sequence[dict], schema: StructType) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), path)


def csv_line(row: dict, quoting: int = csv.QUOTE_ALL) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(
        row[name] for name in schemas.RECORD.names
    )
    return buffer.getvalue()


def write_text(path: Path, text: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, encoding="utf-8")
    return str(path)


def write_yearly_csv(landing_dir: Path, year: int, rows: Iterable[dict]) -> None:
    write_text(
        landing_dir / "historical" / f"pp-{year}.csv", "\n".join(map(csv_line, rows))
    )


def write_monthly_csv(landing_dir: Path, month: str, rows: Iterable[dict]) -> str:
    return write_text(
        landing_dir / "monthly" / month / f"pp-{month}.csv",
        "\n".join(map(csv_line, rows)),
    )


def write_area_list(path: Path, areas: Sequence[dict] = AREAS) -> str:
    return write_text(path, json.dumps({"version": "1", "areas": areas}, indent=2))


def create_duckdb_connection(input_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in INPUT_TABLE_NAMES:
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{input_dir}/{table}.parquet'"
        )
    return connection


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first, optionally selecting only the given columns."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()),
        key=_row_sort_key,
    )


def collect_sorted_values(df: DataFrame, column: str) -> list:
    return [value for value, in collect_sorted_rows(df, column)]


def assert_same_rows(
    actual: Iterable[tuple], expected: Iterable[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that the rows are equal as multisets, comparing floats within the tolerance."""
    actual = sorted(actual, key=_row_sort_key)
    expected = sorted(expected, key=_row_sort_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert all(
            _values_match(*pair, tolerance)
            for pair in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain`` in formatted mode."""
    jvm = df.sparkSession._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def get_recent_physical_plans(spark: SparkSession, actions: int = 1) -> str:
    """Return the physical plans of the session's most recent actions, including writes."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = (
        spark._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .takeRight(actions)
    )
    return "\n".join(
        executions.apply(index).physicalPlanDescription() for index in range(actions)
    )


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run the action and return the number of rows its Spark jobs read from files."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    return sum(
        store.lastStageAttempt(stage).inputRecords()
        for stage in stages
        if tracker.getStageInfo(stage)
    )


def _row_sort_key(row: Sequence) -> tuple:
    key_parts = [
        (value is not None, repr(value) if isinstance(value, list) else value)
        for value in row
    ]
    return tuple(
        (not_null, round(value, 5) if isinstance(value, float) else value)
        for not_null, value in key_parts
    )


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected
