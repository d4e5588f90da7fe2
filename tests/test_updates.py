"""Tests for batch and streaming table updates, covering duplicates, out-of-order data and failure recovery."""

import math
import re
from contextlib import contextmanager
from datetime import date
from hashlib import sha256
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, format_string

from deedbook import limits, schemas
from deedbook.operators import gold, joins, records
from deedbook.operators.cleaning import clean_sales, select_silver
from deedbook.operators.enrichment import enrich
from deedbook.operators.joins import Lookup
from deedbook.plans.compaction import compact_silver
from deedbook.plans.live_gold import LiveGoldTable
from deedbook.plans.register import Register
from deedbook.plans.silver import append_batches, upsert_silver
from deedbook.quality import batches as batch_audits
from deedbook.quality.batches import sale_versions, get_versions_as_of
from deedbook.sources import files
from deedbook.sources.lake import read_silver, silver_table, write_silver
from deedbook.sources.tables import JournaledTable, Table
from deedbook.streaming import ingest, monitors, upserts
from tests.support import (
    AREAS,
    BNO_DAY,
    create_batch_df,
    create_df,
    get_recent_physical_plans,
    get_physical_plan,
    make_record,
    collect_sorted_rows,
    count_rows_read,
    update,
    collect_sorted_values,
    write_parquet,
)

HISTORY = [
    make_record("untouched", 10, "2017-03-01", "M1 1AA"),
    make_record("moved", 20, "2019-03-01", "H1 1AA"),
    make_record("deleted", 30),
    make_record("restored", 40),
    make_record("spoilt", 50),
    make_record("corrected", 60),
    make_record("neighbour", 65),
    make_record(None, 70),
]
UPDATES = [
    update(1, "deleted", price=31),
    update(1, "restored", "D"),
    update(1, None, price=71),
    update(1, None, price=71),
    update(2, "moved", price=21, day=BNO_DAY),
    update(2, "deleted", "D"),
    update(2, "deleted", price=32),
    update(2, "unknown", "D"),
    update(2, None, "D"),
    update(3, "restored", price=41),
    update(3, "restored", price=42),
    update(3, "spoilt", price=0),
    update(3, "corrected", "C", price=61),
]
EXPECTED_CURRENT_PRICES = [0, 10, 21, 42, 60, 65, 70, 71, 71]

# The invalid dates are synthetic test data.
EDGE_CASE_HISTORIES = {
    "empty": [],
    "no ids": [make_record(None), make_record(None)],
    "no dates": [
        make_record("a", transfer_date=None),
        make_record("b", day="2018-02-30"),
        make_record("b", transfer_date=""),
    ],
    "all twice": [
        *HISTORY,
        *HISTORY,
        make_record("neighbour", record_status="D"),
        make_record("untouched", 11, postcode=None),
    ],
}


class SimulatedJobFailure(Exception):
    """Raised to simulate the job being killed."""


@pytest.fixture
def history(spark):
    return create_df(spark, HISTORY)


@pytest.fixture
def updates(spark):
    return create_batch_df(spark, UPDATES)


@pytest.fixture
def areas(spark):
    return create_df(spark, AREAS, schemas.AREA)


@pytest.fixture
def deliver(spark, tmp_path):
    """Write each list of records to a file and return a stream of all files so far, one per micro-batch."""
    landing_dir = tmp_path / "deliveries"
    landing_dir.mkdir()

    def write_deliveries(*deliveries):
        for delivery in deliveries:
            write_parquet(
                landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet",
                delivery,
                schemas.BATCH_RECORD,
            )
        return (
            spark.readStream.schema(schemas.BATCH_RECORD)
            .option("maxFilesPerTrigger", 1)
            .parquet(str(landing_dir))
        )

    return write_deliveries


@pytest.fixture
def long_history(spark):
    """Return the history plus two records that share a new ID and 500 sales that no other record refers to."""
    unrelated_records = [make_record(f"bystander {i}") for i in range(500)]
    return create_df(
        spark,
        [
            *HISTORY,
            make_record("twice", 1),
            make_record("twice", 2),
            *unrelated_records,
        ],
    )


@pytest.fixture
def history_file(spark, tmp_path):
    """Return a Parquet-backed history of 1,000 records, nearly all of them 2018 sales with unique IDs."""
    duplicates = [make_record("twice", 1), make_record("twice", 2)]
    unrelated_records = [
        make_record(f"bystander {i}")
        for i in range(1000 - len(HISTORY) - len(duplicates))
    ]
    write_parquet(
        tmp_path / "history.parquet",
        HISTORY + duplicates + unrelated_records,
        schemas.RECORD,
    )
    return spark.read.parquet(str(tmp_path / "history.parquet"))


@pytest.fixture
def rows_given_to(monkeypatch):
    """Spy on a function and return a list that records the row count of each call's first DataFrame argument."""

    def spy_on(owner, name: str) -> list[int]:
        original, row_counts = getattr(owner, name), []

        def wrapper(*args, **kwargs):
            row_counts.append(
                next(arg for arg in args if isinstance(arg, DataFrame)).count()
            )
            return original(*args, **kwargs)

        monkeypatch.setattr(owner, name, wrapper)
        return row_counts

    return spy_on


@contextmanager
def stopping(owner: type, method: str, last_act=None):
    """Patch ``method`` to call ``last_act``, if given, and then raise. Expect the block to fail."""

    def fail(*args):
        if last_act is not None:
            last_act(*args)
        raise SimulatedJobFailure

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        (SimulatedJobFailure, StreamingQueryException)
    ):
        patch.setattr(owner, method, fail)
        yield


@contextmanager
def stopping_after_moves(moves: int):
    """Inject a failure after ``moves`` partitions have been moved in or out. Expect the block to fail."""
    original_move, move_counter = files.move, count(1)

    def failing_move(spark, source, target):
        original_move(spark, source, target)
        if "=" in Path(source).name and next(move_counter) == moves:
            raise SimulatedJobFailure

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(files, "move", failing_move)
        yield


def list_data_files(table_path: Path) -> set[Path]:
    return set(table_path.glob("*=*/*.parquet"))


def generate_sales_df(spark, num_sales: int, years: int, tasks: int) -> DataFrame:
    """Generate records with unique IDs, with every year present in each Spark partition."""
    base_df = spark.range(num_sales, numPartitions=tasks).crossJoin(
        broadcast(create_df(spark, [make_record()]))
    )
    transfer_date = format_string("%d-05-04 00:00", 2024 - col("id") % years)
    return base_df.withColumns(
        {records.ID: col("id").cast("string"), "transfer_date": transfer_date}
    ).drop("id")


def month(updates, month_number):
    return updates.filter(updates.batch_date == date(2026, month_number, 1))


def test_deduplication_keeps_greatest_record_intact(spark):
    duplicates = [
        make_record("a", 1, county="Z"),
        make_record("a", 2, county=None),
        make_record("a", None),
    ]
    deduped_df = records.dedupe_transactions(
        create_df(
            spark, [*duplicates, make_record("A"), make_record(None), make_record(None)]
        )
    )
    assert collect_sorted_rows(deduped_df, "transaction_id", "county", "copies") == [
        (None, "SHIRE", 1),
        (None, "SHIRE", 1),
        ("A", "SHIRE", 1),
        ("a", None, 3),
    ]
    assert collect_sorted_values(
        records.dedupe_transactions(create_df(spark, duplicates), order_by=["county"]),
        "price",
    ) == [1]


@pytest.mark.parametrize("max_broadcast_rows", [100, 0])
def test_batch_merge_is_order_independent_and_idempotent(
    spark, history, updates, tmp_path, set_limit, max_broadcast_rows
):
    set_limit(limits.BROADCAST_ROWS, max_broadcast_rows)
    for month_number in (3, 2, 1, 2):
        Register(spark, str(tmp_path)).open(history).merge_batches(
            month(updates, month_number)
        )
    register = Register(spark, str(tmp_path))
    register.merge_batches(updates)
    assert collect_sorted_values(register.read(), "price") == EXPECTED_CURRENT_PRICES
    assert collect_sorted_rows(register.read()) == collect_sorted_rows(
        records.merge_monthly(history, updates)
    )


def test_read_after_large_merge_shuffles_only_replaced_records(
    spark, long_history, updates, tmp_path, set_limit, rows_given_to
):
    expected = collect_sorted_rows(records.merge_monthly(long_history, updates))
    set_limit(limits.BROADCAST_ROWS, 2)
    register = Register(spark, str(tmp_path)).open(long_history)
    register.merge_batches(updates)
    dedupe_counts = rows_given_to(records, "greatest_per_sale")
    join_counts = rows_given_to(joins, "_join_salted")
    assert collect_sorted_rows(register.read()) == expected
    assert (dedupe_counts, join_counts) == ([], [4])


def test_register_merges_late_arriving_batch_records(spark, history, tmp_path):
    initial_records = [
        update(1, "a", price=1),
        update(1, "restored", "D"),
        update(1, None, price=2),
    ]
    late_records = [
        update(1, "b", price=3),
        update(1, "restored", price=4),
        update(1, None, price=2),
    ]
    final_records = [update(1, "c", price=5), update(1, None, price=6)]
    register = Register(spark, str(tmp_path)).open(history)
    for delivery in (
        initial_records,
        initial_records + late_records,
        initial_records + late_records,
        final_records,
    ):
        register.merge_batches(create_batch_df(spark, delivery))
    assert collect_sorted_rows(register.read()) == collect_sorted_rows(
        records.merge_monthly(
            history,
            create_batch_df(spark, initial_records + late_records + final_records),
        )
    )


def test_silver_rejects_late_arriving_batch_records(spark, history, tmp_path):
    upsert_silver(history, create_batch_df(spark, [update(1, "a")]), str(tmp_path))
    for delivery in ([update(1, "a"), update(1, "b")], [update(1, "b")]):
        with pytest.raises(ValueError, match="2026-01-01"):
            upsert_silver(history, create_batch_df(spark, delivery), str(tmp_path))


def test_register_merges_preserve_existing_files_until_compaction(
    spark, history, updates, tmp_path
):
    register = Register(spark, str(tmp_path)).open(history)
    old_files = list_data_files(tmp_path)
    for month_number in (2, 3):
        register.merge_batches(month(updates, month_number))
    merged_rows = collect_sorted_rows(register.read())
    assert list_data_files(tmp_path) == old_files

    with stopping_after_moves(3):
        register.compact()
    register.compact()
    assert (
        collect_sorted_rows(
            spark.read.parquet(str(tmp_path))
            .filter("section != 'deleted'")
            .drop("section")
        )
        == merged_rows
    )
    assert {file.parent.name for file in list_data_files(tmp_path) & old_files} == {
        "section=2017"
    }
    register.merge_batches(updates)
    assert collect_sorted_values(register.read(), "price") == EXPECTED_CURRENT_PRICES


def test_compaction_rewrites_only_fragmented_partitions_and_recovers_from_failure(
    spark, history, tmp_path
):
    write_silver(clean_sales(history), str(tmp_path))
    new_records = [
        update(month_number, None, day=day, street="")
        for month_number in (1, 2, 3)
        for day in ("2018-05-04", BNO_DAY)
    ]
    append_batches(create_batch_df(spark, new_records), str(tmp_path))
    expected = collect_sorted_rows(read_silver(spark, str(tmp_path)))
    old_files = list_data_files(tmp_path)

    compact_silver(spark, str(tmp_path), target_bytes=1000)
    assert list_data_files(tmp_path) == old_files
    with stopping_after_moves(1):
        compact_silver(spark, str(tmp_path))
    compact_silver(spark, str(tmp_path))
    assert collect_sorted_rows(read_silver(spark, str(tmp_path))) == expected
    assert len(list_data_files(tmp_path)) == 4
    assert {file.parent.name for file in list_data_files(tmp_path) & old_files} == {
        "year=2017",
        "year=2019",
    }


def test_compaction_uses_target_file_size_and_reports_stats_per_year(spark, tmp_path):
    sales_df = clean_sales(create_df(spark, [make_record(str(i)) for i in range(600)]))
    write_silver(sales_df.repartition(12), str(tmp_path), grouped_by_year=True)
    target_bytes = (
        sum(file.stat().st_size for file in list_data_files(tmp_path)) // 3 + 1
    )
    before, after = compact_silver(spark, str(tmp_path), target_bytes)["2018"]
    assert (before.files, before.rows, after.files, after.rows) == (12, 600, 3, 600)


def test_compaction_uses_one_task_per_output_file(spark, tmp_path):
    new_records = [
        update(month_number, day=f"{year}-05-04")
        for month_number in (1, 2)
        for year in (2018, 2019, 2020)
    ]
    append_batches(create_batch_df(spark, new_records), str(tmp_path))
    compact_silver(spark, str(tmp_path))
    task_ids = [file.name.split("-")[1] for file in list_data_files(tmp_path)]
    assert len(task_ids) == len(set(task_ids)) == 3


def test_compaction_splits_oversized_file_in_fragmented_partition(spark, tmp_path):
    sales_df = clean_sales(
        create_df(
            spark, [make_record(sha256(b"%d" % i).hexdigest()) for i in range(3000)]
        )
    )
    write_silver(sales_df.coalesce(1), str(tmp_path), grouped_by_year=True)
    target_bytes = sum(file.stat().st_size for file in list_data_files(tmp_path)) // 3
    silver_table(spark, str(tmp_path)).append(sales_df.limit(12).repartition(12))
    expected = collect_sorted_rows(read_silver(spark, str(tmp_path)))
    before, after = compact_silver(spark, str(tmp_path), target_bytes)["2018"]
    assert after.files <= math.ceil(2 * before.size / target_bytes) < before.files
    assert (
        max(file.stat().st_size for file in list_data_files(tmp_path))
        <= 2 * target_bytes
    )
    assert collect_sorted_rows(read_silver(spark, str(tmp_path))) == expected


@pytest.mark.parametrize("max_broadcast_rows", [100, 0])
def test_new_register_compares_only_records_with_duplicate_ids(
    spark, long_history, updates, tmp_path, set_limit, rows_given_to, max_broadcast_rows
):
    duplicates = [
        make_record("neighbour", 1, record_status="C"),
        make_record("untouched", record_status="D"),
        make_record(None, 70),
    ]
    history = long_history.unionByName(create_df(spark, duplicates))
    expected = collect_sorted_rows(
        records.merge_monthly(history, updates, records.WITH_CORRECTIONS)
    )
    set_limit(limits.BROADCAST_ROWS, max_broadcast_rows)
    dedupe_counts = rows_given_to(records, "greatest_per_sale")
    register = Register(spark, str(tmp_path), records.WITH_CORRECTIONS).open(history)
    assert dedupe_counts == [6]
    register.merge_batches(updates)
    assert collect_sorted_rows(register.read()) == expected


def test_corrections_apply_only_when_enabled(history, updates):
    corrected_df = records.merge_monthly(history, updates, records.WITH_CORRECTIONS)
    assert collect_sorted_rows(
        corrected_df.filter("transaction_id = 'corrected'"), "price", "record_status"
    ) == [(61, "C")]


@pytest.mark.parametrize(
    "stop",
    [
        lambda: stopping(JournaledTable, "commit"),
        lambda: stopping(files, "make_folder"),
        lambda: stopping_after_moves(1),
        lambda: stopping_after_moves(2),
    ],
    ids=[
        "before staging",
        "after staging",
        "between the old year and the new",
        "after the swap",
    ],
)
def test_silver_upsert_recovers_from_failure(history, updates, tmp_path, stop):
    with stop():
        upsert_silver(history, month(updates, 1), str(tmp_path))
    silver_df = upsert_silver(history, updates, str(tmp_path)).read()
    assert collect_sorted_rows(silver_df) == collect_sorted_rows(
        select_silver(clean_sales(records.merge_monthly(history, updates)))
    )


def test_silver_rewrites_only_affected_partitions(history, updates, tmp_path):
    upsert_silver(history, month(updates, 1), str(tmp_path))
    unaffected_files = set((tmp_path / "year=2017").iterdir())
    for month_number in (2, 3, 1):
        silver_df = upsert_silver(
            history, month(updates, month_number), str(tmp_path)
        ).read()
    assert set((tmp_path / "year=2017").iterdir()) == unaffected_files
    assert collect_sorted_values(silver_df, "price") == EXPECTED_CURRENT_PRICES[1:]
    assert collect_sorted_values(
        silver_df.filter("transaction_id = 'moved'"), "year"
    ) == ["2022"]


def test_silver_shuffles_unchanged_sales_only_once(
    long_history, updates, tmp_path, set_limit, rows_given_to
):
    expected = collect_sorted_rows(
        select_silver(clean_sales(records.merge_monthly(long_history, updates)))
    )
    set_limit(limits.BROADCAST_ROWS, 2)
    dedupe_counts = rows_given_to(records, "greatest_per_sale")
    join_counts = rows_given_to(joins, "_join_salted")
    repartition_counts = rows_given_to(Table, "gathered")
    assert (
        collect_sorted_rows(upsert_silver(long_history, updates, str(tmp_path)).read())
        == expected
    )
    assert sum(dedupe_counts + join_counts + repartition_counts) < 1.1 * len(expected)


def test_silver_plans_writes_without_extra_scan(spark, history_file, updates, tmp_path):
    rows_read = count_rows_read(
        spark, lambda: upsert_silver(history_file, updates, str(tmp_path / "silver"))
    )
    # Three scans of the history, plus one of the rewritten year partitions.
    assert round(rows_read / history_file.count()) == 4


@pytest.mark.parametrize(
    "added", [[], [update(1, "new", day=BNO_DAY)]], ids=["no additions", "a new year"]
)
def test_silver_rewrites_partition_with_only_deletions(spark, history, tmp_path, added):
    upsert_silver(history, create_batch_df(spark, []), str(tmp_path))
    old_files = list_data_files(tmp_path)
    updates = create_batch_df(
        spark, [update(1, "moved", "D"), update(1, "untouched", price=0), *added]
    )
    silver_df = upsert_silver(history, updates, str(tmp_path)).read()
    assert collect_sorted_rows(silver_df) == collect_sorted_rows(
        select_silver(clean_sales(records.merge_monthly(history, updates)))
    )
    assert {file.parent.name for file in list_data_files(tmp_path) & old_files} == {
        "year=2018"
    }


@pytest.mark.parametrize("kind", EDGE_CASE_HISTORIES)
def test_silver_initializes_from_edge_case_history(
    spark, updates, tmp_path, set_limit, kind
):
    set_limit(limits.FILE_ROWS, 1)
    history = create_df(spark, EDGE_CASE_HISTORIES[kind])
    silver_df = upsert_silver(history, updates, str(tmp_path)).read()
    assert collect_sorted_rows(silver_df) == collect_sorted_rows(
        select_silver(clean_sales(records.merge_monthly(history, updates)))
    )


def test_silver_rejects_out_of_order_batch(history, updates, tmp_path):
    upsert_silver(history, month(updates, 2), str(tmp_path))
    with pytest.raises(ValueError, match="2026-01-01"):
        upsert_silver(history, updates, str(tmp_path))


def test_versions_reproduce_point_in_time_register_snapshots(history, updates):
    versions_df = sale_versions(history, updates)
    for as_of_date in (
        date(2025, 12, 31),
        date(2026, 1, 1),
        date(2026, 2, 15),
        date(2026, 3, 1),
    ):
        expected_df = records.merge_monthly(
            history, updates.filter(updates.batch_date <= as_of_date)
        ).dropna(subset=records.ID)
        assert collect_sorted_rows(
            get_versions_as_of(versions_df, as_of_date), records.ID, "price"
        ) == collect_sorted_rows(expected_df, records.ID, "price")


@pytest.mark.parametrize("max_broadcast_rows", [100, 0])
def test_versions_compare_only_records_with_duplicate_ids(
    long_history, updates, set_limit, rows_given_to, max_broadcast_rows
):
    set_limit(limits.BROADCAST_ROWS, max_broadcast_rows)
    dedupe_counts = rows_given_to(batch_audits, "_batch_winners")
    unchanged_df = sale_versions(long_history, updates).filter(
        "transaction_id LIKE 'bystander%'"
    )
    assert (
        collect_sorted_rows(
            unchanged_df, "version_no", "valid_from", "valid_to", "end_reason"
        )
        == [(1, None, None, None)] * 500
    )
    assert dedupe_counts == [14]


@pytest.mark.parametrize("max_broadcast_rows", [100, 0])
def test_versions_handle_unique_duplicate_and_edge_case_records(
    spark, set_limit, max_broadcast_rows
):
    set_limit(limits.BROADCAST_ROWS, max_broadcast_rows)
    history = [
        make_record("", None),
        make_record("copied", 1),
        make_record("copied", 1),
        make_record("resent", 2),
        make_record("undated", 3),
    ]
    history += [
        make_record(None),
        make_record(None),
        make_record("gone", record_status="D"),
        make_record("odd", record_status=None),
    ]
    updates = [
        update(1, "new", price=4),
        update(1, "odd", price=5),
        update(1, "unknown", "D"),
        update(1, None),
    ]
    updates += [
        update(1, "resent", price=2),
        update(2, "resent", price=6),
        update(2, "new", "C"),
        update(2, "", "a"),
    ]
    updates += [make_record("undated", 7, batch_date=None)]
    versions_df = sale_versions(
        create_df(spark, history), create_batch_df(spark, updates)
    )
    assert collect_sorted_rows(
        versions_df,
        records.ID,
        "version_no",
        "price",
        "valid_from",
        "valid_to",
        "end_reason",
    ) == [
        ("", 1, None, None, None, None),
        ("copied", 1, 1, None, None, None),
        ("new", 1, 4, date(2026, 1, 1), None, None),
        ("odd", 1, 5, date(2026, 1, 1), None, None),
        ("resent", 1, 2, None, date(2026, 2, 1), "replaced"),
        ("resent", 2, 6, date(2026, 2, 1), None, None),
        ("undated", 1, 7, None, None, None),
    ]


def test_gold_refresh_replaces_only_affected_groups(
    spark, history, updates, areas, tmp_path
):
    register = Register(spark, str(tmp_path / "register")).open(history)
    live_gold = LiveGoldTable(
        register, areas, str(tmp_path / "gold"), schemas.PERIOD_TABLE
    ).open()

    # Write a sentinel value directly to the stored rows; only rows that are not recomputed will keep it.
    sentinel_rows = [
        {**row.asDict(), "avg_price": -1.0} for row in live_gold.table.read().collect()
    ]
    deliveries_path = Path(live_gold.table.path, "_deliveries.json")
    deliveries_json = deliveries_path.read_text()
    live_gold.table.replace(create_df(spark, sentinel_rows, live_gold.table.schema))
    deliveries_path.write_text(deliveries_json)

    redelivered_df = create_batch_df(
        spark, [{**HISTORY[0], "batch_date": date(2026, 3, 1)}]
    )
    for _ in range(2):
        live_gold.apply_batches(updates.unionByName(redelivered_df))
        assert collect_sorted_rows(
            live_gold.table.read(), "postcode_district", "median_price", "avg_price"
        ) == [
            ("M1", 10, -1),
            ("N1", 21, 21),
            ("N1", 67.5, 63.17),
        ]


@pytest.mark.parametrize(
    ("name", "years"),
    [(schemas.PERIOD_TABLE, {2021, 2022}), (schemas.MONTHLY_TABLE, {2022})],
)
def test_gold_recompute_prunes_partitions_to_affected_years(
    spark, areas, tmp_path, monkeypatch, name, years
):
    history = create_df(
        spark,
        [make_record(str(year), day=f"{year}-09-01") for year in range(2017, 2025)],
    )
    register = Register(spark, str(tmp_path / "register")).open(history)
    live_gold = LiveGoldTable(register, areas, str(tmp_path / "gold"), name).open()
    original_read, scanned_years = register.read, []

    def spy_read(*args):
        df = original_read(*args)
        scanned_years.append(
            {int(day[:4]) for day in collect_sorted_values(df, "transfer_date")}
        )
        assert "PartitionFilters" in get_physical_plan(df)
        return df

    monkeypatch.setattr(register, "read", spy_read)
    live_gold.apply_batches(create_batch_df(spark, [update(1, "late", day=BNO_DAY)]))
    assert scanned_years == [set(range(2017, 2025)), years]


def test_gold_refresh_scans_large_history_only_twice(
    spark, history_file, updates, areas, tmp_path, set_limit
):
    set_limit(limits.FILE_ROWS, 1)
    register = Register(spark, str(tmp_path / "register"))
    live_gold = LiveGoldTable(
        register, areas, str(tmp_path / "gold"), schemas.PERIOD_TABLE
    )
    steps = [
        lambda: register.open(history_file, month(updates, 1)),
        live_gold.open,
        lambda: live_gold.apply_batches(updates),
    ]
    assert [
        round(count_rows_read(spark, step) / history_file.count()) for step in steps
    ] == [2, 1, 2]


@pytest.mark.parametrize("kind", EDGE_CASE_HISTORIES)
@pytest.mark.parametrize(("max_broadcast_rows", "file_rows"), [(100, 1), (0, 100)])
def test_register_initializes_from_edge_case_history(
    spark, tmp_path, set_limit, kind, max_broadcast_rows, file_rows
):
    set_limit(limits.BROADCAST_ROWS, max_broadcast_rows)
    set_limit(limits.FILE_ROWS, file_rows)
    history = create_df(spark, EDGE_CASE_HISTORIES[kind])
    stored_df = (
        Register(spark, str(tmp_path)).open(history).table.read().drop("section")
    )
    assert collect_sorted_rows(stored_df) == collect_sorted_rows(
        records.deciding_records(records.union_history_and_updates(history))
    )


@pytest.mark.parametrize(
    "stop",
    [
        lambda: stopping(Table, "append"),
        lambda: stopping(Table, "append", Table.append),
        lambda: stopping_after_moves(1),
    ],
    ids=[
        "before the winners are added",
        "after they are added",
        "after their rivals have left",
    ],
)
def test_register_recovers_from_failure_during_initialization(
    spark, history, updates, tmp_path, set_limit, stop
):
    set_limit(limits.FILE_ROWS, 1)
    register = Register(spark, str(tmp_path))
    with stop():
        register.open(history, updates)
    assert not register.deliveries()
    assert collect_sorted_rows(
        register.open(history, updates).read()
    ) == collect_sorted_rows(records.merge_monthly(history, updates))


def test_gold_is_unchanged_when_next_batch_reverts_failed_batch(
    spark, history, areas, tmp_path
):
    register = Register(spark, str(tmp_path / "register")).open(history)
    live_gold = LiveGoldTable(
        register, areas, str(tmp_path / "gold"), schemas.PERIOD_TABLE
    ).open()
    expected = collect_sorted_rows(live_gold.table.read())
    insert_then_delete = [
        update(1, "fleeting", postcode="N9 1AA"),
        update(2, "fleeting", "D"),
    ]
    with stopping(JournaledTable, "commit_delta"):
        live_gold.apply_batches(create_batch_df(spark, insert_then_delete[:1]))
    live_gold.apply_batches(create_batch_df(spark, insert_then_delete))
    assert collect_sorted_rows(live_gold.table.read()) == expected


def test_gold_is_rebuilt_after_failure_during_file_move(
    spark, history, updates, areas, tmp_path
):
    register = Register(spark, str(tmp_path / "register")).open(history)
    live_gold = LiveGoldTable(
        register, areas, str(tmp_path / "gold"), schemas.PERIOD_TABLE
    ).open()
    with stopping(files, "move"):
        live_gold.apply_batches(updates)
    assert live_gold.table.read().isEmpty()
    live_gold.apply_batches(updates)
    expected_df = gold.price_by_postcode_period(
        enrich(clean_sales(records.merge_monthly(history, updates)), areas)
    )
    assert collect_sorted_rows(live_gold.table.read()) == collect_sorted_rows(
        expected_df
    )


def test_register_stream_ignores_arrival_order_and_redelivery(
    spark, history, updates, deliver, tmp_path
):
    register = Register(spark, str(tmp_path / "register")).open(history)
    with stopping(JournaledTable, "commit_delta", JournaledTable.commit_delta):
        upserts.upsert_register(deliver(UPDATES[1::2]), register)
    upserts.upsert_register(deliver(UPDATES[10::2], UPDATES[:10:2]), register)
    assert collect_sorted_rows(register.read()) == collect_sorted_rows(
        records.merge_monthly(history, updates)
    )


def test_register_stream_excludes_unaffected_records_from_deduplication_and_joins(
    spark, long_history, updates, deliver, tmp_path, set_limit, rows_given_to
):
    expected = collect_sorted_rows(records.merge_monthly(long_history, updates))
    set_limit(limits.BROADCAST_ROWS, 2)
    dedupe_counts = rows_given_to(records, "greatest_per_sale")
    join_counts = rows_given_to(joins, "_join_salted")
    register = Register(spark, str(tmp_path / "register")).open(long_history)
    upserts.upsert_register(deliver(UPDATES[4:], UPDATES[:4]), register)
    assert collect_sorted_rows(register.read()) == expected
    assert max(dedupe_counts + join_counts) <= len(UPDATES)


@pytest.mark.parametrize("max_broadcast_rows", [100, 0])
def test_register_stream_handles_history_written_without_shuffle(
    spark, long_history, updates, deliver, tmp_path, set_limit, max_broadcast_rows
):
    set_limit(limits.FILE_ROWS, 1)
    set_limit(limits.BROADCAST_ROWS, max_broadcast_rows)
    register = Register(spark, str(tmp_path / "register")).open(long_history)
    upserts.upsert_register(deliver(UPDATES), register)
    assert collect_sorted_rows(register.read()) == collect_sorted_rows(
        records.merge_monthly(long_history, updates)
    )


def test_large_history_is_written_without_shuffle_or_sort(
    spark, tmp_path, rows_given_to
):
    history = generate_sales_df(spark, 160_000, years=2, tasks=2).unionByName(
        create_df(spark, [make_record("0", 200_000)])
    )
    repartition_counts = rows_given_to(Table, "gathered")
    original_conf = spark.conf.getAll
    register = Register(spark, str(tmp_path / "register")).open(history)
    plan = get_recent_physical_plans(spark, actions=2)
    silver = upsert_silver(
        history, create_batch_df(spark, []), str(tmp_path / "silver")
    )
    assert repartition_counts == [1, 1]
    assert set(re.findall(r"WriteFiles \(\d+\)\W+(\w+)", plan)) == {"CollectMetrics"}
    assert spark.conf.getAll == original_conf
    for table in (register, silver):
        assert collect_sorted_rows(table.read().groupBy("price").count()) == [
            (100_000, 159_999),
            (200_000, 1),
        ]


def test_duplicates_across_years_do_not_repartition_full_history(
    spark, tmp_path, set_limit, rows_given_to
):
    set_limit(limits.FILE_ROWS, 100)
    updates = create_batch_df(
        spark, [update(1, str(i), day=f"{2000 + i}-05-04") for i in range(20)]
    )
    repartition_counts = rows_given_to(Table, "gathered")
    Register(spark, str(tmp_path)).open(
        generate_sales_df(spark, 400, years=1, tasks=2), updates
    )
    assert repartition_counts == [20]


def test_hot_key_duplicates_are_not_repartitioned_with_small_history(
    spark, tmp_path, rows_given_to
):
    repartition_counts = rows_given_to(Table, "gathered")
    Register(spark, str(tmp_path)).open(
        create_df(spark, HISTORY + [make_record("frequent")] * 100)
    )
    assert sum(repartition_counts) == len(HISTORY) + 1


def test_overpartitioned_history_is_written_to_few_files(spark, tmp_path):
    register = Register(spark, str(tmp_path)).open(
        generate_sales_df(spark, 960, years=3, tasks=32)
    )
    assert (len(list_data_files(tmp_path)), register.read().count()) == (3, 960)


def test_history_is_fully_written_when_partitions_exceed_open_file_limit(
    spark, tmp_path, set_limit
):
    set_limit(limits.FILE_ROWS, 1)
    history = generate_sales_df(spark, 140, years=70, tasks=1)
    assert collect_sorted_rows(
        Register(spark, str(tmp_path)).open(history).read().drop("batch_date")
    ) == collect_sorted_rows(history)


def test_median_stream_recovers_from_failure_between_table_commits(
    spark, history, updates, areas, deliver, tmp_path
):
    def run_stream(stream_df):
        register = Register(spark, str(tmp_path / "register")).open(history)
        live_gold = LiveGoldTable(
            register, areas, str(tmp_path / "gold"), schemas.MONTHLY_TABLE
        ).open()
        upserts.upsert_gold(stream_df, live_gold)
        return live_gold.table.read()

    with stopping(JournaledTable, "commit_delta"):
        run_stream(deliver(UPDATES[3:]))
    expected_df = gold.price_monthly_timeseries(
        enrich(clean_sales(records.merge_monthly(history, updates)), areas)
    )
    assert collect_sorted_rows(run_stream(deliver(UPDATES[:3]))) == collect_sorted_rows(
        expected_df
    )


def test_stream_deduplicates_records_across_restarts(updates, deliver, tmp_path):
    path = str(tmp_path / "records")
    with stopping(Table, "replace_partitions", Table.replace_partitions):
        ingest.append_deduplicated(deliver(UPDATES[:6]), path)
    near_duplicate = {**UPDATES[0], "saon": ""}
    stored_df = ingest.append_deduplicated(
        deliver(UPDATES, UPDATES, [near_duplicate]), path
    ).read()
    assert stored_df.filter("saon = ''").count() == 1
    distinct_df = updates.drop("batch_date").distinct()
    assert collect_sorted_rows(
        stored_df.filter("saon IS NULL"), *distinct_df.columns
    ) == collect_sorted_rows(distinct_df)


def test_deduplication_probes_fingerprint_column_and_reads_only_matching_deliveries(
    deliver, tmp_path, monkeypatch
):
    path = str(tmp_path / "first deliveries")
    original_join = Lookup.join
    join_inputs = []
    ingest.append_deduplicated(deliver(UPDATES[:2], UPDATES[4:6]), path)

    def spy_join(lookup, df, how):
        join_inputs.append((get_physical_plan(df), df.inputFiles()))
        return original_join(lookup, df, how)

    monkeypatch.setattr(Lookup, "join", spy_join)
    assert ingest.append_deduplicated(deliver(UPDATES[5:7]), path).read().count() == 5
    (probe_plan, _), (_, fetched_files) = join_inputs
    assert "ReadSchema: struct<fingerprint:bigint>" in probe_plan
    assert len(fetched_files) == 1


def test_silver_stream_appends_each_sale_once(updates, areas, deliver, tmp_path):
    for deliveries in ([UPDATES[5:]], [], [UPDATES[:3], UPDATES[3:5]]):
        stored_df = ingest.append_silver(
            deliver(*deliveries), areas, str(tmp_path / "silver")
        ).read()
    assert collect_sorted_rows(stored_df) == collect_sorted_rows(
        enrich(clean_sales(updates), areas), *stored_df.columns
    )


@pytest.mark.parametrize("aggregate", [monitors.monthly_volume, monitors.batch_quality])
def test_running_totals_match_batch_aggregation(updates, deliver, tmp_path, aggregate):
    with stopping(Table, "replace", Table.replace):
        monitors.write_running_totals(
            aggregate(deliver(UPDATES[::2])), str(tmp_path / "monitor")
        )
    totals = monitors.write_running_totals(
        aggregate(deliver(UPDATES[1::2])), str(tmp_path / "monitor")
    )
    assert collect_sorted_rows(totals.read()) == collect_sorted_rows(aggregate(updates))
