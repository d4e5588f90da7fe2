"""End-to-end tests for the batch jobs on the local filesystem, including reruns and failure recovery."""

import logging
import os

import pytest
from pyspark.errors import AnalysisException

from deedbook import cli, schemas
from deedbook.plans import refresh
from deedbook.plans.bronze import backfill_history
from deedbook.plans.register import Register
from deedbook.sources.lake import read_gold, read_silver
from deedbook.streaming.ingest import ingest_monthly
from tests.support import (
    BNO_DAY,
    make_area,
    write_monthly_csv,
    write_yearly_csv,
    make_record,
    collect_sorted_rows,
    collect_sorted_values,
    write_area_list,
    write_text,
)

MONTHLY_UPDATES = {
    "2026-01": [
        make_record("a", 150, postcode="H1 1AA"),
        make_record("late", 400, BNO_DAY, "H1 1AA"),
        make_record(None, 7),
    ],
    "2026-02": [
        make_record("b", record_status="D"),
        make_record("c", 999, record_status="C"),
    ],
}


def set_up_lake(root):
    write_yearly_csv(
        root / "landing",
        2018,
        [
            make_record("a", 100, postcode="H1 1AA"),
            make_record("c", 50),
            make_record("free", 0),
        ],
    )
    write_yearly_csv(root / "landing", 2022, [make_record("b", 120, BNO_DAY, "H1 1AA")])
    write_area_list(root / "config" / "community_areas.json")
    return root


def collect_gold_rows(spark, root):
    return {
        name: collect_sorted_rows(read_gold(spark, str(root / "gold"), name))
        for name in schemas.GOLD
    }


def test_backfill_overwrites_only_requested_years(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    bronze_dir = str(tmp_path / "bronze")
    for year in (2017, 2018, 2019, 2020):
        write_yearly_csv(landing_dir, year, [make_record(f"first {year}")])
    backfill_history(spark, str(landing_dir), bronze_dir, [2016, 2017, 2018, 2019])

    write_yearly_csv(landing_dir, 2017, [make_record("not loaded")])
    write_yearly_csv(landing_dir, 2018, [make_record("second 2018")] * 2)
    write_yearly_csv(landing_dir, 2019, [])
    history_df = backfill_history(
        spark, str(landing_dir), bronze_dir, [2018, 2019]
    ).read()
    assert collect_sorted_rows(history_df, "file_year", "transaction_id") == [
        (2017, "first 2017"),
        *[(2018, "second 2018")] * 2,
    ]


def test_monthly_files_are_ingested_exactly_once(spark, tmp_path):
    landing_dir = tmp_path / "landing"

    def ingest():
        table = ingest_monthly(
            spark, str(landing_dir), str(tmp_path / "bronze"), files_per_trigger=1
        )
        return collect_sorted_rows(table.read(), "batch_month", "transaction_id")

    assert ingest() == []
    write_monthly_csv(landing_dir, "2026-02", [make_record("twice")] * 2)
    write_monthly_csv(landing_dir, "2026-03", [make_record("gone", record_status="D")])
    write_text(landing_dir / "monthly" / "2026-03" / "notes.csv", "not a monthly file")
    expected = [("2026-02", "twice"), ("2026-02", "twice"), ("2026-03", "gone")]
    assert ingest() == ingest() == expected

    old_mtime = landing_dir.stat().st_mtime - 365 * 86_400
    os.utime(
        write_monthly_csv(landing_dir, "2026-01", [make_record("restored")]),
        (old_mtime, old_mtime),
    )
    assert ingest() == [("2026-01", "restored"), *expected]


def test_full_rebuild_reports_row_counts_and_is_idempotent(spark, tmp_path, caplog):
    root = set_up_lake(tmp_path)
    write_monthly_csv(root / "landing", "2026-01", MONTHLY_UPDATES["2026-01"])
    with caplog.at_level(logging.INFO, "deedbook"):
        row_counts = refresh.full_rebuild(spark, str(root))
    first_run_rows = collect_gold_rows(spark, root)
    assert row_counts == {
        "silver": 3,
        **{name: len(rows) for name, rows in first_run_rows.items()},
    }
    assert first_run_rows[schemas.UPLIFT_TABLE] == [
        ("H1", "SHIRE", "high", 100, 1, 120, 1, 20, 0)
    ]
    assert "lists 2 areas" in caplog.text
    assert "high tier: H1, H2, H3" in caplog.text
    assert {path.name for path in (root / "silver").glob("year=*")} == {
        "year=2018",
        "year=2022",
    }

    refresh.full_rebuild(spark, str(root))
    assert collect_gold_rows(spark, root) == first_run_rows


def test_full_rebuild_overwrites_tables_and_keeps_empty_tables_readable(
    spark, tmp_path
):
    root = set_up_lake(tmp_path)
    refresh.full_rebuild(spark, str(root))
    write_yearly_csv(root / "landing", 2022, [])
    refresh.full_rebuild(spark, str(root))
    assert collect_sorted_values(read_silver(spark, str(root / "silver")), "year") == [
        "2018",
        "2018",
    ]
    uplift_df = spark.read.parquet(str(root / "gold" / schemas.UPLIFT_TABLE))
    assert uplift_df.isEmpty()
    assert uplift_df.schema == schemas.GOLD[schemas.UPLIFT_TABLE]


def test_gold_is_not_written_if_silver_fails(spark, tmp_path):
    write_area_list(tmp_path / "config" / "community_areas.json")
    with pytest.raises(AnalysisException):
        refresh.full_rebuild(spark, str(tmp_path))
    assert not (tmp_path / "gold").exists()


def test_monthly_refresh_after_failure_matches_single_run(spark, tmp_path):
    single_run_root = set_up_lake(tmp_path / "at once")
    monthly_root = set_up_lake(tmp_path / "monthly")
    for month, rows in MONTHLY_UPDATES.items():
        write_monthly_csv(single_run_root / "landing", month, rows)
    refresh.monthly_refresh(spark, str(single_run_root))

    write_monthly_csv(monthly_root / "landing", "2026-01", MONTHLY_UPDATES["2026-01"])
    write_text(monthly_root / "config" / "community_areas.json", "{")
    with pytest.raises(ValueError):
        refresh.monthly_refresh(spark, str(monthly_root))
    write_area_list(monthly_root / "config" / "community_areas.json")
    write_monthly_csv(monthly_root / "landing", "2026-02", MONTHLY_UPDATES["2026-02"])
    refresh.monthly_refresh(spark, str(monthly_root))

    silver_rows = collect_sorted_rows(
        read_silver(spark, str(monthly_root / "silver")), "transaction_id", "price"
    )
    assert silver_rows == [(None, 7), ("a", 150), ("c", 50), ("late", 400)]
    assert collect_gold_rows(spark, monthly_root) == collect_gold_rows(
        spark, single_run_root
    )


def test_cli_runs_each_layer_separately(spark, tmp_path, capsys):
    root = set_up_lake(tmp_path)
    write_yearly_csv(root / "landing", 2019, [make_record("c", 60)])
    landing_dir, silver_dir, gold_dir = (
        str(root / name) for name in ("landing", "silver", "gold")
    )
    cli.main(["backfill", landing_dir, str(root / "bronze"), "2018", "2022"])
    cli.main(
        [
            "silver",
            landing_dir,
            silver_dir,
            "--deduplicate",
            "--cap-quantile",
            "0.6",
            "--rank-error",
            "0",
        ]
    )
    cli.main(["compact-silver", silver_dir, "--target-bytes", "1000000"])
    cli.main(
        ["gold", silver_dir, str(root / "config" / "community_areas.json"), gold_dir]
    )
    cli.main(["export", gold_dir, str(root / "exports")])
    cli.main(["status", gold_dir])
    assert spark.read.parquet(str(root / "bronze")).count() == 4
    assert collect_sorted_values(read_silver(spark, silver_dir), "price") == [60, 100]
    assert len(list((root / "exports").iterdir())) == 4
    assert schemas.MONTHLY_TABLE in capsys.readouterr().out


def test_cli_updates_register_from_landing_files(spark, tmp_path):
    root = set_up_lake(tmp_path)
    for month, rows in MONTHLY_UPDATES.items():
        write_monthly_csv(root / "landing", month, rows)
        cli.main(["register", str(root), "--corrections"])
    cli.main(["compact-register", str(root)])
    current_rows = collect_sorted_rows(
        Register(spark, str(root / "register")).read(), "transaction_id", "price"
    )
    assert current_rows == [
        (None, 7),
        ("a", 150),
        ("c", 999),
        ("free", 0),
        ("late", 400),
    ]


def test_cli_overwrites_versions_table(spark, tmp_path):
    root = set_up_lake(tmp_path)
    for month, rows in MONTHLY_UPDATES.items():
        write_monthly_csv(root / "landing", month, rows)
        cli.main(["versions", str(root)])
    versions_df = spark.read.parquet(str(root / "versions")).filter(
        "transaction_id IN ('a', 'b')"
    )
    assert collect_sorted_rows(versions_df, "price", "end_reason") == [
        (100, "replaced"),
        (120, "deleted"),
        (150, None),
    ]


def test_cli_quarantines_invalid_records_and_validates_area_lists(spark, tmp_path):
    root = set_up_lake(tmp_path)
    cli.main(["quarantine", str(root / "landing"), str(root / "rejected")])
    assert collect_sorted_rows(
        spark.read.parquet(str(root / "rejected")), "transaction_id", "reason"
    ) == [("free", "price")]

    cli.main(["check-areas", str(root / "config")])
    write_area_list(root / "config" / "draft.json", [make_area("High", "H1")])
    with pytest.raises(SystemExit, match="draft.json: area 1: bad_tier"):
        cli.main(["check-areas", str(root / "config")])


def test_cli_lists_and_runs_queries(spark, sample_tables, tmp_path, capsys):
    cli.main(["list"])
    assert "top_uplift" in capsys.readouterr().out
    cli.main(["query", "top_uplift", sample_tables, "--output", str(tmp_path / "top")])
    assert spark.read.parquet(str(tmp_path / "top")).count() == 15
