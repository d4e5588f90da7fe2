"""Test the dashboard panels built from persisted gold tables."""

import pytest

from deedbook import cli, periods, schemas
from deedbook.plans.dashboard import build_dashboard_panels
from deedbook.plans.gold import build_gold
from tests.support import (
    AREAS,
    BNO_DAY,
    create_df,
    make_record,
    collect_sorted_rows,
    create_sales_df,
    write_area_list,
)

RECORDS = [
    make_record(price=price, day=day, postcode=district)
    for district, prices in {
        "H1": (100, 150, 300),
        "M1": (100, 120, 100),
        "N1": (100, 110, 200),
    }.items()
    for day, price in zip(("2018-01-01", BNO_DAY, "2024-01-01"), prices)
]
EXPECTED_ROW_COUNTS = {
    "price_timeline": 3,
    "uplift_with_coordinates": 2,
    "premium_table": 4,
    "top_uplift": 3,
}


@pytest.fixture(scope="module")
def gold(spark, tmp_path_factory):
    gold_dir = tmp_path_factory.mktemp("gold")
    build_gold(create_sales_df(spark, RECORDS), str(gold_dir))
    return gold_dir


@pytest.mark.parametrize(
    ("selection", "changed"),
    [
        ({}, {}),
        ({"periods": []}, {"premium_table": 0}),
        ({"tiers": []}, {"price_timeline": 0}),
        (
            {"periods": [periods.POST_WAVE], "tiers": ["medium"]},
            {"premium_table": 2, "price_timeline": 0},
        ),
    ],
)
def test_filter_affects_only_its_panel_and_reads_only_gold(
    spark, gold, selection, changed
):
    files_before = set(gold.rglob("*"))
    panels = build_dashboard_panels(
        str(gold), create_df(spark, AREAS, schemas.AREA), **selection
    )
    assert {
        name: panel.count() for name, panel in panels.items()
    } == EXPECTED_ROW_COUNTS | changed
    assert all(
        str(gold) in file for panel in panels.values() for file in panel.inputFiles()
    )
    assert set(gold.rglob("*")) == files_before


def test_panels_are_empty_when_monthly_table_is_missing(spark, tmp_path, caplog):
    build_gold(create_sales_df(spark, RECORDS), str(tmp_path), [schemas.UPLIFT_TABLE])
    panels = build_dashboard_panels(
        str(tmp_path), create_df(spark, AREAS, schemas.AREA)
    )
    assert all(panel.isEmpty() for panel in panels.values())
    assert "no data is available" in caplog.text


def test_cli_writes_dashboard_panels(spark, gold, tmp_path):
    config_path = write_area_list(tmp_path / "areas.json")
    panels_dir = tmp_path / "panels"
    for period in (periods.BASELINE, periods.POST_WAVE):
        cli.main(
            [
                "dashboard",
                str(gold),
                config_path,
                str(panels_dir),
                "--periods",
                period,
                "--tiers",
                "high",
            ]
        )
    assert {path.name for path in panels_dir.iterdir()} == set(EXPECTED_ROW_COUNTS)
    premiums = spark.read.parquet(str(panels_dir / "premium_table"))
    assert collect_sorted_rows(premiums, "hk_concentration", "premium_pct") == [
        ("high", 50),
        ("medium", -50),
    ]
