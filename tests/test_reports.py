"""Test reports on small synthetic datasets whose expected results can be calculated by hand."""

import math
from datetime import date

from deedbook import periods, schemas
from deedbook.analysis import controls
from deedbook.analysis.breakdowns import threshold_bunching
from deedbook.analysis.sensitivity import uplift_vintages
from tests.support import (
    AREAS,
    BNO_DAY,
    make_area,
    assert_same_rows,
    create_batch_df,
    create_df,
    make_record,
    collect_sorted_rows,
    create_sales_df,
    update,
)


def make_price_change_records(
    postcode: str, baseline_price: int, bno_price: int, copies: int = 1, **location
) -> list[dict]:
    """Build pairs of sale records, one in the baseline period and one in the BNO-only period."""
    pair = [
        make_record(price=baseline_price, postcode=postcode, **location),
        make_record("id", bno_price, BNO_DAY, postcode, **location),
    ]
    return pair * copies


def test_spillover_rings_use_locations_from_sales_not_area_list(spark):
    distant_location = {"county": "MOOR", "district": "FELL"}
    records = [
        *make_price_change_records("H1", 100, 140, copies=10),
        make_record(price=100, postcode="H1", **distant_location),
        *make_price_change_records("N1", 100, 130),
        *make_price_change_records("N2", 100, 120, district="HILL"),
        *make_price_change_records("N3", 100, 110, **distant_location),
    ]
    rings = controls.spillover_uplift(
        create_sales_df(spark, records, [make_area("high", "H1", **distant_location)])
    )
    assert_same_rows(
        collect_sorted_rows(rings, "ring", "baseline_sale_count", "price_uplift_pct"),
        [
            ("community", 11, 40),
            ("same_authority", 1, 30),
            ("same_county", 1, 20),
            ("elsewhere", 1, 10),
        ],
    )


def test_event_study_detects_premium_only_from_treatment_quarter(spark):
    quarters = {"2019-02-01": (1, 1), "2020-05-01": (2, 1), "2021-11-01": (3, 1.25)}
    records = [
        make_record(
            price=int(price * level * market * (premium if postcode == "H1" else 1)),
            day=day,
            postcode=postcode,
        )
        for day, (market, premium) in quarters.items()
        for postcode, level in (("H1", 3), ("N1", 1))
        for price in (100, 400)
    ]
    # Each of the four cells has two log prices that differ by ln 4, so its mean has a variance of (ln 2)².
    std_error = 2 * math.log(2)
    effects = collect_sorted_rows(
        controls.event_study(create_sales_df(spark, records)),
        "quarter",
        "effect_pct",
        "std_error",
    )
    assert_same_rows(effects, [("2019-Q1", 0, std_error), ("2021-Q4", 25, std_error)])


def test_district_level_effect_weights_districts_equally(spark):
    district_specs = {
        "H1": (200, 50),
        "H2": (800, 5),
        "H3": (9000, 4),
        "N1": (200, 5),
        "N2": (200, 5),
        "N3": (200, 9),
    }
    records = [
        row
        for district, (bno_price, copies) in district_specs.items()
        for row in make_price_change_records(district, 100, bno_price, copies)
    ]
    effect = controls.district_level_effect(create_sales_df(spark, records))
    assert effect.columns[1:3] == ["district_count", "control_count"]
    assert_same_rows(
        collect_sorted_rows(effect), [("high", 2, 3, math.log(2), math.log(2), 100)]
    )


def test_sale_at_tax_threshold_counts_as_below(spark):
    sales = create_sales_df(
        spark,
        [
            make_record(price=price)
            for price in (979, 980, 999, 1000, 1001, 1020, 1021, 5000)
        ],
    )
    bunching = threshold_bunching(sales, thresholds=[1000, 5000], pct=2)
    assert collect_sorted_rows(bunching) == [
        (1000, periods.BASELINE, 3, 2, 1.5),
        (5000, periods.BASELINE, 1, 0, None),
    ]


def test_vintages_reflect_late_arriving_updated_and_deleted_sales(spark):
    history = create_df(
        spark,
        [
            make_record("old", 100, postcode="H1"),
            make_record("new", 110, BNO_DAY, "H1"),
        ],
    )
    updates = [
        update(1, "late", price=130, day=BNO_DAY, postcode="H1"),
        update(2, "new", "D"),
        update(3, "old", price=65, postcode="H1"),
    ]
    vintages = uplift_vintages(
        history, create_batch_df(spark, updates), create_df(spark, AREAS, schemas.AREA)
    )
    expected = [(date(2026, 1, 1), 20), (date(2026, 2, 1), 30), (date(2026, 3, 1), 100)]
    assert_same_rows(
        collect_sorted_rows(vintages, "batch_date", "price_uplift_pct"), expected
    )


def test_peer_premium_uses_control_sales_in_same_county(spark):
    rows = [
        ("H1", "SHIRE", 300),
        ("M1", "SHIRE", 100),
        ("N1", "SHIRE", 150),
        ("N2", "SHIRE", 250),
        ("H2", "MOOR", 7),
    ]
    sales = create_sales_df(
        spark,
        [
            make_record(postcode=district, county=county, price=price)
            for district, county, price in rows
        ],
    )
    premiums = collect_sorted_rows(
        controls.county_peer_premium(sales),
        "postcode_district",
        "peer_sale_count",
        "premium_pct",
    )
    assert premiums == [("H1", 2, 50), ("H2", 0, None), ("M1", 2, -50)]
