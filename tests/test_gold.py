import pytest

from deedbook import periods, schemas
from deedbook.analysis import dashboard
from deedbook.operators import gold
from tests.support import (
    BNO_DAY,
    make_area,
    create_df,
    make_record,
    collect_sorted_rows,
    create_sales_df,
    collect_sorted_values,
)


def make_sale_records(prices, postcode="N1 1AA", **overrides):
    return [
        make_record(price=price, postcode=postcode, **overrides) for price in prices
    ]


def test_uplift_requires_both_periods_and_non_null_county(spark):
    records = [
        *make_sale_records([100, 200, 300, 400]),
        *make_sale_records([250, 300, 500], day=BNO_DAY),
        *make_sale_records([999], day="2021-07-19"),
        *make_sale_records([100], "N2 1AA"),
        *make_sale_records([100], county=None),
        *make_sale_records([200], county=None, day=BNO_DAY),
    ]
    assert collect_sorted_rows(
        gold.uplift_summary(create_sales_df(spark, records))
    ) == [("N1", "SHIRE", "none", 250, 4, 300, 3, 20, -25)]


def test_uplift_supports_custom_periods(spark):
    sales_df = create_sales_df(
        spark,
        [
            *make_sale_records([100]),
            *make_sale_records([200], day=BNO_DAY),
            *make_sale_records([300], day="2024-01-01"),
        ],
    )
    assert collect_sorted_values(
        gold.uplift_summary(sales_df, periods.BNO_ONLY, periods.POST_WAVE),
        "price_uplift_pct",
    ) == [50]


def test_sales_with_null_id_count_towards_prices_but_not_volumes(spark):
    sales_df = create_sales_df(
        spark,
        [
            *make_sale_records([100, 201], transaction_id=None),
            *make_sale_records([400], day=BNO_DAY),
        ],
    )
    metrics = collect_sorted_rows(
        gold.price_by_postcode_period(sales_df),
        "median_price",
        "txn_volume",
        "avg_price",
    )
    assert metrics == [(150.5, 0, 150.5), (400, 1, 400)]
    assert collect_sorted_values(
        gold.uplift_summary(sales_df), "volume_change_pct"
    ) == [None]


def test_rounds_half_away_from_zero(spark):
    assert collect_sorted_values(
        gold.price_by_postcode_period(
            create_sales_df(spark, make_sale_records([1] * 7 + [2]))
        ),
        "avg_price",
    ) == [1.13]
    price_drop_df = create_sales_df(
        spark, [*make_sale_records([800]), *make_sale_records([799], day=BNO_DAY)]
    )
    assert collect_sorted_values(
        gold.uplift_summary(price_drop_df), "price_uplift_pct"
    ) == [-0.13]


def test_month_spanning_two_periods_has_two_rows(spark):
    sales_df = create_sales_df(
        spark, [make_record(day="2021-07-19"), make_record(day="2021-07-20")]
    )
    monthly_rows = collect_sorted_rows(
        gold.price_monthly_timeseries(sales_df), "year_month", "period"
    )
    assert monthly_rows == [("2021-07", periods.OVERLAP), ("2021-07", periods.BNO_ONLY)]


@pytest.fixture
def comparison(spark):
    return gold.hk_vs_national_comparison(
        create_sales_df(
            spark,
            [*make_sale_records([300, 500], "H1 1AA"), *make_sale_records([100, 200])],
        )
    )


def test_national_median_includes_community_sales(comparison):
    assert collect_sorted_rows(comparison) == [(periods.BASELINE, "high", 400, 250, 60)]


def test_premium_table_supports_period_filter_and_display_headings(comparison):
    assert dashboard.premium_table(comparison, []).isEmpty()
    display_df = dashboard.with_display_headings(dashboard.premium_table(comparison))
    assert display_df.columns == [
        "Period",
        "HK Concentration",
        "HK Median (£)",
        "National Median (£)",
        "Premium (%)",
    ]


def test_period_outside_calendar_has_null_display_name(spark):
    periods_df = create_df(
        spark, [(periods.OUTSIDE,), (periods.POST_WAVE,)], "period string"
    )
    assert collect_sorted_rows(
        periods_df.select(dashboard.period_display_name("period"))
    ) == [(None,), ("P3 Post-wave (2023+)",)]


def test_timeline_returns_first_high_tier_districts_only_when_tier_is_selected(spark):
    sales_df = create_sales_df(
        spark,
        [
            make_record(postcode=f"{district} 1AA")
            for district in ("H3", "H2", "H1", "M1")
        ],
    )
    monthly_df = gold.price_monthly_timeseries(sales_df)
    assert collect_sorted_values(
        dashboard.price_timeline(monthly_df, count=2), "postcode_district"
    ) == ["H1", "H2"]
    assert dashboard.price_timeline(monthly_df, tiers=["medium", "none"]).isEmpty()


def test_uplift_ranking_and_map_points(spark):
    bno_prices = {"N2": 150, "H1": 110, "N1": 150}
    records = [
        row
        for district, price in bno_prices.items()
        for row in [
            *make_sale_records([100], district),
            *make_sale_records([price], district, day=BNO_DAY),
        ]
    ]
    uplift_df = gold.uplift_summary(create_sales_df(spark, records))
    assert collect_sorted_rows(
        dashboard.top_uplift(uplift_df, 2), "uplift_rank", "postcode_district"
    ) == [(1, "N1"), (2, "N2")]

    areas_df = create_df(
        spark,
        [
            make_area("high", "H1", town="Upper"),
            make_area("low", "H1", "N1", town="Lower"),
        ],
        schemas.AREA,
    )
    points = collect_sorted_rows(
        dashboard.uplift_with_coordinates(uplift_df, areas_df),
        "postcode_district",
        "town",
    )
    assert points == [("H1", "Lower"), ("H1", "Upper")]
