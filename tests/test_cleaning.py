from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from deedbook import periods, schemas
from deedbook.functions.dates import parse_transfer_date
from deedbook.operators import cleaning, enrichment, outliers
from deedbook.periods import DEFAULT_CALENDAR, PolicyCalendar
from tests.support import (
    make_area,
    create_df,
    make_record,
    collect_sorted_rows,
    create_sales_df,
    collect_sorted_values,
)


@pytest.fixture
def eight_records(spark):
    """Return one valid sale per period and three invalid records: deleted, zero-priced and before the cutoff."""
    days = ["2017-06-01", "2020-09-15", "2021-05-20", "2022-03-10", "2023-07-01"]
    invalid_records = [
        make_record(record_status="D"),
        make_record(price=0),
        make_record(day="2015-01-01"),
    ]
    return create_df(spark, [*(make_record(day=day) for day in days), *invalid_records])


def test_each_cleaning_rule_drops_invalid_records(eight_records):
    active_df = cleaning.keep_active(eight_records)
    positive_price_df = cleaning.keep_positive_price(active_df)
    assert [
        active_df.count(),
        positive_price_df.count(),
        cleaning.keep_since(positive_price_df).count(),
    ] == [7, 6, 5]


def test_period_flags_can_overlap(eight_records):
    flag_counts_df = cleaning.clean_sales(eight_records).agg(
        *map(count_if, periods.FLAGS)
    )
    assert collect_sorted_rows(flag_counts_df) == [(1, 2, 2, 1)]


def test_assigns_periods_on_boundary_dates(spark):
    expected = [
        ("2017-01-01", periods.BASELINE),
        ("2020-06-30", periods.BASELINE),
        ("2020-07-01", periods.LOTR_ONLY),
        ("2021-01-30", periods.LOTR_ONLY),
        ("2021-01-31", periods.OVERLAP),
        ("2021-07-19", periods.OVERLAP),
        ("2021-07-20", periods.BNO_ONLY),
        ("2022-12-31", periods.BNO_ONLY),
        ("2023-01-01", periods.POST_WAVE),
    ]
    sales_df = create_sales_df(
        spark, [make_record(day, day=day) for day in ["2016-12-31", *dict(expected)]]
    )
    assert collect_sorted_rows(sales_df, "transaction_id", "period") == expected


def test_calendar_reports_compared_period_lengths():
    assert [
        DEFAULT_CALENDAR.periods[period].days for period in periods.COMPARED_PERIODS
    ] == [1277, 530]


def test_custom_calendar_changes_cutoff_and_periods(eight_records):
    calendar = PolicyCalendar(
        date(2015, 1, 1),
        date(2016, 1, 1),
        date(2017, 1, 1),
        date(2018, 1, 1),
        date(2021, 1, 1),
    )
    sales_df = enrichment.label_period(cleaning.clean_sales(eight_records, calendar))
    assert collect_sorted_values(sales_df, "period") == [
        periods.BASELINE,
        periods.OVERLAP,
        periods.BNO_ONLY,
        *[periods.POST_WAVE] * 3,
    ]


def test_calendar_rejects_dates_out_of_order():
    with pytest.raises(ValueError):
        PolicyCalendar(bno_first=date(2019, 1, 1))


def test_parses_only_valid_dates_in_strict_format(spark):
    malformed = [
        "2021-02-29 00:00",
        "2021-13-01 00:00",
        "2021-01-05 24:00",
        "2021-01-05 00:60",
        "2021-1-5 00:00",
        "2021-01-05",
        "2021-01-05T00:00",
        "2021-01-05 00:00:00",
        "2021-01-05 00:00\n",
        " 2021-01-05 00:00",
        "+12021-01-05 00:00",
        "",
        None,
    ]
    df = create_df(
        spark, [(text,) for text in [*malformed, "2024-02-29 23:59"]], "text string"
    )
    assert collect_sorted_rows(df.select(parse_transfer_date("text")).dropna()) == [
        (date(2024, 2, 29),)
    ]


def test_district_is_postcode_prefix_before_first_space(spark):
    raw_postcodes = [" wa14  1aa ", "WA141AA", " ", "\tWA14 1AA", None]
    sales_df = cleaning.clean_sales(
        create_df(spark, [make_record(postcode=postcode) for postcode in raw_postcodes])
    )
    assert collect_sorted_rows(sales_df, "postcode", "postcode_district") == [
        ("", ""),
        ("\tWA14 1AA", "\tWA14"),
        ("WA14  1AA", "WA14"),
        ("WA141AA", "WA141AA"),
    ]


def test_reports_first_failed_rule_per_record(spark):
    records = [
        make_record("status", price=None, record_status=None),
        make_record("price", price=None, postcode=None),
        make_record("postcode", postcode=None, transfer_date=None),
        make_record("date", transfer_date="2015-01-01"),
        make_record("too_early", day="2016-12-31"),
        make_record(None),
    ]
    validated_df = create_df(spark, records).select(
        "transaction_id", cleaning.first_failed_rule()
    )
    assert all(expected == rule for expected, rule in validated_df.collect())


def test_duplicate_districts_get_one_tier_without_join_fanout(spark):
    areas = [
        make_area("medium", "A1", "B1", "B1"),
        make_area("high", "A1", "c1", None),
        make_area("High", "D1"),
    ]
    sales_df = create_sales_df(
        spark,
        [
            make_record(postcode=f"{district} 1AA")
            for district in ("A1", "B1", "C1", "D1")
        ],
        areas,
    )
    assert collect_sorted_rows(
        sales_df, "postcode_district", "hk_concentration", "is_hk_community"
    ) == [
        ("A1", "high", True),
        ("B1", "medium", True),
        ("C1", "none", False),
        ("D1", "none", False),
    ]


def test_empty_filter_lists_return_no_rows(spark):
    sales_df = create_sales_df(spark, [make_record(postcode="H1 1AA")])
    assert enrichment.filter_tiers(enrichment.filter_periods(sales_df)).count() == 1
    assert enrichment.filter_periods(sales_df, []).isEmpty()
    assert enrichment.filter_tiers(sales_df, []).isEmpty()


def test_silver_matches_declared_schema(eight_records):
    silver_df = cleaning.select_silver(cleaning.clean_sales(eight_records))
    assert silver_df.schema.simpleString() == schemas.SILVER.simpleString()


@pytest.mark.parametrize(
    ("rank_error", "lowest", "highest"), [(0, 99_500, 99_500), (0.001, 99_400, 99_600)]
)
def test_price_cap_is_within_rank_error(spark, rank_error, lowest, highest):
    sales_df = spark.range(1, 100_001).select(col("id").cast("int").alias("price"))
    [(row_count, cap)] = collect_sorted_rows(
        outliers.trim_outliers(sales_df, rank_error=rank_error).agg(
            count("*"), F.max("price_cap")
        )
    )
    assert lowest <= row_count == cap <= highest


def test_approx_quantile_returns_max_price_when_rank_error_exceeds_tail(spark):
    sales_df = spark.range(1, 100_001).select(col("id").cast("int").alias("price"))
    assert outliers.approx_price_quantile(sales_df, 0.995, rank_error=0.01) == 100_000


def test_price_cap_is_computed_per_county(spark):
    rows = [
        (county, price)
        for county, size in {None: 400, "SMALL": 199}.items()
        for price in range(1, size + 1)
    ]
    trimmed_df = outliers.trim_outliers_by(
        create_df(spark, rows, "county string, price int")
    )
    assert collect_sorted_rows(trimmed_df.groupBy("county", "price_cap").count()) == [
        (None, 398, 398),
        ("SMALL", 199, 199),
    ]
