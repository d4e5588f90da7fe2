"""Tests that compare sketch- and sample-based estimates with exact results computed in pandas."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, trunc

from deedbook.analysis import estimates
from deedbook.operators.homes import HOME_KEY, identify_homes
from deedbook.plans.summaries import PriceSummaries
from deedbook.queries.inputs import load_sales_with_period
from tests.awkward import write_awkward_tables
from tests.support import BNO_DAY, make_record, collect_sorted_rows, create_sales_df

STRATUM = ["postcode_district", "period"]


@pytest.fixture(scope="module", params=["sample", "awkward"])
def sales(request, spark, sample_tables, tmp_path_factory):
    input_dir = (
        sample_tables
        if request.param == "sample"
        else write_awkward_tables(tmp_path_factory.mktemp("awkward"))
    )
    return load_sales_with_period(spark, input_dir)


def is_within_rank_error(price, prices, quantile, error):
    min_rank = math.floor((quantile - error) * len(prices))
    max_rank = math.ceil((quantile + error) * len(prices))
    return (
        price in prices
        and (prices <= price).sum() >= min_rank
        and (prices < price).sum() <= max_rank
    )


def filter_by_county(pdf, county):
    return pdf[pdf["county"].isna() if county is None else pdf["county"] == county]


def test_approximate_caps_are_within_rank_error(sales):
    prices = sales.toPandas()["price"].to_numpy()
    caps = estimates.approximate_caps(sales).collect()
    assert [row.rank_error for row in caps] == [0.01, 0.001, 0.0001]
    for error, count, cap, count_above_cap in caps:
        assert is_within_rank_error(cap, prices, 0.995, error)
        assert (count, count_above_cap) == (len(prices), (prices > cap).sum())


def test_approximate_quartiles_are_within_rank_error(sales):
    groups = sales.toPandas().groupby(STRATUM)["price"]
    rows = estimates.approx_period_quartiles(sales).collect()
    assert len(rows) == groups.ngroups
    for district, period, count, *quartiles in rows:
        prices = groups.get_group((district, period)).to_numpy()
        assert count == len(prices)
        assert all(
            map(
                is_within_rank_error,
                quartiles,
                [prices] * 3,
                [0.25, 0.5, 0.75],
                [0.005] * 3,
            )
        )


def test_approx_distinct_homes_is_within_tolerance_at_every_scope(sales):
    homes_pdf = identify_homes(sales).toPandas()
    rows = estimates.approx_distinct_homes(sales).collect()
    assert {row.scope for row in rows} == {"county_year", "county", "year", "all"}
    for scope, county, year, count, estimate in rows:
        group = filter_by_county(homes_pdf, county) if "county" in scope else homes_pdf
        group = group[group["year"] == str(year)] if "year" in scope else group
        assert count == len(group)
        assert estimate == pytest.approx(
            len(group.drop_duplicates(list(HOME_KEY))), rel=0.05, abs=2
        )


def test_late_arriving_sales_merge_into_summaries_idempotently(spark, sales, tmp_path):
    full_summaries = PriceSummaries(spark, str(tmp_path / "at once"))
    incremental_summaries = PriceSummaries(spark, str(tmp_path / "parts"))
    full_summaries.add(sales, "all")
    is_late = (col("price") > 200_000) & (col("year") > "2021")
    for label, batch_df in [
        ("early", sales.where(~is_late)),
        *[("late", sales.where(is_late))] * 2,
    ]:
        incremental_summaries.add(batch_df, label)
    medians = collect_sorted_rows(incremental_summaries.yearly_medians())
    assert medians == collect_sorted_rows(full_summaries.yearly_medians())
    assert (
        incremental_summaries.table.read().count()
        == sales.select("county", trunc("transfer_date", "month")).distinct().count()
    )

    sales_pdf = sales.toPandas()
    for level, county, year, count, median in medians:
        group = filter_by_county(sales_pdf, county) if level == "county" else sales_pdf
        prices = group.loc[group["year"] == str(year), "price"]
        low, high = np.quantile(prices, [0.49, 0.51], method="inverted_cdf")
        assert count == len(prices)
        assert 0.99 * low <= median <= 1.01 * high


def test_sample_is_uniform_weighted_and_independent_of_partitioning(sales):
    sample_df = estimates.stratified_sample(sales)
    assert collect_sorted_rows(sample_df) == collect_sorted_rows(
        estimates.stratified_sample(sales.repartition(7))
    )
    sale_columns = [*STRATUM, "transaction_id", "transfer_date", "price"]
    assert (
        sample_df.select(*sale_columns).exceptAll(sales.select(*sale_columns)).isEmpty()
    )

    sales_pdf = sales.toPandas()
    sample_pdf = sample_df.toPandas()
    stratum_sizes = sales_pdf.groupby(STRATUM).size()
    assert sample_pdf.groupby(STRATUM).size().equals(stratum_sizes.clip(upper=20))
    assert sample_pdf.groupby(STRATUM)["weight"].sum().to_numpy() == pytest.approx(
        stratum_sizes.to_numpy()
    )
    sales_pdf["rank"] = sales_pdf.groupby(STRATUM)["price"].rank()
    ranked_pdf = sample_pdf[sample_pdf["stratum_size"] > 20].merge(
        sales_pdf[[*STRATUM, "price", "rank"]].drop_duplicates()
    )
    assert (
        (ranked_pdf["rank"] - 0.5) / ranked_pdf["stratum_size"]
    ).mean() == pytest.approx(0.5, abs=1.5 / len(ranked_pdf) ** 0.5)


def test_duplicate_rows_are_sampled_without_bias(spark):
    prices = [1] * 20 + list(range(2, 42))
    records = [
        make_record(None, price, postcode=f"N{district} 1AA")
        for district in range(100)
        for price in prices
    ]
    sample_pdf = estimates.stratified_sample(create_sales_df(spark, records)).toPandas()
    duplicate_counts = (
        (sample_pdf["price"] == 1).groupby(sample_pdf["postcode_district"]).sum()
    )
    # The counts are hypergeometric: 20 draws without replacement from 60 sales, 20 of which are duplicates.
    assert duplicate_counts.mean() == pytest.approx(20 / 3, abs=0.6)
    assert duplicate_counts.std() == pytest.approx(1.74, abs=0.45)


def test_bootstrap_interval_matches_naive_resampling(spark):
    rng = np.random.default_rng(5)
    sizes = {"EVEN": (10, 12), "ODD": (11, 25), "": (600, 301), "THIN": (40, 9)}
    prices = {
        district: [rng.integers(50, 150, size) * 1000 for size in period_sizes]
        for district, period_sizes in sizes.items()
    }
    prices["FLAT"] = [np.full(10, 100), np.full(10, 2**31 - 1)]
    records = [
        make_record(None, int(price), postcode=district)
        for district, (baseline_prices, _) in prices.items()
        for price in baseline_prices
    ]
    records += [
        make_record(None, int(price), BNO_DAY, district)
        for district, (_, bno_prices) in prices.items()
        for price in bno_prices
    ]
    sales_df = create_sales_df(spark, records)

    intervals = collect_sorted_rows(estimates.uplift_bootstrap_interval(sales_df))
    assert intervals == collect_sorted_rows(
        estimates.uplift_bootstrap_interval(sales_df.repartition(3))
    )
    assert [district for district, *_ in intervals] == ["", "EVEN", "FLAT", "ODD"]
    for district, uplift, lower, upper in intervals:
        baseline_medians, bno_medians = (
            np.median(rng.choice(period_prices, (20_000, len(period_prices))), axis=1)
            for period_prices in prices[district]
        )
        bounds = np.quantile(
            (bno_medians / baseline_medians - 1) * 100,
            [0.01, 0.05, 0.95, 0.99],
            method="inverted_cdf",
        )
        assert uplift == pytest.approx(
            (np.median(prices[district][1]) / np.median(prices[district][0]) - 1) * 100
        )
        assert bounds[0] <= lower <= bounds[1] <= bounds[2] <= upper <= bounds[3]
