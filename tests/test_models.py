"""Test fitted models against dense reference solutions, known effects and holdout sales."""

from datetime import date
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, concat_ws, trunc, when

from deedbook import limits, periods, schemas
from deedbook.analysis.repeat_sales import repeat_sale_pairs
from deedbook.models import indexes, markets
from deedbook.models.forecast import forecast_district_prices
from deedbook.models.synthetic import synthetic_control, synthetic_gaps
from deedbook.models.valuation import ValuationModel
from deedbook.operators.enrichment import tag_concentration
from deedbook.queries.inputs import load_enriched_sales
from tests import awkward
from tests.support import (
    BNO_DAY,
    assert_same_rows,
    create_df,
    make_record,
    collect_sorted_rows,
    create_sales_df,
    collect_sorted_values,
)

HOLDOUT_START_DATE = date(2025, 1, 1)
PERIOD_DAYS = ["2018-01-01", "2020-09-01", "2021-03-01", "2022-01-01", "2024-01-01"]


@pytest.fixture(scope="module")
def awkward_sales(spark, tmp_path_factory):
    return load_enriched_sales(
        spark, awkward.write_awkward_tables(tmp_path_factory.mktemp("awkward"))
    )


@pytest.fixture(scope="module")
def sample_sales(spark, sample_tables):
    return load_enriched_sales(spark, sample_tables)


def fit_least_squares(design: pd.DataFrame, outcome: pd.Series) -> pd.Series:
    return pd.Series(
        np.linalg.lstsq(design.to_numpy(float), outcome.to_numpy(float))[0],
        design.columns,
    )


def replace_holdout_prices(sales):
    return sales.withColumn(
        "price",
        when(col("transfer_date") < HOLDOUT_START_DATE, col("price")).otherwise(77),
    )


def test_district_month_effects_match_dense_least_squares(awkward_sales):
    columns = [
        "postcode_district AS district",
        "left(transfer_date, 7) AS month",
        "price",
    ]
    sales_pdf = awkward_sales.selectExpr(*columns).toPandas()
    design = pd.get_dummies(sales_pdf[["district", "month"]])
    coefs = fit_least_squares(design, np.log(sales_pdf["price"]))
    base_effect = coefs[f"month_{sales_pdf['month'].min()}"]
    levels = np.where(
        coefs.index.str.startswith("month"),
        100 * np.exp(coefs - base_effect),
        np.exp(coefs + base_effect),
    )
    expected = [
        (*name.split("_", 1), design[name].sum(), level)
        for name, level in zip(coefs.index, levels, strict=True)
    ]
    assert_same_rows(
        collect_sorted_rows(indexes.district_month_effects(awkward_sales)),
        expected,
        tolerance=1e-8,
    )


def test_effects_disconnected_from_earliest_month_are_null(spark):
    rows = [
        ("A", "2017-01-09", 100),
        ("A", "2017-02-09", 200),
        ("B", "2017-02-09", 600),
        ("C", "2017-03-09", 5),
    ]
    sales = create_sales_df(
        spark,
        [
            make_record(postcode=district, day=day, price=price)
            for district, day, price in rows
        ],
    )
    expected = [
        ("2017-01", 100),
        ("2017-02", 200),
        ("2017-03", None),
        ("A", 100),
        ("B", 300),
        ("C", None),
    ]
    assert_same_rows(
        collect_sorted_rows(
            indexes.district_month_effects(sales), "name", "price_level"
        ),
        expected,
    )


def test_hedonic_index_matches_dense_least_squares(awkward_sales):
    sales_pdf = awkward_sales.withColumn(
        "market", concat_ws("/", "hk_concentration", "period")
    ).toPandas()
    design = pd.get_dummies(
        sales_pdf[["market", "postcode_district", *indexes.PROPERTY_CODES]],
        dummy_na=True,
    )
    coefs = fit_least_squares(design, np.log(sales_pdf["price"]))
    expected = [
        (
            tier,
            period,
            count,
            100
            * np.exp(
                coefs[f"market_{tier}/{period}"]
                - coefs[f"market_{tier}/{periods.BASELINE}"]
            ),
        )
        for (tier, period), count in sales_pdf.groupby(["hk_concentration", "period"])
        .size()
        .items()
    ]
    assert_same_rows(
        collect_sorted_rows(indexes.hedonic_price_index(awkward_sales)),
        expected,
        tolerance=1e-8,
    )


def test_hedonic_index_is_null_for_tier_without_baseline(spark):
    sales = create_sales_df(
        spark,
        [
            make_record(),
            make_record(day=BNO_DAY, price=150_000),
            make_record(day=BNO_DAY, postcode="H1"),
        ],
    )
    index = collect_sorted_rows(
        indexes.hedonic_price_index(sales), "hk_concentration", "price_index"
    )
    assert_same_rows(index, [("high", None), ("none", 100), ("none", 150)])


def test_repeat_sales_index_matches_dense_least_squares(spark, awkward_sales):
    areas = create_df(spark, awkward.AREAS, schemas.AREA)
    pairs = tag_concentration(repeat_sale_pairs(awkward_sales), areas).toPandas()
    for prefix in ("first", "second"):
        pairs[prefix] = [
            f"{day.year}-Q{(day.month + 2) // 3}" for day in pairs[f"{prefix}_date"]
        ]
    expected = []
    for tier, tier_pairs in pairs[pairs["first"] != pairs["second"]].groupby(
        "hk_concentration"
    ):
        design = pd.get_dummies(tier_pairs["second"], dtype=int).sub(
            pd.get_dummies(tier_pairs["first"], dtype=int), fill_value=0
        )
        coefs = fit_least_squares(
            design, np.log(tier_pairs["second_price"] / tier_pairs["first_price"])
        )
        index = 100 * np.exp(coefs - coefs[coefs.index.min()])
        expected += [
            (tier, quarter, design[quarter].abs().sum(), index[quarter])
            for quarter in design
        ]
    assert_same_rows(
        collect_sorted_rows(indexes.repeat_sales_index(awkward_sales, areas)),
        expected,
        tolerance=1e-8,
    )


def test_repeat_sales_index_links_quarters_in_both_directions(spark):
    prices_by_property = {
        "1": {2017: 100, 2020: 400},
        "2": {2018: 100, 2020: 200},
        "3": {2019: 100, 2021: 100},
        "4": {2022: 1},
    }
    records = [
        make_record(paon=paon, day=f"{year}-01-05", price=price)
        for paon, prices in prices_by_property.items()
        for year, price in prices.items()
    ]
    index = indexes.repeat_sales_index(
        create_sales_df(spark, records), create_df(spark, [], schemas.AREA)
    )
    expected = [
        ("2017-Q1", 100),
        ("2018-Q1", 200),
        ("2019-Q1", None),
        ("2020-Q1", 400),
        ("2021-Q1", None),
    ]
    assert_same_rows(collect_sorted_rows(index, "quarter", "price_index"), expected)


@pytest.mark.parametrize("tile_rows", [1000, 2])
def test_comoving_groups_break_ties_by_name_and_skip_undefined_correlations(
    spark, set_limit, tile_rows
):
    set_limit(limits.TILE_ROWS, tile_rows)
    rising = [10, 12, 13, 17, 18, 22]
    price_paths = {
        "A": rising,
        "B": [3 * level for level in rising],
        "C": rising,
        "FALLING": rising[::-1],
        "SHORT": [9] * 5,
    }
    records = [
        make_record(postcode=district, day=f"{year}-05-01", price=price)
        for district, prices in price_paths.items()
        for year, price in enumerate(prices, start=2017)
    ]
    national_records = [
        make_record(postcode="STEADY", day=f"{year}-05-01", price=100)
        for year in range(2017, 2023)
    ]
    groups = markets.comoving_district_groups(
        create_sales_df(spark, records * 3 + national_records * 50)
    )
    assert collect_sorted_rows(groups) == [
        ("A", "B", 1, "A", 3),
        ("B", "A", 1, "A", 3),
        ("C", "A", 1, "A", 3),
        ("FALLING", None, None, "FALLING", 1),
        ("STEADY", None, None, "STEADY", 1),
    ]


@pytest.mark.parametrize("tile_rows", [1000, 40])
def test_synthetic_control_weights_are_optimal(sample_sales, set_limit, tile_rows):
    set_limit(limits.TILE_ROWS, tile_rows)
    baseline_pdf = sample_sales.where("is_baseline").toPandas()
    baseline_pdf["half"] = [
        2 * day.year + (day.month > 6) for day in baseline_pdf["transfer_date"]
    ]
    log_prices = np.log(
        baseline_pdf.pivot_table(
            "price", ["hk_concentration", "postcode_district"], "half", "median"
        ).dropna()
    )
    donors = log_prices.loc["none"]

    weights_by_district = (
        synthetic_control(sample_sales)
        .toPandas()
        .groupby(["hk_concentration", "postcode_district"])
    )
    assert weights_by_district.ngroups == len(log_prices) - len(donors) > 0
    for district, weights in weights_by_district:
        residual = (
            weights["weight"].to_numpy()
            @ donors.loc[weights["donor_district"]].to_numpy()
            - log_prices.loc[district]
        )
        assert weights["weight"].min() > 0
        assert weights["weight"].sum() == pytest.approx(1)
        assert weights["fit_rmse"].to_numpy() == pytest.approx(
            np.sqrt(np.mean(residual**2)), abs=1e-9
        )
        # Projected onto the residual, the smallest donor offset is a lower bound on any convex combination's error.
        lower_bound = max(
            0,
            ((donors - log_prices.loc[district]) @ residual).min()
            / (np.linalg.norm(residual) + 1e-15),
        )
        assert np.linalg.norm(residual) <= lower_bound + 0.001


def test_synthetic_gaps_are_independent_of_tile_size_with_non_unique_weights(
    spark, set_limit
):
    days = [
        *[f"{year}-{month}-15" for year in range(2017, 2021) for month in ("01", "07")][
            :7
        ],
        BNO_DAY,
    ]
    rng = np.random.default_rng(3)
    price_paths = {
        f"N{i}": rng.uniform(100_000, 400_000, len(days)) for i in range(120)
    }
    # Add donors with duplicate baseline prices but a different post-baseline price.
    price_paths |= {
        f"TWIN{district}": [*prices[:-1], 2 * prices[-1]]
        for district, prices in price_paths.items()
    }
    price_paths |= {
        district: rng.uniform(210_000, 250_000, len(days))
        for district in ("H1", "H2", "M1")
    } | {"H3": [10**6] * 8}
    rows = [
        (district, day, int(price))
        for district, prices in price_paths.items()
        for day, price in zip(days, prices, strict=True)
    ]
    sales = create_sales_df(
        spark,
        [
            make_record(postcode=district, day=day, price=price)
            for district, day, price in rows
        ],
    )

    def compute_gaps(tile_rows):
        set_limit(limits.TILE_ROWS, tile_rows)
        gaps_df = synthetic_gaps(sales, synthetic_control(sales))
        return collect_sorted_rows(
            gaps_df, "postcode_district", "period", "fit_rmse", "gap_pct"
        )

    single_tile_gaps = compute_gaps(1000)
    assert all(
        rmse < 0.001 for district, _, rmse, _ in single_tile_gaps if district != "H3"
    )
    for tile_rows in (100, 30, 7):
        assert_same_rows(compute_gaps(tile_rows), single_tile_gaps, tolerance=1e-6)


def test_synthetic_control_is_empty_without_donors(spark):
    days = [
        f"{year}-{month}-15" for year in range(2017, 2021) for month in ("01", "07")
    ]
    assert synthetic_control(
        create_sales_df(spark, [make_record(day=day, postcode="H1") for day in days])
    ).isEmpty()


def test_synthetic_gaps_recover_injected_premium(spark):
    baseline = [
        f"{year}-{month}-15" for year in range(2017, 2021) for month in ("01", "07")
    ][:7]
    levels = {"N1": 100, "H1": 200, "N2": 400}
    records = [
        make_record(day=day, postcode=district, price=price)
        for day in baseline
        for district, price in levels.items()
    ]
    records += [
        make_record(day=BNO_DAY, postcode=district, price=price)
        for district, price in {"N1": 200, "N2": 800}.items()
    ]
    records += [
        make_record(day=day, postcode="H1", price=440)
        for day in (BNO_DAY, "2024-01-01")
    ]
    sales = create_sales_df(spark, records)
    gaps = collect_sorted_rows(
        synthetic_gaps(sales, synthetic_control(sales)), "period", "gap_pct"
    )
    assert_same_rows(
        gaps, [(periods.BASELINE, 0), (periods.BNO_ONLY, 10), (periods.POST_WAVE, None)]
    )


def create_sales_from_price_paths(spark, price_paths, baseline=100):
    records = [
        make_record(postcode=f"D{i}", day=day, price=int(price))
        for i, prices in enumerate(price_paths)
        for day, price in zip(PERIOD_DAYS, [baseline, *prices], strict=False)
    ]
    return create_sales_df(spark, records * 3)


def test_segment_inertia_matches_brute_force_optimum(spark):
    price_paths = [
        *np.random.default_rng(6).integers(80, 160, (7, 4)),
        [5000, 100, 100, 100],
    ]
    segments_pdf = markets.district_segments(
        create_sales_from_price_paths(spark, [*price_paths, [100, 100]])
    ).toPandas()
    points = np.array(price_paths) / 100
    membership = (
        np.array(list(product(range(5), repeat=len(points))))[:, None, :]
        == np.arange(5)[:, None]
    )
    explained = (
        ((membership @ points) ** 2).sum(axis=2) / membership.sum(axis=2).clip(min=1)
    ).sum(axis=1)
    assert len(segments_pdf) == len(points)
    assert set(segments_pdf["segment"]) == {1, 2, 3, 4, 5}
    assert (segments_pdf["distance"] ** 2).sum() == pytest.approx(
        (points**2).sum() - explained.max()
    )


def test_segment_count_is_capped_by_distinct_points(spark):
    segments_df = markets.district_segments(
        create_sales_from_price_paths(spark, [[100] * 4, [100] * 4, [200] * 4])
    )
    assert collect_sorted_rows(segments_df, "segment", "distance") == [
        (1, 0),
        (1, 0),
        (2, 0),
    ]


def test_segments_do_not_depend_on_partitioning(sample_sales):
    assert collect_sorted_rows(
        markets.district_segments(sample_sales), "postcode_district", "segment"
    ) == collect_sorted_rows(
        markets.district_segments(sample_sales.repartition(5)),
        "postcode_district",
        "segment",
    )


def test_segments_are_near_optimal_for_many_similar_districts(spark):
    offsets = np.arange(5000)
    sales = create_sales_from_price_paths(
        spark, [[10**6 + offset] * 4 for offset in offsets], baseline=10**6
    )
    segments_df = markets.district_segments(sales)
    # Equal-width clusters are optimal for evenly spaced points on a line.
    min_inertia = 4 * len(offsets) * np.var(offsets[:1000] / 10**6)
    assert set(collect_sorted_values(segments_df, "segment")) == {1, 2, 3, 4, 5}
    assert (
        min_inertia * 0.999
        <= np.square(collect_sorted_values(segments_df, "distance")).sum()
        <= min_inertia * 1.02
    )
    repartitioned_df = markets.district_segments(sales.repartition(3))
    assert collect_sorted_rows(
        segments_df, "postcode_district", "segment"
    ) == collect_sorted_rows(repartitioned_df, "postcode_district", "segment")


def test_forecast_beats_last_median_baseline_without_leakage(sample_sales):
    forecasts = forecast_district_prices(sample_sales, HOLDOUT_START_DATE)
    masked_forecasts = forecast_district_prices(
        replace_holdout_prices(sample_sales), HOLDOUT_START_DATE
    )
    assert collect_sorted_rows(
        forecasts.drop("actual_median_price")
    ) == collect_sorted_rows(masked_forecasts.drop("actual_median_price"))

    train_df = sample_sales.where(col("transfer_date") < HOLDOUT_START_DATE).withColumn(
        "month", trunc("transfer_date", "month")
    )
    monthly_medians = (
        train_df.toPandas()
        .groupby(["postcode_district", "month"])["price"]
        .median()
        .groupby("postcode_district")
    )
    forecasts_pdf = forecasts.toPandas()
    assert len(forecasts_pdf) == 12 * (monthly_medians.size() >= 12).sum()
    naive = forecasts_pdf["postcode_district"].map(monthly_medians.last())
    errors = [
        np.log(predicted / forecasts_pdf["actual_median_price"]).abs().mean()
        for predicted in (forecasts_pdf["forecast_price"], naive)
    ]
    assert errors[0] <= 0.9 * errors[1]


def test_forecast_extrapolates_trend_given_enough_sales(spark):
    months = pd.date_range("2022-01-01", periods=36, freq="MS").date
    records = [
        make_record(day=day, price=round(200_000 * 1.005**i))
        for i, day in enumerate(months)
    ]
    forecasts = forecast_district_prices(
        create_sales_df(spark, records * 400), HOLDOUT_START_DATE
    )
    expected = [200_000 * 1.005**i for i in range(36, 48)]
    assert collect_sorted_values(forecasts, "forecast_price") == pytest.approx(
        expected, rel=0.01
    )


def test_forecasts_are_positive_and_finite_on_edge_cases(awkward_sales):
    prices = np.array(
        collect_sorted_values(
            forecast_district_prices(awkward_sales, HOLDOUT_START_DATE),
            "forecast_price",
        ),
        float,
    )
    assert len(prices) and np.isfinite(np.log(prices)).all()


def test_saved_valuation_model_beats_district_median_without_leakage(
    spark, sample_sales, tmp_path
):
    is_train = col("transfer_date") < HOLDOUT_START_DATE
    ValuationModel(spark, str(tmp_path)).fit(sample_sales.where(is_train))
    model = ValuationModel(spark, str(tmp_path))
    holdout_df = sample_sales.where(~is_train)
    scored_pdf = model.score(holdout_df).toPandas()
    assert len(scored_pdf) == holdout_df.count()
    masked_scored_df = model.score(replace_holdout_prices(holdout_df))
    assert sorted(scored_pdf["predicted_price"]) == collect_sorted_values(
        masked_scored_df, "predicted_price"
    )

    train_pdf = sample_sales.where(is_train).toPandas()
    naive = scored_pdf["postcode_district"].map(
        train_pdf.groupby("postcode_district")["price"].median()
    )
    predictions = (
        scored_pdf["predicted_price"],
        naive.fillna(train_pdf["price"].median()),
    )
    errors = [
        np.log(predicted / scored_pdf["price"]).abs().median()
        for predicted in predictions
    ]
    assert errors[0] <= 0.8 * errors[1]


def test_valuation_handles_unseen_and_null_features(spark, awkward_sales, tmp_path):
    unseen = [
        make_record(postcode="ZZ9 9ZZ", property_type="?", day="9999-12-31"),
        make_record(
            None,
            postcode="",
            paon=None,
            property_type=None,
            old_new=None,
            duration=None,
            ppd_type=None,
        ),
    ]
    model = ValuationModel(spark, str(tmp_path)).fit(awkward_sales)
    prices = collect_sorted_values(
        model.score(create_sales_df(spark, unseen)), "predicted_price"
    )
    assert len(prices) == 2
    assert all(50_000 < price < 1_000_000 for price in prices)
    assert (
        model.fit(awkward_sales.limit(0))
        .score(create_sales_df(spark, unseen))
        .isEmpty()
    )
