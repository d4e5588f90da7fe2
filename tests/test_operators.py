"""Test the generic operators against brute-force results, using both small-input and fully distributed plans."""

import math
import random
import statistics
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import col

from deedbook import limits
from deedbook.operators.components import connected_components
from deedbook.operators.joins import join_lookup
from deedbook.operators.neighbours import nearest_by_value
from deedbook.operators.prices import median_price
from deedbook.operators.quantiles import (
    count_values,
    medians,
    quantiles,
    relative_bands,
)
from deedbook.operators.regression import (
    with_fitted_values,
    fit_terms,
    compute_group_intercepts,
)
from deedbook.sources.scratch import written
from tests.support import (
    assert_same_rows,
    create_df,
    get_physical_plan,
    collect_sorted_rows,
)


@pytest.fixture(params=["whole", "banded"])
def priced(request, spark, tmp_path, set_limit):
    """Return prices by key as a file-backed DataFrame and as lists. Some middle pairs span bands or overflow int32."""
    rng = random.Random(1)
    prices_by_key = {
        None: [5, 5, 5, 7],
        "one": [42],
        "across bands": [1, 32_767, 32_768, 10**9],
        "huge": [2**31 - 1, 2**31 - 2],
        "hot": [rng.choice([250_000, rng.randrange(1, 10**6)]) for _ in range(2000)],
        "odd": [rng.randrange(1, 10**6) for _ in range(201)],
    }
    if request.param == "banded":
        set_limit(limits.UNBANDED_BYTES, 0)
    df = create_df(
        spark,
        [(key, price) for key, prices in prices_by_key.items() for price in prices],
        "key string, price int",
    )
    return written(df, str(tmp_path / "a 100% odd folder")), prices_by_key


def test_medians_and_totals(priced):
    df, prices_by_key = priced
    expected = [
        (key, float(statistics.median(prices)), len(prices), sum(prices))
        for key, prices in prices_by_key.items()
    ]
    assert_same_rows(
        collect_sorted_rows(median_price(df, ["key"], value="price")),
        expected,
        tolerance=0,
    )


def test_quantiles_use_nearest_rank(priced):
    df, prices_by_key = priced
    fractions = [0.1, 0.3, 0.5, 0.7, 0.995, 1]
    quantiles_df = quantiles(
        count_values(df, ["key"], "price"), ["key"], "price", fractions
    )
    expected = [
        (
            key,
            float(fraction),
            sorted(prices)[math.ceil(Fraction(str(fraction)) * len(prices)) - 1],
        )
        for key, prices in prices_by_key.items()
        for fraction in fractions
    ]
    assert_same_rows(
        collect_sorted_rows(
            quantiles_df.withColumn("fraction", col("fraction").cast("double"))
        ),
        expected,
    )


def test_quantiles_reject_out_of_range_fraction(spark):
    with pytest.raises(ValueError):
        quantiles(create_df(spark, [], "price int, weight long"), [], "price", [0])


def test_median_of_signed_floats(spark):
    values = [-99.9, -1e-9, 0.0, 1e-9, 3.25, 1e11]
    counts = count_values(
        create_df(spark, [(value,) for value in values], "gain double"), [], "gain"
    )
    assert collect_sorted_rows(medians(counts, [], "gain", bands=relative_bands)) == [
        (5e-10, 6)
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("max_rows", [100, 1])
def test_lookup_join_is_null_safe(spark, set_limit, how, max_rows):
    set_limit(limits.BROADCAST_ROWS, max_rows)
    keys = ["hot"] * 50 + [None, None, "rare", "unlisted", ""]
    lookup = [("hot", 1), ("hot", 2), (None, 3), ("rare", 4), ("unused", 5)]
    joined = join_lookup(
        create_df(spark, [(key,) for key in keys], "key string"),
        create_df(spark, lookup, "key string, n int"),
        ["key"],
        how,
    )
    matched_rows = [row for key in keys for row in lookup if row[0] == key]
    expected = {
        "inner": matched_rows,
        "left": [*matched_rows, ("unlisted", None), ("", None)],
        "left_semi": [(key,) for key in keys[:-2]],
        "left_anti": [("unlisted",), ("",)],
    }
    assert ("BroadcastHashJoin" in get_physical_plan(joined)) == (
        max_rows >= len(lookup)
    )
    assert_same_rows(collect_sorted_rows(joined), expected[how])


def test_lookup_over_byte_limit_is_not_broadcast(spark, set_limit):
    set_limit(limits.BROADCAST_BYTES, 1000)
    lookup = create_df(spark, [(1, "x" * 2000)], "id long, text string")
    assert "Broadcast" not in get_physical_plan(
        join_lookup(spark.range(10), lookup, ["id"])
    )


@pytest.mark.parametrize("max_edges", [1000, 12])
def test_connected_components_of_chain_star_and_isolated_nodes(
    spark, set_limit, max_edges
):
    set_limit(limits.TASK_ROWS, max_edges)
    chain = random.Random(2).sample([f"c{i:02}" for i in range(40)], 40)
    star = [f"s{i:02}" for i in range(20)]
    edges = [
        *zip(chain, chain[1:]),
        *(("s19", leaf) for leaf in star),
        ("", ""),
        ("\U0001f3e0", "�"),
    ]
    expected = [(node, "c00") for node in chain] + [(node, "s00") for node in star]
    expected += [("", ""), ("�", "�"), ("\U0001f3e0", "�")]
    assert_same_rows(
        collect_sorted_rows(
            connected_components(create_df(spark, edges * 2, "a string, b string"))
        ),
        expected,
    )


def test_nearest_by_value_breaks_ties_by_name(spark):
    rng = random.Random(3)
    targets = [(f"t{i}", rng.randrange(-2, 24) * 10_000.0) for i in range(25)]
    candidates = [
        (f"c{i}", rng.choice([5, rng.randrange(20)]) * 10_000.0) for i in range(40)
    ]
    schema = "name string, level double"
    nearest_df = nearest_by_value(
        create_df(spark, targets, schema),
        create_df(spark, candidates, schema),
        "name",
        "level",
        3,
    )
    expected = [
        (name, rank, candidate)
        for name, level in targets
        for rank, (_, candidate) in enumerate(
            sorted(
                (abs(level - candidate_level), candidate)
                for candidate, candidate_level in candidates
            )[:3],
            start=1,
        )
    ]
    assert_same_rows(
        collect_sorted_rows(nearest_df, "name", "match_rank", "candidate.name"),
        expected,
    )


@pytest.mark.parametrize("max_terms", [100, 2])
def test_regression_matches_dense_least_squares(spark, set_limit, max_terms):
    set_limit(limits.DIRECT_TERMS, max_terms)
    rng = random.Random(4)
    cell_keys = {
        (f"g{rng.randrange(6)}", f"a{rng.randrange(3)}", f"b{rng.randrange(2)}")
        for _ in range(25)
    }
    cells = [
        (group, terms, n, n * rng.gauss(12, 1))
        for (group, *terms), n in zip(sorted(cell_keys), range(1, 99, 3))
    ]
    cells.append(("island", ["a9", "b0"], 2, 20.0))
    cells_df = create_df(
        spark, cells, "group string, terms array<string>, n long, total double"
    )

    effects = fit_terms(cells_df)
    fitted_df = with_fitted_values(cells_df, effects).join(
        compute_group_intercepts(cells_df, effects).drop("n"), "group"
    )

    feature_names = sorted(
        {name for group, terms, *_ in cells for name in [group, *terms]}
    )
    design = np.array(
        [
            [name in [group, *terms] for name in feature_names]
            for group, terms, *_ in cells
        ],
        float,
    )
    counts, totals = np.array([cell[2:] for cell in cells]).T
    coefs = np.linalg.lstsq(
        design * np.sqrt(counts)[:, None], totals / np.sqrt(counts)
    )[0]
    expected = [
        (*cell[:2], float(fitted))
        for cell, fitted in zip(cells, design @ coefs, strict=True)
    ]
    assert_same_rows(
        collect_sorted_rows(fitted_df.selectExpr("group", "terms", "level + fitted")),
        expected,
        tolerance=1e-8,
    )
