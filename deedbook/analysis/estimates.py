"""Approximate statistics using sketches, sampling and bootstrapping. Input sales do not need a tier column."""

import math
import zlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    log,
    percentile_approx,
    row_number,
    sequence,
    shiftrightunsigned,
    struct,
    xxhash64,
    year,
)

from deedbook.operators import kernels
from deedbook.operators.enrichment import filter_periods
from deedbook.operators.homes import HOME_KEY, identify_homes
from deedbook.operators.joins import join_lookup
from deedbook.operators.outliers import CAP_QUANTILE, approx_price_quantile
from deedbook.operators.quantiles import count_values, rank_values
from deedbook.periods import COMPARED_PERIODS
from deedbook.sources.scratch import checkpointed, temporary_workspace, written

_STRATUM = ["postcode_district", "period"]

# 2**14 registers give a standard error of 0.8% and near-exact counts at low cardinality.
_HLL_PRECISION = 14


def approximate_caps(
    sales: DataFrame,
    rank_errors: Sequence[float] = (0.01, 0.001, 0.0001),
    quantile: float = CAP_QUANTILE,
) -> DataFrame:
    """Return the approximate price cap at each rank error, with the exact count of sales above it."""
    with temporary_workspace(sales.sparkSession) as workspace:
        return checkpointed(
            _compute_caps(
                written(sales.select("price"), workspace), rank_errors, quantile
            )
        )


def _compute_caps(
    prices: DataFrame, rank_errors: Sequence[float], quantile: float
) -> DataFrame:
    caps = [approx_price_quantile(prices, quantile, error) for error in rank_errors]
    cap_structs = [
        struct(
            lit(error).alias("rank_error"),
            count("*").alias("sale_count"),
            lit(cap).cast("int").alias("price_cap"),
            count_if(col("price") > lit(cap)).alias("rows_above"),
        )
        for error, cap in zip(rank_errors, caps, strict=True)
    ]
    cap_stats = prices.agg(array(*cap_structs).alias("findings")).select(
        inline("findings")
    )
    return cap_stats.where(col("sale_count") > 0)


def approx_period_quartiles(sales: DataFrame, rank_error: float = 0.0025) -> DataFrame:
    """Estimate price quartiles per district and period in a single pass with a bounded-size sketch."""
    quartiles = percentile_approx("price", [0.25, 0.5, 0.75], math.ceil(1 / rank_error))
    names = ("lower_price", "middle_price", "upper_price")
    return sales.groupBy(*_STRATUM).agg(
        count("*").alias("sale_count"),
        *(quartiles[index].alias(name) for index, name in enumerate(names))
    )


def approx_distinct_homes(sales: DataFrame) -> DataFrame:
    """Estimate the distinct count of homes sold per county and year, per county, per year and overall.

    One HyperLogLog sketch is built per county and year, then merged for the coarser aggregation levels.
    """
    sketches = (
        identify_homes(sales)
        .groupBy("county", year("transfer_date").alias("year"))
        .agg(
            count("*").alias("sales"),
            hll_sketch_agg(xxhash64(*HOME_KEY), _HLL_PRECISION).alias("homes"),
        )
    )
    scope = get(
        lit(["county_year", "county", "year", "all"]), grouping_id().cast("int")
    )
    return (
        sketches.cube("county", "year")
        .agg(
            scope.alias("scope"),
            F.sum("sales").alias("sale_count"),
            hll_sketch_estimate(hll_union_agg("homes")).alias("approx_homes"),
        )
        .select("scope", "county", "year", "sale_count", "approx_homes")
    )


def stratified_sample(
    sales: DataFrame, sample_size: int = 20, seed: int = 0
) -> DataFrame:
    """Draw a uniform sample of up to ``sample_size`` sales per district and period, with sampling weights.

    Each sale gets a pseudorandom arrival time from its content hash, and the earliest are selected, so the sample
    is independent of partitioning and retries. Duplicate rows would share a hash, so they are counted first,
    and their arrival times are generated as cumulative sums of exponential inter-arrival times.
    """
    sale_cols = [*_STRATUM, "transaction_id", "transfer_date", "price"]
    row_counts = sales.groupBy(*sale_cols).agg(count("*").alias("copies"))

    def add_interarrival_time(acc: Column, copy_index: Column) -> Column:
        uniform = (
            shiftrightunsigned(xxhash64(lit(seed), *sale_cols, copy_index), 12) + 0.5
        ) / 2**52
        return acc - log(uniform) / (col("copies") - copy_index)

    sampled = (
        row_counts.withColumn(
            "copy", explode(sequence(lit(0), least("copies", lit(sample_size)) - 1))
        )
        .withColumn(
            "arrival",
            aggregate(sequence(lit(0), "copy"), lit(0.0), add_interarrival_time),
        )
        .withColumn(
            "place", row_number().over(Window.partitionBy(*_STRATUM).orderBy("arrival"))
        )
        .where(col("place") <= sample_size)
        .select(*sale_cols)
    )
    stratum_sizes = sales.groupBy(*_STRATUM).agg(count("*").alias("stratum_size"))
    weight = col("stratum_size") / least("stratum_size", lit(sample_size))
    return join_lookup(sampled, stratum_sizes, _STRATUM).withColumn("weight", weight)


def uplift_bootstrap_interval(
    sales: DataFrame,
    confidence: float = 0.95,
    min_sales: int = 10,
    num_resamples: int = 4000,
    seed: int = 0,
) -> DataFrame:
    """Compute uplift and a percentile bootstrap interval per district with at least ``min_sales`` in both periods.

    The median of a resample of n sales falls more than 4 * sqrt(n) ranks from the middle with probability
    below 1e-13, so each district's task receives only the prices within that range and their cumulative counts.
    """
    is_near_median = expr(
        "below <= size / 2 + 4 * sqrt(size) AND size / 2 - 4 * sqrt(size) <= upto"
    )
    counts = count_values(filter_periods(sales), _STRATUM, "price")
    central_prices = rank_values(
        counts, _STRATUM, "price", is_near_median & (col("size") >= min_sales)
    )
    tails = [(1 - confidence) / 2, (1 + confidence) / 2]

    def compute_interval(key: tuple, district_pdf: pd.DataFrame) -> pd.DataFrame:
        rng = np.random.default_rng([seed, zlib.crc32(key[0].encode())])
        observed, resampled = [], []
        for period in COMPARED_PERIODS:
            pdf = district_pdf[district_pdf["period"] == period].sort_values("price")
            if pdf.empty:
                return pd.DataFrame()
            prices = pdf["price"].to_numpy(float)
            cum_counts = pdf["upto"].to_numpy()
            size = pdf["size"].iloc[0]
            observed.append(
                prices[
                    np.searchsorted(cum_counts, [(size + 1) // 2, size // 2 + 1])
                ].mean()
            )
            resampled.append(
                kernels.resampled_medians(prices, cum_counts, size, num_resamples, rng)
            )
        ratios = [
            observed[1] / observed[0],
            *np.quantile(resampled[1] / resampled[0], tails, method="inverted_cdf"),
        ]
        return pd.DataFrame([(*key, *((ratio - 1) * 100 for ratio in ratios))])

    schema = "postcode_district string, price_uplift_pct double, lower_pct double, upper_pct double"
    return central_prices.groupBy("postcode_district").applyInPandas(
        compute_interval, schema
    )
