"""Per-district outlier detection for nominal and extreme prices that a national cap would miss."""

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, log, sqrt, when

from deedbook import limits, schemas
from deedbook.operators import kernels
from deedbook.operators.joins import join_lookup
from deedbook.operators.prices import median_price
from deedbook.operators.quantiles import count_values
from deedbook.operators.records import union_by_name
from deedbook.sources.scratch import checkpointed

_DISTRICT_KEYS = ["postcode_district"]
_CLIPPED_SCHEMA = schemas.struct_of(
    postcode_district=schemas.STRING,
    sale_count=schemas.LONG,
    kept_count=schemas.LONG,
    rounds=schemas.INT,
    min_price=schemas.INT,
    max_price=schemas.INT,
    avg_price=schemas.DOUBLE,
)

# Prevents floating-point error from clipping a district in which all prices are equal.
_TOLERANCE = 1e-9


def find_local_anomalies(
    sales: DataFrame, factor: float = 5, min_sales: int = 10
) -> DataFrame:
    """Return sales priced more than ``factor`` times above or below the median for their district and year.

    Groups with fewer than ``min_sales`` sales are skipped because their median is unreliable.
    """
    group_keys = ["postcode_district", "year"]
    medians = (
        median_price(sales, group_keys)
        .where(col("sale_count") >= min_sales)
        .drop("sale_count")
    )
    price = col("price").cast("double")
    median = col("median_price")
    direction = when(price > median * factor, "high").when(
        price * factor < median, "low"
    )
    return (
        join_lookup(sales, medians, group_keys)
        .select(
            "transaction_id",
            "postcode_district",
            "transfer_date",
            "price",
            "ppd_type",
            "median_price",
        )
        .withColumns({"price_ratio": price / median, "direction": direction})
        .where(col("direction").isNotNull())
    )


def clipped_district_prices(sales: DataFrame, n_sigma: float = 3.0) -> DataFrame:
    """Sigma-clip each district's log prices until convergence and return statistics for the remaining sales.

    Clipping needs only the count per price. Districts with few enough distinct prices are processed in a single
    task; high-cardinality districts use iterative Spark aggregations and never have to fit in memory.
    """
    counts = checkpointed(count_values(sales, _DISTRICT_KEYS, "price"))
    cardinalities = counts.groupBy(*_DISTRICT_KEYS).count()
    large_districts = cardinalities.where(
        col("count") > limits.TASK_ROWS.of(sales.sparkSession)
    ).select(*_DISTRICT_KEYS)
    if large_districts.isEmpty():
        return _clip_with_pandas(counts, n_sigma)
    small_district_stats = _clip_with_pandas(
        join_lookup(counts, large_districts, _DISTRICT_KEYS, "left_anti"), n_sigma
    )
    return small_district_stats.unionByName(
        _clip_distributed(
            join_lookup(counts, large_districts, _DISTRICT_KEYS, "left_semi"), n_sigma
        )
    )


def _clip_with_pandas(counts: DataFrame, n_sigma: float) -> DataFrame:
    def clip_district(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        prices = pdf["price"].to_numpy()
        weights = pdf["weight"].to_numpy()
        inliers, iterations = kernels.sigma_clip(prices, weights, n_sigma, _TOLERANCE)
        inlier_prices = prices[inliers]
        inlier_count = weights[inliers].sum()
        mean = inlier_prices.astype(float) @ weights[inliers] / inlier_count
        return pd.DataFrame(
            [
                (
                    *key,
                    weights.sum(),
                    inlier_count,
                    iterations,
                    inlier_prices.min(),
                    inlier_prices.max(),
                    mean,
                )
            ]
        )

    return counts.groupBy(*_DISTRICT_KEYS).applyInPandas(clip_district, _CLIPPED_SCHEMA)


def _clip_distributed(counts: DataFrame, n_sigma: float) -> DataFrame:
    """Sigma-clip by aggregating the remaining prices, repeating for the districts that still have outliers.

    Log prices are centred on the previous iteration's mean to keep the variance numerically stable.
    """
    weight = col("weight")
    offset = log("price") - col("centre")
    mean_offset = F.sum(weight * offset) / F.sum(weight)
    variance = greatest(
        F.sum(weight * offset * offset) / F.sum(weight) - mean_offset * mean_offset,
        lit(0.0),
    )
    threshold = sqrt(variance) * n_sigma + _TOLERANCE

    active = counts.groupBy(*_DISTRICT_KEYS).agg(
        F.sum(weight).alias("sale_count"),
        (F.sum(weight * log("price")) / F.sum(weight)).alias("centre"),
        lit(float("-inf")).alias("low"),
        lit(float("inf")).alias("high"),
    )
    converged = []
    while not active.isEmpty():
        inliers = join_lookup(counts, active, _DISTRICT_KEYS).where(
            log("price").between(col("low"), col("high"))
        )
        stats = checkpointed(
            inliers.groupBy(*_DISTRICT_KEYS, "sale_count", "centre", "low", "high")
            .agg(
                F.sum(weight).alias("kept_count"),
                lit(len(converged)).alias("rounds"),
                F.min("price").alias("min_price"),
                F.max("price").alias("max_price"),
                (F.sum(weight * col("price").cast("double")) / F.sum(weight)).alias(
                    "avg_price"
                ),
                (col("centre") + mean_offset).alias("mean"),
                threshold.alias("reach"),
            )
            .withColumn(
                "drops_more",
                expr("ln(min_price) < mean - reach OR ln(max_price) > mean + reach"),
            )
        )
        converged.append(stats.where(~col("drops_more")).select(*_CLIPPED_SCHEMA.names))
        active = stats.where("drops_more").selectExpr(
            *_DISTRICT_KEYS,
            "sale_count",
            "mean AS centre",
            "greatest(low, mean - reach) AS low",
            "least(high, mean + reach) AS high",
        )
    return union_by_name(converged)
