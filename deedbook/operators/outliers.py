"""Filter out sales priced above a quantile. Prices are never clamped, and sales priced exactly at the cap are kept."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from deedbook.operators.joins import join_lookup
from deedbook.operators.quantiles import count_values, quantiles

CAP_QUANTILE = 0.995


def price_quantile(
    sales: DataFrame, quantile: float = CAP_QUANTILE, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute ``price_cap`` overall or per group: the lowest price whose cumulative sale share reaches ``quantile``."""
    exact_quantiles = quantiles(
        count_values(sales, keys, "price"), keys, "price", [quantile]
    )
    return exact_quantiles.select(*keys, col("price").alias("price_cap"))


def approx_price_quantile(
    sales: DataFrame, quantile: float, rank_error: float
) -> int | None:
    """Return the price quantile to within a relative rank error of ``rank_error``, or None if there are no sales.

    Per-task sketches are merged by tree aggregation. An ungrouped ``percentile_approx`` would send them all to one task.
    """
    estimates = sales.approxQuantile("price", [quantile], rank_error)
    return int(estimates[0]) if estimates else None


def trim_outliers(
    sales: DataFrame, quantile: float = CAP_QUANTILE, rank_error: float = 0.0
) -> DataFrame:
    """Keep sales priced at or below the national quantile, which is added as ``price_cap``."""
    if rank_error:
        cap = lit(approx_price_quantile(sales, quantile, rank_error)).cast("int")
    else:
        cap = price_quantile(sales, quantile).scalar()
    return sales.withColumn("price_cap", cap).filter(col("price") <= col("price_cap"))


def trim_outliers_by(
    sales: DataFrame, keys: Sequence[str] = ("county",), quantile: float = CAP_QUANTILE
) -> DataFrame:
    """Keep sales priced at or below their group's exact quantile, which is added as ``price_cap``."""
    return join_lookup(sales, price_quantile(sales, quantile, keys), keys).filter(
        col("price") <= col("price_cap")
    )
