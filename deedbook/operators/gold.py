"""Build the four gold tables from enriched sales."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from deedbook import schemas
from deedbook.functions.dates import month_start, year_month
from deedbook.functions.figures import transaction_indicator, pct_change
from deedbook.operators.enrichment import filter_community, filter_periods, filter_tiers
from deedbook.operators.prices import (
    median_price,
    pivot_periods,
    median_price_from_stored_counts,
    tier_and_national_medians,
)
from deedbook.operators.quantiles import count_values
from deedbook.periods import BASELINE, BNO_ONLY
from deedbook.sources.scratch import written

_PERIOD_GROUP = (
    "postcode_district",
    "county",
    "period",
    "hk_concentration",
    "is_hk_community",
)
_MONTHLY_GROUP = (*_PERIOD_GROUP, "month")


def price_by_postcode_period(sales: DataFrame) -> DataFrame:
    """Compute the median price, volume and mean price per postcode district, county and period."""
    return _build_period_table(_to_price_counts(sales))


def price_monthly_timeseries(sales: DataFrame) -> DataFrame:
    """Compute median price and volume per district, county and month. A month spanning two periods has two rows."""
    return _build_monthly_table(
        median_price(
            _to_price_counts(sales), _MONTHLY_GROUP, "weight", with_id="with_id"
        )
    )


def uplift_summary(
    sales: DataFrame, before: str = BASELINE, after: str = BNO_ONLY
) -> DataFrame:
    """Compute the change in median price and volume between two periods. See ``join_periods``."""
    return join_periods(
        price_by_postcode_period(filter_periods(sales, [before, after])), before, after
    )


def hk_vs_national_comparison(sales: DataFrame) -> DataFrame:
    """Compute each community tier's median price premium over the national median, per period.

    The national median covers all sales, including the tier's own.
    """
    return _build_comparison_table(_to_price_counts(sales))


def national_median(sales: DataFrame) -> DataFrame:
    """Compute the median price of all sales per period, which is the benchmark for the premiums."""
    return median_price(sales, ["period"]).withColumnRenamed(
        "median_price", "national_median_price"
    )


def community_median(sales: DataFrame) -> DataFrame:
    """Compute the median price per community tier and period."""
    tier_medians = median_price(filter_community(sales), ["period", "hk_concentration"])
    return tier_medians.withColumnRenamed("median_price", "hk_median_price")


def join_periods(
    period_table: DataFrame, before: str = BASELINE, after: str = BNO_ONLY
) -> DataFrame:
    """Build the uplift table by pivoting two periods into columns, for each district and county present in both.

    Sales with a null county are excluded. Volumes are raw counts over periods of unequal length, so a
    steady market shows about -58.5% between the default periods; ``volume_rate_change`` corrects for that.
    """
    pivoted = pivot_periods(
        period_table.filter(col("county").isNotNull()),
        ["postcode_district", "county", "hk_concentration"],
        ["median_price", "txn_volume"],
        {"baseline": before, "bno": after},
    )
    return pivoted.dropna(
        subset=["baseline_median_price", "bno_median_price"]
    ).withColumns(
        {
            "price_uplift_pct": pct_change("bno_median_price", "baseline_median_price"),
            "volume_change_pct": pct_change("bno_txn_volume", "baseline_txn_volume"),
        }
    )


def build_gold_tables(sales: DataFrame, workspace: str) -> dict[str, DataFrame]:
    """Return the period, monthly and comparison tables, keyed by name.

    Sales are counted by price at the finest grain and written to the workspace, and all three tables roll up from
    those counts. The uplift table is derived separately from the period table.
    """
    price_counts = count_values(
        _to_price_counts(sales), _MONTHLY_GROUP, "price", totals={"with_id": "with_id"}
    )
    stored_counts = written(price_counts, workspace)
    return {
        schemas.PERIOD_TABLE: _build_period_table(stored_counts),
        schemas.MONTHLY_TABLE: _build_monthly_table(
            median_price_from_stored_counts(stored_counts, _MONTHLY_GROUP, ["with_id"])
        ),
        schemas.COMPARISON_TABLE: _build_comparison_table(stored_counts),
    }


def _to_price_counts(sales: DataFrame) -> DataFrame:
    """Convert sales to count rows, each representing ``weight`` sales at one price, ``with_id`` of which have an ID."""
    return sales.withColumns(
        {
            "month": month_start("transfer_date"),
            "weight": lit(1).cast("long"),
            "with_id": transaction_indicator(),
        }
    )


def _build_period_table(price_counts: DataFrame) -> DataFrame:
    stats = median_price(
        price_counts,
        _PERIOD_GROUP,
        "weight",
        txn_volume="with_id",
        value=expr("price * weight"),
    )
    avg_price = F.round(col("value") / col("sale_count"), 2)
    return stats.withColumn("avg_price", avg_price).select(
        *schemas.GOLD[schemas.PERIOD_TABLE].names
    )


def _build_monthly_table(stats: DataFrame) -> DataFrame:
    monthly_stats = stats.withColumns(
        {"year_month": year_month("month"), "txn_count": col("with_id")}
    )
    return monthly_stats.select(*schemas.GOLD[schemas.MONTHLY_TABLE].names)


def _build_comparison_table(price_counts: DataFrame) -> DataFrame:
    return filter_tiers(
        tier_and_national_medians(price_counts, "period", "weight")
    ).select(
        "period",
        "hk_concentration",
        col("median_price").alias("hk_median_price"),
        "national_median_price",
        pct_change("median_price", "national_median_price").alias("premium_pct"),
    )
