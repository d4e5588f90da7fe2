"""Tag sales with their community tier and policy period, and filter by those tags."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, coalesce, col, explode, lit, when

from deedbook import periods
from deedbook.operators.joins import join_lookup

HIGH = "high"
MEDIUM = "medium"
NO_TIER = "none"
COMMUNITY_TIERS = (HIGH, MEDIUM)


def district_tiers(areas: DataFrame, group_keys: Sequence[str] = ()) -> DataFrame:
    """Return one tier per listed ``postcode_district``; 'high' takes precedence if both tiers are listed.

    Tiers and districts are matched exactly. ``group_keys`` names the columns that identify separate area lists.
    """
    exploded = filter_tiers(areas).select(
        *group_keys, explode("postcodes").alias("postcode_district"), "hk_concentration"
    )
    tier = when(bool_or(col("hk_concentration") == HIGH), HIGH).otherwise(MEDIUM)
    return (
        exploded.filter(col("postcode_district").isNotNull())
        .groupBy(*group_keys, "postcode_district")
        .agg(tier.alias("hk_concentration"))
    )


def tag_concentration(rows: DataFrame, areas: DataFrame) -> DataFrame:
    """Set ``hk_concentration`` to the tier of each row's district; unlisted districts default to 'none'."""
    tagged = join_lookup(
        rows.drop("hk_concentration"),
        district_tiers(areas),
        ["postcode_district"],
        "left",
    )
    return tagged.withColumn(
        "hk_concentration", coalesce("hk_concentration", lit(NO_TIER))
    )


def flag_community(rows: DataFrame) -> DataFrame:
    """Add ``is_hk_community``, which is true for both community tiers."""
    return rows.withColumn(
        "is_hk_community", col("hk_concentration").isin(*COMMUNITY_TIERS)
    )


def label_period(sales: DataFrame) -> DataFrame:
    """Derive a single ``period`` label from the four overlapping flags."""
    is_lotr = col("is_lotr_active")
    is_bno = col("is_bno_active")
    period = (
        when(col("is_baseline"), periods.BASELINE)
        .when(col("is_post_wave"), periods.POST_WAVE)
        .when(is_lotr, when(is_bno, periods.OVERLAP).otherwise(periods.LOTR_ONLY))
        .when(is_bno, periods.BNO_ONLY)
        .otherwise(periods.OUTSIDE)
    )
    return sales.withColumn("period", period)


def enrich(sales: DataFrame, areas: DataFrame) -> DataFrame:
    """Add tier, community flag and period to clean sales, without duplicating rows."""
    return (
        sales.transform(tag_concentration, areas)
        .transform(flag_community)
        .transform(label_period)
    )


def filter_community(rows: DataFrame) -> DataFrame:
    """Keep rows in community districts."""
    return rows.filter(col("is_hk_community"))


def filter_periods(
    rows: DataFrame, selected: Sequence[str] = periods.COMPARED_PERIODS
) -> DataFrame:
    """Keep rows in the selected periods. An empty selection returns no rows."""
    return rows.filter(col("period").isin(list(selected)))


def filter_tiers(
    rows: DataFrame, selected: Sequence[str] = COMMUNITY_TIERS
) -> DataFrame:
    """Keep rows in the selected tiers. An empty selection returns no rows."""
    return rows.filter(col("hk_concentration").isin(list(selected)))
