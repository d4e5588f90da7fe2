"""Datasets for the dashboard's charts and maps, built from the gold tables and the area list."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    concat_ws,
    dense_rank,
    desc,
    explode,
    flatten,
    format_string,
    lit,
    map_from_arrays,
    row_number,
    sort_array,
    try_element_at,
    when,
)

from deedbook import periods
from deedbook.operators.enrichment import (
    COMMUNITY_TIERS,
    HIGH,
    MEDIUM,
    NO_TIER,
    filter_periods,
    filter_tiers,
)
from deedbook.operators.joins import join_lookup

# Dashboard display settings: period labels, premium table headings and tier colours.
PERIOD_LABELS = {
    periods.BASELINE: "P0 Baseline (2017-2020)",
    periods.LOTR_ONLY: "P1 LOTR Only (Jul-Jan 2021)",
    periods.OVERLAP: "P1+P2 Overlap (Jan-Jul 2021)",
    periods.BNO_ONLY: "P2 BNO Only (Jul 2021-Dec 2022)",
    periods.POST_WAVE: "P3 Post-wave (2023+)",
}
PREMIUM_HEADINGS = {
    "period": "Period",
    "hk_concentration": "HK Concentration",
    "hk_median_price": "HK Median (£)",
    "national_median_price": "National Median (£)",
    "premium_pct": "Premium (%)",
}
TIER_COLORS = {HIGH: "#FF4B4B", MEDIUM: "#FFA500", NO_TIER: "#AAAAAA"}


def period_display_name(period: Column | str) -> Column:
    """Return the display name of a period, or null if it has none."""
    return try_element_at(
        map_from_arrays(lit([*PERIOD_LABELS]), lit([*PERIOD_LABELS.values()])), period
    )


def distinct_districts(df: DataFrame, tiers: Sequence[str] = (HIGH,)) -> DataFrame:
    """Return the distinct (district, tier) pairs in sales or a gold table, filtered to ``tiers``."""
    return (
        filter_tiers(df, tiers)
        .select("postcode_district", "hk_concentration")
        .distinct()
    )


def timeline_districts(
    monthly: DataFrame, tiers: Sequence[str] = COMMUNITY_TIERS, count: int = 6
) -> DataFrame:
    """Return the first ``count`` high-tier districts by name, or no rows if ``tiers`` excludes the high tier."""
    districts = distinct_districts(filter_tiers(monthly, tiers)).select(
        "postcode_district"
    )
    return districts.orderBy("postcode_district").limit(count)


def price_timeline(
    monthly: DataFrame, tiers: Sequence[str] = COMMUNITY_TIERS, count: int = 6
) -> DataFrame:
    """Return monthly medians for the ``timeline_districts``; ``month_no`` ranks each district's months from 1."""
    month_no = dense_rank().over(
        Window.partitionBy("postcode_district").orderBy("year_month")
    )
    series = join_lookup(
        monthly,
        timeline_districts(monthly, tiers, count),
        ["postcode_district"],
        "left_semi",
    )
    points = series.select(
        "postcode_district", "county", "year_month", "period", "median_price"
    )
    return points.withColumn("month_no", month_no)


def top_uplift(uplift: DataFrame, count: int = 15) -> DataFrame:
    """Return the top ``count`` rows by price uplift across all tiers, with their volume change."""
    sort_order = [desc("price_uplift_pct"), "postcode_district", "county"]
    return (
        uplift.orderBy(*sort_order)
        .limit(count)
        .select(
            row_number().over(Window.orderBy(*sort_order)).alias("uplift_rank"),
            "postcode_district",
            "county",
            "hk_concentration",
            "price_uplift_pct",
            "volume_change_pct",
        )
    )


def area_coordinates(areas: DataFrame) -> DataFrame:
    """Explode each area into one row per listed district, with the area's coordinates and town."""
    area_districts = areas.select(
        explode("postcodes").alias("postcode_district"), "latitude", "longitude", "town"
    )
    return area_districts.filter(col("postcode_district").isNotNull())


def uplift_with_coordinates(uplift: DataFrame, areas: DataFrame) -> DataFrame:
    """Join each community uplift row to its coordinates, yielding one map point per matching area list entry."""
    return join_lookup(
        filter_tiers(uplift), area_coordinates(areas), ["postcode_district"]
    )


def area_labels(areas: DataFrame) -> DataFrame:
    """Build a map marker per area with coordinates, tooltip, HTML popup and colour. Text is not HTML-escaped."""
    town, tier, notes = (
        coalesce(name, lit("")) for name in ("town", "hk_concentration", "notes")
    )
    districts = concat_ws(", ", "postcodes")
    popup_template = "<b>%s</b><br>Postcode: %s<br>Concentration: %s<br>%s"
    return areas.select(
        "town",
        "hk_concentration",
        "latitude",
        "longitude",
        format_string("%s (%s)", town, districts).alias("label"),
        format_string(popup_template, town, districts, tier, notes).alias(
            "description"
        ),
        when(tier == HIGH, TIER_COLORS[HIGH])
        .otherwise(TIER_COLORS[MEDIUM])
        .alias("color"),
    )


def premium_table(
    comparison: DataFrame, selected_periods: Sequence[str] = periods.COMPARED_PERIODS
) -> DataFrame:
    """Filter the national comparison to the selected periods and add their display names."""
    return filter_periods(comparison, selected_periods).select(
        "period",
        period_display_name("period").alias("period_label"),
        *comparison.drop("period").columns
    )


def with_display_headings(premiums: DataFrame) -> DataFrame:
    """Select the display columns of a ``premium_table``, aliased to their dashboard headings."""
    return premiums.select(
        *(col(name).alias(heading) for name, heading in PREMIUM_HEADINGS.items())
    )


def listed_districts_by_tier(areas: DataFrame) -> DataFrame:
    """Return the area count and listed districts, including duplicates, for both community tiers."""
    tiers = areas.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(COMMUNITY_TIERS))).alias("hk_concentration")
    )
    listed_districts = sort_array(array_compact(flatten(collect_list("postcodes"))))
    return (
        tiers.unionByName(
            filter_tiers(areas).withColumn("is_area", lit(True)),
            allowMissingColumns=True,
        )
        .groupBy("hk_concentration")
        .agg(
            F.count("is_area").alias("area_count"),
            listed_districts.alias("listed_districts"),
        )
    )


def tier_districts(sales: DataFrame, areas: DataFrame) -> DataFrame:
    """Join ``listed_districts_by_tier`` to the districts that have sales tagged with each tier."""
    districts_with_sales = (
        distinct_districts(sales, COMMUNITY_TIERS)
        .groupBy("hk_concentration")
        .agg(
            sort_array(collect_list("postcode_district")).alias("districts_with_sales")
        )
    )
    joined = listed_districts_by_tier(areas).join(
        districts_with_sales, "hk_concentration", "left"
    )
    return joined.withColumn(
        "districts_with_sales", coalesce("districts_with_sales", array())
    )
