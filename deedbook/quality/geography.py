"""Data quality checks for the area lists and the district-to-county mapping."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    forall,
    lit,
    row_number,
    size,
    when,
)

from deedbook.functions.postcodes import is_well_formed_district
from deedbook.operators.enrichment import COMMUNITY_TIERS, tag_concentration
from deedbook.operators.joins import join_lookup
from deedbook.operators.records import union_by_name
from deedbook.periods import BASELINE, BNO_ONLY
from deedbook.sources.areas import flatten_areas, parse_area_documents


def validate_area_documents(documents: DataFrame) -> DataFrame:
    """Return one row per validation ``problem``, if any. ``area_no`` is null for document-level problems."""
    document_problem = when(~col("is_readable"), "unreadable").when(
        col("areas").isNull() | (size("areas") == 0), "no_areas"
    )
    document_errors = parse_area_documents(documents).select(
        "file_name", document_problem.alias("problem")
    )

    areas = flatten_areas(documents)
    checks = {
        "bad_tier": col("hk_concentration").isin(*COMMUNITY_TIERS),
        "no_postcodes": size("postcodes") > 0,
        "bad_postcode": col("postcodes").isNull()
        | forall("postcodes", is_well_formed_district),
        "bad_coordinates": col("latitude").between(-90, 90)
        & col("longitude").between(-180, 180),
    }
    problems = array(
        *(when(check, None).otherwise(problem) for problem, check in checks.items())
    )
    area_errors = areas.select(
        "file_name", "area_no", explode(problems).alias("problem")
    )

    duplicate_errors = (
        areas.select("file_name", "area_no", explode("postcodes").alias("entry"))
        .withColumn(
            "listings", count("entry").over(Window.partitionBy("file_name", "entry"))
        )
        .filter(col("listings") > 1)
        .select("file_name", "area_no", lit("repeated_postcode").alias("problem"))
        .distinct()
    )
    return union_by_name([area_errors, duplicate_errors, document_errors]).filter(
        col("problem").isNotNull()
    )


def area_coverage(sales: DataFrame, areas: DataFrame) -> DataFrame:
    """Return each listed district's sale count, sale date range and number of sales outside its listed counties."""
    listed_districts = (
        areas.select(explode("postcodes").alias("postcode_district"), "county")
        .filter(col("postcode_district").isNotNull())
        .groupBy("postcode_district")
        .agg(collect_set("county").alias("listed_counties"))
    )
    district_county_stats = _aggregate_by_district_county(
        join_lookup(
            sales,
            listed_districts.select("postcode_district"),
            ["postcode_district"],
            "left_semi",
        )
    )
    other_county_sales = when(
        ~array_contains("listed_counties", col("county")), col("sale_count")
    )
    metrics = {
        "sale_count": coalesce(F.sum("sale_count"), lit(0)),
        "first_sale": F.min("first_sale"),
        "last_sale": F.max("last_sale"),
        "other_county_sales": coalesce(F.sum(other_county_sales), lit(0)),
    }
    return (
        tag_concentration(listed_districts, areas)
        .join(district_county_stats, "postcode_district", "left")
        .groupBy("postcode_district", "hk_concentration")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )


def district_county_conflicts(sales: DataFrame) -> DataFrame:
    """Return per-county statistics for districts with sales in several counties, flagging rows in the uplift table."""
    rank_window = Window.partitionBy("postcode_district").orderBy(
        desc("sale_count"), asc_nulls_last("county")
    )
    district_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        _aggregate_by_district_county(sales)
        .select(
            "postcode_district",
            "county",
            "sale_count",
            (col("sale_count") / F.sum("sale_count").over(district_window)).alias(
                "share"
            ),
            "first_sale",
            "last_sale",
            (row_number().over(rank_window) == 1).alias("is_main"),
            (col("county").isNotNull() & col("sold_in_both_spans")).alias("in_uplift"),
            count("*").over(district_window).alias("pieces"),
        )
        .filter(col("pieces") > 1)
        .drop("pieces")
    )


def _aggregate_by_district_county(sales: DataFrame) -> DataFrame:
    period = col("period")
    return sales.groupBy("postcode_district", "county").agg(
        count("*").alias("sale_count"),
        F.min("transfer_date").alias("first_sale"),
        F.max("transfer_date").alias("last_sale"),
        (bool_or(period == BASELINE) & bool_or(period == BNO_ONLY)).alias(
            "sold_in_both_spans"
        ),
    )
