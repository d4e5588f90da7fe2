"""Data quality checks for raw records and landed CSV lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    inline,
    length,
    lit,
    size,
    sort_array,
    struct,
    trim,
    when,
)

from deedbook.functions.postcodes import (
    compact_postcode,
    is_spaced_postcode,
    normalize_postcode,
    postcode_district,
    format_postcode,
)
from deedbook.operators.cleaning import RULES, first_failed_rule
from deedbook.operators.homes import HOME_KEY, identify_homes
from deedbook.operators.joins import join_lookup
from deedbook.operators.outliers import CAP_QUANTILE
from deedbook.operators.quantiles import count_values, quantiles
from deedbook.periods import DEFAULT_CALENDAR, PolicyCalendar
from deedbook.sources.landing import parse_lines
from deedbook.sources.scratch import checkpointed


def cleaning_funnel(
    records: DataFrame,
    cap_quantile: float = CAP_QUANTILE,
    calendar: PolicyCalendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Count input, dropped and output rows for each cleaning rule and then the exact price cap, in a single scan."""
    failed_rule = col("failed")
    counts = checkpointed(
        count_values(
            records.withColumn("failed", first_failed_rule(calendar)),
            ["failed"],
            "price",
        )
    )
    valid_counts = counts.filter(failed_rule.isNull()).drop("failed")
    cap = quantiles(valid_counts, [], "price", [cap_quantile]).select("price").scalar()
    classified = counts.withColumn(
        "failed", coalesce(failed_rule, when(col("price") > cap, "outlier"))
    )

    stages = (*RULES, "outlier")
    dropped_counts = [
        F.sum(when(failed_rule == stage, col("weight"))).alias(stage)
        for stage in stages
    ]
    totals = classified.agg(F.sum("weight").alias("all_rows"), *dropped_counts)
    stage_structs = []
    rows_in = col("all_rows")
    for stage_no, stage in enumerate(stages, start=1):
        rows_out = rows_in - col(stage)
        stage_structs.append(
            struct(
                lit(stage_no).alias("stage_no"),
                lit(stage).alias("stage"),
                rows_in.alias("rows_in"),
                col(stage).alias("rows_dropped"),
                rows_out.alias("rows_out"),
            )
        )
        rows_in = rows_out
    return totals.fillna(0).select(inline(array(*stage_structs)))


def rejected_lines(
    lines: DataFrame, calendar: PolicyCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return the landed lines that fail cleaning, with their ``transaction_id`` and first failure ``reason``."""
    reason = when(col("is_short"), "short_line").otherwise(first_failed_rule(calendar))
    classified = parse_lines(lines).select(
        *lines.columns, "transaction_id", reason.alias("reason")
    )
    return classified.filter(col("reason").isNotNull())


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile each column as a string: null, blank and exact distinct counts, maximum length and mode."""
    string_df = df.select(*(col(name).cast("string") for name in df.columns))
    frequencies = (
        string_df.unpivot([], df.columns, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    # Add a zero-count row per column so that the columns of an empty table are still reported.
    placeholder_rows = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(df.columns)).alias("column_name"),
        lit(None).alias("value"),
        lit(0).alias("count"),
    )
    value, count = col("value"), col("count")
    return (
        frequencies.unionByName(placeholder_rows)
        .groupBy("column_name")
        .agg(
            F.sum(count).alias("row_count"),
            F.sum(when(value.isNull(), count).otherwise(0)).alias("null_count"),
            F.sum(when(trim(value) == "", count).otherwise(0)).alias("blank_count"),
            F.count(value).alias("distinct_count"),
            F.max(length(value)).alias("max_length"),
            F.min(
                when(value.isNotNull(), struct((-count).alias("rarity"), value))
            ).alias("top"),
        )
        .withColumns({"top_value": col("top.value"), "top_count": -col("top.rarity")})
        .drop("top")
    )


def find_duplicate_registrations(sales: DataFrame) -> DataFrame:
    """Find sales with the same home, date and price that were registered under multiple transaction ids."""
    sale_key = [*HOME_KEY, "transfer_date", "price"]
    homes = identify_homes(sales)
    # Flag duplicates first so that collect_set only runs on the few sales with multiple ids.
    flagged = homes.groupBy(*sale_key).agg(
        (F.min("transaction_id") < F.max("transaction_id")).alias("has_several")
    )
    return (
        join_lookup(
            homes,
            flagged.filter("has_several").select(*sale_key),
            sale_key,
            "left_semi",
        )
        .groupBy(*sale_key)
        .agg(
            sort_array(collect_set("transaction_id")).alias("transaction_ids"),
            F.count("*").alias("record_count"),
        )
        .select(
            *sale_key,
            "transaction_ids",
            size("transaction_ids").cast("long").alias("id_count"),
            "record_count"
        )
    )


def find_malformed_postcodes(records: DataFrame) -> DataFrame:
    """Find malformed postcodes that map to the wrong district, with a repaired value where one can be derived."""
    postcode_counts = (
        records.filter(~is_spaced_postcode("postcode")).groupBy("postcode").count()
    )
    return (
        postcode_counts.withColumn(
            "repaired_postcode", format_postcode(compact_postcode("postcode"))
        )
        .select(
            "postcode",
            postcode_district(normalize_postcode("postcode")).alias(
                "postcode_district"
            ),
            "repaired_postcode",
            postcode_district("repaired_postcode").alias("repaired_district"),
            col("count").alias("record_count"),
        )
        .filter(~col("repaired_district").eqNullSafe(col("postcode_district")))
    )
