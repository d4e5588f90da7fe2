"""Sensitivity of tier uplifts to the manually curated area list, confounding events and late registrations.

Scenarios never rescan the sales. Counts by price are pre-aggregated once per subset (``piece``), and each
scenario's counts are derived by adding and subtracting those subsets.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array_append, col, collect_list, explode, lit

from deedbook.functions.figures import value_where
from deedbook.operators.cleaning import clean_sales
from deedbook.operators.enrichment import (
    NO_TIER,
    district_tiers,
    enrich,
    filter_periods,
)
from deedbook.operators.joins import Lookup, join_lookup, join_null_safe
from deedbook.operators.prices import (
    regrouped_median_price,
    compute_uplift_from_medians,
)
from deedbook.operators.quantiles import count_values
from deedbook.operators.records import union_by_name
from deedbook.operators.windows import join_windows
from deedbook.quality.batches import build_register_changelog
from deedbook.sources.scratch import checkpointed

_TIER_SUBSET_KEYS = ["piece", "hk_concentration", "period"]


def confounder_sensitivity(sales: DataFrame, windows: DataFrame) -> DataFrame:
    """Compute each tier's uplift excluding one window at a time, alongside its uplift over all sales."""
    # An unbounded window with a null name provides both the all-sales subset and the no-exclusion scenario.
    unbounded_window = windows.sparkSession.range(1, numPartitions=1).selectExpr(
        "DATE '0001-01-01' AS start_date"
    )
    all_windows = union_by_name([windows, unbounded_window])
    windowed_sales = join_windows(sales, all_windows).withColumnRenamed(
        "window_name", "piece"
    )
    subset_counts = checkpointed(
        count_values(windowed_sales, _TIER_SUBSET_KEYS, "price")
    )

    inclusions = all_windows.selectExpr(
        "CAST(NULL AS string) AS piece", "window_name", "1 AS sign"
    )
    exclusions = windows.selectExpr("window_name AS piece", "window_name", "-1 AS sign")
    scenario_keys = ["window_name", "hk_concentration"]
    uplifts = _scenario_uplifts(
        filter_periods(subset_counts), inclusions.unionByName(exclusions), scenario_keys
    )

    scenarios = join_lookup(
        subset_counts.select("piece", "hk_concentration").distinct(),
        inclusions,
        ["piece"],
    )
    is_full_sample = col("window_name").isNull()
    full_uplift = value_where(is_full_sample, "price_uplift_pct").over(
        Window.partitionBy("hk_concentration")
    )
    count_cols = ["baseline_sale_count", "bno_sale_count"]
    return (
        join_null_safe(scenarios, uplifts, scenario_keys, "left")
        .select(
            *scenario_keys,
            *count_cols,
            "price_uplift_pct",
            full_uplift.alias("full_uplift_pct")
        )
        .filter(~is_full_sample)
        .fillna(0, count_cols)
    )


def area_list_sensitivity(sales: DataFrame, proposed_areas: DataFrame) -> DataFrame:
    """Compute tier uplifts per proposed area list, keyed by ``file_name``. Input sales do not need a tier column."""
    tiers = checkpointed(
        district_tiers(proposed_areas, ["file_name"]).withColumnRenamed(
            "postcode_district", "piece"
        )
    )
    listed_districts = tiers.selectExpr(
        "piece AS postcode_district", "piece"
    ).distinct()
    tagged_sales = join_lookup(
        filter_periods(sales), listed_districts, ["postcode_district"], "left"
    )
    counts = checkpointed(count_values(tagged_sales, ["piece", "period"], "price"))
    subset_counts = union_by_name(
        [counts.filter(col("piece").isNotNull()), counts.drop("piece")]
    )

    # Untiered counts are the all-sales subset (null ``piece``) minus the listed districts.
    untiered = lit(NO_TIER).alias("hk_concentration")
    scenario_terms = union_by_name(
        [
            tiers.withColumn("sign", lit(1)),
            proposed_areas.select(
                "file_name", untiered, lit(1).alias("sign")
            ).distinct(),
            tiers.select("file_name", "piece", untiered, lit(-1).alias("sign")),
        ]
    )
    scenario_keys = ["file_name", "hk_concentration"]
    return (
        _scenario_uplifts(subset_counts, scenario_terms, scenario_keys)
        .dropna(subset="price_uplift_pct")
        .withColumn("sale_count", col("baseline_sale_count") + col("bno_sale_count"))
        .select(
            *scenario_keys,
            "sale_count",
            "baseline_median_price",
            "bno_median_price",
            "price_uplift_pct"
        )
    )


def uplift_vintages(
    history: DataFrame, updates: DataFrame, areas: DataFrame
) -> DataFrame:
    """Compute each tier's point-in-time uplift as of each monthly batch."""
    changelog = filter_periods(
        enrich(clean_sales(build_register_changelog(history, updates)), areas)
    )
    subset_counts = count_values(
        changelog.withColumnRenamed("batch_date", "piece"),
        _TIER_SUBSET_KEYS,
        "price",
        "move",
    )

    # A vintage is the history (null date) plus all batches through its own. The window has only one row per batch.
    cumulative_batches = array_append(
        collect_list("batch_date").over(Window.orderBy("batch_date")), lit(None)
    )
    batches = (
        updates.select("batch_date").distinct().withColumn("pieces", cumulative_batches)
    )
    scenario_terms = batches.select(
        "batch_date", explode("pieces").alias("piece"), lit(1).alias("sign")
    )
    return _scenario_uplifts(
        subset_counts, scenario_terms, ["batch_date", "hk_concentration"]
    )


def _scenario_uplifts(
    subset_counts: DataFrame, scenario_terms: DataFrame, scenario_keys: Sequence[str]
) -> DataFrame:
    """Compute uplift per scenario; each ``scenario_terms`` row adds a subset, or subtracts it if ``sign`` is -1."""
    terms_lookup = Lookup(scenario_terms, ["piece"])

    def apply_scenario_terms(counts: DataFrame) -> DataFrame:
        return terms_lookup.join(counts).withColumn(
            "weight", col("weight") * col("sign")
        )

    return compute_uplift_from_medians(
        regrouped_median_price(
            subset_counts, [*scenario_keys, "period"], apply_scenario_terms
        ),
        scenario_keys,
    )
