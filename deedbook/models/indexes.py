"""Mix-adjusted price indexes, which control for which homes sell. All are least-squares fits of log price."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    exp,
    expr,
    first,
    lit,
    log,
    split,
    stack,
    struct,
    trunc,
    when,
)

from deedbook.analysis.repeat_sales import repeat_sale_pairs
from deedbook.functions.dates import month_start, year_month, year_quarter
from deedbook.functions.figures import value_where
from deedbook.operators.components import connected_components
from deedbook.operators.enrichment import tag_concentration
from deedbook.operators.joins import join_lookup
from deedbook.operators.regression import fit_terms, compute_group_intercepts, term
from deedbook.periods import BASELINE
from deedbook.sources.scratch import checkpointed

PROPERTY_CODES = ("property_type", "old_new", "duration")


def district_month_effects(sales: DataFrame) -> DataFrame:
    """Fit a price level for each district and a national index for each month (earliest month = 100).

    ``price_level`` is null for districts and months outside the earliest month's connected component.
    """
    cells = checkpointed(
        _aggregate_log_prices(
            sales, "postcode_district", month_start("transfer_date").alias("month")
        ).select(
            concat(lit("district "), "postcode_district").alias("group"),
            array(concat(lit("month "), year_month("month"))).alias("terms"),
            "n",
            "total",
        )
    )
    month_term = col("terms")[0].alias("term")
    effects = fit_terms(cells)
    month_effects = join_lookup(
        cells.groupBy(month_term).agg(F.sum("n").alias("n")), effects, ["term"]
    )
    nodes = month_effects.toDF("node", "sale_count", "level").union(
        compute_group_intercepts(cells, effects)
    )
    nodes = checkpointed(
        nodes.join(connected_components(cells.select("group", month_term)), "node")
    )

    is_month = col("node").startswith("month ")
    base_month = (
        nodes.filter(is_month).agg(F.min(struct("node", "level", "component"))).scalar()
    )
    rebased = when(is_month, expr("100 * exp(level - origin.level)")).otherwise(
        expr("exp(level + origin.level)")
    )
    kind_and_name = split("node", " ", 2)
    return nodes.withColumn("origin", base_month).select(
        kind_and_name[0].alias("kind"),
        kind_and_name[1].alias("name"),
        "sale_count",
        when(col("component") == col("origin.component"), rebased).alias("price_level"),
    )


def hedonic_price_index(sales: DataFrame) -> DataFrame:
    """Fit an index per tier and period (baseline = 100), controlling for district, type, new build and tenure."""
    index_keys = ["hk_concentration", "period"]
    cells = checkpointed(
        _aggregate_log_prices(
            sales, col("postcode_district").alias("group"), *index_keys, *PROPERTY_CODES
        ).withColumn("terms", array(term(*index_keys), *map(term, PROPERTY_CODES)))
    )
    sale_counts = (
        cells.groupBy(*index_keys)
        .agg(F.sum("n").alias("sale_count"))
        .withColumn("term", term(*index_keys))
    )
    baseline_effect = value_where(col("period") == BASELINE, "effect").over(
        Window.partitionBy("hk_concentration")
    )
    price_index = 100 * exp(col("effect") - baseline_effect)
    fitted = sale_counts.join(fit_terms(cells), "term")
    return fitted.select(*index_keys, "sale_count", price_index.alias("price_index"))


def repeat_sales_index(sales: DataFrame, areas: DataFrame) -> DataFrame:
    """Fit a quarterly index per tier from homes sold more than once (Bailey, Muth and Nourse, 1963).

    The index is 100 in the tier's earliest quarter, and null in quarters not connected to it through sale pairs.
    """
    pairs = tag_concentration(repeat_sale_pairs(sales), areas)
    quarter_cols = [
        trunc(f"{prefix}_date", "quarter").alias(prefix)
        for prefix in ("first", "second")
    ]
    quarter_pairs = (
        pairs.groupBy("hk_concentration", *quarter_cols)
        .agg(
            count("*").alias("n"),
            F.sum(expr("ln(second_price / first_price)")).alias("growth"),
        )
        .filter(col("first") != col("second"))
    )
    # Unpivot each quarter pair into a group of two observations that differ by its total log price growth.
    observations = stack(
        lit(2), year_quarter("first"), lit(0.0), year_quarter("second"), col("growth")
    )
    index_keys = ["hk_concentration", "quarter"]
    cells = checkpointed(
        quarter_pairs.withColumn("group", term("hk_concentration", "first", "second"))
        .select(
            "group", "hk_concentration", "n", observations.alias("quarter", "total")
        )
        .withColumn("terms", array(term(*index_keys)))
    )
    pair_counts = (
        cells.groupBy(*index_keys)
        .agg(F.sum("n").alias("pair_count"))
        .withColumn("term", term(*index_keys))
    )
    components = connected_components(
        cells.groupBy("group")
        .agg(F.min(term(*index_keys)), F.max(term(*index_keys)))
        .drop("group")
    )
    fitted = pair_counts.join(fit_terms(cells), "term").join(
        components.withColumnRenamed("node", "term"), "term"
    )

    tier_window = Window.partitionBy("hk_concentration").orderBy("quarter")
    price_index = when(
        col("component") == first("component").over(tier_window),
        100 * exp(col("effect") - first("effect").over(tier_window)),
    )
    return fitted.select(*index_keys, "pair_count", price_index.alias("price_index"))


def _aggregate_log_prices(sales: DataFrame, *keys: Column | str) -> DataFrame:
    return sales.groupBy(*keys).agg(
        count("*").alias("n"), F.sum(log("price")).alias("total")
    )
