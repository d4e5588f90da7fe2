"""Synthetic controls (Abadie and Gardeazabal, 2003): weighted donors as a community district's counterfactual."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    exp,
    flatten,
    floor,
    inline,
    lit,
    log,
    size,
    sort_array,
    struct,
    when,
)

from deedbook.functions.dates import months_apart
from deedbook.functions.figures import growth_pct
from deedbook.operators import kernels
from deedbook.operators.enrichment import NO_TIER, filter_tiers
from deedbook.operators.joins import join_lookup
from deedbook.operators.neighbours import block_count, search_tiles
from deedbook.operators.prices import median_price
from deedbook.periods import BASELINE, DEFAULT_CALENDAR, PolicyCalendar
from deedbook.sources.scratch import checkpointed

_DISTRICT_COLUMNS = ("postcode_district", "hk_concentration", "path")
_DONOR_WEIGHTS_SCHEMA = (
    "postcode_district string, hk_concentration string, path array<double>, "
    "donors array<struct<district: string, weight: double, path: array<double>>>, "
    "fit_rmse double, loss double, previous_loss double"
)

# Upper bound on the donor distance penalty, and so on how much it can increase the L2 norm of the residuals.
_MAX_PENALTY = 0.001


def synthetic_control(
    sales: DataFrame, calendar: PolicyCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Fit the donor weights that best track each community district's baseline prices.

    With more donors than half-years, many weightings fit the baseline equally well but diverge afterwards. A small
    penalty on distant donors (following Abadie and L'Hour, 2021) selects the most similar ones, whose weights are
    then refitted without the penalty.

    Each iteration fits every district against every donor block plus its current donors, then refits on the union of
    the selected donors. The problem is convex, so an iteration with no improvement has reached the global optimum.
    """
    price_series = checkpointed(_baseline_price_series(sales, calendar))
    donors = filter_tiers(price_series, [NO_TIER])
    controls = filter_tiers(price_series).selectExpr(
        "*", "array() AS donors", "double('inf') AS loss"
    )
    is_single_block = block_count(donors) == 1

    def refit(
        districts: pd.DataFrame,
        block: pd.DataFrame | None = None,
        max_penalty: float = _MAX_PENALTY,
    ) -> pd.DataFrame:
        candidates = (
            {}
            if block is None
            else dict(zip(block["postcode_district"], block["path"], strict=True))
        )
        rows = []
        for target in districts.itertuples():
            pool = candidates | {
                donor["district"]: donor["path"] for donor in target.donors
            }
            names = sorted(pool)
            offsets = kernels.with_penalty(
                np.stack([pool[name] for name in names]) - target.path,
                names,
                max_penalty,
            )
            active_idx, weights = kernels.min_norm_point(offsets)
            residuals = weights @ offsets[active_idx]
            selected_donors = [
                {"district": names[i], "weight": weight, "path": pool[names[i]]}
                for i, weight in zip(active_idx, weights, strict=True)
            ]
            metrics = (
                np.sqrt(np.mean(residuals[:-1] ** 2)),
                np.linalg.norm(residuals),
                target.loss,
            )
            rows.append(
                (
                    target.postcode_district,
                    target.hk_concentration,
                    target.path,
                    selected_donors,
                    *metrics,
                )
            )
        return pd.DataFrame(rows)

    while True:
        controls = search_tiles(
            controls, donors, "postcode_district", refit, _DONOR_WEIGHTS_SCHEMA
        )
        if not is_single_block:
            by_district = controls.groupBy(
                *_DISTRICT_COLUMNS, col("previous_loss").alias("loss")
            )
            pooled = by_district.agg(flatten(collect_list("donors")).alias("donors"))
            controls = pooled.mapInPandas(
                lambda batches: map(refit, batches), _DONOR_WEIGHTS_SCHEMA
            )
        controls = checkpointed(controls)
        if is_single_block or controls.where("previous_loss - loss > 1e-14").isEmpty():
            unpenalized = controls.mapInPandas(
                lambda batches: (refit(batch, max_penalty=0) for batch in batches),
                _DONOR_WEIGHTS_SCHEMA,
            )
            donor_weights = unpenalized.select(
                "postcode_district", "hk_concentration", inline("donors"), "fit_rmse"
            )
            return donor_weights.withColumnRenamed("district", "donor_district").drop(
                "path"
            )


def synthetic_gaps(sales: DataFrame, donor_weights: DataFrame) -> DataFrame:
    """Return the actual median, the ``synthetic_control`` price and their gap per community district and period.

    The synthetic price is the weighted geometric mean of the donors' medians, or null if any donor has no sales.
    """
    medians = checkpointed(
        median_price(sales, ["postcode_district", "period"]).drop("sale_count")
    )
    donor_medians = medians.toDF("donor_district", "period", "donor_median")
    synthetic_price = when(
        count("donor_median") == count("*"),
        exp(F.sum(col("weight") * log("donor_median"))),
    )
    return (
        join_lookup(medians, donor_weights, ["postcode_district"])
        .join(donor_medians, ["donor_district", "period"], "left")
        .groupBy(
            "postcode_district",
            "hk_concentration",
            "period",
            "fit_rmse",
            "median_price",
        )
        .agg(synthetic_price.alias("synthetic_price"))
        .withColumn("gap_pct", growth_pct("median_price", "synthetic_price"))
    )


def _baseline_price_series(sales: DataFrame, calendar: PolicyCalendar) -> DataFrame:
    """Return the log median price per baseline half-year, for districts with sales in every half-year."""
    span = calendar.periods[BASELINE]
    num_half_years = (
        (span.last.year - span.first.year) * 12 + span.last.month - span.first.month
    ) // 6 + 1
    half_year = floor(months_apart(lit(span.first), "transfer_date") / 6)
    district_keys = ["postcode_district", "hk_concentration"]
    sorted_series = sort_array(
        collect_list(struct("half_year", log("median_price").alias("level")))
    )
    return (
        median_price(
            sales.where("is_baseline").withColumn("half_year", half_year),
            [*district_keys, "half_year"],
        )
        .groupBy(*district_keys)
        .agg(sorted_series["level"].alias("path"))
        .where(size("path") == num_half_years)
    )
