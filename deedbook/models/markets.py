"""District clustering: groups with correlated prices, and k-means segments with similar price growth."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    size,
    sqrt,
    struct,
    try_divide,
    when,
    year,
)

from deedbook.analysis.breakdowns import PERIOD_PREFIXES, period_medians
from deedbook.operators import kernels
from deedbook.operators.components import connected_components
from deedbook.operators.joins import join_lookup
from deedbook.operators.kmeans import assign_clusters, fit_centres, squared_distance
from deedbook.operators.neighbours import search_tiles
from deedbook.operators.prices import district_and_national_medians
from deedbook.sources.scratch import checkpointed

_RATIOS = {
    f"{prefix}_ratio": f"{prefix}_median" for prefix in list(PERIOD_PREFIXES)[1:]
}


def comoving_district_groups(
    sales: DataFrame, min_sales: int = 3, min_years: int = 6
) -> DataFrame:
    """Link each district to its most correlated district, and group them by connected component.

    Correlations use the yearly median relative to the national median, in years with at least ``min_sales`` sales.
    They must be positive and cover at least ``min_years`` shared years. The group id is the group's first district
    in sort order. No tier column is required.
    """
    yearly = district_and_national_medians(
        sales.withColumn("year", year("transfer_date")), "year"
    )
    relative_price = try_divide("median_price", "national_median_price").alias("level")
    price_series = checkpointed(
        yearly.where(col("sale_count") >= min_sales)
        .groupBy("postcode_district")
        .agg(collect_list(struct("year", relative_price)).alias("path"))
        .where(size("path") >= min_years)
        .selectExpr("postcode_district", "path.year AS years", "path.level AS levels")
    )
    partners = checkpointed(_find_most_correlated(price_series, min_years))
    edges = partners.select(
        "postcode_district", coalesce("partner_district", "postcode_district")
    )
    members = checkpointed(
        connected_components(edges).toDF("postcode_district", "group_id")
    )
    group_sizes = members.groupBy("group_id").agg(count("*").alias("group_size"))
    return join_lookup(
        partners.join(members, "postcode_district"), group_sizes, ["group_id"]
    )


def _find_most_correlated(price_series: DataFrame, min_years: int) -> DataFrame:
    """Find the most positively correlated partner for each district.

    Each tile takes a few matrix multiplications and emits one row per district on either side, rather than per pair.
    """

    def find_best_matches(
        targets: pd.DataFrame, candidates: pd.DataFrame
    ) -> pd.DataFrame:
        by_year = pd.concat([targets, candidates], ignore_index=True).explode(
            ["years", "levels"]
        )
        levels = by_year.pivot(columns="years", values="levels").to_numpy(float)
        scores = kernels.pairwise_correlations(
            levels[: len(targets)], levels[len(targets) :], min_years
        )
        target_ids = targets["postcode_district"].to_numpy()
        candidate_ids = candidates["postcode_district"].to_numpy()
        # Round so that equal correlations tie despite floating-point noise; ties go to the first district name.
        scores = np.where(
            target_ids[:, None] != candidate_ids, np.nan_to_num(scores.round(12)), 0
        )
        return pd.concat(
            pd.DataFrame(
                {
                    "district": row_ids,
                    "partner": col_ids[matrix.argmax(axis=1)],
                    "score": matrix.max(axis=1),
                }
            )
            for row_ids, col_ids, matrix in (
                (target_ids, candidate_ids, scores),
                (candidate_ids, target_ids, scores.T),
            )
        )

    matches = search_tiles(
        price_series,
        None,
        "postcode_district",
        find_best_matches,
        "district string, partner string, score double",
    )
    best_match = F.min(
        when(col("score") > 0, struct(-col("score"), "partner", "score"))
    )
    return matches.groupBy(col("district").alias("postcode_district")).agg(
        best_match["partner"].alias("partner_district"),
        best_match["score"].alias("correlation"),
    )


def district_segments(
    sales: DataFrame,
    num_segments: int = 5,
    min_sales: int = 3,
    restarts: int = 30,
    seed: int = 0,
) -> DataFrame:
    """Cluster districts with k-means on the ratio of each later period's median to the baseline median.

    Districts need at least ``min_sales`` sales in every period. ``distance`` is measured to the segment's centroid.
    """
    ratios = [
        (col(median) / col("baseline_median")).alias(ratio)
        for ratio, median in _RATIOS.items()
    ]
    medians = period_medians(sales, min_sales)
    points = checkpointed(
        medians.select("postcode_district", "hk_concentration", *ratios).dropna()
    )
    points = points.withColumn("point", array(*_RATIOS))
    centres = fit_centres(points, len(_RATIOS), num_segments, restarts, seed)
    assigned = assign_clusters(points, len(_RATIOS), centres, "segment")
    segment_means = assigned.groupBy("segment").agg(
        array(*map(avg, _RATIOS)).alias("mean")
    )
    distance = sqrt(squared_distance(col("point"), col("mean")))
    return (
        join_lookup(assigned, segment_means, ["segment"])
        .withColumn("distance", distance)
        .drop("point", "mean")
    )
