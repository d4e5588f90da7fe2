"""Distributed k-means over all points in a table, with multiple restarts run in parallel.

Each initialisation step and Lloyd iteration is a single aggregation shared by all restarts. Only centres are
collected to the driver. Sampling is hash-based and sums use decimals, so the result is independent of partitioning.
"""

import json
import math
from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    expr,
    from_json,
    inline,
    lit,
    ln,
    shiftrightunsigned,
    struct,
    xxhash64,
    zip_with,
)

Centres = list[list[float]]

_MIN_IMPROVEMENT = 1e-3
_EXACT_DECIMAL_TYPE = "decimal(38, 14)"


def fit_centres(
    points: DataFrame, dimensions: int, k: int, restarts: int = 30, seed: int = 0
) -> Centres:
    """Fit k-means on the array column ``point`` and return the sorted centres of the lowest-cost run.

    Restarts are needed because a single run often converges to a poor local optimum. No returned cluster is empty.
    Fewer than ``k`` centres are returned only if there are fewer than ``k`` distinct points.
    """
    active_runs = _seed_centres(points, dimensions, k, restarts, seed)
    best_by_run = {}
    while active_runs:
        improving_runs = {}
        for run, (cost, new_centres) in _lloyd_step(
            points, dimensions, active_runs
        ).items():
            previous_cost, _ = best_by_run.get(run, (math.inf, []))
            if len(new_centres) == len(active_runs[run]) and cost < previous_cost:
                best_by_run[run] = (cost, sorted(active_runs[run]))
                if cost < previous_cost * (1 - _MIN_IMPROVEMENT):
                    improving_runs[run] = new_centres
        active_runs = improving_runs
    return min(best_by_run.values(), default=(0, []))[1]


def assign_clusters(
    points: DataFrame, dimensions: int, centres: Centres, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the one-based index of the centre nearest to each ``point``."""
    return _with_nearest(points, dimensions, {0: centres}).select(
        *points.columns, col("nearest.number").alias(output_col)
    )


def squared_distance(point: Column, other: Column) -> Column:
    return aggregate(
        zip_with(point, other, lambda a, b: (a - b) * (a - b)),
        lit(0.0),
        lambda acc, x: acc + x,
    )


def _seed_centres(
    points: DataFrame, dimensions: int, k: int, restarts: int, seed: int
) -> dict[int, Centres]:
    """Initialise each run with k-means++, sampling points in proportion to squared distance from the nearest centre."""
    runs: dict[int, Centres] = {run: [] for run in range(restarts)}
    sampling_weight = coalesce("nearest.squared", lit(1.0))
    for step in range(k):
        uniform = (
            shiftrightunsigned(xxhash64(lit(seed), lit(step), "run", "point"), 12) + 0.5
        ) / 2**52
        sampled_point = F.min(
            struct((-ln(uniform) / sampling_weight).alias("clock"), "point")
        )["point"]
        candidates = _with_nearest(points.select("point"), dimensions, runs).filter(
            sampling_weight > 0
        )
        for run, point in candidates.groupBy("run").agg(sampled_point).collect():
            runs[run].append(point)
    return {run: centres for run, centres in runs.items() if centres}


def _lloyd_step(
    points: DataFrame, dimensions: int, runs: Mapping[int, Centres]
) -> dict[int, tuple[float, Centres]]:
    """Return each run's sum of squared distances to its current centres and the means of its non-empty clusters."""
    terms = (
        col("nearest.squared"),
        *(col("point")[axis] for axis in range(dimensions)),
    )
    clusters = _with_nearest(points.select("point"), dimensions, runs).groupBy(
        "run", "nearest.number"
    )
    totals = clusters.agg(
        count("*"),
        *(F.sum(term.cast(_EXACT_DECIMAL_TYPE)).cast("double") for term in terms),
    )
    costs = defaultdict(float)
    means = defaultdict(list)
    for run, _, cluster_size, cluster_cost, *coordinate_sums in sorted(
        totals.collect()
    ):
        costs[run] += cluster_cost
        means[run].append([total / cluster_size for total in coordinate_sums])
    return {run: (costs[run], means[run]) for run in costs}


def _with_nearest(
    points: DataFrame, dimensions: int, runs: Mapping[int, Centres]
) -> DataFrame:
    """Return one row per point and ``run``, with a ``nearest`` struct describing that run's closest centre.

    The struct holds the ``squared`` distance, the ``centre`` and its one-based ``number``. Distances are unrolled
    term by term because Spark does not generate code for higher-order functions.
    """

    def build_candidate_sql(index: int) -> str:
        distance_sql = " + ".join(
            f"pow(point[{axis}] - centres[{index}][{axis}], 2)"
            for axis in range(dimensions)
        )
        fields = f"{distance_sql} AS squared, centres[{index}] AS centre, {index + 1} AS number"
        return f"if({index} < size(centres), struct({fields}), null)"

    runs_json = json.dumps(
        [{"run": run, "centres": centres} for run, centres in runs.items()]
    )
    exploded_runs = inline(
        from_json(
            lit(runs_json), "array<struct<run: int, centres: array<array<double>>>>"
        )
    )
    candidates_sql = ", ".join(
        map(build_candidate_sql, range(max(1, *map(len, runs.values()))))
    )
    return points.select("*", exploded_runs).withColumn(
        "nearest", expr(f"array_min(array({candidates_sql}))")
    )
