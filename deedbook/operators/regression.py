"""Least-squares regression on categorical terms, with fixed effects for any number of groups.

The input has one row per *cell*: the observations that share a ``group`` and a list of ``terms``, with their
count ``n`` and outcome sum ``total``. Group fixed effects are absorbed exactly by demeaning within groups
(the Frisch-Waugh-Lovell theorem), so the linear system has only one unknown per term.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, explode, expr, struct, to_json

from deedbook import limits
from deedbook.operators.joins import join_lookup
from deedbook.sources.scratch import checkpointed, temporary_workspace, written

_EFFECTS_SCHEMA = "term string, effect double"


def term(*columns: Column | str) -> Column:
    """Encode the columns' values as a term name. Terms from differently named columns never collide."""
    return to_json(struct(*columns), {"ignoreNullFields": "false"})


def fit_terms(cells: DataFrame) -> DataFrame:
    """Fit the least-squares ``effect`` of each ``term``. Cells are read several times and should be checkpointed.

    As with any full set of dummy variables, only differences between effects connected in the data are identified.
    """
    max_terms = limits.DIRECT_TERMS.of(cells.sparkSession)
    term_counts = _explode_terms(cells).groupBy("term").agg(F.sum("n").alias("n"))
    collected_terms = term_counts.limit(max_terms + 1).collect()
    if len(collected_terms) > max_terms:
        with temporary_workspace(cells.sparkSession) as workspace:
            return written(_solve_iteratively(cells, term_counts, workspace))
    return _solve_directly(cells, dict(sorted(collected_terms)))


def with_fitted_values(cells: DataFrame, effects: DataFrame) -> DataFrame:
    """Add a ``fitted`` column with the sum of each cell's term effects."""
    with_effects = join_lookup(_explode_terms(cells), effects, ["term"])
    return with_effects.groupBy(*cells.columns).agg(F.sum("effect").alias("fitted"))


def compute_group_intercepts(cells: DataFrame, effects: DataFrame) -> DataFrame:
    """Return the observation count ``n`` and intercept ``level`` (mean outcome net of term effects) per ``group``."""
    offsets = join_lookup(_explode_terms(cells), effects, ["term"]).selectExpr(
        "group", "0 AS n", "-n * effect AS total"
    )
    return (
        cells.select("group", "n", "total")
        .unionByName(offsets)
        .groupBy("group")
        .agg(F.sum("n").alias("n"), (F.sum("total") / F.sum("n")).alias("level"))
    )


def _explode_terms(cells: DataFrame) -> DataFrame:
    return cells.withColumn("term", explode("terms"))


def _solve_directly(cells: DataFrame, term_counts: dict[str, int]) -> DataFrame:
    """Solve the normal equations, scaled so that rare and frequent terms get the same numerical precision."""
    moments = _within_group_moments(cells, list(term_counts))
    scale = 1 / np.sqrt(np.fromiter(term_counts.values(), float))
    eigenvalues, eigenvectors = np.linalg.eigh(moments[:, :-1] * np.outer(scale, scale))
    is_nonzero = eigenvalues > 1e-12
    basis = eigenvectors[:, is_nonzero]
    effects = scale * (
        basis @ (basis.T @ (scale * moments[:, -1]) / eigenvalues[is_nonzero])
    )
    effects_table = pa.table(
        {"term": pa.array(term_counts, pa.string()), "effect": effects}
    )
    return cells.sparkSession.createDataFrame(effects_table, _EFFECTS_SCHEMA)


def _within_group_moments(cells: DataFrame, terms: list[str]) -> np.ndarray:
    """Compute the augmented matrix [X'X | X'y] of the group-demeaned data.

    It is a sum of outer products: one added per combination of terms and one subtracted per group.
    Each task computes a partial matrix, and Spark sums the entries.
    """
    term_index = {name: index for index, name in enumerate(terms)}
    sum_exprs = [F.sum("n").alias("n"), F.sum("total").alias("total")]
    combinations = (
        cells.groupBy("terms")
        .agg(*sum_exprs)
        .selectExpr(
            "terms",
            "array_repeat(n, size(terms)) AS counts",
            "total",
            "1 / n AS factor",
        )
    )
    groups = (
        _explode_terms(cells)
        .selectExpr(
            "group",
            "term",
            "n AS count",
            "n / size(terms) AS n",
            "total / size(terms) AS total",
        )
        .groupBy("group", "term")
        .agg(F.sum("count").alias("count"), *sum_exprs)
        .groupBy("group")
        .agg(collect_list(struct("term", "count")).alias("uses"), *sum_exprs)
        .selectExpr(
            "uses.term AS terms", "uses.count AS counts", "total", "-1 / n AS factor"
        )
    )

    def sum_outer_products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        partial_sum = np.zeros((len(term_index), len(term_index) + 1))
        for batch in batches:
            vectors = np.zeros((len(batch), len(term_index) + 1))
            for vector, names, counts in zip(
                vectors, batch["terms"], batch["counts"], strict=True
            ):
                vector[[term_index[name] for name in names]] = counts
            vectors[:, -1] = batch["total"]
            partial_sum += (vectors[:, :-1].T * batch["factor"].to_numpy()) @ vectors
        nonzero_indices = np.flatnonzero(partial_sum)
        yield pd.DataFrame(
            {"entry": nonzero_indices, "value": partial_sum.flat[nonzero_indices]}
        )

    partial_sums = combinations.unionByName(groups).mapInPandas(
        sum_outer_products, "entry long, value double"
    )
    totals = partial_sums.groupBy("entry").agg(F.sum("value").alias("value")).toArrow()
    moments = np.zeros((len(terms), len(terms) + 1))
    moments.flat[totals["entry"].to_numpy()] = totals["value"].to_numpy()
    return moments


def _solve_iteratively(
    cells: DataFrame, term_counts: DataFrame, workspace: str, max_iter: int = 1000
) -> DataFrame:
    """Solve by preconditioned conjugate gradient, storing each vector as a table with one row per term."""
    sq_norm_expr = F.sum(expr("residual * residual / n"))
    state = checkpointed(
        term_counts.join(_within_group_sums(cells), "term").selectExpr(
            "term", "n", "0D AS effect", "value AS residual", "value / n AS direction"
        )
    )
    initial_sq_norm = sq_norm = state.agg(sq_norm_expr).first()[0]
    for iteration in range(max_iter):
        if sq_norm <= 1e-20 * max(initial_sq_norm, 1.0):
            return state.select("term", "effect")
        fitted = with_fitted_values(
            cells, state.selectExpr("term", "direction AS effect")
        )
        with temporary_workspace(cells.sparkSession) as iteration_workspace:
            matvec = _within_group_sums(
                written(
                    fitted.withColumn("total", expr("n * fitted")), iteration_workspace
                )
            )
            state = written(state.join(matvec, "term"), f"{workspace}/{iteration}")
        step_size = sq_norm / state.agg(F.sum(expr("direction * value"))).first()[0]
        updated_columns = {
            "effect": col("effect") + step_size * col("direction"),
            "residual": col("residual") - step_size * col("value"),
        }
        state = state.withColumns(updated_columns).drop("value")
        prev_sq_norm = sq_norm
        sq_norm = state.agg(sq_norm_expr).first()[0]
        state = state.withColumn(
            "direction",
            expr("residual / n") + sq_norm / prev_sq_norm * col("direction"),
        )
    raise ArithmeticError(f"the regression did not converge in {max_iter} steps")


def _within_group_sums(cells: DataFrame) -> DataFrame:
    """Sum the group-demeaned outcomes of each term's observations into ``value``."""
    group_means = cells.groupBy("group").agg(
        (F.sum("total") / F.sum("n")).alias("mean")
    )
    with_means = _explode_terms(join_lookup(cells, group_means, ["group"]))
    return with_means.groupBy("term").agg(
        F.sum(expr("total - n * mean")).alias("value")
    )
