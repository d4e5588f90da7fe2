"""Exact nearest-neighbour searches that avoid materialising a cross join."""

import math
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, row_number, sequence, struct

from deedbook import limits
from deedbook.operators.joins import Lookup, join_lookup
from deedbook.operators.quantiles import rank_values


def nearest_by_value(
    targets: DataFrame, candidates: DataFrame, id_col: str, value_col: str, k: int
) -> DataFrame:
    """Join each target to its ``k`` nearest candidates by ``value_col``, breaking ties by ascending ``id_col``.

    Adds the ``candidate`` row as a struct, the absolute difference as ``gap``, and ``match_rank``. Distinct candidate
    values are ranked, so each target only needs to check the ``k`` positions on either side of its own.
    """
    tie_rank = row_number().over(Window.partitionBy(value_col).orderBy(id_col))
    top_candidates = candidates.withColumn("place", tie_rank).where(col("place") <= k)

    weighted_values = targets.select(value_col, lit(0).alias("weight")).union(
        candidates.select(value_col, lit(1))
    )
    distinct_values = weighted_values.groupBy(value_col).agg(
        F.max("weight").alias("weight")
    )
    positions = Lookup(
        rank_values(distinct_values, [], value_col).select(
            value_col, col("below").alias("position")
        ),
        [value_col],
    )

    indexed_candidates = positions.join(top_candidates).select(
        "position", struct(*candidates.columns).alias("candidate")
    )
    nearby_positions = explode(sequence(col("position") - k, col("position") + (k - 1)))
    exploded_targets = positions.join(targets).withColumn("position", nearby_positions)
    distance_window = Window.partitionBy(id_col).orderBy("gap", f"candidate.{id_col}")
    return (
        join_lookup(exploded_targets, indexed_candidates, ["position"])
        .withColumn("gap", F.abs(col(value_col) - col(f"candidate.{value_col}")))
        .withColumn("match_rank", row_number().over(distance_window))
        .where(col("match_rank") <= k)
        .drop("position")
    )


def block_count(df: DataFrame) -> int:
    """Return the number of blocks that ``search_tiles`` splits ``df`` into."""
    return max(1, math.ceil(df.count() / limits.TILE_ROWS.of(df.sparkSession)))


def search_tiles(
    targets: DataFrame,
    candidates: DataFrame | None,
    id_col: str,
    search_fn: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
    schema: str,
) -> DataFrame:
    """Apply ``search_fn`` to every tile, that is, every pair of a target block and a candidate block.

    ``search_fn`` returns each target's best match in the tile. If ``candidates`` is None, the targets are matched
    against each other. Each pair of blocks is then compared only once, so ``search_fn`` must return matches for both.

    Use this for metrics that cannot be indexed by a sort order or grid. Rows are hashed into blocks and sorted by the
    unique ``id_col``, so each call gets two small matrices. Inputs are read twice and should be checkpointed aggregates.
    """
    is_self_join = candidates is None
    num_target_blocks = block_count(targets)
    candidates, num_candidate_blocks = (
        (targets, num_target_blocks)
        if is_self_join
        else (candidates, block_count(candidates))
    )
    block_counts = {
        "target_block": num_target_blocks,
        "candidate_block": num_candidate_blocks,
    }
    # Tiles are small but compute-heavy, so set the partition count explicitly to stop Spark from coalescing them.
    num_partitions = min(
        math.prod(block_counts.values()),
        4 * targets.sparkSession.sparkContext.defaultParallelism,
    )

    def group_by_tile(
        df: DataFrame, block_col: str, other_block_col: str
    ) -> GroupedData:
        # toDF assigns new expression IDs, avoiding ambiguous columns when both sides come from the same table.
        return (
            df.toDF(*df.columns)
            .withColumn(block_col, pmod(F.hash(id_col), lit(block_counts[block_col])))
            .withColumn(
                other_block_col,
                explode(sequence(lit(0), lit(block_counts[other_block_col] - 1))),
            )
            .where("target_block <= candidate_block" if is_self_join else "true")
            .repartition(num_partitions, *block_counts)
            .groupBy(*block_counts)
        )

    def search_tile(
        targets_pdf: pd.DataFrame, candidates_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        if targets_pdf.empty or candidates_pdf.empty:
            return pd.DataFrame()
        return search_fn(
            *(
                block.sort_values(id_col, ignore_index=True)
                for block in (targets_pdf, candidates_pdf)
            )
        )

    left = group_by_tile(
        targets, block_col="target_block", other_block_col="candidate_block"
    )
    right = group_by_tile(
        candidates, block_col="candidate_block", other_block_col="target_block"
    )
    return left.cogroup(right).applyInPandas(search_tile, schema)
