"""Connected components of a graph given as an edge list."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, xxhash64

from deedbook import limits
from deedbook.operators import kernels
from deedbook.operators.joins import join_lookup
from deedbook.sources.scratch import checkpointed, temporary_workspace, written


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by the component's smallest node in code point order.

    ``edges`` must have two string columns. An isolated node can be passed as a self-loop.
    """
    return _components_by_contraction(
        checkpointed(edges.toDF("node", "neighbour").distinct()), depth=0
    )


def _components_by_contraction(edges: DataFrame, depth: int) -> DataFrame:
    """Shrink the graph by randomised contraction (Bögeholz, Brand and Todor, 2020) until it fits in one task.

    Nodes are clustered by the lowest-hash node among themselves and their neighbours. This removes a constant
    fraction of the nodes regardless of topology, so the recursion depth is logarithmic even for long chains.
    """
    if edges.count() <= limits.TASK_ROWS.of(edges.sparkSession):
        return _components_in_one_task(edges)

    symmetric_edges = edges.union(edges.select("neighbour", "node"))
    candidates = symmetric_edges.union(symmetric_edges.select("node", "node"))
    leader = F.min(struct(xxhash64("neighbour", lit(depth)), "neighbour"))["neighbour"]
    leaders = checkpointed(candidates.groupBy("node").agg(leader.alias("leader")))
    cluster_ids = leaders.groupBy("leader").agg(F.min("node").alias("cluster"))
    clusters = checkpointed(
        join_lookup(leaders, cluster_ids, ["leader"]).select("node", "cluster")
    )

    cluster_edges = join_lookup(
        join_lookup(edges, clusters, ["node"]),
        clusters.toDF("neighbour", "other"),
        ["neighbour"],
    )
    contracted = cluster_edges.where(col("cluster") != col("other")).select(
        least("cluster", "other").alias("node"),
        greatest("cluster", "other").alias("neighbour"),
    )
    with temporary_workspace(edges.sparkSession) as temp_dir:
        components = _components_by_contraction(
            written(contracted.distinct(), temp_dir), depth + 1
        ).withColumnRenamed("node", "cluster")
        labelled = join_lookup(clusters, components, ["cluster"], "left")
    return labelled.select("node", coalesce("component", "cluster").alias("component"))


def _components_in_one_task(edges: DataFrame) -> DataFrame:
    def label_components(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        edge_arrays = [batch.to_numpy() for batch in batches]
        if edge_arrays:
            node_ids, nodes = pd.factorize(
                np.concatenate(edge_arrays).ravel(), sort=True
            )
            labels = kernels.min_component_labels(
                node_ids[0::2], node_ids[1::2], len(nodes)
            )
            yield pd.DataFrame({"node": nodes, "component": nodes[labels]})

    return edges.coalesce(1).mapInPandas(
        label_components, "node string, component string"
    )
