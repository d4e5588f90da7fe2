"""Connected components of a graph with 64-bit node ids. The computation is distributed regardless of graph size."""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, min_by

from deedbook.llm.batches import splitmix64
from deedbook.operators import kernels
from deedbook.operators.joins import Lookup, join_lookup
from deedbook.sources.scratch import written


def label_components(edges: DataFrame, scratch_dir: str) -> DataFrame:
    """Given ``node, neighbour`` edges, return each ``node`` with its component's representative as ``label``.

    In each iteration, tasks find the components of their local edges. Every node takes as its leader the node with
    the highest random priority in any of its local components, and the graph is contracted onto those leaders. Each
    iteration is expected to remove a constant fraction of the nodes, so even chains need only O(log n) iterations.
    The result reads tables under ``scratch_dir``, which must be a new directory.
    """
    levels = []
    for level in count():
        edges = written(edges, f"{scratch_dir}/edges-{level}")
        if levels and edges.isEmpty():
            break
        levels.append(
            written(_choose_leaders(edges, level), f"{scratch_dir}/leaders-{level}")
        )
        leaders = Lookup(levels[-1], ["node"])
        src_labelled = leaders.join(edges).select(
            col("neighbour").alias("node"), col("label").alias("other")
        )
        cross_edges = leaders.join(src_labelled).filter(col("label") != col("other"))
        edges = cross_edges.selectExpr(
            "least(label, other) as node", "greatest(label, other) as neighbour"
        ).distinct()

    labels = levels.pop()
    for finer_labels in reversed(levels):
        joined = join_lookup(
            finer_labels, labels.toDF("label", "coarser"), ["label"], "left"
        )
        labels = joined.select("node", coalesce("coarser", "label").alias("label"))
    return labels


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def find_local_leaders(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            endpoints = np.concatenate(
                [batch["node"].to_numpy(), batch["neighbour"].to_numpy()]
            )
            hashes = splitmix64(endpoints.view(np.uint64), seed).view(np.int64)
            hashes, first_seen, node_indices = np.unique(
                hashes, return_index=True, return_inverse=True
            )
            nodes = endpoints[first_seen]
            leaders = kernels.min_component_labels(
                *np.split(node_indices, 2), len(hashes)
            )
            yield pa.record_batch(
                {"node": nodes, "leader": nodes[leaders], "draw": hashes[leaders]}
            )

    candidates = edges.mapInArrow(
        find_local_leaders, "node long, leader long, draw long"
    )
    return candidates.groupBy("node").agg(min_by("leader", "draw").alias("label"))
