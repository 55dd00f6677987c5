"""Connected components: in-memory for small graphs and distributed for large ones."""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tallymill.limits import get_max_group_rows
from tallymill.sources.scratch import checkpoint


def local_connected_components(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node from 0 to `n_nodes` - 1 with the smallest node id in its component."""
    roots = np.arange(n_nodes)
    while (is_unmerged := roots[src] != roots[dst]).any():
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
    return roots


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, root) for each non-root node, where root is the smallest id in its component.

    `edges` contains (node, lower) rows with lower < node. In each iteration, a node keeps only the
    edge to its smallest neighbor (its parent), moves its other edges to that parent, and shortcuts
    to its grandparent (Liu and Tarjan, "Simple Concurrent Labeling Algorithms for Connected
    Components", 2019). The iteration count is logarithmic in the component size, and no iteration
    needs to collect a whole component into one task.
    """
    edges = checkpoint(edges)
    n_partitions = max(
        math.ceil(edges.count() / get_max_group_rows(edges.sparkSession)), 1
    )
    while True:
        # Checkpoint separately so Spark can split skewed join partitions at high-degree nodes.
        parents = checkpoint(
            edges.coalesce(n_partitions)
            .groupBy("node")
            .agg(F.min("lower").alias("parent"))
            .coalesce(n_partitions)
        )
        shortcuts = parents.join(
            parents.toDF("parent", "grandparent"), "parent", "left"
        ).select(
            "node",
            coalesce("grandparent", "parent").alias("lower"),
            col("grandparent").isNotNull().alias("changed"),
        )
        moved_edges = (
            edges.coalesce(n_partitions)
            .join(parents, "node")
            .filter(col("lower") != col("parent"))
            .select("lower", "parent", lit(True))
        )
        edges = checkpoint(
            shortcuts.coalesce(n_partitions).union(moved_edges.coalesce(n_partitions))
        )
        if edges.filter("changed").isEmpty():
            return edges.select("node", col("lower").alias("root"))
