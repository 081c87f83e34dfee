"""Connected components of a graph with 64-bit integer node ids."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, when

from fieldcast.operators.lookup import LookupTable
from fieldcast.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to its component's root, given edges from a ``node`` to a smaller ``parent``.

    The root is the smallest node of a component and has no output row. Each iteration redirects a
    node's edge to its minimum parent on to that parent's minimum parent (pointer jumping), and
    moves its other edges to the parents (Liu and Tarjan, 2019). Path lengths halve, the edge count
    never grows, and no task has to collect all the edges of one node.
    """
    node, parent, min_parent = map(col, ("node", "parent", "own"))
    dst = coalesce("up", parent)
    src = when(min_parent == parent, node).otherwise(min_parent)
    endpoints = greatest(src, dst).alias("node"), least(src, dst).alias("parent")
    changed = bool_or((min_parent != parent) | (dst != parent)).alias("moved")
    while True:
        parent_lookup = LookupTable.measured(
            edges.groupBy(node).agg(F.min(parent).alias("up")), "node"
        )
        joined_df = parent_lookup.attach(edges, node).withColumnRenamed("up", "own")
        joined_df = parent_lookup.attach(joined_df, parent)
        edges = materialize(
            joined_df.where(src != dst).groupBy(*endpoints).agg(changed)
        )
        if not edges.where("moved").count():
            return edges.drop("moved")


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge edges into a task-local union-find, updating ``roots`` in place.

    Each entry of ``roots`` holds the smallest index in its component.
    """
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
