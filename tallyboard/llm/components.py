"""Connected components for in-memory arrays within a task and for distributed edge tables."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from tallyboard.operators.joins import HotKeys, lookup_join
from tallyboard.session import write_and_reread


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``node, root`` for the edges ``a, b``, where ``root`` is a component's smallest node.

    Roots have no row of their own. In each iteration, every node picks its smallest neighbour as
    its parent, an edge to a parent is redirected to the grandparent, and any other edge is
    redirected to the parents of its endpoints. Path lengths halve and the edge count never grows,
    until every component is a star graph.
    """
    edges = write_and_reread(_orient_edges(input_edges, col("a"), col("b"), lit(True)))
    while not edges.filter("moved").isEmpty():
        parents = write_and_reread(
            edges.groupBy("node").agg(F.min("lower").alias("parent"))
        )
        hot_keys = HotKeys(edges, ["node"], ["lower"])
        joined = lookup_join(edges, parents, ["node"], hot_keys=hot_keys)
        joined = lookup_join(
            joined, parents.toDF("lower", "above"), ["lower"], "left", hot_keys
        )
        is_parent_edge = col("lower") == col("parent")
        src = when(is_parent_edge, col("node")).otherwise(col("parent"))
        changed = ~is_parent_edge | col("above").isNotNull()
        edges = write_and_reread(
            _orient_edges(joined, src, coalesce("above", "lower"), changed)
        )
    return edges.select("node", col("lower").alias("root"))


def union_components(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union ``left[i]`` and ``right[i]`` in place, labelling components by their smallest node."""
    while (is_unmerged := labels[left] != labels[right]).any():
        left = labels[left[is_unmerged]]
        right = labels[right[is_unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := labels[labels], labels):
            labels[:] = grandparents


def _orient_edges(
    edges: DataFrame, src: Column, dst: Column, changed: Column
) -> DataFrame:
    endpoints = greatest(src, dst).alias("node"), least(src, dst).alias("lower")
    return (
        edges.filter(src != dst).groupBy(*endpoints).agg(F.max(changed).alias("moved"))
    )
