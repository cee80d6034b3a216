"""Traversal of parent-child hierarchies of arbitrary depth.

Both operators double the path length in each iteration, so a path of a million edges takes twenty
joins. Each iteration is written to storage to truncate lineage and make recovery from executor
loss cheap.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    explode,
    when,
)

from tallyboard.operators.joins import lookup_join
from tallyboard.session import write_and_reread


def find_roots(nodes: DataFrame, key: str, parent_col: str) -> DataFrame:
    """Find each node's root and its distance from it, returning ``key, root, depth``.

    A root is a node whose parent is null or unknown. ``root`` and ``depth`` are null for nodes
    whose path leads into a cycle. ``key`` must be unique.
    """
    is_root = col("ancestor").isNull()
    paths = write_and_reread(
        _resolve_parent_links(nodes, key, parent_col).select(
            "node",
            coalesce("ancestor", "node").alias("ancestor"),
            (~is_root).cast("long").alias("depth"),
            is_root.alias("ended"),
        )
    )
    # Depths are contiguous, so if an iteration resolves no paths, the rest all lead into cycles.
    prev_unresolved = None
    while (num_unresolved := paths.filter(~col("ended")).count()) not in (
        0,
        prev_unresolved,
    ):
        prev_unresolved = num_unresolved
        paths = write_and_reread(_extend_chains(paths))

    return paths.select(
        col("node").alias(key),
        when(col("ended"), col("ancestor")).alias("root"),
        when(col("ended"), col("depth")).alias("depth"),
    )


def ancestors(nodes: DataFrame, key: str, parent_col: str) -> DataFrame:
    """Return the transitive closure as distinct ``node, ancestor`` pairs, including self-pairs."""
    self_and_parent = array_distinct(array_compact(array("node", "ancestor")))
    edges = _resolve_parent_links(nodes, key, parent_col)
    closure = edges.select("node", explode(self_and_parent).alias("ancestor"))

    prev_count = None
    while (pair_count := closure.count()) != prev_count:
        prev_count = pair_count
        two_hops = closure.toDF("node", "via").join(
            closure.toDF("via", "ancestor"), "via"
        )
        closure = write_and_reread(two_hops.select("node", "ancestor").distinct())
    return closure


def _resolve_parent_links(nodes: DataFrame, key: str, parent_col: str) -> DataFrame:
    """Return ``node, ancestor``, where ``ancestor`` is the parent, or null if not in ``nodes``."""
    edges = nodes.select(col(key).alias("node"), col(parent_col).alias("parent"))
    parent_lookup = nodes.select(col(key).alias("parent"), col(key).alias("ancestor"))
    return lookup_join(edges, parent_lookup, ["parent"], "left").drop("parent")


def _extend_chains(paths: DataFrame) -> DataFrame:
    """Extend each unresolved path with the path of its current ancestor (pointer jumping)."""
    unresolved = paths.filter("not ended").selectExpr(
        "node", "ancestor as via", "depth as walked"
    )
    joined = lookup_join(unresolved, paths.withColumnRenamed("node", "via"), ["via"])
    extended = joined.selectExpr("node", "ancestor", "walked + depth as depth", "ended")
    return paths.filter("ended").unionByName(extended)
