"""Graph operators: connected components and co-occurrence graphs of link hosts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.workspace import Scratch


def _min_neighbour(edges: DataFrame) -> DataFrame:
    """``src, least``: the smallest node among ``src`` and its neighbours."""
    return edges.groupBy("src").agg(F.min("dst").alias("least")).select("src", F.least("src", "least").alias("least"))


def _hook_larger(edges: DataFrame) -> DataFrame:
    """Every larger neighbour of a node hooks on to the node's smallest neighbour."""
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    hooked = both.join(_min_neighbour(both).hint("merge"), "src").where(F.col("dst") > F.col("src"))
    return hooked.select(F.col("dst").alias("src"), F.col("least").alias("dst")).distinct()


def _hook_smaller(edges: DataFrame) -> DataFrame:
    """A node and its smaller neighbours (``src > dst`` in every edge) hook on to the smallest of them."""
    hooked = edges.join(_min_neighbour(edges).hint("merge"), "src")
    moved = hooked.where(F.col("dst") != F.col("least")).select(F.col("dst").alias("src"), F.col("least").alias("dst"))
    return moved.unionByName(hooked.select("src", F.col("least").alias("dst"))).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``node, component`` where component is the smallest node of its connected component.

    ``nodes`` has column ``node``; ``edges`` has ``src, dst`` (undirected;
    rows with a null end are ignored).  Edges are rewired by alternating
    star steps, which preserve connectivity, until every node points straight
    at the smallest node it can reach; the number of steps grows with the
    logarithm of the component size.  The loop ends only when nothing changes.
    Each step's edges are written to the checkpoint folder and the step before
    is removed, so a lost executor repeats one step at most.  Merge joins keep
    the edges, which compress to small files, out of the driver's memory.
    """
    scratch = Scratch(nodes.sparkSession, "components")
    oriented = edges.where(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")
    )
    current = scratch.keep(oriented.distinct())
    seen = None
    while True:
        digest = current.agg(F.count("*"), F.bit_xor(F.xxhash64("src", "dst")), F.sum(F.xxhash64("src", "dst") % 1000003)).first()
        if digest[0] == 0 or digest == seen:
            break
        seen = digest
        before, current = current, scratch.keep(_hook_smaller(_hook_larger(current)))
        scratch.drop(before)
    roots = current.select(F.col("src").alias("node"), F.col("dst").alias("root"))
    return (
        nodes.select("node")
        .distinct()
        .join(roots.hint("merge"), "node", "left")
        .select("node", F.coalesce("root", "node").alias("component"))
    )


def star_edges(groups: DataFrame, group_cols: list[str], node: str) -> DataFrame:
    """Edges linking every node of a group to the group's smallest node.

    The star has the same connected components as the full clique of the
    group but only one edge per member, so no pairs are enumerated.
    """
    g = groups.groupBy(*group_cols).agg(F.min(node).alias("_hub"))
    return groups.join(g, group_cols).select(F.col(node).alias("src"), F.col("_hub").alias("dst"))
