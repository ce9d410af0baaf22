"""Connected components of a large undirected graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.session import saved


def _distinct_links(df: DataFrame) -> DataFrame:
    return df.where(F.col("child") != F.col("parent")).distinct()


def _hang_larger_neighbours(links: DataFrame) -> DataFrame:
    """Every node hands the smallest node it knows (itself included) to its larger neighbours."""
    both = links.union(links.select(F.col("parent").alias("child"), F.col("child").alias("parent")))
    smallest = (both.groupBy(F.col("child").alias("parent")).agg(F.min("parent").alias("m"))
                    .select("parent", F.least("parent", "m").alias("root")))
    return _distinct_links(links.join(smallest, "parent").select("child", F.col("root").alias("parent")))


def _hang_smaller_neighbours(links: DataFrame) -> DataFrame:
    """Every node moves itself and its smaller neighbours under the smallest of them."""
    smallest = links.groupBy("child").agg(F.min("parent").alias("root"))
    moved = links.join(smallest, "child").select(F.col("parent").alias("child"), F.col("root").alias("parent"))
    return _distinct_links(moved.union(smallest.select("child", F.col("root").alias("parent"))))


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``node, component`` for every node of ``links``; a component is named by its smallest node.

    Links alternate between two star operations until no link changes. Every path
    shrinks to a star in a number of passes that grows with the logarithm of the
    graph, not with the length of its longest chain, and there is no pass limit.
    Each pass is written as a table in the checkpoint folder, so a lost executor
    costs one pass at most. Links with a null end are ignored; a link from a node
    to itself keeps the node as a component of its own.
    """
    pairs = links.select(F.col(left).alias("a"), F.col(right).alias("b")).where("a is not null and b is not null")
    pairs = saved(pairs.select(F.greatest("a", "b").alias("child"), F.least("a", "b").alias("parent")).distinct(),
                  "links")
    current, before = _distinct_links(pairs), None
    while True:
        current = saved(_hang_smaller_neighbours(_hang_larger_neighbours(current)), "components")
        mark = tuple(current.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("child", "parent"))).first())
        if mark == before:
            break
        before = mark
    hung = current.select(F.col("child").alias("node"), F.col("parent").alias("component"))
    nodes = pairs.select(F.col("parent").alias("node")).union(pairs.select("child")).distinct()
    return (nodes.join(hung, "node", "left")
                 .select("node", F.coalesce("component", "node").alias("component")))
