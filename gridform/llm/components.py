"""Connected components of a graph too large for one machine.

Alternates two rewrites of the edge list (Kiveris et al., "Connected Components
in MapReduce and Beyond", 2014): every node first points its larger neighbours,
then its smaller ones, to the smallest node it knows. Edges never grow in
number, and a few passes turn every component into a star around its smallest node.
Nodes that hang on a single link leave the graph at once, so each pass has less to do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """edges: (a, b), a > b. Larger neighbours of each node move to its smallest neighbour."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return (
        both.join(least, "a")
        .where("b > a")
        .select(F.col("b").alias("a"), F.col("least").alias("b"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """edges: (a, b), a > b. A node and its smaller neighbours move to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", F.col("least").alias("b"))).distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of `edges` (a, b): the smallest node it is connected with.

    Nodes are whole numbers; edges may repeat, point either way or join a node
    with itself, and one with a null end is ignored. Nodes in no edge have no row.
    """
    given = stored(edges.where("a IS NOT NULL AND b IS NOT NULL").distinct(), "edges")
    links = given.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    leaves = []
    while True:
        links = stored(links, "links")
        if links.isEmpty():
            break
        # A node with a single link follows its neighbour and needs no further passes.
        single = links.select(F.explode(F.array("a", "b")).alias("a")).groupBy("a").agg(F.count("*").alias("links")).where("links = 1")
        leaves.append(stored(links.join(single, "a").select("a", "b"), "leaves"))
        links = _small_star(_large_star(links.join(leaves[-1].select("a"), "a", "left_anti")))
    found = None
    for level in reversed(leaves):
        if found is None:
            found = level.select(F.col("a").alias("node"), F.col("b").alias("component"))
        else:
            above = found.select(F.col("node").alias("b"), "component")
            followed = level.join(above, "b", "left").select(F.col("a").alias("node"), F.coalesce("component", "b").alias("component"))
            found = stored(found.union(followed), "components")
    centres = given.select(F.explode(F.array("a", "b")).alias("node"), F.lit(None).cast("bigint").alias("component"))
    every = centres if found is None else centres.union(found)
    return every.groupBy("node").agg(F.coalesce(F.min("component"), F.col("node")).alias("component"))
