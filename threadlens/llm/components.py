"""Connected components of a link table, by contracting links to stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.llm.work_tables import look_up, stored


def _to_smallest(pairs: DataFrame) -> DataFrame:
    """For rows ``node, other``: the smallest of each node and its others, beside every row."""
    # A node may have very many others: they are reduced before they move, and the look-up can split them.
    least = pairs.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    return look_up(pairs, least, "node")


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``); a component's id is its smallest node.

    Links from a node to itself keep it in the result. Each round hangs nodes nearer to the
    smallest one they reach; the rounds end when every node hangs on one that hangs on no
    other, after about the logarithm of the longest path.
    """
    links = stored(links.select("a", "b").distinct(), "links")
    nodes = links.select(F.col("a").alias("node")).union(links.select("b")).distinct()
    edges = links.where("a <> b")
    while True:
        both = edges.select(F.col("a").alias("node"), F.col("b").alias("other")).union(edges.select("b", "a"))
        larger = _to_smallest(both).where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))
        smaller = _to_smallest(larger)
        stars = smaller.select("other", "least").union(smaller.select("node", "least")).toDF("a", "b").where("a <> b")
        edges = stored(stars.distinct(), "stars")
        ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("hangs"), F.lit(0).alias("holds"))
        ends = ends.union(edges.select("b", F.lit(0), F.lit(1))).groupBy("node").agg(F.sum("hangs").alias("hangs"), F.max("holds").alias("holds"))
        if ends.where("hangs + holds > 1").isEmpty():
            break
    hung = edges.toDF("node", "component")
    return nodes.join(hung, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
