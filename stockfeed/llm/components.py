"""Connected components of a graph held in a table, for graphs of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockfeed.llm.storage import saved


def _only_stars(edges: DataFrame) -> bool:
    """Whether every node hangs on one other, on which nothing else but such nodes hangs."""
    ends = edges.selectExpr("u as n", "1 as up", "0 as down").unionAll(edges.selectExpr("v", "0", "1"))
    nodes = ends.groupBy("n").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return nodes.where("up > 1 or (up > 0 and down > 0)").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """node and component (the smallest node reachable) for every node of ``links`` (a, b).

    Every step hangs a node's neighbours onto the smallest of them, first the larger ones, then
    the smaller ones, until only stars are left. That takes a few steps even for long chains,
    and a node with very many links costs one row each, never a list.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    edges = saved(edges, "edges")
    while not _only_stars(edges):
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        edges = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = edges.where("u <> v").distinct()
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        lower = edges.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = saved(lower.unionByName(least.select("u", F.col("m").alias("v"))).distinct(), "edges")
    stars = edges.groupBy("u").agg(F.min("v").alias("component")).withColumnRenamed("u", "node")
    return stars.unionByName(stars.select("component").distinct().select(F.col("component").alias("node"), "component"))
