"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from actuaria.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b): the smallest node it can reach.

    Each round hangs every node's larger neighbours, then its smaller ones, on the smallest of
    them. The edges turn into stars around the smallest nodes in about log(nodes) rounds; the
    table never grows beyond the edges given. Rounds are cut by a checkpoint.
    """
    edges = cut_lineage(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where("a <> b").distinct())
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        hung = cut_lineage(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct())
        least = hung.groupBy("a").agg(F.min("b").alias("root"))
        lower = hung.join(least, "a").where("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        edges = cut_lineage(lower.union(least.select("a", F.col("root").alias("b"))).distinct())
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")) \
        .union(edges.select("b", "b").distinct())
