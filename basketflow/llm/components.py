"""Connected components of a graph given as rows of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from basketflow.session import shared_root


def saved(frame: DataFrame) -> DataFrame:
    """``frame``, computed once and kept in the shared checkpoint folder."""
    shared_root(frame.sparkSession)
    return frame.checkpoint()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b): the smallest node it reaches.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the smallest node it knows.  The
    links turn into stars around the smallest nodes in about log(n) rounds.  A node's
    neighbours are never gathered; their minimum is aggregated and joined back.
    """
    links = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        links = saved(larger.join(least, "a").select("b", "m").where("b > m").union(least).toDF("a", "b").distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.toDF("node", "component").union(roots.select("node", "node"))
