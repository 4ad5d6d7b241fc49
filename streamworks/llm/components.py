"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamworks.llm.scratch import Scratch


def components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """The smallest id reachable from every linked id: ``(id, component_id)``.

    ``links`` holds pairs ``(a, b)`` of long ids, in any order, repeats and
    loops allowed; ids without a link to another id are absent from the
    result. Alternates two star contractions: every node hands its larger
    neighbours, then its smaller ones, to the smallest id it knows. Minima are
    partial aggregates, so a node with very many links is no bottleneck, and
    the number of rounds grows with the logarithm of the longest chain.
    """
    edges = scratch.save(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                         .where("a > b").distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component_id")).union(
                edges.select("b", "b").distinct())
        before = state
        edges = scratch.save(_hand_smaller(_hand_larger(edges)), replaces=edges)


def _hand_larger(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a"))
    lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    return (both.where("b > a").join(lowest, "a")
            .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())


def _hand_smaller(edges: DataFrame) -> DataFrame:
    lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
    handed = edges.join(lowest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return handed.union(lowest.select("a", F.col("low").alias("b"))).distinct()
