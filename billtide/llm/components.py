"""Connected components of a large graph, by star contraction in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billtide.llm.common import stage


def components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node: (node, component).

    ``links`` has columns a and b. Each round first points a node's larger
    neighbours at its smallest neighbour, then does the same for smaller ones;
    the number of rounds grows with the logarithm of the longest chain. Every
    round is stored in the shared folder. Nodes without links are left out.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state, before = stage(edges, "components"), None
    while True:
        now = state.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return state.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                state.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = now
        both = state.unionByName(state.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        state = stage(small.unionByName(least.select("a", F.col("m").alias("b"))).distinct(), "components")
