"""Connected components of a link table by rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.llm.storage import materialize


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links` (a, b), where component is the smallest node that it reaches.

    Each round ties every node's neighbours to the smallest node near it, first the larger neighbours, then the smaller
    ones, until all hang on their smallest node directly: a number of rounds that grows with the logarithm of the
    longest path. Every round is stored, so a lost executor costs no earlier one.
    """

    def tie(pairs: DataFrame) -> DataFrame:
        """Pairs (node, near): tie each `near` to the least of the node and all its `near`."""
        least = pairs.groupBy("node").agg(F.min("near").alias("least")).select("node", F.least("node", "least").alias("least"))
        return pairs.join(least, "node")

    def state(edges: DataFrame) -> tuple[int, int]:
        return tuple(edges.agg(F.count("*"), F.coalesce(F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")), F.lit(0))).first())

    edges = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = state(edges)
    while before[0]:
        both = edges.select(F.col("a").alias("node"), F.col("b").alias("near")).union(edges.select("b", "a"))
        larger = tie(both).where("near > node").select(F.col("near").alias("node"), F.col("least").alias("near"))
        down = tie(larger.distinct())
        star = down.select(F.col("near").alias("a"), F.col("least").alias("b")).union(down.select("node", "least")).where("a <> b").distinct()
        edges = materialize(star)
        now = state(edges)
        if now == before:
            break
        before = now
    return edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")).union(edges.select("b", "b").distinct())
