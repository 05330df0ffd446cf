"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentwise.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the edges ``(a, b)``; the component is its smallest node.

    Each pass hangs every node's larger neighbours, then its smaller ones, below
    the smallest neighbour, until only stars remain. The passes grow with the
    logarithm of the longest path. A pass takes minima only, which combine before
    the shuffle, so no neighbour list is ever held in one place, and it is written
    to the shared scratch folder, so a lost executor costs a re-read.
    """
    stars = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).where("node <> root").distinct()
    stars, before = materialize(stars, "components"), None
    while True:
        both = stars.unionByName(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("low")).withColumn("low", F.least("node", "low"))
        hung = both.where("root > node").join(least, "node").select(F.col("root").alias("node"), F.col("low").alias("root"))
        hung = hung.where("node <> root").distinct()
        low = hung.groupBy("node").agg(F.min("root").alias("low"))
        small = hung.join(low, "node").select(F.explode(F.array("node", "root")).alias("node"), F.col("low").alias("root"))
        stars = materialize(small.where("node <> root").distinct(), "components")
        now = stars.agg(F.count("*"), F.sum(F.hash("node", "root").cast("long")), F.sum(F.xxhash64("node", "root") % 1_000_003)).first()
        if now == before:
            break
        before = now
    roots = stars.select(F.col("root").alias("node"), F.col("root").alias("component")).distinct()
    return stars.select("node", F.col("root").alias("component")).unionByName(roots)
