"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundscope.operators.materialize import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Node and component (its smallest node) for every node of ``edges`` (a long, b long).

    Alternating stars: each node links its larger neighbours to its smallest one, then its smaller neighbours.  Rounds grow with
    the logarithm of the longest path.  Each round is written to the checkpoint folder; only a count and a checksum
    reach the driver.
    """
    edges = materialize(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        edges = (both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct())
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        edges = (edges.join(least, "a").select(F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("least").alias("b"))
                 .distinct())
        edges = materialize(edges)
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
        before = now
