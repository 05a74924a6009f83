"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundledger.llm.corpus import staged


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "root"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected with, for all nodes but the roots.

    ``edges`` has two columns of node numbers. Each round links every node's
    larger neighbours, then its smaller ones, to the smallest neighbour, which
    shortens all paths until each component is a star around its root. Rounds
    are written to shared storage, so a lost executor repeats one at most.
    """
    first, second = edges.columns
    ends = F.greatest(first, second).alias("node"), F.least(first, second).alias("root")
    edges = staged(edges.select(*ends).filter("node != root").distinct(), "links")
    before = None
    while (now := _state(edges)) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        smallest = both.groupBy("node").agg(F.least("node", F.min("root")).alias("least"))
        larger = both.join(smallest, "node").filter("root > node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        larger = larger.distinct()
        smallest = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = larger.join(smallest, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        own = smallest.select("node", F.col("least").alias("root"))
        edges = staged(smaller.unionByName(own).filter("node != root").distinct(), "links")
    return edges
