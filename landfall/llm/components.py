"""Connected components of a graph given as pairs, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.common import staged


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for the pairs ``a``, ``b``.

    Nodes that are their own smallest are left out.  Each round hangs a node's neighbours on the
    smallest of them, first the larger neighbours and then the smaller ones, until nothing moves;
    the number of rounds grows with the logarithm of a component's size.
    """
    high, low = F.greatest("a", "b"), F.least("a", "b")
    edges = staged(edges.filter("a <> b").select(high.alias("u"), low.alias("v")).distinct())
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == seen or not state[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        seen = state
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = staged(large.unionByName(edges.join(least.filter("m < u"), "u").select("u", F.col("m").alias("v"))).distinct())
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).filter("u <> v")
        edges = staged(small.unionByName(least.select("u", F.col("m").alias("v"))).distinct())
