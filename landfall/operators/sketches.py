"""Sketch-backed estimates for sizing lookups and watching skew.

Both reduce the data with partial (map-side) aggregation before any shuffle, so a hot
key or a dominant account never concentrates rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HLL sketch size (log2 of buckets): relative standard error about 0.8%.
HLL_LG_K = 14
# Groups whose sketch estimate is below this are counted exactly.
EXACT_BELOW = 2000
# Share that separates heavy from ordinary accounts (reported from this share up).
HEAVY_SHARE = 0.045


def distinct_estimate(rows: DataFrame, group: str, value: str) -> DataFrame:
    """Per group, the number of distinct non-null ``value``: a mergeable HLL sketch for
    large groups, an exact count for groups the sketch puts below ``EXACT_BELOW``, 0 for groups without values."""
    present = rows.filter(F.col(value).isNotNull())
    sketch = rows.groupBy(group).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(value, HLL_LG_K)).alias("_sketch")
    )
    small = sketch.filter(F.col("_sketch") < EXACT_BELOW).select(group)
    exact = (
        present.join(small, group, "left_semi")
        .select(group, value).distinct()
        .groupBy(group).agg(F.count(F.lit(1)).alias("_exact"))
    )
    return sketch.join(exact, group, "left").select(
        group, F.coalesce(F.col("_exact"), F.col("_sketch")).cast("double").alias("estimate")
    )


def heavy_hitters(rows: DataFrame, key: str, share: float = HEAVY_SHARE) -> DataFrame:
    """Keys holding at least ``share`` of all rows, with their share of the total."""
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = rows.agg(F.count(F.lit(1))).scalar()
    return counts.select(key, (F.col("_n") / total).alias("share")).filter(F.col("share") >= share)
