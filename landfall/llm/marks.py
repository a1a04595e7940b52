"""Bitmaps of fixed size that tell tasks which keys to look at again.

A key may be marked although it was never added, so marks only save work; what they
let through is always checked afterwards.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.common import shuffles_removed

# Bits of a bitmap; with 8 MB it stays the same however many keys there are.
MARK_BITS = 1 << 26


def marks_of(keys: DataFrame, column: str, bits: int = MARK_BITS) -> np.ndarray:
    """Bytes of a bitmap with the low bits of each 64-bit key set."""
    slot = F.col(column).bitwiseAND(F.lit(bits - 1))
    parts = keys.select(F.shiftright(slot, 15).alias("part"), slot.bitwiseAND(F.lit(32767)).alias("bit"))
    out = np.zeros((max(1, bits >> 15), 4096), "u1")
    # One row of 4 KB for every 32768 bits.
    with shuffles_removed(keys.sparkSession):
        rows = parts.groupBy("part").agg(F.bitmap_construct_agg("bit").alias("held")).collect()
    for row in rows:
        out[row["part"]] = np.frombuffer(row["held"], "u1")
    return out.reshape(-1)


def marked(keys: np.ndarray, marks: np.ndarray, bits: int = MARK_BITS) -> np.ndarray:
    slots = keys.astype("u8") & np.uint64(bits - 1)
    return (marks[(slots >> np.uint64(3)).astype("i8")] >> (slots & np.uint64(7)).astype("u1")) & 1 != 0
