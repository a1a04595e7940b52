"""Running totals and carried values over rows in order, for keys of any size.

A window function puts all rows of a key into one task, which fails when one key holds a large
part of the table.  Here rows are dealt into chunks by key and order, so a large key spans several
chunks.  Functions run within each chunk, and what earlier (or later) chunks of the key add is
computed from one row per chunk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.sources.staging import staged

CHUNK = "_chunk"
ROW = "_row_in_chunk"


class Ordered:
    """Rows ordered by ``order`` within each combination of ``keys``; NULL is a key like any other."""

    def __init__(self, rows: DataFrame, keys: list[str], order: list[str]):
        # Written once, as the bounds of the chunks come from a sample and must not change.
        self.rows = staged(rows.repartitionByRange(*keys, *order).withColumn(CHUNK, F.spark_partition_id()))
        self.keys, self.order = keys, order

    def running(self, **columns: tuple[str, Column]) -> "Ordered":
        """Add columns, each given as a function and its argument.

        ``sum`` and ``max`` cover the rows up to this one; ``last`` and ``next`` take the nearest value
        that is not NULL up to this row or from this row on; ``previous`` takes the row before.
        """
        within = Window.partitionBy(CHUNK, *self.keys).orderBy(*self.order)
        so_far = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        # Read backwards, as Spark goes through the rest of the rows again for each row of a frame that ends with the last one.
        from_here = Window.partitionBy(CHUNK, *self.keys).orderBy(F.col(ROW).desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        chunks = Window.partitionBy(*self.keys).orderBy(CHUNK)
        before = chunks.rowsBetween(Window.unboundedPreceding, -1)
        after = chunks.rowsBetween(1, Window.unboundedFollowing)
        totals, carried, local, merged = [], [], [], []
        for name, (function, value) in columns.items():
            place = F.when(value.isNotNull(), F.struct(*self.order))
            here, rest, total = F.col(f"_here_{name}"), F.col(f"_rest_{name}"), F.col(f"_total_{name}")
            if function in ("sum", "max"):
                both = F.coalesce(here + rest, here, rest) if function == "sum" else F.greatest(here, rest)
                reduce = getattr(F, function)
                parts = reduce(value), reduce(total).over(before), reduce(value).over(so_far)
            elif function == "next":
                both = F.coalesce(here, rest)
                parts = F.min_by(value, place), F.first(total, ignorenulls=True).over(after), F.last(value, ignorenulls=True).over(from_here)
            else:
                both = F.coalesce(here, rest)
                mine = F.lag(value).over(within) if function == "previous" else F.last(value, ignorenulls=True).over(so_far)
                parts = F.max_by(value, place), F.last(total, ignorenulls=True).over(before), mine
            totals.append(parts[0].alias(f"_total_{name}"))
            carried.append(parts[1].alias(f"_rest_{name}"))
            local.append(parts[2].alias(f"_here_{name}"))
            merged.append(both.alias(name))

        # Only the first and the last key of a chunk can reach beyond it, so there are at most two rows per chunk.
        keys = [F.col(k).alias(f"_key_{k}") for k in self.keys]
        spread = self.rows.groupBy(CHUNK, *self.keys).agg(*totals).select(
            F.col(CHUNK).alias("_key_chunk"), *keys, *carried, F.count(F.lit(1)).over(Window.partitionBy(*self.keys)).alias("_n")
        ).filter("_n > 1").drop("_n")
        same = F.col(CHUNK) == F.col("_key_chunk")
        for k in self.keys:
            same = same & F.col(k).eqNullSafe(F.col(f"_key_{k}"))
        held = self.rows.columns
        out = object.__new__(Ordered)
        out.keys, out.order = self.keys, self.order
        rows = self.rows
        if any(function == "next" for function, _ in columns.values()):
            rows = rows.withColumn(ROW, F.row_number().over(within))
        out.rows = rows.select("*", *local).join(F.broadcast(spread), same, "left").select(*held, *merged)
        return out
