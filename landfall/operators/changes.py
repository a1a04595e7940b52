"""What a run added to or changed in a table, for systems that follow the tables without reading them whole."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def changed_rows(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Rows of ``after`` that ``before`` does not hold alike, in full, with ``change`` and ``changed_columns``.

    ``change`` is 'insert' for a key that ``before`` lacks, else 'update'; ``changed_columns`` names the columns
    that differ, in their order, and is NULL for an insert.  NULL equals NULL and NaN equals NaN.  Keys are
    unique in both tables.
    """
    old = before.select(F.struct(*after.columns).alias("_old"))
    differs = [F.when(~F.col(c).eqNullSafe(F.col("_old")[c]), F.lit(c)) for c in after.columns]
    new = F.col("_old").isNull()
    return (
        after.join(old, F.col(key) == F.col("_old")[key], "left")
        .withColumn("change", F.when(new, "insert").otherwise("update"))
        .withColumn("changed_columns", F.when(~new, F.array_compact(F.array(*differs))))
        .filter(new | (F.size("changed_columns") > 0)).drop("_old")
    )
