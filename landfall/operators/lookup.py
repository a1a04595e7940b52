"""Item-type names: the per-poll name map, lookups with the placeholder rule, and lookup planning."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.names import placeholder_name

INVENTORY_CATEGORY = "inventory_type"
# Ids per name-lookup request.
LOOKUP_BATCH_SIZE = 1000


def name_map(entries: DataFrame) -> DataFrame:
    """One name per (poll, account, id): the last inventory entry by (request_no, pos); a NULL name stays NULL."""
    counted = entries.filter((F.col("category") == INVENTORY_CATEGORY) & F.col("id").isNotNull())
    return counted.groupBy("poll_id", "character_id", "id").agg(
        F.max_by("name", F.struct("request_no", "pos")).alias("name")
    )


def attach_type_names(records: DataFrame, names: DataFrame) -> DataFrame:
    """Add ``type_name`` from the name map of the record's own poll and account, else the placeholder.

    A left join on (poll, account, type id): one bulk item type can dominate, so the
    join relies on AQE skew splitting when the name map is too large to broadcast.
    """
    lookup = names.select(
        "poll_id", "character_id", F.col("id").alias("_type_id"), F.col("name").alias("_name"),
        F.lit(True).alias("_hit"),
    )
    joined = records.withColumn("_type_id", F.col("type_id").cast("long")).join(
        lookup, ["poll_id", "character_id", "_type_id"], "left"
    )
    return joined.withColumn(
        "type_name", F.when(F.col("_hit"), F.col("_name")).otherwise(placeholder_name(F.col("type_id")))
    ).drop("_type_id", "_name", "_hit")


def lookup_batches(ids: DataFrame, group: list[str], size: int = LOOKUP_BATCH_SIZE) -> DataFrame:
    """Pack each group's distinct ids, ascending, into consecutive batches of at most ``size`` ids.

    The window is partitioned by the whole group, so each group (one account's save in
    one poll) is numbered by one task; a group holds at most the id catalogue.
    """
    w = Window.partitionBy(*group).orderBy("type_id")
    numbered = ids.withColumn("batch_no", ((F.row_number().over(w) - 1) / size).cast("int"))
    return numbered.groupBy(*group, "batch_no").agg(
        F.sort_array(F.collect_list("type_id")).alias("type_ids")
    ).withColumn("size", F.size("type_ids"))
