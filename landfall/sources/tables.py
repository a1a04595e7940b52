"""Read the landing table, configuration and stored tables with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from landfall.schemas import ACCOUNTS, CONTRACT_ITEMS, CONTRACTS, MARKET_TRANSACTIONS, POLLS, RESPONSES

TABLE_SCHEMAS = {
    "responses": RESPONSES,
    "accounts": ACCOUNTS,
    "polls": POLLS,
    "stored_transactions": MARKET_TRANSACTIONS,
    "stored_contracts": CONTRACTS,
    "stored_contract_items": CONTRACT_ITEMS,
}


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of a tables folder with its declared schema (no inference)."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def empty_table(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Bring an older layout to ``schema``: missing columns are added as NULL, columns put in order.

    Existing columns keep their values; running it twice gives the same table.
    """
    present = set(df.columns)
    cols = [
        (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema.fields
    ]
    return df.select(*cols)


def read_or_create(spark: SparkSession, path: str | None, schema: T.StructType) -> DataFrame:
    """A stored table conformed to its fixed schema; an empty table of that schema when absent."""
    if path is None:
        return empty_table(spark, schema)
    try:
        found = spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return empty_table(spark, schema)
    return conform(found, schema)
