"""Intermediate tables on the storage that all executors share."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from landfall.session import shared_dir


def staging_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder; a session in local mode without one gets a temporary folder."""
    base = shared_dir(spark)
    if base is None:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that every executor reaches")
        base = tempfile.mkdtemp(prefix="landfall-")
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def staged(df: DataFrame, *by: str) -> DataFrame:
    """Write ``df`` once and read it back, so that later steps share the work and survive lost executors.

    A filter on the columns ``by`` then reads only rows that pass it.  The folder goes when the application ends.
    """
    spark = df.sparkSession
    path = f"{staging_dir(spark)}/staged-{uuid.uuid4().hex}"
    df.write.partitionBy(*by).parquet(path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)
