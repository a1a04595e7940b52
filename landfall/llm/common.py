"""Helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
import weakref
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.sources.staging import staging_dir

# Words are separated by the ASCII white space characters and by nothing else.
WHITE_SPACE = " \t\n\x0b\f\r"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Queries that run inside drop their shuffle files when they end, and not when the driver collects garbage."""
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key, "false")
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)


_folders: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


def staged(df: DataFrame, compression: str = "snappy") -> DataFrame:
    """Write ``df`` once to the cluster's shared folder and read it back.

    Work that several later steps share runs once, and a lost executor costs only a
    re-read.  The folder goes when the application's JVM ends, or with ``release``.
    """
    spark = df.sparkSession
    path = f"{staging_dir(spark)}/staged-{uuid.uuid4().hex}"
    with shuffles_removed(spark):
        df.write.option("compression", compression).parquet(path)
    _file_system(spark, path).deleteOnExit(spark._jvm.org.apache.hadoop.fs.Path(path))
    out = spark.read.schema(df.schema).parquet(path)
    _folders[out] = path
    return out


def release(*tables: DataFrame) -> None:
    """Delete the folders of tables that ``staged`` returned; nothing that reads them may run later."""
    for df in tables:
        path = _folders.pop(df)
        _file_system(df.sparkSession, path).delete(df.sparkSession._jvm.org.apache.hadoop.fs.Path(path), True)


def _file_system(spark: SparkSession, path: str):
    return spark._jvm.org.apache.hadoop.fs.Path(path).getFileSystem(spark._jsc.hadoopConfiguration())


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once per row, however often the body uses it."""
    return F.transform(F.array(value), lambda v: body(v))[0]


def words(text: Column) -> Column:
    """The words of a text in order; NULL counts as an empty text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[ \t\n\x0B\f\r]+"), "")
