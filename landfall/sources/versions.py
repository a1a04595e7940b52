"""A versioned table store on plain files.

Layout under a root folder::

    <table>/version=<N>/part-*.parquet    one complete copy of the table per version
    _commits/version=<N>/part-*.json      the commit record, written after all tables of N

A version is current only once its commit record exists, so a reader never sees a
half-written version.  Every version goes to a new folder and never over the one a
plan is reading.  Writing an already committed version is skipped: a run replayed with
the same input would produce the same tables.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class VersionedStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table_path(self, table: str, version: int) -> str:
        return f"{self.root}/{table}/version={version}"

    def _commits(self) -> DataFrame | None:
        try:
            return self.spark.read.schema("tables string, committed_at string, metrics string, version long").json(
                f"{self.root}/_commits"
            )
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err):
                return None
            raise

    def committed_versions(self) -> list[int]:
        commits = self._commits()
        if commits is None:
            return []
        return sorted(r["version"] for r in commits.select("version").distinct().collect())

    def current_version(self) -> int | None:
        versions = self.committed_versions()
        return versions[-1] if versions else None

    def is_committed(self, version: int) -> bool:
        return version in self.committed_versions()

    def commit_log(self) -> DataFrame | None:
        """One row per committed version: its tables, commit time and run metrics."""
        return self._commits()

    def read(self, table: str, version: int | None = None) -> DataFrame:
        """A table as of a committed version (the current one by default)."""
        version = self.current_version() if version is None else version
        if version is None:
            raise LookupError(f"no committed version under {self.root}")
        return self.spark.read.parquet(self.table_path(table, version))

    def read_all(self, table: str) -> DataFrame:
        """The rows of every committed version of a table, with the column ``version``."""
        versions = self.committed_versions()
        if not versions:
            raise LookupError(f"no committed version under {self.root}")
        paths = [self.table_path(table, v) for v in versions]
        return self.spark.read.option("basePath", f"{self.root}/{table}").parquet(*paths)

    def write(self, version: int, tables: dict[str, DataFrame],
              metrics: Callable[[], dict[str, int]] | None = None) -> bool:
        """Write all tables of a version, then its commit record.  Returns False when already committed.

        ``metrics`` is called after the tables are written (so it can report what the
        writes observed); its result is stored in the commit record as JSON.
        """
        if self.is_committed(version):
            return False
        for name, df in tables.items():
            df.write.mode("overwrite").parquet(self.table_path(name, version))
        totals = json.dumps(metrics() if metrics else {})
        record = self.spark.range(1, numPartitions=1).select(
            F.lit(",".join(sorted(tables))).alias("tables"), F.lit(datetime.now(timezone.utc).isoformat()).alias("committed_at"),
            F.lit(totals).alias("metrics"),
        )
        record.write.mode("overwrite").json(f"{self.root}/_commits/version={version}")
        return True
