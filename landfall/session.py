"""Session settings the jobs rely on.

Only runtime SQL settings are touched, so the functions work on a session that a
cluster manager or notebook created.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job needs for correct results (UTC wall clock for landed_at
# arithmetic, JSON objects with a repeated key keep the last value, as a JSON
# decoder does) or for a plan that survives skew (AQE with skew-join splitting).
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A batch of Parquet rows is read as a whole, and a landed page can hold a megabyte.
    "spark.sql.parquet.columnarReaderBatchSize": "64",
    # Record checks make long generated methods; beyond 8000 bytes the JVM would only interpret them.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs depend on to an existing session."""
    for key, value in JOB_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, or None when unset."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()
