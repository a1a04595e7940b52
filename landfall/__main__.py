"""Command line: run one job over a tables folder and write its result as Parquet.

    python -m landfall <job> <tables_dir> <output_dir>
    python -m landfall ingest_cycle <tables_dir> <versions_root>

The session comes from the environment (spark-submit, a cluster's defaults, or local).
"""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession

from landfall import jobs

NOT_JOBS = {"ledger", "configure", "read_table", "read_or_create", "table_path", "run_cycle", "shared_dir"}


def job_names() -> list[str]:
    return sorted(
        name for name, value in vars(jobs).items()
        if callable(value) and not name.startswith("_") and not name[0].isupper() and name not in NOT_JOBS
        and getattr(value, "__module__", "") == jobs.__name__
    )


def main(argv: list[str]) -> int:
    if len(argv) != 3 or argv[0] not in job_names():
        print(__doc__)
        print("jobs: " + ", ".join(job_names()))
        return 2
    name, tables_dir, out = argv
    spark = SparkSession.builder.appName(f"landfall-{name}").getOrCreate()
    if name == "ingest_cycle":
        jobs.ingest_cycle(spark, tables_dir, out)
    else:
        getattr(jobs, name)(spark, tables_dir).write.mode("errorifexists").parquet(out)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
