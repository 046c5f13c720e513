"""A table kept as committed versions in one folder, so a rewrite is never seen half done.

Each write goes to a new ``version=<stamp>`` folder; Spark's output committer
writes ``_SUCCESS`` only when every task has committed. Readers take the
newest committed version, so a job that fails mid-write leaves the previous
version in force, and a rerun simply writes another version.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tracewright.sources.paths import hadoop_path


def committed_versions(spark: SparkSession, table_dir: str) -> list[str]:
    """Committed version folders of a table, oldest first."""
    p, fs = hadoop_path(spark, table_dir)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        path = status.getPath()
        if status.isDirectory() and path.getName().startswith("version="):
            if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")):
                out.append(str(path.toString()))
    return sorted(out)


def write_version(df: DataFrame, table_dir: str, partition_by: str | None = None) -> str:
    """Write ``df`` as a new version of the table and return its folder."""
    stamp = f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    path = f"{table_dir.rstrip('/')}/version={stamp}"
    writer = df.write.mode("errorifexists")
    (writer.partitionBy(partition_by) if partition_by else writer).parquet(path)
    return path


def read_latest(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The newest committed version of the table, or None when there is none."""
    versions = committed_versions(spark, table_dir)
    return spark.read.parquet(versions[-1]) if versions else None


def merge_into(spark: SparkSession, table_dir: str, landed: DataFrame, build: Callable[[DataFrame], DataFrame], combine: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Upsert ``landed`` events into a keyed table and return the new version.

    ``build`` makes table rows of events; ``combine`` makes one row per key of
    the rows of two tables. If that does not depend on order and repetition,
    neither does the table, and a run that failed can simply be repeated.
    """
    current, new = read_latest(spark, table_dir), build(landed)
    return spark.read.parquet(write_version(new if current is None else combine(current.unionByName(new)), table_dir))


def read_newest_parts(spark: SparkSession, table_dir: str, column: str) -> DataFrame | None:
    """For each value of the partition column the rows of the newest committed version that holds it.

    So a version needs to hold only the parts that changed, and all of them come into force at once.
    None when there is no version.
    """
    newest: dict[str, str] = {}
    for version in committed_versions(spark, table_dir):
        p, fs = hadoop_path(spark, version)
        newest |= {part.getPath().getName(): version for part in fs.listStatus(p) if part.getPath().getName().startswith(f"{column}=")}
    if not newest:
        return None
    parts = [f"{version}/{part}" for part, version in newest.items()]
    return spark.read.option("basePath", table_dir.rstrip("/")).parquet(*parts).drop("version")
