"""Micro-batch outputs written once per attempt, so a replayed batch never deletes or doubles anything.

A stream's batch ``e`` writes to ``<root>/epoch=e/attempt=a<id>``, a folder of
its own that no other attempt touches. Spark's committer writes ``_SUCCESS``
when the attempt's write is complete; readers take one committed attempt per
epoch (a replay writes the same rows, so any committed one will do) and
ignore attempts that died half way.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tracewright.sources.paths import hadoop_path


def write_attempt(df: DataFrame, root: str, epoch_id: int, partition_by: list[str] | None = None) -> str:
    """Write one attempt of batch ``epoch_id`` under ``root``, optionally partitioned by columns."""
    path = f"{root.rstrip('/')}/epoch={epoch_id:012d}/attempt=a{uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def committed_attempts(spark: SparkSession, root: str) -> list[str]:
    """One committed attempt folder per epoch under ``root``, found with a single glob."""
    p, fs = hadoop_path(spark, f"{root.rstrip('/')}/epoch=*/attempt=*/_SUCCESS")
    statuses = fs.globStatus(p) or []
    chosen: dict[str, str] = {}
    for status in statuses:
        attempt = status.getPath().getParent()
        epoch = attempt.getParent().getName()
        path = str(attempt.toString())
        if epoch not in chosen or path > chosen[epoch]:
            chosen[epoch] = path
    return [chosen[e] for e in sorted(chosen)]


def read_committed(spark: SparkSession, root: str) -> DataFrame | None:
    """All committed batch outputs under ``root`` with an ``epoch`` column, or None when there are none."""
    paths = committed_attempts(spark, root)
    if not paths:
        return None
    return spark.read.option("basePath", root.rstrip("/")).parquet(*paths).drop("attempt")
