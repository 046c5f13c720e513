"""Load trace tables stored as Parquet under one root folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tracewright.schemas import SCHEMAS
from tracewright.sources.paths import exists
from tracewright.sources.shards import read_shards


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a trace table by exact name and keep the catalog columns in catalog order.

    ``<root>/<name>.parquet`` is read when it exists; otherwise the table's
    headerless CSV shards under ``<root>/<name>/``. From Parquet only the
    columns a plan uses are read: Catalyst prunes the projection and pushes
    filters into the scan.
    """
    schema = SCHEMAS.get(name)
    path = table_path(root, name)
    if schema is not None and name != "trace_lines" and not exists(spark, path):
        return read_shards(spark, root, name)
    df = spark.read.parquet(path)
    if schema is None:
        return df
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def work_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints and written tables: the session's ``spark.checkpoint.dir``.

    Jobs that write intermediate tables or stream checkpoints put them below
    this folder so that every executor, and a restarted job, sees them.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if conf:
        return conf.rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; set it to a folder shared by the cluster "
        "before running jobs that write intermediate tables"
    )


def reliable_checkpoint(df: DataFrame, name: str = "intermediate", compression: str = "snappy") -> DataFrame:
    """Write ``df`` as a Parquet table in the shared work folder and read it back.

    Used where one intermediate result feeds several passes (counts, sketches
    and a final plan) or an iterative loop: it is computed once, its lineage
    is cut, it survives lost executors, and later plans scan it as columnar
    files with pushdown. Each call writes a new folder, so nothing is
    overwritten.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark)}/tables/{name}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path, compression=compression)
    return spark.read.parquet(path)
