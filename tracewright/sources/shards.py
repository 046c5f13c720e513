"""Trace tables as headerless CSV shards, plain or gzip, in one folder per table.

Writing and reading go through Spark's CSV source, so a table of any size is
written and read in parallel, one task per shard. Listing goes through the
Hadoop file system of the path, so the same code serves local folders and
object stores.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tracewright.functions.columns import parse_boolean
from tracewright.sources.paths import list_files
from tracewright.schemas import REQUIRED, SCHEMAS, schema


#: Reads unquoted empty fields as NULL and leaves quoted ones empty; no field can hold it.
_NO_VALUE = "\0"

#: Rows of a shard at most, where no number of shards is asked for: some 100 MB of text.
SHARD_ROWS = 1_000_000


def _one_line(name: str) -> Column:
    """A text column, failing on a line break, which would split a row of a shard in two."""
    message = F.lit(f"{name} holds a line break, which a CSV shard cannot keep")
    return F.when(F.col(name).rlike(r"[\r\n]"), F.raise_error(message).cast("string")).otherwise(F.col(name))


def shard_files(spark: SparkSession, root: str, name: str) -> list[str]:
    """The shards of a table: every ``.csv.gz`` plus every ``.csv`` without a gzip twin.

    A plain shard beside its own gzip copy is read once, from the gzip copy.
    Raises FileNotFoundError naming the folder when no shard matches.
    """
    folder = f"{root.rstrip('/')}/{name}"
    gz = list_files(spark, f"{folder}/*.csv.gz")
    plain = list_files(spark, f"{folder}/*.csv")
    twins = {g[: -len(".gz")] for g in gz}
    files = gz + [p for p in plain if p not in twins]
    if not files:
        raise FileNotFoundError(f"no CSV shard matches {folder}/*.csv.gz or {folder}/*.csv")
    return files


def _text_schema(name: str) -> StructType:
    """The catalog schema with booleans read as text, so 0 and 1 can be parsed."""
    return StructType(
        [
            StructField(f.name, StringType() if f.dataType.typeName() == "boolean" else f.dataType, True)
            for f in schema(name).fields
        ]
    )


def read_csv(spark: SparkSession, path: str | list[str], name: str) -> DataFrame:
    """Read headerless CSV files (a path, glob or list; plain or gzip by suffix) as trace table ``name``."""
    raw = spark.read.schema(_text_schema(name)).option("header", "false").option("mode", "PERMISSIVE").option("nullValue", _NO_VALUE).csv(path)
    cols = []
    for f in schema(name).fields:
        c = F.col(f.name)
        cols.append((parse_boolean(c) if f.dataType.typeName() == "boolean" else c).alias(f.name))
    return raw.select(*cols)


def read_shards(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a trace table by exact name from ``<root>/<name>/`` shards, typed by the catalog.

    Integers are 64-bit, floats double, and booleans accept 0, 1, true and
    false; an empty field is NULL. Gzip shards are not splittable, so each is
    one task; plain shards split by ``spark.sql.files.maxPartitionBytes``.
    """
    return read_csv(spark, shard_files(spark, root, name), name)


def write_shards(df: DataFrame, root: str, name: str, n_shards: int | None = None, compression: str | None = None) -> str:
    """Write a table as headerless CSV shards under ``<root>/<name>/``.

    There are ``n_shards`` of them, or by default as many as the table needs for
    none to exceed ``SHARD_ROWS``. A gzip shard is read by one task, so a fixed
    number suits only tables whose size is known.

    Booleans are written as 0 and 1 and NULL as an empty field, as in the
    trace. Returns the folder written.
    """
    folder = f"{root.rstrip('/')}/{name}"
    cols = [
        {"boolean": F.col(f.name).cast("int"), "string": _one_line(f.name)}.get(f.dataType.typeName(), F.col(f.name)).alias(f.name)
        for f in SCHEMAS[name].fields
    ]
    rows = df.select(*cols)
    writer = (rows.repartition(n_shards) if n_shards else rows).write.mode("errorifexists").option("header", "false")
    if not n_shards:
        writer = writer.option("maxRecordsPerFile", SHARD_ROWS)
    writer = writer.option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
    if compression:
        writer = writer.option("compression", compression)
    writer.csv(folder)
    return folder


def table_counts(df: DataFrame, name: str) -> DataFrame:
    """One row for a loaded table: its name, row count and NULLs in its mandatory columns."""
    missing = sum((F.count_if(F.col(c).isNull()) for c in REQUIRED[name]), F.lit(0))
    return df.agg(
        F.lit(name).alias("table_name"),
        F.count(F.lit(1)).alias("n_rows"),
        missing.cast("bigint").alias("n_missing_required"),
    )
