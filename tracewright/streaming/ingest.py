"""Continuous ingestion of landed trace lines into typed tables and a quarantine.

The stream needs no operator state: each micro-batch is de-duplicated on the
line key (shard, line_number), anti-joined against the keys already taken in
earlier batches (stored by a hash bucket of the shard, so only the buckets of
the batch's shards are read), classified, and appended. Every output of batch ``e`` goes
to a fresh ``epoch=e/attempt=<id>`` folder; readers take one committed
attempt per epoch and earlier keys are read only from epochs below ``e``, so
a batch replayed after a failure is neither lost nor counted twice, and no
earlier output is ever deleted. Lines that land days late are simply taken in
the batch that sees them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracewright.schemas import SCHEMAS
from tracewright.sources import lines
from tracewright.sources.attempts import read_committed, write_attempt


# Keys taken so far are partitioned by a hash bucket of their shard, so a batch
# reads back only the buckets of the shards it carries.
SHARD_BUCKETS = 256


def _part(out_dir: str, part: str) -> str:
    return f"{out_dir.rstrip('/')}/{part}"


def _bucket() -> Column:
    return F.pmod(F.xxhash64("shard"), F.lit(SHARD_BUCKETS)).cast("int")


def ingest_batch(out_dir: str) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function of the ingestion stream."""

    def handle(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        deliveries = batch.groupBy("source").agg(F.count(F.lit(1)).alias("n_rows"))
        write_attempt(deliveries, _part(out_dir, "deliveries"), epoch_id)
        fresh = lines.distinct_lines(batch).drop("n_deliveries").withColumn("bucket", _bucket())
        seen = read_committed(spark, _part(out_dir, "seen"))
        if seen is not None:
            buckets = [r.bucket for r in fresh.select("bucket").distinct().collect()]
            earlier = seen.where((F.col("epoch") < epoch_id) & F.col("bucket").isin(buckets))
            fresh = fresh.join(earlier.select("bucket", "shard", "line_number"), ["bucket", "shard", "line_number"], "left_anti")
        classified = lines.classified_lines(
            fresh.select("landed_at", "source", "shard", "line_number", "line")
        ).persist()
        try:
            keys = classified.select("source", "shard", "line_number", _bucket().alias("bucket"))
            write_attempt(keys, _part(out_dir, "seen"), epoch_id, partition_by=["bucket"])
            bad = classified.where(F.col("reason").isNotNull()).select("source", "shard", "line_number", "line", "reason")
            write_attempt(bad, _part(out_dir, "quarantine"), epoch_id)
            for source in lines.LINE_SOURCES:
                values, _, _ = lines.checked_fields(source)
                typed = classified.where((F.col("source") == source) & F.col("reason").isNull()).select(
                    "shard", "line_number", "landed_at", *values
                )
                write_attempt(typed, _part(out_dir, f"typed/{source}"), epoch_id)
        finally:
            classified.unpersist()

    return handle


def start_ingest(spark: SparkSession, source_path: str, out_dir: str, checkpoint: str, max_files: int | None = None):
    """Start the ingestion stream over landed-line Parquet files; it stops when caught up."""
    reader = spark.readStream.schema(SCHEMAS["trace_lines"])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    stream = reader.parquet(source_path)
    return (
        stream.writeStream.foreachBatch(ingest_batch(out_dir))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def typed_table(spark: SparkSession, out_dir: str, source: str) -> DataFrame | None:
    """The typed rows ingested so far for one source, or None before any batch."""
    rows = read_committed(spark, _part(out_dir, f"typed/{source}"))
    return None if rows is None else rows.drop("epoch")


def ingest_tallies(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per source: distinct lines, well-formed, quarantined and redelivered rows, from the stream's tables."""
    seen = read_committed(spark, _part(out_dir, "seen"))
    bad = read_committed(spark, _part(out_dir, "quarantine"))
    rows = read_committed(spark, _part(out_dir, "deliveries"))
    if seen is None or bad is None or rows is None:
        schema = "source string, n_lines bigint, n_valid bigint, n_quarantined bigint, n_redelivered bigint"
        return spark.createDataFrame([], schema)
    seen = seen.groupBy("source").agg(F.count(F.lit(1)).alias("n_lines"))
    bad = bad.groupBy("source").agg(F.count(F.lit(1)).alias("n_quarantined"))
    rows = rows.groupBy("source").agg(F.sum("n_rows").alias("n_rows"))
    return (
        seen.join(bad, "source", "left")
        .join(rows, "source", "left")
        .select(
            "source",
            "n_lines",
            (F.col("n_lines") - F.coalesce("n_quarantined", F.lit(0))).alias("n_valid"),
            F.coalesce("n_quarantined", F.lit(0)).cast("bigint").alias("n_quarantined"),
            (F.col("n_rows") - F.col("n_lines")).cast("bigint").alias("n_redelivered"),
        )
    )


def run_ingest(spark: SparkSession, source_path: str, out_dir: str, checkpoint: str, max_files: int | None = None) -> DataFrame:
    """Ingest what is available at ``source_path`` and return the per-source tallies so far."""
    start_ingest(spark, source_path, out_dir, checkpoint, max_files).awaitTermination()
    return ingest_tallies(spark, out_dir)
