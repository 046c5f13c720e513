"""Continuously maintained aggregates over the trace streams.

Each stream reads a table folder with Structured Streaming, drops repeated
rows with exactly-once state, aggregates in update mode, and hands every
micro-batch of changed keys to ``foreachBatch``. The sink writes each batch to
its own ``epoch=<id>/attempt=<id>`` folder, and readers take one committed
attempt per epoch, so a batch replayed after a failure is never counted twice
and nothing is deleted; readers take the newest value of every key. No watermark is used: a row arriving late, after
later windows were seen, still updates its own window, and nothing is dropped.

De-duplication state grows with the distinct rows seen, but each micro-batch
costs only point lookups for its own rows, however long the history. On a
cluster, use the RocksDB state store provider (with changelog checkpointing)
so that state lives on executors' local disks and only changes are uploaded
to the checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracewright.functions.columns import cpu_seconds
from tracewright.schemas import EVICT, MICROS_PER_HOUR, TASK_KEY, schema
from tracewright.sources.attempts import read_committed, write_attempt

TEN_MINUTES = 600_000_000


def read_stream(spark: SparkSession, path: str, table: str, max_files: int | None = None) -> DataFrame:
    """A streaming read of a Parquet table folder (or glob) with the catalog schema."""
    reader = spark.readStream.schema(schema(table))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def machine_cpu_windows(usage: DataFrame) -> DataFrame:
    """CPU-seconds and rows per (machine, hour of start time) over distinct usage rows."""
    hour = F.floor(F.col("start_time") / F.lit(MICROS_PER_HOUR)).cast("bigint")
    return (
        usage.dropDuplicates()
        .groupBy("machine_id", hour.alias("hour"))
        .agg(F.sum(cpu_seconds()).alias("cpu_seconds"), F.count(F.lit(1)).alias("n_rows"))
    )


def eviction_counts(task_events: DataFrame) -> DataFrame:
    """Distinct evictions (task, time) per (machine, ten-minute window)."""
    window = F.floor(F.col("time") / F.lit(TEN_MINUTES)).cast("bigint")
    ev = task_events.where((F.col("event_type") == EVICT) & F.col("machine_id").isNotNull()).select(
        "machine_id", window.alias("window"), *TASK_KEY, "time"
    )
    return ev.dropDuplicates().groupBy("machine_id", "window").agg(F.count(F.lit(1)).alias("n_evictions"))


def job_state(job_events: DataFrame) -> DataFrame:
    """Latest state of every job: time and type of its last row, last known class, distinct rows.

    Rows order by (time, event_type); the choices are ``max_by`` aggregates, so
    a late row with an earlier time never overrides a later state.
    """
    order = F.struct("time", "event_type")
    class_order = F.when(F.col("scheduling_class").isNotNull(), F.struct("time", "event_type", "scheduling_class"))
    return (
        job_events.dropDuplicates()
        .groupBy("job_id")
        .agg(
            F.max_by(F.struct(F.col("time").alias("t"), F.col("event_type").alias("e")), order).alias("_last"),
            F.max_by("scheduling_class", class_order).alias("scheduling_class"),
            F.count(F.lit(1)).alias("n_events"),
        )
        .select(
            "job_id",
            F.col("_last.t").alias("state_time"),
            F.col("_last.e").alias("event_type"),
            "scheduling_class",
            "n_events",
        )
    )


def epoch_sink(out_dir: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` sink writing each micro-batch of changed keys to its own epoch attempt folder."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        write_attempt(batch, out_dir, epoch_id)

    return write


def latest_by_key(spark: SparkSession, out_dir: str, keys: list[str]) -> DataFrame | None:
    """The newest written value of every key across the committed epochs of a sink."""
    changes = read_committed(spark, out_dir)
    if changes is None:
        return None
    w = Window.partitionBy(*keys).orderBy(F.col("epoch").desc())
    newest = changes.select("*", F.row_number().over(w).alias("_n")).where(F.col("_n") == 1)
    return newest.drop("_n", "epoch")


def run_to_table(
    aggregated: DataFrame, out_dir: str, checkpoint: str, trigger_once: bool = True
):
    """Start the update-mode query into the epoch sink; with ``trigger_once`` it processes what is there and stops."""
    writer = (
        aggregated.writeStream.outputMode("update")
        .foreachBatch(epoch_sink(out_dir))
        .option("checkpointLocation", checkpoint)
    )
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


STREAMS: dict[str, tuple[str, Callable[[DataFrame], DataFrame], list[str]]] = {
    "stream_machine_cpu_windows": ("task_usage", machine_cpu_windows, ["machine_id", "hour"]),
    "stream_eviction_counts": ("task_events", eviction_counts, ["machine_id", "window"]),
    "stream_job_state": ("job_events", job_state, ["job_id"]),
}


def run_stream(
    spark: SparkSession, name: str, source_path: str, out_dir: str, checkpoint: str, max_files: int | None = None
) -> DataFrame:
    """Run one named stream over what is available at ``source_path`` and return its current result."""
    table, build, keys = STREAMS[name]
    aggregated = build(read_stream(spark, source_path, table, max_files))
    run_to_table(aggregated, out_dir, checkpoint).awaitTermination()
    latest = latest_by_key(spark, out_dir, keys)
    if latest is None:
        return spark.createDataFrame([], aggregated.schema)
    return latest


STREAM_MACHINE_CPU_WINDOWS_SQL = """
SELECT machine_id, floor(start_time / 3600000000)::BIGINT AS hour,
       sum(coalesce(cpu_rate, 0) * (end_time - start_time) / 1e6) AS cpu_seconds, count(*) AS n_rows
FROM (SELECT DISTINCT * FROM task_usage) GROUP BY ALL
"""

STREAM_EVICTION_COUNTS_SQL = """
SELECT machine_id, floor(time / 600000000)::BIGINT AS window, count(DISTINCT (job_id, task_index, time)) AS n_evictions
FROM task_events WHERE event_type = 2 AND machine_id IS NOT NULL GROUP BY ALL
"""

STREAM_JOB_STATE_SQL = """
SELECT job_id, max(time) AS state_time, arg_max(event_type, (time, event_type)) AS event_type,
       arg_max(scheduling_class, (time, event_type, scheduling_class)) AS scheduling_class, count(*) AS n_events
FROM (SELECT DISTINCT * FROM job_events) GROUP BY job_id
"""
