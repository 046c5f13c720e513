"""Sketch-based summaries of usage: per-machine quantiles, daily distinct tasks, heavy jobs.

Each uses a mergeable sketch (or an exact partial aggregate where that is as
cheap), so the work is combined map-side and no group is ever gathered whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracewright.schemas import MICROS_PER_DAY, TASK_KEY

# Accuracy of the quantile sketch: rank error about n / accuracy, ten times inside a 1% bound.
QUANTILE_ACCURACY = 1_000


def approx_cpu_rate_quantiles(task_usage: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of CPU rate per machine, with exact value counts.

    ``percentile_approx`` keeps a bounded-size sketch per machine and merges
    sketches across partitions; every estimate is one of the machine's values.
    """
    qs = F.percentile_approx("cpu_rate", [0.5, 0.9, 0.99], accuracy)
    per_machine = task_usage.groupBy("machine_id").agg(
        F.count("cpu_rate").alias("n_values"), qs.alias("q")
    )
    return per_machine.where(F.col("n_values") > 0).select(
        "machine_id",
        "n_values",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def approx_distinct_tasks_daily(task_usage: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per day of start time: exact usage rows and an HyperLogLog++ estimate of distinct tasks."""
    day = F.floor(F.col("start_time") / F.lit(MICROS_PER_DAY)).cast("bigint")
    task = F.xxhash64(*[F.col(c) for c in TASK_KEY])
    return task_usage.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct(task, rsd).alias("approx_tasks"),
    )


def approx_heavy_jobs(task_usage: DataFrame, share: float = 0.01) -> DataFrame:
    """Jobs producing at least ``share`` of all usage rows, with their row counts.

    Counting rows per job is a map-side combined aggregate whose shuffle is
    one row per job and partition, as small as a frequent-items sketch would
    be, so the counts are exact and every reported job truly qualifies. The
    total is a scalar subquery over the same scan.
    """
    total = task_usage.select(F.count(F.lit(1))).scalar()
    per_job = task_usage.groupBy("job_id").agg(F.count(F.lit(1)).alias("est_rows"))
    return per_job.where(F.col("est_rows") >= F.lit(share) * total)
