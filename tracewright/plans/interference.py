"""Tasks that slow each other down on a shared machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracewright.functions.columns import ROUNDING
from tracewright.schemas import MICROS_PER_SECOND, TASK_KEY
from tracewright.sources.tables import reliable_checkpoint

#: Width of the stretches of time in which overlapping windows are looked for; usage windows are five minutes long as a rule.
STRETCH = 300 * MICROS_PER_SECOND
#: Parts into which the windows of one job are dealt for the comparison with the job's mean.
PARTS = 16

WHERE_AND_WHEN = ["job_id", "machine_id", "start_time", "end_time"]


def _stretches(df: DataFrame) -> DataFrame:
    """One row for each stretch of time that a window touches."""
    first, last = (F.floor(c / F.lit(STRETCH)).cast("bigint") for c in (F.col("start_time"), F.col("end_time") - 1))
    return df.withColumn("stretch", F.explode(F.sequence(first, last)))


def cpi_interference_suspects(task_usage: DataFrame, deviations: float = 2.0) -> DataFrame:
    """Windows in which a task needed unusually many cycles per instruction for its job, with the busiest neighbour.

    Slow windows and those of all tasks meet per machine and stretch of five minutes,
    so a busy machine is spread over many tasks. An overlap that spans several stretches
    counts in the one where it begins. A large job's windows are dealt into parts, each
    with its own copy of the job's mean.
    """
    rows = task_usage.distinct().where(F.col("end_time") > F.col("start_time"))
    rows = reliable_checkpoint(rows.select(*TASK_KEY, "machine_id", "start_time", "end_time", F.col("cycles_per_instruction").alias("cpi"), F.coalesce("cpu_rate", F.lit(0.0)).alias("rate")), "usage_windows")

    jobs = rows.where(F.col("cpi").isNotNull()).groupBy("job_id").agg(F.avg("cpi").alias("m"), F.stddev_pop("cpi").alias("s")).where(F.col("s") > ROUNDING * F.abs("m"))
    parts = jobs.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    slow = (
        rows.where(F.col("cpi").isNotNull())
        .withColumn("part", F.pmod(F.hash("task_index", "start_time"), F.lit(PARTS)))
        .join(parts, ["job_id", "part"])
        .where(F.col("cpi") > F.col("m") + F.lit(deviations) * F.col("s"))
        .select(*TASK_KEY, "machine_id", "start_time", "end_time", "cpi", F.col("m").alias("job_mean_cpi"))
    )
    slow = reliable_checkpoint(slow, "slow_windows")

    ours = _stretches(slow.select(*WHERE_AND_WHEN).distinct())
    theirs = _stretches(rows.groupBy(*TASK_KEY, "machine_id", "start_time", "end_time").agg(F.sum("rate").alias("rate"))).select(
        "machine_id", "stretch", F.col("job_id").alias("suspect_job_id"), F.col("task_index").alias("suspect_task_index"), F.col("start_time").alias("_from"), F.col("end_time").alias("_to"), "rate"
    )
    begin, end = F.greatest("start_time", "_from"), F.least("end_time", "_to")
    overlaps = ours.join(theirs, ["machine_id", "stretch"]).where(
        (F.col("suspect_job_id") != F.col("job_id")) & (begin < end) & (F.floor(begin / F.lit(STRETCH)) == F.col("stretch"))
    )
    neighbours = overlaps.groupBy(*WHERE_AND_WHEN, "suspect_job_id", "suspect_task_index").agg(
        F.sum(F.col("rate") * (end - begin) / F.lit(float(MICROS_PER_SECOND))).alias("suspect_cpu_seconds")
    )
    most = F.min_by(F.struct("suspect_job_id", "suspect_task_index", "suspect_cpu_seconds"), F.struct(-F.col("suspect_cpu_seconds"), F.col("suspect_job_id"), F.col("suspect_task_index")))
    suspects = neighbours.groupBy(*WHERE_AND_WHEN).agg(most.alias("suspect"))
    return slow.join(suspects, WHERE_AND_WHEN, "left").select(
        *TASK_KEY, "machine_id", "start_time", "end_time", "cpi", "job_mean_cpi", "suspect.suspect_job_id", "suspect.suspect_task_index", "suspect.suspect_cpu_seconds"
    )


CPI_INTERFERENCE_SUSPECTS_SQL = """
WITH u AS (SELECT row_number() OVER () AS id, * FROM (SELECT DISTINCT * FROM task_usage WHERE end_time > start_time)),
j AS (SELECT job_id, avg(cycles_per_instruction) AS m, stddev_pop(cycles_per_instruction) AS s FROM u GROUP BY job_id),
slow AS (SELECT u.*, m FROM u JOIN j USING (job_id) WHERE s > 1e-12 * abs(m) AND cycles_per_instruction > m + 2 * s),
n AS (SELECT slow.id, o.job_id, o.task_index,
             sum(coalesce(o.cpu_rate, 0) * (least(o.end_time, slow.end_time) - greatest(o.start_time, slow.start_time)) / 1e6) AS secs
      FROM slow JOIN u o ON o.machine_id = slow.machine_id AND o.job_id <> slow.job_id
           AND o.start_time < slow.end_time AND o.end_time > slow.start_time GROUP BY ALL),
top AS (SELECT * FROM n QUALIFY row_number() OVER (PARTITION BY id ORDER BY secs DESC, job_id, task_index) = 1)
SELECT slow.job_id, slow.task_index, slow.machine_id, slow.start_time, slow.end_time, cycles_per_instruction AS cpi, m AS job_mean_cpi,
       top.job_id AS suspect_job_id, top.task_index AS suspect_task_index, secs AS suspect_cpu_seconds
FROM slow LEFT JOIN top USING (id)
"""
