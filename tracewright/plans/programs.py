"""Recurring programs: who runs them together, and what their earlier runs say about the next request."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracewright.operators.components import connected_components
from tracewright.schemas import MICROS_PER_HOUR, SUBMIT
from tracewright.sources.tables import reliable_checkpoint


def user_program_components(job_events: DataFrame) -> DataFrame:
    """Connected components of the user / logical-job-name graph, labelled by their least user.

    Each user is linked to the least user of every program they run, which
    connects the same users as the programs do, with one edge per row.
    """
    runs = job_events.where("user is not null and logical_job_name is not null").select("user", "logical_job_name").distinct()
    least = runs.groupBy("logical_job_name").agg(F.min("user").alias("b"))
    labels = connected_components(runs.join(least, "logical_job_name").select(F.col("user").alias("a"), "b"))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("n_users"))
    return labels.join(sizes, "component").select(F.col("node").alias("user"), "component", "n_users")


USER_PROGRAM_COMPONENTS_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT user, logical_job_name FROM job_events
                     WHERE user IS NOT NULL AND logical_job_name IS NOT NULL),
uu AS (SELECT DISTINCT a.user AS u, b.user AS v FROM e a JOIN e b USING (logical_job_name)),
reach(u, v) AS (SELECT u, v FROM uu UNION SELECT reach.u, uu.v FROM reach JOIN uu ON reach.v = uu.u),
comp AS (SELECT u AS user, min(v) AS component FROM reach GROUP BY u)
SELECT user, component, count(*) OVER (PARTITION BY component) AS n_users FROM comp
"""


def request_rightsizing(job_events: DataFrame, task_events: DataFrame, task_usage: DataFrame) -> DataFrame:
    """For every run of a recurring program: the peaks of its earlier runs, what it requested and what it needed.

    A program's usage and submissions form one timeline with running maxima. They are
    taken within each hour and then over the hours before it, so a program with much of
    all usage is spread over many tasks. A job's own usage is no history; the few jobs
    that were measured before they were submitted are compared with the others' usage directly.
    """
    programs = job_events.groupBy("job_id").agg(F.min("logical_job_name").alias("logical_job_name"), F.min(F.when(F.col("event_type") == SUBMIT, F.col("time"))).alias("submit_time"))
    programs = programs.where(F.col("logical_job_name").isNotNull())
    peaks = task_usage.groupBy("job_id", F.col("end_time").alias("time")).agg(F.max("cpu_rate").alias("cpu"), F.max("maximum_memory_usage").alias("memory"))
    used = reliable_checkpoint(peaks.join(programs, "job_id"), "program_usage")
    runs = used.groupBy("job_id", "logical_job_name", "submit_time").agg(F.min("time").alias("first_end"), F.max("cpu").alias("peak_cpu"), F.max("memory").alias("peak_memory"))
    runs = reliable_checkpoint(runs, "program_runs")
    submitted = runs.where(F.col("submit_time").isNotNull())

    program, maxima = ["logical_job_name"], ("cpu", "memory")
    line = (
        used.select(*program, "time", *maxima)
        .unionByName(runs.select(*program, F.col("first_end").alias("time"), F.lit(1).alias("jobs")), allowMissingColumns=True)
        .unionByName(submitted.select(*program, F.col("submit_time").alias("time"), "job_id"), allowMissingColumns=True)
        .withColumn("hour", F.floor(F.col("time") / F.lit(MICROS_PER_HOUR)).cast("bigint"))
    )
    within = Window.partitionBy(*program, "hour").orderBy("time", F.col("job_id").isNotNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy(*program).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = line.groupBy(*program, "hour").agg(*[F.max(c).alias(c) for c in maxima], F.sum("jobs").alias("jobs"))
    hours = hours.select(*program, "hour", *[F.max(c).over(before).alias(f"earlier_{c}") for c in maxima], F.sum("jobs").over(before).alias("earlier_jobs"))
    so_far = line.select(*program, "hour", "job_id", *[F.max(c).over(within).alias(c) for c in maxima], F.sum("jobs").over(within).alias("jobs")).where(F.col("job_id").isNotNull())
    history = so_far.join(hours, [*program, "hour"]).select(
        "job_id", *[F.greatest(c, f"earlier_{c}").alias(c) for c in maxima], (F.coalesce("jobs", F.lit(0)) + F.coalesce("earlier_jobs", F.lit(0))).alias("jobs")
    )

    early = submitted.where(F.col("first_end") <= F.col("submit_time")).select("job_id", *program, "submit_time")
    others = used.select(*program, F.col("job_id").alias("_other"), "time", *maxima)
    apart = early.join(others, program).where((F.col("_other") == F.col("job_id")) | (F.col("time") <= F.col("submit_time")))
    of_others = F.col("_other") != F.col("job_id")
    apart = apart.groupBy("job_id").agg(*[F.max(F.when(of_others, F.col(c))).alias(c) for c in maxima], F.count_distinct(F.when(of_others, F.col("_other"))).alias("jobs"))
    history = history.join(early, "job_id", "left_anti").unionByName(apart)

    requested = task_events.groupBy("job_id").agg(F.max("cpu_request").alias("requested_cpu"), F.max("memory_request").alias("requested_memory"))
    return submitted.join(history, "job_id").join(requested, "job_id", "left").select(
        "job_id", "logical_job_name", "submit_time", F.col("jobs").cast("bigint").alias("n_earlier_jobs"),
        F.col("cpu").alias("suggested_cpu"), F.col("memory").alias("suggested_memory"), "requested_cpu", "requested_memory", "peak_cpu", "peak_memory",
    )


REQUEST_RIGHTSIZING_SQL = """
WITH j AS (SELECT job_id, min(logical_job_name) AS name, min(time) FILTER (WHERE event_type = 0) AS submit_time FROM job_events GROUP BY job_id HAVING name IS NOT NULL),
u AS (SELECT name, job_id, end_time, cpu_rate, maximum_memory_usage AS memory FROM task_usage JOIN j USING (job_id)),
own AS (SELECT job_id, max(cpu_rate) AS cpu, max(memory) AS memory FROM u GROUP BY job_id),
r AS (SELECT job_id, max(cpu_request) AS cpu, max(memory_request) AS memory FROM task_events GROUP BY job_id),
h AS (SELECT j.job_id, count(DISTINCT u.job_id) AS n, max(u.cpu_rate) AS cpu, max(u.memory) AS memory
      FROM j JOIN u ON u.name = j.name AND u.job_id <> j.job_id AND u.end_time <= j.submit_time GROUP BY j.job_id)
SELECT job_id, name AS logical_job_name, submit_time, coalesce(h.n, 0) AS n_earlier_jobs, h.cpu AS suggested_cpu, h.memory AS suggested_memory,
       r.cpu AS requested_cpu, r.memory AS requested_memory, own.cpu AS peak_cpu, own.memory AS peak_memory
FROM j JOIN own USING (job_id) LEFT JOIN h USING (job_id) LEFT JOIN r USING (job_id) WHERE submit_time IS NOT NULL
"""
