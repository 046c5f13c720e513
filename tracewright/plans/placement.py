"""Where jobs and tasks ran: machines per job, tasks per job, placements per task, evictions per machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracewright.operators.tasks import job_summary, task_summary
from tracewright.schemas import EVICT, MICROS_PER_DAY, TASK_KEY


def job_machine_counts(task_events: DataFrame) -> DataFrame:
    """Per job: distinct machines (0 if never placed), distinct tasks and event rows."""
    return job_summary(task_events)


JOB_MACHINE_COUNTS_SQL = """
SELECT job_id, count(DISTINCT machine_id) AS n_machines, count(DISTINCT task_index) AS n_tasks,
       count(*) AS n_events
FROM task_events GROUP BY job_id
"""


def machines_per_job(task_events: DataFrame) -> DataFrame:
    """Histogram of jobs by the number of distinct machines their tasks touched, bucket 0 included."""
    per_job = task_events.groupBy("job_id").agg(F.count_distinct("machine_id").alias("n_machines"))
    return (
        per_job.groupBy("n_machines")
        .agg(F.count(F.lit(1)).alias("n_jobs"))
    )


MACHINES_PER_JOB_SQL = """
SELECT n_machines, count(*) AS n_jobs
FROM (SELECT job_id, count(DISTINCT machine_id) AS n_machines FROM task_events GROUP BY job_id)
GROUP BY n_machines
"""


def single_machine_jobs(task_events: DataFrame) -> DataFrame:
    """Jobs whose tasks all ran on exactly one machine, against all jobs with task events."""
    per_job = task_events.groupBy("job_id").agg(F.count_distinct("machine_id").alias("n_machines"))
    return per_job.agg(
        F.count_if(F.col("n_machines") == 1).alias("n_single_machine_jobs"),
        F.count(F.lit(1)).alias("n_jobs"),
    )


SINGLE_MACHINE_JOBS_SQL = """
SELECT count(*) FILTER (WHERE n_machines = 1) AS n_single_machine_jobs, count(*) AS n_jobs
FROM (SELECT job_id, count(DISTINCT machine_id) AS n_machines FROM task_events GROUP BY job_id)
"""


def tasks_per_job_histogram(task_events: DataFrame) -> DataFrame:
    """Histogram of jobs by their number of distinct tasks."""
    per_job = task_events.groupBy("job_id").agg(F.count_distinct("task_index").alias("n_tasks"))
    return per_job.groupBy("n_tasks").agg(F.count(F.lit(1)).alias("n_jobs"))


TASKS_PER_JOB_HISTOGRAM_SQL = """
SELECT n_tasks, count(*) AS n_jobs
FROM (SELECT job_id, count(DISTINCT task_index) AS n_tasks FROM task_events GROUP BY job_id)
GROUP BY n_tasks
"""


def task_attempts(task_events: DataFrame) -> DataFrame:
    """Histogram of tasks by how many distinct times they were scheduled onto a machine."""
    per_task = task_summary(task_events).select("n_schedules")
    return per_task.groupBy("n_schedules").agg(F.count(F.lit(1)).alias("n_tasks"))


TASK_ATTEMPTS_SQL = """
SELECT n_schedules, count(*) AS n_tasks
FROM (SELECT job_id, task_index, count(DISTINCT CASE WHEN event_type = 1 THEN time END) AS n_schedules
      FROM task_events GROUP BY job_id, task_index)
GROUP BY n_schedules
"""


def evictions_per_machine_day(task_events: DataFrame) -> DataFrame:
    """Evictions per machine per day: distinct (task, time) evictions and distinct tasks."""
    ev = task_events.where((F.col("event_type") == EVICT) & F.col("machine_id").isNotNull())
    day = F.floor(F.col("time") / F.lit(MICROS_PER_DAY)).cast("bigint")
    return ev.groupBy("machine_id", day.alias("day")).agg(
        F.count_distinct(*TASK_KEY, "time").alias("n_evictions"),
        F.count_distinct(*TASK_KEY).alias("n_tasks"),
    )


EVICTIONS_PER_MACHINE_DAY_SQL = """
SELECT machine_id, floor(time / 86400000000)::BIGINT AS day,
       count(DISTINCT (job_id, task_index, time)) AS n_evictions,
       count(DISTINCT (job_id, task_index)) AS n_tasks
FROM task_events WHERE event_type = 2 AND machine_id IS NOT NULL GROUP BY ALL
"""
