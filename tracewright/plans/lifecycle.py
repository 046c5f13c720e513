"""Lifecycles of tasks and jobs: submission, placement, end, waits, durations and recurring programs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracewright.functions.columns import last_by
from tracewright.operators.quantiles import lower_median_by
from tracewright.operators.tasks import task_summary
from tracewright.sources.tables import reliable_checkpoint
from tracewright.schemas import EVICT, MICROS_PER_SECOND, SCHEDULE, SUBMIT, TASK_KEY, TERMINAL_EVENTS


def task_lifecycle(task_events: DataFrame) -> DataFrame:
    """Per task: submission, first placement, last end, final state, placements, evictions and wait.

    The submission ignores the "after the trace" time; the wait is defined only
    when both ends exist and the task was submitted inside the trace.
    """
    t = task_summary(task_events)
    wait = F.when(
        F.col("submit_time").isNotNull()
        & F.col("first_schedule_time").isNotNull()
        & (F.col("submit_time") > 0),
        F.col("first_schedule_time") - F.col("submit_time"),
    )
    return t.select(
        *TASK_KEY,
        "submit_time",
        "first_schedule_time",
        "last_end_time",
        "final_event_type",
        "n_schedules",
        F.col("n_evict_events").alias("n_evictions"),
        wait.alias("wait_micros"),
    )


TASK_LIFECYCLE_SQL = """
SELECT job_id, task_index, submit_time, first_schedule_time, last_end_time, final_event_type,
       n_schedules, n_evictions,
       CASE WHEN submit_time IS NOT NULL AND first_schedule_time IS NOT NULL AND submit_time > 0
            THEN first_schedule_time - submit_time END AS wait_micros
FROM (SELECT job_id, task_index,
             min(CASE WHEN event_type = 0 AND time < 9223372036854775807 THEN time END) AS submit_time,
             min(CASE WHEN event_type = 1 THEN time END) AS first_schedule_time,
             max(CASE WHEN event_type BETWEEN 2 AND 6 THEN time END) AS last_end_time,
             arg_max(event_type, (time, event_type)) AS final_event_type,
             count(DISTINCT CASE WHEN event_type = 1 THEN time END) AS n_schedules,
             count(DISTINCT CASE WHEN event_type = 2 THEN time END) AS n_evictions
      FROM task_events GROUP BY job_id, task_index)
"""


def job_outcomes(job_events: DataFrame, task_events: DataFrame) -> DataFrame:
    """Per job: owner, submission, first end, final state, duration and number of tasks.

    Job facts come from one aggregate over the job log; task counts from one
    aggregate over the task log; both are one row per job before they meet in
    a left join, so jobs without task events keep 0 tasks.
    """
    et, time = F.col("event_type"), F.col("time")
    jobs = job_events.groupBy("job_id").agg(
        F.min("user").alias("user"),
        F.min(F.when(et == SUBMIT, time)).alias("submit_time"),
        F.min(F.when(et.isin(*TERMINAL_EVENTS), time)).alias("end_time"),
        last_by(et, time, et).alias("final_event_type"),
    )
    tasks = task_events.groupBy("job_id").agg(F.count_distinct("task_index").alias("n_tasks"))
    duration = F.when(
        F.col("submit_time").isNotNull() & F.col("end_time").isNotNull() & (F.col("submit_time") > 0),
        F.col("end_time") - F.col("submit_time"),
    )
    return jobs.join(tasks, "job_id", "left").select(
        "job_id",
        "user",
        "submit_time",
        "end_time",
        "final_event_type",
        duration.alias("duration_micros"),
        F.coalesce("n_tasks", F.lit(0)).cast("bigint").alias("n_tasks"),
    )


JOB_OUTCOMES_SQL = """
WITH j AS (
  SELECT job_id, min(user) AS user,
         min(CASE WHEN event_type = 0 THEN time END) AS submit_time,
         min(CASE WHEN event_type BETWEEN 2 AND 6 THEN time END) AS end_time,
         arg_max(event_type, (time, event_type)) AS final_event_type
  FROM job_events GROUP BY job_id),
t AS (SELECT job_id, count(DISTINCT task_index) AS n_tasks FROM task_events GROUP BY job_id)
SELECT j.job_id, user, submit_time, end_time, final_event_type,
       CASE WHEN submit_time IS NOT NULL AND end_time IS NOT NULL AND submit_time > 0
            THEN end_time - submit_time END AS duration_micros,
       coalesce(n_tasks, 0) AS n_tasks
FROM j LEFT JOIN t USING (job_id)
"""


def scheduling_delay_by_class(task_events: DataFrame) -> DataFrame:
    """How long tasks wait for their first placement, by first scheduling class.

    The median is the lower median (position ceil(n/2) in ascending order),
    computed exactly by ranking only a sketch-bracketed sliver of each class.
    """
    t = task_summary(task_events)
    wait = F.when(
        F.col("submit_time").isNotNull()
        & F.col("first_schedule_time").isNotNull()
        & (F.col("submit_time") > 0),
        F.col("first_schedule_time") - F.col("submit_time"),
    )
    # One row per waiting task, written once: the summary, the median bracket and its check all read it.
    waits = reliable_checkpoint(
        t.select("first_class", wait.alias("wait")).where(F.col("wait").isNotNull()), "task_waits"
    )
    summary = waits.groupBy("first_class").agg(
        F.count(F.lit(1)).alias("n_tasks"),
        F.avg(F.col("wait") / F.lit(float(MICROS_PER_SECOND))).alias("mean_wait_seconds"),
        F.max("wait").alias("max_wait_micros"),
    )
    median = lower_median_by(waits, "first_class", "wait")
    return summary.join(median, summary["first_class"].eqNullSafe(median["first_class"]), "left").select(
        summary["first_class"],
        "n_tasks",
        "mean_wait_seconds",
        median["median"].cast("bigint").alias("median_wait_micros"),
        "max_wait_micros",
    )


def task_resubmission_chains(task_events: DataFrame) -> DataFrame:
    """Per task, its placements in order, with the machine and how each one ended.

    An event that ends a placement belongs to the latest one that began by then.
    Rows are reduced to one per task, time and event type first, so repeated rows
    and their order change nothing; the windows hold one task's events.
    """
    moments = task_events.where(F.col("event_type").between(1, 6)).groupBy(*TASK_KEY, "time", "event_type").agg(F.min("machine_id").alias("machine_id"))
    begins = F.col("event_type") == 1
    task = Window.partitionBy(*TASK_KEY)
    numbered = moments.withColumn("attempt", F.sum(F.when(begins, 1).otherwise(0)).over(task.orderBy("time"))).where("attempt > 0")
    attempts = numbered.groupBy(*TASK_KEY, "attempt").agg(
        F.max(F.when(begins, F.col("machine_id"))).alias("machine_id"),
        F.max(F.when(begins, F.col("time"))).alias("start_time"),
        F.min(F.when(~begins, F.struct("time", "event_type"))).alias("end"),
    )
    evicted = F.when(F.col("end.event_type") == 2, 1).otherwise(0)
    earlier = task.orderBy("attempt").rowsBetween(Window.unboundedPreceding, -1)
    return attempts.select(
        *TASK_KEY, "attempt", "machine_id", "start_time",
        F.col("end.time").alias("end_time"), F.col("end.event_type").alias("end_event_type"),
        F.coalesce(F.sum(evicted).over(earlier), F.lit(0)).cast("bigint").alias("prior_evictions"),
    )


TASK_RESUBMISSION_CHAINS_SQL = """
WITH a AS (SELECT job_id, task_index, time AS start_time, min(machine_id) AS machine_id,
                  row_number() OVER (PARTITION BY job_id, task_index ORDER BY time) AS attempt,
                  lead(time) OVER (PARTITION BY job_id, task_index ORDER BY time) AS next_start
           FROM task_events WHERE event_type = 1 GROUP BY job_id, task_index, time),
e AS (SELECT a.job_id, a.task_index, attempt, min((t.time, t.event_type)) AS ended
      FROM a JOIN task_events t ON t.job_id = a.job_id AND t.task_index = a.task_index AND t.event_type BETWEEN 2 AND 6
           AND t.time >= start_time AND (next_start IS NULL OR t.time < next_start) GROUP BY ALL)
SELECT job_id, task_index, attempt, machine_id, start_time, ended[1] AS end_time, ended[2] AS end_event_type,
       coalesce(sum((ended[2] = 2)::INT) OVER (PARTITION BY job_id, task_index ORDER BY attempt
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::BIGINT AS prior_evictions
FROM a LEFT JOIN e USING (job_id, task_index, attempt)
"""


SCHEDULING_DELAY_BY_CLASS_SQL = """
WITH t AS (
  SELECT job_id, task_index,
         arg_min_null(scheduling_class,
                      (time, event_type, scheduling_class IS NOT NULL, coalesce(scheduling_class, 0))) AS first_class,
         min(CASE WHEN event_type = 0 AND time < 9223372036854775807 THEN time END) AS submit_time,
         min(CASE WHEN event_type = 1 THEN time END) AS first_schedule_time
  FROM task_events GROUP BY job_id, task_index),
w AS (SELECT first_class, first_schedule_time - submit_time AS wait FROM t
      WHERE submit_time IS NOT NULL AND first_schedule_time IS NOT NULL AND submit_time > 0)
SELECT first_class, count(*) AS n_tasks, avg(wait / 1e6) AS mean_wait_seconds,
       quantile_disc(wait, 0.5)::BIGINT AS median_wait_micros, max(wait) AS max_wait_micros
FROM w GROUP BY first_class
"""


def job_duration_histogram(job_events: DataFrame, task_events: DataFrame) -> DataFrame:
    """Histogram of job durations in powers of two seconds.

    Bucket b holds 2^b <= seconds < 2^(b+1); under one second is bucket -1. The
    bucket is the bit length of the whole seconds minus one, which is exact
    where a floating-point log2 would not be.
    """
    micros = job_outcomes(job_events, task_events).select("duration_micros").where(
        F.col("duration_micros").isNotNull()
    )
    whole_seconds = F.floor(F.col("duration_micros") / F.lit(MICROS_PER_SECOND)).cast("bigint")
    bucket = F.when(F.col("duration_micros") < F.lit(MICROS_PER_SECOND), F.lit(-1)).otherwise(
        F.length(F.bin(whole_seconds)) - 1
    )
    return micros.groupBy(bucket.cast("bigint").alias("bucket")).agg(F.count(F.lit(1)).alias("n_jobs"))


JOB_DURATION_HISTOGRAM_SQL = f"""
SELECT CASE WHEN duration_micros < 1000000 THEN -1
            ELSE length(bin(duration_micros // 1000000)) - 1 END::BIGINT AS bucket,
       count(*) AS n_jobs
FROM ({JOB_OUTCOMES_SQL}) WHERE duration_micros IS NOT NULL GROUP BY 1
"""


def logical_job_reruns(job_events: DataFrame) -> DataFrame:
    """Recurring programs: jobs, users and first and last submission per logical job name."""
    submit = F.when(F.col("event_type") == SUBMIT, F.col("time"))
    return (
        job_events.where(F.col("logical_job_name").isNotNull())
        .groupBy("logical_job_name")
        .agg(
            F.count_distinct("job_id").alias("n_jobs"),
            F.count_distinct("user").alias("n_users"),
            F.min(submit).alias("first_submit"),
            F.max(submit).alias("last_submit"),
        )
    )


LOGICAL_JOB_RERUNS_SQL = """
SELECT logical_job_name, count(DISTINCT job_id) AS n_jobs, count(DISTINCT user) AS n_users,
       min(CASE WHEN event_type = 0 THEN time END) AS first_submit,
       max(CASE WHEN event_type = 0 THEN time END) AS last_submit
FROM job_events WHERE logical_job_name IS NOT NULL GROUP BY logical_job_name
"""


def eviction_reschedule_delay(task_events: DataFrame) -> DataFrame:
    """Per eviction of a placed task: when the task was scheduled again, after how long, and where.

    An eviction is a distinct (task, time) of type-2 rows with a machine; its
    reschedule is the task's first schedule row strictly later in time (ties
    by machine). ``same_machine`` tells whether the task went back to the
    machine that evicted it; both are NULL when it never came back. One window
    per task over its distinct evictions and schedules.
    """
    rows = (
        task_events.where(F.col("event_type").isin(SCHEDULE, EVICT) & F.col("machine_id").isNotNull())
        .select(*TASK_KEY, "time", "event_type", "machine_id")
        .distinct()
    )
    w = Window.partitionBy(*TASK_KEY).orderBy(F.col("time").desc(), F.col("event_type").desc(), F.col("machine_id").desc())
    # Walking backwards in time, the latest schedule seen so far at a strictly later time is the next one.
    later = w.rowsBetween(Window.unboundedPreceding, -1)
    next_schedule = F.min_by(
        F.struct(F.col("time").alias("t"), F.col("machine_id").alias("m")),
        F.when(F.col("event_type") == SCHEDULE, F.struct("time", "machine_id")),
    ).over(later)
    marked = rows.select("*", next_schedule.alias("_next"))
    per_eviction = marked.where(F.col("event_type") == EVICT).groupBy(*TASK_KEY, "time").agg(
        F.min("machine_id").alias("evicted_machine"),
        F.min_by("_next", F.col("machine_id")).alias("_next"),
    )
    back = F.when(F.col("_next.t") > F.col("time"), F.col("_next"))
    out = per_eviction.select(*TASK_KEY, F.col("time").alias("evicted_at"), "evicted_machine", back.alias("_n"))
    return out.select(
        *TASK_KEY,
        "evicted_at",
        "evicted_machine",
        F.col("_n.t").alias("rescheduled_at"),
        (F.col("_n.t") - F.col("evicted_at")).alias("delay_micros"),
        (F.col("_n.m") == F.col("evicted_machine")).alias("same_machine"),
    )


EVICTION_RESCHEDULE_DELAY_SQL = """
WITH e AS (SELECT job_id, task_index, time AS evicted_at, min(machine_id) AS evicted_machine FROM task_events
           WHERE event_type = 2 AND machine_id IS NOT NULL GROUP BY job_id, task_index, time),
s AS (SELECT DISTINCT job_id, task_index, time, machine_id FROM task_events
      WHERE event_type = 1 AND machine_id IS NOT NULL),
n AS (SELECT e.*, (SELECT min({'t': s.time, 'm': s.machine_id}) FROM s
                   WHERE s.job_id = e.job_id AND s.task_index = e.task_index AND s.time > e.evicted_at) AS nx
      FROM e)
SELECT job_id, task_index, evicted_at, evicted_machine, nx.t AS rescheduled_at, nx.t - evicted_at AS delay_micros,
       nx.m = evicted_machine AS same_machine
FROM n
"""
