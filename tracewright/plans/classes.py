"""Scheduling classes and priorities: how jobs and tasks spread over them, and who gets evicted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracewright.operators.tasks import task_class_eviction, task_summary
from tracewright.schemas import TASK_KEY


def jobs_per_class(job_events: DataFrame) -> DataFrame:
    """Job-event rows and distinct jobs per non-NULL scheduling class.

    A job whose class changed counts in each of its classes.
    """
    return (
        job_events.where(F.col("scheduling_class").isNotNull())
        .groupBy("scheduling_class")
        .agg(F.count(F.lit(1)).alias("n_events"), F.count_distinct("job_id").alias("n_jobs"))
    )


JOBS_PER_CLASS_SQL = """
SELECT scheduling_class, count(*) AS n_events, count(DISTINCT job_id) AS n_jobs
FROM job_events WHERE scheduling_class IS NOT NULL GROUP BY scheduling_class
"""


def tasks_per_class(task_events: DataFrame) -> DataFrame:
    """Distinct tasks having at least one event with each non-NULL scheduling class."""
    return (
        task_events.where(F.col("scheduling_class").isNotNull())
        .groupBy("scheduling_class")
        .agg(F.count_distinct(*TASK_KEY).alias("n_tasks"))
    )


TASKS_PER_CLASS_SQL = """
SELECT scheduling_class, count(*) AS n_tasks
FROM (SELECT DISTINCT job_id, task_index, scheduling_class FROM task_events
      WHERE scheduling_class IS NOT NULL)
GROUP BY scheduling_class
"""


def _rate_by(tasks: DataFrame, key: str, out_key: str | None = None) -> DataFrame:
    out_key = out_key or key
    return (
        tasks.groupBy(F.col(key).alias(out_key))
        .agg(
            F.count(F.lit(1)).alias("n_tasks"),
            F.sum(F.col("evicted").cast("bigint")).alias("n_evicted"),
        )
        .withColumn("eviction_rate", F.col("n_evicted") / F.col("n_tasks"))
    )


def eviction_rate_by_class(task_events: DataFrame) -> DataFrame:
    """Fraction of tasks evicted at least once, by each task's first scheduling class.

    Every task with an event counts, placed or not. The first class comes from
    the task's row lowest by (time, event_type, class) with NULL first, so the
    NULL class is a group of its own.
    """
    tasks = task_summary(task_events).select("first_class", "evicted")
    return _rate_by(tasks, "first_class", "scheduling_class")


# The per-task class is the class of the lowest (time, event_type, class) row, NULL class first.
TASK_FIRST_CLASS_SQL = """
SELECT job_id, task_index,
       arg_min_null(scheduling_class,
               (time, event_type, scheduling_class IS NOT NULL, coalesce(scheduling_class, 0))) AS first_class,
       bool_or(event_type = 2) AS evicted,
       count(DISTINCT CASE WHEN event_type = 2 THEN time END) AS n_evict_events
FROM task_events GROUP BY job_id, task_index
"""

EVICTION_RATE_BY_CLASS_SQL = f"""
SELECT first_class AS scheduling_class, count(*) AS n_tasks,
       sum(CASE WHEN evicted THEN 1 ELSE 0 END)::BIGINT AS n_evicted,
       sum(CASE WHEN evicted THEN 1 ELSE 0 END) / count(*) AS eviction_rate
FROM ({TASK_FIRST_CLASS_SQL}) GROUP BY first_class
"""


def eviction_rate_by_priority(task_events: DataFrame) -> DataFrame:
    """Fraction of tasks evicted at least once, by the priority of each task's first row."""
    tasks = task_summary(task_events).select("priority", "evicted")
    return _rate_by(tasks, "priority")


EVICTION_RATE_BY_PRIORITY_SQL = """
SELECT priority, count(*) AS n_tasks, sum(CASE WHEN evicted THEN 1 ELSE 0 END)::BIGINT AS n_evicted,
       sum(CASE WHEN evicted THEN 1 ELSE 0 END) / count(*) AS eviction_rate
FROM (SELECT job_id, task_index, arg_min_null(priority, (time, event_type, priority)) AS priority,
             bool_or(event_type = 2) AS evicted
      FROM task_events GROUP BY job_id, task_index)
GROUP BY priority
"""


TASK_CLASS_EVICTION_SQL = TASK_FIRST_CLASS_SQL


def class_priority_cube(task_events: DataFrame) -> DataFrame:
    """Tasks and evicted tasks over every combination of first class and priority.

    A CUBE over the per-task table gives the four levels in one aggregate;
    ``grouping_id`` names the level, so a NULL class in the data is told apart
    from a subtotal.
    """
    tasks = task_summary(task_events).select("first_class", "priority", "evicted")
    gid = F.col("_gid")
    level = (
        F.when(gid == 0, F.lit("class_priority"))
        .when(gid == 1, F.lit("class"))
        .when(gid == 2, F.lit("priority"))
        .otherwise(F.lit("total"))
    )
    return (
        tasks.cube("first_class", "priority")
        .agg(
            F.grouping_id("first_class", "priority").alias("_gid"),
            F.count(F.lit(1)).alias("n_tasks"),
            F.sum(F.col("evicted").cast("bigint")).alias("n_evicted"),
        )
        .select(level.alias("level"), "first_class", "priority", "n_tasks", "n_evicted")
    )


CLASS_PRIORITY_CUBE_SQL = f"""
WITH t AS (
  SELECT job_id, task_index,
         arg_min_null(scheduling_class,
                 (time, event_type, scheduling_class IS NOT NULL, coalesce(scheduling_class, 0))) AS first_class,
         arg_min_null(priority, (time, event_type, priority)) AS priority,
         bool_or(event_type = 2) AS evicted
  FROM task_events GROUP BY job_id, task_index)
SELECT CASE grouping(first_class, priority) WHEN 0 THEN 'class_priority' WHEN 1 THEN 'class'
            WHEN 2 THEN 'priority' ELSE 'total' END AS level,
       first_class, priority, count(*) AS n_tasks,
       sum(CASE WHEN evicted THEN 1 ELSE 0 END)::BIGINT AS n_evicted
FROM t GROUP BY CUBE (first_class, priority)
"""


def sample_tasks_by_class(task_events: DataFrame, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """A stratified sample: each task is kept with probability ``fraction``, in every class.

    The draw is a hash of the task key and the seed, so it is the same on a
    rerun, independent of partitioning, and every task of a class has the same
    chance; per-class counts are binomial around ``fraction`` times the class size.
    """
    tasks = task_summary(task_events).select(*TASK_KEY, "first_class")
    bucket = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in TASK_KEY]), F.lit(1 << 30))
    draw = bucket.cast("double") / F.lit(float(1 << 30))
    return tasks.where(draw < F.lit(fraction))
