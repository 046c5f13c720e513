"""How usage relates to requests and to measurement-window length, across tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracewright.operators import tasks as per_task
from tracewright.operators.stats import correlate
from tracewright.schemas import TASK_KEY

_REQUEST_USAGE_PAIRS = {
    "corr_cpu": ("mean_cpu_request", "mean_cpu_rate"),
    "corr_memory": ("mean_memory_request", "mean_assigned_memory"),
    "corr_disk": ("mean_disk_space_request", "mean_local_disk"),
}


def task_mean_requests(task_events: DataFrame) -> DataFrame:
    """Per task: event rows and the mean of each resource request, NULL when none."""
    return per_task.task_mean_requests(task_events)


TASK_MEAN_REQUESTS_SQL = """
SELECT job_id, task_index, count(*) AS n_events, avg(cpu_request) AS mean_cpu_request,
       avg(memory_request) AS mean_memory_request, avg(disk_space_request) AS mean_disk_space_request
FROM task_events GROUP BY job_id, task_index
"""


def task_mean_usage(task_usage: DataFrame) -> DataFrame:
    """Per task: usage rows, mean window length (microseconds) and mean usage measures."""
    return per_task.task_mean_usage(task_usage)


TASK_MEAN_USAGE_SQL = """
SELECT job_id, task_index, count(*) AS n_rows, avg(end_time - start_time) AS mean_duration,
       avg(cpu_rate) AS mean_cpu_rate, avg(canonical_memory_usage) AS mean_canonical_memory,
       avg(assigned_memory_usage) AS mean_assigned_memory, avg(local_disk_space_usage) AS mean_local_disk
FROM task_usage GROUP BY job_id, task_index
"""


def task_request_usage(task_events: DataFrame, task_usage: DataFrame) -> DataFrame:
    """Per task present in both tables: mean requests beside mean usage, NULL means kept."""
    return per_task.task_request_usage(task_events, task_usage)


TASK_REQUEST_USAGE_SQL = f"""
SELECT r.job_id, r.task_index, mean_cpu_request, mean_memory_request, mean_disk_space_request,
       mean_cpu_rate, mean_assigned_memory, mean_local_disk
FROM ({TASK_MEAN_REQUESTS_SQL}) r JOIN ({TASK_MEAN_USAGE_SQL}) u USING (job_id, task_index)
"""


def request_usage_correlation(task_events: DataFrame, task_usage: DataFrame, nulls: str = "zero") -> DataFrame:
    """Pearson r across tasks of mean request against mean usage, for CPU, memory and disk.

    Usage is CPU rate, assigned memory and local disk space. With
    ``nulls="zero"`` a missing mean counts as 0, after averaging.
    """
    return correlate(task_request_usage(task_events, task_usage), _REQUEST_USAGE_PAIRS, nulls=nulls)


def _pearson_sql(x: str, y: str) -> str:
    return f"covar_pop({x}, {y}) / nullif(stddev_pop({x}) * stddev_pop({y}), 0)"


def _zero(c: str) -> str:
    return f"coalesce({c}, 0.0)"


REQUEST_USAGE_CORRELATION_SQL = f"""
SELECT count(*) AS n_tasks,
       {_pearson_sql(_zero('mean_cpu_request'), _zero('mean_cpu_rate'))} AS corr_cpu,
       {_pearson_sql(_zero('mean_memory_request'), _zero('mean_assigned_memory'))} AS corr_memory,
       {_pearson_sql(_zero('mean_disk_space_request'), _zero('mean_local_disk'))} AS corr_disk
FROM ({TASK_REQUEST_USAGE_SQL})
"""


def request_usage_correlation_complete_pairs(task_events: DataFrame, task_usage: DataFrame) -> DataFrame:
    """As ``request_usage_correlation``, but each resource uses only tasks with both means present."""
    return request_usage_correlation(task_events, task_usage, nulls="drop")


def _both(x: str, y: str) -> tuple[str, str]:
    cond = f"{x} IS NOT NULL AND {y} IS NOT NULL"
    return f"CASE WHEN {cond} THEN {x} END", f"CASE WHEN {cond} THEN {y} END"


REQUEST_USAGE_CORRELATION_COMPLETE_PAIRS_SQL = f"""
SELECT count(*) AS n_tasks,
       {_pearson_sql(*_both('mean_cpu_request', 'mean_cpu_rate'))} AS corr_cpu,
       {_pearson_sql(*_both('mean_memory_request', 'mean_assigned_memory'))} AS corr_memory,
       {_pearson_sql(*_both('mean_disk_space_request', 'mean_local_disk'))} AS corr_disk
FROM ({TASK_REQUEST_USAGE_SQL})
"""


def duration_usage_correlation(task_usage: DataFrame, nulls: str = "zero") -> DataFrame:
    """Pearson r across tasks of mean window length against mean CPU rate and mean canonical memory.

    This is the length of a measurement window, not the task's lifetime.
    """
    means = per_task.task_mean_usage(task_usage).select(
        *TASK_KEY, "mean_duration", "mean_cpu_rate", "mean_canonical_memory"
    )
    pairs = {
        "corr_cpu": ("mean_duration", "mean_cpu_rate"),
        "corr_memory": ("mean_duration", "mean_canonical_memory"),
    }
    return correlate(means, pairs, nulls=nulls)


DURATION_USAGE_CORRELATION_SQL = f"""
SELECT count(*) AS n_tasks,
       {_pearson_sql(_zero('mean_duration'), _zero('mean_cpu_rate'))} AS corr_cpu,
       {_pearson_sql(_zero('mean_duration'), _zero('mean_canonical_memory'))} AS corr_memory
FROM ({TASK_MEAN_USAGE_SQL})
"""


def usage_request_ratio_by_class(task_events: DataFrame, task_usage: DataFrame) -> DataFrame:
    """How much of its CPU request a task uses, by first scheduling class.

    Tasks need both means and a positive request; ratio = mean CPU rate / mean
    CPU request. Per class: tasks, mean ratio and the share using more than
    they asked for.
    """
    req = per_task.task_summary(task_events).select(*TASK_KEY, "first_class", "mean_cpu_request")
    use = per_task.task_mean_usage(task_usage).select(*TASK_KEY, "mean_cpu_rate")
    ratio = F.col("mean_cpu_rate") / F.col("mean_cpu_request")
    kept = (
        req.join(use, TASK_KEY, "inner")
        .where(
            F.col("mean_cpu_rate").isNotNull()
            & F.col("mean_cpu_request").isNotNull()
            & (F.col("mean_cpu_request") > 0)
        )
        .select("first_class", ratio.alias("ratio"))
    )
    return kept.groupBy("first_class").agg(
        F.count(F.lit(1)).alias("n_tasks"),
        F.avg("ratio").alias("mean_ratio"),
        F.avg((F.col("ratio") > 1).cast("double")).alias("share_over_request"),
    )


USAGE_REQUEST_RATIO_BY_CLASS_SQL = f"""
WITH c AS (SELECT job_id, task_index,
                  arg_min_null(scheduling_class, (time, event_type, scheduling_class IS NOT NULL,
                                                  coalesce(scheduling_class, 0))) AS first_class,
                  avg(cpu_request) AS mean_cpu_request
           FROM task_events GROUP BY job_id, task_index),
u AS (SELECT job_id, task_index, avg(cpu_rate) AS mean_cpu_rate FROM task_usage GROUP BY job_id, task_index),
r AS (SELECT first_class, mean_cpu_rate / mean_cpu_request AS ratio FROM c JOIN u USING (job_id, task_index)
      WHERE mean_cpu_rate IS NOT NULL AND mean_cpu_request IS NOT NULL AND mean_cpu_request > 0)
SELECT first_class, count(*) AS n_tasks, avg(ratio) AS mean_ratio, avg(CASE WHEN ratio > 1 THEN 1.0 ELSE 0.0 END) AS share_over_request
FROM r GROUP BY first_class
"""
