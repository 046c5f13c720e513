"""Collapse the task event log and the usage series to one row per task or per job.

The event log is not keyed: a task (job_id, task_index) has many rows, some
repeated. These aggregates are written so that Spark combines them map-side
(partial aggregation) before the shuffle on the task key, and every
"first row" choice is made by a total order, so results do not depend on row
order or partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracewright.functions.columns import first_by, last_by, nulls_first_key
from tracewright.schemas import END_OF_TRACE, EVICT, SCHEDULE, SUBMIT, TASK_KEY, TERMINAL_EVENTS



def _least_nulls_first(c: str) -> Column:
    """The least value of a group with NULL below every value, from plain (hash-aggregatable) aggregates."""
    return F.when(F.count_if(F.col(c).isNull()) == 0, F.min(c))


def task_summary(task_events: DataFrame) -> DataFrame:
    """One row per task with every per-task fact the analyses need.

    Two aggregates, no distinct-aggregate expansion: the first collapses each
    task's rows per instant (time, event_type), which folds repeated rows
    map-side and turns "distinct times of a type" into plain counts; the second
    combines the instants of each task. Sums and counts travel instead of means,
    so repeated rows still weigh in the means. Columns a caller does not select
    are pruned by Catalyst from both aggregates.
    """
    per_instant = task_events.groupBy(*TASK_KEY, "time", "event_type").agg(
        F.count(F.lit(1)).alias("n"),
        _least_nulls_first("scheduling_class").alias("cls"),
        _least_nulls_first("priority").alias("pri"),
        F.sum("cpu_request").alias("s_cpu"),
        F.count("cpu_request").alias("n_cpu"),
        F.sum("memory_request").alias("s_mem"),
        F.count("memory_request").alias("n_mem"),
        F.sum("disk_space_request").alias("s_disk"),
        F.count("disk_space_request").alias("n_disk"),
        F.max("memory_request").alias("max_mem"),
        F.min("user").alias("min_user"),
    )
    et, time = F.col("event_type"), F.col("time")
    return per_instant.groupBy(*TASK_KEY).agg(
        F.sum("n").cast("bigint").alias("n_events"),
        first_by(F.col("cls"), time, et, *nulls_first_key("cls")).alias("first_class"),
        first_by(F.col("pri"), time, et, *nulls_first_key("pri")).alias("priority"),
        F.max(et == EVICT).alias("evicted"),
        F.count_if(et == EVICT).alias("n_evict_events"),
        F.count_if(et == SCHEDULE).alias("n_schedules"),
        F.min(F.when((et == SUBMIT) & (time < F.lit(END_OF_TRACE)), time)).alias("submit_time"),
        F.min(F.when(et == SCHEDULE, time)).alias("first_schedule_time"),
        F.max(F.when(et.isin(*TERMINAL_EVENTS), time)).alias("last_end_time"),
        last_by(et, time, et).alias("final_event_type"),
        F.try_divide(F.sum("s_cpu"), F.sum("n_cpu")).alias("mean_cpu_request"),
        F.try_divide(F.sum("s_mem"), F.sum("n_mem")).alias("mean_memory_request"),
        F.try_divide(F.sum("s_disk"), F.sum("n_disk")).alias("mean_disk_space_request"),
        F.max("max_mem").alias("max_memory_request"),
        F.min("min_user").alias("user"),
    )


def task_class_eviction(task_events: DataFrame) -> DataFrame:
    """Per task: first scheduling class, whether it was ever evicted, distinct eviction times."""
    return task_summary(task_events).select(
        *TASK_KEY, "first_class", F.coalesce("evicted", F.lit(False)).alias("evicted"), "n_evict_events"
    )


def task_mean_requests(task_events: DataFrame) -> DataFrame:
    """Per task: event count and the mean of each resource request, each skipping its NULLs.

    Means need no ordering, so this is a single hash aggregate (one shuffle)
    rather than the two-stage summary.
    """
    return task_events.groupBy(*TASK_KEY).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.avg("cpu_request").alias("mean_cpu_request"),
        F.avg("memory_request").alias("mean_memory_request"),
        F.avg("disk_space_request").alias("mean_disk_space_request"),
    )


def task_mean_usage(task_usage: DataFrame) -> DataFrame:
    """Per task: usage rows, mean window length and the mean of the usage measures."""
    return task_usage.groupBy(*TASK_KEY).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg((F.col("end_time") - F.col("start_time")).cast("double")).alias("mean_duration"),
        F.avg("cpu_rate").alias("mean_cpu_rate"),
        F.avg("canonical_memory_usage").alias("mean_canonical_memory"),
        F.avg("assigned_memory_usage").alias("mean_assigned_memory"),
        F.avg("local_disk_space_usage").alias("mean_local_disk"),
    )


def task_request_usage(task_events: DataFrame, task_usage: DataFrame) -> DataFrame:
    """Per task present in both tables: mean requests beside mean usage, NULL means kept.

    Both sides are already one row per task, so this is a one-to-one
    sort-merge join on the task key; a task missing from either side drops.
    """
    requests = task_mean_requests(task_events).drop("n_events")
    usage = task_mean_usage(task_usage).select(
        *TASK_KEY, "mean_cpu_rate", "mean_assigned_memory", "mean_local_disk"
    )
    return requests.join(usage, TASK_KEY, "inner")


def job_summary(task_events: DataFrame) -> DataFrame:
    """Per job in the task event log: distinct machines, distinct tasks and event rows."""
    return task_events.groupBy("job_id").agg(
        F.count_distinct("machine_id").alias("n_machines"),
        F.count_distinct("task_index").alias("n_tasks"),
        F.count(F.lit(1)).alias("n_events"),
    )
