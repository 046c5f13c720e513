"""A hand-sized trace, small enough to check on paper, expanded to the full catalog width."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracewright.schemas import SCHEMAS

# time, machine_id, event_type, platform_id, cpus, memory
MACHINE_EVENTS = [
    (0, 1, 0, "p", 0.5, 0.5),
    (0, 2, 0, "p", 1.0, 1.0),
    (0, 3, 0, "p", None, None),
    (10, 3, 2, "p", 0.5, 0.25),
    (20, 1, 1, "p", 0.5, 0.5),
    (50, 1, 0, "p", 0.5, 0.5),
    (100, 2, 1, "p", 1.0, 1.0),
]

# time, job_id, event_type, scheduling_class
JOB_EVENTS = [(0, 10, 0, 0), (1, 10, 1, 0), (0, 20, 0, 1), (0, 30, 0, None)]

# time, job_id, task_index, machine_id, event_type, scheduling_class, priority, cpu, memory, disk
TASK_EVENTS = [
    (0, 10, 0, None, 0, 0, 0, 0.25, 0.5, 0.125),
    (1, 10, 0, 1, 2, 0, 0, 0.25, 0.5, 0.125),
    (2, 10, 0, 1, 2, 1, 0, 0.25, 0.5, 0.125),
    (1, 10, 1, 2, 1, 0, 0, 0.5, 0.25, 0.125),
    (1, 20, 0, 2, 2, 1, 0, 0.75, 0.125, 0.125),
    (0, 30, 0, None, 0, None, 0, None, None, 0.125),
]

# start, end, job_id, task_index, machine_id, cpu_rate, canonical, assigned, local_disk
TASK_USAGE = [
    (0, 300, 10, 0, 1, 1.0, 0.5, 0.5, 0.25),
    (300, 400, 10, 0, 1, 0.75, 0.5, 0.5, 0.25),
    (0, 100, 10, 1, 2, 0.5, 0.125, 0.25, 0.5),
    (0, 300, 20, 0, 2, 0.5, 0.75, 0.125, 0.125),
    (0, 50, 30, 0, 3, 0.25, 0.25, 0.5, 0.0),
]


def _frame(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    schema = SCHEMAS[name]
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


def machine_events(spark: SparkSession) -> DataFrame:
    keys = ["time", "machine_id", "event_type", "platform_id", "cpus", "memory"]
    return _frame(spark, "machine_events", [dict(zip(keys, r)) for r in MACHINE_EVENTS])


def job_events(spark: SparkSession) -> DataFrame:
    keys = ["time", "job_id", "event_type", "scheduling_class"]
    return _frame(spark, "job_events", [dict(zip(keys, r)) for r in JOB_EVENTS])


def task_events(spark: SparkSession) -> DataFrame:
    keys = ["time", "job_id", "task_index", "machine_id", "event_type", "scheduling_class", "priority",
            "cpu_request", "memory_request", "disk_space_request"]
    return _frame(spark, "task_events", [dict(zip(keys, r)) for r in TASK_EVENTS])


def task_usage(spark: SparkSession) -> DataFrame:
    keys = ["start_time", "end_time", "job_id", "task_index", "machine_id", "cpu_rate",
            "canonical_memory_usage", "assigned_memory_usage", "local_disk_space_usage"]
    return _frame(spark, "task_usage", [dict(zip(keys, r)) for r in TASK_USAGE])
