"""Catalog of the six cluster-trace tables and the codes the analyses rely on.

Every table is an event log or an interval time series, so no table has a
unique key. A task is the pair (job_id, task_index). Times are 64-bit
microseconds since the trace start; 0 means "before the trace" and
``END_OF_TRACE`` means "after it". Resources are doubles normalised to the
largest machine.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# Time value that stands for "after the end of the trace".
END_OF_TRACE = 9223372036854775807

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000

# Machine event codes.
MACHINE_ADD = 0
MACHINE_REMOVE = 1
MACHINE_UPDATE = 2

# Job and task event codes.
SUBMIT = 0
SCHEDULE = 1
EVICT = 2
FAIL = 3
FINISH = 4
KILL = 5
LOST = 6
UPDATE_PENDING = 7
UPDATE_RUNNING = 8

# Event codes that end a run of a task or job: evict, fail, finish, kill, lost.
TERMINAL_EVENTS = (EVICT, FAIL, FINISH, KILL, LOST)

TASK_KEY = ["job_id", "task_index"]

_TYPES = {"int": LongType(), "str": StringType(), "float": DoubleType(), "bool": BooleanType()}


def _struct(fields: list[tuple[str, str]]) -> StructType:
    return StructType([StructField(name, _TYPES[kind], True) for name, kind in fields])


# Field order is the order of the headerless CSV shards of the trace.
JOB_EVENTS_FIELDS = [
    ("time", "int"),
    ("missing_info", "int"),
    ("job_id", "int"),
    ("event_type", "int"),
    ("user", "str"),
    ("scheduling_class", "int"),
    ("job_name", "str"),
    ("logical_job_name", "str"),
]

TASK_EVENTS_FIELDS = [
    ("time", "int"),
    ("missing_info", "int"),
    ("job_id", "int"),
    ("task_index", "int"),
    ("machine_id", "int"),
    ("event_type", "int"),
    ("user", "str"),
    ("scheduling_class", "int"),
    ("priority", "int"),
    ("cpu_request", "float"),
    ("memory_request", "float"),
    ("disk_space_request", "float"),
    ("different_machines_restriction", "bool"),
]

MACHINE_EVENTS_FIELDS = [
    ("time", "int"),
    ("machine_id", "int"),
    ("event_type", "int"),
    ("platform_id", "str"),
    ("cpus", "float"),
    ("memory", "float"),
]

MACHINE_ATTRIBUTES_FIELDS = [
    ("time", "int"),
    ("machine_id", "int"),
    ("attribute_name", "str"),
    ("attribute_value", "str"),
    ("attribute_deleted", "bool"),
]

TASK_CONSTRAINTS_FIELDS = [
    ("time", "int"),
    ("job_id", "int"),
    ("task_index", "int"),
    ("comparison_operator", "int"),
    ("attribute_name", "str"),
    ("attribute_value", "str"),
]

TASK_USAGE_FIELDS = [
    ("start_time", "int"),
    ("end_time", "int"),
    ("job_id", "int"),
    ("task_index", "int"),
    ("machine_id", "int"),
    ("cpu_rate", "float"),
    ("canonical_memory_usage", "float"),
    ("assigned_memory_usage", "float"),
    ("unmapped_page_cache", "float"),
    ("total_page_cache", "float"),
    ("maximum_memory_usage", "float"),
    ("disk_io_time", "float"),
    ("local_disk_space_usage", "float"),
    ("maximum_cpu_rate", "float"),
    ("maximum_disk_io_time", "float"),
    ("cycles_per_instruction", "float"),
    ("memory_accesses_per_instruction", "float"),
    ("sample_portion", "float"),
    ("aggregation_type", "bool"),
    ("sampled_cpu_usage", "float"),
]

TRACE_LINES_FIELDS = [
    ("landed_at", "int"),
    ("source", "str"),
    ("shard", "str"),
    ("line_number", "int"),
    ("line", "str"),
]

FIELDS = {
    "job_events": JOB_EVENTS_FIELDS,
    "task_events": TASK_EVENTS_FIELDS,
    "machine_events": MACHINE_EVENTS_FIELDS,
    "machine_attributes": MACHINE_ATTRIBUTES_FIELDS,
    "task_constraints": TASK_CONSTRAINTS_FIELDS,
    "task_usage": TASK_USAGE_FIELDS,
}

# The six trace tables, in catalog order.
TRACE_TABLES = list(FIELDS)

SCHEMAS = {name: _struct(fields) for name, fields in FIELDS.items()}
SCHEMAS["trace_lines"] = _struct(TRACE_LINES_FIELDS)

# Fields the catalog marks mandatory: never NULL in a well-formed row.
REQUIRED = {
    "job_events": ["time", "job_id", "event_type"],
    "task_events": ["time", "job_id", "task_index", "event_type", "priority"],
    "machine_events": ["time", "machine_id", "event_type"],
    "machine_attributes": ["time", "machine_id", "attribute_name", "attribute_deleted"],
    "task_constraints": ["time", "job_id", "task_index", "comparison_operator", "attribute_name"],
    "task_usage": ["start_time", "end_time", "job_id", "task_index", "machine_id"],
}

# The 14 double-valued measures of a usage window.
USAGE_MEASURES = [name for name, kind in TASK_USAGE_FIELDS if kind == "float"]


def schema(name: str) -> StructType:
    """Catalog schema of a table, by exact name."""
    if name not in SCHEMAS:
        raise KeyError(f"unknown trace table {name!r}; known: {sorted(SCHEMAS)}")
    return SCHEMAS[name]
