"""Runnable jobs: each reads the trace tables it needs from a storage root and returns its result.

Every job takes ``(spark, root)``, where ``root`` holds one ``<table>.parquet``
per trace table, and returns a lazy DataFrame; the caller decides whether to
show, count or write it. ``JOBS`` maps each job name to its function and backs
the command line in ``tracewright.cli``.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tracewright.plans import (
    approx,
    attempts,
    backfill,
    capacity,
    classes,
    constraints,
    ingest,
    correlations,
    facts,
    interference,
    learning,
    lifecycle,
    machines,
    placement,
    programs,
    rankings,
    usage,
)
from tracewright.sources.paths import is_dir
from tracewright.sources.tables import read_table, table_path, work_dir
from tracewright.streaming import ingest as stream_ingest
from tracewright.streaming import windows


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def _new_table(spark: SparkSession, name: str) -> str:
    """A folder of its own for a table that a run keeps; a deployment passes a lasting one to the plan function."""
    return f"{work_dir(spark)}/tables/{name}-{uuid.uuid4().hex}"


# Machine capacity.
def cpu_capacity_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Machine-event rows and distinct machines per CPU capacity; NULL capacity is one group."""
    return capacity.cpu_capacity_distribution(_t(spark, root, "machine_events"))


def capacity_lost(spark: SparkSession, root: str) -> DataFrame:
    """Share of CPU capacity that appears in removal events, weighted by events, not time."""
    return capacity.capacity_lost(_t(spark, root, "machine_events"))


def capacity_by_event_type(spark: SparkSession, root: str) -> DataFrame:
    """Rows and summed CPU and memory capacity per machine event type (NULLs skipped, 0 if none)."""
    return capacity.capacity_by_event_type(_t(spark, root, "machine_events"))


# Scheduling classes and priorities.
def jobs_per_class(spark: SparkSession, root: str) -> DataFrame:
    """Job-event rows and distinct jobs per non-NULL scheduling class."""
    return classes.jobs_per_class(_t(spark, root, "job_events"))


def tasks_per_class(spark: SparkSession, root: str) -> DataFrame:
    """Distinct tasks having at least one event with each non-NULL scheduling class."""
    return classes.tasks_per_class(_t(spark, root, "task_events"))


def eviction_rate_by_class(spark: SparkSession, root: str) -> DataFrame:
    """Fraction of tasks evicted at least once, by each task's first scheduling class."""
    return classes.eviction_rate_by_class(_t(spark, root, "task_events"))


def eviction_rate_by_priority(spark: SparkSession, root: str) -> DataFrame:
    """Fraction of tasks evicted at least once, by the priority of each task's first row."""
    return classes.eviction_rate_by_priority(_t(spark, root, "task_events"))


def task_class_eviction(spark: SparkSession, root: str) -> DataFrame:
    """Per task: first scheduling class, whether it was ever evicted, distinct eviction times."""
    return classes.task_class_eviction(_t(spark, root, "task_events"))


def class_priority_cube(spark: SparkSession, root: str) -> DataFrame:
    """Tasks and evicted tasks over every combination of first class and priority."""
    return classes.class_priority_cube(_t(spark, root, "task_events"))


def sample_tasks_by_class(spark: SparkSession, root: str) -> DataFrame:
    """A stratified sample: each task is kept with probability ``fraction``, in every class."""
    return classes.sample_tasks_by_class(_t(spark, root, "task_events"))


# Placement.
def machines_per_job(spark: SparkSession, root: str) -> DataFrame:
    """Histogram of jobs by the number of distinct machines their tasks touched, bucket 0 included."""
    return placement.machines_per_job(_t(spark, root, "task_events"))


def single_machine_jobs(spark: SparkSession, root: str) -> DataFrame:
    """Jobs whose tasks all ran on exactly one machine, against all jobs with task events."""
    return placement.single_machine_jobs(_t(spark, root, "task_events"))


def job_machine_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per job: distinct machines (0 if never placed), distinct tasks and event rows."""
    return placement.job_machine_counts(_t(spark, root, "task_events"))


def tasks_per_job_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Histogram of jobs by their number of distinct tasks."""
    return placement.tasks_per_job_histogram(_t(spark, root, "task_events"))


def task_attempts(spark: SparkSession, root: str) -> DataFrame:
    """Histogram of tasks by how many distinct times they were scheduled onto a machine."""
    return placement.task_attempts(_t(spark, root, "task_events"))


def evictions_per_machine_day(spark: SparkSession, root: str) -> DataFrame:
    """Evictions per machine per day: distinct (task, time) evictions and distinct tasks."""
    return placement.evictions_per_machine_day(_t(spark, root, "task_events"))


# Requests, usage and their correlations.
def task_mean_requests(spark: SparkSession, root: str) -> DataFrame:
    """Per task: event rows and the mean of each resource request, NULL when none."""
    return correlations.task_mean_requests(_t(spark, root, "task_events"))


def task_mean_usage(spark: SparkSession, root: str) -> DataFrame:
    """Per task: usage rows, mean window length (microseconds) and mean usage measures."""
    return correlations.task_mean_usage(_t(spark, root, "task_usage"))


def task_request_usage(spark: SparkSession, root: str) -> DataFrame:
    """Per task present in both tables: mean requests beside mean usage, NULL means kept."""
    return correlations.task_request_usage(_t(spark, root, "task_events"), _t(spark, root, "task_usage"))


def request_usage_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson r across tasks of mean request against mean usage, for CPU, memory and disk."""
    return correlations.request_usage_correlation(
        _t(spark, root, "task_events"), _t(spark, root, "task_usage")
    )


def request_usage_correlation_complete_pairs(spark: SparkSession, root: str) -> DataFrame:
    """As ``request_usage_correlation``, but each resource uses only tasks with both means present."""
    return correlations.request_usage_correlation_complete_pairs(
        _t(spark, root, "task_events"), _t(spark, root, "task_usage")
    )


def duration_usage_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson r across tasks of mean window length against mean CPU rate and mean canonical memory."""
    return correlations.duration_usage_correlation(_t(spark, root, "task_usage"))


def usage_request_ratio_by_class(spark: SparkSession, root: str) -> DataFrame:
    """How much of its CPU request a task uses, by first scheduling class."""
    return correlations.usage_request_ratio_by_class(
        _t(spark, root, "task_events"), _t(spark, root, "task_usage")
    )


# Rankings.
def hot_machine_rate_pairs(spark: SparkSession, root: str) -> DataFrame:
    """The highest (machine, CPU rate) pairs, ranked 1..k; empty when k is 0."""
    return rankings.hot_machine_rate_pairs(_t(spark, root, "task_usage"))


def hot_machine_evicted_tasks(spark: SparkSession, root: str) -> DataFrame:
    """Distinct evicted (job, task, machine) triples on machines that hold a hot CPU-rate pair."""
    return rankings.hot_machine_evicted_tasks(_t(spark, root, "task_events"), _t(spark, root, "task_usage"))


def hot_machine_evictions(spark: SparkSession, root: str) -> DataFrame:
    """The counts behind evictions on heavily loaded machines, in one row."""
    return rankings.hot_machine_evictions(_t(spark, root, "task_events"), _t(spark, root, "task_usage"))


def top_cpu_tasks(spark: SparkSession, root: str) -> DataFrame:
    """The k tasks with the highest mean CPU rate, NULL means last, ties by task key."""
    return rankings.top_cpu_tasks(_t(spark, root, "task_usage"))


def top_memory_tasks(spark: SparkSession, root: str) -> DataFrame:
    """The k tasks with the highest mean canonical memory usage, NULL means last, ties by task key."""
    return rankings.top_memory_tasks(_t(spark, root, "task_usage"))


def top_consumer_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How many tasks are both in the top k by mean CPU rate and the top k by mean canonical memory."""
    return rankings.top_consumer_overlap(_t(spark, root, "task_usage"))


# Lifecycles.
def task_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    """Per task: submission, first placement, last end, final state, placements, evictions and wait."""
    return lifecycle.task_lifecycle(_t(spark, root, "task_events"))


def job_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Per job: owner, submission, first end, final state, duration and number of tasks."""
    return lifecycle.job_outcomes(_t(spark, root, "job_events"), _t(spark, root, "task_events"))


def scheduling_delay_by_class(spark: SparkSession, root: str) -> DataFrame:
    """How long tasks wait for their first placement, by first scheduling class."""
    return lifecycle.scheduling_delay_by_class(_t(spark, root, "task_events"))


def job_duration_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Histogram of job durations in powers of two seconds."""
    return lifecycle.job_duration_histogram(_t(spark, root, "job_events"), _t(spark, root, "task_events"))


def logical_job_reruns(spark: SparkSession, root: str) -> DataFrame:
    """Recurring programs: jobs, users and first and last submission per logical job name."""
    return lifecycle.logical_job_reruns(_t(spark, root, "job_events"))


# Machine state.
def machine_state_current(spark: SparkSession, root: str) -> DataFrame:
    """Current state of every machine, from a state table that the machine events are merged into."""
    return machines.land_machine_events(spark, _new_table(spark, "machine_state"), _t(spark, root, "machine_events"))


def machine_state_history(spark: SparkSession, root: str) -> DataFrame:
    """Validity intervals of each machine's state: one row per distinct event."""
    return machines.machine_state_history(_t(spark, root, "machine_events"))


def cluster_capacity_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Machines up and their total CPU and memory capacity at the start of every hour."""
    return machines.cluster_capacity_hourly(_t(spark, root, "machine_events"))


def capacity_downtime_fraction(spark: SparkSession, root: str) -> DataFrame:
    """Time-weighted share of installed CPU capacity that was unavailable while machines were removed."""
    return machines.capacity_downtime_fraction(_t(spark, root, "machine_events"))


def capacity_rollup_by_platform(spark: SparkSession, root: str) -> DataFrame:
    """Machines up now and their capacity by platform and CPU size, with subtotals and a total."""
    return machines.capacity_rollup_by_platform(_t(spark, root, "machine_events"))


def machine_overcommit(spark: SparkSession, root: str) -> DataFrame:
    """Per machine: the peak CPU requested by placements in force at one instant, against capacity."""
    return machines.machine_overcommit(_t(spark, root, "task_events"), _t(spark, root, "machine_events"))


# Usage.
def machine_usage_hourly(spark: SparkSession, root: str) -> DataFrame:
    """CPU and memory in use on each machine in each hour, from the windows overlapping the hour."""
    return usage.machine_usage_hourly(_t(spark, root, "task_usage"))


def anomalous_machine_hours(spark: SparkSession, root: str) -> DataFrame:
    """Machine hours whose CPU use is more than ``threshold`` standard deviations above the machine's mean."""
    return usage.anomalous_machine_hours(_t(spark, root, "task_usage"))


def user_cpu_seconds(spark: SparkSession, root: str) -> DataFrame:
    """CPU time consumed per user across all their tasks."""
    return usage.user_cpu_seconds(_t(spark, root, "task_events"), _t(spark, root, "task_usage"))


def top_users_by_cpu(spark: SparkSession, root: str) -> DataFrame:
    """The k users who consumed the most CPU time, ties by user in binary order."""
    return usage.top_users_by_cpu(_t(spark, root, "task_events"), _t(spark, root, "task_usage"))


def job_cpu_seconds(spark: SparkSession, root: str) -> DataFrame:
    """Per job: CPU seconds, distinct tasks, distinct windows and the span of its usage."""
    return usage.job_cpu_seconds(_t(spark, root, "task_usage"))


def cpi_by_platform(spark: SparkSession, root: str) -> DataFrame:
    """Mean cycles and memory accesses per instruction by machine platform."""
    return usage.cpi_by_platform(_t(spark, root, "task_usage"), _t(spark, root, "machine_events"))


def memory_over_request(spark: SparkSession, root: str) -> DataFrame:
    """Tasks whose peak memory use exceeded their largest memory request, with the excess."""
    return usage.memory_over_request(_t(spark, root, "task_events"), _t(spark, root, "task_usage"))


def invalid_usage_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Distinct usage rows that break a consistency rule, with the first rule broken."""
    return usage.invalid_usage_intervals(_t(spark, root, "task_usage"))


def task_usage_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Stretches inside each task's measured history with no usage window."""
    return usage.task_usage_gaps(_t(spark, root, "task_usage"))


def task_run_segments(spark: SparkSession, root: str) -> DataFrame:
    """Contiguous runs of each task on one machine, built from its distinct usage windows."""
    return usage.task_run_segments(_t(spark, root, "task_usage"))


# Attributes and constraints.
def machine_attribute_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The attributes each machine holds in the end, from a table that the attribute events are merged into."""
    return constraints.land_attributes(spark, _new_table(spark, "machine_attributes"), _t(spark, root, "machine_attributes"))


def constraint_counts_by_operator(spark: SparkSession, root: str) -> DataFrame:
    """How often each attribute is used in constraints, per comparison operator."""
    return constraints.constraint_counts_by_operator(_t(spark, root, "task_constraints"))


def constraint_eligible_machines(spark: SparkSession, root: str) -> DataFrame:
    """For each distinct placement constraint, how many machines up at the end satisfy it."""
    return constraints.constraint_eligible_machines(
        _t(spark, root, "task_constraints"), _t(spark, root, "machine_attributes"), _t(spark, root, "machine_events")
    )


# Landed lines.
def parse_machine_event_lines(spark: SparkSession, root: str) -> DataFrame:
    """Positional split of machine event lines; short lines are flagged with their fields."""
    return ingest.parse_machine_event_lines(_t(spark, root, "trace_lines"))


def parse_task_event_lines(spark: SparkSession, root: str) -> DataFrame:
    """Typed task events from well-formed landed lines, with shard, line number and first landing."""
    return ingest.parse_task_event_lines(_t(spark, root, "trace_lines"))


def parse_job_event_lines(spark: SparkSession, root: str) -> DataFrame:
    """Typed job events from well-formed landed lines."""
    return ingest.parse_job_event_lines(_t(spark, root, "trace_lines"))


def parse_task_usage_lines(spark: SparkSession, root: str) -> DataFrame:
    """Typed usage rows from well-formed landed lines."""
    return ingest.parse_task_usage_lines(_t(spark, root, "trace_lines"))


def quarantine_trace_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every landed line that fails its source's rules, with the first reason."""
    return ingest.quarantine_trace_lines(_t(spark, root, "trace_lines"))


def audit_required_fields(spark: SparkSession, root: str) -> DataFrame:
    """Missing or unparsable values of each mandatory field in landed lines, zero counts included."""
    return ingest.audit_required_fields(_t(spark, root, "trace_lines"))


def merge_landed_task_events(spark: SparkSession, root: str) -> DataFrame:
    """The task event table with well-formed landed lines merged in, without repeated rows."""
    return ingest.merge_landed_task_events(_t(spark, root, "task_events"), _t(spark, root, "trace_lines"))


def late_usage_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Daily CPU use per job: the days of the usage table, then those rewritten that late lines touch."""
    return backfill.land_usage(spark, _new_table(spark, "daily_usage"), _t(spark, root, "task_usage"), _t(spark, root, "trace_lines"))


# Placements: what they cost, how they end and whether they should have been made.
def cpu_seconds_by_outcome(spark: SparkSession, root: str) -> DataFrame:
    """CPU time by first scheduling class and by how the placement ended."""
    return attempts.cpu_seconds_by_outcome(_t(spark, root, "task_events"), _t(spark, root, "task_usage"))


def machine_failure_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Failed placements per machine against the number expected from its tasks' priorities."""
    return attempts.machine_failure_ratio(_t(spark, root, "task_events"))


def cluster_utilization_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Capacity, requests in force and use of CPU and memory in every hour."""
    return attempts.cluster_utilization_hourly(_t(spark, root, "machine_events"), _t(spark, root, "task_events"), _t(spark, root, "task_usage"))


def placement_constraint_audit(spark: SparkSession, root: str) -> DataFrame:
    """For every placement of a constrained task, how many constraints the machine failed at that moment."""
    return constraints.placement_constraint_audit(_t(spark, root, "task_events"), _t(spark, root, "task_constraints"), _t(spark, root, "machine_attributes"))


def placement_facts(spark: SparkSession, root: str) -> DataFrame:
    """One row per placement: request, machine, use and end, written as a table for later analyses."""
    names = ("machine_events", "task_events", "task_constraints", "task_usage")
    return facts.write_placement_facts(spark, _new_table(spark, "placement_facts"), *[_t(spark, root, n) for n in names])


def eviction_context(spark: SparkSession, root: str) -> DataFrame:
    """For every eviction, how full its machine was and how much of it tasks of higher priority had requested."""
    return facts.eviction_context(*[_t(spark, root, n) for n in ("machine_events", "task_events", "task_usage")])


def trace_integrity_audit(spark: SparkSession, root: str) -> DataFrame:
    """How many records refer to jobs, tasks, machines or placements that the other tables don't know; the records are kept as a table."""
    names = ("machine_events", "machine_attributes", "job_events", "task_events", "task_constraints", "task_usage")
    return facts.trace_integrity_audit(spark, _new_table(spark, "trace_integrity"), *[_t(spark, root, n) for n in names])


def request_rightsizing(spark: SparkSession, root: str) -> DataFrame:
    """For every run of a recurring program, the requests that its earlier runs suggest."""
    return programs.request_rightsizing(*[_t(spark, root, n) for n in ("job_events", "task_events", "task_usage")])


def cpi_interference_suspects(spark: SparkSession, root: str) -> DataFrame:
    """Unusually slow usage windows, each with the neighbour that used the most CPU."""
    return interference.cpi_interference_suspects(_t(spark, root, "task_usage"))


# Streams: each run ingests everything available under the root into a fresh
# sink and checkpoint below the session's shared work folder, then reads back.
def _stream_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    base = f"{work_dir(spark)}/streams/{name}-{uuid.uuid4().hex}"
    return f"{base}/out", f"{base}/checkpoint"


def _stream_source(spark: SparkSession, root: str, name: str) -> str:
    path = table_path(root, name)
    if is_dir(spark, path):
        return path
    return f"{root.rstrip('/')}/{name}.[p]arquet"


def stream_machine_cpu_windows(spark: SparkSession, root: str) -> DataFrame:
    """CPU-seconds per machine and hour, maintained by a stream over the usage table."""
    out, ckpt = _stream_dirs(spark, "stream_machine_cpu_windows")
    return windows.run_stream(spark, "stream_machine_cpu_windows", _stream_source(spark, root, "task_usage"), out, ckpt)


def stream_eviction_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct evictions per machine and ten-minute window, maintained by a stream."""
    out, ckpt = _stream_dirs(spark, "stream_eviction_counts")
    return windows.run_stream(spark, "stream_eviction_counts", _stream_source(spark, root, "task_events"), out, ckpt)


def stream_job_state(spark: SparkSession, root: str) -> DataFrame:
    """Latest state of every job, upserted by a stream over the job events."""
    out, ckpt = _stream_dirs(spark, "stream_job_state")
    return windows.run_stream(spark, "stream_job_state", _stream_source(spark, root, "job_events"), out, ckpt)


def stream_ingest_trace_lines(spark: SparkSession, root: str) -> DataFrame:
    """Per-source tallies of a stream that ingests landed lines into typed tables and a quarantine."""
    out, ckpt = _stream_dirs(spark, "stream_ingest_trace_lines")
    return stream_ingest.run_ingest(spark, _stream_source(spark, root, "trace_lines"), out, ckpt)


# Estimates, samples, graphs and models.
def approx_cpu_rate_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of CPU rate per machine, with exact value counts."""
    return approx.approx_cpu_rate_quantiles(_t(spark, root, "task_usage"))


def approx_distinct_tasks_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per day of start time: exact usage rows and an HyperLogLog++ estimate of distinct tasks."""
    return approx.approx_distinct_tasks_daily(_t(spark, root, "task_usage"))


def approx_heavy_jobs(spark: SparkSession, root: str) -> DataFrame:
    """Jobs producing at least ``share`` of all usage rows, with their row counts."""
    return approx.approx_heavy_jobs(_t(spark, root, "task_usage"))


def task_resubmission_chains(spark: SparkSession, root: str) -> DataFrame:
    """Every placement of every task, in order, with its machine and how it ended."""
    return lifecycle.task_resubmission_chains(_t(spark, root, "task_events"))


def user_program_components(spark: SparkSession, root: str) -> DataFrame:
    """Connected components of the user / logical-job-name graph, labelled by their least user."""
    return programs.user_program_components(_t(spark, root, "job_events"))


def predict_eviction(spark: SparkSession, root: str) -> DataFrame:
    """Each task's probability of being evicted, from what is known at its submission."""
    return learning.predict_eviction(_t(spark, root, "task_events"))


def predict_task_cpu(spark: SparkSession, root: str) -> DataFrame:
    """Predicted mean CPU rate of each task present in both tables, beside its measured mean."""
    return learning.predict_task_cpu(_t(spark, root, "task_events"), _t(spark, root, "task_usage"))


def usage_profile_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Cluster tasks by mean CPU rate and mean canonical memory (standardised), with k-means."""
    return learning.usage_profile_clusters(_t(spark, root, "task_usage"))


# Added analyses of availability and rescheduling.
def machine_downtime_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Each stretch a machine spent removed: from its removal to the next event that brings it back."""
    return machines.machine_downtime_intervals(_t(spark, root, "machine_events"))


def eviction_reschedule_delay(spark: SparkSession, root: str) -> DataFrame:
    """Per eviction of a placed task: when the task was scheduled again, after how long, and where."""
    return lifecycle.eviction_reschedule_delay(_t(spark, root, "task_events"))


def platform_removal_rates(spark: SparkSession, root: str) -> DataFrame:
    """Removals per day of machine uptime, by current platform, to compare hardware generations."""
    return machines.platform_removal_rates(_t(spark, root, "machine_events"))


def job_task_stragglers(spark: SparkSession, root: str) -> DataFrame:
    """Tasks whose usage span is more than ``factor`` times their job's median task span."""
    return usage.job_task_stragglers(_t(spark, root, "task_usage"))


def hourly_load_eviction_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Does heavy load on a machine go with evictions on it? Measured per machine-hour."""
    return usage.hourly_load_eviction_correlation(_t(spark, root, "task_events"), _t(spark, root, "task_usage"))


JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "cpu_capacity_distribution": cpu_capacity_distribution,
    "capacity_lost": capacity_lost,
    "capacity_by_event_type": capacity_by_event_type,
    "jobs_per_class": jobs_per_class,
    "tasks_per_class": tasks_per_class,
    "eviction_rate_by_class": eviction_rate_by_class,
    "eviction_rate_by_priority": eviction_rate_by_priority,
    "task_class_eviction": task_class_eviction,
    "class_priority_cube": class_priority_cube,
    "sample_tasks_by_class": sample_tasks_by_class,
    "machines_per_job": machines_per_job,
    "single_machine_jobs": single_machine_jobs,
    "job_machine_counts": job_machine_counts,
    "tasks_per_job_histogram": tasks_per_job_histogram,
    "task_attempts": task_attempts,
    "evictions_per_machine_day": evictions_per_machine_day,
    "task_mean_requests": task_mean_requests,
    "task_mean_usage": task_mean_usage,
    "task_request_usage": task_request_usage,
    "request_usage_correlation": request_usage_correlation,
    "request_usage_correlation_complete_pairs": request_usage_correlation_complete_pairs,
    "duration_usage_correlation": duration_usage_correlation,
    "usage_request_ratio_by_class": usage_request_ratio_by_class,
    "hot_machine_rate_pairs": hot_machine_rate_pairs,
    "hot_machine_evicted_tasks": hot_machine_evicted_tasks,
    "hot_machine_evictions": hot_machine_evictions,
    "top_cpu_tasks": top_cpu_tasks,
    "top_memory_tasks": top_memory_tasks,
    "top_consumer_overlap": top_consumer_overlap,
    "task_lifecycle": task_lifecycle,
    "job_outcomes": job_outcomes,
    "scheduling_delay_by_class": scheduling_delay_by_class,
    "job_duration_histogram": job_duration_histogram,
    "logical_job_reruns": logical_job_reruns,
    "machine_state_current": machine_state_current,
    "machine_state_history": machine_state_history,
    "cluster_capacity_hourly": cluster_capacity_hourly,
    "capacity_downtime_fraction": capacity_downtime_fraction,
    "capacity_rollup_by_platform": capacity_rollup_by_platform,
    "machine_overcommit": machine_overcommit,
    "machine_usage_hourly": machine_usage_hourly,
    "anomalous_machine_hours": anomalous_machine_hours,
    "user_cpu_seconds": user_cpu_seconds,
    "top_users_by_cpu": top_users_by_cpu,
    "job_cpu_seconds": job_cpu_seconds,
    "cpi_by_platform": cpi_by_platform,
    "memory_over_request": memory_over_request,
    "invalid_usage_intervals": invalid_usage_intervals,
    "task_usage_gaps": task_usage_gaps,
    "task_run_segments": task_run_segments,
    "machine_attribute_snapshot": machine_attribute_snapshot,
    "constraint_counts_by_operator": constraint_counts_by_operator,
    "constraint_eligible_machines": constraint_eligible_machines,
    "parse_machine_event_lines": parse_machine_event_lines,
    "parse_task_event_lines": parse_task_event_lines,
    "parse_job_event_lines": parse_job_event_lines,
    "parse_task_usage_lines": parse_task_usage_lines,
    "quarantine_trace_lines": quarantine_trace_lines,
    "audit_required_fields": audit_required_fields,
    "merge_landed_task_events": merge_landed_task_events,
    "stream_machine_cpu_windows": stream_machine_cpu_windows,
    "stream_eviction_counts": stream_eviction_counts,
    "stream_job_state": stream_job_state,
    "stream_ingest_trace_lines": stream_ingest_trace_lines,
    "approx_cpu_rate_quantiles": approx_cpu_rate_quantiles,
    "approx_distinct_tasks_daily": approx_distinct_tasks_daily,
    "approx_heavy_jobs": approx_heavy_jobs,
    "user_program_components": user_program_components,
    "task_resubmission_chains": task_resubmission_chains,
    "predict_eviction": predict_eviction,
    "predict_task_cpu": predict_task_cpu,
    "usage_profile_clusters": usage_profile_clusters,
    "machine_downtime_intervals": machine_downtime_intervals,
    "eviction_reschedule_delay": eviction_reschedule_delay,
    "platform_removal_rates": platform_removal_rates,
    "job_task_stragglers": job_task_stragglers,
    "hourly_load_eviction_correlation": hourly_load_eviction_correlation,
    "late_usage_backfill": late_usage_backfill,
    "cpu_seconds_by_outcome": cpu_seconds_by_outcome,
    "machine_failure_ratio": machine_failure_ratio,
    "cluster_utilization_hourly": cluster_utilization_hourly,
    "placement_constraint_audit": placement_constraint_audit,
    "cpi_interference_suspects": cpi_interference_suspects,
    "placement_facts": placement_facts,
    "eviction_context": eviction_context,
    "trace_integrity_audit": trace_integrity_audit,
    "request_rightsizing": request_rightsizing,
}
