"""Each job against an independent DuckDB statement of the same result, on two table sets.

``sf0.01`` is the regular trace; ``odd`` holds NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from tests.compare import assert_same_rows, duckdb_rows
from tracewright import jobs
from tracewright.sources import lines
from tracewright.streaming import windows
from tracewright.plans import attempts, backfill, capacity, classes, constraints, correlations, facts, interference, lifecycle, machines, placement, programs, rankings, usage

CASES = {
    "cpu_capacity_distribution": capacity.CPU_CAPACITY_DISTRIBUTION_SQL,
    "capacity_lost": capacity.CAPACITY_LOST_SQL,
    "capacity_by_event_type": capacity.CAPACITY_BY_EVENT_TYPE_SQL,
    "jobs_per_class": classes.JOBS_PER_CLASS_SQL,
    "tasks_per_class": classes.TASKS_PER_CLASS_SQL,
    "eviction_rate_by_class": classes.EVICTION_RATE_BY_CLASS_SQL,
    "eviction_rate_by_priority": classes.EVICTION_RATE_BY_PRIORITY_SQL,
    "task_class_eviction": classes.TASK_CLASS_EVICTION_SQL,
    "class_priority_cube": classes.CLASS_PRIORITY_CUBE_SQL,
    "machines_per_job": placement.MACHINES_PER_JOB_SQL,
    "single_machine_jobs": placement.SINGLE_MACHINE_JOBS_SQL,
    "job_machine_counts": placement.JOB_MACHINE_COUNTS_SQL,
    "tasks_per_job_histogram": placement.TASKS_PER_JOB_HISTOGRAM_SQL,
    "task_attempts": placement.TASK_ATTEMPTS_SQL,
    "evictions_per_machine_day": placement.EVICTIONS_PER_MACHINE_DAY_SQL,
    "task_mean_requests": correlations.TASK_MEAN_REQUESTS_SQL,
    "task_mean_usage": correlations.TASK_MEAN_USAGE_SQL,
    "task_request_usage": correlations.TASK_REQUEST_USAGE_SQL,
    "request_usage_correlation": correlations.REQUEST_USAGE_CORRELATION_SQL,
    "request_usage_correlation_complete_pairs": correlations.REQUEST_USAGE_CORRELATION_COMPLETE_PAIRS_SQL,
    "duration_usage_correlation": correlations.DURATION_USAGE_CORRELATION_SQL,
    "hot_machine_rate_pairs": rankings.HOT_MACHINE_RATE_PAIRS_SQL,
    "hot_machine_evicted_tasks": rankings.HOT_MACHINE_EVICTED_TASKS_SQL,
    "hot_machine_evictions": rankings.HOT_MACHINE_EVICTIONS_SQL,
    "top_cpu_tasks": rankings.TOP_CPU_TASKS_SQL,
    "top_memory_tasks": rankings.TOP_MEMORY_TASKS_SQL,
    "top_consumer_overlap": rankings.TOP_CONSUMER_OVERLAP_SQL,
    "usage_request_ratio_by_class": correlations.USAGE_REQUEST_RATIO_BY_CLASS_SQL,
    "task_lifecycle": lifecycle.TASK_LIFECYCLE_SQL,
    "task_resubmission_chains": lifecycle.TASK_RESUBMISSION_CHAINS_SQL,
    "job_outcomes": lifecycle.JOB_OUTCOMES_SQL,
    "late_usage_backfill": backfill.LATE_USAGE_BACKFILL_SQL,
    "cpu_seconds_by_outcome": attempts.CPU_SECONDS_BY_OUTCOME_SQL,
    "machine_failure_ratio": attempts.MACHINE_FAILURE_RATIO_SQL,
    "cluster_utilization_hourly": attempts.CLUSTER_UTILIZATION_HOURLY_SQL,
    "placement_constraint_audit": constraints.PLACEMENT_CONSTRAINT_AUDIT_SQL,
    "placement_facts": facts.PLACEMENT_FACTS_SQL,
    "eviction_context": facts.EVICTION_CONTEXT_SQL,
    "trace_integrity_audit": facts.TRACE_INTEGRITY_AUDIT_SQL,
    "request_rightsizing": programs.REQUEST_RIGHTSIZING_SQL,
    "cpi_interference_suspects": interference.CPI_INTERFERENCE_SUSPECTS_SQL,
    "scheduling_delay_by_class": lifecycle.SCHEDULING_DELAY_BY_CLASS_SQL,
    "job_duration_histogram": lifecycle.JOB_DURATION_HISTOGRAM_SQL,
    "logical_job_reruns": lifecycle.LOGICAL_JOB_RERUNS_SQL,
    "machine_state_current": machines.MACHINE_STATE_CURRENT_SQL,
    "machine_state_history": machines.MACHINE_STATE_HISTORY_SQL,
    "cluster_capacity_hourly": machines.CLUSTER_CAPACITY_HOURLY_SQL,
    "capacity_downtime_fraction": machines.CAPACITY_DOWNTIME_FRACTION_SQL,
    "capacity_rollup_by_platform": machines.CAPACITY_ROLLUP_BY_PLATFORM_SQL,
    "machine_overcommit": machines.MACHINE_OVERCOMMIT_SQL,
    "machine_downtime_intervals": machines.MACHINE_DOWNTIME_INTERVALS_SQL,
    "platform_removal_rates": machines.PLATFORM_REMOVAL_RATES_SQL,
    "job_task_stragglers": usage.JOB_TASK_STRAGGLERS_SQL,
    "hourly_load_eviction_correlation": usage.HOURLY_LOAD_EVICTION_CORRELATION_SQL,
    "eviction_reschedule_delay": lifecycle.EVICTION_RESCHEDULE_DELAY_SQL,
    "machine_usage_hourly": usage.MACHINE_USAGE_HOURLY_SQL,
    "anomalous_machine_hours": usage.ANOMALOUS_MACHINE_HOURS_SQL,
    "user_cpu_seconds": usage.USER_CPU_SECONDS_SQL,
    "top_users_by_cpu": usage.TOP_USERS_BY_CPU_SQL,
    "job_cpu_seconds": usage.JOB_CPU_SECONDS_SQL,
    "cpi_by_platform": usage.CPI_BY_PLATFORM_SQL,
    "memory_over_request": usage.MEMORY_OVER_REQUEST_SQL,
    "invalid_usage_intervals": usage.INVALID_USAGE_INTERVALS_SQL,
    "task_usage_gaps": usage.TASK_USAGE_GAPS_SQL,
    "task_run_segments": usage.TASK_RUN_SEGMENTS_SQL,
    "machine_attribute_snapshot": constraints.MACHINE_ATTRIBUTE_SNAPSHOT_SQL,
    "constraint_counts_by_operator": constraints.CONSTRAINT_COUNTS_BY_OPERATOR_SQL,
    "constraint_eligible_machines": constraints.CONSTRAINT_ELIGIBLE_MACHINES_SQL,
    "parse_machine_event_lines": lines.PARSE_MACHINE_EVENT_LINES_SQL,
    "parse_task_event_lines": lines.PARSE_TASK_EVENT_LINES_SQL,
    "parse_job_event_lines": lines.PARSE_JOB_EVENT_LINES_SQL,
    "parse_task_usage_lines": lines.PARSE_TASK_USAGE_LINES_SQL,
    "quarantine_trace_lines": lines.QUARANTINE_TRACE_LINES_SQL,
    "audit_required_fields": lines.AUDIT_REQUIRED_FIELDS_SQL,
    "merge_landed_task_events": lines.MERGE_LANDED_TASK_EVENTS_SQL,
    "stream_machine_cpu_windows": windows.STREAM_MACHINE_CPU_WINDOWS_SQL,
    "stream_eviction_counts": windows.STREAM_EVICTION_COUNTS_SQL,
    "stream_job_state": windows.STREAM_JOB_STATE_SQL,
    "stream_ingest_trace_lines": lines.LINE_TALLIES_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_oracle(spark, data_dir, name, folder):
    root = os.path.join(data_dir, folder)
    result = jobs.JOBS[name](spark, root)
    columns, expected = duckdb_rows(root, CASES[name])
    assert result.columns == columns
    assert_same_rows([tuple(r) for r in result.collect()], expected, columns)
