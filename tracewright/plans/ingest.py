"""Ingestion: typed tables from landed lines, their quarantine and audit, merges, and CSV shard loads."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tracewright.schemas import TRACE_TABLES
from tracewright.sources import lines
from tracewright.sources.shards import read_shards, table_counts
from tracewright.sources.versioned import read_latest, write_version


def parse_task_event_lines(trace_lines: DataFrame) -> DataFrame:
    """Typed task events from well-formed landed lines, with shard, line number and first landing."""
    return lines.parse_lines(trace_lines, "task_events")


def parse_job_event_lines(trace_lines: DataFrame) -> DataFrame:
    """Typed job events from well-formed landed lines."""
    return lines.parse_lines(trace_lines, "job_events")


def parse_task_usage_lines(trace_lines: DataFrame) -> DataFrame:
    """Typed usage rows from well-formed landed lines."""
    return lines.parse_lines(trace_lines, "task_usage")


def parse_machine_event_lines(trace_lines: DataFrame) -> DataFrame:
    """Positional split of machine event lines; short lines are flagged with their fields."""
    return lines.parse_machine_event_lines(trace_lines)


def quarantine_trace_lines(trace_lines: DataFrame) -> DataFrame:
    """Every landed line that fails its source's rules, with the first reason."""
    return lines.quarantine_lines(trace_lines)


def audit_required_fields(trace_lines: DataFrame) -> DataFrame:
    """Missing or unparsable values of each mandatory field in landed lines, zero counts included."""
    return lines.audit_required_fields(trace_lines)


def merge_landed_task_events(task_events: DataFrame, trace_lines: DataFrame) -> DataFrame:
    """The task event table with well-formed landed lines merged in, without repeated rows."""
    return lines.merge_landed_task_events(task_events, trace_lines)


def merge_task_events_into(spark: SparkSession, table_dir: str, trace_lines: DataFrame, initial: DataFrame) -> str:
    """Merge landed task event lines into a versioned task event table and commit a new version.

    The newest committed version (or ``initial`` when the table has none) is
    merged with the lines and written as the next version, so a failed run
    leaves the previous version in force and a rerun gives the same rows.
    """
    current = read_latest(spark, table_dir)
    base = initial if current is None else current
    return write_version(merge_landed_task_events(base, trace_lines), table_dir)


def trace_shard_counts(spark: SparkSession, root: str) -> DataFrame:
    """Load the six trace tables from CSV shards under ``root`` and report rows and missing mandatory values."""
    per_table = [table_counts(read_shards(spark, root, name), name) for name in TRACE_TABLES]
    return reduce(DataFrame.unionByName, per_table)
