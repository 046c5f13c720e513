"""Merges of landed batches: a split by time merged in gives the same state as one batch; reruns change nothing."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tracewright.plans import backfill, constraints, ingest, machines
from tracewright.schemas import SCHEMAS
from tracewright.sources.tables import read_table
from tracewright.sources.versioned import committed_versions, read_latest


def rows(df):
    return [tuple(r) for r in df.collect()]


def batches_of(table):
    """The rows in four batches: the latest first, some twice, the earliest last."""
    late, early = table.where("time > 0"), table.where("time = 0")
    thirds = [late.where(F.pmod(F.hash("machine_id", "time"), F.lit(3)) == i) for i in range(3)]
    return [thirds[0], thirds[1].unionByName(thirds[0]), thirds[2], early, thirds[1]]


def test_machine_state_table_in_any_batches(spark, data_dir, tmp_path):
    events = read_table(spark, os.path.join(data_dir, "odd"), "machine_events")
    for batch in batches_of(events):
        merged = machines.land_machine_events(spark, str(tmp_path / "state"), batch)
    assert_same_rows(rows(merged), rows(machines.machine_state_current(events)))


def test_attribute_table_in_any_batches(spark, data_dir, tmp_path):
    events = read_table(spark, os.path.join(data_dir, "odd"), "machine_attributes")
    for batch in batches_of(events):
        merged = constraints.land_attributes(spark, str(tmp_path / "attributes"), batch)
    assert_same_rows(rows(merged), rows(constraints.machine_attribute_snapshot(events)))


def test_late_set_does_not_undo_a_deletion(spark, tmp_path):
    schema = "time long, machine_id long, attribute_name string, attribute_value string, attribute_deleted boolean"
    land = lambda *events: rows(constraints.land_attributes(spark, str(tmp_path / "attributes"), spark.createDataFrame(events, schema)))
    assert land((5, 1, "disk", "2", False)) == [(1, "disk", "2", 5)]
    assert land((9, 1, "disk", None, True)) == []
    assert land((7, 1, "disk", "3", False)) == []
    assert land((10, 1, "disk", "4", False), (7, 1, "disk", "3", False)) == [(1, "disk", "4", 10)]


def test_versioned_merge_is_idempotent(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    events, landed = read_table(spark, root, "task_events"), read_table(spark, root, "trace_lines")
    table = os.path.join(tempfile.mkdtemp(prefix="merge-"), "task_events")
    first = ingest.merge_task_events_into(spark, table, landed, events)
    once = rows(read_latest(spark, table))
    ingest.merge_task_events_into(spark, table, landed, events)
    twice = rows(read_latest(spark, table))
    assert_same_rows(twice, once)
    assert len(committed_versions(spark, table)) == 2
    assert os.path.basename(first) in [os.path.basename(v) for v in committed_versions(spark, table)]
    assert len(once) == len(set(once))
    assert_same_rows(once, rows(ingest.merge_landed_task_events(events, landed)))


def test_uncommitted_version_is_ignored(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    events, landed = read_table(spark, root, "task_events"), read_table(spark, root, "trace_lines")
    table = os.path.join(tempfile.mkdtemp(prefix="merge-"), "task_events")
    ingest.merge_task_events_into(spark, table, landed, events)
    # A folder left by a run that died before committing: no _SUCCESS marker.
    os.makedirs(os.path.join(table, "version=999999999999999-dead"))
    assert len(committed_versions(spark, table)) == 1


def test_usage_lands_in_any_batches_and_after_a_failure(spark, data_dir, tmp_path, monkeypatch):
    root = os.path.join(data_dir, "odd")
    usage, lines = read_table(spark, root, "task_usage"), read_table(spark, root, "trace_lines").where("source = 'task_usage'")
    whole = rows(backfill.land_usage(spark, str(tmp_path / "whole"), usage, lines))
    assert sum(r[5] for r in whole) > 0

    table, part = str(tmp_path / "parts"), F.pmod(F.hash("shard", "line_number"), F.lit(3))
    assert_same_rows(rows(backfill.land_usage(spark, table, usage)), rows(backfill.daily_usage(usage, usage.limit(0))))
    backfill.land_usage(spark, table, usage, lines.where(part == 2))
    with monkeypatch.context() as broken:
        broken.setattr(backfill, "daily_usage", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            backfill.land_usage(spark, table, usage, lines.where(part == 0))
    backfill.land_usage(spark, table, usage, lines.where(part < 0))
    backfill.land_usage(spark, table, usage, lines.where(part >= 1))
    assert_same_rows(rows(backfill.land_usage(spark, table, usage, lines.where(part == 1))), whole)


def test_landed_lines_rewrite_only_their_days(spark, tmp_path):
    """Made-up usage of one job on two days, and one late line for the second."""
    day = 86_400_000_000
    usage = spark.createDataFrame([(start, start + 10_000_000, 1, task, 7, 0.5, *[None] * 13, None) for start, task in [(0, 0), (0, 0), (5 * day, 0), (5 * day, 1)]], SCHEMAS["task_usage"])
    line = f"{5 * day + 1},{5 * day + 2_000_001},1,2,7,0.25" + "," * 14
    lines = spark.createDataFrame([(1, "task_usage", "part-0", 1, line), (2, "task_usage", "part-0", 1, line)], SCHEMAS["trace_lines"])
    found = backfill.land_usage(spark, str(tmp_path), usage, lines)
    assert_same_rows(rows(found), [(1, 0, 5.0, 1, 1, 0), (1, 5, 10.5, 3, 3, 1)])
    first, second = committed_versions(spark, str(tmp_path / "daily"))
    parts = lambda version: sorted(name for name in os.listdir(version.removeprefix("file:")) if name.startswith("day="))
    assert (parts(first), parts(second)) == (["day=0", "day=5"], ["day=5"])
