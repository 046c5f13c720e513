"""Plan checks: no Python UDFs or RDD scans, pushed filters and pruned reads where the analyses need them."""

from __future__ import annotations

import os

import pytest

from tracewright import jobs

PYTHON_OR_RDD = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "ExistingRDD", "MapPartitionsInPandas")
# Jobs that run a stream or write files when called are checked elsewhere.
SKIP = {name for name in jobs.JOBS if name.startswith("stream_")} | {"user_program_components"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(set(jobs.JOBS) - SKIP))
def test_no_python_in_plan(spark, data_dir, name):
    plan = _plan(jobs.JOBS[name](spark, os.path.join(data_dir, "sf0.001")))
    assert not any(marker in plan for marker in PYTHON_OR_RDD), plan


def test_eviction_filter_reaches_the_scan(spark, data_dir):
    plan = _plan(jobs.hot_machine_evicted_tasks(spark, os.path.join(data_dir, "sf0.01")))
    assert "EqualTo(event_type,2)" in plan


def test_only_needed_columns_are_read(spark, data_dir):
    plan = _plan(jobs.eviction_rate_by_class(spark, os.path.join(data_dir, "sf0.001")))
    assert "cpu_request" not in plan and "user" not in plan


def test_hot_machines_join_is_broadcast(spark, data_dir):
    """Spark measures the hot machines while it runs and sends them to the evictions, which are not shuffled for the join."""
    df = jobs.hot_machine_evictions(spark, os.path.join(data_dir, "sf0.01"))
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "BroadcastHashJoin [machine_id" in final and "SortMergeJoin" not in final
