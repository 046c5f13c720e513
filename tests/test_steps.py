"""Each step run on its own over the trace tables, against an independent DuckDB statement."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, duckdb_rows
from tracewright.operators import steps
from tracewright.schemas import SCHEMAS
from tracewright.step_jobs import STEP_JOBS, STEP_SQL, required_nulls


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(STEP_SQL))
def test_step_matches_oracle(spark, data_dir, name, folder):
    root = os.path.join(data_dir, folder)
    result = STEP_JOBS[name](spark, root)
    columns, expected = duckdb_rows(root, STEP_SQL[name])
    assert result.columns == columns
    assert_same_rows([tuple(r) for r in result.collect()], expected, columns)


def test_sort_keeps_the_order_asked_for(spark):
    df = spark.createDataFrame([(1, None), (2, 0.5), (3, 2.0), (4, None), (5, 2.0), (6, 1.0)], "id int, x double").repartition(4)
    order = [F.col("x").desc_nulls_last(), F.col("id").desc()]
    assert [r.id for r in steps.sort_by(df, order).collect()] == [5, 3, 6, 2, 4, 1]
    assert [r.id for r in steps.sort_by(df, [F.col("x").asc_nulls_first(), F.col("id")]).collect()] == [1, 4, 2, 6, 3, 5]
    assert [r.id for r in steps.first_rows(df, order, 3).collect()] == [5, 3, 6]
    assert [r.id for r in steps.first_rows(df, order).collect()] == [5, 3, 6, 2, 4, 1]


def test_sorted_rates_come_in_order(spark, data_dir):
    rows = STEP_JOBS["sort_by"](spark, os.path.join(data_dir, "sf0.01")).collect()
    keys = [(r[0] is not None, r[0] or 0) for r in rows]
    assert len(rows) > 2 and keys == sorted(keys)


def test_required_nulls_counts_missing_mandatory_values(spark):
    rows = [(1, None, 7, 0, None, 1, None, None, None, None, None, None, None), (None, None, 7, None, 5, None, "u", 1, 2, 0.5, 0.5, 0.5, True), (None, None, 8, 1, 5, 1, "u", 1, None, 0.5, 0.5, 0.5, True)]
    found = required_nulls(spark.createDataFrame(rows, SCHEMAS["task_events"]), "task_events").collect()
    assert {r.column_name: r.n_missing for r in found} == {"time": 2, "job_id": 0, "task_index": 1, "event_type": 1, "priority": 2}
