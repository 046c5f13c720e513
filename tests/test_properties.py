"""Laws the analyses obey on any input: sums, bounds, agreement between analyses, order independence."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tracewright.plans import capacity, classes, correlations, lifecycle, machines, placement, rankings, usage
from tracewright.sources.tables import read_table

FOLDERS = ["sf0.01", "odd"]


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(params=FOLDERS)
def tables(request, spark, data_dir):
    root = os.path.join(data_dir, request.param)
    return {name: read_table(spark, root, name) for name in ["machine_events", "task_events", "task_usage", "job_events"]}


def test_capacity_events_sum_to_row_count(tables):
    me = tables["machine_events"]
    total = capacity.cpu_capacity_distribution(me).agg(F.sum("n_events")).first()[0]
    assert total == me.count()


def test_lost_pct_is_a_percentage(tables):
    (row,) = capacity.capacity_lost(tables["machine_events"]).collect()
    assert row.lost_pct is None or 0.0 <= row.lost_pct <= 100.0


def test_machines_per_job_agrees_with_single_machine_jobs(tables):
    te = tables["task_events"]
    hist = {r.n_machines: r.n_jobs for r in placement.machines_per_job(te).collect()}
    (single,) = placement.single_machine_jobs(te).collect()
    assert sum(hist.values()) == single.n_jobs == te.select("job_id").distinct().count()
    assert hist.get(1, 0) == single.n_single_machine_jobs


def test_rates_and_correlations_are_bounded(tables):
    te, tu = tables["task_events"], tables["task_usage"]
    for r in classes.eviction_rate_by_class(te).collect():
        assert 0.0 <= r.eviction_rate <= 1.0
    (c,) = correlations.request_usage_correlation(te, tu).collect()
    (d,) = correlations.duration_usage_correlation(tu).collect()
    for v in [c.corr_cpu, c.corr_memory, c.corr_disk, d.corr_cpu, d.corr_memory]:
        assert v is None or -1.0 - 1e-9 <= v <= 1.0 + 1e-9


def test_overlap_at_most_smaller_k(tables):
    (r,) = rankings.top_consumer_overlap(tables["task_usage"], k_cpu=50, k_memory=30).collect()
    assert r.n_overlap <= 30


def test_hot_evictions_count_equals_triples(tables):
    te, tu = tables["task_events"], tables["task_usage"]
    (r,) = rankings.hot_machine_evictions(te, tu, fraction=0.001).collect()
    assert r.n_hot_evictions == rankings.hot_machine_evicted_tasks(te, tu, fraction=0.001).count()


def test_class_eviction_groups_to_rates(tables):
    te = tables["task_events"]
    per_task = classes.task_class_eviction(te)
    regrouped = per_task.groupBy("first_class").agg(
        F.count(F.lit(1)), F.sum(F.col("evicted").cast("bigint")), F.avg(F.col("evicted").cast("double"))
    )
    assert_same_rows(rows(regrouped), rows(classes.eviction_rate_by_class(te)))


def test_histograms_sum_to_their_populations(tables):
    te, je = tables["task_events"], tables["job_events"]
    n_tasks = te.select("job_id", "task_index").distinct().count()
    assert placement.task_attempts(te).agg(F.sum("n_tasks")).first()[0] == n_tasks
    n_jobs = te.select("job_id").distinct().count()
    assert placement.tasks_per_job_histogram(te).agg(F.sum("n_jobs")).first()[0] == n_jobs
    with_duration = lifecycle.job_outcomes(je, te).where(F.col("duration_micros").isNotNull()).count()
    assert (lifecycle.job_duration_histogram(je, te).agg(F.sum("n_jobs")).first()[0] or 0) == with_duration


def test_downtime_fraction_bounded_and_history_intervals_touch(tables):
    me = tables["machine_events"]
    (r,) = machines.capacity_downtime_fraction(me).collect()
    assert r.lost_fraction is None or -1e-12 <= r.lost_fraction <= 1 + 1e-12
    hist = machines.machine_state_history(me)
    nxt = hist.alias("a").join(
        hist.alias("b"), (F.col("a.machine_id") == F.col("b.machine_id")) & (F.col("b.seq") == F.col("a.seq") + 1)
    )
    assert nxt.where(F.col("a.valid_to") != F.col("b.valid_from")).count() == 0


@pytest.mark.parametrize("n_parts", [1, 7])
def test_results_do_not_depend_on_order_or_partitioning(tables, n_parts):
    te, tu = tables["task_events"], tables["task_usage"]
    shuffled_te = te.repartition(n_parts, F.rand(3)).orderBy(F.rand(5))
    shuffled_tu = tu.repartition(n_parts, F.rand(7))
    assert_same_rows(rows(classes.eviction_rate_by_class(shuffled_te)), rows(classes.eviction_rate_by_class(te)))
    assert_same_rows(rows(lifecycle.task_lifecycle(shuffled_te)), rows(lifecycle.task_lifecycle(te)))
    assert_same_rows(rows(usage.task_run_segments(shuffled_tu)), rows(usage.task_run_segments(tu)))
    assert_same_rows(
        rows(rankings.top_cpu_tasks(shuffled_tu, k=100)), rows(rankings.top_cpu_tasks(tu, k=100))
    )
