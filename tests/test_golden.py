"""The analyses on a hand-sized trace whose answers were worked out on paper."""

from __future__ import annotations

import pytest

from tests import fixtures
from tests.compare import assert_same_rows
from tracewright.plans import capacity, classes, correlations, placement, rankings


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_cpu_capacity_distribution(spark):
    got = rows(capacity.cpu_capacity_distribution(fixtures.machine_events(spark)))
    assert_same_rows(got, [(None, 1, 1), (0.5, 4, 2), (1.0, 2, 1)])


def test_capacity_lost_weights_by_events(spark):
    assert_same_rows(rows(capacity.capacity_lost(fixtures.machine_events(spark))), [(4.0, 1.5, 37.5)])


def test_jobs_per_class_drops_null_class(spark):
    assert_same_rows(rows(classes.jobs_per_class(fixtures.job_events(spark))), [(0, 2, 1), (1, 1, 1)])


def test_tasks_per_class_counts_changed_class_in_both(spark):
    assert_same_rows(rows(classes.tasks_per_class(fixtures.task_events(spark))), [(0, 2), (1, 2)])


def test_eviction_rate_by_first_class(spark):
    got = rows(classes.eviction_rate_by_class(fixtures.task_events(spark)))
    assert_same_rows(got, [(None, 1, 0, 0.0), (0, 2, 1, 0.5), (1, 1, 1, 1.0)])


def test_machines_per_job_has_bucket_zero(spark):
    assert_same_rows(rows(placement.machines_per_job(fixtures.task_events(spark))), [(0, 1), (1, 1), (2, 1)])


def test_single_machine_jobs_counts_unplaced_job(spark):
    assert_same_rows(rows(placement.single_machine_jobs(fixtures.task_events(spark))), [(1, 3)])


def test_request_usage_correlation_null_as_zero(spark):
    got = rows(correlations.request_usage_correlation(fixtures.task_events(spark), fixtures.task_usage(spark)))
    assert_same_rows(got, [(4, 0.187867, 0.22771, None)])


def test_request_usage_correlation_drop_flips_sign(spark):
    got = rows(
        correlations.request_usage_correlation(fixtures.task_events(spark), fixtures.task_usage(spark), nulls="drop")
    )
    assert_same_rows(got, [(4, -0.866025, 1.0, None)])


def test_hot_machine_evictions_no_row_multiplication(spark):
    got = rows(
        rankings.hot_machine_evictions(fixtures.task_events(spark), fixtures.task_usage(spark), fraction=0.5)
    )
    assert_same_rows(got, [(2, 4, 3, 1)])


def test_top_consumer_overlap_tie_break(spark):
    got = rows(rankings.top_consumer_overlap(fixtures.task_usage(spark), k_cpu=2, k_memory=2))
    assert_same_rows(got, [(2, 2, 1)])


def test_duration_usage_correlation(spark):
    got = rows(correlations.duration_usage_correlation(fixtures.task_usage(spark)))
    assert_same_rows(got, [(4, 0.492213, 0.932203)])


@pytest.mark.parametrize("n_parts", [1, 3])
def test_results_survive_repartitioning(spark, n_parts):
    events = fixtures.task_events(spark).repartition(n_parts)
    shuffled = events.orderBy(events.time.desc())
    assert_same_rows(
        rows(classes.eviction_rate_by_class(shuffled)),
        rows(classes.eviction_rate_by_class(fixtures.task_events(spark))),
    )


def test_empty_and_constant_inputs_give_null_correlation(spark):
    usage = fixtures.task_usage(spark).limit(0)
    assert rows(correlations.duration_usage_correlation(usage)) == [(0, None, None)]
    one = fixtures.task_usage(spark).where("job_id = 20")
    assert rows(correlations.duration_usage_correlation(one)) == [(1, None, None)]


def test_no_removal_gives_zero_percent(spark):
    adds = fixtures.machine_events(spark).where("event_type <> 1")
    got = rows(capacity.capacity_lost(adds))
    assert got[0][1] == 0.0 and got[0][2] == 0.0
