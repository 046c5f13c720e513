"""Placements in their surroundings, on traces made up for the tests and worked out on paper."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows
from tests.test_attempts import HOUR, SECOND, event, rows, table, window
from tracewright.operators.intervals import holding
from tracewright.plans import facts, programs
from tracewright.schemas import END_OF_TRACE

MACHINES = [
    {"time": 0, "machine_id": 7, "event_type": 0, "cpus": 0.5, "memory": 0.25},
    {"time": 20, "machine_id": 7, "event_type": 2, "cpus": 1.0, "memory": None},
    {"time": 40, "machine_id": 7, "event_type": 1, "cpus": None, "memory": None},
]


def test_holding_finds_every_interval_of_any_length(spark):
    ends = [5, 300 * SECOND, 300 * SECOND + 1, HOUR, 30 * 24 * HOUR, END_OF_TRACE, None, 3]
    spans = [(1, i, 3, end) for i, end in enumerate(ends)] + [(None, 90, 0, None), (2, 91, 0, None)]
    intervals = spark.createDataFrame(spans, "k long, interval long, valid_from long, valid_to long")
    times = [2, 3, 4, 5, 300 * SECOND, HOUR - 1, HOUR, 30 * 24 * HOUR, END_OF_TRACE]
    moments = spark.createDataFrame([(1, t) for t in times] + [(None, 3)], "k long, time long")
    expected = [(t, i) for t in times for k, i, start, end in spans if k == 1 and start <= t and (end is None or t < end)]
    assert sorted(rows(holding(moments, intervals, "k").select("time", "interval"))) == sorted(expected)


def test_placement_facts(spark):
    events = [
        event(5, 0, user="b", scheduling_class=2, priority=9), event(10, 1, machine=7, user="a", cpu_request=0.1), event(10, 1, machine=7, cpu_request=0.3),
        event(20, 2, machine=7), event(25, 1, machine=7), event(3, 1, 1, None),
    ]
    wanted = [{"time": t, "job_id": 1, "task_index": 0, "comparison_operator": 0, "attribute_name": "gpu", "attribute_value": v} for t, v in ((1, None), (2, None), (2, "x"))]
    usage = [window(9, 10, cpu_rate=9.0), window(10, 10 + SECOND, cpu_rate=0.5, maximum_memory_usage=0.2), window(24, 24 + SECOND, cpu_rate=None, maximum_memory_usage=0.1), window(10, 10, cpu_rate=1.0)]
    tables = [table(spark, n, r) for n, r in (("machine_events", MACHINES), ("task_events", [*events, events[1]]), ("task_constraints", wanted), ("task_usage", [*usage, usage[1]]))]
    assert_same_rows(rows(facts.placement_facts(*tables)), [
        (1, 0, 1, 7, 10, 20, 2, "a", 2, 9, 0.3, None, 2, 0.5, 0.25, 2, 0.5, 0.2),
        (1, 0, 2, 7, 25, None, None, "a", 2, 9, None, None, 2, 1.0, 0.25, 0, 0.0, None),
        (1, 1, 1, None, 3, None, None, None, None, 0, None, None, 0, None, None, 0, 0.0, None),
    ])
    empty = [table(spark, n, []) for n in ("machine_events", "task_events", "task_constraints", "task_usage")]
    assert facts.placement_facts(*empty).count() == 0
    assert len(rows(facts.placement_facts(empty[0], tables[1], empty[2], empty[3]))) == 3


def test_eviction_context(spark):
    placed = lambda task, start, cpu, priority, end=None, machine=7: [event(start, 1, task, machine, cpu_request=cpu, priority=priority), *([event(end, 4, task, machine, priority=priority)] if end else [])]
    events = [
        event(10, 1, 0, 7, priority=2, cpu_request=0.9), event(30, 2, 0, 7, priority=2),
        *placed(1, 30, 0.1, 3), *placed(2, 5, 0.2, 2, 31), *placed(3, 5, 0.4, 9, 30), *placed(4, 5, 0.4, 9, machine=8), *placed(5, 31, 0.4, 9), *placed(6, 1, None, 9),
        event(50, 2, 9, 5),  # on a machine that nothing else knows
    ]
    usage = [window(30, 31, 1, cpu_rate=0.25), window(0, 30, 2, cpu_rate=0.5), window(0, 60, 0, cpu_rate=0.5), window(0, 60, 0, job=4, cpu_rate=0.125), window(0, 60, 2, cpu_rate=None), window(0, 60, 2, machine=8, cpu_rate=1.0)]
    found = facts.eviction_context(table(spark, "machine_events", MACHINES), table(spark, "task_events", [*events, events[1]]), table(spark, "task_usage", [*usage, usage[0]]))
    assert_same_rows(rows(found), [(1, 0, 7, 30, True, 1.0, 3, 0.3, 0.1, 0.375), (1, 9, 5, 50, None, None, 0, 0.0, 0.0, 0.0)])


@pytest.fixture()
def table_dir(tmp_path):
    return str(tmp_path / "findings")


def test_trace_integrity_audit(spark, table_dir):
    names = ("machine_events", "machine_attributes", "job_events", "task_events", "task_constraints", "task_usage")
    made = {
        "machine_events": MACHINES,
        "machine_attributes": [{"time": 0, "machine_id": 6, "attribute_name": "gpu", "attribute_deleted": False}],
        "job_events": [{"time": 0, "job_id": j, "event_type": 0} for j in (1, 1, 3)],
        "task_events": [event(10, 1, 0, 7), event(20, 4, 0, 7), event(40, 1, 1, 7), event(40, 1, 1, 7), event(1, 0, 0, job=2)],
        "task_constraints": [{"time": 0, "job_id": 1, "task_index": i, "comparison_operator": 0, "attribute_name": "gpu"} for i in (0, 5)],
        "task_usage": [window(10, 15), window(19, 25), window(20, 25), window(9, 15), window(15, 18, machine=8), window(15, 18, machine=8)],
    }
    found = rows(facts.trace_integrity_audit(spark, table_dir, *[table(spark, n, made[n]) for n in names]))
    assert dict((r, (n, b)) for r, n, b in found) == {
        "task_without_job": (3, 1), "job_without_task": (2, 1), "constraint_without_task": (2, 1),
        "unknown_machine": (3, 2), "placement_on_down_machine": (2, 1), "usage_outside_placement": (5, 3),
    }
    kept = spark.read.parquet(f"{table_dir}/version=*/broken=true")
    broken = rows(kept.where("rule = 'usage_outside_placement'").select("job_id", "task_index", "machine_id", "time"))
    assert sorted(broken) == [(1, 0, 7, 9), (1, 0, 7, 20), (1, 0, 8, 15)]
    assert sorted(rows(facts.trace_integrity_audit(spark, table_dir, *[table(spark, n, []) for n in names]))) == sorted((rule, 0, 0) for rule in facts.RULES)


def test_request_rightsizing(spark):
    submitted = lambda job, time, name="sort": {"time": time, "job_id": job, "event_type": 0, "logical_job_name": name}
    jobs = [submitted(1, 0), submitted(2, HOUR), submitted(3, 5 * HOUR), submitted(4, 5 * HOUR, "Sort"), submitted(5, 1, None), {**submitted(6, 9), "event_type": 1}]
    use = lambda job, end, cpu, memory=None: window(end - 5, end, job=job, cpu_rate=cpu, maximum_memory_usage=memory)
    usage = [
        use(1, HOUR, 0.2, 0.1), use(1, HOUR + 1, 0.6), use(2, 2 * HOUR, 0.3, 0.4), use(6, 3 * HOUR, None),
        use(3, 4 * HOUR, 0.9), use(3, 6 * HOUR, 0.8),  # measured before its own submission, too
        use(4, 6 * HOUR, 0.5), use(5, 9, 0.5),
    ]
    found = programs.request_rightsizing(table(spark, "job_events", [*jobs, jobs[0]]), table(spark, "task_events", [event(1, 0, job=2, cpu_request=0.5), event(2, 1, job=2, cpu_request=0.7)]), table(spark, "task_usage", [*usage, usage[0]]))
    assert_same_rows(rows(found), [
        (1, "sort", 0, 0, None, None, None, None, 0.6, 0.1),
        (2, "sort", HOUR, 1, 0.2, 0.1, 0.7, None, 0.3, 0.4),
        (3, "sort", 5 * HOUR, 3, 0.6, 0.4, None, None, 0.9, None),
        (4, "Sort", 5 * HOUR, 0, None, None, None, None, 0.5, None),
    ])
