"""Placements on a hand-sized trace made up for the tests; the answers were worked out on paper."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows
from tracewright.plans import attempts, constraints, interference
from tracewright.schemas import SCHEMAS

SECOND, HOUR = 1_000_000, 3_600_000_000


def table(spark, name, rows):
    """Rows given as dictionaries; what is left out is NULL."""
    fields = SCHEMAS[name].fieldNames()
    return spark.createDataFrame([tuple(row.get(f) for f in fields) for row in rows], SCHEMAS[name])


def event(time, kind, task=0, machine=None, job=1, **more):
    return {"time": time, "event_type": kind, "job_id": job, "task_index": task, "machine_id": machine, "priority": 0, **more}


def window(start, end, task=0, machine=7, job=1, **more):
    return {"start_time": start, "end_time": end, "job_id": job, "task_index": task, "machine_id": machine, **more}


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_cpu_seconds_by_outcome(spark):
    events = table(spark, "task_events", [event(0, 0, scheduling_class=2), event(10 * SECOND, 1, machine=7), event(20 * SECOND, 2), event(30 * SECOND, 1, machine=8)])
    early, first, same, second = [window(t * SECOND, (t + 4) * SECOND, cpu_rate=r) for t, r in ((9, 1.0), (10, 0.5), (18, 0.25), (30, None))]
    usage = table(spark, "task_usage", [early, first, first, same, second, window(5, 5, cpu_rate=9.0), window(0, 2 * SECOND, job=99, cpu_rate=0.0)])
    # The window that starts before the first placement has no outcome, nor has the running second one, which used nothing.
    assert_same_rows(rows(attempts.cpu_seconds_by_outcome(events, usage)), [(2, None, 1, 4.0, 4 / 7), (2, 2, 1, 3.0, 3 / 7), (None, None, 0, 0.0, None)])


def test_machine_failure_ratio(spark):
    ends = [(7, 0, 3), (7, 0, 4), (8, 0, 4), (8, 0, 6), (8, 9, 4), (9, 9, 2), (None, 9, 3), (9, 9, None)]
    made = [e for task, (machine, priority, end) in enumerate(ends) for e in [event(1, 1, task, machine, priority=priority), *([event(2, end, task, machine, priority=priority)] if end else [])]]
    found = rows(attempts.machine_failure_ratio(table(spark, "task_events", [*made, made[0]])))
    assert_same_rows(found, [(7, 2, 1, 1.0, 1.0), (8, 3, 1, 1.0, 1.0), (9, 1, 0, 0.0, None)])


def test_cluster_utilization_hourly(spark):
    machines = table(spark, "machine_events", [
        {"time": 0, "machine_id": 7, "event_type": 0, "cpus": 1.0, "memory": 0.5},
        {"time": HOUR + 5, "machine_id": 8, "event_type": 0, "cpus": 0.5, "memory": 0.5},
    ])
    quarter = HOUR // 4
    events = table(spark, "task_events", [
        event(quarter, 1, 0, 7, cpu_request=0.4, memory_request=0.1), event(quarter, 1, 0, 7, cpu_request=0.2), event(2 * HOUR + quarter, 4, 0, 7),
        event(HOUR, 1, 1, 8, cpu_request=0.8), event(HOUR + quarter, 1, 1, 8),  # placed again without an end, then in force for good at no request
    ])
    usage = table(spark, "task_usage", [window(3 * HOUR, 3 * HOUR + quarter, cpu_rate=0.8, canonical_memory_usage=0.4)])
    found = rows(attempts.cluster_utilization_hourly(machines, events, usage))
    assert_same_rows(found, [(0, 1.0, 0.3, 0.0, 0.5, 0.075, 0.0), (1, 1.0, 0.6, 0.0, 0.5, 0.1, 0.0), (2, 1.5, 0.1, 0.0, 1.0, 0.025, 0.0), (3, 1.5, 0.0, 0.2, 1.0, 0.0, 0.1)])


@pytest.mark.parametrize("operator, value, unmet", [(0, "7", 0), (0, "+07", 0), (0, "8", 1), (0, None, 0), (1, "7", 1), (1, "x", 0), (2, "8", 0), (2, "7", 1), (2, "9" * 40, 0), (3, "-" + "9" * 40, 0), (3, "7", 1), (3, "x", 1)])
def test_constraint_operators(spark, operator, value, unmet):
    made = {"time": 0, "machine_id": 7, "attribute_name": "disks", "attribute_value": "7", "attribute_deleted": False}
    wanted = {"time": 0, "job_id": 1, "task_index": 0, "comparison_operator": operator, "attribute_name": "disks", "attribute_value": value}
    found = constraints.placement_constraint_audit(table(spark, "task_events", [event(5, 1, 0, 7)]), table(spark, "task_constraints", [wanted, wanted]), table(spark, "machine_attributes", [made]))
    assert rows(found) == [(1, 0, 1, 7, 5, 1, unmet)]


def test_attributes_as_of_the_placement(spark):
    """The attribute is deleted just before the second placement and set again just after it."""
    attribute = lambda time, value, deleted=False: {"time": time, "machine_id": 7, "attribute_name": "gpu", "attribute_value": value, "attribute_deleted": deleted}
    wanted = [{"time": 0, "job_id": 1, "task_index": 0, "comparison_operator": op, "attribute_name": name} for op, name in ((0, "gpu"), (1, "gpu"), (1, "ssd"))]
    placements = [e for time in (10, 20, 30) for e in (event(time, 1, 0, 7), event(time + 1, 2, 0, 7))]
    found = constraints.placement_constraint_audit(
        table(spark, "task_events", [*placements, event(40, 1, 0, None), event(10, 1, 5, 7)]),
        table(spark, "task_constraints", wanted),
        table(spark, "machine_attributes", [attribute(10, "a"), attribute(19, None, True), attribute(21, "b"), attribute(19, "late")]),
    )
    assert sorted(rows(found)) == [(1, 0, 1, 7, 10, 3, 1), (1, 0, 2, 7, 20, 3, 1), (1, 0, 3, 7, 30, 3, 1)]
    only_gpu = constraints.placement_constraint_audit(table(spark, "task_events", placements), table(spark, "task_constraints", wanted[:1]), table(spark, "machine_attributes", [attribute(10, "a"), attribute(19, None, True), attribute(21, "b")]))
    assert [r[-1] for r in sorted(rows(only_gpu))] == [0, 1, 0]


def test_interference_suspects(spark):
    calm = [window(i * 300 * SECOND, (i + 1) * 300 * SECOND, 1, machine=1, cycles_per_instruction=1.0, cpu_rate=0.1) for i in range(9)]
    slow = window(250 * SECOND, 950 * SECOND, 0, cycles_per_instruction=5.0, cpu_rate=9.0)  # over four stretches of time
    steady = [window(0, SECOND, i, job=2, machine=2, cycles_per_instruction=3.3) for i in range(3)]
    near = [
        window(0, 300 * SECOND, 4, job=5, cpu_rate=0.2), window(300 * SECOND, 900 * SECOND, 4, job=5, cpu_rate=0.1),  # 50 s and 600 s: 70 in all
        window(0, 2000 * SECOND, 3, job=5, cpu_rate=0.05), window(950 * SECOND, 2000 * SECOND, 2, job=5, cpu_rate=9.0),  # 35, and one that only touches
        window(300 * SECOND, 400 * SECOND, 9, job=6, cpu_rate=0.7), window(250 * SECOND, 950 * SECOND, 1, cpu_rate=9.0), window(250 * SECOND, 950 * SECOND, 1, job=8, machine=3, cpu_rate=9.0),  # 70 as well; own job; elsewhere
    ]
    found = rows(interference.cpi_interference_suspects(table(spark, "task_usage", [*calm, slow, slow, *steady, *near])))
    assert_same_rows(found, [(1, 0, 7, 250 * SECOND, 950 * SECOND, 5.0, 1.4, 5, 4, 70.0)])
    [alone] = rows(interference.cpi_interference_suspects(table(spark, "task_usage", [*calm, slow])))
    assert alone[-3:] == (None, None, None)
