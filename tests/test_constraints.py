"""Constraint eligibility on hand-built machines and constraints, against a brute-force count."""

from __future__ import annotations

from tracewright.plans import constraints
from tracewright.schemas import SCHEMAS

# Made-up machines, attributes and constraints for the test.
MACHINE_EVENTS = [(0, m, 0, "p", 0.5, 0.5) for m in range(1, 7)] + [(5, 6, 1, "p", 0.5, 0.5)]
ATTRIBUTES = [
    (0, 1, "a", "7", False),
    (0, 2, "a", "007", False),
    (0, 3, "a", "12", False),
    (0, 4, "a", "x", False),
    (0, 5, "b", None, False),
    (0, 6, "a", "7", False),
    (0, 3, "c", "1", False),
    (1, 3, "c", None, True),
]
CONSTRAINTS = [
    (0, 10, 0, 0, "a", "7"),
    (0, 10, 1, 0, "a", "7"),
    (0, 11, 0, 1, "a", "7"),
    (0, 12, 0, 2, "a", "10"),
    (0, 12, 0, 3, "a", "+7"),
    (0, 13, 0, 0, "b", None),
    (0, 13, 1, 0, "a", None),
    (0, 14, 0, 0, "a", "x"),
    (0, 14, 0, 2, "a", "x"),
    (0, 15, 0, 0, "c", "1"),
    (0, 15, 0, 1, "zz", "1"),
]


def _as_int(v):
    if v is None:
        return None
    t = v[1:] if v[:1] in "+-" else v
    return int(v) if t.isdigit() else None


def _brute(op, name, value):
    up = {m for _, m, _, _, _, _ in MACHINE_EVENTS} - {6}
    state = {}
    for t, m, n, v, deleted in sorted(ATTRIBUTES, key=lambda r: (r[0], r[4])):
        if deleted:
            state.pop((m, n), None)
        else:
            state[(m, n)] = v
    count = 0
    for m in up:
        holds = (m, name) in state
        mv = state.get((m, name))
        if value is None:
            eq = holds
        elif _as_int(value) is not None and _as_int(mv) is not None:
            eq = holds and _as_int(value) == _as_int(mv)
        else:
            eq = holds and mv == value
        ints = holds and _as_int(value) is not None and _as_int(mv) is not None
        ok = {
            0: eq,
            1: not eq,
            2: ints and _as_int(mv) < _as_int(value),
            3: ints and _as_int(mv) > _as_int(value),
        }[op]
        count += ok
    return count


def test_eligibility_matches_brute_force(spark):
    me = spark.createDataFrame(MACHINE_EVENTS, SCHEMAS["machine_events"])
    ma = spark.createDataFrame(ATTRIBUTES, SCHEMAS["machine_attributes"])
    tc = spark.createDataFrame(CONSTRAINTS, SCHEMAS["task_constraints"])
    got = {
        (r.comparison_operator, r.attribute_name, r.attribute_value): (r.n_eligible, r.n_tasks)
        for r in constraints.constraint_eligible_machines(tc, ma, me).collect()
    }
    keys = {(op, n, v) for _, _, _, op, n, v in CONSTRAINTS}
    assert set(got) == keys
    for op, name, value in keys:
        tasks = len({(j, t) for _, j, t, o, n, v in CONSTRAINTS if (o, n, v) == (op, name, value)})
        assert got[(op, name, value)] == (_brute(op, name, value), tasks), (op, name, value)
