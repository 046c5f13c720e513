"""Overcommit from hand-built task events, against a brute-force sweep over instants."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from tracewright.plans import machines
from tracewright.schemas import SCHEMAS


def _events(rng):
    # Made-up placements: schedule rows, ends of several kinds, repeats and ties at one instant.
    rows = []
    for job in range(4):
        for task in range(6):
            t = rng.randint(0, 50)
            for _ in range(rng.randint(1, 3)):
                m = rng.choice([1, 2, 3, None])
                req = rng.choice([0.25, 0.5, None])
                rows.append((t, None, job, task, m, 1, "u", 0, 0, req, 0.1, 0.1, None))
                end = t + rng.choice([0, 5, 20])
                if rng.random() < 0.7:
                    rows.append((end, None, job, task, m, rng.choice([2, 3, 4, 5, 6]), "u", 0, 0, req, 0.1, 0.1, None))
                t = end + rng.randint(0, 10)
    rows += rows[:5]
    return rows


def _brute(rows):
    distinct = sorted(set(rows), key=lambda r: (r[2], r[3], r[0], r[5]))
    placements = []
    for r in distinct:
        if r[5] == 1 and r[4] is not None:
            ends = [x[0] for x in distinct if (x[2], x[3]) == (r[2], r[3]) and 2 <= x[5] <= 6 and x[0] >= r[0]]
            placements.append((r[4], r[0], min(ends) if ends else None, r[9] or 0.0))
    peaks = {}
    for m in {p[0] for p in placements}:
        mine = [p for p in placements if p[0] == m]
        instants = {p[1] for p in mine} | {p[2] for p in mine if p[2] is not None}
        peaks[m] = max(sum(p[3] for p in mine if p[1] <= t and (p[2] is None or p[2] > t)) for t in instants)
    return peaks


def test_overcommit_matches_brute_force(spark):
    rng = random.Random(21)
    rows = _events(rng)
    te = spark.createDataFrame(rows, SCHEMAS["task_events"])
    me = spark.createDataFrame([(0, 1, 0, "p", 0.5, 1.0), (0, 2, 0, "p", 1.0, 1.0)], SCHEMAS["machine_events"])
    got = {r.machine_id: r for r in machines.machine_overcommit(te, me).collect()}
    expected = _brute(rows)
    assert set(got) == set(expected)
    for m, peak in expected.items():
        assert math.isclose(got[m].peak_requested_cpus, peak, abs_tol=1e-12)
        cap = {1: 0.5, 2: 1.0}.get(m)
        assert got[m].capacity_cpus == cap
        assert got[m].overcommitted == (None if cap is None else peak > cap)
    assert machines.machine_overcommit(te, me).where(F.col("machine_id").isNull()).count() == 0
