"""Operators against brute-force versions on small inputs that include NULLs, ties and repeats."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from tracewright.operators import topk
from tracewright.operators.quantiles import lower_median_by
from tracewright.operators.ranges import with_positions
from tracewright.plans.machines import running_peak


def test_lower_median_matches_brute_force(spark):
    rng = random.Random(3)
    rows = []
    for key in [None, 1, 2, 3]:
        n = {None: 7, 1: 1, 2: 10, 3: 2000}[key]
        rows += [(key, rng.choice([None, rng.randint(0, 50)])) for _ in range(n)]
    rows += [(4, None)]
    df = spark.createDataFrame(rows, "k int, v int")
    got = {r.k: r.median for r in lower_median_by(df, "k", "v").collect()}
    expected = {}
    for key in {k for k, _ in rows}:
        vals = sorted(v for k, v in rows if k == key and v is not None)
        if vals:
            expected[key] = vals[math.ceil(len(vals) / 2) - 1]
    assert got == expected


def test_running_peak_matches_brute_force(spark):
    rng = random.Random(5)
    placements = []
    for _ in range(300):
        m = rng.choice([1, 2, 3])
        s = rng.randint(0, 20_000)
        e = rng.choice([None, s, s + rng.randint(1, 9_000)])
        placements.append((m, s, e, rng.choice([0.25, 0.5, 0.125, 0.0])))
    deltas = [(m, s, r) for m, s, _, r in placements] + [(m, e, -r) for m, _, e, r in placements if e is not None]
    df = spark.createDataFrame(deltas, "m int, t long, d double").withColumn("d", F.col("d").cast("decimal(38,18)"))
    got = {r.m: float(r.peak) for r in running_peak(df, "m", "t", "d", 1_000).collect()}
    for m in {p[0] for p in placements}:
        instants = sorted({p[1] for p in placements if p[0] == m})
        levels = [
            sum(r for mm, s, e, r in placements if mm == m and s <= t and (e is None or e > t)) for t in instants
        ]
        assert math.isclose(got[m], max(levels), abs_tol=1e-12)


@pytest.fixture
def ranges_kept_apart(spark):
    """Deals even small tables out over several tasks."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("fraction", [0.0001, 0.003, 0.25, 0.9, 1.0])
def test_top_fraction_over_ranges_of_ties(spark, ranges_kept_apart, fraction):
    rng = random.Random(9)
    rows = [(i, rng.choice([None, float("-inf"), *[x / 10 for x in range(6)]])) for i in range(2000)]
    top, k, n = topk.top_fraction(spark.createDataFrame(rows, "id long, x double"), "x", ["id"], fraction)
    expected = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))[: int(2000 * fraction)]
    assert (k, n) == (len(expected), 2000)
    assert sorted((r["rank"], r.id, r.x) for r in top.collect()) == [(i + 1, *r) for i, r in enumerate(expected)]


def test_positions_within_groups_across_ranges(spark, ranges_kept_apart, tmp_path):
    """One group holds most rows and most of them are equal, so it has to span several ranges."""
    rng = random.Random(4)
    rows = [(rng.choice([None, 1, 2, 2, 2, 2, 2]), rng.choice([None, 5, 5, 5, 5, 6])) for _ in range(3000)]
    spark.createDataFrame(rows, "g int, v int").repartition(5).write.parquet(str(tmp_path / "rows"))
    table = spark.read.parquet(str(tmp_path / "rows"))
    found = with_positions(table, [F.col("v").asc_nulls_first()], ["g"], ties=True).collect()
    order = lambda v: (v is not None, v or 0)
    for g in (None, 1, 2):
        own = sorted([(r.position, r.v, r.group_size) for r in found if r.g == g], key=lambda r: r[0])
        values = sorted([v for k, v in rows if k == g], key=order)
        assert own == [(i, v, len(values)) for i, v in enumerate(values)]
    assert with_positions(table.limit(0), [F.col("v")]).count() == 0


def test_median_of_ties_across_ranges(spark, ranges_kept_apart):
    rng = random.Random(8)
    rows = [(k, rng.choice([0, 7, 7, 7, rng.randint(0, 3000)])) for k in (None, "a", "a", "a", "b") for _ in range(1500)]
    got = {r.k: r.median for r in lower_median_by(spark.createDataFrame(rows, "k string, v int"), "k", "v").collect()}
    assert got == {key: sorted(v for k, v in rows if k == key)[math.ceil(sum(k == key for k, _ in rows) / 2) - 1] for key in (None, "a", "b")}
