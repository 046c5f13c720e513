"""Inputs whose right answer is easy to miss: steady values, long chains, late line ends and awkward text."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tracewright.functions.columns import pearson
from tracewright.operators import steps
from tracewright.operators.components import connected_components
from tracewright.plans import lifecycle, programs, usage
from tracewright.schemas import schema
from tracewright.sources.lines import split_positional, split_trimmed
from tracewright.sources.shards import read_shards, write_shards


def test_equal_means_of_different_lengths_have_no_correlation(spark):
    rows = [(i, 0.1, float(i)) for i in range(6) for _ in range(i + 1)]
    means = spark.createDataFrame(rows, "k int, x double, y double").groupBy("k").agg(F.avg("x").alias("x"), F.avg("y").alias("y"))
    assert means.agg(pearson("x", "y")).first()[0] is None


def test_steady_machine_has_no_anomaly(spark):
    hour = 3_600_000_000
    row = {f.name: None for f in schema("task_usage").fields}
    rows = [row | {"start_time": h * hour + k * hour // 12, "end_time": h * hour + (k + 1) * hour // 12, "job_id": 1, "task_index": h % 3, "machine_id": 5, "cpu_rate": 0.7} for h in range(31) for k in range(12)]
    assert usage.anomalous_machine_hours(spark.createDataFrame([tuple(r.values()) for r in rows], schema("task_usage"))).count() == 0


def test_long_chain_of_users_is_one_component(spark):
    # User k runs programs k and k + 1; the least user stands at the far end of the chain.
    rows = [(f"u{999 - k}", f"p{j}") for k in range(300) for j in (k, k + 1)]
    found = programs.user_program_components(spark.createDataFrame(rows, "user string, logical_job_name string")).collect()
    assert len(found) == 300 and {(r.component, r.n_users) for r in found} == {("u700", 300)}


def test_components_of_odd_edges(spark):
    edges = [(1, 1), (2, 3), (3, 4), (4, 2), (9, 7), (7, 7), (None, 5), (2, 3)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert sorted(map(tuple, found.collect())) == [(1, 1), (2, 2), (3, 2), (4, 2), (7, 7), (9, 7)]


def test_one_carriage_return_is_dropped(spark):
    lines = spark.createDataFrame([("a,0\r\r",), ("a,0\r",)], "line string")
    assert [r[0][1] for r in lines.select(split_trimmed(F.col("line"))).collect()] == ["0\r", "0"]
    assert [r[0][1] for r in lines.select(split_positional(F.col("line"))).collect()] == ["0\r", "0"]


def test_numbers_with_suffixes_are_not_numbers(spark):
    texts = spark.createDataFrame([("5d",), ("NaN",), ("2.5e1",), ("1\n",)], "x string")
    assert [r.x for r in steps.with_numeric(texts, "x").collect()] == [None, None, 25.0, None]


def _machines(spark, platforms):
    return spark.createDataFrame([(i, 1, 0, p, 0.5, 0.25) for i, p in enumerate(platforms)], schema("machine_events"))


def test_shards_keep_spaces_and_empty_text(spark, tmp_path):
    platforms = [" x ", "", None, 'a "quoted", one', "\t"]
    write_shards(_machines(spark, platforms), str(tmp_path / "t"), "machine_events", 1)
    folder = tmp_path / "t" / "machine_events"
    assert list(folder.glob("*.csv"))
    assert [r.platform_id for r in read_shards(spark, str(tmp_path / "t"), "machine_events").orderBy("time").collect()] == platforms


def test_shards_refuse_line_breaks(spark, tmp_path):
    with pytest.raises(Exception, match="line break"):
        write_shards(_machines(spark, ["a\nb"]), str(tmp_path / "t"), "machine_events", 1)


def test_placements_in_order(spark):
    events = [(10, 7, 1), (10, 7, 1), (20, None, 2), (30, 8, 1), (30, 6, 1), (40, 8, 2), (45, 8, 5), (50, 9, 1), (5, None, 3)]
    rows = [(t, None, 1, 0, m, e, None, None, 0, None, None, None, None) for t, m, e in events]
    found = lifecycle.task_resubmission_chains(spark.createDataFrame(rows, schema("task_events"))).orderBy("attempt").collect()
    assert [tuple(r)[2:] for r in found] == [(1, 7, 10, 20, 2, 0), (2, 6, 30, 40, 2, 1), (3, 9, 50, None, None, 2)]
