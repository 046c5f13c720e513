"""Estimates, samples, graph components and models, checked against exact answers and held-out data."""

from __future__ import annotations

import math
import os

import duckdb
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, duckdb_rows
from tracewright.plans import approx, classes, learning, programs
from tracewright.sources.tables import read_table

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_quantiles_within_rank_error(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    got = {r.machine_id: r for r in approx.approx_cpu_rate_quantiles(read_table(spark, root, "task_usage")).collect()}
    con = duckdb.connect()
    values = con.sql(
        f"SELECT machine_id, list(cpu_rate ORDER BY cpu_rate) FROM '{root}/task_usage.parquet' "
        "WHERE cpu_rate IS NOT NULL GROUP BY machine_id"
    ).fetchall()
    assert set(got) == {m for m, _ in values}
    for machine, vals in values:
        n = len(vals)
        row = got[machine]
        assert row.n_values == n
        for q, est in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            positions = [i + 1 for i, v in enumerate(vals) if v == est]
            assert positions, f"estimate {est} is not a value of machine {machine}"
            assert min(abs(r - q * n) for r in positions) <= 0.01 * n + 1


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_tasks_within_five_percent(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    got = {r.day: r for r in approx.approx_distinct_tasks_daily(read_table(spark, root, "task_usage")).collect()}
    exact = duckdb.sql(
        f"SELECT start_time // 86400000000 AS day, count(*), count(DISTINCT (job_id, task_index)) "
        f"FROM '{root}/task_usage.parquet' GROUP BY 1"
    ).fetchall()
    assert set(got) == {d for d, _, _ in exact}
    for day, n_rows, n_tasks in exact:
        assert got[day].n_rows == n_rows
        assert abs(got[day].approx_tasks - n_tasks) <= 0.05 * n_tasks


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_jobs_bounds(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    got = {r.job_id: r.est_rows for r in approx.approx_heavy_jobs(read_table(spark, root, "task_usage")).collect()}
    counts = dict(duckdb.sql(f"SELECT job_id, count(*) FROM '{root}/task_usage.parquet' GROUP BY 1").fetchall())
    total = sum(counts.values())
    for job, n in counts.items():
        if n >= 0.01 * total:
            assert job in got
        if n < 0.005 * total:
            assert job not in got
    for job, est in got.items():
        assert abs(est - counts[job]) <= 0.005 * total


@pytest.mark.parametrize("folder", FOLDERS)
def test_stratified_sample(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    events = read_table(spark, root, "task_events")
    sample = classes.sample_tasks_by_class(events)
    rows = sample.collect()
    assert len({(r.job_id, r.task_index) for r in rows}) == len(rows)
    population = classes.task_class_eviction(events).groupBy("first_class").count().collect()
    taken = {}
    for r in rows:
        taken[r.first_class] = taken.get(r.first_class, 0) + 1
    for r in population:
        c = taken.get(r.first_class, 0)
        assert abs(c - 0.1 * r["count"]) <= 3 * math.sqrt(0.09 * r["count"]) + 1
    assert sorted(map(tuple, classes.sample_tasks_by_class(events).collect())) == sorted(map(tuple, rows))
    truth = {(r.job_id, r.task_index): r.first_class for r in classes.task_class_eviction(events).collect()}
    assert all(truth[(r.job_id, r.task_index)] == r.first_class for r in rows)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_components_match_transitive_closure(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    got = programs.user_program_components(read_table(spark, root, "job_events"))
    columns, expected = duckdb_rows(root, programs.USER_PROGRAM_COMPONENTS_SQL)
    assert got.columns == columns
    assert_same_rows([tuple(r) for r in got.collect()], expected)


def test_components_of_a_chain(spark):
    # Made-up users and program names for the test: a chain a-x-b-y-c and a lone pair d-z.
    rows = [("a", "x"), ("b", "x"), ("b", "y"), ("c", "y"), ("d", "z"), (None, "x"), ("e", None)]
    df = spark.createDataFrame(rows, "user string, logical_job_name string")
    got = sorted(tuple(r) for r in programs.user_program_components(df).collect())
    assert got == [("a", "a", 3), ("b", "a", 3), ("c", "a", 3), ("d", "d", 1)]


def test_eviction_model_held_out_auc(spark, data_dir):
    events = read_table(spark, os.path.join(data_dir, "sf0.01"), "task_events")
    scored = learning.predict_eviction(events)
    assert scored.count() == events.select("job_id", "task_index").distinct().count()
    held_out = scored.where(F.col("job_id") % 2 == 1).withColumn("label", F.col("evicted").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="eviction_probability", labelCol="label").evaluate(held_out)
    assert auc >= 0.70
    bounds = scored.agg(F.min("eviction_probability"), F.max("eviction_probability")).first()
    assert 0.0 <= bounds[0] <= bounds[1] <= 1.0


def test_cpu_model_beats_mean_on_held_out(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    pred = learning.predict_task_cpu(read_table(spark, root, "task_events"), read_table(spark, root, "task_usage"))
    train_mean = pred.where(F.col("job_id") % 2 == 0).agg(F.avg("mean_cpu_rate")).first()[0]
    test = pred.where(F.col("job_id") % 2 == 1)
    mse = test.agg(F.avg((F.col("mean_cpu_rate") - F.col("predicted_cpu_rate")) ** 2)).first()[0]
    base = test.agg(F.avg((F.col("mean_cpu_rate") - F.lit(train_mean)) ** 2)).first()[0]
    assert mse <= 0.9 * base


def test_usage_clusters_cover_tasks(spark, data_dir):
    usage = read_table(spark, os.path.join(data_dir, "sf0.01"), "task_usage")
    clusters = learning.usage_profile_clusters(usage, k=4)
    assert clusters.select("cluster").distinct().count() <= 4
    assert clusters.count() == usage.where("cpu_rate IS NOT NULL AND canonical_memory_usage IS NOT NULL").select(
        "job_id", "task_index"
    ).distinct().count()


def test_usage_clusters_explain_most_variance(spark, data_dir):
    usage = read_table(spark, os.path.join(data_dir, "sf0.01"), "task_usage")
    clusters = learning.usage_profile_clusters(usage, k=4).toPandas()
    feats = clusters[["mean_cpu_rate", "mean_canonical_memory"]]
    z = (feats - feats.mean()) / feats.std(ddof=0)
    total = float((z**2).sum().sum())
    within = 0.0
    for _, group in z.groupby(clusters["cluster"]):
        within += float(((group - group.mean()) ** 2).sum().sum())
    assert within < 0.5 * total
