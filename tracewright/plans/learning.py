"""Models over per-task features: eviction risk, CPU use, and usage-profile clusters.

Features are per-task aggregates computed by Spark; models are Spark ML
estimators, so training and scoring are distributed. Tasks of even job ids
train a model and every task is scored, which leaves the odd job ids as a
held-out set for checking accuracy.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracewright.operators.tasks import task_mean_usage
from tracewright.schemas import EVICT, TASK_KEY

SUBMISSION_FEATURES = [
    "priority",
    "scheduling_class",
    "cpu_request",
    "memory_request",
    "disk_space_request",
    "different_machines_restriction",
]


def submission_features(task_events: DataFrame) -> DataFrame:
    """Per task: the attributes of its first row by (time, event_type), and whether it was ever evicted.

    NULL features become -1, a value no real attribute takes, so the trees
    can split missing values off.
    """
    first = F.min_by(
        F.struct(*[F.col(c) for c in SUBMISSION_FEATURES]),
        F.struct("time", "event_type", *[F.col(c).isNotNull() for c in SUBMISSION_FEATURES], *SUBMISSION_FEATURES),
    )
    per_task = task_events.groupBy(*TASK_KEY).agg(
        first.alias("f"), F.max(F.col("event_type") == EVICT).alias("evicted")
    )
    cols = [F.coalesce(F.col(f"f.{c}").cast("double"), F.lit(-1.0)).alias(c) for c in SUBMISSION_FEATURES]
    return per_task.select(*TASK_KEY, "evicted", *cols)


def _is_training(c: str = "job_id") -> Column:
    return F.col(c) % 2 == 0


def predict_eviction(task_events: DataFrame, seed: int = 11) -> DataFrame:
    """Each task's probability of being evicted, from what is known at its submission.

    A random forest of shallow trees with a floor on leaf size: the label is
    noisy and the signal is mostly priority and class, so averaging many
    small trees generalises better than deep boosted ones.
    """
    data = submission_features(task_events).withColumn("label", F.col("evicted").cast("double"))
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=SUBMISSION_FEATURES, outputCol="features"),
            RandomForestClassifier(
                labelCol="label", featuresCol="features", numTrees=300, maxDepth=6, minInstancesPerNode=20, seed=seed
            ),
        ]
    ).fit(data.where(_is_training()))
    scored = model.transform(data)
    return scored.select(
        *TASK_KEY,
        F.col("evicted"),
        vector_to_array("probability")[1].alias("eviction_probability"),
    )


CPU_FEATURES = ["priority", "scheduling_class", "cpu_request", "memory_request", "disk_space_request"]


def predict_task_cpu(task_events: DataFrame, task_usage: DataFrame, seed: int = 13) -> DataFrame:
    """Predicted mean CPU rate of each task present in both tables, beside its measured mean."""
    features = submission_features(task_events).select(*TASK_KEY, *CPU_FEATURES)
    labels = task_mean_usage(task_usage).select(*TASK_KEY, "mean_cpu_rate").where(F.col("mean_cpu_rate").isNotNull())
    data = features.join(labels, TASK_KEY, "inner")
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=CPU_FEATURES, outputCol="features"),
            RandomForestRegressor(
                labelCol="mean_cpu_rate", featuresCol="features", numTrees=100, maxDepth=5, minInstancesPerNode=10,
                seed=seed,
            ),
        ]
    ).fit(data.where(_is_training()))
    return model.transform(data).select(*TASK_KEY, "mean_cpu_rate", F.col("prediction").alias("predicted_cpu_rate"))


def usage_profile_clusters(task_usage: DataFrame, k: int = 4, seed: int = 17) -> DataFrame:
    """Cluster tasks by mean CPU rate and mean canonical memory (standardised), with k-means.

    Tasks without both means are left out; ``cluster`` is the k-means cluster index.
    """
    means = task_mean_usage(task_usage).select(*TASK_KEY, "mean_cpu_rate", "mean_canonical_memory").where(
        F.col("mean_cpu_rate").isNotNull() & F.col("mean_canonical_memory").isNotNull()
    )
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=["mean_cpu_rate", "mean_canonical_memory"], outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster"),
        ]
    ).fit(means)
    return model.transform(means).select(
        *TASK_KEY, "mean_cpu_rate", "mean_canonical_memory", F.col("cluster").cast("bigint").alias("cluster")
    )
