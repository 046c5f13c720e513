"""Top consumers: hot (machine, CPU rate) pairs, the evictions on those machines, top tasks by usage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracewright.operators import tasks as per_task
from tracewright.operators.topk import top_by_metric, top_fraction
from tracewright.schemas import EVICT, TASK_KEY
from tracewright.sources.tables import reliable_checkpoint

HOT_PAIR_FRACTION = 0.0001


def rate_pairs(task_usage: DataFrame) -> DataFrame:
    """Distinct (machine_id, cpu_rate) measurement pairs; a NULL rate is one value."""
    return task_usage.select("machine_id", "cpu_rate").distinct()


def hot_rate_pairs(task_usage: DataFrame, fraction: float = HOT_PAIR_FRACTION) -> tuple[DataFrame, int, int]:
    """The top ``fraction`` of distinct (machine, CPU rate) pairs, with k and the pair count.

    Pairs are de-duplicated first and then ordered by rate descending (NULL
    last) and machine ascending, so the cut is deterministic. The pairs are
    written once to the shared work folder, since the count, the quantile cut
    and the ranking all read them.
    """
    pairs = reliable_checkpoint(rate_pairs(task_usage), "rate_pairs")
    return top_fraction(pairs, "cpu_rate", ["machine_id"], fraction)


def hot_machine_rate_pairs(task_usage: DataFrame, fraction: float = HOT_PAIR_FRACTION) -> DataFrame:
    """The highest (machine, CPU rate) pairs, ranked 1..k; empty when k is 0."""
    hot, _, _ = hot_rate_pairs(task_usage, fraction)
    return hot.select("rank", "machine_id", "cpu_rate")


HOT_MACHINE_RATE_PAIRS_SQL = """
WITH p AS (SELECT DISTINCT machine_id, cpu_rate FROM task_usage),
     k AS (SELECT floor(count(*) * 0.0001)::BIGINT AS k FROM p),
     r AS (SELECT row_number() OVER (ORDER BY cpu_rate DESC NULLS LAST, machine_id ASC) AS rank,
                  machine_id, cpu_rate FROM p)
SELECT rank, machine_id, cpu_rate FROM r WHERE rank <= (SELECT k FROM k)
"""


def _hot_evictions(task_events: DataFrame, hot: DataFrame) -> DataFrame:
    """Eviction rows with a flag for a hot machine; the planner picks the join by the size of both sides."""
    machines = hot.select("machine_id").distinct().withColumn("_hot", F.lit(True))
    evictions = task_events.where(F.col("event_type") == EVICT).select(*TASK_KEY, "machine_id")
    return evictions.join(machines, "machine_id", "left")


def hot_machine_evicted_tasks(task_events: DataFrame, task_usage: DataFrame, fraction: float = HOT_PAIR_FRACTION) -> DataFrame:
    """Distinct evicted (job, task, machine) triples on machines that hold a hot CPU-rate pair."""
    hot, _, _ = hot_rate_pairs(task_usage, fraction)
    flagged = _hot_evictions(task_events, hot)
    return flagged.where(F.col("_hot")).select(*TASK_KEY, "machine_id").distinct()


HOT_MACHINE_EVICTED_TASKS_SQL = f"""
SELECT DISTINCT job_id, task_index, machine_id FROM task_events
WHERE event_type = 2 AND machine_id IN (SELECT machine_id FROM ({HOT_MACHINE_RATE_PAIRS_SQL}))
"""


def hot_machine_evictions(task_events: DataFrame, task_usage: DataFrame, fraction: float = HOT_PAIR_FRACTION) -> DataFrame:
    """The counts behind evictions on heavily loaded machines, in one row.

    n_hot_pairs is k, n_pairs the distinct (machine, rate) pairs, n_eviction_events
    every eviction row (repeats counted) and n_hot_evictions the distinct evicted
    (job, task, machine) triples on a hot machine. The two eviction counts have
    different units and are not divided. Both come from one aggregate over the
    eviction rows, joined to the hot machines without multiplying rows.
    """
    hot, k, n_pairs = hot_rate_pairs(task_usage, fraction)
    flagged = _hot_evictions(task_events, hot)
    return flagged.agg(
        F.lit(k).cast("bigint").alias("n_hot_pairs"),
        F.lit(n_pairs).cast("bigint").alias("n_pairs"),
        F.count(F.lit(1)).alias("n_eviction_events"),
        F.count_distinct(F.when(F.col("_hot"), F.col("job_id")), "task_index", "machine_id").alias(
            "n_hot_evictions"
        ),
    )


HOT_MACHINE_EVICTIONS_SQL = f"""
SELECT (SELECT floor(count(*) * 0.0001)::BIGINT FROM (SELECT DISTINCT machine_id, cpu_rate FROM task_usage)) AS n_hot_pairs,
       (SELECT count(*) FROM (SELECT DISTINCT machine_id, cpu_rate FROM task_usage)) AS n_pairs,
       (SELECT count(*) FROM task_events WHERE event_type = 2) AS n_eviction_events,
       (SELECT count(*) FROM ({HOT_MACHINE_EVICTED_TASKS_SQL})) AS n_hot_evictions
"""


def _top_tasks(task_usage: DataFrame, mean_col: str, k: int) -> DataFrame:
    means = per_task.task_mean_usage(task_usage).select(*TASK_KEY, mean_col)
    return top_by_metric(means, mean_col, TASK_KEY, k, rank_col="rank").select("rank", *TASK_KEY, mean_col)


def top_cpu_tasks(task_usage: DataFrame, k: int = 1000) -> DataFrame:
    """The k tasks with the highest mean CPU rate, NULL means last, ties by task key."""
    return _top_tasks(task_usage, "mean_cpu_rate", k)


def _top_tasks_sql(measure: str, out: str, k: int = 1000) -> str:
    return f"""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY {out} DESC NULLS LAST, job_id, task_index) AS rank,
         job_id, task_index, {out}
  FROM (SELECT job_id, task_index, avg({measure}) AS {out} FROM task_usage GROUP BY job_id, task_index))
WHERE rank <= {k}
"""


TOP_CPU_TASKS_SQL = _top_tasks_sql("cpu_rate", "mean_cpu_rate")


def top_memory_tasks(task_usage: DataFrame, k: int = 1000) -> DataFrame:
    """The k tasks with the highest mean canonical memory usage, NULL means last, ties by task key."""
    return _top_tasks(task_usage, "mean_canonical_memory", k)


TOP_MEMORY_TASKS_SQL = _top_tasks_sql("canonical_memory_usage", "mean_canonical_memory")


def top_consumer_overlap(task_usage: DataFrame, k_cpu: int = 1000, k_memory: int = 1000) -> DataFrame:
    """How many tasks are both in the top k by mean CPU rate and the top k by mean canonical memory.

    One per-task aggregate, stored, feeds both rankings; each top set holds at most k
    rows, so their join is small.
    """
    means = per_task.task_mean_usage(task_usage).select(*TASK_KEY, "mean_cpu_rate", "mean_canonical_memory")
    means = reliable_checkpoint(means, "task_means")
    top_cpu = top_by_metric(means, "mean_cpu_rate", TASK_KEY, k_cpu).select(*TASK_KEY)
    top_mem = top_by_metric(means, "mean_canonical_memory", TASK_KEY, k_memory).select(*TASK_KEY)
    both = top_cpu.join(top_mem, TASK_KEY, "inner")
    return both.agg(
        F.lit(k_cpu).cast("bigint").alias("k_cpu"),
        F.lit(k_memory).cast("bigint").alias("k_memory"),
        F.count(F.lit(1)).alias("n_overlap"),
    )


TOP_CONSUMER_OVERLAP_SQL = f"""
SELECT 1000::BIGINT AS k_cpu, 1000::BIGINT AS k_memory, count(*) AS n_overlap
FROM ({_top_tasks_sql('cpu_rate', 'mean_cpu_rate')}) a
JOIN ({_top_tasks_sql('canonical_memory_usage', 'mean_canonical_memory')}) b USING (job_id, task_index)
"""
