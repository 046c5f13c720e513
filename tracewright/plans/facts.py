"""Placements in their surroundings: one wide row for each, what was around evicted ones, and whether the tables agree on them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracewright.operators.intervals import holding
from tracewright.operators.tasks import task_summary
from tracewright.plans.attempts import attempts_in_force, requests_when_placed, usage_per_attempt
from tracewright.plans.lifecycle import TASK_RESUBMISSION_CHAINS_SQL, task_resubmission_chains
from tracewright.plans.machines import MACHINE_STATE_HISTORY_SQL, machine_state_history
from tracewright.schemas import EVICT, TASK_KEY
from tracewright.sources.tables import reliable_checkpoint
from tracewright.sources.versioned import write_version


def with_machine_state(rows: DataFrame, machine_events: DataFrame, time: str) -> DataFrame:
    """``rows`` with ``is_up``, ``cpus`` and ``memory`` of their ``machine_id`` as they were at ``time``; NULL before its first event.

    Of a machine's states only the last of those that began by then is still valid, so no row is doubled.
    """
    states = machine_state_history(machine_events).select(F.col("machine_id").alias("_machine"), "valid_from", "valid_to", "is_up", "cpus", "memory")
    valid = (F.col("valid_from") <= F.col(time)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col(time)))
    return rows.join(states, (F.col("machine_id") == F.col("_machine")) & valid, "left").drop("_machine", "valid_from", "valid_to")


def placement_facts(machine_events: DataFrame, task_events: DataFrame, task_constraints: DataFrame, task_usage: DataFrame) -> DataFrame:
    """One row per placement: who asked for what, the machine as it was then, what the task used and how it ended.

    Everything joined to the placements has at most one row for each, so none is lost or doubled.
    """
    attempts = reliable_checkpoint(task_resubmission_chains(task_events).drop("prior_evictions"), "attempts")
    wanted = task_constraints.select(*TASK_KEY, "comparison_operator", "attribute_name", "attribute_value").distinct()
    used = usage_per_attempt(attempts, task_usage).drop("end_event_type")
    facts = (
        attempts.join(used, [*TASK_KEY, "attempt"], "left")
        .join(requests_when_placed(task_events), [*TASK_KEY, "start_time"], "left")
        .join(task_summary(task_events).select(*TASK_KEY, "user", "first_class", "priority"), TASK_KEY, "left")
        .join(wanted.groupBy(*TASK_KEY).agg(F.count(F.lit(1)).alias("n_constraints")), TASK_KEY, "left")
    )
    return with_machine_state(facts, machine_events, "start_time").select(
        *TASK_KEY, "attempt", "machine_id", "start_time", "end_time", "end_event_type",
        "user", "first_class", "priority", "cpu_request", "memory_request",
        F.coalesce("n_constraints", F.lit(0)).cast("bigint").alias("n_constraints"),
        F.col("cpus").alias("machine_cpus"), F.col("memory").alias("machine_memory"),
        F.coalesce("n_windows", F.lit(0)).cast("bigint").alias("n_windows"), F.coalesce("cpu_seconds", F.lit(0.0)).alias("cpu_seconds"), "peak_memory",
    )


def write_placement_facts(spark: SparkSession, table_dir: str, *tables: DataFrame) -> DataFrame:
    """Write :func:`placement_facts` as a new version of the table in ``table_dir`` and read it; a failed run leaves the last one in force."""
    return spark.read.parquet(write_version(placement_facts(*tables), table_dir))


_TASK_FACTS_SQL = """
SELECT job_id, task_index, min(user) AS user,
       arg_min_null(scheduling_class, (time, event_type, scheduling_class IS NOT NULL, coalesce(scheduling_class, 0))) AS first_class,
       arg_min_null(priority, (time, event_type, priority IS NOT NULL, coalesce(priority, 0))) AS priority
FROM task_events GROUP BY job_id, task_index
"""

PLACEMENT_FACTS_SQL = f"""
WITH a AS ({TASK_RESUBMISSION_CHAINS_SQL}),
r AS (SELECT job_id, task_index, time AS start_time, max(cpu_request) AS cpu_request, max(memory_request) AS memory_request
      FROM task_events WHERE event_type = 1 GROUP BY ALL),
k AS (SELECT job_id, task_index, count(*) AS n FROM (SELECT DISTINCT job_id, task_index, comparison_operator, attribute_name, attribute_value FROM task_constraints) GROUP BY ALL),
h AS (SELECT machine_id, valid_from, arg_max_null(cpus, seq) AS cpus, arg_max_null(memory, seq) AS memory FROM ({MACHINE_STATE_HISTORY_SQL}) GROUP BY ALL),
u AS (SELECT w.job_id, w.task_index, a.attempt, count(*) AS n, sum(coalesce(cpu_rate, 0) * (w.end_time - w.start_time) / 1e6) AS secs, max(maximum_memory_usage) AS peak
      FROM (SELECT DISTINCT * FROM task_usage WHERE end_time > start_time) w
      ASOF JOIN a ON w.job_id = a.job_id AND w.task_index = a.task_index AND w.start_time >= a.start_time GROUP BY ALL)
SELECT a.job_id, a.task_index, a.attempt, a.machine_id, a.start_time, a.end_time, a.end_event_type, t.user, t.first_class, t.priority,
       r.cpu_request, r.memory_request, coalesce(k.n, 0) AS n_constraints, h.cpus AS machine_cpus, h.memory AS machine_memory,
       coalesce(u.n, 0) AS n_windows, coalesce(u.secs, 0) AS cpu_seconds, u.peak AS peak_memory
FROM a LEFT JOIN r USING (job_id, task_index, start_time) LEFT JOIN k USING (job_id, task_index) LEFT JOIN u USING (job_id, task_index, attempt)
LEFT JOIN ({_TASK_FACTS_SQL}) t USING (job_id, task_index)
ASOF LEFT JOIN h ON a.machine_id = h.machine_id AND a.start_time >= h.valid_from
"""


def eviction_context(machine_events: DataFrame, task_events: DataFrame, task_usage: DataFrame) -> DataFrame:
    """For every eviction, how full its machine was at that moment and how much of it tasks of higher priority had requested.

    Evictions meet the placements in force and the usage windows of their machine and
    moment only, and what they find is summed where it is found. An evicted task has
    no placement in force at that moment, but may have a usage window that is left out.
    """
    key = [*TASK_KEY, "machine_id", "time"]
    priorities = task_summary(task_events).select(*TASK_KEY, "priority")
    evicted = task_events.where((F.col("event_type") == EVICT) & F.col("machine_id").isNotNull()).select(*key).distinct()
    evicted = reliable_checkpoint(evicted.join(priorities, TASK_KEY), "evictions")

    near = attempts_in_force(task_events).where(F.col("machine_id").isNotNull()).join(priorities.withColumnRenamed("priority", "_priority"), TASK_KEY)
    near = near.select("machine_id", "start_time", "until", "cpu", "_priority")
    asked = holding(evicted, near, "machine_id", start="start_time", end="until").groupBy(*key).agg(
        F.count(F.lit(1)).alias("n_neighbours"),
        F.sum("cpu").cast("double").alias("requested_cpus"),
        F.sum(F.when(F.col("_priority") > F.col("priority"), F.col("cpu"))).cast("double").alias("higher_requested_cpus"),
    )
    windows = task_usage.distinct().select("machine_id", "start_time", "end_time", "cpu_rate", *[F.col(c).alias(f"_{c}") for c in TASK_KEY])
    other = (F.col("_job_id") != F.col("job_id")) | (F.col("_task_index") != F.col("task_index"))
    used = holding(evicted, windows, "machine_id", start="start_time", end="end_time").where(other).groupBy(*key).agg(F.sum("cpu_rate").alias("used_cpus"))

    found = with_machine_state(evicted, machine_events, "time").join(asked, key, "left").join(used, key, "left")
    return found.select(
        *key, F.col("is_up").alias("machine_up"), F.col("cpus").alias("capacity_cpus"), F.coalesce("n_neighbours", F.lit(0)).cast("bigint").alias("n_neighbours"),
        *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("requested_cpus", "higher_requested_cpus", "used_cpus")],
    )


_IN_FORCE_SQL = f"""
SELECT a.job_id, a.task_index, a.attempt, a.machine_id, a.start_time, a.until, coalesce(max(cpu_request), 0) AS cpu
FROM (SELECT *, coalesce(end_time, lead(start_time) OVER (PARTITION BY job_id, task_index ORDER BY attempt)) AS until FROM ({TASK_RESUBMISSION_CHAINS_SQL})) a
JOIN task_events t ON t.job_id = a.job_id AND t.task_index = a.task_index AND t.time = a.start_time AND t.event_type = 1 GROUP BY ALL
"""

EVICTION_CONTEXT_SQL = f"""
WITH p AS ({_TASK_FACTS_SQL}),
e AS (SELECT DISTINCT job_id, task_index, machine_id, time, p.priority FROM task_events JOIN p USING (job_id, task_index) WHERE event_type = 2 AND machine_id IS NOT NULL),
f AS (SELECT i.*, p.priority FROM ({_IN_FORCE_SQL}) i JOIN p USING (job_id, task_index)),
n AS (SELECT e.job_id, e.task_index, e.machine_id, e.time, count(*) AS n, sum(cpu) AS cpu, sum(cpu) FILTER (WHERE f.priority > e.priority) AS higher
      FROM e JOIN f ON f.machine_id = e.machine_id AND f.start_time <= e.time AND (f.until IS NULL OR e.time < f.until)
           AND (f.job_id, f.task_index) <> (e.job_id, e.task_index) GROUP BY ALL),
u AS (SELECT e.job_id, e.task_index, e.machine_id, e.time, sum(cpu_rate) AS used
      FROM e JOIN (SELECT DISTINCT * FROM task_usage) w ON w.machine_id = e.machine_id AND w.start_time <= e.time AND e.time < w.end_time
           AND (w.job_id, w.task_index) <> (e.job_id, e.task_index) GROUP BY ALL),
h AS (SELECT machine_id, valid_from, arg_max_null(is_up, seq) AS is_up, arg_max_null(cpus, seq) AS cpus FROM ({MACHINE_STATE_HISTORY_SQL}) GROUP BY ALL)
SELECT e.job_id, e.task_index, e.machine_id, e.time, h.is_up AS machine_up, h.cpus AS capacity_cpus, coalesce(n.n, 0) AS n_neighbours,
       coalesce(n.cpu, 0) AS requested_cpus, coalesce(n.higher, 0) AS higher_requested_cpus, coalesce(u.used, 0) AS used_cpus
FROM e LEFT JOIN n USING (job_id, task_index, machine_id, time) LEFT JOIN u USING (job_id, task_index, machine_id, time)
ASOF LEFT JOIN h ON e.machine_id = h.machine_id AND e.time >= h.valid_from
"""

RECORD = ["job_id", "task_index", "machine_id", "time"]


def _unknown(rule: str, records: DataFrame, known: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct ``records``, broken where ``known`` has no row with their ``keys``."""
    found = records.distinct().join(known.select(*keys).distinct().withColumn("_known", F.lit(True)), keys, "left")
    return _judged(rule, found, F.col("_known").isNull())


def _judged(rule: str, records: DataFrame, broken) -> DataFrame:
    columns = [F.col(c) if c in records.columns else F.lit(None).cast("bigint").alias(c) for c in RECORD]
    return records.select(F.lit(rule).alias("rule"), broken.alias("broken"), *columns)


def integrity_findings(machine_events: DataFrame, machine_attributes: DataFrame, job_events: DataFrame, task_events: DataFrame, task_constraints: DataFrame, task_usage: DataFrame) -> DataFrame:
    """Records whose job, task, machine or placement the other tables don't know.

    One row per ``rule`` and broken record with ``broken`` true and ``n`` 1, and one row per rule that
    counts in ``n`` the sound ones. Sound records are counted where they are checked, so only broken ones travel on.
    """
    attempts = reliable_checkpoint(attempts_in_force(task_events).select(*TASK_KEY, "attempt", "machine_id", "start_time", "until"), "attempts")
    machines = reduce(DataFrame.unionByName, [t.select("machine_id") for t in (task_events, task_usage, machine_attributes)])
    placed = with_machine_state(attempts.where(F.col("machine_id").isNotNull()), machine_events, "start_time")

    windows = task_usage.select(*TASK_KEY, "machine_id", "start_time").distinct()
    line = windows.withColumn("window", F.lit(True)).unionByName(attempts.select(*TASK_KEY, "start_time", F.struct("machine_id", "until").alias("last")), allowMissingColumns=True)
    so_far = Window.partitionBy(*TASK_KEY).orderBy("start_time", F.col("last").isNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    used = line.withColumn("last", F.last("last", ignorenulls=True).over(so_far)).where("window")
    in_force = (F.col("last.machine_id") == F.col("machine_id")) & (F.col("last.until").isNull() | (F.col("start_time") < F.col("last.until")))

    checks = [
        _unknown("task_without_job", task_events.select(*TASK_KEY), job_events, ["job_id"]),
        _unknown("job_without_task", job_events.select("job_id"), task_events, ["job_id"]),
        _unknown("constraint_without_task", task_constraints.select(*TASK_KEY), task_events, TASK_KEY),
        _unknown("unknown_machine", machines.where(F.col("machine_id").isNotNull()), machine_events, ["machine_id"]),
        _judged("placement_on_down_machine", placed.withColumnRenamed("start_time", "time"), ~F.coalesce("is_up", F.lit(False))),
        _judged("usage_outside_placement", used.withColumn("time", F.col("start_time")), ~F.coalesce(in_force, F.lit(False))),
    ]
    record = [F.when(F.col("broken"), F.col(c)).alias(c) for c in RECORD]
    return reduce(DataFrame.unionByName, checks).groupBy("rule", "broken", *record).agg(F.count(F.lit(1)).alias("n"))


RULES = ["task_without_job", "job_without_task", "constraint_without_task", "unknown_machine", "placement_on_down_machine", "usage_outside_placement"]


def trace_integrity_audit(spark: SparkSession, table_dir: str, *tables: DataFrame) -> DataFrame:
    """Write :func:`integrity_findings` to ``table_dir``, the broken records in a part of their own, and count them per rule."""
    found = integrity_findings(*tables)
    findings = spark.read.schema(found.schema).parquet(write_version(found, table_dir, "broken"))
    rules = spark.range(1).select(F.explode(F.array(*map(F.lit, RULES))).alias("rule"))
    counts = findings.groupBy("rule").agg(F.sum("n").alias("n_checked"), F.sum(F.when(F.col("broken"), F.col("n"))).alias("n_broken"))
    return rules.join(counts, "rule", "left").select("rule", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_checked", "n_broken")])


TRACE_INTEGRITY_AUDIT_SQL = f"""
WITH f AS ({_IN_FORCE_SQL}),
h AS (SELECT machine_id, valid_from, arg_max_null(is_up, seq) AS is_up FROM ({MACHINE_STATE_HISTORY_SQL}) GROUP BY ALL),
m AS (SELECT machine_id FROM task_events UNION SELECT machine_id FROM task_usage UNION SELECT machine_id FROM machine_attributes),
checks AS (
  SELECT 'task_without_job' AS rule, job_id NOT IN (SELECT job_id FROM job_events) AS broken FROM (SELECT DISTINCT job_id, task_index FROM task_events)
  UNION ALL SELECT 'job_without_task', job_id NOT IN (SELECT job_id FROM task_events) FROM (SELECT DISTINCT job_id FROM job_events)
  UNION ALL SELECT 'constraint_without_task', NOT EXISTS (SELECT 1 FROM task_events t WHERE t.job_id = c.job_id AND t.task_index = c.task_index)
            FROM (SELECT DISTINCT job_id, task_index FROM task_constraints) c
  UNION ALL SELECT 'unknown_machine', machine_id NOT IN (SELECT machine_id FROM machine_events) FROM m WHERE machine_id IS NOT NULL
  UNION ALL SELECT 'placement_on_down_machine', NOT coalesce(h.is_up, false)
            FROM (SELECT * FROM f WHERE machine_id IS NOT NULL) p ASOF LEFT JOIN h ON p.machine_id = h.machine_id AND p.start_time >= h.valid_from
  UNION ALL SELECT 'usage_outside_placement', NOT EXISTS (SELECT 1 FROM f WHERE f.job_id = u.job_id AND f.task_index = u.task_index AND f.machine_id = u.machine_id
                   AND f.start_time <= u.start_time AND (f.until IS NULL OR u.start_time < f.until))
            FROM (SELECT DISTINCT job_id, task_index, machine_id, start_time FROM task_usage) u)
SELECT rule, count(*) AS n_checked, count(*) FILTER (WHERE broken) AS n_broken FROM checks GROUP BY rule
"""
