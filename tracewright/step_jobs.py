"""Each step of the analyses run on its own over the trace tables, as the first analysis using it does.

These jobs expose the building blocks (projections, filters, aggregates,
orders and scalar columns) as runnable results, so each can be inspected and
checked in isolation. Each takes ``(spark, root)`` like the jobs in
``tracewright.jobs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracewright.functions.columns import first_by as first_value
from tracewright.functions.columns import flag, nulls_first_key
from tracewright.operators import steps
from tracewright.operators.tasks import task_mean_requests, task_mean_usage
from tracewright.operators.topk import top_by_metric
from tracewright.plans import correlations, rankings
from tracewright.schemas import EVICT, MACHINE_REMOVE, REQUIRED, TASK_KEY
from tracewright.sources.lines import distinct_lines, split_positional
from tracewright.sources.tables import read_table, reliable_checkpoint


def _machine_lines(spark: SparkSession, root: str) -> DataFrame:
    landed = read_table(spark, root, "trace_lines").where(F.col("source") == "machine_events")
    return distinct_lines(landed).select("shard", "line_number", split_positional(F.col("line")).alias("fields"))


def project_positional(spark: SparkSession, root: str) -> DataFrame:
    """Machine id and CPU text by position from landed machine event lines."""
    lines = _machine_lines(spark, root)
    return steps.project_positional(lines, {"machine_id": 1, "cpus": 4})


def flag_short_rows(spark: SparkSession, root: str) -> DataFrame:
    """Landed machine event lines with a flag for those too short to hold the CPU field."""
    return steps.flag_short_rows(_machine_lines(spark, root), 5).select("shard", "line_number", "is_short", "row_text")


FLAG_SHORT_ROWS_SQL = """
WITH d AS (SELECT shard, line_number, arg_min(line, (landed_at, line)) AS line FROM trace_lines
           WHERE source = 'machine_events' GROUP BY shard, line_number),
f AS (SELECT shard, line_number, regexp_replace(regexp_replace(line, '\\r$', ''), ',+$', '') AS body FROM d)
SELECT shard, line_number,
       CASE WHEN body = '' THEN 0 ELSE len(string_split(body, ',')) END < 5 AS is_short, body AS row_text
FROM f
"""


def with_numeric(spark: SparkSession, root: str) -> DataFrame:
    """CPU capacity text of landed machine event lines converted to numbers."""
    fields = project_positional(spark, root)
    return steps.with_numeric(fields, "cpus", "cpus_value")


def filter_present(spark: SparkSession, root: str) -> DataFrame:
    """Machine events whose CPU capacity is present."""
    return steps.filter_present(read_table(spark, root, "machine_events"), ["cpus"])


FILTER_PRESENT_SQL = "SELECT * FROM machine_events WHERE cpus IS NOT NULL"


def filter_event_type(spark: SparkSession, root: str) -> DataFrame:
    """Eviction events of the task event log."""
    return steps.filter_event_type(read_table(spark, root, "task_events"), EVICT)


FILTER_EVENT_TYPE_SQL = "SELECT * FROM task_events WHERE event_type = 2"


def project_columns(spark: SparkSession, root: str) -> DataFrame:
    """Evicted (job, task, machine) rows, projected from the eviction events."""
    ev = steps.filter_event_type(read_table(spark, root, "task_events"), EVICT)
    return steps.project_columns(ev, {"job_id": "job_id", "task_index": "task_index", "machine_id": "machine_id"})


PROJECT_COLUMNS_SQL = "SELECT job_id, task_index, machine_id FROM task_events WHERE event_type = 2"


def sum_by(spark: SparkSession, root: str) -> DataFrame:
    """CPU capacity per machine event type over rows with a capacity."""
    present = steps.filter_present(read_table(spark, root, "machine_events"), ["cpus"])
    return steps.sum_by(present, ["event_type"], "cpus", "cpus")


SUM_BY_SQL = "SELECT event_type, sum(cpus) AS cpus FROM machine_events WHERE cpus IS NOT NULL GROUP BY event_type"


def filter_groups(spark: SparkSession, root: str) -> DataFrame:
    """The per-type capacity group of removals (a filter after aggregation)."""
    return steps.filter_groups(sum_by(spark, root), F.col("event_type") == MACHINE_REMOVE)


FILTER_GROUPS_SQL = f"SELECT * FROM ({SUM_BY_SQL}) WHERE event_type = 1"


def first_rows(spark: SparkSession, root: str) -> DataFrame:
    """The leading row of the removal group, as the capacity report reads it."""
    return steps.first_rows(filter_groups(spark, root), [F.col("event_type").asc()], 1)


FIRST_ROWS_SQL = f"SELECT * FROM ({FILTER_GROUPS_SQL}) ORDER BY event_type LIMIT 1"


def grand_total(spark: SparkSession, root: str) -> DataFrame:
    """Total CPU capacity over machine events with a capacity."""
    present = steps.filter_present(read_table(spark, root, "machine_events"), ["cpus"])
    return steps.grand_total(present, "cpus", "total_cpus")


GRAND_TOTAL_SQL = "SELECT sum(cpus) AS total_cpus FROM machine_events WHERE cpus IS NOT NULL"


def with_percent(spark: SparkSession, root: str) -> DataFrame:
    """Removed capacity as a percentage of all capacity in events."""
    present = steps.filter_present(read_table(spark, root, "machine_events"), ["cpus"])
    sums = present.agg(
        F.sum("cpus").alias("total"),
        F.coalesce(F.sum(F.when(F.col("event_type") == MACHINE_REMOVE, F.col("cpus"))), F.lit(0.0)).alias("part"),
    )
    return steps.with_percent(sums, "part", "total")


WITH_PERCENT_SQL = """
SELECT total, part, 100.0 * part / nullif(total, 0) AS pct FROM (
  SELECT sum(cpus) AS total, coalesce(sum(CASE WHEN event_type = 1 THEN cpus END), 0.0) AS part
  FROM machine_events WHERE cpus IS NOT NULL)
"""


def count_by(spark: SparkSession, root: str) -> DataFrame:
    """Machine event rows per CPU capacity."""
    return steps.count_by(read_table(spark, root, "machine_events"), ["cpus"])


COUNT_BY_SQL = "SELECT cpus, count(*) AS n FROM machine_events GROUP BY cpus"


def distinct_rows(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (task, class) pairs of task events with a class."""
    events = steps.filter_present(read_table(spark, root, "task_events"), ["scheduling_class"])
    return steps.distinct_rows(events, [*TASK_KEY, "scheduling_class"])


DISTINCT_ROWS_SQL = """
SELECT DISTINCT job_id, task_index, scheduling_class FROM task_events WHERE scheduling_class IS NOT NULL
"""


def with_flag(spark: SparkSession, root: str) -> DataFrame:
    """Each task event with a 0/1 eviction flag."""
    events = read_table(spark, root, "task_events").select(*TASK_KEY, "time", "event_type")
    return steps.with_flag(events, F.col("event_type") == EVICT, "evicted")


WITH_FLAG_SQL = """
SELECT job_id, task_index, time, event_type, CASE WHEN event_type = 2 THEN 1 ELSE 0 END AS evicted FROM task_events
"""


def any_by(spark: SparkSession, root: str) -> DataFrame:
    """Per task, 1 if it was ever evicted, else 0."""
    return steps.any_by(read_table(spark, root, "task_events"), TASK_KEY, F.col("event_type") == EVICT, "evicted")


ANY_BY_SQL = """
SELECT job_id, task_index, max(CASE WHEN event_type = 2 THEN 1 ELSE 0 END) AS evicted FROM task_events
GROUP BY job_id, task_index
"""


def first_by(spark: SparkSession, root: str) -> DataFrame:
    """Per task, the scheduling class of its earliest row by (time, event_type)."""
    return steps.first_by(
        read_table(spark, root, "task_events"), TASK_KEY, "scheduling_class", ["time", "event_type"], "first_class"
    )


FIRST_BY_SQL = """
SELECT job_id, task_index,
       arg_min_null(scheduling_class, (time, event_type, scheduling_class IS NOT NULL, coalesce(scheduling_class, 0)))
         AS first_class
FROM task_events GROUP BY job_id, task_index
"""


def rate_by(spark: SparkSession, root: str) -> DataFrame:
    """Eviction rate per first scheduling class, from per-task flags."""
    events = read_table(spark, root, "task_events")
    first = first_value(F.col("scheduling_class"), F.col("time"), F.col("event_type"), *nulls_first_key("scheduling_class"))
    tasks = events.groupBy(*TASK_KEY).agg(first.alias("first_class"), F.max(flag(F.col("event_type") == EVICT)).alias("evicted"))
    return steps.rate_by(tasks, ["first_class"], "evicted")


RATE_BY_SQL = f"""
SELECT first_class, count(*) AS n, sum(evicted)::BIGINT AS n_flagged, sum(evicted) / count(*) AS rate
FROM ({FIRST_BY_SQL}) JOIN ({ANY_BY_SQL}) USING (job_id, task_index) GROUP BY first_class
"""


def sort_by(spark: SparkSession, root: str) -> DataFrame:
    """Eviction rates ordered by class, NULL class first."""
    return steps.sort_by(rate_by(spark, root), [F.col("first_class").asc_nulls_first()])


def count_distinct_by(spark: SparkSession, root: str) -> DataFrame:
    """Distinct machines per job in the task event log."""
    return steps.count_distinct_by(read_table(spark, root, "task_events"), ["job_id"], "machine_id", "n_machines")


COUNT_DISTINCT_BY_SQL = "SELECT job_id, count(DISTINCT machine_id) AS n_machines FROM task_events GROUP BY job_id"


def count_rows(spark: SparkSession, root: str) -> DataFrame:
    """Number of jobs with task events: the row count of the per-job machine counts."""
    return steps.count_rows(count_distinct_by(spark, root), "n_jobs")


COUNT_ROWS_SQL = "SELECT count(DISTINCT job_id) AS n_jobs FROM task_events"


def mean_by(spark: SparkSession, root: str) -> DataFrame:
    """Per task, the mean of each resource request."""
    return steps.mean_by(
        read_table(spark, root, "task_events"), TASK_KEY, ["cpu_request", "memory_request", "disk_space_request"]
    )


MEAN_BY_SQL = """
SELECT job_id, task_index, avg(cpu_request) AS mean_cpu_request, avg(memory_request) AS mean_memory_request,
       avg(disk_space_request) AS mean_disk_space_request
FROM task_events GROUP BY job_id, task_index
"""


def join_request_usage(spark: SparkSession, root: str) -> DataFrame:
    """Per-task mean requests joined one-to-one with per-task mean usage."""
    req = task_mean_requests(read_table(spark, root, "task_events")).drop("n_events")
    use = task_mean_usage(read_table(spark, root, "task_usage")).select(
        *TASK_KEY, "mean_cpu_rate", "mean_assigned_memory", "mean_local_disk"
    )
    return req.join(use, TASK_KEY, "inner")


def pearson(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of mean request and mean usage across tasks, missing means as 0."""
    pairs = {
        "corr_cpu": ("mean_cpu_request", "mean_cpu_rate"),
        "corr_memory": ("mean_memory_request", "mean_assigned_memory"),
        "corr_disk": ("mean_disk_space_request", "mean_local_disk"),
    }
    return steps.pearson_pairs(join_request_usage(spark, root), pairs, nulls="zero")


def with_duration(spark: SparkSession, root: str) -> DataFrame:
    """Each usage window with its length in microseconds."""
    usage = read_table(spark, root, "task_usage").select(*TASK_KEY, "machine_id", "start_time", "end_time")
    return steps.with_duration(usage)


WITH_DURATION_SQL = """
SELECT job_id, task_index, machine_id, start_time, end_time, end_time - start_time AS duration FROM task_usage
"""


def top_k(spark: SparkSession, root: str) -> DataFrame:
    """The 1000 tasks with the highest mean CPU rate, ties by task key."""
    means = task_mean_usage(read_table(spark, root, "task_usage")).select(*TASK_KEY, "mean_cpu_rate")
    return top_by_metric(means, "mean_cpu_rate", TASK_KEY, 1000)


def top_fraction(spark: SparkSession, root: str) -> DataFrame:
    """The top 0.01% of distinct (machine, CPU rate) pairs, ranked."""
    return rankings.hot_machine_rate_pairs(read_table(spark, root, "task_usage"))


def join_hot_machines(spark: SparkSession, root: str) -> DataFrame:
    """Distinct evicted (task, machine) triples on machines of the hot pairs."""
    return rankings.hot_machine_evicted_tasks(read_table(spark, root, "task_events"), read_table(spark, root, "task_usage"))


def join_top_sets(spark: SparkSession, root: str) -> DataFrame:
    """Tasks in both the top 1000 by mean CPU rate and the top 1000 by mean canonical memory."""
    means = task_mean_usage(read_table(spark, root, "task_usage")).select(
        *TASK_KEY, "mean_cpu_rate", "mean_canonical_memory"
    )
    means = reliable_checkpoint(means, "task_means")
    cpu = top_by_metric(means, "mean_cpu_rate", TASK_KEY, 1000).select(*TASK_KEY)
    mem = top_by_metric(means, "mean_canonical_memory", TASK_KEY, 1000).select(*TASK_KEY)
    return cpu.join(F.broadcast(mem), TASK_KEY, "inner")


def required_field_nulls(spark: SparkSession, root: str) -> DataFrame:
    """NULLs per mandatory column of the task event table, one row per column."""
    return required_nulls(read_table(spark, root, "task_events"), "task_events")


def required_nulls(df: DataFrame, name: str) -> DataFrame:
    """NULLs per mandatory column of a typed trace table, one row per column, zeros included."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in REQUIRED[name]])
    return counts.unpivot([], REQUIRED[name], "column_name", "n_missing")


REQUIRED_FIELD_NULLS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS n_missing FROM task_events"
    for c in REQUIRED["task_events"]
)


STEP_JOBS = {
    "project_positional": project_positional,
    "flag_short_rows": flag_short_rows,
    "with_numeric": with_numeric,
    "filter_present": filter_present,
    "filter_event_type": filter_event_type,
    "project_columns": project_columns,
    "sum_by": sum_by,
    "filter_groups": filter_groups,
    "first_rows": first_rows,
    "grand_total": grand_total,
    "with_percent": with_percent,
    "count_by": count_by,
    "distinct_rows": distinct_rows,
    "with_flag": with_flag,
    "any_by": any_by,
    "first_by": first_by,
    "rate_by": rate_by,
    "sort_by": sort_by,
    "count_distinct_by": count_distinct_by,
    "count_rows": count_rows,
    "mean_by": mean_by,
    "join_request_usage": join_request_usage,
    "pearson": pearson,
    "with_duration": with_duration,
    "top_k": top_k,
    "top_fraction": top_fraction,
    "join_hot_machines": join_hot_machines,
    "join_top_sets": join_top_sets,
    "required_field_nulls": required_field_nulls,
}

PROJECT_POSITIONAL_SQL = """
WITH d AS (SELECT shard, line_number, arg_min(line, (landed_at, line)) AS line FROM trace_lines
           WHERE source = 'machine_events' GROUP BY shard, line_number),
f AS (SELECT CASE WHEN regexp_replace(regexp_replace(line, '\\r$', ''), ',+$', '') = '' THEN []::VARCHAR[]
                  ELSE string_split(regexp_replace(regexp_replace(line, '\\r$', ''), ',+$', ''), ',') END AS fields
      FROM d)
SELECT fields[2] AS machine_id, fields[5] AS cpus FROM f
"""

WITH_NUMERIC_SQL = f"SELECT machine_id, cpus, TRY_CAST(cpus AS DOUBLE) AS cpus_value FROM ({PROJECT_POSITIONAL_SQL})"

SORT_BY_SQL = RATE_BY_SQL

JOIN_REQUEST_USAGE_SQL = f"""
SELECT r.job_id, r.task_index, mean_cpu_request, mean_memory_request, mean_disk_space_request,
       mean_cpu_rate, mean_assigned_memory, mean_local_disk
FROM ({MEAN_BY_SQL}) r
JOIN (SELECT job_id, task_index, avg(cpu_rate) AS mean_cpu_rate, avg(assigned_memory_usage) AS mean_assigned_memory,
             avg(local_disk_space_usage) AS mean_local_disk FROM task_usage GROUP BY job_id, task_index) u
USING (job_id, task_index)
"""

TOP_K_SQL = """
SELECT job_id, task_index, mean_cpu_rate FROM (
  SELECT job_id, task_index, avg(cpu_rate) AS mean_cpu_rate FROM task_usage GROUP BY job_id, task_index)
ORDER BY mean_cpu_rate DESC NULLS LAST, job_id, task_index LIMIT 1000
"""

JOIN_TOP_SETS_SQL = f"""
SELECT job_id, task_index FROM ({TOP_K_SQL})
INTERSECT ALL
SELECT job_id, task_index FROM (
  SELECT job_id, task_index, avg(canonical_memory_usage) AS m FROM task_usage GROUP BY job_id, task_index
  ORDER BY m DESC NULLS LAST, job_id, task_index LIMIT 1000)
"""

STEP_SQL = {
    "project_positional": PROJECT_POSITIONAL_SQL,
    "flag_short_rows": FLAG_SHORT_ROWS_SQL,
    "with_numeric": WITH_NUMERIC_SQL,
    "filter_present": FILTER_PRESENT_SQL,
    "filter_event_type": FILTER_EVENT_TYPE_SQL,
    "project_columns": PROJECT_COLUMNS_SQL,
    "sum_by": SUM_BY_SQL,
    "filter_groups": FILTER_GROUPS_SQL,
    "first_rows": FIRST_ROWS_SQL,
    "grand_total": GRAND_TOTAL_SQL,
    "with_percent": WITH_PERCENT_SQL,
    "count_by": COUNT_BY_SQL,
    "distinct_rows": DISTINCT_ROWS_SQL,
    "with_flag": WITH_FLAG_SQL,
    "any_by": ANY_BY_SQL,
    "first_by": FIRST_BY_SQL,
    "rate_by": RATE_BY_SQL,
    "sort_by": SORT_BY_SQL,
    "count_distinct_by": COUNT_DISTINCT_BY_SQL,
    "count_rows": COUNT_ROWS_SQL,
    "mean_by": MEAN_BY_SQL,
    "join_request_usage": JOIN_REQUEST_USAGE_SQL,
    "with_duration": WITH_DURATION_SQL,
    "top_k": TOP_K_SQL,
    "join_top_sets": JOIN_TOP_SETS_SQL,
    "required_field_nulls": REQUIRED_FIELD_NULLS_SQL,
    "top_fraction": rankings.HOT_MACHINE_RATE_PAIRS_SQL,
    "join_hot_machines": rankings.HOT_MACHINE_EVICTED_TASKS_SQL,
    "pearson": correlations.REQUEST_USAGE_CORRELATION_SQL,
}
