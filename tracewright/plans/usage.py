"""Measured resource use: per machine-hour, per user, per job, per platform, and its consistency.

task_usage is the largest table. Every analysis here reduces it to one row per
task, job or (machine, hour) with a map-side partial aggregate before any join,
so joins see aggregates rather than raw windows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracewright.functions.columns import ROUNDING, cpu_seconds, pearson
from tracewright.operators.quantiles import lower_median_by
from tracewright.operators.topk import ranked
from tracewright.plans.machines import MACHINE_STATE_CURRENT_SQL, machine_state_current
from tracewright.schemas import EVICT, MICROS_PER_HOUR, MICROS_PER_SECOND, TASK_KEY, USAGE_MEASURES
from tracewright.sources.tables import reliable_checkpoint


def machine_usage_hourly(task_usage: DataFrame) -> DataFrame:
    """CPU and memory in use on each machine in each hour, from the windows overlapping the hour.

    Each distinct window is split at hour boundaries (a window of at most a few
    minutes touches one or two hours); its rate times the seconds inside the
    hour, over 3600, is its share of the hour's mean use.
    """
    rows = task_usage.distinct().where(F.col("end_time") > F.col("start_time"))
    h = F.lit(MICROS_PER_HOUR)
    first = F.floor(F.col("start_time") / h).cast("bigint")
    last = F.floor((F.col("end_time") - 1) / h).cast("bigint")
    pieces = rows.select(
        "machine_id", *TASK_KEY, "start_time", "end_time", "cpu_rate", "canonical_memory_usage",
        F.explode(F.sequence(first, last)).alias("hour"),
    )
    lo = F.greatest(F.col("start_time"), F.col("hour") * h)
    hi = F.least(F.col("end_time"), (F.col("hour") + 1) * h)
    share = (hi - lo).cast("double") / F.lit(float(MICROS_PER_SECOND)) / F.lit(3600.0)
    return pieces.groupBy("machine_id", "hour").agg(
        F.sum(F.coalesce(F.col("cpu_rate"), F.lit(0.0)) * share).alias("cpu_used"),
        F.sum(F.coalesce(F.col("canonical_memory_usage"), F.lit(0.0)) * share).alias("memory_used"),
        F.count_distinct(*TASK_KEY).alias("n_tasks"),
    )


MACHINE_USAGE_HOURLY_SQL = """
WITH d AS (SELECT DISTINCT * FROM task_usage WHERE end_time > start_time),
p AS (SELECT d.*, unnest(generate_series(start_time // 3600000000, (end_time - 1) // 3600000000)) AS hour FROM d),
s AS (SELECT machine_id, hour, job_id, task_index, cpu_rate, canonical_memory_usage,
             (least(end_time, (hour + 1) * 3600000000) - greatest(start_time, hour * 3600000000)) / 1e6 / 3600.0 AS share
      FROM p)
SELECT machine_id, hour, sum(coalesce(cpu_rate, 0) * share) AS cpu_used,
       sum(coalesce(canonical_memory_usage, 0) * share) AS memory_used,
       count(DISTINCT (job_id, task_index)) AS n_tasks
FROM s GROUP BY machine_id, hour
"""


def anomalous_machine_hours(task_usage: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Machine hours whose CPU use is more than ``threshold`` standard deviations above the machine's mean.

    Mean and population deviation are per machine over its hourly rows, a
    window bounded by the trace length in hours.
    """
    hourly = machine_usage_hourly(task_usage).select("machine_id", "hour", "cpu_used")
    w = Window.partitionBy("machine_id")
    m = F.avg("cpu_used").over(w)
    s = F.stddev_pop("cpu_used").over(w)
    scored = hourly.select("machine_id", "hour", "cpu_used", m.alias("m"), s.alias("s"))
    return scored.where(
        (F.col("s") > ROUNDING * F.col("m")) & (F.col("cpu_used") > F.col("m") + F.lit(threshold) * F.col("s"))
    ).select("machine_id", "hour", "cpu_used", ((F.col("cpu_used") - F.col("m")) / F.col("s")).alias("z"))


ANOMALOUS_MACHINE_HOURS_SQL = f"""
WITH h AS ({MACHINE_USAGE_HOURLY_SQL}),
s AS (SELECT machine_id, hour, cpu_used, avg(cpu_used) OVER (PARTITION BY machine_id) AS m,
             stddev_pop(cpu_used) OVER (PARTITION BY machine_id) AS s FROM h)
SELECT machine_id, hour, cpu_used, (cpu_used - m) / s AS z FROM s WHERE s > 0 AND cpu_used > m + 3 * s
"""


def _task_cpu_seconds(task_usage: DataFrame) -> DataFrame:
    """Per task: CPU seconds over its distinct usage windows."""
    return task_usage.distinct().groupBy(*TASK_KEY).agg(F.sum(cpu_seconds()).alias("cpu_seconds"))


def user_cpu_seconds(task_events: DataFrame, task_usage: DataFrame) -> DataFrame:
    """CPU time consumed per user across all their tasks.

    A task's user is the least non-NULL user of its events; usage of tasks with
    no such user is reported under the NULL user. Usage is reduced to one row
    per task before it meets the per-task users in a join.
    """
    users = task_events.where(F.col("user").isNotNull()).groupBy(*TASK_KEY).agg(F.min("user").alias("user"))
    per_task = _task_cpu_seconds(task_usage)
    return (
        per_task.join(users, TASK_KEY, "left")
        .groupBy("user")
        .agg(
            F.sum("cpu_seconds").alias("cpu_seconds"),
            F.count(F.lit(1)).alias("n_tasks"),
            F.count_distinct("job_id").alias("n_jobs"),
        )
    )


USER_CPU_SECONDS_SQL = """
WITH u AS (SELECT job_id, task_index, min(user) AS user FROM task_events GROUP BY job_id, task_index),
t AS (SELECT job_id, task_index,
             sum(coalesce(cpu_rate, 0) * (end_time - start_time) / 1e6) AS cpu_seconds
      FROM (SELECT DISTINCT * FROM task_usage) GROUP BY job_id, task_index)
SELECT user, sum(cpu_seconds) AS cpu_seconds, count(*) AS n_tasks, count(DISTINCT job_id) AS n_jobs
FROM t LEFT JOIN u USING (job_id, task_index) GROUP BY user
"""


def top_users_by_cpu(task_events: DataFrame, task_usage: DataFrame, k: int = 10) -> DataFrame:
    """The k users who consumed the most CPU time, ties by user in binary order."""
    per_user = user_cpu_seconds(task_events, task_usage).where(F.col("user").isNotNull())
    order = [F.col("cpu_seconds").desc_nulls_last(), F.col("user").asc()]
    return ranked(per_user, order, k).select("rank", "user", "cpu_seconds")


TOP_USERS_BY_CPU_SQL = f"""
SELECT * FROM (SELECT row_number() OVER (ORDER BY cpu_seconds DESC NULLS LAST, user) AS rank, user, cpu_seconds
               FROM ({USER_CPU_SECONDS_SQL}) WHERE user IS NOT NULL) WHERE rank <= 10
"""


def job_cpu_seconds(task_usage: DataFrame) -> DataFrame:
    """Per job: CPU seconds, distinct tasks, distinct windows and the span of its usage."""
    return task_usage.distinct().groupBy("job_id").agg(
        F.sum(cpu_seconds()).alias("cpu_seconds"),
        F.count_distinct("task_index").alias("n_tasks"),
        F.count(F.lit(1)).alias("n_windows"),
        F.min("start_time").alias("first_start"),
        F.max("end_time").alias("last_end"),
    )


JOB_CPU_SECONDS_SQL = """
SELECT job_id, sum(coalesce(cpu_rate, 0) * (end_time - start_time) / 1e6) AS cpu_seconds,
       count(DISTINCT task_index) AS n_tasks, count(*) AS n_windows, min(start_time) AS first_start,
       max(end_time) AS last_end
FROM (SELECT DISTINCT * FROM task_usage) GROUP BY job_id
"""


def cpi_by_platform(task_usage: DataFrame, machine_events: DataFrame) -> DataFrame:
    """Mean cycles and memory accesses per instruction by machine platform.

    Usage is first summed per machine, then each machine's sums meet its
    current platform (one row per machine) and are summed per platform.
    """
    rows = task_usage.distinct().where(F.col("cycles_per_instruction").isNotNull())
    per_machine = rows.groupBy("machine_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("cycles_per_instruction").alias("cpi"),
        F.sum("memory_accesses_per_instruction").alias("mai"),
        F.count("memory_accesses_per_instruction").alias("n_mai"),
    )
    platforms = machine_state_current(machine_events).select("machine_id", "platform_id")
    return (
        per_machine.join(platforms, "machine_id", "left")
        .groupBy("platform_id")
        .agg(
            F.sum("n").cast("bigint").alias("n_rows"),
            (F.sum("cpi") / F.sum("n")).alias("mean_cpi"),
            F.try_divide(F.sum("mai"), F.sum("n_mai")).alias("mean_mai"),
        )
    )


CPI_BY_PLATFORM_SQL = f"""
WITH m AS (SELECT machine_id, platform_id FROM ({MACHINE_STATE_CURRENT_SQL}))
SELECT platform_id, count(*) AS n_rows, avg(cycles_per_instruction) AS mean_cpi,
       avg(memory_accesses_per_instruction) AS mean_mai
FROM (SELECT DISTINCT * FROM task_usage) u LEFT JOIN m USING (machine_id)
WHERE cycles_per_instruction IS NOT NULL GROUP BY platform_id
"""


def memory_over_request(task_events: DataFrame, task_usage: DataFrame) -> DataFrame:
    """Tasks whose peak memory use exceeded their largest memory request, with the excess."""
    req = task_events.groupBy(*TASK_KEY).agg(F.max("memory_request").alias("memory_request"))
    peak = task_usage.groupBy(*TASK_KEY).agg(F.max("maximum_memory_usage").alias("peak_memory"))
    return (
        req.join(peak, TASK_KEY, "inner")
        .where(F.col("peak_memory") > F.col("memory_request"))
        .select(*TASK_KEY, "memory_request", "peak_memory", (F.col("peak_memory") - F.col("memory_request")).alias("excess"))
    )


MEMORY_OVER_REQUEST_SQL = """
WITH r AS (SELECT job_id, task_index, max(memory_request) AS memory_request FROM task_events GROUP BY ALL),
p AS (SELECT job_id, task_index, max(maximum_memory_usage) AS peak_memory FROM task_usage GROUP BY ALL)
SELECT job_id, task_index, memory_request, peak_memory, peak_memory - memory_request AS excess
FROM r JOIN p USING (job_id, task_index) WHERE peak_memory > memory_request
"""


def invalid_usage_intervals(task_usage: DataFrame) -> DataFrame:
    """Distinct usage rows that break a consistency rule, with the first rule broken.

    Rules in order: empty_window, negative (any measure below 0),
    cpu_over_max, memory_over_max, page_cache, sample_portion. A comparison
    with a NULL side breaks nothing.
    """
    c = F.col
    negative = reduce(lambda a, b: a | b, [c(m) < 0 for m in USAGE_MEASURES])
    reason = (
        F.when(c("end_time") <= c("start_time"), F.lit("empty_window"))
        .when(negative, F.lit("negative"))
        .when(c("maximum_cpu_rate") < c("cpu_rate"), F.lit("cpu_over_max"))
        .when(c("maximum_memory_usage") < c("canonical_memory_usage"), F.lit("memory_over_max"))
        .when(c("total_page_cache") < c("unmapped_page_cache"), F.lit("page_cache"))
        .when((c("sample_portion") < 0) | (c("sample_portion") > 1), F.lit("sample_portion"))
    )
    flagged = task_usage.distinct().select("job_id", "task_index", "machine_id", "start_time", "end_time", reason.alias("reason"))
    return flagged.where(F.col("reason").isNotNull())


INVALID_USAGE_INTERVALS_SQL = f"""
SELECT job_id, task_index, machine_id, start_time, end_time, reason FROM (
  SELECT *, CASE WHEN end_time <= start_time THEN 'empty_window'
                 WHEN {' OR '.join(f'{m} < 0' for m in USAGE_MEASURES)} THEN 'negative'
                 WHEN maximum_cpu_rate < cpu_rate THEN 'cpu_over_max'
                 WHEN maximum_memory_usage < canonical_memory_usage THEN 'memory_over_max'
                 WHEN total_page_cache < unmapped_page_cache THEN 'page_cache'
                 WHEN sample_portion < 0 OR sample_portion > 1 THEN 'sample_portion' END AS reason
  FROM (SELECT DISTINCT * FROM task_usage)) WHERE reason IS NOT NULL
"""


def task_usage_gaps(task_usage: DataFrame) -> DataFrame:
    """Stretches inside each task's measured history with no usage window.

    Walking a task's distinct windows by start, a gap opens when a window
    starts after the greatest end seen so far. The window is per task, and a
    task has at most one window per measurement period, so it stays small.
    """
    windows = task_usage.select(*TASK_KEY, "start_time", "end_time").distinct()
    w = Window.partitionBy(*TASK_KEY).orderBy("start_time", "end_time").rowsBetween(Window.unboundedPreceding, -1)
    seen = windows.select("*", F.max("end_time").over(w).alias("reach"))
    return seen.where(F.col("start_time") > F.col("reach")).select(
        *TASK_KEY,
        F.col("reach").alias("gap_start"),
        F.col("start_time").alias("gap_end"),
        (F.col("start_time") - F.col("reach")).alias("gap_micros"),
    )


TASK_USAGE_GAPS_SQL = """
WITH d AS (SELECT DISTINCT job_id, task_index, start_time, end_time FROM task_usage),
s AS (SELECT *, max(end_time) OVER (PARTITION BY job_id, task_index ORDER BY start_time, end_time
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach FROM d)
SELECT job_id, task_index, reach AS gap_start, start_time AS gap_end, start_time - reach AS gap_micros
FROM s WHERE start_time > reach
"""


def task_run_segments(task_usage: DataFrame) -> DataFrame:
    """Contiguous runs of each task on one machine, built from its distinct usage windows.

    A segment starts at a task's first window, at a change of machine, or after
    a time gap. Within one machine's run, a gap is a window starting after the
    greatest end seen so far in that run; earlier runs end before it starts, so
    the run-wide maximum equals the segment's.
    """
    order = ["start_time", "end_time", "machine_id"]
    rows = task_usage.select(*TASK_KEY, *order).distinct()
    w = Window.partitionBy(*TASK_KEY).orderBy(*order)
    changed = F.coalesce(F.lag("machine_id").over(w) != F.col("machine_id"), F.lit(True))
    runs = rows.select("*", changed.alias("changed")).select(
        "*", F.sum(F.col("changed").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("run")
    )
    wr = Window.partitionBy(*TASK_KEY, "run").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    gap = F.coalesce(F.col("start_time") > F.max("end_time").over(wr), F.lit(False))
    starts = runs.select("*", (F.col("changed") | gap).cast("int").alias("new"))
    numbered = starts.select(
        "*", F.sum("new").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("bigint").alias("segment")
    )
    return numbered.groupBy(*TASK_KEY, "segment").agg(
        F.min("machine_id").alias("machine_id"),
        F.min("start_time").alias("segment_start"),
        F.max("end_time").alias("segment_end"),
        F.count(F.lit(1)).alias("n_windows"),
    )


TASK_RUN_SEGMENTS_SQL = """
WITH d AS (SELECT DISTINCT job_id, task_index, start_time, end_time, machine_id FROM task_usage),
a AS (SELECT *, coalesce(lag(machine_id) OVER w <> machine_id, true) AS changed FROM d
      WINDOW w AS (PARTITION BY job_id, task_index ORDER BY start_time, end_time, machine_id)),
b AS (SELECT *, sum(changed::INT) OVER (PARTITION BY job_id, task_index ORDER BY start_time, end_time, machine_id
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM a),
c AS (SELECT *, changed OR coalesce(start_time > max(end_time) OVER (
                  PARTITION BY job_id, task_index, run ORDER BY start_time, end_time, machine_id
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS new FROM b),
e AS (SELECT *, sum(new::INT) OVER (PARTITION BY job_id, task_index ORDER BY start_time, end_time, machine_id
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS segment FROM c)
SELECT job_id, task_index, segment::BIGINT AS segment, min(machine_id) AS machine_id, min(start_time) AS segment_start,
       max(end_time) AS segment_end, count(*) AS n_windows
FROM e GROUP BY job_id, task_index, segment
"""


def job_task_stragglers(task_usage: DataFrame, factor: float = 2.0) -> DataFrame:
    """Tasks whose usage span is more than ``factor`` times their job's median task span.

    A task's span runs from its first window's start to its last window's end.
    The job's median is the lower median of its tasks' spans, taken exactly
    without gathering a job's tasks into one task (see ``lower_median_by``);
    jobs with a zero median report no stragglers.
    """
    spans = reliable_checkpoint(
        task_usage.groupBy(*TASK_KEY).agg((F.max("end_time") - F.min("start_time")).alias("span_micros")),
        "task_spans",
    )
    medians = lower_median_by(spans, "job_id", "span_micros").withColumnRenamed("median", "job_median_span_micros")
    ratio = F.col("span_micros").cast("double") / F.col("job_median_span_micros").cast("double")
    return (
        spans.join(medians, "job_id")
        .where((F.col("job_median_span_micros") > 0) & (ratio > F.lit(factor)))
        .select(*TASK_KEY, "span_micros", "job_median_span_micros", ratio.alias("ratio"))
    )


JOB_TASK_STRAGGLERS_SQL = """
WITH s AS (SELECT job_id, task_index, max(end_time) - min(start_time) AS span_micros FROM task_usage
           GROUP BY job_id, task_index),
m AS (SELECT job_id, quantile_disc(span_micros, 0.5) AS job_median_span_micros FROM s GROUP BY job_id)
SELECT job_id, task_index, span_micros, job_median_span_micros,
       span_micros::DOUBLE / job_median_span_micros AS ratio
FROM s JOIN m USING (job_id)
WHERE job_median_span_micros > 0 AND span_micros::DOUBLE / job_median_span_micros > 2.0
"""


def hourly_load_eviction_correlation(task_events: DataFrame, task_usage: DataFrame, busy: float = 0.5) -> DataFrame:
    """Does heavy load on a machine go with evictions on it? Measured per machine-hour.

    Each machine-hour with usage or evictions gets its mean CPU in use (from
    ``machine_usage_hourly``, 0 without usage) and its distinct evictions
    (task, time), 0 without any. One row: the machine-hours, the Pearson r of
    load against evictions, and the mean evictions per hour in busy hours
    (load at least ``busy`` of a machine) against the rest.
    """
    hour = F.floor(F.col("time") / F.lit(MICROS_PER_HOUR)).cast("bigint")
    evictions = (
        task_events.where((F.col("event_type") == EVICT) & F.col("machine_id").isNotNull())
        .groupBy("machine_id", hour.alias("hour"))
        .agg(F.count_distinct(*TASK_KEY, "time").alias("n_evictions"))
    )
    load = machine_usage_hourly(task_usage).select("machine_id", "hour", "cpu_used")
    hours = load.join(evictions, ["machine_id", "hour"], "full_outer").select(
        F.coalesce("cpu_used", F.lit(0.0)).alias("cpu_used"),
        F.coalesce("n_evictions", F.lit(0)).cast("double").alias("n_evictions"),
    )
    is_busy = F.col("cpu_used") >= F.lit(busy)
    return hours.agg(
        F.count(F.lit(1)).alias("n_machine_hours"),
        pearson("cpu_used", "n_evictions").alias("corr_load_evictions"),
        F.avg(F.when(is_busy, F.col("n_evictions"))).alias("evictions_per_busy_hour"),
        F.avg(F.when(~is_busy, F.col("n_evictions"))).alias("evictions_per_other_hour"),
    )


HOURLY_LOAD_EVICTION_CORRELATION_SQL = f"""
WITH e AS (SELECT machine_id, time // 3600000000 AS hour, count(DISTINCT (job_id, task_index, time)) AS n_evictions
           FROM task_events WHERE event_type = 2 AND machine_id IS NOT NULL GROUP BY ALL),
l AS (SELECT machine_id, hour, cpu_used FROM ({MACHINE_USAGE_HOURLY_SQL})),
h AS (SELECT coalesce(cpu_used, 0.0) AS x, coalesce(n_evictions, 0)::DOUBLE AS y
      FROM l FULL OUTER JOIN e USING (machine_id, hour))
SELECT count(*) AS n_machine_hours, covar_pop(x, y) / nullif(stddev_pop(x) * stddev_pop(y), 0) AS corr_load_evictions,
       avg(CASE WHEN x >= 0.5 THEN y END) AS evictions_per_busy_hour,
       avg(CASE WHEN x < 0.5 THEN y END) AS evictions_per_other_hour
FROM h
"""
