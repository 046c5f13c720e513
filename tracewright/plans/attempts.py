"""What placements cost and how they end: CPU time by outcome, machines that fail too often, cluster utilisation.

An attempt is one placement of a task, as listed by ``task_resubmission_chains``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracewright.functions.columns import cpu_seconds
from tracewright.operators.tasks import task_summary
from tracewright.plans.classes import TASK_FIRST_CLASS_SQL
from tracewright.plans.lifecycle import TASK_RESUBMISSION_CHAINS_SQL, task_resubmission_chains
from tracewright.plans.machines import CLUSTER_CAPACITY_HOURLY_SQL, cluster_capacity_hourly, last_event_hour
from tracewright.plans.usage import MACHINE_USAGE_HOURLY_SQL, machine_usage_hourly
from tracewright.schemas import FAIL, LOST, MICROS_PER_HOUR, SCHEDULE, TASK_KEY
from tracewright.sources.tables import reliable_checkpoint


def usage_per_attempt(attempts: DataFrame, task_usage: DataFrame) -> DataFrame:
    """What each attempt used: ``n_windows``, ``cpu_seconds`` and ``peak_memory`` of the windows from its start to the next attempt.

    Windows are summed per task and start first; together with the task's
    attempts they form one timeline, along which a running "last attempt" is
    carried forward, so usage is never joined to attempts pair by pair. What was used before a
    task's first attempt has the attempt NULL.
    """
    used = (
        task_usage.distinct()
        .where(F.col("end_time") > F.col("start_time"))
        .groupBy(*TASK_KEY, "start_time")
        .agg(F.count(F.lit(1)).alias("n_windows"), F.sum(cpu_seconds()).alias("cpu_seconds"), F.max("maximum_memory_usage").alias("peak_memory"))
    )
    began = attempts.select(*TASK_KEY, "start_time", F.struct("attempt", "end_event_type").alias("began"))
    line = began.unionByName(used, allowMissingColumns=True)
    by_time = Window.partitionBy(*TASK_KEY).orderBy("start_time", F.col("began").isNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    owned = line.withColumn("began", F.last("began", ignorenulls=True).over(by_time)).where(F.col("cpu_seconds").isNotNull())
    return owned.groupBy(*TASK_KEY, F.col("began.attempt").alias("attempt"), F.col("began.end_event_type").alias("end_event_type")).agg(
        F.sum("n_windows").alias("n_windows"), F.sum("cpu_seconds").alias("cpu_seconds"), F.max("peak_memory").alias("peak_memory")
    )


def cpu_seconds_by_outcome(task_events: DataFrame, task_usage: DataFrame) -> DataFrame:
    """CPU time per first scheduling class and way in which the placement ended.

    A usage window belongs to its task's last attempt that began by the window's start.
    """
    per_attempt = usage_per_attempt(task_resubmission_chains(task_events), task_usage)
    classes = task_summary(task_events).select(*TASK_KEY, "first_class")
    sums = (
        per_attempt.join(classes, TASK_KEY, "left")
        .groupBy("first_class", "end_event_type")
        .agg(F.count("attempt").alias("n_attempts"), F.sum("cpu_seconds").alias("cpu_seconds"))
    )
    return sums.withColumn("cpu_share", F.try_divide("cpu_seconds", F.sum("cpu_seconds").over(Window.partitionBy("first_class"))))


CPU_SECONDS_BY_OUTCOME_SQL = f"""
WITH u AS (SELECT DISTINCT * FROM task_usage WHERE end_time > start_time),
a AS ({TASK_RESUBMISSION_CHAINS_SQL}),
o AS (SELECT u.job_id, u.task_index, a.attempt, a.end_event_type,
             coalesce(cpu_rate, 0) * (u.end_time - u.start_time) / 1e6 AS secs
      FROM u ASOF LEFT JOIN a ON u.job_id = a.job_id AND u.task_index = a.task_index AND u.start_time >= a.start_time),
s AS (SELECT first_class, end_event_type,
             count(DISTINCT (job_id, task_index, attempt)) FILTER (WHERE attempt IS NOT NULL) AS n_attempts, sum(secs) AS cpu_seconds
      FROM o LEFT JOIN ({TASK_FIRST_CLASS_SQL}) c USING (job_id, task_index) GROUP BY ALL)
SELECT *, cpu_seconds / nullif(sum(cpu_seconds) OVER (PARTITION BY first_class), 0) AS cpu_share FROM s
"""


def machine_failure_ratio(task_events: DataFrame) -> DataFrame:
    """Failed placements per machine against the number that the priorities of its tasks lead one to expect.

    Attempts are first counted per machine and priority, which bounds everything after
    that by the size of the cluster. Over all machines, expected and observed failures have the same sum.
    """
    ended = task_resubmission_chains(task_events).where(F.col("machine_id").isNotNull() & F.col("end_event_type").isNotNull())
    failed = F.col("end_event_type").isin(FAIL, LOST)
    counts = (
        ended.join(task_summary(task_events).select(*TASK_KEY, "priority"), TASK_KEY)
        .groupBy("machine_id", "priority")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(failed).alias("f"))
    )
    everywhere = Window.partitionBy("priority")
    expected = F.col("n") * (F.sum("f").over(everywhere) / F.sum("n").over(everywhere))
    per_machine = counts.withColumn("e", expected).groupBy("machine_id").agg(F.sum("n").alias("n_attempts"), F.sum("f").alias("n_failed"), F.sum("e").alias("expected_failed"))
    return per_machine.withColumn("failure_ratio", F.try_divide("n_failed", "expected_failed"))


MACHINE_FAILURE_RATIO_SQL = f"""
WITH a AS (SELECT machine_id, priority, end_event_type IN (3, 6) AS failed
           FROM ({TASK_RESUBMISSION_CHAINS_SQL}) JOIN (
             SELECT job_id, task_index, arg_min_null(priority, (time, event_type, priority IS NOT NULL, coalesce(priority, 0))) AS priority
             FROM task_events GROUP BY job_id, task_index) USING (job_id, task_index)
           WHERE machine_id IS NOT NULL AND end_event_type IS NOT NULL),
r AS (SELECT *, avg(failed::INT) OVER (PARTITION BY priority) AS rate FROM a)
SELECT machine_id, count(*) AS n_attempts, count(*) FILTER (WHERE failed) AS n_failed, sum(rate) AS expected_failed,
       count(*) FILTER (WHERE failed) / nullif(sum(rate), 0) AS failure_ratio
FROM r GROUP BY machine_id
"""

#: Requests times microseconds are summed as decimals, so that what an attempt adds is taken away exactly.
REQUEST = "decimal(19,15)"


def attempts_in_force(task_events: DataFrame) -> DataFrame:
    """Every attempt with its machine, the time ``until`` which it is in force (NULL: for good) and its ``cpu`` and ``memory`` requests.

    An attempt whose end is unknown lasts until the task's next one. Requests are the
    greatest made when it was placed, 0 if there is none; later updates don't count.
    """
    attempts = task_resubmission_chains(task_events).select(*TASK_KEY, "attempt", "machine_id", "start_time", "end_time")
    next_start = F.lead("start_time").over(Window.partitionBy(*TASK_KEY).orderBy("attempt"))
    requests = requests_when_placed(task_events).select(*TASK_KEY, "start_time", *[F.coalesce(f"{r}_request", F.lit(0.0)).cast(REQUEST).alias(r) for r in ("cpu", "memory")])
    return attempts.withColumn("until", F.coalesce("end_time", next_start)).drop("end_time").join(requests, [*TASK_KEY, "start_time"])


def requests_when_placed(task_events: DataFrame) -> DataFrame:
    """The greatest CPU and memory request of each task at each time when it was placed."""
    placed = task_events.where(F.col("event_type") == SCHEDULE).groupBy(*TASK_KEY, F.col("time").alias("start_time"))
    return placed.agg(*[F.max(r).alias(r) for r in ("cpu_request", "memory_request")])


def requested_hourly(task_events: DataFrame) -> DataFrame:
    """How the requests in force change the total of each hour: running sums of the two columns over the hours are the requests.

    An attempt adds to its first hour the part of it that is left, and the rest
    to the next hour; its end takes both away in the same manner. So an attempt costs up to
    four rows however long it lasts, and they are summed per hour at once.
    """
    hour = F.lit(MICROS_PER_HOUR)

    def changes(moment: str, sign: int) -> list:
        first, into = F.floor(F.col(moment) / hour).cast("bigint"), F.pmod(F.col(moment), hour).cast("decimal(10,0)")
        return [F.struct(h.alias("hour"), (sign * part).cast("decimal(10,0)").alias("micros")) for h, part in ((first, hour - into), (first + 1, into))]

    begun, ended = F.array(*changes("start_time", 1)), F.when(F.col("until").isNotNull(), F.array(*changes("until", -1))).otherwise(F.array())
    moved = attempts_in_force(task_events).select("cpu", "memory", F.explode(F.concat(begun, ended)).alias("change"))
    return moved.groupBy("change.hour").agg(*[F.sum(F.col(r) * F.col("change.micros")).alias(r) for r in ("cpu", "memory")])


def cluster_utilization_hourly(machine_events: DataFrame, task_events: DataFrame, task_usage: DataFrame) -> DataFrame:
    """Hour by hour, the cluster's capacity, what placed tasks requested and what they used, for CPU and memory.

    All three are summed per hour before they meet, so the final running sums go over
    one row for each hour of the trace.
    """
    used = reliable_checkpoint(machine_usage_hourly(task_usage).groupBy("hour").agg(F.sum("cpu_used").alias("used_cpus"), F.sum("memory_used").alias("used_memory")), "usage_hours")
    last = F.greatest(last_event_hour(machine_events), used.select(F.max("hour")).scalar())
    capacity = cluster_capacity_hourly(machine_events, last)
    so_far = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    requested = lambda r: F.coalesce(F.sum(r).over(so_far).cast("double") / F.lit(float(MICROS_PER_HOUR)), F.lit(0.0))
    return (
        capacity.join(requested_hourly(task_events), "hour", "left")
        .join(used, "hour", "left")
        .select(
            "hour",
            F.col("up_cpus").alias("capacity_cpus"), requested("cpu").alias("requested_cpus"), F.coalesce("used_cpus", F.lit(0.0)).alias("used_cpus"),
            F.col("up_memory").alias("capacity_memory"), requested("memory").alias("requested_memory"), F.coalesce("used_memory", F.lit(0.0)).alias("used_memory"),
        )
    )


CLUSTER_UTILIZATION_HOURLY_SQL = f"""
WITH used AS (SELECT hour, sum(cpu_used) AS used_cpus, sum(memory_used) AS used_memory FROM ({MACHINE_USAGE_HOURLY_SQL}) GROUP BY hour),
capacity AS ({CLUSTER_CAPACITY_HOURLY_SQL}),
final AS (SELECT sum(cpus) AS cpus, sum(memory) AS memory FROM (
            SELECT arg_max(cpus, (time, event_type)) AS cpus, arg_max(memory, (time, event_type)) AS memory FROM machine_events
            GROUP BY machine_id HAVING arg_max(event_type, (time, event_type)) <> 1)),
hours AS (SELECT unnest(range(greatest((SELECT max(hour) FROM used), (SELECT max(hour) FROM capacity)) + 1)) AS hour),
a AS (SELECT *, coalesce(end_time, lead(start_time) OVER (PARTITION BY job_id, task_index ORDER BY attempt), 9223372036854775807) AS until
      FROM ({TASK_RESUBMISSION_CHAINS_SQL})),
q AS (SELECT a.start_time, a.until, coalesce(max(cpu_request), 0) AS cpu, coalesce(max(memory_request), 0) AS memory
      FROM a JOIN task_events t ON t.job_id = a.job_id AND t.task_index = a.task_index AND t.time = a.start_time AND t.event_type = 1
      GROUP BY a.job_id, a.task_index, a.attempt, a.start_time, a.until),
requested AS (SELECT hour, sum(cpu * part) AS requested_cpus, sum(memory * part) AS requested_memory
              FROM (SELECT hour, cpu, memory, (least(until, (hour + 1) * 3600000000) - greatest(start_time, hour * 3600000000)) / 3.6e9 AS part
                    FROM hours JOIN q ON q.start_time < (hour + 1) * 3600000000 AND q.until > hour * 3600000000) GROUP BY hour)
SELECT hour, coalesce(up_cpus, (SELECT cpus FROM final)) AS capacity_cpus, coalesce(requested_cpus, 0) AS requested_cpus, coalesce(used_cpus, 0) AS used_cpus,
       coalesce(up_memory, (SELECT memory FROM final)) AS capacity_memory, coalesce(requested_memory, 0) AS requested_memory, coalesce(used_memory, 0) AS used_memory
FROM hours LEFT JOIN capacity USING (hour) LEFT JOIN requested USING (hour) LEFT JOIN used USING (hour)
"""
