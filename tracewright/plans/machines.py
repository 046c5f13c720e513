"""Machine state over time: current state, validity intervals, hourly capacity, downtime, overcommit.

Machine tables keep their size as the workload grows (they describe the
cluster, not the jobs), so windows partitioned by machine stay small. Running
sums of capacities are taken in DECIMAL(38, 18) so that adding and removing
the same values returns exactly to where it started.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracewright.schemas import (
    MACHINE_REMOVE,
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    SCHEDULE,
    TASK_KEY,
    TERMINAL_EVENTS,
)
from tracewright.sources.versioned import merge_into

EXACT = "decimal(38,18)"

# Order of a machine's rows: (time, event_type, cpus, memory, platform_id), NULLs first.
STATE_ORDER = ["time", "event_type", "cpus", "memory", "platform_id"]


def _order_struct(columns: list[str]) -> Column:
    parts = []
    for c in columns:
        parts += [F.col(c).isNotNull(), F.col(c)]
    return F.struct(*parts)


def machine_state_table(machine_events: DataFrame) -> DataFrame:
    """Per machine: the current state plus the order keys that let a later batch be merged in.

    Each "last" value is taken with ``max_by`` over the row order, which is one
    hash aggregate per machine; the order key of every chosen value is kept so
    that two partial states combine exactly (see ``combine_machine_states``).
    """
    order = _order_struct(STATE_ORDER)

    def last_present(c: str) -> Column:
        return F.max_by(F.struct(order.alias("o"), F.col(c).alias("v")), F.when(F.col(c).isNotNull(), order))

    return machine_events.groupBy("machine_id").agg(
        F.max_by(F.struct(order.alias("o"), F.col("event_type").alias("v"), F.col("time").alias("t")), order).alias(
            "_last"
        ),
        last_present("cpus").alias("_cpus"),
        last_present("memory").alias("_memory"),
        last_present("platform_id").alias("_platform"),
        F.array_sort(F.collect_set(F.when(F.col("event_type") == MACHINE_REMOVE, F.col("time")))).alias("removal_times"),
    )


def combine_machine_states(both: DataFrame) -> DataFrame:
    """One state per machine from the rows of several state tables.

    The later of two chosen rows wins for each value, and removals are told apart
    by their times, so events that land late, in any split or twice give the state
    that a single run over all of them gives.
    """

    def later(c: str) -> Column:
        return F.max_by(F.col(c), F.col(c).getField("o"))

    return both.groupBy("machine_id").agg(
        later("_last").alias("_last"),
        later("_cpus").alias("_cpus"),
        later("_memory").alias("_memory"),
        later("_platform").alias("_platform"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("removal_times")))).alias("removal_times"),
    )


def land_machine_events(spark: SparkSession, table_dir: str, machine_events: DataFrame) -> DataFrame:
    """Merge landed machine events into the state table at ``table_dir`` and return the machines' current state."""
    return current_from_state(merge_into(spark, table_dir, machine_events, machine_state_table, combine_machine_states))


def current_from_state(state: DataFrame) -> DataFrame:
    """Public columns of a machine state table."""
    return state.select(
        "machine_id",
        (F.col("_last.v") != F.lit(MACHINE_REMOVE)).alias("is_up"),
        F.col("_cpus.v").alias("cpus"),
        F.col("_memory.v").alias("memory"),
        F.col("_platform.v").alias("platform_id"),
        F.col("_last.t").alias("last_event_time"),
        F.size("removal_times").cast("bigint").alias("n_removals"),
    )


def machine_state_current(machine_events: DataFrame) -> DataFrame:
    """Current state of every machine: up or removed, latest capacities and platform, removals."""
    return current_from_state(machine_state_table(machine_events))


# Row order of a machine's events with NULLs first, as a DuckDB struct key.
_ORDER_KEY_SQL = (
    "(time, event_type, cpus IS NOT NULL, coalesce(cpus, 0), memory IS NOT NULL, coalesce(memory, 0), "
    "platform_id IS NOT NULL, coalesce(platform_id, ''))"
)

MACHINE_STATE_CURRENT_SQL = f"""
SELECT machine_id,
       arg_max_null(event_type, {_ORDER_KEY_SQL}) <> 1 AS is_up,
       arg_max(cpus, {_ORDER_KEY_SQL}) AS cpus,
       arg_max(memory, {_ORDER_KEY_SQL}) AS memory,
       arg_max(platform_id, {_ORDER_KEY_SQL}) AS platform_id,
       max(time) AS last_event_time,
       count(DISTINCT CASE WHEN event_type = 1 THEN time END) AS n_removals
FROM machine_events GROUP BY machine_id
"""


def _distinct_machine_rows(machine_events: DataFrame) -> DataFrame:
    return machine_events.select("machine_id", *STATE_ORDER).distinct()


def machine_state_history(machine_events: DataFrame) -> DataFrame:
    """Validity intervals of each machine's state: one row per distinct event.

    valid_to is the next row's time (NULL for the current row), so a machine's
    intervals touch and never overlap; capacities carry the last known value.
    """
    w = Window.partitionBy("machine_id").orderBy(*[F.col(c).asc_nulls_first() for c in STATE_ORDER])
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return _distinct_machine_rows(machine_events).select(
        "machine_id",
        F.row_number().over(w).cast("bigint").alias("seq"),
        F.col("time").alias("valid_from"),
        F.lead("time").over(w).alias("valid_to"),
        "event_type",
        (F.col("event_type") != F.lit(MACHINE_REMOVE)).alias("is_up"),
        F.last("cpus", ignorenulls=True).over(upto).alias("cpus"),
        F.last("memory", ignorenulls=True).over(upto).alias("memory"),
    )


MACHINE_STATE_HISTORY_SQL = """
WITH d AS (SELECT DISTINCT machine_id, time, event_type, platform_id, cpus, memory FROM machine_events),
o AS (SELECT *, row_number() OVER w AS seq, lead(time) OVER w AS valid_to,
             last(cpus IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c,
             last(memory IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS m
      FROM d WINDOW w AS (PARTITION BY machine_id ORDER BY time, event_type, cpus NULLS FIRST,
                          memory NULLS FIRST, platform_id NULLS FIRST))
SELECT machine_id, seq, time AS valid_from, valid_to, event_type, event_type <> 1 AS is_up,
       c AS cpus, m AS memory
FROM o
"""


def last_event_hour(machine_events: DataFrame) -> Column:
    """floor(T / hour) for T the largest time in the table, as a scalar subquery."""
    return machine_events.select(F.floor(F.max("time") / F.lit(MICROS_PER_HOUR)).cast("bigint")).scalar()


def cluster_capacity_hourly(machine_events: DataFrame, last_hour: Column | None = None) -> DataFrame:
    """Machines up and their total CPU and memory capacity at the start of every hour up to ``last_hour``, by default that of the last event.

    Each state interval [valid_from, valid_to) of an up machine adds its
    capacity at the first hour boundary inside it and removes it at the first
    boundary at or after its end. Deltas are summed per hour (a table bounded by
    the trace length, not the data) and accumulated over the hours in order.
    """
    hist = machine_state_history(machine_events).where(F.col("is_up"))
    last_hour = last_event_hour(machine_events) if last_hour is None else last_hour
    first = F.ceil(F.col("valid_from") / F.lit(MICROS_PER_HOUR)).cast("bigint")
    until = F.ceil(F.col("valid_to") / F.lit(MICROS_PER_HOUR)).cast("bigint")
    cpus = F.coalesce(F.col("cpus"), F.lit(0)).cast(EXACT)
    mem = F.coalesce(F.col("memory"), F.lit(0)).cast(EXACT)
    spans = hist.select(first.alias("a"), until.alias("b"), cpus.alias("c"), mem.alias("m")).where(
        F.col("b").isNull() | (F.col("a") < F.col("b"))
    )
    adds = spans.select(F.col("a").alias("hour"), F.lit(1).alias("dn"), F.col("c").alias("dc"), F.col("m").alias("dm"))
    drops = spans.where(F.col("b").isNotNull()).select(
        F.col("b").alias("hour"), F.lit(-1).alias("dn"), (-F.col("c")).alias("dc"), (-F.col("m")).alias("dm")
    )
    deltas = (
        adds.unionByName(drops)
        .groupBy("hour")
        .agg(F.sum("dn").alias("dn"), F.sum("dc").alias("dc"), F.sum("dm").alias("dm"))
    )
    hours = machine_events.sparkSession.range(0, 1).select(
        F.explode(F.sequence(F.lit(0).cast("bigint"), last_hour)).alias("hour")
    )
    w = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = hours.join(deltas, "hour", "left").na.fill(0, ["dn"])
    zero = F.lit(0).cast(EXACT)
    return filled.select(
        "hour",
        F.sum("dn").over(w).cast("bigint").alias("n_machines_up"),
        F.sum(F.coalesce("dc", zero)).over(w).cast("double").alias("up_cpus"),
        F.sum(F.coalesce("dm", zero)).over(w).cast("double").alias("up_memory"),
    )


CLUSTER_CAPACITY_HOURLY_SQL = f"""
WITH hist AS ({MACHINE_STATE_HISTORY_SQL}),
hours AS (SELECT range AS hour FROM range(0, (SELECT floor(max(time) / 3600000000)::BIGINT + 1 FROM machine_events)))
SELECT hour, count(*) FILTER (WHERE is_up) AS n_machines_up,
       coalesce(sum(cpus) FILTER (WHERE is_up), 0.0) AS up_cpus,
       coalesce(sum(memory) FILTER (WHERE is_up), 0.0) AS up_memory
FROM hours LEFT JOIN hist ON hist.valid_from <= hour * 3600000000
     AND (hist.valid_to IS NULL OR hist.valid_to > hour * 3600000000)
GROUP BY hour
"""


def capacity_downtime_fraction(machine_events: DataFrame) -> DataFrame:
    """Time-weighted share of installed CPU capacity that was unavailable while machines were removed.

    Per machine, each distinct row holds until the next row (the last until T,
    the largest time in the table). Its capacity is the last known CPU value (0
    if none yet); it is unavailable while the row is a removal.
    """
    order = ["time", "event_type", "cpus", "memory"]
    rows = machine_events.select("machine_id", *order).distinct()
    w = Window.partitionBy("machine_id").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end_of_window = machine_events.select(F.max("time")).scalar()
    spans = rows.select(
        "event_type",
        F.coalesce(F.last("cpus", ignorenulls=True).over(upto), F.lit(0.0)).alias("cap"),
        ((F.coalesce(F.lead("time").over(w), end_of_window) - F.col("time")).cast("double") / F.lit(float(MICROS_PER_SECOND))).alias(
            "secs"
        ),
    )
    sums = spans.agg(
        F.coalesce(F.sum(F.col("cap") * F.col("secs")), F.lit(0.0)).alias("installed_cpu_seconds"),
        F.coalesce(
            F.sum(F.when(F.col("event_type") != F.lit(MACHINE_REMOVE), F.col("cap") * F.col("secs")).otherwise(0.0)),
            F.lit(0.0),
        ).alias("available_cpu_seconds"),
    )
    return sums.select(
        "installed_cpu_seconds",
        "available_cpu_seconds",
        (F.lit(1.0) - F.try_divide(F.col("available_cpu_seconds"), F.col("installed_cpu_seconds"))).alias(
            "lost_fraction"
        ),
    )


CAPACITY_DOWNTIME_FRACTION_SQL = """
WITH d AS (SELECT DISTINCT machine_id, time, event_type, cpus, memory FROM machine_events),
s AS (SELECT event_type,
             coalesce(last(cpus IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0.0) AS cap,
             (coalesce(lead(time) OVER w, (SELECT max(time) FROM machine_events)) - time) / 1e6 AS secs
      FROM d WINDOW w AS (PARTITION BY machine_id ORDER BY time, event_type, cpus NULLS FIRST, memory NULLS FIRST)),
a AS (SELECT coalesce(sum(cap * secs), 0.0) AS installed_cpu_seconds,
             coalesce(sum(CASE WHEN event_type <> 1 THEN cap * secs ELSE 0.0 END), 0.0) AS available_cpu_seconds
      FROM s)
SELECT installed_cpu_seconds, available_cpu_seconds,
       1 - available_cpu_seconds / nullif(installed_cpu_seconds, 0) AS lost_fraction FROM a
"""


def capacity_rollup_by_platform(machine_events: DataFrame) -> DataFrame:
    """Machines up now and their capacity by platform and CPU size, with subtotals and a total.

    A ROLLUP over the up machines gives the three levels in one aggregate; the
    level column tells a NULL platform or size in the data from a subtotal.
    """
    up = machine_state_current(machine_events).where(F.col("is_up"))
    level = (
        F.when(F.col("_gid") == 0, F.lit("platform_cpus"))
        .when(F.col("_gid") == 1, F.lit("platform"))
        .otherwise(F.lit("total"))
    )
    return (
        up.rollup("platform_id", "cpus")
        .agg(
            F.grouping_id("platform_id", "cpus").alias("_gid"),
            F.count(F.lit(1)).alias("n_machines"),
            F.coalesce(F.sum("cpus"), F.lit(0.0)).alias("total_cpus"),
            F.coalesce(F.sum("memory"), F.lit(0.0)).alias("total_memory"),
        )
        .select(level.alias("level"), "platform_id", "cpus", "n_machines", "total_cpus", "total_memory")
    )


CAPACITY_ROLLUP_BY_PLATFORM_SQL = f"""
SELECT CASE grouping(platform_id, cpus) WHEN 0 THEN 'platform_cpus' WHEN 1 THEN 'platform' ELSE 'total' END AS level,
       platform_id, cpus, count(*) AS n_machines, coalesce(sum(cpus), 0.0) AS total_cpus,
       coalesce(sum(memory), 0.0) AS total_memory
FROM ({MACHINE_STATE_CURRENT_SQL}) WHERE is_up GROUP BY ROLLUP (platform_id, cpus)
"""


def placements(task_events: DataFrame) -> DataFrame:
    """Placements with the interval they are in force: from the schedule row to the task's next end row.

    An end is the first later row of the same task, by (time, event_type),
    whose type is evict, fail, finish, kill or lost; without one the placement
    never ends. Found with one window per task over the task's distinct rows.
    """
    rows = task_events.distinct()
    w = Window.partitionBy(*TASK_KEY).orderBy("time", "event_type").rowsBetween(1, Window.unboundedFollowing)
    ends = F.min(F.when(F.col("event_type").isin(*TERMINAL_EVENTS), F.col("time"))).over(w)
    marked = rows.select("*", ends.alias("end_time"))
    return marked.where((F.col("event_type") == SCHEDULE) & F.col("machine_id").isNotNull()).select(
        "machine_id",
        *TASK_KEY,
        F.col("time").alias("start_time"),
        "end_time",
        F.coalesce(F.col("cpu_request"), F.lit(0.0)).alias("request"),
    )


def running_peak(deltas: DataFrame, key: str, time_col: str, value: str, bucket_width: int) -> DataFrame:
    """Per key, the largest running total of ``value`` over ``time_col`` order.

    Deltas are netted per instant and cut into time buckets. Within a
    (key, bucket) a window gives the local running totals and their maximum;
    across the buckets of a key (a handful, bounded by the trace length) a
    second window gives each bucket's starting level. The peak is the largest
    starting level plus local maximum. A key with most of the rows is thereby
    spread over many buckets instead of one window partition.
    """
    bucket = F.floor(F.col(time_col) / F.lit(bucket_width)).cast("bigint")
    per_instant = deltas.groupBy(key, bucket.alias("_b"), F.col(time_col).alias("_t")).agg(F.sum(value).alias("_d"))
    local = Window.partitionBy(key, "_b").orderBy("_t").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    per_bucket = (
        per_instant.select(key, "_b", F.sum("_d").over(local).alias("_run"), "_d")
        .groupBy(key, "_b")
        .agg(F.max("_run").alias("_peak"), F.sum("_d").alias("_total"))
    )
    before = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("_total").over(before), F.lit(0).cast(per_bucket.schema["_total"].dataType))
    return per_bucket.select(key, (start + F.col("_peak")).alias("_level")).groupBy(key).agg(
        F.max("_level").alias("peak")
    )


def machine_overcommit(task_events: DataFrame, machine_events: DataFrame) -> DataFrame:
    """Per machine: the peak CPU requested by placements in force at one instant, against capacity.

    A sweep over each machine's placement starts and ends: requests are added
    at a start and removed at an end, netted per instant (so an end and a start
    at the same instant never overlap), and the running total's maximum is the
    peak. Totals are exact decimals; the sweep is split by hour so that a busy
    machine is not one window partition.
    """
    p = placements(task_events)
    req = F.col("request").cast(EXACT)
    starts = p.select("machine_id", F.col("start_time").alias("t"), req.alias("d"))
    ends = p.where(F.col("end_time").isNotNull()).select("machine_id", F.col("end_time").alias("t"), (-req).alias("d"))
    peaks = running_peak(starts.unionByName(ends), "machine_id", "t", "d", MICROS_PER_HOUR).select(
        "machine_id", F.col("peak").cast("double").alias("peak_requested_cpus")
    )
    capacity = machine_state_current(machine_events).select("machine_id", F.col("cpus").alias("capacity_cpus"))
    return peaks.join(capacity, "machine_id", "left").select(
        "machine_id",
        "peak_requested_cpus",
        "capacity_cpus",
        (F.col("peak_requested_cpus") > F.col("capacity_cpus")).alias("overcommitted"),
    )


MACHINE_OVERCOMMIT_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM task_events),
e AS (SELECT *, min(CASE WHEN event_type BETWEEN 2 AND 6 THEN time END) OVER (
                  PARTITION BY job_id, task_index ORDER BY time, event_type
                  ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS end_time
      FROM d),
p AS (SELECT machine_id, time AS s, end_time AS e, coalesce(cpu_request, 0) AS r
      FROM e WHERE event_type = 1 AND machine_id IS NOT NULL),
inst AS (SELECT DISTINCT machine_id, s AS t FROM p),
lvl AS (SELECT i.machine_id, i.t, coalesce(sum(p.r), 0) AS level
        FROM inst i LEFT JOIN p ON p.machine_id = i.machine_id AND p.s <= i.t AND (p.e IS NULL OR p.e > i.t)
        GROUP BY i.machine_id, i.t),
peak AS (SELECT machine_id, max(level)::DOUBLE AS peak_requested_cpus FROM lvl GROUP BY machine_id),
cap AS (SELECT machine_id, cpus AS capacity_cpus FROM ({MACHINE_STATE_CURRENT_SQL}))
SELECT machine_id, peak_requested_cpus, capacity_cpus, peak_requested_cpus > capacity_cpus AS overcommitted
FROM peak LEFT JOIN cap USING (machine_id)
"""


def machine_downtime_intervals(machine_events: DataFrame) -> DataFrame:
    """Each stretch a machine spent removed: from its removal to the next event that brings it back.

    Consecutive removal rows of a machine form one stretch, which starts at the
    first of them; a stretch still open at the end has NULL ``down_to`` and
    ``down_micros``. ``lost_cpus`` is the machine's last known CPU capacity at
    the removal (NULL if never known). Built from ``machine_state_history``
    with one window per machine, whose size is the machine's event count.
    """
    hist = machine_state_history(machine_events)
    w = Window.partitionBy("machine_id").orderBy("seq")
    starts = F.coalesce(F.lag("is_up").over(w), F.lit(True)) != F.col("is_up")
    runs = hist.select("*", F.sum(starts.cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("run"))
    down = runs.where(~F.col("is_up"))
    stretches = down.groupBy("machine_id", "run").agg(
        F.min("valid_from").alias("down_from"),
        F.max_by("valid_to", "seq").alias("down_to"),
        F.min_by("cpus", "seq").alias("lost_cpus"),
        F.count(F.lit(1)).alias("n_removal_events"),
    )
    return stretches.select(
        "machine_id",
        "down_from",
        "down_to",
        (F.col("down_to") - F.col("down_from")).alias("down_micros"),
        "lost_cpus",
        "n_removal_events",
    )


MACHINE_DOWNTIME_INTERVALS_SQL = f"""
WITH h AS ({MACHINE_STATE_HISTORY_SQL}),
c AS (SELECT *, CASE WHEN coalesce(lag(is_up) OVER (PARTITION BY machine_id ORDER BY seq), true) <> is_up
                     THEN 1 ELSE 0 END AS starts FROM h),
r AS (SELECT *, sum(starts) OVER (PARTITION BY machine_id ORDER BY seq
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM c)
SELECT machine_id, min(valid_from) AS down_from, arg_max_null(valid_to, seq) AS down_to,
       arg_max_null(valid_to, seq) - min(valid_from) AS down_micros, arg_min_null(cpus, seq) AS lost_cpus,
       count(*) AS n_removal_events
FROM r WHERE NOT is_up GROUP BY machine_id, run
"""


def platform_removal_rates(machine_events: DataFrame) -> DataFrame:
    """Removals per day of machine uptime, by current platform, to compare hardware generations.

    Per machine, each distinct row holds until the next (the last until T, the
    largest time in the table); time under rows other than removals is uptime.
    Removals are the machine's distinct removal times. Machines are grouped by
    their current platform (NULL is a group); the rate is NULL without uptime.
    """
    hist = machine_state_history(machine_events)
    end_of_window = machine_events.select(F.max("time")).scalar()
    held = F.coalesce(F.col("valid_to"), end_of_window) - F.col("valid_from")
    per_machine = hist.groupBy("machine_id").agg(
        F.sum(F.when(F.col("is_up"), held).otherwise(F.lit(0))).alias("up_micros"),
        F.count_distinct(F.when(~F.col("is_up"), F.col("valid_from"))).alias("n_removals"),
    )
    platforms = machine_state_current(machine_events).select("machine_id", "platform_id")
    per_platform = per_machine.join(platforms, "machine_id").groupBy("platform_id").agg(
        F.count(F.lit(1)).alias("n_machines"),
        F.sum("n_removals").cast("bigint").alias("n_removals"),
        (F.sum("up_micros").cast("double") / F.lit(float(MICROS_PER_DAY))).alias("up_days"),
    )
    return per_platform.withColumn("removals_per_up_day", F.try_divide(F.col("n_removals"), F.col("up_days")))


PLATFORM_REMOVAL_RATES_SQL = f"""
WITH h AS ({MACHINE_STATE_HISTORY_SQL}),
m AS (SELECT machine_id,
             sum(CASE WHEN is_up THEN coalesce(valid_to, (SELECT max(time) FROM machine_events)) - valid_from ELSE 0 END)
               AS up_micros,
             count(DISTINCT CASE WHEN NOT is_up THEN valid_from END) AS n_removals
      FROM h GROUP BY machine_id),
p AS (SELECT machine_id, platform_id FROM ({MACHINE_STATE_CURRENT_SQL}))
SELECT platform_id, count(*) AS n_machines, sum(n_removals)::BIGINT AS n_removals,
       sum(up_micros) / 86400000000.0 AS up_days,
       sum(n_removals) / nullif(sum(up_micros) / 86400000000.0, 0) AS removals_per_up_day
FROM m JOIN p USING (machine_id) GROUP BY platform_id
"""
