"""Daily CPU use per job, kept correct when usage lines land days late."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracewright.functions.columns import cpu_seconds
from tracewright.schemas import FIELDS, MICROS_PER_DAY
from tracewright.sources.lines import PARSE_TASK_USAGE_LINES_SQL, parse_lines
from tracewright.sources.versioned import committed_versions, read_newest_parts, write_version

COLUMNS = [name for name, _ in FIELDS["task_usage"]]


def _day() -> Column:
    return F.floor(F.col("start_time") / F.lit(MICROS_PER_DAY)).cast("bigint")


def starts_on(days: list[int]) -> Column:
    """Whether a window starts on one of ``days``, as ranges of its start time that reach the scan."""
    runs: list[list[int]] = []
    for day in sorted(days):
        if runs and runs[-1][1] == day:
            runs[-1][1] = day + 1
        else:
            runs.append([day, day + 1])
    within = [(F.col("start_time") >= first * MICROS_PER_DAY) & (F.col("start_time") < end * MICROS_PER_DAY) for first, end in runs]
    return reduce(or_, within, F.lit(False))


def daily_usage(task_usage: DataFrame, landed: DataFrame) -> DataFrame:
    """Per job and day: CPU seconds, tasks and windows, and how many windows only ``landed`` holds.

    A window is a distinct row. Windows are summed per task before they meet at their
    job, so a job with a large share of all rows does not land in one task.
    """
    both = task_usage.select(*COLUMNS, F.lit(False).alias("late")).unionByName(landed.select(*COLUMNS, F.lit(True).alias("late")))
    windows = both.groupBy(*COLUMNS).agg(F.min("late").alias("late"))
    used = F.when(F.col("end_time") > F.col("start_time"), cpu_seconds()).otherwise(0.0)
    per_task = windows.groupBy("job_id", _day().alias("day"), "task_index").agg(F.sum(used).alias("cpu_seconds"), F.count(F.lit(1)).alias("n"), F.count_if("late").alias("n_late"))
    return per_task.groupBy("job_id", "day").agg(
        F.sum("cpu_seconds").alias("cpu_seconds"), F.count("task_index").alias("n_tasks"), F.sum("n").alias("n_windows"), F.sum("n_late").alias("n_late_windows")
    )


def land_usage(spark: SparkSession, table_dir: str, task_usage: DataFrame, trace_lines: DataFrame | None = None) -> DataFrame:
    """Take landed usage lines into the daily table at ``table_dir`` and return it.

    The first call computes every day of ``task_usage``. Later ones compute only the days
    of lines that landed after the last rewrite, from the usage table and all lines landed so
    far. The lines are stored first, and the days of one call come into force together. So lines
    can land in any order, split or twice, and what a failed run left undone is done by the next.
    """
    landed_dir, daily_dir = f"{table_dir.rstrip('/')}/landed", f"{table_dir.rstrip('/')}/daily"
    write_days = lambda usage, landed: write_version(daily_usage(usage, landed).hint("rebalance", "day"), daily_dir, "day")
    if not committed_versions(spark, daily_dir):
        write_days(task_usage, task_usage.limit(0))
    if trace_lines is not None:
        write_version(parse_lines(trace_lines, "task_usage").select(*COLUMNS).distinct(), landed_dir)
    batches = committed_versions(spark, landed_dir)
    last_rewrite = committed_versions(spark, daily_dir)[-1].rsplit("/", 1)[-1]
    unsettled = [batch for batch in batches if batch.rsplit("/", 1)[-1] > last_rewrite]
    if unsettled:
        days = [row.day for row in spark.read.parquet(*unsettled).select(_day().alias("day")).distinct().collect()]  # calendar days, so few
        if days:
            write_days(task_usage.where(starts_on(days)), spark.read.parquet(*batches).where(starts_on(days)))
    daily = read_newest_parts(spark, daily_dir, "day")
    if daily is None:
        return daily_usage(task_usage.limit(0), task_usage.limit(0))
    return daily.select("job_id", F.col("day").cast("bigint").alias("day"), "cpu_seconds", "n_tasks", "n_windows", "n_late_windows")


LATE_USAGE_BACKFILL_SQL = f"""
WITH l AS (SELECT DISTINCT {', '.join(COLUMNS)} FROM ({PARSE_TASK_USAGE_LINES_SQL})),
w AS (SELECT {', '.join(COLUMNS)}, min(late) AS late
      FROM (SELECT {', '.join(COLUMNS)}, 0 AS late FROM task_usage UNION ALL SELECT {', '.join(COLUMNS)}, 1 FROM l) GROUP BY ALL)
SELECT job_id, start_time // 86400000000 AS day,
       sum(CASE WHEN end_time > start_time THEN coalesce(cpu_rate, 0) * (end_time - start_time) / 1e6 ELSE 0 END) AS cpu_seconds,
       count(DISTINCT task_index) AS n_tasks, count(*) AS n_windows, sum(late)::BIGINT AS n_late_windows
FROM w GROUP BY ALL
"""
