"""Machine capacity: its distribution, what removal events take away, and per-type totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracewright.functions.columns import percent
from tracewright.schemas import MACHINE_REMOVE


def cpu_capacity_distribution(machine_events: DataFrame) -> DataFrame:
    """Machine-event rows and distinct machines per CPU capacity; NULL capacity is one group.

    Capacities compare as numbers, so 0.5 and 0.50 are one group. A machine
    whose capacity changed appears under each of its values.
    """
    return (
        machine_events.groupBy("cpus")
        .agg(F.count(F.lit(1)).alias("n_events"), F.count_distinct("machine_id").alias("n_machines"))
    )


CPU_CAPACITY_DISTRIBUTION_SQL = """
SELECT cpus, count(*) AS n_events, count(DISTINCT machine_id) AS n_machines
FROM machine_events GROUP BY cpus
"""


def capacity_lost(machine_events: DataFrame) -> DataFrame:
    """Share of CPU capacity that appears in removal events, weighted by events, not time.

    One aggregate computes both sums; rows without a capacity are skipped. No
    removal gives 0; a zero or empty total gives a NULL percentage.
    """
    present = machine_events.where(F.col("cpus").isNotNull())
    sums = present.agg(
        F.sum("cpus").alias("total_cpus"),
        F.coalesce(
            F.sum(F.when(F.col("event_type") == MACHINE_REMOVE, F.col("cpus"))), F.lit(0.0)
        ).alias("removed_cpus"),
    )
    return sums.select("total_cpus", "removed_cpus", percent("removed_cpus", "total_cpus").alias("lost_pct"))


CAPACITY_LOST_SQL = """
SELECT total_cpus, removed_cpus, 100.0 * removed_cpus / nullif(total_cpus, 0) AS lost_pct
FROM (SELECT sum(cpus) AS total_cpus,
             coalesce(sum(CASE WHEN event_type = 1 THEN cpus END), 0.0) AS removed_cpus
      FROM machine_events WHERE cpus IS NOT NULL)
"""


def capacity_by_event_type(machine_events: DataFrame) -> DataFrame:
    """Rows and summed CPU and memory capacity per machine event type (NULLs skipped, 0 if none)."""
    return (
        machine_events.groupBy("event_type")
        .agg(
            F.count(F.lit(1)).alias("n_events"),
            F.coalesce(F.sum("cpus"), F.lit(0.0)).alias("total_cpus"),
            F.coalesce(F.sum("memory"), F.lit(0.0)).alias("total_memory"),
        )
    )


CAPACITY_BY_EVENT_TYPE_SQL = """
SELECT event_type, count(*) AS n_events, coalesce(sum(cpus), 0.0) AS total_cpus,
       coalesce(sum(memory), 0.0) AS total_memory
FROM machine_events GROUP BY event_type
"""
