"""Moments met with the intervals that hold them.

Intervals are sorted into classes by length, each with cells about as wide as its
intervals. An interval lies in a few cells of its class, and a moment looks into one
cell of every class. So a busy key is spread over many tasks, an interval
without an end costs one row, and few pairs are formed that don't belong together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracewright.schemas import END_OF_TRACE, MICROS_PER_SECOND

#: Width of the narrowest cells: five minutes, the usual length of a usage window.
NARROWEST = 300 * MICROS_PER_SECOND
#: Each class has cells this many times as wide as the one before.
STEP = 4
#: The last class takes all intervals longer than two years, in a single cell.
LAST = 9


def holding(moments: DataFrame, intervals: DataFrame, key: str, time: str = "time", start: str = "valid_from", end: str = "valid_to") -> DataFrame:
    """Each row of ``moments`` beside every row of ``intervals`` with its ``key`` and ``start <= time < end``.

    An ``end`` of NULL means for good. Rows with a NULL key and moments that no interval holds
    drop. Apart from the key, both sides' columns need different names.
    """
    length = (F.coalesce(end, F.lit(END_OF_TRACE)) - F.col(start)).cast("double")
    level = F.greatest(F.lit(0), F.least(F.lit(LAST), F.ceil(F.log(float(STEP), length / NARROWEST)))).cast("int")
    widths = F.array(*[F.lit(NARROWEST * STEP**i) for i in range(LAST)])

    def cell(moment, of):
        return F.when(of < LAST, F.floor(moment / F.get(widths, of)).cast("bigint")).otherwise(0)

    filed = intervals.where(F.col(end).isNull() | (F.col(end) > F.col(start))).withColumn("_level", level)
    until = F.coalesce(end, F.lit(END_OF_TRACE)) - 1
    filed = filed.withColumn("_cell", F.explode(F.sequence(cell(F.col(start), F.col("_level")), cell(until, F.col("_level")))))
    asked = moments.withColumn("_level", F.explode(F.sequence(F.lit(0), F.lit(LAST)))).withColumn("_cell", cell(F.col(time), F.col("_level")))
    inside = (F.col(start) <= F.col(time)) & (F.col(end).isNull() | (F.col(time) < F.col(end)))
    return asked.join(filed, [key, "_level", "_cell"]).where(inside).drop("_level", "_cell")
