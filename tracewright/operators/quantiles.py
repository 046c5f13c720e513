"""Exact order statistics per group without gathering a group into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracewright.operators.ranges import in_ranges, range_starts, same_keys


def lower_median_by(df: DataFrame, key: str, value: str) -> DataFrame:
    """Per ``key``: the lower median of ``value`` (position ceil(n/2) in ascending order), exactly.

    Equal values are counted first, so ties cost one row. The counted values are
    dealt to tasks by ranges of (key, value); the sums of the ranges tell which one
    holds a key's median, and only that range's values of the key are summed up one
    by one. NULL values are ignored; a NULL key is a group of its own.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(key, value).agg(F.count(F.lit(1)).alias("_n"))
    ordered = in_ranges(counts, [F.col(key).asc_nulls_first(), F.col(value).asc()])
    middle = F.ceil(F.col("_total") / F.lit(2))
    holding = range_starts(ordered, [key], F.col("_n")).where((F.col("_before") < middle) & (middle <= F.col("_before") + F.col("_amount")))
    near = ordered.join(holding, same_keys(ordered, holding, {"_at": "_range", key: f"_in_{key}"}))
    reached = F.col("_before") + F.sum("_n").over(Window.partitionBy(key).orderBy(value))
    return near.select(key, value, middle.alias("_middle"), reached.alias("_reached")).where(F.col("_reached") >= F.col("_middle")).groupBy(key).agg(F.min(value).alias("median"))
