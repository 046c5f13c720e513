"""Positions in a sorted order, across tasks.

Rows are dealt to tasks by ranges of the order and numbered inside each range;
the counts of the ranges before it tell where a range begins. So no task ever
holds more than one range, however large a group is and however many rows tie.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracewright.sources.tables import reliable_checkpoint

#: Number of a row in the whole order: that of its range in the upper bits, its place inside in the lower 33.
ROW = "_row"


def in_ranges(df: DataFrame, order: list[Column], ties: bool = False) -> DataFrame:
    """``df`` in ``order``, stored, with ``_row``, a number that rises along it, and ``_at``, the range.

    With ``ties``, rows that are equal in ``order`` are spread over several ranges by
    their numbers in ``df``. Those must be the same each time a task runs, so ``df`` must
    then be read from files.
    """
    if ties:
        df, order = df.withColumn("_tie", F.monotonically_increasing_id()), [*order, F.col("_tie")]
    dealt = df.repartitionByRange(*order).sortWithinPartitions(*order).drop("_tie")
    return reliable_checkpoint(dealt.withColumn(ROW, F.monotonically_increasing_id()), "in_order").withColumn("_at", F.shiftright(ROW, 33))


def same_keys(left: DataFrame, right: DataFrame, keys: dict[str, str]) -> Column:
    """Join condition: each column of ``left`` equals its partner in ``right``, NULL counting as a value."""
    return reduce(lambda a, b: a & b, [left[a].eqNullSafe(right[b]) for a, b in keys.items()])


def range_starts(ordered: DataFrame, group: list[str], amount: Column) -> DataFrame:
    """Per range and group: its first row, the ``amount`` in it, before it and in the whole group.

    One row for each range and each group that it holds, so it has at most as
    many rows as there are ranges and groups. Columns of ``group`` are named ``_in_<name>``.
    """
    own = [f"_in_{c}" for c in group]
    sums = ordered.groupBy(*[F.col(c).alias(o) for c, o in zip(group, own)], F.col("_at").alias("_range")).agg(
        F.min(ROW).alias("_first"), F.sum(amount).cast("bigint").alias("_amount")
    )
    all_of_group = Window.partitionBy(*own)
    return sums.select(
        *own,
        "_range",
        "_first",
        "_amount",
        (F.sum("_amount").over(all_of_group.orderBy("_range")) - F.col("_amount")).alias("_before"),
        F.sum("_amount").over(all_of_group).alias("_total"),
    )


def with_positions(df: DataFrame, order: list[Column], group: list[str] | None = None, ties: bool = False, position: str = "position", size: str = "group_size") -> DataFrame:
    """``df`` with each row's ``position`` (from 0) in its group by ``order``, and the group's ``size``.

    Without ``group`` all rows are one group. NULL keys are a group. See :func:`in_ranges` for rows that tie.
    """
    group = group or []
    ordered = in_ranges(df, [*[F.col(c).asc_nulls_first() for c in group], *order], ties)
    starts = range_starts(ordered, group, F.lit(1))
    joined = ordered.join(starts, same_keys(ordered, starts, {"_at": "_range"} | {c: f"_in_{c}" for c in group}))
    return joined.select(
        *df.columns,
        (F.col("_before") + F.col(ROW) - F.col("_first")).alias(position),
        F.col("_total").alias(size),
    )
