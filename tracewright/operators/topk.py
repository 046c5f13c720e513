"""Top-k and top-fraction selection with a total order, so ties never decide by chance."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracewright.operators.ranges import with_positions


def ranked(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows of ``df`` by ``order``, numbered 1..k in that order.

    ``orderBy().limit(k)`` plans as TakeOrderedAndProject: each partition keeps
    its own k best rows and one task merges them, so the numbering window sees
    at most k rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first k rows of ``df`` by ``order`` (all rows if fewer), unnumbered."""
    return df.orderBy(*order).limit(k)


def fraction_size(n_rows: int, fraction: float) -> int:
    """k for a top fraction: the row count times the fraction, truncated."""
    return int(math.floor(n_rows * fraction))


def metric_order(metric: str, tie_break: list[str]) -> list[Column]:
    """Largest ``metric`` first, NULL last, ties by ``tie_break`` ascending."""
    return [F.col(metric).desc_nulls_last(), *[F.col(c).asc_nulls_first() for c in tie_break]]


def top_by_metric(df: DataFrame, metric: str, tie_break: list[str], k: int, rank_col: str | None = None) -> DataFrame:
    """The k rows with the largest ``metric``, ranked by :func:`metric_order`; k is a fixed size of the report.

    For a k that grows with the data use :func:`top_fraction`.
    """
    order = metric_order(metric, tie_break)
    return ranked(df, order, k, rank_col) if rank_col else top_k(df, order, k)


def top_fraction(df: DataFrame, metric: str, tie_break: list[str], fraction: float, rank_col: str = "rank") -> tuple[DataFrame, int, int]:
    """The top ``fraction`` of distinct rows by :func:`metric_order` with their ranks, k and the row count.

    k grows with the data, so the rows are ranked across tasks. An approximate
    quantile first drops rows that cannot be among them: its error is at most half
    of ``fraction``, and it is taken twice as deep, so k rows or more always remain.
    """
    n_rows = df.count()
    k = fraction_size(n_rows, fraction)
    if not k:
        return df.limit(0).withColumn(rank_col, F.lit(0).cast("bigint")), 0, n_rows
    value = F.coalesce(F.col(metric).cast("double"), F.lit(float("-inf")))
    (cut,) = df.select(value.alias("_value")).approxQuantile("_value", [max(0.0, 1 - 2 * fraction)], fraction / 2)
    placed = with_positions(df.where(value >= cut), metric_order(metric, tie_break), position="_position", size="_size")
    return placed.where(F.col("_position") < k).select(*df.columns, (F.col("_position") + 1).alias(rank_col)), k, n_rows
