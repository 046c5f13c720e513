"""The small steps the analyses are made of, as DataFrame functions a pipeline can reuse.

Each is one or two Spark operators with the trace's conventions built in:
NULL handling, deterministic ordering and exact arithmetic where it matters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracewright.functions.columns import flag, nulls_first_key, parse_double, percent
from tracewright.operators.stats import correlate


# Projections and filters.
def project_positional(df: DataFrame, positions: dict[str, int], fields: str = "fields") -> DataFrame:
    """Pick fields of a split line by zero-based position; a missing position gives NULL."""
    return df.select(*[F.get(F.col(fields), i).alias(name) for name, i in positions.items()])


def flag_short_rows(df: DataFrame, min_fields: int = 5, fields: str = "fields") -> DataFrame:
    """Mark split lines too short to hold field ``min_fields`` and keep their text for reporting."""
    return df.select(
        "*",
        (F.size(F.col(fields)) < F.lit(min_fields)).alias("is_short"),
        F.array_join(F.col(fields), ",").alias("row_text"),
    )


def project_columns(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Select and rename columns: ``{new_name: existing_name}``."""
    return df.select(*[F.col(src).alias(dst) for dst, src in columns.items()])


def filter_present(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows where every listed column is non-NULL."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def filter_event_type(df: DataFrame, code: int = 2) -> DataFrame:
    """Events of one type (2 is an eviction)."""
    return df.where(F.col("event_type") == F.lit(code))


def filter_groups(df: DataFrame, predicate: Column) -> DataFrame:
    """Keep aggregated groups that satisfy a predicate on their key or value (a HAVING clause)."""
    return df.where(predicate)


# Aggregations.
def count_by(df: DataFrame, keys: list[str], name: str = "n") -> DataFrame:
    """Rows per key; a NULL key is a group of its own."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def sum_by(df: DataFrame, keys: list[str], value: str, name: str | None = None) -> DataFrame:
    """Sum of a value per key, NULLs skipped."""
    return df.groupBy(*keys).agg(F.sum(value).alias(name or f"sum_{value}"))


def grand_total(df: DataFrame, value: str, name: str | None = None) -> DataFrame:
    """One row: the sum of a value over all rows."""
    return df.agg(F.sum(value).alias(name or f"total_{value}"))


def any_by(df: DataFrame, keys: list[str], predicate: Column, name: str = "any") -> DataFrame:
    """1 per key if any row satisfies the predicate, else 0 (a NULL predicate counts as false)."""
    return df.groupBy(*keys).agg(F.max(flag(predicate)).alias(name))


def first_by(df: DataFrame, keys: list[str], value: str, order: list[str], name: str | None = None) -> DataFrame:
    """Per key, ``value`` of the row lowest by ``order`` (NULLs first), extended by the value itself."""
    parts = []
    for c in [*order, value]:
        parts += nulls_first_key(c)
    return df.groupBy(*keys).agg(F.min_by(F.col(value), F.struct(*parts)).alias(name or f"first_{value}"))


def rate_by(df: DataFrame, keys: list[str], flag_col: str, name: str = "rate") -> DataFrame:
    """Per key: rows, flagged rows and their ratio."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(flag_col).cast("bigint").alias("n_flagged"),
        (F.sum(flag_col) / F.count(F.lit(1))).alias(name),
    )


def count_distinct_by(df: DataFrame, keys: list[str], value: str, name: str | None = None) -> DataFrame:
    """Exact count of distinct non-NULL values per key."""
    return df.groupBy(*keys).agg(F.count_distinct(value).alias(name or f"n_{value}"))


def mean_by(df: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Unweighted means per key; each column skips its own NULLs."""
    return df.groupBy(*keys).agg(*[F.avg(v).alias(f"mean_{v}") for v in values])


def distinct_rows(df: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct projected rows."""
    return df.select(*columns).distinct()


def count_rows(df: DataFrame, name: str = "n_rows") -> DataFrame:
    """One row: the row count."""
    return df.agg(F.count(F.lit(1)).alias(name))


def pearson_pairs(df: DataFrame, pairs: dict[str, tuple[str, str]], nulls: str = "zero") -> DataFrame:
    """Population Pearson r per named column pair, NULL on zero variance; see ``stats.correlate``."""
    return correlate(df, pairs, nulls=nulls)


# Orders.
def sort_by(df: DataFrame, order: list[Column]) -> DataFrame:
    """A global sort; use ``asc_nulls_first`` / ``desc_nulls_last`` columns for explicit NULL order."""
    return df.orderBy(*order)


def first_rows(df: DataFrame, order: list[Column], n: int = 20) -> DataFrame:
    """The n leading rows by ``order``, as a console report would print them."""
    return df.orderBy(*order).limit(n)


# Scalar columns.
def with_numeric(df: DataFrame, column: str, name: str | None = None) -> DataFrame:
    """Text to a double, spaces around it ignored; text that is not a number gives NULL."""
    return df.withColumn(name or column, parse_double(F.trim(F.col(column))))


def with_flag(df: DataFrame, predicate: Column, name: str = "flag") -> DataFrame:
    """1 when the predicate holds, 0 when it is false or NULL."""
    return df.withColumn(name, flag(predicate))


def with_duration(df: DataFrame, name: str = "duration") -> DataFrame:
    """End time minus start time of a usage window, in microseconds."""
    return df.withColumn(name, F.col("end_time") - F.col("start_time"))


def with_percent(df: DataFrame, part: str, total: str, name: str = "pct") -> DataFrame:
    """100 * part / total; NULL when the total is 0 or NULL."""
    return df.withColumn(name, percent(part, total))
