"""Column expressions built from Spark's own functions, so they stay inside whole-stage codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tracewright.schemas import MICROS_PER_SECOND

# A base-10 integer, optionally signed, and a decimal number with an optional exponent.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flag(predicate: Column) -> Column:
    """1 when the predicate holds; 0 when it is false or NULL."""
    return F.when(predicate, F.lit(1)).otherwise(F.lit(0))


def percent(part: Column | str, total: Column | str) -> Column:
    """100 * part / total; NULL when total is 0 or NULL."""
    return F.try_divide(col_of(part), col_of(total)) * F.lit(100.0)


def duration(start: str = "start_time", end: str = "end_time") -> Column:
    """End time minus start time, in microseconds."""
    return F.col(end) - F.col(start)


def cpu_seconds(rate: str = "cpu_rate", start: str = "start_time", end: str = "end_time") -> Column:
    """CPU time of a usage window: rate times window length in seconds, a NULL rate counting 0."""
    return F.coalesce(F.col(rate), F.lit(0.0)) * (F.col(end) - F.col(start)).cast("double") / F.lit(
        float(MICROS_PER_SECOND)
    )


#: A deviation below this share of the largest value is rounding: means of equal numbers can differ in the last digit.
ROUNDING = 1e-12


def pearson(x: Column | str, y: Column | str) -> Column:
    """Population Pearson correlation as an aggregate; NULL when either side has no variance beyond rounding."""
    x, y = col_of(x), col_of(y)
    varies = [F.stddev_pop(c) > ROUNDING * F.max(F.abs(c)) for c in (x, y)]
    return F.when(varies[0] & varies[1], F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)))


def parse_long(text: Column) -> Column:
    """A base-10 64-bit integer from text; NULL when the text is not one (or overflows)."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def integer_key(text: Column) -> Column:
    """A key that sorts and compares base-10 integers of any size by value; NULL when the text is not one.

    That is the number of digits and the digits, for negative numbers the digits'
    complements and a count below zero.
    """
    digits = F.regexp_replace(text, r"^[+-]?0*(?=[0-9])", "")
    negative = text.startswith("-") & (digits != "0")
    key = F.struct(
        F.when(negative, -F.length(digits)).otherwise(F.length(digits)).alias("length"),
        F.when(negative, F.translate(digits, "0123456789", "9876543210")).otherwise(digits).alias("digits"),
    )
    return F.when(text.rlike(INTEGER_PATTERN), key)


def parse_double(text: Column) -> Column:
    """A decimal number (exponent allowed) from text; NULL when the text is not one."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def parse_boolean(text: Column) -> Column:
    """A boolean from 0, 1, true or false in any case; NULL otherwise."""
    low = F.lower(text)
    return F.when(low.isin("1", "true"), F.lit(True)).when(low.isin("0", "false"), F.lit(False))


def nulls_first_key(c: str) -> list[Column]:
    """Sort key parts that order NULL before every value, for use inside a struct."""
    return [F.col(c).isNotNull(), F.col(c)]


def first_by(value: Column, *order: Column) -> Column:
    """The value of the row lowest by ``order``; deterministic, computed as one aggregate."""
    return F.min_by(value, F.struct(*order))


def last_by(value: Column, *order: Column) -> Column:
    """The value of the row highest by ``order``; deterministic, computed as one aggregate."""
    return F.max_by(value, F.struct(*order))
