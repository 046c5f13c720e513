"""Correlation across rows, with the two NULL rules the analyses use."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracewright.functions.columns import pearson


def correlate(df: DataFrame, pairs: dict[str, tuple[str, str]], nulls: str = "zero") -> DataFrame:
    """One row: ``n_tasks`` and a population Pearson r per named pair of columns.

    ``nulls="zero"`` replaces NULL inputs by 0 before correlating (every row
    takes part). ``nulls="drop"`` correlates each pair only over rows where both
    sides are present. A pair with no variance on either side gives NULL.
    All pairs come from one aggregate, so the input is scanned once.
    """
    if nulls not in ("zero", "drop"):
        raise ValueError(f"nulls must be 'zero' or 'drop', not {nulls!r}")
    exprs = [F.count(F.lit(1)).alias("n_tasks")]
    for name, (x, y) in pairs.items():
        cx, cy = F.col(x), F.col(y)
        if nulls == "zero":
            cx, cy = F.coalesce(cx, F.lit(0.0)), F.coalesce(cy, F.lit(0.0))
        else:
            both = cx.isNotNull() & cy.isNotNull()
            cx, cy = F.when(both, cx), F.when(both, cy)
        exprs.append(pearson(cx, cy).alias(name))
    return df.agg(*exprs)
