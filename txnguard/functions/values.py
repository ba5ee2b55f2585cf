"""Checks on feature values that decide whether a row can be assembled and scored."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from txnguard.layout import FEATURES



def is_finite(col: str | Column) -> Column:
    """True for a non-null finite number; false for null, NaN and +/-Infinity."""
    c = F.col(col) if isinstance(col, str) else col
    # NaN sorts above +Infinity in Spark, so one comparison excludes both.
    return F.coalesce(F.abs(c) < F.lit(float("inf")), F.lit(False))


def all_finite_sql(cols: Iterable[str] = FEATURES) -> str:
    """SQL that is true when every column is non-null and finite, and false (never null) otherwise.

    Written as IS NOT NULL conjuncts so that a scan can use them to skip data.
    """
    return " AND ".join(f"(`{c}` IS NOT NULL AND abs(`{c}`) < CAST('Infinity' AS DOUBLE))" for c in cols)


def all_finite(cols: Iterable[str] = FEATURES) -> Column:
    """True when every column is non-null and finite: the row can be assembled."""
    return F.expr(all_finite_sql(cols))


def value_state(col: str | Column) -> Column:
    """'null', 'nan', 'infinite' or 'valid' for one numeric value."""
    c = F.col(col) if isinstance(col, str) else col
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(F.isnan(c), F.lit("nan"))
        .when(F.abs(c) == F.lit(float("inf")), F.lit("infinite"))
        .otherwise(F.lit("valid"))
    )
