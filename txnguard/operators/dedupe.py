"""Exact repeats and id collisions in a transaction table.

Grouping treats nulls as equal and NaN as equal to NaN, which is the row
equality these operators need. Both aggregate map-side before shuffling, so a
hot id or a heavily repeated row is collapsed before it reaches one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnguard.layout import ID


def dedupe_rows(df: DataFrame) -> DataFrame:
    """The distinct rows, comparing all columns; corrections sharing an id are all kept."""
    return df.distinct()


def row_fingerprint(df: DataFrame, cols: list[str] | None = None) -> F.Column:
    """A 128-bit fingerprint of each row under grouping equality (nulls equal, NaN equals NaN, -0.0 equals 0.0).

    Two seeded 64-bit hashes over every value and a null flag per column, so a
    null cannot shift between columns. Distinct rows share a fingerprint with
    probability about 2^-128 per pair.
    """
    cols = cols or df.columns
    types = dict(df.dtypes)
    parts = []
    for c in cols:
        x = F.col(c)
        if types[c] in ("double", "float"):
            x = F.when(F.isnan(x), F.lit(float("nan"))).otherwise(x + F.lit(0.0))
        parts += [x, x.isNull()]
    return F.struct(F.xxhash64(F.lit("a"), *parts).alias("h1"), F.xxhash64(F.lit("b"), *parts).alias("h2"))


def repeated_ids(df: DataFrame, id_col: str = ID) -> DataFrame:
    """Ids seen in more than one row: row count, distinct rows, and whether they conflict.

    Rows are compared by fingerprint, so the shuffles carry an id and 16 bytes
    per row rather than whole rows; both aggregate map-side first.
    """
    per_row = df.groupBy(id_col, row_fingerprint(df).alias("_fp")).agg(F.count(F.lit(1)).alias("_n"))
    per_id = per_row.groupBy(id_col).agg(F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
    return per_id.where(F.col("n_rows") > 1).select(
        id_col, "n_rows", "n_distinct", (F.col("n_distinct") > 1).alias("conflicting")
    )
