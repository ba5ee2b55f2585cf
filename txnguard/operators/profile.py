"""Profiles of a transaction table, each computed in one pass.

Statistics are typed doubles, one row per column. Nulls are skipped; NaN and
infinities are values and follow IEEE arithmetic, so one NaN makes the mean,
deviation and maximum NaN while the minimum stays the smallest number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnguard.functions.values import value_state
from txnguard.layout import FEATURES, ID, LABEL, NON_FEATURES



def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _lit(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _aggregate_by_column(df: DataFrame, names: Sequence[str], stats: dict[str, str]) -> DataFrame:
    """One aggregation computing ``stats`` (SQL templates over {c}) for every column, one output row per column.

    The whole aggregation and its unpivot are two SQL expression lists, sent to
    Spark in two calls however many columns there are.
    """
    aggs = [f"{tpl.format(c=_q(c))} AS _{i}_{k}" for i, c in enumerate(names) for k, tpl in stats.items()]
    wide = df.selectExpr(*aggs)
    rows = ", ".join(
        "struct(" + ", ".join([f"{_lit(c)} AS column_name"] + [f"_{i}_{k} AS {k}" for k in stats]) + ")"
        for i, c in enumerate(names)
    )
    return wide.selectExpr(f"inline(array({rows}))")


def schema_report(df: DataFrame) -> DataFrame:
    """Each column with its 1-based position, Spark type name and nullability."""
    rows = [(i + 1, f.name, f.dataType.simpleString(), f.nullable) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(
        rows, "position int, column_name string, data_type string, nullable boolean"
    )


def feature_column_list(df: DataFrame, label: str = LABEL, non_features: Sequence[str] = NON_FEATURES) -> DataFrame:
    """The model's inputs: every column but the label and non-feature columns, in table order."""
    excluded = set(non_features) | {label}
    cols = [c for c in df.columns if c not in excluded]
    return df.sparkSession.createDataFrame(list(enumerate(cols, start=1)), "position int, column_name string")


def feature_columns(df: DataFrame, label: str = LABEL, non_features: Sequence[str] = NON_FEATURES) -> list[str]:
    excluded = set(non_features) | {label}
    return [c for c in df.columns if c not in excluded]


def row_count(df: DataFrame) -> DataFrame:
    """One row with the number of rows."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"))


def class_distribution(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Rows per label value; a null label is its own group."""
    return df.groupBy(label).agg(F.count(F.lit(1)).alias("n_rows"))


_DESCRIBE = {
    "count": "count(CAST({c} AS DOUBLE))",
    "mean": "avg(CAST({c} AS DOUBLE))",
    "stddev": "stddev_samp(CAST({c} AS DOUBLE))",
    "min": "min(CAST({c} AS DOUBLE))",
    "max": "max(CAST({c} AS DOUBLE))",
}


def describe_columns(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """count, mean, stddev (n-1), min and max for each column, typed, in one aggregation."""
    cols = list(cols) if cols is not None else [c for c in df.columns if c != ID]
    return _aggregate_by_column(df, cols, _DESCRIBE)


def explore_profile(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """describe_columns with each column's type name beside it."""
    cols = list(cols) if cols is not None else [c for c in df.columns if c != ID]
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    stats = describe_columns(df, cols)
    type_col = F.element_at(F.create_map(*[v for c in cols for v in (F.lit(c), F.lit(types[c]))]), F.col("column_name"))
    return stats.select("column_name", type_col.alias("data_type"), "count", "mean", "stddev", "min", "max")


def null_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Nulls per column in one pass; NaN and infinities are values, not nulls."""
    cols = list(cols) if cols is not None else df.columns
    return _aggregate_by_column(df, cols, {"n_null": "count_if({c} IS NULL)"})


_INVALID = {
    "n_null": "count_if({c} IS NULL)",
    "n_nan": "count_if(isnan(CAST({c} AS DOUBLE)))",
    "n_infinite": "count_if(abs(CAST({c} AS DOUBLE)) = CAST('Infinity' AS DOUBLE))",
    "n_valid": "count_if(abs(CAST({c} AS DOUBLE)) < CAST('Infinity' AS DOUBLE))",
}


def invalid_value_profile(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Per column: nulls, NaN, infinities and valid (non-null finite) values, in one pass."""
    cols = list(cols) if cols is not None else [*FEATURES, LABEL]
    return _aggregate_by_column(df, cols, _INVALID)


def preview_rows(df: DataFrame, n: int = 5, order_by: str = ID) -> DataFrame:
    """A repeatable preview: the n rows with the smallest id.

    A top-k over the id column alone finds the n-th smallest id (n numbers reach
    the driver); the rows are then read with ``id <= that value``, a filter the
    Parquet scan uses to skip every row group whose smallest id is larger, so
    the full rows of only a few row groups are read.
    """
    ids = [r[0] for r in df.select(order_by).where(F.col(order_by).isNotNull())
           .orderBy(order_by).limit(n).collect()]
    if len(ids) < n:
        return df.orderBy(F.col(order_by).asc_nulls_last()).limit(n)
    return df.where(F.col(order_by) <= F.lit(ids[-1])).orderBy(order_by).limit(n)


def invalid_feature_rows(df: DataFrame, features: Sequence[str] = FEATURES, id_col: str = ID) -> DataFrame:
    """Rows whose features cannot be assembled, with the failing columns and why."""
    states = F.array(*[F.struct(F.lit(c).alias("name"), value_state(c).alias("state")) for c in features])
    bad = F.filter(states, lambda s: s["state"] != "valid")
    kinds = F.array_distinct(F.transform(bad, lambda s: s["state"]))
    out = df.select(F.col(id_col), bad.alias("_bad"), kinds.alias("_kinds")).where(F.size("_bad") > 0)
    reason = F.when(F.size("_kinds") == 1, F.col("_kinds")[0]).otherwise(F.lit("mixed"))
    return out.select(id_col, F.transform("_bad", lambda s: s["name"]).alias("bad_columns"), reason.alias("reason"))
