"""Class filters, class weights and train/test splits.

The fraud weight is ratio + 1 with ratio = normal rows / fraud rows, so the
fraud class as a whole weighs as much as all rows together. The ratio is one
small aggregate that reaches the driver as a number; a table without fraud rows
fails here with a clear message instead of training on nonsense.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnguard.functions.split import split_side
from txnguard.layout import ID, LABEL


class NoFraudRowsError(ValueError):
    """Raised when class weights are asked for on rows without any fraud."""


def filter_by_class(df: DataFrame, value: int = 1, label: str = LABEL) -> DataFrame:
    """Rows of one class; a null label matches neither class."""
    if value not in (0, 1):
        raise ValueError(f"class must be 0 or 1, got {value!r}")
    return df.where(F.col(label) == F.lit(value))


def imbalance_ratio(df: DataFrame, label: str = LABEL) -> DataFrame:
    """One row: fraud_count, normal_count and normal / fraud (null without fraud rows)."""
    fraud = F.count_if(F.col(label) == 1)
    normal = F.count_if(F.col(label) == 0)
    return df.agg(
        fraud.alias("fraud_count"),
        normal.alias("normal_count"),
        F.try_divide(normal.cast("double"), fraud.cast("double")).alias("ratio"),
    )


def fraud_ratio(df: DataFrame, label: str = LABEL) -> tuple[int, int, float]:
    """(normal_count, fraud_count, ratio) as numbers; fails clearly when there is no fraud row."""
    row = imbalance_ratio(df, label).first()
    if not row["fraud_count"]:
        raise NoFraudRowsError(
            f"no rows with {label} = 1: the normal-to-fraud ratio and the class weights are undefined"
        )
    return row["normal_count"], row["fraud_count"], row["ratio"]


def weight_column(ratio: float, label: str = LABEL) -> F.Column:
    """1.0 for normal rows and ratio + 1 for fraud rows."""
    return F.when(F.col(label) == 1, F.lit(float(ratio) + 1.0)).otherwise(F.lit(1.0))


def with_class_weights(df: DataFrame, ratio: float | None = None, label: str = LABEL, weight: str = "weight") -> DataFrame:
    """Labelled rows with a training weight; the ratio defaults to the whole table's."""
    labelled = df.where(F.col(label).isin(0, 1))
    if ratio is None:
        _, _, ratio = fraud_ratio(labelled, label)
    return labelled.withColumn(weight, weight_column(ratio, label))


def class_weight_totals(weighted: DataFrame, label: str = LABEL, weight: str = "weight") -> DataFrame:
    """Rows and total weight per class."""
    return weighted.groupBy(label).agg(F.count(F.lit(1)).alias("n_rows"), F.sum(weight).alias("total_weight"))


def balanced_weight_totals(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Rows and total weight per class when fraud rows weigh n0 / n1 + 1, from the two counts; none without fraud."""
    n0, n1 = F.count_if(F.col(label) == 0), F.count_if(F.col(label) == 1)
    totals = df.agg(n0.alias("n0"), n1.alias("n1")).where("n1 > 0")
    kind = dict(df.dtypes)[label]
    return totals.selectExpr(
        f"inline(array(struct(CAST(0 AS {kind}) AS `{label}`, n0 AS n_rows, double(n0) AS total_weight), "
        f"struct(CAST(1 AS {kind}) AS `{label}`, n1 AS n_rows, double(n0 + n1) AS total_weight)))"
    ).where("n_rows > 0")


def with_hash_split(df: DataFrame, id_col: str = ID, column: str = "split") -> DataFrame:
    """Add 'train' or 'test' from a hash of the id: repeatable and partition-independent."""
    return df.withColumn(column, split_side(id_col))


def split_counts(df: DataFrame, by_class: bool = False, id_col: str = ID, label: str = LABEL) -> DataFrame:
    """Rows per split side (and per label), in one pass."""
    keys = [split_side(id_col).alias("split")] + ([F.col(label)] if by_class else [])
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"))


def random_split(df: DataFrame, weights: tuple[float, float] = (0.8, 0.2), seed: int = 42) -> list[DataFrame]:
    """Seeded random split for tables without an id; membership may change with partitioning."""
    return df.randomSplit(list(weights), seed=seed)


def random_split_sizes(df: DataFrame, train_share: float = 0.8, seed: int = 42) -> DataFrame:
    """Sizes of a seeded random train/test split, labelled and counted in a single pass."""
    side = F.when(F.rand(seed) < F.lit(train_share), F.lit("train")).otherwise(F.lit("test"))
    return df.select(side.alias("split")).groupBy("split").agg(F.count(F.lit(1)).alias("n_rows"))
