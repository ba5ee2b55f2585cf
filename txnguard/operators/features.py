"""Feature assembly and scaling.

Only valid rows are assembled: every feature non-null and finite. Invalid rows
are counted or listed, never turned into zeros. Scaling divides each feature by
its sample standard deviation without centring, so signs and zeros survive; a
constant feature scales to 0.0.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnguard.functions.values import all_finite
from txnguard.layout import FEATURES, ID, LABEL


def valid_rows(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Rows whose features are all non-null and finite."""
    return df.where(all_finite(features))


def assemble_features(df: DataFrame, features: Sequence[str] = FEATURES, out: str = "features",
                      keep: Sequence[str] = (ID, LABEL)) -> DataFrame:
    """id, an array of the features in order, and the label, for valid rows only."""
    return valid_rows(df, features).select(*keep[:1], F.array(*[F.col(c) for c in features]).alias(out), *keep[1:])


@dataclass(frozen=True)
class Deviations:
    """Fitted scaling: the sample standard deviation of each feature and the row count."""

    features: tuple[str, ...]
    stddev: tuple[float | None, ...]
    n_rows: int

    def to_frame(self, spark) -> DataFrame:
        rows = [(i + 1, f, s) for i, (f, s) in enumerate(zip(self.features, self.stddev))]
        return spark.createDataFrame(rows, "position int, feature string, stddev double")


def deviation_aggregates(features: Sequence[str] = FEATURES, where: Column | None = None) -> list[Column]:
    """stddev_samp of each feature (only over rows matching ``where``), for use in a larger agg."""
    def pick(c: str) -> Column:
        return F.col(c) if where is None else F.when(where, F.col(c))
    return [F.stddev_samp(pick(c)).alias(f"_sd_{i}") for i, c in enumerate(features)]


def fit_deviations(df: DataFrame, features: Sequence[str] = FEATURES) -> Deviations:
    """Sample standard deviations of the features over the given rows, in one aggregation.

    Weights are ignored. With fewer than two rows every deviation is null.
    """
    row = df.agg(F.count(F.lit(1)).alias("_n"), *deviation_aggregates(features)).first()
    return Deviations(tuple(features), tuple(row[f"_sd_{i}"] for i in range(len(features))), row["_n"])


def scaled_array(dev: Deviations) -> Column:
    """x_j / s_j for each feature, 0.0 where s_j is 0 (or unknown)."""
    return F.array(
        *[
            (F.col(c) / F.lit(s)) if s else F.lit(0.0)
            for c, s in zip(dev.features, dev.stddev)
        ]
    )


def scale_features(df: DataFrame, dev: Deviations | None = None, out: str = "features_scaled") -> DataFrame:
    """Valid rows with id, label and the scaled feature array; fits on all valid rows when no fit is given."""
    valid = valid_rows(df)
    dev = dev or fit_deviations(valid)
    return valid.select(ID, LABEL, scaled_array(dev).alias(out))
