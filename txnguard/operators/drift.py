"""How far two sets of values lie apart: the exact two-sample Kolmogorov-Smirnov distance, for many columns at once.

The distance is the largest gap, over all x, between the shares of the two sides' values that are at most x. Equal
values are first tallied map-side, so a value that a third of all rows share costs one row a task. The tallies are
range-partitioned by (column, value). Each partition runs through its tallies in order and reports how many values
it holds and the largest and smallest gap seen, counted from its own start; a table with one row per partition and
column then carries the gap at which each partition starts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnguard.functions.values import is_finite

_PART = "part int, feature int, a long, b long, highest double, lowest double"


def _values(df: DataFrame, features: Sequence[str], side: int) -> DataFrame:
    """(feature number, value, side) of every finite value; -0.0 becomes 0.0."""
    cells = F.array(*[F.struct(F.lit(i).alias("feature"), (F.col(c).cast("double") + F.lit(0.0)).alias("value"))
                      for i, c in enumerate(features)])
    return df.select(F.inline(cells)).where(is_finite("value")).withColumn("side", F.lit(side))


def _gaps(n_a: list[int], n_b: list[int]):
    """Per partition and feature: values of each side, and the extreme gaps counted from the partition's start."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, seen = TaskContext.get().partitionId(), {}
        for batch in batches:
            feature, a, b = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("feature", "a", "b"))
            starts = np.flatnonzero(np.diff(feature, prepend=-1))
            for lo, hi in zip(starts, [*starts[1:], len(feature)]):
                f = int(feature[lo])
                so_far = seen.setdefault(f, [0, 0, -np.inf, np.inf])
                up_to_a, up_to_b = so_far[0] + np.cumsum(a[lo:hi]), so_far[1] + np.cumsum(b[lo:hi])
                gap = up_to_a / n_a[f] - up_to_b / n_b[f]
                seen[f] = [int(up_to_a[-1]), int(up_to_b[-1]), max(so_far[2], gap.max()), min(so_far[3], gap.min())]
        rows = [(part, f, *v) for f, v in seen.items()]
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.float64(), pa.float64()))],
            names=["part", "feature", "a", "b", "highest", "lowest"])

    return run


def _finite_counts(df: DataFrame, features: Sequence[str]) -> list[int]:
    return list(df.agg(*[F.count_if(is_finite(c)) for c in features]).first())


def distances(left: DataFrame, right: DataFrame, features: Sequence[str]) -> DataFrame:
    """One row per feature: feature, n_left, n_right and the distance of the two sides' finite values.

    Null, NaN and infinite values don't count. The distance is null where either side has no value. Both frames are
    read twice: store them first if they are costly to compute.
    """
    n_a, n_b = _finite_counts(left, features), _finite_counts(right, features)
    both = _values(left, features, 0).unionByName(_values(right, features, 1))
    tallies = both.groupBy("feature", "value").agg(F.count_if(F.col("side") == 0).alias("a"), F.count_if(F.col("side") == 1).alias("b"))
    compared = [i for i in range(len(features)) if n_a[i] and n_b[i]]
    ordered = tallies.where(F.col("feature").isin(compared)).repartitionByRange("feature", "value").sortWithinPartitions("feature", "value")
    parts = ordered.select("feature", "a", "b").mapInArrow(_gaps(n_a, n_b), _PART)
    counts = left.sparkSession.createDataFrame(
        [(i, f, n_a[i], n_b[i]) for i, f in enumerate(features)], "number int, name string, n_left long, n_right long")
    parts = parts.join(F.broadcast(counts), F.col("feature") == F.col("number"))
    # one row per partition and feature
    before = Window.partitionBy("feature").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("a").over(before), F.lit(0)) / F.col("n_left") - F.coalesce(F.sum("b").over(before), F.lit(0)) / F.col("n_right")
    widest = parts.select("feature", F.greatest(F.abs(start + F.col("highest")), F.abs(start + F.col("lowest"))).alias("gap"))
    found = widest.groupBy("feature").agg(F.max("gap").alias("distance"))
    return counts.join(found, F.col("feature") == F.col("number"), "left").select(F.col("name").alias("feature"), "n_left", "n_right", "distance")
