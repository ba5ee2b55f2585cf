"""Pearson correlations of every pair of columns, in one pass over the rows.

Each task sums up its rows as counts, means and co-moments (sums of products of deviations from the means). Two such
summaries merge exactly into that of their union, so no row is read twice, and as all sums are of deviations, large
constants in the columns do no harm. A summary has about a thousand numbers for 31 columns, whatever the rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Summaries that one task merges at most before the last merge.
FAN_IN = 1000
_SUMMARY = "part int, n long, numbers array<double>"

#: Rows, means, co-moments, least and greatest values.
Summary = tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def summarise(x: np.ndarray) -> Summary:
    """The summary of rows; the deviations' own mean, left by rounding, is taken out again."""
    mean = x.mean(axis=0)
    off = x - mean
    rest = off.mean(axis=0)
    return len(x), mean + rest, off.T @ off - len(x) * np.outer(rest, rest), x.min(axis=0), x.max(axis=0)


def merge(a: Summary, b: Summary) -> Summary:
    n = a[0] + b[0]
    apart = b[1] - a[1]
    co_moments = a[2] + b[2] + np.outer(apart, apart) * (a[0] * b[0] / n)
    return n, a[1] + apart * (b[0] / n), co_moments, np.minimum(a[3], b[3]), np.maximum(a[4], b[4])


def _flat(s: Summary) -> np.ndarray:
    return np.concatenate([s[1], s[2].ravel(), s[3], s[4]])


def _merged(n: Iterable[int], numbers: Iterable[np.ndarray], width: int) -> Summary:
    def full(count: int, v: np.ndarray) -> Summary:
        mean, co_moments, least, most = np.split(np.asarray(v), np.cumsum([width, width * width, width]))
        return int(count), mean, co_moments.reshape(width, width), least, most

    return reduce(merge, map(full, n, numbers))


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per pair of different columns: column_a, the earlier one, column_b and their correlation.

    ``df`` holds no null, NaN or infinity in the columns. The correlation is null where a column is constant or
    there are fewer than two rows.
    """
    width, names = len(columns), list(columns)

    def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        found = None
        for batch in batches:
            if batch.num_rows:
                new = summarise(np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns]))
                found = new if found is None else merge(found, new)
        if found:
            part = TaskContext.get().partitionId() // FAN_IN
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([found[0]], pa.int64()),
                                              pa.array([_flat(found)], pa.list_(pa.float64()))], names=["part", "n", "numbers"])

    def merge_group(pdf: pd.DataFrame) -> pd.DataFrame:
        s = _merged(pdf["n"], pdf["numbers"], width)
        return pd.DataFrame({"part": [0], "n": [s[0]], "numbers": [_flat(s)]})

    def pairs(pdf: pd.DataFrame) -> pd.DataFrame:
        n, _, co_moments, least, most = _merged(pdf["n"], pdf["numbers"], width)
        spread = np.sqrt(np.where(most > least, np.diag(co_moments), np.nan))
        a, b = np.triu_indices(width, 1)
        values = np.clip(co_moments[a, b] / spread[a] / spread[b], -1.0, 1.0)
        return pd.DataFrame({"a": a, "b": b, "value": [None if np.isnan(v) else float(v) for v in values]})

    rows = df.select(*[F.col(c).cast("double") for c in names])
    parts = rows.mapInArrow(summaries, _SUMMARY).groupBy("part").applyInPandas(merge_group, _SUMMARY)
    found = parts.groupBy("part").applyInPandas(pairs, "a int, b int, value double")
    every = df.sparkSession.createDataFrame(
        [(i, j, a, b) for i, a in enumerate(names) for j, b in enumerate(names) if i < j], "a int, b int, column_a string, column_b string")
    return every.join(found, ["a", "b"], "left").select("column_a", "column_b", F.col("value").alias("correlation"))
