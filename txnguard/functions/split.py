"""Repeatable train/test assignment from a hash of the row id.

A row is on the training side when the first 8 hex digits of
MD5('<seed>:<id>') read as an integer, modulo 10000, fall below 8000. The side
depends on the id alone, so partitioning, column choice and re-execution after a
lost executor never move a row, and rows sharing an id share a side.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from txnguard.layout import ID, SPLIT_BUCKETS, SPLIT_SEED, SPLIT_TRAIN_BUCKETS


def split_bucket(id_col: str = ID, seed: int = SPLIT_SEED, buckets: int = SPLIT_BUCKETS) -> Column:
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % F.lit(buckets)


def split_side(
    id_col: str = ID,
    seed: int = SPLIT_SEED,
    buckets: int = SPLIT_BUCKETS,
    train_buckets: int = SPLIT_TRAIN_BUCKETS,
) -> Column:
    """'train' or 'test' for each row, from its id."""
    return F.when(split_bucket(id_col, seed, buckets) < train_buckets, F.lit("train")).otherwise(F.lit("test"))


def split_side_sql(id_col: str = ID, seed: int = SPLIT_SEED, buckets: int = SPLIT_BUCKETS,
                   train_buckets: int = SPLIT_TRAIN_BUCKETS) -> str:
    """The same side as :func:`split_side`, as SQL text for use inside larger expressions."""
    digest = f"md5(concat('{seed}:', CAST(`{id_col}` AS STRING)))"
    bucket = f"(CAST(conv(substring({digest}, 1, 8), 16, 10) AS BIGINT) % {buckets})"
    return f"(CASE WHEN {bucket} < {train_buckets} THEN 'train' ELSE 'test' END)"
