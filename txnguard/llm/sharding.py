"""Sharding by proportional stratified interleaving.

Rows are shuffled by a seeded hash and ranked within their source; a row's fractional rank, its rank over
the rows of its source, spreads every source evenly over 0 to 1. Sorting all rows by it and cutting the
order into equal runs gives shards that all hold the corpus's mixture of sources.

Both sorts go by buckets of a known even spread, the hash first and the fractional rank then, so that no
task holds a whole source: a row's place is the number of rows in earlier buckets plus its place in its
own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

#: Rows that a bucket of the two sorts holds on average.
BUCKET_ROWS = 20_000


def _place(rows: DataFrame, group: str, bucket: str, order: list[Column], name: str) -> DataFrame:
    """Add ``name``, each row's 0-based place in its group by bucket and then ``order``, and the group's size."""
    sizes = rows.groupBy(group, bucket).agg(F.count("*").alias("_in_bucket"))
    earlier = Window.partitionBy(group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        F.col(group).alias("_group"),
        F.col(bucket).alias("_bucket"),
        F.coalesce(F.sum("_in_bucket").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_in_bucket").over(Window.partitionBy(group)).alias(f"{name}_of"),
    )
    within = F.row_number().over(Window.partitionBy(group, bucket).orderBy(*order)) - 1
    placed = rows.withColumn("_within", within)
    joined = placed.join(offsets, placed[group].eqNullSafe(offsets["_group"]) & (placed[bucket] == offsets["_bucket"]))
    return joined.withColumn(name, F.col("_before") + F.col("_within")).drop("_group", "_bucket", "_before", "_within")


def assign_shards(rows: DataFrame, shards: int, source_col: str = "source", seed: int = 17) -> DataFrame:
    """``rows`` with ``shard`` (0 to shards - 1) and ``slot``, the row's place in its shard from 0.

    Shards differ by one row at most, and each source's rows spread evenly over them. The same rows and
    seed give the same shards. Null sources form a source of their own; rows alike in every column are
    interchangeable. An empty table gives an empty result. Columns of ``rows`` named ``shard`` or ``slot``
    are replaced. ``rows`` is read three times, so pass a stored table.
    """
    rows = rows.drop("shard", "slot")
    kept = rows.columns
    total = rows.count()
    buckets = max(1, total // BUCKET_ROWS)
    mix = F.xxhash64(F.lit(seed), *[F.col(f"`{name}`") for name, kind in rows.dtypes if "map<" not in kind])
    packed = rows.select(
        F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"),
        F.col(source_col).alias("source"),
        mix.alias("mix"),
        F.pmod(F.shiftright(mix, 20), F.lit(buckets)).alias("bucket"),
        F.lit(0).alias("all"),
    )
    ranked = _place(packed, "source", "bucket", [F.col("mix")], "rank")
    share = (F.col("rank") + 0.5) / F.col("rank_of")
    spread = ranked.withColumn("share", share).withColumn("bucket", F.floor(share * buckets))
    order = _place(spread, "all", "bucket", [F.col("share"), F.col("source")], "place")
    cut = order.withColumn("shard", F.expr(f"int(place * {shards} div {max(total, 1)})"))
    # shard s starts at the first place that is s * total / shards or later
    return cut.select("row.*", "shard", F.expr(f"place - (shard * {total}L + {shards - 1}) div {shards}").alias("slot"))
