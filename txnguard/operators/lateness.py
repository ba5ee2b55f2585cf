"""Late records of a topic: how far a record's timestamp lags the records before it.

A record is late when its producer timestamp is more than a bound behind the largest timestamp among records at
earlier offsets of the same topic partition. That running maximum is taken within buckets of a fixed range of
offsets, so a topic partition with a large share of all records spreads over many tasks, and a table with one row
per bucket carries the maximum of all earlier buckets over. A record's bucket depends on its offset alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Offsets of a bucket; gaps only make a bucket smaller.
BUCKET_OFFSETS = 100_000


def record_lags(records: DataFrame, bucket_offsets: int = BUCKET_OFFSETS) -> DataFrame:
    """partition, offset, timestamp and lag_seconds behind the largest earlier timestamp (null for a first record)."""
    rows = records.select("partition", "offset", "timestamp", F.floor(F.col("offset") / bucket_offsets).alias("_bucket"))
    in_bucket = Window.partitionBy("partition", "_bucket").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    local = rows.withColumn("_before", F.max("timestamp").over(in_bucket))
    earlier = Window.partitionBy("partition").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    maxima = rows.groupBy("partition", "_bucket").agg(F.max("timestamp").alias("_max"))
    carried = maxima.select("partition", "_bucket", F.max("_max").over(earlier).alias("_carried"))
    latest = F.greatest("_before", "_carried")
    lag = (F.unix_micros(latest) - F.unix_micros("timestamp")) / 1e6
    return local.join(carried, ["partition", "_bucket"]).select("partition", "offset", "timestamp", lag.alias("lag_seconds"))


def lateness_profile(records: DataFrame, late_after_seconds: float = 30.0) -> DataFrame:
    """Per topic partition: records, late records and the largest lag in seconds."""
    lags = record_lags(records)
    return lags.groupBy("partition").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(F.col("lag_seconds") > late_after_seconds).alias("n_late"),
        F.greatest(F.max("lag_seconds"), F.lit(0.0)).alias("max_lag_seconds"),
    )
