"""Precision and recall of a scorer on labelled stream records, hour by hour.

Streaming state holds one row of counts per hour of the records' own timestamps. It has no watermark: a record
counts in its hour however late it comes, and the state grows by 24 rows a day. Every micro-batch writes the hours
that it changed; the latest row of an hour is its result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnguard.functions.alerts import prediction_from_margin
from txnguard.layout import LABEL
from txnguard.operators import messages, scoring
from txnguard.operators.scoring import Coefficients
from txnguard.streaming.batches import write_batch

HOURS = "hours"
COUNTS = ["n_records", "n_frauds", "n_alerts", "n_caught"]
HOURS_SCHEMA = "hour timestamp, " + ", ".join(f"{c} bigint" for c in COUNTS)


def hourly_counts(records: DataFrame, coefs: Coefficients) -> DataFrame:
    """Per UTC hour: accepted records labelled 0 or 1, frauds, alerts, and alerts that were frauds."""
    labelled = messages.accepted(messages.validate_records(records)).where(F.col(LABEL).isin(0, 1))
    hour = F.timestamp_seconds(F.floor(F.unix_micros("timestamp") / F.lit(3_600_000_000)) * 3600)
    fraud, alert = F.col(LABEL) == 1, prediction_from_margin(scoring.margin(coefs)) == 1
    return labelled.groupBy(hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(fraud).alias("n_frauds"),
        F.count_if(alert).alias("n_alerts"),
        F.count_if(alert & fraud).alias("n_caught"),
    )


@dataclass
class HoursWriter:
    out_dir: str

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, self.out_dir, HOURS, batch_id)


def hourly_stream(records: DataFrame, out_dir: str, coefs: Coefficients):
    """A stream writer keeping the hourly counts under ``out_dir``; start it with a checkpoint."""
    return hourly_counts(records, coefs).writeStream.outputMode("update").foreachBatch(HoursWriter(out_dir))


def latest_hours(history: DataFrame) -> DataFrame:
    """The latest counts of each hour, with precision and recall; null where their divisor is 0."""
    latest = history.groupBy("hour").agg(F.max_by(F.struct(*COUNTS), "batch_id").alias("counts")).select("hour", "counts.*")
    return latest.select(
        "*",
        F.try_divide(F.col("n_caught").cast("double"), F.col("n_alerts").cast("double")).alias("fraud_precision"),
        F.try_divide(F.col("n_caught").cast("double"), F.col("n_frauds").cast("double")).alias("fraud_recall"),
    )
