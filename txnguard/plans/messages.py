"""Batch jobs over recorded topic records and publishing transactions as messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnguard.functions.alerts import prediction_from_margin
from txnguard.functions.values import is_finite
from txnguard.layout import FEATURES, ID, LABEL
from txnguard.operators import lateness, messages, scoring
from txnguard.sources import topic
from txnguard.sources.tables import card_txns, scorer_coefs, txn_messages
from txnguard.workspace import new_run_dir, written


def decode_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed transaction rows of every accepted record."""
    return messages.decode_messages(txn_messages(spark, base_dir))


def reject_invalid_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected records with raw text and reason, written to their own output and read back."""
    path = new_run_dir(spark, "reject_invalid_messages")
    messages.rejected(messages.validate_records(txn_messages(spark, base_dir))).write.parquet(path)
    return spark.read.parquet(path)


def message_reject_reasons(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records per validation outcome."""
    return messages.reason_counts(messages.validate_records(txn_messages(spark, base_dir)))


def dedupe_redelivered_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per group of redelivered copies, with the group size."""
    return messages.dedupe_messages(messages.validate_records(txn_messages(spark, base_dir)))


def transaction_message(df: DataFrame) -> F.Column:
    """JSON object of a transaction: txn_id, features and Class; nulls, NaN and infinities left out."""
    fields = [F.col(ID)] + [F.when(is_finite(c), F.col(c)).alias(c) for c in FEATURES] + [F.col(LABEL)]
    return F.to_json(F.struct(*fields))


def publish_transaction_messages(spark: SparkSession, base_dir: str, servers: str | None = None) -> DataFrame:
    """Every transaction row as one keyless JSON message, sent to the topic or to text files."""
    df = card_txns(spark, base_dir)
    path = new_run_dir(spark, "publish_transaction_messages")
    out = written(df.select(ID, transaction_message(df).alias("value")), path + "/messages")
    topic.publish(out, servers=servers, folder=None if servers else path + "/topic")
    return out


def late_message_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic partition: records, records more than 30 s behind an earlier offset, and the largest lag.

    The largest lag is the smallest watermark delay under which no record of the
    topic would be dropped as late by an event-time stream.
    """
    return lateness.lateness_profile(txn_messages(spark, base_dir), 30.0)


def alert_rate_by_terminal(spark: SparkSession, base_dir: str, model_id: str = "linear_a") -> DataFrame:
    """Per accepting terminal (message key; keyless records as one group): accepted records, predicted frauds
    and the alert rate under the saved linear scorer.

    Counts combine map-side, so the busiest terminal costs one row per map task in the shuffle.
    """
    coefs = scoring.load_coefficients(scorer_coefs(spark, base_dir), [model_id])[model_id]
    decoded = messages.decode_messages(txn_messages(spark, base_dir))
    pred = prediction_from_margin(scoring.margin(coefs))
    counts = decoded.groupBy("key").agg(F.count(F.lit(1)).alias("n_records"), F.count_if(pred == 1).alias("n_alerts"))
    return counts.select("key", "n_records", "n_alerts", (F.col("n_alerts") / F.col("n_records")).alias("alert_rate"))


# Reference SQL (DuckDB) stating what the lateness profile returns; tests compare the job with it.

LATE_MESSAGE_PROFILE_SQL = """
WITH r AS (
  SELECT "partition" AS p,
         (epoch_us(max("timestamp") OVER (PARTITION BY "partition" ORDER BY "offset"
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
          - epoch_us("timestamp")) / 1e6 AS lag
  FROM txn_messages)
SELECT p AS "partition", count(*) AS n_records, count(*) FILTER (WHERE lag > 30) AS n_late,
       greatest(coalesce(max(lag), 0.0), 0.0) AS max_lag_seconds
FROM r GROUP BY p"""
