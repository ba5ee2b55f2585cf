"""Drop redelivered copies from the stream, keeping the seen-message state across restarts.

Copies share a txn_id or, without one, identical value bytes. A streaming
aggregation keyed by that identity keeps, per transaction, the earliest copy
(smallest partition, then offset) and the number of copies in the checkpointed
state store; only that copy is scored. Each micro-batch writes the groups it changed;
the final view keeps each group's latest update. The state grows with the
number of distinct transactions, so large deployments should use the RocksDB
state store provider.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnguard.functions.alerts import prediction_from_margin
from txnguard.layout import FEATURES, ID
from txnguard.operators import messages, scoring
from txnguard.operators.scoring import Coefficients
from txnguard.streaming.batches import write_batch

GROUPS = "groups"


def copy_groups(records: DataFrame, coefs: Coefficients) -> DataFrame:
    """Per group of copies: first copy's partition and offset, txn_id, n_copies and prediction."""
    decoded = messages.accepted(messages.validate_records(records))
    copy = F.struct("partition", "offset", ID, *FEATURES)
    groups = decoded.groupBy(messages.copy_key().alias("_key")).agg(F.min(copy).alias("_copy"), F.count(F.lit(1)).alias("n_copies"))
    first = groups.select("_key", "n_copies", "_copy.*").withColumn("prediction", prediction_from_margin(scoring.margin(coefs)))
    return first.select("_key", F.struct("partition", "offset", ID, "prediction").alias("_first"), "n_copies")


@dataclass
class GroupWriter:
    out_dir: str

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, self.out_dir, GROUPS, batch_id)


def dedupe_stream(records: DataFrame, out_dir: str, coefs: Coefficients):
    """A stream writer keeping copy groups up to date under ``out_dir``; start it with a checkpoint."""
    return copy_groups(records, coefs).writeStream.outputMode("update").foreachBatch(GroupWriter(out_dir))


def current_groups(history: DataFrame) -> DataFrame:
    """Each group's latest update: partition, offset, txn_id, n_copies, prediction."""
    latest = history.groupBy("_key").agg(F.max_by(F.struct("_first", "n_copies"), F.col("batch_id")).alias("_g"))
    return latest.select(
        F.col("_g._first.partition").alias("partition"), F.col("_g._first.offset").alias("offset"),
        F.col(f"_g._first.{ID}").alias(ID), F.col("_g.n_copies").alias("n_copies"),
        F.col("_g._first.prediction").alias("prediction"),
    )
