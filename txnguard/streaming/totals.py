"""Running totals of the stream's outcomes, kept in checkpointed streaming state.

A global streaming aggregation holds one row of counts in the state store;
every micro-batch writes the updated totals under its batch id, and the row of
the latest batch is the running total. Restarts resume from the stored state.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnguard.functions.alerts import prediction_from_margin
from txnguard.operators import messages, scoring
from txnguard.operators.scoring import Coefficients
from txnguard.streaming.batches import write_batch

TOTALS = "totals"
TOTAL_COLUMNS = ["n_records", "n_accepted", "n_rejected", "n_fraud_predicted", "n_normal_predicted"]


def outcome_totals(records: DataFrame, coefs: Coefficients) -> DataFrame:
    """One row of counts over all records: accepted, rejected and predictions of accepted ones."""
    validated = messages.validate_records(records)
    ok = F.col("reason").isNull()
    pred = prediction_from_margin(scoring.margin(coefs))
    return validated.agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(ok).alias("n_accepted"),
        F.count_if(~ok).alias("n_rejected"),
        F.count_if(ok & (pred == 1)).alias("n_fraud_predicted"),
        F.count_if(ok & (pred == 0)).alias("n_normal_predicted"),
    )


@dataclass
class TotalsWriter:
    out_dir: str

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, self.out_dir, TOTALS, batch_id)


def totals_stream(records: DataFrame, out_dir: str, coefs: Coefficients):
    """A stream writer maintaining running totals under ``out_dir``; start it with a checkpoint."""
    return outcome_totals(records, coefs).writeStream.outputMode("complete").foreachBatch(TotalsWriter(out_dir))


def latest_totals(history: DataFrame) -> DataFrame:
    """The totals row written by the latest batch."""
    return history.orderBy(F.col("batch_id").desc()).limit(1).select(*TOTAL_COLUMNS)
