"""The stream scorer: decode each record, score accepted ones, and write alerts, rejects and summaries.

Per micro-batch the decoded batch is persisted once and three outputs are
written, each replaced as a whole if the batch is retried:

* alerts: one row per accepted record with prediction, confidence and message;
* rejects: records that cannot be scored, with raw text and reason;
* summaries: one row with the batch's total, predicted frauds and normals
  (zeros for an empty batch).

The scorer is either a linear scorer (coefficients) or a saved pipeline, which
is loaded once by the caller and reused for every batch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from txnguard.functions import alerts
from txnguard.layout import ID
from txnguard.operators import messages, scoring
from txnguard.operators.scoring import Coefficients
from txnguard.streaming.batches import write_batch

ALERTS, REJECTS, SUMMARIES = "alerts", "rejects", "summaries"
SUMMARY_SCHEMA = "batch_id bigint, total bigint, frauds bigint, normal bigint"


def linear_alerts(decoded: DataFrame, coefs: Coefficients) -> DataFrame:
    """Alert rows of accepted records under a linear scorer."""
    m = scoring.margin(coefs)
    pred = alerts.prediction_from_margin(m)
    conf = alerts.confidence_from_margin(m)
    return decoded.select(
        "partition", "offset", ID, "Time", alerts.amount_2dp("Amount").alias("Amount"),
        pred.alias("prediction"), alerts.confidence_4dp(conf).alias("confidence"),
        alerts.alert_type(pred).alias("alert_type"),
        alerts.alert_message(F.col("Time"), F.col("Amount"), pred, conf).alias("message"),
    )


def model_alerts(decoded: DataFrame, model: PipelineModel) -> DataFrame:
    """Prediction and predicted-class probability of accepted records under a saved pipeline."""
    scored = scoring.score_pipeline(model, decoded)
    conf = alerts.confidence_from_probability(vector_to_array("probability"), "prediction")
    return scored.select("partition", "offset", ID, "Time", "Amount", "prediction", conf.alias("confidence"))


def batch_summary(alert_rows: DataFrame, batch_id: int) -> DataFrame:
    """One row: batch_id, total, predicted frauds and predicted normals; zeros when empty."""
    return alert_rows.agg(
        F.lit(batch_id).cast("bigint").alias("batch_id"),
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("prediction") == 1).alias("frauds"),
        F.count_if(F.col("prediction") == 0).alias("normal"),
    )


class RejectedRecordError(RuntimeError):
    """Raised by a fail-fast stream scorer on a batch holding unusable records."""


@dataclass
class StreamScorer:
    """foreachBatch callback scoring one micro-batch of topic records into ``out_dir``."""

    out_dir: str
    coefs: Coefficients | None = None
    model: PipelineModel | None = None
    #: Stop the stream on the first batch holding a record that cannot be scored, after writing its rejects.
    fail_on_reject: bool = False

    def score(self, decoded: DataFrame) -> DataFrame:
        if self.model is not None:
            return model_alerts(decoded, self.model)
        return linear_alerts(decoded, self.coefs)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # Keep the raw text only where it is needed (rejects), so the persisted batch stays small;
        # filters on the persisted batch cannot reach back into the decoding.
        validated = (messages.validate_records(batch).drop("value")
                     .withColumn("raw_text", F.when(F.col("reason").isNotNull(), F.col("raw_text")))
                     .persist(StorageLevel.MEMORY_AND_DISK))
        scored = self.score(validated.where(F.col("reason").isNull()))
        try:
            scored.persist(StorageLevel.MEMORY_AND_DISK)
            write_batch(scored, self.out_dir, ALERTS, batch_id)
            rejects = validated.where(F.col("reason").isNotNull()).select("partition", "offset", "raw_text", "reason")
            write_batch(rejects, self.out_dir, REJECTS, batch_id)
            write_batch(batch_summary(scored, batch_id), self.out_dir, SUMMARIES, batch_id)
            if self.fail_on_reject and not rejects.isEmpty():
                raise RejectedRecordError(f"batch {batch_id} holds records that cannot be scored; "
                                          f"see {self.out_dir}/{REJECTS}/batch_id={batch_id}")
        finally:
            scored.unpersist()
            validated.unpersist()


def score_stream(records: DataFrame, out_dir: str, coefs: Coefficients | None = None,
                 model: PipelineModel | None = None, fail_on_reject: bool = False):
    """A stream writer that scores topic records batch by batch into ``out_dir``; start it with a checkpoint.

    Unusable records go to the reject output and the stream carries on, unless
    ``fail_on_reject`` asks it to stop at the first batch that has any.
    """
    if (coefs is None) == (model is None):
        raise ValueError("give exactly one of coefs or model")
    return records.writeStream.foreachBatch(StreamScorer(out_dir, coefs, model, fail_on_reject))

