"""Stream jobs over the transactions topic, as its records were recorded in a table.

Each job reads the table's files in place as a stream, from the oldest on, with
a checkpoint, until all available input is processed. Against a live broker the
same writers take :func:`txnguard.sources.topic.read_topic_stream` as their
source.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from txnguard.layout import ID
from txnguard.operators import scoring
from txnguard.operators import training as training_ops
from txnguard.operators.training import LOGISTIC
from txnguard.plans.training import saved_model
from txnguard.sources import serving, topic
from txnguard.sources.tables import scorer_coefs, table_path
from txnguard.streaming import batches, dedupe, hourly, landing, scorer, totals
from txnguard.workspace import new_run_dir


def _records(spark: SparkSession, base_dir: str) -> DataFrame:
    return topic.read_recorded_stream(spark, table_path(base_dir, "txn_messages"))


def _coefs(spark: SparkSession, base_dir: str, model_id: str = "linear_a"):
    return scoring.load_coefficients(scorer_coefs(spark, base_dir), [model_id])[model_id]


def _alerts_view(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/{scorer.ALERTS}")


def score_transaction_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decode and score the stream with the saved linear scorer; alerts, rejects and per-batch summaries."""
    run = new_run_dir(spark, "score_transaction_stream")
    writer = scorer.score_stream(_records(spark, base_dir), run + "/out", coefs=_coefs(spark, base_dir))
    batches.run_to_end(writer, run + "/checkpoint")
    return _alerts_view(spark, run + "/out").drop("batch_id")


def resume_stream_after_stop(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stop the stream scorer after its first micro-batch of one file, restart it from the checkpoint, and union the outputs.

    A topic recorded in one file is over after the first micro-batch.
    """
    run = new_run_dir(spark, "resume_stream_after_stop")
    coefs = _coefs(spark, base_dir)
    records = topic.read_recorded_stream(spark, table_path(base_dir, "txn_messages"), 1)
    batches.run_batches(scorer.score_stream(records, run + "/out", coefs=coefs), run + "/checkpoint", 1)
    batches.run_to_end(scorer.score_stream(_records(spark, base_dir), run + "/out", coefs=coefs), run + "/checkpoint")
    return _alerts_view(spark, run + "/out").drop("batch_id", "message")


def _score_with_model(spark: SparkSession, base_dir: str, model: PipelineModel, job: str) -> DataFrame:
    run = new_run_dir(spark, job)
    batches.run_to_end(scorer.score_stream(_records(spark, base_dir), run + "/out", model=model), run + "/checkpoint")
    return _alerts_view(spark, run + "/out").select("partition", "offset", ID, "prediction", "confidence")


def score_stream_trained_model(spark: SparkSession, base_dir: str, kind: str = LOGISTIC) -> DataFrame:
    """Score the stream with a model saved by a training job (logistic by default), loaded once."""
    return _score_with_model(spark, base_dir, saved_model(spark, base_dir, kind), "score_stream_trained_model")


def score_stream_in_service(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score the stream with the model in service for these tables, loaded once.

    Before any was put into service, that is the logistic model trained on the transaction table.
    """
    try:
        model = training_ops.load_model(serving.in_service(spark, base_dir))
    except FileNotFoundError:
        model = saved_model(spark, base_dir, LOGISTIC)
    return _score_with_model(spark, base_dir, model, "score_stream_in_service")


def stream_quality_by_hour(spark: SparkSession, base_dir: str, max_files_per_batch: int | None = None) -> DataFrame:
    """Precision and recall of the saved linear scorer on the labelled stream, per hour of the records' timestamps.

    A record counts in its own hour however late it arrives, so neither the order of arrival nor the size of the
    micro-batches matters. An hour whose precision or recall falls is one in which the scorer stopped working.
    """
    run = new_run_dir(spark, "stream_quality_by_hour")
    records = topic.read_recorded_stream(spark, table_path(base_dir, "txn_messages"), max_files_per_batch)
    batches.run_to_end(hourly.hourly_stream(records, run + "/out", _coefs(spark, base_dir)), run + "/checkpoint")
    return hourly.latest_hours(batches.read_output(spark, run + "/out", hourly.HOURS, hourly.HOURS_SCHEMA))


def stream_batch_summary(spark: SparkSession, base_dir: str, max_files_per_batch: int | None = None) -> DataFrame:
    """Per micro-batch totals, predicted frauds and predicted normals of the scored stream.

    ``max_files_per_batch`` bounds the files of every micro-batch, and so its records where the topic is recorded
    in files of bounded size (see :func:`txnguard.sources.topic.record_topic`).
    """
    run = new_run_dir(spark, "stream_batch_summary")
    records = topic.read_recorded_stream(spark, table_path(base_dir, "txn_messages"), max_files_per_batch)
    writer = scorer.score_stream(records, run + "/out", coefs=_coefs(spark, base_dir))
    batches.run_to_end(writer, run + "/checkpoint")
    return spark.read.parquet(f"{run}/out/{scorer.SUMMARIES}").select("batch_id", "total", "frauds", "normal")


def stream_prediction_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running totals of accepted, rejected and predicted records over the whole stream."""
    run = new_run_dir(spark, "stream_prediction_totals")
    writer = totals.totals_stream(_records(spark, base_dir), run + "/out", _coefs(spark, base_dir))
    batches.run_to_end(writer, run + "/checkpoint")
    return totals.latest_totals(spark.read.parquet(f"{run}/out/{totals.TOTALS}"))


def stream_dedupe_redelivered(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per group of redelivered copies with its size and prediction, kept in stream state."""
    run = new_run_dir(spark, "stream_dedupe_redelivered")
    writer = dedupe.dedupe_stream(_records(spark, base_dir), run + "/out", _coefs(spark, base_dir))
    batches.run_to_end(writer, run + "/checkpoint")
    return dedupe.current_groups(spark.read.parquet(f"{run}/out/{dedupe.GROUPS}"))


def messages_to_table(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land accepted records into a transaction table incrementally; rejects go to their own folder.

    With the ``out_dir`` of an earlier run, only files that were added to the topic since then are landed.
    """
    out = out_dir or new_run_dir(spark, "messages_to_table")
    batches.run_to_end(landing.land_stream(_records(spark, base_dir), out + "/out"), out + "/checkpoint")
    return spark.read.parquet(f"{out}/out/{landing.TABLE}").select(*landing.TABLE_COLUMNS)


def score_live_topic(spark: SparkSession, servers: str, out_dir: str, checkpoint: str,
                     model_path: str | None = None, coefficients_dir: str | None = None,
                     model_id: str = "linear_a", every: str = "10 seconds",
                     max_offsets_per_trigger: int | None = None):
    """Score the live transactions topic continuously; returns the running query.

    The scorer is a saved pipeline (``model_path``) loaded once, or a linear
    scorer from the coefficient table under ``coefficients_dir``. Alerts,
    rejects and per-batch summaries go under ``out_dir``; progress is kept in
    ``checkpoint`` so a restart resumes where the last committed batch ended.
    """
    if not (model_path or coefficients_dir):
        raise ValueError("give a saved model path or a folder holding the scorer coefficient table")
    model = training_ops.load_model(model_path) if model_path else None
    coefs = None if model_path else _coefs(spark, coefficients_dir, model_id)
    records = topic.read_topic_stream(spark, servers, max_offsets_per_trigger=max_offsets_per_trigger)
    return batches.start_stream(scorer.score_stream(records, out_dir, coefs=coefs, model=model), checkpoint, every)
