"""From exports and the topic to a model in service: training on CSV files, replaying them, and retraining.

``train_on_exports`` saves a model that later sessions load. ``replay_exports_to_alerts`` publishes the exports and
scores the messages with that model, as the live path does. ``retrain_from_topic`` fits a new model on what arrived
on the topic and puts it into service only if it beats the current one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnguard.functions.values import all_finite
from txnguard.layout import FEATURES, LABEL
from txnguard.operators import exports, messages, metrics, training
from txnguard.operators.scoring import score_pipeline
from txnguard.operators.training import LOGISTIC
from txnguard.plans import report
from txnguard.plans.exports import export_lines, publish_export_lines
from txnguard.plans.training import model_path, saved_model
from txnguard.sources import serving, topic
from txnguard.sources.tables import txn_messages
from txnguard.streaming import batches, scorer
from txnguard.workspace import new_run_dir, path_exists, written


def exports_model_path(spark: SparkSession, base_dir: str) -> str:
    """Where :func:`train_on_exports` saves the model trained on the exports under ``base_dir``."""
    return model_path(spark, base_dir, "exports_logistic")


def train_on_exports(spark: SparkSession, base_dir: str, save_to: str | None = None) -> DataFrame:
    """Train the weighted logistic regression on the CSV exports; counts, ratio and hold-out AUC.

    Lines that can't be used are reported with their file and line number. The side of a line in the split follows
    from its file and number, so a rerun gives the same split. The model is saved to ``save_to``, by default the
    folder that belongs to ``base_dir``, and replaces an earlier one there.
    """
    path = new_run_dir(spark, "train_on_exports")
    checked = written(exports.check_lines(export_lines(spark, base_dir)), path + "/checked")
    usable = F.col("first_bad_field").isNull() & all_finite(FEATURES) & F.col(LABEL).isin(0, 1)
    unusable = checked.where(~usable).select("file_name", "line_no", F.coalesce("first_bad_field", F.lit("not_usable")).alias("reason"), "line")
    report(unusable, path, "left_out")
    rows = checked.where(usable).select(F.concat_ws(":", "file_name", "line_no").alias("line_id"), *FEATURES, LABEL)
    ts = training.training_set(rows, id_col="line_id")
    fitted = training.fit(LOGISTIC, ts, ["line_id"])
    model = training.load_model(training.save_model(fitted, save_to or exports_model_path(spark, base_dir)))
    scored = score_pipeline(model, ts.test)
    report(scored.select(LABEL, "prediction", "probability").limit(5), path, "scored_rows")
    counts = [F.lit(n).cast("bigint").alias(name) for name, n in (("fraud_count", ts.fraud_count), ("normal_count", ts.normal_count))]
    sides = [F.lit(n).cast("bigint").alias(name) for name, n in (("n_train", ts.n_train), ("n_test", ts.n_test))]
    n_rows = F.lit(ts.fraud_count + ts.normal_count).cast("bigint").alias("n_rows")
    result = written(metrics.roc_auc(scored, "p_fraud").select(n_rows, *counts, F.lit(float(ts.ratio)).alias("ratio"), *sides, "auc"), path + "/result")
    report(result.select("fraud_count", "normal_count", "ratio", "auc"), path, "summary")
    return result


def replay_exports_to_alerts(spark: SparkSession, base_dir: str, model: str | None = None) -> DataFrame:
    """Publish the CSV exports as messages, then score these as a stream with the model saved by training on exports.

    The stream runs in a session of its own, which only loads the model from ``model`` (by default where
    :func:`train_on_exports` saved it). One row per message that can be scored; the others, refused lines and counts
    per micro-batch are written beside the result.
    """
    saved = model or exports_model_path(spark, base_dir)
    if not path_exists(spark, saved + "/metadata"):
        raise FileNotFoundError(f"no model at {saved}: run train_on_exports first")
    path = new_run_dir(spark, "replay_exports_to_alerts")
    publish_export_lines(spark, base_dir, folder=path + "/topic")
    alerts_from_messages(spark.newSession(), path + "/topic", saved, path)
    return spark.read.parquet(f"{path}/out/{scorer.ALERTS}").select("Time", "Amount", "prediction", "confidence")


def alerts_from_messages(spark: SparkSession, folder: str, model: str, path: str) -> None:
    """Score the published messages of ``folder`` with the saved model; alerts, rejects and summaries go to ``path``/out.

    Called again with the same ``path``, it goes on where it stopped.
    """
    stream = topic.read_published_stream(spark, folder)
    batches.run_to_end(scorer.score_stream(stream, path + "/out", model=training.load_model(model)), path + "/checkpoint")


def retrain_from_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit the logistic model on the topic's labelled transactions and compare it with the current one.

    The current model is the one saved by training on the transaction table. Redelivered copies count once. Both are
    measured on the same held-out transactions, and the better one is put into service: the current one on a tie.
    """
    path = new_run_dir(spark, "retrain_from_topic")
    labelled = messages.accepted(messages.validate_records(txn_messages(spark, base_dir))).where(F.col(LABEL).isin(0, 1))
    transactions = written(messages.first_copies(labelled, [*FEATURES, LABEL]), path + "/transactions")
    rows = transactions.withColumn("record", F.concat_ws(":", "partition", "offset"))
    ts = training.training_set(rows, id_col="record")
    current = saved_model(spark, base_dir, LOGISTIC)
    version = training.save_model(training.fit(LOGISTIC, ts, ["record"]), serving.new_version(spark, base_dir))
    retrained = training.load_model(version)
    scored = [score_pipeline(m, ts.test).select(F.lit(name).alias("model"), LABEL, "p_fraud") for name, m in (("current", current), ("retrained", retrained))]
    auc = {r["model"]: r["auc"] for r in metrics.roc_auc(scored[0].unionByName(scored[1]), "p_fraud", ["model"]).collect()}
    better = None not in (auc.get("current"), auc.get("retrained")) and auc["retrained"] > auc["current"]
    if not better:  # a copy, as the next training job replaces the original
        version = training.save_model(current, serving.new_version(spark, base_dir))
    serving.put_in_service(spark, base_dir, version)
    n_rows = ts.n_train + ts.n_test
    result = [(name, n_rows, ts.n_test, auc.get(name), (name == "retrained") == better) for name in ("current", "retrained")]
    return spark.createDataFrame(result, "model string, n_rows long, n_test long, auc double, in_service boolean")
