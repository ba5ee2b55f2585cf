"""Training, saving, loading, scoring and evaluating the logistic and forest pipelines."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnguard.functions.values import all_finite
from txnguard.layout import FEATURES, ID, LABEL
from txnguard.operators import metrics, training, tuning
from txnguard.operators.scoring import score_pipeline
from txnguard.operators.training import FOREST, LOGISTIC
from txnguard.plans import log, report
from txnguard.sources.tables import card_txns
from txnguard.workspace import dataset_dir, new_run_dir, path_exists


def model_path(spark: SparkSession, base_dir: str, kind: str) -> str:
    """Where the training job saves the model of ``kind`` trained on the tables under ``base_dir``."""
    return f"{dataset_dir(spark, base_dir, 'models')}/{kind}"


def saved_model(spark: SparkSession, base_dir: str, kind: str) -> PipelineModel:
    """The saved model of ``kind`` for these tables, training and saving it first if there is none."""
    path = model_path(spark, base_dir, kind)
    if not path_exists(spark, path + "/metadata"):
        log.warning("no saved %s model at %s: training one", kind, path)
        _train(spark, base_dir, kind)
    return training.load_model(path)


def _counts(ts: training.TrainingSet) -> list:
    return [
        F.lit(ts.n_train).cast("bigint").alias("n_train"), F.lit(ts.n_test).cast("bigint").alias("n_test"),
        F.lit(ts.fraud_count).cast("bigint").alias("fraud_count"),
        F.lit(ts.normal_count).cast("bigint").alias("normal_count"), F.lit(float(ts.ratio)).alias("ratio"),
    ]


def _train(spark: SparkSession, base_dir: str, kind: str):
    ts = training.training_set(card_txns(spark, base_dir))
    model = training.load_model(training.save_model(training.fit(kind, ts), model_path(spark, base_dir, kind)))
    scored = score_pipeline(model, ts.test)
    report(scored.select(LABEL, "prediction", "probability").limit(5), new_run_dir(spark, f"train_{kind}"), "scored_rows")
    return ts, scored


def train_logistic_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit, save and evaluate the weighted logistic regression: counts, ratio and hold-out AUC."""
    ts, scored = _train(spark, base_dir, LOGISTIC)
    auc = metrics.roc_auc(scored, "p_fraud")
    return auc.select(F.lit(LOGISTIC).alias("model"), *_counts(ts), "auc")


def train_forest_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit, save and evaluate the weighted random forest: AUC and weighted metrics on the hold-out."""
    ts, scored = _train(spark, base_dir, FOREST)
    ev = metrics.evaluate_scores(scored, "p_fraud", 0.5)
    return ev.select(F.lit(FOREST).alias("model"), *_counts(ts), "auc", "weighted_precision", "weighted_recall", "weighted_f1")


def train_logistic_coefficients(spark: SparkSession, base_dir: str) -> DataFrame:
    """Intercept and per-feature coefficients (on scaled features) of the weighted logistic regression."""
    ts = training.training_set(card_txns(spark, base_dir))
    model = training.fit(LOGISTIC, ts)
    fit = spark.createDataFrame([training.logistic_fit_report(model)], "iterations int, converged boolean")
    report(fit, new_run_dir(spark, "train_logistic_coefficients"), "fit")
    return spark.createDataFrame(training.logistic_terms(model), "term string, coef double")


def _score_table(spark: SparkSession, base_dir: str, kind: str) -> DataFrame:
    model = saved_model(spark, base_dir, kind)
    scored = score_pipeline(model, card_txns(spark, base_dir))
    return scored.select(ID, "p_fraud", "prediction")


def score_table_logistic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fraud probability and prediction of every valid row under the saved logistic model."""
    return _score_table(spark, base_dir, LOGISTIC)


def score_table_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fraud probability and prediction of every valid row under the saved random forest."""
    return _score_table(spark, base_dir, FOREST)


def compare_trained_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both model kinds, trained on the same training rows, compared on the same test rows."""
    ts = training.training_set(card_txns(spark, base_dir))
    parts = []
    for kind in (LOGISTIC, FOREST):
        model = training.fit(kind, ts)
        parts.append(score_pipeline(model, ts.test).select(F.lit(kind).alias("model"), LABEL, "p_fraud", "prediction"))
    scored = parts[0].unionByName(parts[1])
    ev = metrics.evaluate_scores(scored, "p_fraud", 0.5, ["model"])
    return ev.select(
        "model", (F.col("n_pos") + F.col("n_neg")).alias("n_test"), "auc", "weighted_recall",
        F.col("recall").alias("fraud_recall"), F.col("precision").alias("fraud_precision"))


def model_save_load_roundtrip(spark: SparkSession, base_dir: str, kind: str = LOGISTIC) -> DataFrame:
    """Score the hold-out with a fitted model, save it, load it back and score again, side by side."""
    ts = training.training_set(card_txns(spark, base_dir))
    model = training.fit(kind, ts)
    path = training.save_model(model, new_run_dir(spark, "model_save_load_roundtrip") + "/" + kind)
    loaded = training.load_model(path)
    test = ts.test.select(ID, *FEATURES, LABEL)
    before = score_pipeline(model, test).select(
        ID, *FEATURES, LABEL, F.col("p_fraud").alias("p_before"), F.col("prediction").alias("pred_before"))
    after = score_pipeline(loaded, before)
    return after.select(ID, "p_before", F.col("p_fraud").alias("p_after"), "pred_before",
                        F.col("prediction").alias("pred_after"))


def evaluate_saved_model(spark: SparkSession, base_dir: str, kind: str = LOGISTIC) -> DataFrame:
    """Load a saved model and evaluate it on every valid labelled row."""
    model = saved_model(spark, base_dir, kind)
    rows = card_txns(spark, base_dir).where(all_finite(FEATURES) & F.col(LABEL).isin(0, 1))
    ev = metrics.evaluate_scores(score_pipeline(model, rows), "p_fraud", 0.5)
    return ev.select(
        (F.col("n_pos") + F.col("n_neg")).alias("n_rows"), "tp", "fp", "tn", "fn", "auc",
        "weighted_precision", "weighted_recall", "weighted_f1")


def tune_logistic_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Choose the logistic model's penalty by cross-validation on the training rows, then refit, test and save it.

    One row per penalty with its mean AUC over the folds. The test rows play no part in the choice; the refitted
    model's AUC on them is reported.
    """
    path = new_run_dir(spark, "tune_logistic_model")
    ts = training.training_set(card_txns(spark, base_dir))
    compared = tuning.compare_penalties(ts)
    chosen = tuning.best_penalty(compared)
    fitted = training.fit(LOGISTIC, ts, pipeline=training.logistic_pipeline(penalty=chosen))
    model = training.load_model(training.save_model(fitted, model_path(spark, base_dir, "tuned_logistic")))
    report(metrics.roc_auc(score_pipeline(model, ts.test), "p_fraud").withColumn("penalty", F.lit(chosen)), path, "test_auc")
    rows = [(p, ts.n_train, auc, p == chosen) for p, auc in compared]
    return spark.createDataFrame(rows, "penalty double, n_train long, mean_auc double, chosen boolean")
