"""Model properties: hold-out quality, probability laws, save/load round trips and scoring."""

from __future__ import annotations

import math

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from tests.conftest import data_dir
from txnguard.layout import FEATURES
from txnguard.operators import training
from txnguard.plans import messages
from txnguard.plans import training as jobs


@pytest.fixture(scope="module")
def base():
    return data_dir("sf0.1")


@pytest.fixture(scope="module", autouse=True)
def published(spark):
    """A session that published messages before; models that are fitted later must not notice."""
    messages.publish_transaction_messages(spark, data_dir("sf0.001"))


def test_partitions_follow_from_the_rows():
    sizes = [training.train_partitions(n) for n in (0, 10, 10**7, 10**11)]
    assert sizes == [8, 8, 40, 400_000]


def test_logistic_job_counts_and_auc(spark, base):
    row = jobs.train_logistic_model(spark, base).first()
    assert row["model"] == "logistic"
    assert row["ratio"] == pytest.approx(row["normal_count"] / row["fraud_count"])
    ts = training.training_set(spark.read.parquet(f"{base}/card_txns.parquet"))
    assert (row["n_train"], row["n_test"]) == (ts.n_train, ts.n_test)
    test_frauds = ts.test.where("Class = 1").count()
    if test_frauds >= 20:
        assert row["auc"] >= 0.90
    assert 0.0 <= row["auc"] <= 1.0


def test_forest_job_metrics_in_range(spark, base):
    row = jobs.train_forest_model(spark, base).first()
    for k in ("auc", "weighted_precision", "weighted_recall", "weighted_f1"):
        assert 0.0 <= row[k] <= 1.0
    ts = training.training_set(spark.read.parquet(f"{base}/card_txns.parquet"))
    if ts.test.where("Class = 1").count() >= 20:
        assert row["auc"] >= 0.90


def test_logistic_coefficients_reproduce_model_probability(spark, base):
    ts = training.training_set(spark.read.parquet(f"{base}/card_txns.parquet"))
    model = training.fit(training.LOGISTIC, ts)
    terms = dict(training.logistic_terms(model))
    assert terms["V14"] < 0
    scaler = model.stages[1]
    std = scaler.std.toArray()
    rows = model.transform(ts.test).select(*FEATURES, vector_to_array("probability")[1].alias("p")).limit(50).collect()
    for r in rows:
        m = terms["intercept"] + sum(terms[f] * (r[f] / s if s else 0.0) for f, s in zip(FEATURES, std))
        assert 1 / (1 + math.exp(-m)) == pytest.approx(r["p"], rel=1e-9, abs=1e-12)


def test_save_load_round_trip_is_exact(spark, base):
    rows = jobs.model_save_load_roundtrip(spark, base).collect()
    assert rows
    assert all(r["p_before"] == r["p_after"] and r["pred_before"] == r["pred_after"] for r in rows)


@pytest.mark.parametrize("job", [jobs.score_table_logistic, jobs.score_table_forest])
def test_table_scores_obey_laws(spark, base, job):
    df = job(spark, base)
    bad = df.where((F.col("p_fraud") < 0) | (F.col("p_fraud") > 1)
                   | (F.col("prediction") != F.when(F.col("p_fraud") > 0.5, 1).otherwise(0))).count()
    assert bad == 0
    again = {(r["txn_id"], r["p_fraud"]) for r in job(spark, base).collect()}
    assert again == {(r["txn_id"], r["p_fraud"]) for r in df.collect()}


def test_evaluate_saved_model_laws(spark, base):
    r = jobs.evaluate_saved_model(spark, base).first()
    assert r["tp"] + r["fp"] + r["tn"] + r["fn"] == r["n_rows"]
    assert r["weighted_recall"] == pytest.approx((r["tp"] + r["tn"]) / r["n_rows"])


def test_compare_trained_models(spark, base):
    rows = {r["model"]: r for r in jobs.compare_trained_models(spark, base).collect()}
    assert set(rows) == {"logistic", "forest"}
    assert rows["logistic"]["n_test"] == rows["forest"]["n_test"]
    for r in rows.values():
        assert r["auc"] >= 0.90
        assert 0.0 < r["fraud_precision"] <= 1.0 and 0.5 < r["fraud_recall"] <= 1.0
