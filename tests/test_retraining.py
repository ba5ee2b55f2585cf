"""Training on exports, replaying them in another process, tuning, and putting a retrained model into service."""

from __future__ import annotations

import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir, rows_of
from txnguard.functions.split import split_bucket
from txnguard.functions.values import all_finite
from txnguard.layout import FEATURES, LABEL
from txnguard.operators import exports, messages, training, tuning
from txnguard.operators.sampling import NoFraudRowsError
from txnguard.operators.scoring import score_pipeline
from txnguard.plans import retraining, streams
from txnguard.plans import training as jobs
from txnguard.sources import serving
from txnguard.sources.csv_exports import write_export_files

REPLAY = """
import sys
from pyspark.sql import SparkSession
from txnguard.plans.retraining import alerts_from_messages
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
alerts_from_messages(spark, *sys.argv[1:])
"""


@pytest.fixture(scope="module")
def exported(spark, tmp_path_factory):
    """A folder with CSV exports, and the typed lines of them that training can use."""
    folder = str(tmp_path_factory.mktemp("exported"))
    lines = spark.read.parquet(f"{data_dir('sf0.1')}/txn_csv_lines.parquet")
    write_export_files(lines, folder + "/exports")
    typed, _ = exports.strict_cast(lines)
    return folder, typed.where(all_finite(FEATURES))


def test_train_on_exports_then_score_in_another_process(spark, exported, tmp_path):
    folder, typed = exported
    row = retraining.train_on_exports(spark, folder).first()
    usable = typed.where(F.col(LABEL).isin(0, 1))
    counts = {r[LABEL]: r["count"] for r in usable.groupBy(LABEL).count().collect()}
    n = usable.count()
    assert (row["n_rows"], row["normal_count"], row["fraud_count"]) == (n, counts[0], counts[1])
    assert row["ratio"] == counts[0] / counts[1] and row["n_train"] + row["n_test"] == n
    assert abs(row["n_train"] - 0.8 * n) <= 4 * (0.16 * n) ** 0.5 + 1 and 0.5 < row["auc"] <= 1
    assert retraining.train_on_exports(spark, folder).first() == row

    model = retraining.exports_model_path(spark, folder)
    expected = score_pipeline(training.load_model(model), typed).select("Time", "Amount", "prediction", F.greatest("p_fraud", 1 - F.col("p_fraud")))
    alerts = retraining.replay_exports_to_alerts(spark, folder)
    assert alerts.columns == ["Time", "Amount", "prediction", "confidence"] and rows_of(alerts) == rows_of(expected)

    retraining.publish_export_lines(spark, folder, folder=f"{tmp_path}/topic")
    Path(f"{tmp_path}/topic/more.txt").write_text("no message at all\n")  # one bad message never stops the rest
    for _ in range(2):  # the second run finds nothing new
        subprocess.run([sys.executable, "-c", REPLAY, f"{tmp_path}/topic", model, str(tmp_path)], check=True, timeout=300, cwd=Path(__file__).parents[1])
    assert rows_of(spark.read.parquet(f"{tmp_path}/out/alerts").select(*alerts.columns)) == rows_of(expected)
    assert "not_json" in {r["reason"] for r in spark.read.parquet(f"{tmp_path}/out/rejects").collect()}


def test_exports_without_fraud_fail_clearly(spark, tmp_path):
    line = ",".join(["1"] * 30 + ['"0"'])
    write_export_files(spark.createDataFrame([("a.csv", i, line) for i in range(1, 9)], "file_name string, line_no long, line string"), f"{tmp_path}/exports")
    with pytest.raises(NoFraudRowsError):
        retraining.train_on_exports(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        retraining.replay_exports_to_alerts(spark, str(tmp_path))


def test_tuning_chooses_by_mean_auc(spark):
    base = data_dir("sf0.01")
    rows = jobs.tune_logistic_model(spark, base).collect()
    assert [r["penalty"] for r in rows] == [0.0, 0.001, 0.01, 0.1] and sum(r["chosen"] for r in rows) == 1
    ts = training.training_set(spark.read.parquet(f"{base}/card_txns.parquet"))
    assert {r["n_train"] for r in rows} == {ts.n_train}
    known = [r for r in rows if r["mean_auc"] is not None]
    if known:
        best = max(r["mean_auc"] for r in known)
        assert next(r for r in rows if r["chosen"]) == next(r for r in known if r["mean_auc"] == best)
    tuned = training.load_model(jobs.model_path(spark, base, "tuned_logistic"))
    assert tuned.stages[-1].getRegParam() == next(r["penalty"] for r in rows if r["chosen"])


def test_fold_scores_come_from_models_that_did_not_see_the_fold(spark):
    ts = training.training_set(spark.read.parquet(f"{data_dir('sf0.01')}/card_txns.parquet"))
    scores = tuning.fold_scores(ts, (0.0, 0.1), 2)
    assert scores.count() == 2 * ts.n_train
    train = ts.train.withColumn("fold", split_bucket(buckets=1 << 32) % 2)
    model = training.logistic_pipeline(penalty=0.1).fit(train.where("fold = 1"))
    want = score_pipeline(model, train.where("fold = 0")).select(F.round("p_fraud", 6))
    assert rows_of(scores.where("fold = 0 AND penalty = 0.1").select(F.round("p_fraud", 6))) == rows_of(want)


def test_best_penalty():
    assert tuning.best_penalty([(0.0, 0.8), (0.1, 0.9), (0.01, 0.9)]) == 0.01
    assert tuning.best_penalty([(0.1, None), (0.0, None)]) == 0.0 and tuning.best_penalty([(0.0, None), (0.1, 0.2)]) == 0.1


def test_the_better_model_goes_into_service(spark):
    base = data_dir("sf0.1")
    rows = {r["model"]: r for r in retraining.retrain_from_topic(spark, base).collect()}
    current, retrained = rows["current"], rows["retrained"]
    labelled = messages.accepted(messages.validate_records(spark.read.parquet(f"{base}/txn_messages.parquet"))).where("Class IN (0, 1)")
    assert current["n_rows"] == retrained["n_rows"] == labelled.select(messages.copy_key()).distinct().count()
    assert current["n_test"] == retrained["n_test"] and retrained["auc"] >= 0.9
    assert retrained["in_service"] == (retrained["auc"] > current["auc"]) != current["in_service"]

    served = training.load_model(serving.in_service(spark, base))
    decoded = messages.decode_messages(spark.read.parquet(f"{base}/txn_messages.parquet"))
    want = score_pipeline(served, decoded).select("partition", "offset", "prediction")
    assert rows_of(streams.score_stream_in_service(spark, base).select("partition", "offset", "prediction")) == rows_of(want)


def test_the_trained_model_serves_until_another_does(spark, tmp_path):
    for table in ("card_txns", "txn_messages"):
        spark.read.parquet(f"{data_dir('sf0.01')}/{table}.parquet").write.parquet(f"{tmp_path}/{table}.parquet")
    assert rows_of(streams.score_stream_in_service(spark, str(tmp_path))) == rows_of(streams.score_stream_trained_model(spark, str(tmp_path)))


def test_the_latest_entry_is_in_service(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        serving.in_service(spark, str(tmp_path))
    for path in ("first", "second"):
        serving.put_in_service(spark, str(tmp_path), path)
        assert serving.in_service(spark, str(tmp_path)) == path
