"""Stream jobs: equal to their batch counterparts, and unchanged by a stop and restart."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir, rows_of
from txnguard.operators import messages
from txnguard.plans import messages as message_jobs, streams
from txnguard.sources import topic
from txnguard.streaming import batches
from txnguard.streaming.scorer import batch_summary

ALERT_COLS = ["partition", "offset", "txn_id", "Time", "Amount", "prediction", "confidence", "alert_type"]


@pytest.fixture(scope="module")
def base():
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def batch_alerts(spark, base):
    decoded = message_jobs.decode_messages(spark, base)
    from txnguard.streaming.scorer import linear_alerts

    return rows_of(linear_alerts(decoded, streams._coefs(spark, base)).select(*ALERT_COLS))


def test_stream_equals_batch_scoring(spark, base, batch_alerts):
    assert rows_of(streams.score_transaction_stream(spark, base).select(*ALERT_COLS)) == batch_alerts


def recorded(spark, base, folder, max_records=None):
    """A folder with the topic in several files, and the scorers."""
    topic.record_topic(spark.read.parquet(f"{base}/txn_messages.parquet"), f"{folder}/txn_messages.parquet", 4, max_records)
    spark.read.parquet(f"{base}/scorer_coefs.parquet").write.parquet(f"{folder}/scorer_coefs.parquet")
    return str(folder)


def test_restart_neither_repeats_nor_skips(spark, base, batch_alerts, tmp_path, monkeypatch):
    left = []
    run_to_end = batches.run_to_end

    def count_then_run(writer, checkpoint):
        done = spark.read.parquet(checkpoint.removesuffix("/checkpoint") + "/out/alerts").count()
        left.append(len(batch_alerts) - done)
        return run_to_end(writer, checkpoint)

    monkeypatch.setattr(batches, "run_to_end", count_then_run)
    got = streams.resume_stream_after_stop(spark, recorded(spark, base, tmp_path))
    assert rows_of(got.select(*ALERT_COLS)) == batch_alerts
    assert 0 < left[0] < len(batch_alerts)


def test_later_runs_land_only_added_files(spark, base, tmp_path):
    records = spark.read.parquet(f"{base}/txn_messages.parquet")
    folder, table = tmp_path / "topic", tmp_path / "topic" / "txn_messages.parquet"
    out = str(tmp_path / "landed")
    records.where("partition = 0").write.parquet(str(table))
    first = streams.messages_to_table(spark, str(folder), out).count()
    records.where("partition <> 0").write.mode("append").parquet(str(table))
    got = streams.messages_to_table(spark, str(folder), out)
    assert 0 < first < got.count()
    assert rows_of(got) == rows_of(message_jobs.decode_messages(spark, base).drop("key", "timestamp"))


def test_batch_summaries_add_up(spark, base, batch_alerts):
    rows = streams.stream_batch_summary(spark, base).collect()
    assert all(r["total"] == r["frauds"] + r["normal"] for r in rows)
    assert sum(r["total"] for r in rows) == len(batch_alerts)
    assert sum(r["frauds"] for r in rows) == sum(1 for a in batch_alerts if a[5] == 1)


def test_empty_batch_summary_is_zeros(spark):
    empty = spark.createDataFrame([], "prediction int")
    assert tuple(batch_summary(empty, 7).first()) == (7, 0, 0, 0)


def test_totals_equal_batch_counts(spark, base):
    got = streams.stream_prediction_totals(spark, base).first()
    validated = messages.validate_records(spark.read.parquet(f"{base}/txn_messages.parquet"))
    n = validated.count()
    ok = validated.where("reason IS NULL").count()
    assert (got["n_records"], got["n_accepted"], got["n_rejected"]) == (n, ok, n - ok)
    assert got["n_fraud_predicted"] + got["n_normal_predicted"] == ok


def test_stream_dedupe_equals_batch_dedupe(spark, base):
    got = streams.stream_dedupe_redelivered(spark, base)
    want = message_jobs.dedupe_redelivered_messages(spark, base)
    assert rows_of(got.select("partition", "offset", "txn_id", "n_copies")) == rows_of(want)


def test_landed_table_equals_decoded_records(spark, base):
    got = streams.messages_to_table(spark, base)
    want = message_jobs.decode_messages(spark, base).drop("key", "timestamp")
    assert rows_of(got) == rows_of(want)


def test_trained_model_stream_equals_batch(spark, base):
    from txnguard.operators.scoring import score_pipeline
    from txnguard.plans.training import saved_model

    got = streams.score_stream_trained_model(spark, base)
    model = saved_model(spark, base, "logistic")
    batch = score_pipeline(model, message_jobs.decode_messages(spark, base))
    conf = F.when(F.col("prediction") == 1, F.col("p_fraud")).otherwise(1 - F.col("p_fraud"))
    want = batch.select("partition", "offset", "txn_id", "prediction", conf.alias("confidence"))
    assert rows_of(got) == rows_of(want)
    assert got.where("confidence < 0.5").count() == 0


def test_continuous_start_processes_and_stops(spark, base, batch_alerts, tmp_path):
    from txnguard.plans import streams as jobs
    from txnguard.streaming import scorer

    run = str(tmp_path)
    records = jobs._records(spark, base)
    q = batches.start_stream(scorer.score_stream(records, run + "/out", coefs=jobs._coefs(spark, base)),
                             run + "/cp", "1 second")
    try:
        q.processAllAvailable()
    finally:
        q.stop()
    got = rows_of(spark.read.parquet(run + "/out/alerts").select(*ALERT_COLS))
    assert got == batch_alerts


def test_live_topic_needs_a_scorer(spark):
    from txnguard.plans import streams as jobs

    with pytest.raises(ValueError):
        jobs.score_live_topic(spark, "localhost:1", "/nonexistent/out", "/nonexistent/cp")


def test_batch_cap_bounds_every_batch(spark, base, batch_alerts, tmp_path):
    rows = streams.stream_batch_summary(spark, recorded(spark, base, tmp_path, 300), max_files_per_batch=1).collect()
    assert len(rows) >= 2 and all(r["total"] <= 300 for r in rows)
    assert sum(r["total"] for r in rows) == len(batch_alerts)


def test_fail_fast_stops_on_rejects(spark, base, tmp_path):
    from txnguard.plans import streams as jobs
    from txnguard.streaming import scorer

    run = str(tmp_path)
    writer = scorer.score_stream(jobs._records(spark, base), run + "/out", coefs=jobs._coefs(spark, base),
                                 fail_on_reject=True)
    with pytest.raises(Exception, match="cannot be scored"):
        batches.run_to_end(writer, run + "/cp")
    assert spark.read.parquet(run + "/out/rejects").count() > 0


def test_retried_batch_replaces_its_output(spark, base, tmp_path):
    from txnguard.plans import streams as jobs
    from txnguard.streaming.scorer import StreamScorer

    batch = spark.read.parquet(f"{base}/txn_messages.parquet")
    callback = StreamScorer(str(tmp_path), coefs=jobs._coefs(spark, base))
    callback(batch, 0)
    first = spark.read.parquet(str(tmp_path / "alerts")).count()
    callback(batch, 0)
    assert spark.read.parquet(str(tmp_path / "alerts")).count() == first
    assert spark.read.parquet(str(tmp_path / "summaries")).count() == 1
