"""The command-line runner finds every job and runs one."""

from __future__ import annotations

from tests.conftest import data_dir
from txnguard import cli


def test_lists_jobs(capsys):
    assert cli.main(["--list"]) == 0
    out = capsys.readouterr().out
    assert "batch_fraud_alerts:" in out and "score_transaction_stream:" in out
    names = {line.split(":", 1)[0] for line in out.splitlines()}
    assert "saved_model" not in names and "model_path" not in names


def test_runs_a_job_and_writes_it(spark, tmp_path):
    out = str(tmp_path / "ratio")
    assert cli.main(["imbalance_ratio", data_dir("sf0.001"), "--out", out, "--show", "0"]) == 0
    row = spark.read.parquet(out).first()
    assert row["fraud_count"] + row["normal_count"] > 0
