"""What jobs report beside their results: small tables whose places are logged."""

from __future__ import annotations

import pytest

from tests.conftest import data_dir
from txnguard.plans import exports, preparation, profiling, training
from txnguard.sources.csv_exports import write_export_files


@pytest.fixture
def reports(spark, caplog):
    """Run a job, and return its result and its reports by name."""

    def run(job, base):
        caplog.clear()
        result = job(spark, base).collect()
        places = [r.args for r in caplog.records if r.name == "txnguard" and len(r.args) == 3]
        return result, {name: spark.read.parquet(f"{folder}/{name}").collect() for name, folder, _ in places}

    return run


def test_exploring_reports_schema_counts_and_preview(spark, reports):
    base = data_dir("odd")
    table = spark.read.parquet(f"{base}/card_txns.parquet")
    _, found = reports(profiling.explore_transactions, base)
    assert {(r["column_name"], r["data_type"], r["nullable"]) for r in found["schema"]} == {
        (f.name, f.dataType.simpleString(), f.nullable) for f in table.schema}
    assert found["row_count"][0][0] == table.count() == sum(r["n_rows"] for r in found["class_counts"])
    assert None in {r["Class"] for r in found["class_counts"]} or table.where("Class IS NULL").count() == 0
    assert len(found["preview"]) == 5


def test_preparing_reports_its_audit(spark, reports):
    base = data_dir("odd")
    rows, found = reports(preparation.prepare_training_data, base)
    audit = {r["figure"]: r["n_rows"] for r in found["audit"]}
    table = spark.read.parquet(f"{base}/card_txns.parquet")
    assert audit["n_train"] + audit["n_test"] == audit["n_valid"] == len(rows)
    assert audit["n_valid"] + audit["n_invalid"] == table.count()
    assert audit["null_Amount"] == table.where("Amount IS NULL").count()
    _, found = reports(preparation.assemble_feature_vectors, base)
    assert found["invalid_rows"][0][0] == audit["n_invalid"]


def test_ingesting_reports_outcomes_and_quarantine(spark, reports, tmp_path):
    # made up for the test: a file whose only line is no transaction
    junk = spark.createDataFrame([("junk.csv", 1, "no transaction")], "file_name string, line_no long, line string")
    lines = spark.read.parquet(f"{data_dir('odd')}/txn_csv_lines.parquet").select(junk.columns).union(junk)
    write_export_files(lines, f"{tmp_path}/exports")
    rows, found = reports(exports.ingest_transaction_exports, str(tmp_path))
    outcomes = {r["outcome"]: r["n_lines"] for r in found["outcomes"]}
    assert outcomes["accepted"] == len(rows) and outcomes["quarantined"] == len(found["quarantine"])
    assert sum(outcomes.values()) == lines.count()
    for job in (exports.publish_export_lines, exports.cast_export_fields_strict):
        rows, found = reports(job, str(tmp_path))
        assert len(rows) + len(found["refused"]) + outcomes["header"] == lines.count()


def test_coefficients_come_with_a_fit_report(reports):
    rows, found = reports(training.train_logistic_coefficients, data_dir("sf0.01"))
    assert len(rows) == 31 and {r["term"] for r in rows} >= {"intercept", "Amount"}
    assert found["fit"][0]["iterations"] > 0
