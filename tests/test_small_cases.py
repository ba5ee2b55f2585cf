"""Small hand-checked cases for profiling, casting, weighting, scaling, splitting and alerts."""

from __future__ import annotations

import math

import pytest

from tests.conftest import data_dir
from txnguard.functions import alerts
from txnguard.functions.split import split_side
from txnguard.operators import exports, features, profile, sampling
from txnguard.plans import preparation, profiling


def test_describe_null_and_nan(spark):
    df = spark.createDataFrame([(1.0,), (None,), (float("nan"),)], "x double")
    row = profile.describe_columns(df, ["x"]).first()
    assert row["count"] == 2 and row["min"] == 1.0
    assert math.isnan(row["mean"]) and math.isnan(row["max"]) and math.isnan(row["stddev"])
    inv = profile.invalid_value_profile(df, ["x"]).first()
    assert (inv["n_null"], inv["n_nan"], inv["n_infinite"], inv["n_valid"]) == (1, 1, 0, 1)


def test_describe_infinity_and_empty(spark):
    df = spark.createDataFrame([(1.0, None), (float("inf"), None)], "x double, y double")
    rows = {r["column_name"]: r for r in profile.describe_columns(df, ["x", "y"]).collect()}
    assert rows["x"]["mean"] == float("inf") and rows["x"]["max"] == float("inf") and math.isnan(rows["x"]["stddev"])
    assert rows["y"]["count"] == 0 and rows["y"]["mean"] is None and rows["y"]["stddev"] is None


def test_lenient_fields(spark):
    # Made-up export lines: a label written 1.0, an empty field and an exponent-form time.
    header = ",".join(f'"{c}"' for c in ["Time", *[f"V{i}" for i in range(1, 29)], "Amount", "Class"])
    data = ",".join(["1e+05"] + ["0.5"] * 28 + ["", '"1.0"'])
    lines = spark.createDataFrame([("f.csv", 1, header), ("f.csv", 2, data + "\r")],
                                  "file_name string, line_no bigint, line string")
    row = exports.lenient_cast(lines).first()
    assert row["Time"] == 100000.0 and row["Amount"] is None and row["Class"] is None
    typed, refused = exports.strict_cast(lines)
    assert typed.count() == 0 and refused.first()["first_bad_field"] == "Amount"


def test_class_weights_by_hand(spark):
    df = spark.createDataFrame([(i, 0) for i in range(8)] + [(8, 1), (9, 1), (10, None)], "txn_id long, Class int")
    w = {r["txn_id"]: r["weight"] for r in sampling.with_class_weights(df).collect()}
    assert len(w) == 10 and w[0] == 1.0 and w[8] == 5.0
    totals = {r["Class"]: r["total_weight"] for r in sampling.class_weight_totals(sampling.with_class_weights(df)).collect()}
    assert totals == {0: 8.0, 1: 10.0}
    with pytest.raises(sampling.NoFraudRowsError):
        sampling.with_class_weights(df.where("Class = 0"))


def test_scaling_does_not_centre(spark):
    rows = [(i, 0, float(a), 5.0) for i, a in enumerate([1, 2, 3])]
    df = spark.createDataFrame(rows, "txn_id long, Class int, a double, k double")
    dev = features.fit_deviations(df, ["a", "k"])
    assert dev.stddev == (1.0, 0.0)
    out = df.select(features.scaled_array(dev).alias("s")).collect()
    assert [r["s"] for r in out] == [[1.0, 0.0], [2.0, 0.0], [3.0, 0.0]]


def test_split_depends_only_on_id(spark):
    base = data_dir("sf0.01")
    df = spark.read.parquet(f"{base}/card_txns.parquet")
    a = {(r["txn_id"], r["split"]) for r in df.select("txn_id", split_side().alias("split")).collect()}
    b = {(r["txn_id"], r["split"]) for r in df.repartition(7).select("txn_id", split_side().alias("split")).collect()}
    assert a == b and len({t for t, _ in a}) == len(a)


def test_random_split_sizes_within_bound(spark):
    base = data_dir("sf0.01")
    n = spark.read.parquet(f"{base}/card_txns.parquet").count()
    sizes = {r["split"]: r["n_rows"] for r in preparation.random_split_sizes(spark, base).collect()}
    assert sizes["train"] + sizes["test"] == n
    assert abs(sizes["train"] - 0.8 * n) <= 4 * math.sqrt(0.16 * n) + 1


def test_confidence_by_hand(spark):
    df = spark.createDataFrame([([.9, .1], 0), ([.2, .8], 1), ([.5, .5], 0)], "p array<double>, prediction int")
    got = [r[0] for r in df.select(alerts.confidence_from_probability("p", "prediction")).collect()]
    assert got == [.9, .8, .5]
    m = spark.createDataFrame([(0.0,), (-3.0,)], "m double")
    rows = m.select(alerts.prediction_from_margin("m"), alerts.confidence_from_margin("m")).collect()
    assert tuple(rows[0]) == (0, 0.5) and rows[1][0] == 0 and rows[1][1] > 0.95


def test_alert_text(spark):
    df = spark.createDataFrame([(406.0, 1.005, 1, 0.53125), (12.345, -2.5, 0, 0.99995)],
                               "Time double, Amount double, prediction int, c double")
    got = [r[0] for r in df.select(alerts.alert_message("Time", "Amount", "prediction", "c")).collect()]
    assert got[0] == "FRAUD ALERT! Transaction at time 406.00, Amount=1.01, Prediction=1, Confidence=0.5313"
    assert got[1] == "Normal Transaction at time 12.35, Amount=-2.50, Prediction=0, Confidence=1.0000"


def test_schema_feature_list_and_preview(spark):
    base = data_dir("odd")
    schema = profiling.schema_report(spark, base).collect()
    assert [r["column_name"] for r in schema][:3] == ["txn_id", "Time", "V1"] and all(r["nullable"] for r in schema)
    feats = [r["column_name"] for r in profiling.feature_column_list(spark, base).orderBy("position").collect()]
    assert feats == ["Time", *[f"V{i}" for i in range(1, 29)], "Amount"]
    df = spark.read.parquet(f"{base}/card_txns.parquet")
    smallest = sorted(r["txn_id"] for r in df.select("txn_id").collect())[:5]
    assert sorted(r["txn_id"] for r in profiling.preview_rows(spark, base).collect()) == smallest


def test_explore_profile_types(spark):
    rows = {r["column_name"]: r for r in profiling.explore_transactions(spark, data_dir("odd")).collect()}
    assert len(rows) == 31 and rows["Class"]["data_type"] == "int" and rows["V1"]["data_type"] == "double"


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_amount_quantiles_by_class(spark, dataset):
    import pyarrow.parquet as pq

    base = data_dir(dataset)
    rows = pq.read_table(f"{base}/card_txns.parquet", columns=["Amount", "Class"]).to_pylist()
    by_class = {}
    for r in rows:
        if r["Class"] in (0, 1) and r["Amount"] is not None and math.isfinite(r["Amount"]):
            by_class.setdefault(r["Class"], []).append(r["Amount"])
    got = {r["Class"]: r for r in profiling.amount_quantiles_by_class(spark, base).collect()}
    assert set(got) == set(by_class)
    for c, values in by_class.items():
        values.sort()
        n = len(values)
        g = got[c]
        assert g["n_rows"] == n and g["max_amount"] == values[-1]
        assert g["mean_amount"] == pytest.approx(sum(values) / n)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            share = sum(v <= g[name] for v in values) / n
            assert share >= q - 0.001 - 1 / n and g[name] in values


def test_weight_totals_without_fraud_is_empty(spark):
    df = spark.createDataFrame([(1, 0), (2, 0), (3, None)], "txn_id long, Class int")
    assert sampling.balanced_weight_totals(df).count() == 0
    both = spark.createDataFrame([(1, 0), (2, 0), (3, 1)], "txn_id long, Class int")
    assert {r["Class"]: r["total_weight"] for r in sampling.balanced_weight_totals(both).collect()} == {0: 2.0, 1: 3.0}


def test_fingerprint_equality_follows_grouping(spark):
    from txnguard.operators.dedupe import repeated_ids

    # Made-up rows: NaN equal to NaN, -0.0 equal to 0.0, and nulls in different columns kept apart.
    rows = [(1, float("nan"), None), (1, float("nan"), None), (2, -0.0, 1.0), (2, 0.0, 1.0),
            (3, 1.0, None), (3, None, 1.0), (4, 5.0, 5.0)]
    df = spark.createDataFrame(rows, "txn_id long, a double, b double")
    got = {r["txn_id"]: (r["n_rows"], r["n_distinct"], r["conflicting"]) for r in repeated_ids(df).collect()}
    assert got == {1: (2, 1, False), 2: (2, 1, False), 3: (2, 2, True)}
