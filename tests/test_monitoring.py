"""Drift, correlations and hourly quality against brute force, on the tables and on small rows made up here."""

from __future__ import annotations

import random
from bisect import bisect_right
from collections import defaultdict
from datetime import timezone

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.conftest import data_dir, duck
from tests.test_messages import as_int, brute_force
from tests.test_streams import recorded
from txnguard.layout import FEATURES
from txnguard.operators import correlations, drift
from txnguard.plans import profiling, streams


def brute_distance(a: list[float], b: list[float]) -> float | None:
    if not (a and b):
        return None
    a, b = sorted(a), sorted(b)
    return max(abs(bisect_right(a, x) / len(a) - bisect_right(b, x) / len(b)) for x in {*a, *b})


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_drift_matches_brute_force(spark, dataset):
    base = data_dir(dataset)
    table = pq.read_table(f"{base}/card_txns.parquet").to_pydict()
    topic = [obj for reason, obj in map(brute_force, pq.read_table(f"{base}/txn_messages.parquet")["value"].to_pylist()) if reason is None]
    got = {r["feature"]: r for r in profiling.feature_drift(spark, base).collect()}
    assert list(sorted(got)) == sorted(FEATURES)
    for f in FEATURES:
        a = [x for x in table[f] if x is not None and np.isfinite(x)]
        b = [float(obj[f]) for obj in topic]
        assert (got[f]["n_table"], got[f]["n_topic"]) == (len(a), len(b))
        assert got[f]["distance"] == pytest.approx(brute_distance(a, b), abs=1e-12)


def test_drift_with_ties_over_many_ranges(spark):
    draw = random.Random(1)
    schema = "x double, y double, none double"
    left = [(draw.choice([0.0, -0.0, 1.5, draw.random()]), draw.gauss(0, 1), None) for _ in range(3000)] + [(None, float("nan"), float("inf"))]
    right = [(draw.choice([0.0, 1.5, 2.0]), draw.gauss(0.5, 1), 1.0) for _ in range(2000)]
    a, b = spark.createDataFrame(left, schema).repartition(7), spark.createDataFrame(right, schema).repartition(3)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {r["feature"]: r["distance"] for r in drift.distances(a, b, ["x", "y", "none"]).collect()}
        back = {r["feature"]: r["distance"] for r in drift.distances(b, a, ["x", "y", "none"]).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert got["none"] is None and back["none"] is None
    for i, name in enumerate(("x", "y")):
        want = brute_distance([r[i] for r in left[:-1]], [r[i] for r in right])
        assert got[name] == pytest.approx(want, abs=1e-12) == back[name]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_correlations_match_sql(spark, dataset):
    base = data_dir(dataset)
    want = {(a, b): c for a, b, c in duck(base).execute(profiling.FEATURE_CORRELATIONS_SQL).fetchall()}
    got = {(r["column_a"], r["column_b"]): r["correlation"] for r in profiling.feature_correlations(spark, base).collect()}
    assert len(got) == 465 and set(got) == set(want)
    for pair, c in want.items():
        assert got[pair] == (None if c is None else pytest.approx(c, abs=1e-9))


def test_correlations_ignore_constants_and_partitions(spark, monkeypatch):
    draw = np.random.default_rng(3)
    x = draw.normal(size=(5000, 3))
    x[:, 1] += x[:, 0]
    rows = np.column_stack([x, np.full(5000, 0.1)])

    def found(values, partitions):
        df = spark.createDataFrame(values.tolist(), "a double, b double, c double, k double").repartition(partitions)
        return [r["correlation"] for r in correlations.correlations(df, ["a", "b", "c", "k"]).orderBy("column_a", "column_b").collect()]

    plain = found(rows, 1)
    assert plain[2] is None and plain[0] == pytest.approx(np.corrcoef(x[:, 0], x[:, 1])[0, 1], abs=1e-12)
    monkeypatch.setattr(correlations, "FAN_IN", 3)
    moved = found(rows + [1e9, -1e8, 0, 5], 8)
    assert moved == [None if c is None else pytest.approx(c, abs=1e-6) for c in plain]
    assert found(rows[:1], 2) == [None] * 6 and found(rows[:0], 1) == [None] * 6


def brute_hours(base):
    coefs = defaultdict(float, {r["term"]: r["coef"] for r in pq.read_table(f"{base}/scorer_coefs.parquet").to_pylist() if r["model_id"] == "linear_a"})
    hours = defaultdict(lambda: [0, 0, 0, 0])
    for r in pq.read_table(f"{base}/txn_messages.parquet").to_pylist():
        reason, obj = brute_force(r["value"])
        label = None if reason else as_int(obj.get("Class"), 32)
        if label in (0, 1):
            alert = coefs["intercept"] + sum(coefs[f] * float(obj[f]) for f in FEATURES) > 0
            hour = r["timestamp"].astimezone(timezone.utc).replace(minute=0, second=0, microsecond=0, tzinfo=None)
            hours[hour] = [n + m for n, m in zip(hours[hour], (1, label, alert, alert and label))]
    return hours


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_hourly_quality_matches_brute_force(spark, dataset):
    base = data_dir(dataset)
    want = brute_hours(base)
    got = {r["hour"]: r for r in streams.stream_quality_by_hour(spark, base).collect()}
    assert {h: [r["n_records"], r["n_frauds"], r["n_alerts"], r["n_caught"]] for h, r in got.items()} == want
    for r in got.values():
        assert r["fraud_precision"] == (r["n_caught"] / r["n_alerts"] if r["n_alerts"] else None)
        assert r["fraud_recall"] == (r["n_caught"] / r["n_frauds"] if r["n_frauds"] else None)


def test_hourly_quality_survives_small_batches_and_a_restart(spark, tmp_path):
    from txnguard.sources import topic
    from txnguard.streaming import batches, hourly

    base = data_dir("sf0.01")
    folder, out = recorded(spark, base, tmp_path, 400), f"{tmp_path}/out"
    coefs = streams._coefs(spark, base)
    source = topic.read_recorded_stream(spark, f"{folder}/txn_messages.parquet", 1)
    batches.run_batches(hourly.hourly_stream(source, out, coefs), f"{tmp_path}/checkpoint", 1)
    part = hourly.latest_hours(spark.read.parquet(f"{out}/hours")).groupBy().sum("n_records").first()[0]
    batches.run_to_end(hourly.hourly_stream(source, out, coefs), f"{tmp_path}/checkpoint")
    got = {r["hour"]: [r["n_records"], r["n_frauds"], r["n_alerts"], r["n_caught"]] for r in hourly.latest_hours(spark.read.parquet(f"{out}/hours")).collect()}
    want = brute_hours(base)
    assert got == want and 0 < part < sum(v[0] for v in want.values())
