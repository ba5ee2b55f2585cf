"""Topic record validation and de-duplication against a plain-Python brute force."""

from __future__ import annotations

import json
import math
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from txnguard.layout import FEATURES, TOPIC_RECORD_SCHEMA
from txnguard.operators import messages
from txnguard.plans import messages as message_jobs


def brute_force(value: bytes | None):
    """(reason, decoded payload) by the rules, with Python's json module (which reads NaN literals)."""
    if value is None:
        return "null_value", None
    try:
        obj = json.loads(value.decode("utf-8"))
    except (ValueError, UnicodeDecodeError):
        return "not_json", None
    if not isinstance(obj, dict):
        return "not_object", None
    if any(obj.get(f) is None for f in FEATURES):
        return "missing_field", None
    if any(isinstance(obj[f], bool) or not isinstance(obj[f], (int, float)) for f in FEATURES):
        return "bad_type", None
    if any(not math.isfinite(obj[f]) for f in FEATURES):
        return "not_finite", None
    return None, obj


def as_int(x, bits):
    ok = isinstance(x, int) and not isinstance(x, bool) and -(2 ** (bits - 1)) <= x < 2 ** (bits - 1)
    return x if ok else None


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def topic(request):
    base = data_dir(request.param)
    return base, pq.read_table(f"{base}/txn_messages.parquet").to_pylist()


def test_every_record_is_classified_and_decoded_like_brute_force(spark, topic):
    base, records = topic
    got = {(r["partition"], r["offset"]): r for r in
           message_jobs.messages.validate_records(spark.read.parquet(f"{base}/txn_messages.parquet")).collect()}
    assert len(got) == len(records)
    for rec in records:
        row = got[(rec["partition"], rec["offset"])]
        reason, obj = brute_force(rec["value"])
        assert row["reason"] == reason, rec["value"]
        if obj is None:
            continue
        for f in FEATURES:
            assert row[f] == float(obj[f])
        assert row["Class"] == as_int(obj.get("Class"), 32)
        assert row["txn_id"] == as_int(obj.get("txn_id"), 64)
        assert row["key"] == (rec["key"].decode("utf-8") if rec["key"] is not None else None)


def test_accepted_and_rejected_partition_the_records(spark, topic):
    base, records = topic
    decoded = message_jobs.decode_messages(spark, base).select("partition", "offset").collect()
    rejected = message_jobs.reject_invalid_messages(spark, base).collect()
    keys = {(r["partition"], r["offset"]) for r in decoded} | {(r["partition"], r["offset"]) for r in rejected}
    assert len(decoded) + len(rejected) == len(records) == len(keys)
    for r in rejected:
        rec = next(x for x in records if (x["partition"], x["offset"]) == (r["partition"], r["offset"]))
        assert r["raw_text"] == (rec["value"].decode("utf-8") if rec["value"] is not None else None)


def test_reason_counts(spark, topic):
    base, records = topic
    want = defaultdict(int)
    for rec in records:
        want[brute_force(rec["value"])[0] or "accepted"] += 1
    got = {r["outcome"]: r["n_records"] for r in message_jobs.message_reject_reasons(spark, base).collect()}
    assert got == dict(want)


def test_dedupe_keeps_first_copy_and_counts_group(spark, topic):
    base, records = topic
    groups = defaultdict(list)
    for rec in sorted(records, key=lambda r: (r["partition"], r["offset"])):
        reason, obj = brute_force(rec["value"])
        if reason is None:
            tid = as_int(obj.get("txn_id"), 64)
            groups[("id", tid) if tid is not None else ("raw", rec["value"])].append(rec)
    want = sorted((g[0]["partition"], g[0]["offset"], len(g)) for g in groups.values())
    got = sorted((r["partition"], r["offset"], r["n_copies"])
                 for r in message_jobs.dedupe_redelivered_messages(spark, base).collect())
    assert got == want


# Payloads below are made up for the test.
SMALL_CASES = [
    ('{"a":1.5,"y":1}', None, 1.5, 1),
    ('{"a":2}', None, 2.0, None),
    ('{"a":1,"y":0,"z":3}', None, 1.0, 0),
    ('{"a":1,"y":1.0}', None, 1.0, None),
    ('{"a":"1.5","y":0}', "bad_type", None, None),
    ('{"A":1,"y":0}', "missing_field", None, None),
    ('{"a":null,"y":0}', "missing_field", None, None),
    ('{"a":NaN,"y":0}', "not_finite", None, None),
    ('{"a":-Infinity}', "not_finite", None, None),
    ('{"a":true}', "bad_type", None, None),
    ('{"a":{"b":1}}', "bad_type", None, None),
    ("oops", "not_json", None, None),
    ('{"a":1,', "not_json", None, None),
    ('{"a":1},{}]', "not_json", None, None),
    ('{"a":1},{}] junk', "not_json", None, None),
    ('{"a":1,"y":0},{}]', "not_json", None, None),
    ('{"a":"1"},{}] junk', "not_json", None, None),
    ('{"a":1,"y":0,"m":"],{}]"}', None, 1.0, 0),
    ('{"a":1,"m":[{}, [2]]}', None, 1.0, None),
    ("[1,2],{}]", "not_json", None, None),
    ("[1,2]", "not_object", None, None),
    ("3", "not_object", None, None),
    ("", "not_json", None, None),
    (None, "null_value", None, None),
    ('{\n  "a": 7,\n  "y": 1\n}', None, 7.0, 1),
]


def test_small_payloads(spark):
    rows = [(i, 0, None, s.encode() if s is not None else None, None) for i, (s, *_) in enumerate(SMALL_CASES)]
    df = spark.createDataFrame(rows, "offset int, partition int, key binary, value binary, timestamp timestamp")
    out = messages.validate_records(df, ["a"]).collect()
    got = {r["offset"]: (r["reason"], r["a"], r["Class"]) for r in out}
    for i, (_, reason, a, y) in enumerate(SMALL_CASES):
        g_reason, g_a, g_y = got[i]
        assert g_reason == reason, SMALL_CASES[i]
        if reason is None:
            assert g_a == a
    assert TOPIC_RECORD_SCHEMA.fieldNames()[:2] == ["key", "value"]
    assert messages.DECODED_COLUMNS[0] == "partition"


def test_published_messages_round_trip(spark):
    base = data_dir("odd")
    rows = pq.read_table(f"{base}/card_txns.parquet").to_pylist()
    out = message_jobs.publish_transaction_messages(spark, base).collect()
    assert len(out) == len(rows)
    want = sorted(
        tuple(sorted((k, v) for k, v in r.items() if v is not None and not (isinstance(v, float) and not math.isfinite(v))))
        for r in rows
    )
    got = sorted(tuple(sorted(json.loads(r["value"]).items())) for r in out)
    assert got == want


def test_published_export_lines_decode_back(spark, tmp_path):
    from txnguard.plans import exports as export_jobs
    from txnguard.sources.csv_exports import write_export_files

    base = data_dir("odd")
    typed, _ = export_jobs.exports.strict_cast(spark.read.parquet(f"{base}/txn_csv_lines.parquet"))
    want = {(r["file_name"], r["line_no"]): {k: v for k, v in r.asDict().items()
                                             if k not in ("file_name", "line_no") and v is not None
                                             and not (isinstance(v, float) and math.isnan(v))}
            for r in typed.collect()}
    write_export_files(spark.read.parquet(f"{base}/txn_csv_lines.parquet"), f"{tmp_path}/exports")
    got = {(r["file_name"], r["line_no"]): json.loads(r["value"])
           for r in export_jobs.publish_export_lines(spark, str(tmp_path)).collect()}
    assert got == want


@pytest.mark.parametrize("partitions", [1, 5, 23])
def test_lateness_matches_running_max(spark, topic, partitions):
    from txnguard.operators.lateness import record_lags

    base, records = topic
    want = {}
    best: dict[int, object] = {}
    for rec in sorted(records, key=lambda r: (r["partition"], r["offset"])):
        prev = best.get(rec["partition"])
        lag = None if prev is None else (prev - rec["timestamp"]).total_seconds()
        want[(rec["partition"], rec["offset"])] = lag
        best[rec["partition"]] = rec["timestamp"] if prev is None else max(prev, rec["timestamp"])
    got = {(r["partition"], r["offset"]): r["lag_seconds"]
           for r in record_lags(spark.read.parquet(f"{base}/txn_messages.parquet"), partitions).collect()}
    assert got.keys() == want.keys()
    for k, lag in want.items():
        assert (got[k] is None) == (lag is None)
        if lag is not None:
            assert got[k] == pytest.approx(lag, abs=1e-6)
    profile = {r["partition"]: r for r in message_jobs.late_message_profile(spark, base).collect()}
    for p, r in profile.items():
        lags = [v for (q, _), v in want.items() if q == p]
        assert r["n_records"] == len(lags)
        assert r["n_late"] == sum(1 for v in lags if v is not None and v > 30)


def test_decoding_without_partial_parse_results(spark):
    base = data_dir("odd")
    records = pq.read_table(f"{base}/txn_messages.parquet").to_pylist()
    key = "spark.sql.json.enablePartialResults"
    old = spark.conf.get(key, None)
    spark.conf.set(key, "false")
    try:
        got = {(r["partition"], r["offset"]): r for r in
               messages.validate_records(spark.read.parquet(f"{base}/txn_messages.parquet")).collect()}
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)
    for rec in records:
        row = got[(rec["partition"], rec["offset"])]
        reason, obj = brute_force(rec["value"])
        assert row["reason"] == reason
        if obj is not None:
            assert [row[f] for f in FEATURES] == [float(obj[f]) for f in FEATURES]
            assert row["Class"] == as_int(obj.get("Class"), 32)


def test_alert_rate_by_terminal(spark, topic):
    base, records = topic
    coefs = {r["term"]: r["coef"] for r in pq.read_table(f"{base}/scorer_coefs.parquet").to_pylist()
             if r["model_id"] == "linear_a"}
    want = defaultdict(lambda: [0, 0])
    for rec in records:
        reason, obj = brute_force(rec["value"])
        if reason is not None:
            continue
        m = coefs.get("intercept", 0.0) + sum(coefs[f] * float(obj[f]) for f in FEATURES if f in coefs)
        key = rec["key"].decode("utf-8") if rec["key"] is not None else None
        want[key][0] += 1
        want[key][1] += 1 if m > 0 else 0
    got = {r["key"]: [r["n_records"], r["n_alerts"]] for r in message_jobs.alert_rate_by_terminal(spark, base).collect()}
    assert got == dict(want)


def test_only_one_whole_json_object_is_accepted(spark):
    """Payloads made up to break the rule that a value is the UTF-8 text of one JSON object."""
    good = json.dumps({f: 1.5 for f in FEATURES})
    missing = '{"Time": 1}'
    payloads = [good, good + " junk", good + good, good + "," + good, good + "],[" + good, good.replace('"', "'"), good + "]", "", "[" + good + "]", "3",
                missing, missing + " junk", missing + "],[" + missing, '{"note": "a\tb"}', good.replace("1.5", "NaN", 1)]
    values = [p.encode() for p in payloads] + [good.replace("}", ', "memo": "').encode() + b'\xff"}', missing.replace("}", ', "memo": "').encode() + b'\xff"}']
    rows = [(None, v, "transactions", 0, i, None, 0) for i, v in enumerate(values)]
    got = messages.validate_records(spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA)).orderBy("offset").collect()
    for value, row in zip(values, got):
        assert row["reason"] == brute_force(value)[0], value


def test_large_amounts_keep_their_alerts(spark):
    from txnguard.functions import alerts

    rows = spark.createDataFrame([(1e30, 1e20), (5.0, 2.5)], "t double, a double")
    got = rows.select(alerts.amount_2dp("a"), alerts.alert_message("t", "a", F.lit(1), F.lit(0.75))).collect()
    assert got[0][0] is None and "Amount=1.0E20" in got[0][1] and "Amount=2.50" in got[1][1]


def test_lateness_does_not_depend_on_exchange_reuse(spark, topic):
    table = message_jobs.late_message_profile(spark, topic[0]).collect()
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        assert sorted(message_jobs.late_message_profile(spark, topic[0]).collect()) == sorted(table)
    finally:
        spark.conf.set("spark.sql.exchange.reuse", "true")
