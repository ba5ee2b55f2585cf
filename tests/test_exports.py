"""CSV export typing, ingestion, inference and scoring against a plain-Python brute force."""

from __future__ import annotations

import math
import re
import tempfile

import pyarrow.parquet as pq
import pytest

from tests.conftest import data_dir, norm
from txnguard.layout import FEATURES, RECORD_FIELDS
from txnguard.operators import exports
from txnguard.plans import exports as export_jobs
from txnguard.sources.csv_exports import read_export_files, write_export_files

NUMBER = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$|^NaN$")
INTEGER = re.compile(r"^[+-]?[0-9]+$")


def split(line: str) -> list[str]:
    line = line[:-1] if line.endswith("\r") else line
    return [f[1:-1] if len(f) >= 2 and f[0] == '"' and f[-1] == '"' else f for f in line.split(",")]


def number(f):
    return float(f) if f is not None and NUMBER.match(f) else None


def integer(f):
    if f is None or not INTEGER.match(f):
        return None
    v = int(f)
    return v if -(2 ** 31) <= v < 2 ** 31 else None


def typed(fields):
    padded = fields + [None] * (len(RECORD_FIELDS) - len(fields))
    return [number(f) for f in padded[: len(FEATURES)]] + [integer(padded[len(FEATURES)])]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def lines(request):
    base = data_dir(request.param)
    rows = pq.read_table(f"{base}/txn_csv_lines.parquet").to_pylist()
    return base, sorted(rows, key=lambda r: (r["file_name"], r["line_no"]))


@pytest.fixture(scope="module")
def files(spark, lines, tmp_path_factory):
    """A folder with the exports as CSV files, in parts of 100 lines."""
    folder = str(tmp_path_factory.mktemp("exports"))
    write_export_files(spark.read.parquet(f"{lines[0]}/txn_csv_lines.parquet"), folder + "/exports", 100)
    return folder


def header(fields):
    return fields == list(RECORD_FIELDS)


def key_rows(df):
    return {(r[0], r[1]): tuple(norm(x) for x in r[2:]) for r in df.collect()}


def test_lenient(spark, lines, files):
    base, rows = lines
    want = {(r["file_name"], r["line_no"]): tuple(norm(x) for x in typed(split(r["line"])))
            for r in rows if not header(split(r["line"]))}
    assert key_rows(export_jobs.cast_export_fields_lenient(spark, files)) == want


def strict_ok(fields):
    if len(fields) != len(RECORD_FIELDS):
        return False
    feats_ok = all(f != "" and NUMBER.match(f) for f in fields[: len(FEATURES)])
    return feats_ok and integer(fields[-1]) is not None


def test_strict_and_refused(spark, lines):
    base, rows = lines
    data = [r for r in rows if not header(split(r["line"]))]
    want = {(r["file_name"], r["line_no"]): tuple(norm(x) for x in typed(split(r["line"])))
            for r in data if strict_ok(split(r["line"]))}
    typed_df, refused = exports.strict_cast(spark.read.parquet(f"{base}/txn_csv_lines.parquet"))
    assert key_rows(typed_df) == want
    refused_keys = {(r["file_name"], r["line_no"]) for r in refused.collect()}
    assert refused_keys == {(r["file_name"], r["line_no"]) for r in data} - set(want)


def test_ingest(spark, lines):
    base, rows = lines
    want, quarantined, headers = {}, 0, 0
    for r in rows:
        f = split(r["line"])
        if header(f):
            headers += 1
        elif len(f) == len(RECORD_FIELDS) and all(x == "" or NUMBER.match(x) for x in f):
            want[(r["file_name"], r["line_no"])] = tuple(norm(x) for x in typed([x if x != "" else None for x in f]))
        else:
            quarantined += 1
    table, quarantine, counts = exports.ingest(spark.read.parquet(f"{base}/txn_csv_lines.parquet"))
    assert key_rows(table) == want
    assert quarantine.count() == quarantined
    assert {r["outcome"]: r["n_lines"] for r in counts.collect()} == {
        k: v for k, v in {"accepted": len(want), "header": headers, "quarantined": quarantined}.items() if v}


def rank(f):
    if f is None or f == "":
        return None
    if INTEGER.match(f):
        v = int(f)
        return 1 if -(2 ** 31) <= v < 2 ** 31 else 2 if -(2 ** 63) <= v < 2 ** 63 else 3
    if NUMBER.match(f) or re.match(r"^[+-]?Infinity$", f):
        return 3
    return 4


def test_infer_schema(spark, lines, files):
    base, rows = lines
    names = split(min((r for r in rows if r["line_no"] == 1), key=lambda r: r["file_name"])["line"])
    ranks = [None] * len(RECORD_FIELDS)
    for r in rows:
        if r["line_no"] == 1:
            continue
        for i, f in enumerate(split(r["line"])[: len(RECORD_FIELDS)]):
            k = rank(f)
            if k is not None and (ranks[i] is None or k > ranks[i]):
                ranks[i] = k
    kinds = {1: "int", 2: "bigint", 3: "double", 4: "string", None: "string"}
    want = [(i + 1, names[i], kinds[ranks[i]]) for i in range(min(len(names), len(RECORD_FIELDS)))]
    got = sorted(tuple(r) for r in export_jobs.infer_export_schema(spark, files).collect())
    assert got == want


def test_score_csv_exports(spark, lines, files):
    base, rows = lines
    coefs = {r["term"]: r["coef"] for r in pq.read_table(f"{base}/scorer_coefs.parquet").to_pylist()
             if r["model_id"] == "linear_a"}
    want = {}
    for r in rows:
        f = split(r["line"])
        if header(f) or len(f) != len(RECORD_FIELDS):
            continue
        x = [number(v) if v != "" else None for v in f[: len(FEATURES)]]
        if any(v is None or not math.isfinite(v) for v in x):
            continue
        m = coefs.get("intercept", 0.0)
        for name, v in zip(FEATURES, x):
            if coefs.get(name):
                m += coefs[name] * v
        want[(r["file_name"], r["line_no"])] = (1 if m > 0 else 0, norm(1 / (1 + math.exp(-abs(m)))))
    assert key_rows(export_jobs.score_csv_exports(spark, files, coefs_dir=base)) == want


def test_files_round_trip(spark, lines):
    base, rows = lines
    out = tempfile.mkdtemp(prefix="exports-") + "/files"
    write_export_files(spark.read.parquet(f"{base}/txn_csv_lines.parquet"), out)
    back = {(r["file_name"], r["line_no"]): r["line"] for r in read_export_files(spark, out).collect()}
    assert back == {(r["file_name"], r["line_no"]): r["line"] for r in rows}


def test_csv_table_read_and_cast(spark, tmp_path):
    from txnguard.operators.exports import cast_fields
    from txnguard.sources.csv_exports import read_csv_table

    # A made-up two-row export with a label written 1.0 and an empty amount.
    path = tmp_path / "t.csv"
    path.write_text('"Time","V1","Amount","Class"\n10,0.5,1.25,"0"\n1e+05,-2,,1.0\n')
    text = read_csv_table(spark, str(path))
    lenient = cast_fields(text, strict=False).collect()
    assert [tuple(r) for r in lenient] == [(10.0, 0.5, 1.25, 0), (100000.0, -2.0, None, None)]
    with pytest.raises(Exception):
        cast_fields(text, strict=True).collect()
    inferred = read_csv_table(spark, str(path), infer=True)
    assert dict(inferred.dtypes)["V1"] == "double"


def test_line_numbers_exact_across_many_splits(spark, tmp_path):
    # Made-up file of numbered lines, some blank and some ending in a carriage return.
    lines = [f"{i},{'x' * (i % 37)}" + ("\r" if i % 5 == 0 else "") if i % 11 else "" for i in range(1, 3001)]
    (tmp_path / "big.csv").write_text("\n".join(lines) + "\n")
    (tmp_path / "small.csv").write_text("a\nb\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = {(r["file_name"], r["line_no"]): r["line"] for r in read_export_files(spark, str(tmp_path)).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    want = {("big.csv", i + 1): line for i, line in enumerate(lines)}
    want.update({("small.csv", 1): "a", ("small.csv", 2): "b"})
    assert got == want
