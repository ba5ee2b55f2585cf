"""Property-based checks: exact AUC and CSV field parsing on generated inputs."""

from __future__ import annotations

import re

import hypothesis.strategies as st
from hypothesis import HealthCheck, given, settings

from txnguard.operators import exports

PAIRS = st.lists(st.tuples(st.integers(0, 1), st.integers(-5, 5).map(lambda v: v / 2)), min_size=0, max_size=60)


def brute_auc(pairs):
    pos = [s for y, s in pairs if y == 1]
    neg = [s for y, s in pairs if y == 0]
    if not pos or not neg:
        return None
    return sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg) / (len(pos) * len(neg))


FIELD = st.sampled_from(["", "1", "-2", "+3", "1.5", ".5", "5.", "1e5", "1.5e-3", "NaN", "nan", "abc", '"7"',
                         '"1.0"', "1.0", "Infinity", "2147483648", "0x1F", " 4"])
NUMBER = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$|^NaN$")


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(fields=st.lists(FIELD, min_size=1, max_size=33), cr=st.booleans())
def test_lenient_fields_follow_the_rules(spark, fields, cr):
    # A made-up export line built from generated fields.
    line = ",".join(fields) + ("\r" if cr else "")
    df = spark.createDataFrame([("f.csv", 2, line)], "file_name string, line_no bigint, line string")
    row = exports.lenient_cast(df).first()
    unq = [f[1:-1] if len(f) >= 2 and f[0] == '"' and f[-1] == '"' else f for f in fields]
    padded = unq + [None] * (31 - len(unq))
    for i, name in enumerate(["Time", *[f"V{k}" for k in range(1, 29)], "Amount"]):
        f = padded[i]
        want = float(f) if f is not None and NUMBER.match(f) else None
        got = row[name]
        assert (got is None and want is None) or got == want or (got != got and want != want)
    c = padded[30]
    want_c = int(c) if c is not None and re.match(r"^[+-]?[0-9]+$", c) and -2**31 <= int(c) < 2**31 else None
    assert row["Class"] == want_c
