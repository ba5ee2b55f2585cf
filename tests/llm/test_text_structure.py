"""Fill-in-the-middle texts and periodic runs against brute force, on small texts made up here."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from txnguard.llm import fill_middle, jobs, periodic_runs

TEXTS = [None, "", " \t\n", "a", "é", "😀", "a😀é漢字 b", "<P> marks <S> inside", "<M", "S>x<", "\0 null\0", "word " * 30, "漢字かな交じり文" * 50, "a b a b a b a b a b c", "x" * 5000]


@pytest.fixture(scope="module")
def docs(spark):
    draw = random.Random(8)
    texts = TEXTS + ["".join(draw.choices("ab é漢😀\n<>PSM", k=draw.randint(0, 90))) for _ in range(400)]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)] + [(None, "no id at all", "x", 1), (3, "the same id", "x", 1), (3, "the same id", "x", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, form string, n int").repartition(3)


def _rearranged(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    a, b = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(text), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(text), "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return len(text), "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_rearranged_texts_match_slicing(docs):
    moved = fill_middle.rearrange(docs)
    got = sorted((repr(tuple(r)) for r in moved.collect()))
    assert got == sorted(repr((r.doc_id, *_rearranged(r.doc_id, r.text))) for r in docs.collect())
    back = moved.select("doc_id", fill_middle.restore(moved.output, moved.form).alias("text")).collect()
    assert sorted(repr(tuple(r)) for r in back) == sorted(repr((r.doc_id, r.text or "")) for r in docs.collect())


def test_cuts_do_not_depend_on_where_a_batch_begins():
    import pyarrow as pa

    texts = pa.array(["skipped é", *[t for t in TEXTS if t is not None], "漢" * 9])
    a, b = np.arange(len(texts)) * 7, np.arange(len(texts)) * 3
    whole = fill_middle.cut_points(texts, a, b)
    for i in range(len(texts)):
        one = fill_middle.cut_points(texts.slice(i, 1), a[i : i + 1], b[i : i + 1])
        assert all(one[k][0] == whole[k][i] for k in whole)


def _runs(words):
    """All maximal runs by looking at every period and start."""
    found = {}
    for p in range(1, len(words) // 4 + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            if j + p - i >= max(6, 4 * p):
                found.setdefault((i, j + p - i), p)
            i = j + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def _repeating_texts():
    draw = random.Random(2)
    texts = []
    for _ in range(300):
        words = []
        while len(words) < draw.randint(0, 60):
            unit = draw.choices("abc", k=draw.randint(1, 5))
            words += unit * draw.choice([1, 1, 2, 4, 7])
        texts.append(" ".join(words))
    return texts + ["a " * 2000 + "b", " ".join("abcdefg" * 40), "", "one"]


@pytest.mark.parametrize("group_words", [10**6, 100])
def test_runs_match_brute_force(monkeypatch, group_words):
    monkeypatch.setattr(periodic_runs, "GROUP_WORDS", group_words)
    texts = _repeating_texts()
    for text, (n, runs, collapsed) in zip(texts, periodic_runs.collapse([t.encode() for t in texts])):
        words = text.split()
        want = _runs(words)
        assert n == len(words) and [tuple(r) for r in runs.tolist()] == want
        assert collapsed.decode() == " ".join(w for i, w in enumerate(words) if not any(s + p <= i < s + size for s, size, p in want))


def test_reported_runs(spark):
    texts = [None, "", "a b " * 5 + "c c c c c c c c c c", "é x " * 4, "plain text here"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, runs int")
    got = {r.doc_id: r for r in jobs.report_runs(docs).collect()}
    empty = hashlib.sha256(b"").hexdigest()
    for i in (0, 1, 4):
        assert (got[i].n_runs, got[i].start, got[i].length, got[i].period, got[i].exponent_milli, got[i].runs_sha256) == (0, None, None, None, None, empty)
    assert tuple(got[2])[1:6] == (2, 0, 10, 2, 5000) and tuple(got[3])[1:6] == (1, 0, 8, 2, 4000)
    assert got[2].runs_sha256 == hashlib.sha256(b"0,10,2\n10,10,1\n").hexdigest()
    assert got[2].collapsed_sha256 == hashlib.sha256(b"a b c").hexdigest()
    assert got[4].collapsed_sha256 == hashlib.sha256("plain text here".encode()).hexdigest()
    assert jobs.report_runs(docs.limit(0)).count() == 0


def test_slices_hold_every_text():
    import pyarrow as pa

    texts = pa.array(["x" * n for n in (5, 0, 50, 3, 3, 3, 0, 200, 1)])
    for part in (texts, texts.slice(2), texts.slice(0, 0)):
        assert [t for s in periodic_runs.slices(part, 10) for t in s.to_pylist()] == part.to_pylist()
