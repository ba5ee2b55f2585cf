"""Removal of repeated passages against brute force, on small texts made up here."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from txnguard.llm import repeated_passages, transforms


def _texts():
    draw = random.Random(6)

    def word():
        return "".join(draw.choices("abcdé ", k=draw.randint(1, 40)))

    shared = [word() * 3 + " ".join(word() for _ in range(12)) for _ in range(6)]
    texts = ["".join(draw.choice([word(), word(), draw.choice(shared)]) for _ in range(draw.randint(0, 8))) for _ in range(150)]
    texts += [None, "", "x", "é" * 25, "é" * 25, "é" * 40, "a" * 300, "a" * 49, "a" * 50, "a" * 51, shared[0], shared[0], shared[0][:60], "\0" * 120, "\0" * 80]
    return texts


def _expected(rows):
    first: dict[bytes, int] = {}
    data = [((text or "").encode(), 2**63 if i is None else i) for i, text in rows]
    for text, i in data:
        for at in range(len(text) - 49):
            string = text[at : at + 50]
            first[string] = min(first.get(string, i), i)
    out = []
    for (doc_id, _), (text, i) in zip(rows, data):
        gone = [False] * len(text)
        for at in range(len(text) - 49):
            if first[text[at : at + 50]] < i:
                gone[at : at + 50] = [True] * 50
        edges = np.flatnonzero(np.diff([0, *gone, 0])).reshape(-1, 2).tolist()
        out.append(repr((doc_id, len(text), edges, bytes(b for b, g in zip(text, gone) if not g))))
    return sorted(out)


@pytest.mark.parametrize("block,bucket,common", [(1 << 24, 1 << 23, 1000), (3000, 9000, 1000), (3000, 9000, 2)])
def test_removed_bytes_match_brute_force(spark, monkeypatch, block, bucket, common):
    monkeypatch.setattr(repeated_passages, "BUCKET_BYTES", bucket)
    ids = list(range(len(_texts())))
    random.Random(1).shuffle(ids)
    rows = [*zip(ids, _texts()), (None, _texts()[7]), (None, "no id " * 20), (5, "the same id twice " * 4), (5, "the same id twice " * 4)]
    docs = spark.createDataFrame([(*r, 0, "x") for r in rows], "doc_id long, text string, block int, data string").repartition(3)
    got = [repr((r.doc_id, r.n_bytes, [[s.start, s.end] for s in r.spans], bytes(r.kept))) for r in repeated_passages.remove_repeats(docs, block, common).collect()]
    assert sorted(got) == _expected(rows)


def test_owners_do_not_depend_on_the_transforms(monkeypatch):
    draw = np.random.default_rng(5)
    size = draw.integers(50, 85, 200)
    data, owner = draw.integers(0, 2, size.sum()).astype(np.uint8), draw.integers(0, 99, 200)
    data[2000:8000] = np.tile(data[:600], 10)
    whole = repeated_passages.first_owners(data, size, owner)
    monkeypatch.setattr(transforms, "MOST_BYTES", 700)
    assert (repeated_passages.first_owners(data, size, owner) == whole).all() and len(np.unique(whole)) > 20


def test_only_strings_that_may_repeat_are_sorted(monkeypatch):
    draw = np.random.default_rng(2)
    phrases = draw.integers(97, 123, (40, 30), np.uint8)
    texts = [np.concatenate([draw.integers(97, 123, 60, np.uint8), phrase, draw.integers(97, 123, 60, np.uint8)]) for phrase in phrases for _ in range(20)]
    texts[7] = texts[3]
    texts[9] = np.append(texts[3][:100], texts[9])
    data = np.concatenate(texts)
    columns = {"block": [0], "n_bytes": [len(data)], "data": [repeated_passages._packed(data.tobytes())], "doc_id": [list(range(len(texts)))], "end": [np.cumsum([len(t) for t in texts])]}
    block = pa.table(columns)
    listed = pa.Table.from_batches(repeated_passages._list_anchors(iter(block.to_batches()), 1))
    selected = repeated_passages._select(block, repeated_passages._find_repeated(listed, 1000), 1)
    sizes, whole = [], repeated_passages.first_owners
    monkeypatch.setattr(repeated_passages, "first_owners", lambda data, size, owner: sizes.append(len(data)) or whole(data, size, owner))
    answers = repeated_passages._resolve(selected.slice(1))
    assert 0 < sum(sizes) < sum(selected["n_bytes"].to_pylist()) / 10
    answers = pa.concat_tables([selected.slice(0, 1).select(["block", "bucket", "which", "first", "count"]), answers], promote_options="default")
    spans = repeated_passages._remove(block, answers)["spans"].to_pylist()
    assert {i: [(s["start"], s["end"]) for s in found] for i, found in enumerate(spans) if found} == {7: [(0, 150)], 9: [(0, 100)]}


def test_no_documents(spark):
    assert repeated_passages.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_merged_transforms_equal_one_sort():
    draw = np.random.default_rng(4)
    size = draw.integers(50, 80, 90)
    data = draw.integers(97, 100, size.sum()).astype(np.uint8)
    data[: size[:3].sum()] = 97
    strings = np.split(data, np.cumsum(size)[:-1])
    columns, suffixes = [], []
    for source, part in enumerate((range(0, 40), range(40, 41), range(41, 90))):
        letter, further = transforms.circles(np.concatenate([strings[i] for i in part]), size[list(part)])
        order = transforms.suffix_order(letter, further, 50)
        places = [(i, at) for i in part for at in range(size[i])]
        for i, at in (places[j] for j in order):
            columns.append((at or size[i], size[i] - at if at else 0, source))
            suffixes += [bytes(strings[i][at : at + 50])] if at + 50 <= size[i] else []
        columns[-len(order) :] = [(x, *c) for x, c in zip(letter[order].tolist(), columns[-len(order) :])]
    letters, before, after, source = (np.array(c) for c in zip(*columns))
    place, group = transforms.merge(letters.astype(np.uint64), before, after, source, 50)
    merged = [b""] * len(place)
    for suffix, at in zip(suffixes, place):
        merged[at] = suffix
    assert merged == sorted(suffixes)
    assert (np.diff(group) == [a != b for a, b in zip(merged, merged[1:])]).all()
