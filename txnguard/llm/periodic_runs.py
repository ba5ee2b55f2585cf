"""Stretches of a text that repeat the same words over and over, and the text without the repeats.

A run is a stretch of words that equals itself shifted by its period and can't be made longer. Runs end in a square
(two equal halves) whose next words differ. These squares are found in a suffix array of the words with its common
prefixes: suffixes that share exactly their first d words form an interval, split into children by the next word,
and a square of half length d begins at i if i + d lies in the same interval but in another child. Testing the
suffixes of all children but the largest, on both sides, finds every square. Each is then moved left while the words
agree, which gives its run. Everything works on arrays, for many texts at once; no tree is built.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

#: A run has at least so many periods and words.
LEAST_PERIODS, LEAST_WORDS = 4, 6
#: Words whose suffixes are sorted together, but for a text that has more.
GROUP_WORDS = 1_000_000
#: Bytes of text whose words are in memory at once, but for a longer text.
SLICE_BYTES = 4 << 20


def may_repeat(words: np.ndarray, text: np.ndarray, n_texts: int) -> np.ndarray:
    """Which texts have four words in a row twice, as all texts with a run do. A few others may be named."""
    mixed = words.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    n = max(0, len(words) - 3)
    hashed = np.zeros(n, np.uint64)
    for i in range(4):
        hashed = (hashed ^ mixed[i : i + n]) * np.uint64(0xD6E8FEB86659FD93)
        hashed ^= hashed >> np.uint64(29)
    keys = (text[:n].astype(np.uint64) << np.uint64(40)) | (hashed >> np.uint64(24))
    keys = np.sort(keys[text[:n] == text[3 : 3 + n]])
    found = np.zeros(n_texts, bool)
    found[(keys[1:][keys[1:] == keys[:-1]] >> np.uint64(40)).astype(np.int64)] = True
    return found


def suffix_array(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(order, place, common) of the suffixes of ``words``, whose last word is unlike all others.

    ``place`` is the inverse of ``order``; ``common[r]`` counts the words that suffix r shares with the one before.
    """
    n, ranks, step = len(words), [np.unique(words, return_inverse=True)[1]], 1
    while ranks[-1].max() < n - 1:
        last = ranks[-1]
        key = last * (n + 1)
        key[: n - step] += last[step:] + 1
        order = np.argsort(key, kind="stable")
        ordered, rank = key[order], np.empty(n, np.int64)
        rank[order] = np.cumsum(np.diff(ordered, prepend=ordered[:1]) != 0)
        ranks.append(rank)
        step *= 2
    order = np.argsort(ranks[-1])
    common, a, b = np.zeros(n, np.int64), order[:-1], order[1:]
    for level in range(len(ranks) - 1, -1, -1):
        at_a, at_b = np.minimum(a + common[1:], n - 1), np.minimum(b + common[1:], n - 1)
        common[1:] += np.where(ranks[level][at_a] == ranks[level][at_b], 1 << level, 0)
    return order, ranks[-1], common


def _last_below(common: np.ndarray, strictly: bool) -> np.ndarray:
    """For each index with a value above 0, the last earlier one with a smaller (or equal) value."""
    at = np.maximum(np.arange(len(common)) - 1, 0)
    left = np.flatnonzero(common > 0)
    while len(left):
        now = common[at[left]]
        left = left[(now >= common[left]) if strictly else (now > common[left])]
        at[left] = at[at[left]]
    return at


def branching_squares(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(start, half) of all squares in ``words`` whose two halves are followed by different words."""
    order, place, common = suffix_array(words)
    n = len(order)
    common[0] = -1
    back = np.concatenate([[-1], common[:0:-1]])  # the same array from its end: index r there is n - r here
    low, child_low = _last_below(common, True), _last_below(common, False)
    high = n - np.concatenate([[0], _last_below(back, True)[:0:-1]])
    child_high = n - np.concatenate([[0], _last_below(back, False)[:0:-1]])
    inner = np.flatnonzero(common > 0)
    first = inner[child_low[inner] == low[inner]]
    # children as ranges of ranks: the one that begins at each boundary, and the first of each interval
    start, end = np.concatenate([inner, low[first]]), np.concatenate([child_high[inner], first])
    owner = np.concatenate([inner, first])
    size = end - start
    by_interval = np.lexsort((size, high[owner], low[owner]))
    start, size, owner, end = start[by_interval], size[by_interval], owner[by_interval], end[by_interval]
    largest = np.ones(len(owner), bool)
    largest[:-1] = (low[owner[1:]] != low[owner[:-1]]) | (high[owner[1:]] != high[owner[:-1]])
    start, size, owner, end = start[~largest], size[~largest], owner[~largest], end[~largest]
    child = np.repeat(np.arange(len(size)), size)
    suffix = order[start[child] + np.arange(len(child)) - np.repeat(np.cumsum(size) - size, size)]
    depth, starts, halves = common[owner][child], [], []
    for shift in (depth, -depth):
        other = suffix + shift
        inside = (other >= 0) & (other < n)
        rank = place[np.where(inside, other, 0)]
        inside &= (rank >= low[owner][child]) & (rank < high[owner][child]) & ((rank < start[child]) | (rank >= end[child]))
        starts.append(np.minimum(suffix, other)[inside])
        halves.append(depth[inside])
    return np.concatenate(starts), np.concatenate(halves)


def _first_equal(words: np.ndarray, start: int, half: int) -> int:
    """The least start to which the square can move left, one word after the other."""
    step = 64
    while start:
        low = max(0, start - step)
        differ = np.flatnonzero(words[low:start] != words[low + half : start + half])
        if len(differ):
            return low + int(differ[-1]) + 1
        start, step = low, step * 2
    return 0


def find_runs(words: np.ndarray) -> np.ndarray:
    """Rows (start, length, period) of all runs in ``words``, sorted; the last word is unlike all others."""
    start, half = branching_squares(words)
    # a run of enough words moves its last square at least so far; look there and one word back before going all the way
    far = np.maximum(LEAST_PERIODS * half, LEAST_WORDS) - 2 * half
    fits = start >= far
    start, half, far = start[fits], half[fits], far[fits]
    fits = (words[start - 1] == words[start - 1 + half]) & (words[start - far] == words[start - far + half])
    squares = np.unique(np.stack([start[fits], half[fits]], axis=1), axis=0)
    runs: dict[tuple[int, int], int] = {}
    for s, h in squares.tolist():
        first, end = _first_equal(words, s, h), s + 2 * h
        if end - first >= max(LEAST_PERIODS * h, LEAST_WORDS):
            runs[first, end] = min(h, runs.get((first, end), h))  # a multiple of the period has the same run
    return np.array(sorted((a, b - a, p) for (a, b), p in runs.items()), np.int64).reshape(-1, 3)


def _groups(texts: np.ndarray, size: np.ndarray) -> Iterator[np.ndarray]:
    group = np.cumsum(size[texts]) // GROUP_WORDS
    yield from np.split(texts, np.flatnonzero(np.diff(group)) + 1) if len(texts) else []


def collapse(texts: list[bytes]) -> list[tuple[int, np.ndarray, bytes]]:
    """For each text its number of words, its runs, and its words without the repeats, joined by one space."""
    split = [t.split() for t in texts]
    size = np.array([len(w) for w in split], np.int64)
    start = np.concatenate([[0], np.cumsum(size)])
    ids = pd.factorize(np.array([w for ws in split for w in ws], dtype=object))[0] if start[-1] else np.zeros(0, np.int64)
    found: dict[int, np.ndarray] = {}
    repeating = np.flatnonzero(may_repeat(ids, np.repeat(np.arange(len(texts)), size), len(texts)))
    for group in _groups(repeating, size):
        # words of different texts differ, and so does a mark after each text
        base = int(ids.max()) + 2
        joined = np.concatenate([np.append(ids[start[t] : start[t + 1]] + 1, 0) + i * base for i, t in enumerate(group)])
        begins = np.concatenate([[0], np.cumsum(size[group] + 1)])
        runs = find_runs(joined)
        text = np.searchsorted(begins, runs[:, 0], side="right") - 1
        for i in np.unique(text):
            found[int(group[i])] = runs[text == i] - [begins[i], 0, 0]
    out = []
    for t, words in enumerate(split):
        runs = found.get(t, np.zeros((0, 3), np.int64))
        if len(runs):
            change = np.zeros(len(words) + 1, np.int64)
            np.add.at(change, runs[:, 0] + runs[:, 2], 1)
            np.add.at(change, runs[:, 0] + runs[:, 1], -1)
            words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
        out.append((int(size[t]), runs, b" ".join(words)))
    return out


def slices(text: pa.Array, most: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """``text`` in pieces of about ``most`` bytes, or one text where that is longer."""
    so_far = np.cumsum(pc.binary_length(text).to_numpy(zero_copy_only=False), dtype=np.int64)
    ends = np.flatnonzero(np.diff(so_far // most, append=-1)) + 1
    for start, end in zip([0, *ends], ends):
        yield text.slice(start, end - start)


_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
_FOUND = pa.struct([("n_words", pa.int64()), ("runs", _RUNS), ("collapsed", pa.string())])


@F.arrow_udf(from_arrow_type(_FOUND))
def _collapse(text: pa.Array) -> pa.Array:
    pieces = [pa.array([], _FOUND)]
    for piece in slices(text):
        found = collapse(piece.cast(pa.binary()).to_pylist())
        offsets = np.cumsum([0, *[len(runs) for _, runs, _ in found]])
        runs = np.concatenate([runs for _, runs, _ in found])
        rows = pa.StructArray.from_arrays([pa.array(runs[:, i]) for i in range(3)], fields=list(_RUNS.value_type))
        columns = [pa.array([n for n, _, _ in found], pa.int64()), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), rows, type=_RUNS),
                   pa.array([c for _, _, c in found], pa.binary()).cast(pa.string())]
        pieces.append(pa.StructArray.from_arrays(columns, fields=list(_FOUND)))
    return pa.concat_arrays(pieces)


def without_runs(text: Column) -> Column:
    """struct(n_words, runs, collapsed) of a text; null counts as empty.

    Words are separated by ASCII white space. ``runs`` are (start, length, period) in words, by start, then period.
    ``collapsed`` leaves out every word that a run contains after the run's first period, and joins the others by one
    space.
    """
    return _collapse(F.coalesce(text, F.lit("")))
