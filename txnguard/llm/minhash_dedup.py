"""Near-duplicate texts by bottom-k sketches of their word shingles and exact Jaccard checks.

One hash function orders all shingles; the smallest few values of a text's set are its sketch. Similar sets
share most of their smallest values, so texts that are to be linked share at least a few values of their
sketches. Inverted lists from values to texts find them. A text needs to enter only the lists of its rarer
values to share a list with each of those texts, which keeps passages that many texts quote out of the
lists of all but a few. Within a list, the smallest values of two sketches together, which are the sketch of
the union of both sets, estimate the similarity: it is the share of them that both sketches hold. Pairs
with too low an estimate are passed over, and the others are checked on their full sets.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnguard.llm.groups import CELL, by_cell, component_ids, content_id, in_cells, runs
from txnguard.llm.tables import stored, text_or_empty

#: Values of a sketch, and how many of those of a union two texts must share to be compared. Of pairs with a similarity
#: of exactly 0.8, 6 in 100,000 share fewer; more similar pairs, and those with a common neighbour, hardly ever do.
SKETCH = 12
SHARED = 4
#: Most texts of a chunk; a cell compares two chunks.
CHUNK_ROWS = 500


def shingles(text: str, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``words`` words; of all words, if there are fewer.

    Words are what ASCII white space separates, A to Z in lower case.
    """
    found = text.encode().lower().split()
    if not found:
        return np.empty(0, np.uint64)
    hashes = pd.util.hash_array(np.array(found, object), categorize=False)
    size = min(words, len(found))
    mixed = np.full(len(found) - size + 1, size, np.uint64)
    for i in range(size):
        mixed = (mixed ^ hashes[i : i + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def _sketches(words: int):
    def sketch(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            sets = [shingles(text, words) for text in frame.pop("text")]
            frame["n_shingles"] = [len(s) for s in sets]
            frame["node"] = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
            frame["sketch"] = [s[:SKETCH].view(np.int64) for s in sets]
            yield frame

    return sketch


def _shared_of_union(own: np.ndarray, others: np.ndarray, unused: int) -> np.ndarray:
    """How many values of the union's sketch are in both sketches, for ``own`` and each row of ``others``.

    Places from ``unused`` on are empty: the sets have no more values.
    """
    both = np.sort(np.hstack([np.broadcast_to(own, others.shape), others]), axis=1)
    twice = (both[:, 1:] == both[:, :-1]) & (both[:, 1:] < unused)
    place = np.arange(1, both.shape[1]) - np.cumsum(twice, axis=1)  # in the union, where each value stands once
    return (twice & (place < SKETCH)).sum(1)


def _links_of(sets: list[np.ndarray], apart: np.ndarray | None, threshold: float) -> np.ndarray:
    """For each set the first of those it is linked with, directly or over others; ``apart`` limits pairs to different chunks."""
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    values, where = np.unique(np.concatenate(sets), return_inverse=True)
    place = np.arange(len(where)) - np.repeat(starts, sizes)
    sketches = np.full((len(sets), SKETCH), len(values))
    smallest = place < SKETCH
    sketches[np.repeat(np.arange(len(sets)), sizes)[smallest], place[smallest]] = where[smallest]
    least_shared = np.minimum(SHARED, np.ceil(threshold * sizes))
    roots, marked = np.arange(len(sets)), np.zeros(len(values) + 1, bool)
    for i in range(len(sets) - 1):
        open_pairs = (roots != roots[i]) & (np.minimum(sizes, sizes[i]) >= threshold * np.maximum(sizes, sizes[i]))
        open_pairs[: i + 1] = False
        if apart is not None:
            open_pairs &= apart != apart[i]
        others = np.flatnonzero(open_pairs)
        if not len(others):
            continue
        own = sketches[i][sketches[i] < len(values)]
        marked[own] = True
        others = others[marked[sketches[others]].sum(1) >= least_shared[others]]
        marked[own] = False
        others = others[_shared_of_union(sketches[i], sketches[others], len(values)) >= least_shared[others]]
        if not len(others):
            continue
        full = where[starts[i] : starts[i] + sizes[i]]
        marked[full] = True
        for j in others:
            if roots[j] != roots[i]:
                both = int(marked[where[starts[j] : starts[j] + sizes[j]]].sum())
                if both >= threshold * (sizes[i] + sizes[j] - both):
                    roots[roots == max(roots[i], roots[j])] = min(roots[i], roots[j])
        marked[full] = False
    return roots


def _compare(words: int, threshold: float):
    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        a, b = [], []
        for cell in runs(frames, CELL):
            apart = cell["chunk"] if cell["low"][0] != cell["high"][0] else None
            if len(cell["node"]) > 1:
                roots = _links_of([shingles(text, words) for text in cell["text"]], apart, threshold)
                linked = np.flatnonzero(roots != np.arange(len(roots)))
                a.extend(cell["node"][linked])
                b.extend(cell["node"][roots[linked]])
            if len(a) > 10_000:
                yield pd.DataFrame({"a": a, "b": b})
                a, b = [], []
        yield pd.DataFrame({"a": a, "b": b})

    return compare


def near_duplicates(docs: DataFrame, words: int = 4, threshold: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, text_id, n_shingles, component_id and first.

    Texts whose sets of ``words``-word shingles have a Jaccard similarity of ``threshold`` or more are linked;
    ``component_id`` is the smallest id that links reach, the row's own included. A text with fewer words
    has one shingle; one that is null or has no words has none and links with nothing. ``first`` marks the one
    document of each component that may stay: the smallest id, and of several texts with that id one. Null ids
    come last. Rows that repeat both id and text are one document. Other columns play no part.
    """
    text = text_or_empty(F.col(text_col))
    keyed = docs.select(F.col(id_col).alias("doc_id"), content_id(text).alias("text_id"), text.alias("text"))
    types = keyed.schema["doc_id"].dataType.simpleString()
    sketched = keyed.mapInPandas(_sketches(words), f"doc_id {types}, text_id binary, n_shingles long, node binary, sketch array<long>")
    rows = stored(sketched, "text_sketches")
    least = F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "text_id")
    distinct = stored(rows.where("node is not null").groupBy("node").agg(F.min(least).alias("least"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch")), "text_sets")

    values = distinct.select("node", "n_shingles", F.explode("sketch").alias("value"))
    common = values.groupBy("value").agg(F.count("*").alias("texts")).where("texts > 1")
    rarest = values.join(common, "value", "left").groupBy("node", "n_shingles").agg(F.sort_array(F.collect_list(F.struct(F.coalesce("texts", F.lit(1)).alias("texts"), "value"))).alias("values"))
    needed = F.size("values") - F.least(F.lit(SHARED), F.ceil(F.col("n_shingles") * threshold)).cast("int") + 1
    members = rarest.select("node", F.explode(F.slice("values", F.lit(1), needed)).alias("entry")).where("entry.texts > 1").select("node", F.col("entry.value").alias("list"))
    cells = in_cells(members, CHUNK_ROWS).join(distinct.select("node", "least.doc_id", "least.text_id"), "node")
    texts = cells.join(keyed, cells["doc_id"].eqNullSafe(keyed["doc_id"]) & (cells["text_id"] == keyed["text_id"])).select(*CELL, "chunk", "node", "text")
    links = stored(by_cell(texts).mapInPandas(_compare(words, threshold), "a binary, b binary"), "text_links")

    components = component_ids(distinct.select("node", "least"), links)
    joined = rows.select("doc_id", "text_id", "n_shingles", "node").join(components.withColumnRenamed("component_id", "smallest"), "node", "left")
    alone = F.col("node").isNull()
    return joined.select(
        "doc_id",
        "text_id",
        "n_shingles",
        F.when(alone, F.col("doc_id")).otherwise(F.col("smallest.doc_id")).alias("component_id"),
        (alone | (F.col("doc_id").eqNullSafe(F.col("smallest.doc_id")) & (F.col("text_id") == F.col("smallest.text_id")))).alias("first"),
    )


def drop_near_copies(docs: DataFrame, words: int = 5, threshold: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without all but the ``first`` document of each component of :func:`near_duplicates`."""
    dropped = near_duplicates(docs, words, threshold, id_col, text_col).where("not first").select("doc_id", "text_id")
    same = docs[id_col].eqNullSafe(dropped["doc_id"]) & (content_id(text_or_empty(docs[text_col])) == dropped["text_id"])
    return docs.join(dropped, same, "left_anti")
