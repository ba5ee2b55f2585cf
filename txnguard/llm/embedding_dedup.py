"""Near-duplicate vectors by Euclidean p-stable hashing and exact cosine checks.

Vectors of length one that are close in angle are close in distance. Random projections, shifted and
cut into steps, put close vectors into the same bucket far more often than others; several of them make up
one table's bucket, and several tables make up for pairs that one table splits. Every pair that shares a
bucket is checked by its cosine in double precision.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnguard.llm.groups import CELL, by_cell, component_ids, content_id, in_cells, runs
from txnguard.llm.tables import stored

#: Width of a projection's steps.
STEP = 2.0
#: Share of the pairs at the threshold itself that share a bucket; closer pairs do more often.
RECALL = 0.95
#: Unrelated vectors that a bucket holds on average.
BUCKET_ROWS = 64
#: Most vectors of a chunk; a cell compares two chunks.
CHUNK_ROWS = 1000


def same_step(distance: float, step: float = STEP) -> float:
    """Chance that one projection puts two vectors at a distance into the same step."""
    r = step / distance
    tail = 0.5 * math.erfc(r / math.sqrt(2))
    return 1 - 2 * tail - 2 / (math.sqrt(2 * math.pi) * r) * (1 - math.exp(-r * r / 2))


def table_sizes(vectors: int, threshold: float) -> tuple[int, int]:
    """Projections of a table and number of tables for so many vectors."""
    far, near = same_step(math.sqrt(2)), same_step(math.sqrt(2 - 2 * threshold))
    width = max(1, math.ceil(math.log(max(2, vectors / BUCKET_ROWS)) / -math.log(far)))
    return width, math.ceil(math.log(1 - RECALL) / math.log(1 - near**width))


def _buckets(width: int, tables: int, seed: int):
    def hashed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        projections: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        mix = np.random.default_rng(seed).integers(1, 1 << 62, width, dtype=np.int64) | 1
        for frame in frames:
            buckets: list[list[int]] = []
            for vector in frame["vector"]:
                size = len(vector)
                if size not in projections:
                    draw = np.random.default_rng([seed, size])
                    projections[size] = draw.standard_normal((size, tables * width)), draw.uniform(0, STEP, tables * width)
                across, shift = projections[size]
                unit = np.asarray(vector, np.float64)
                unit = unit / np.abs(unit).max()
                steps = np.floor((unit / np.linalg.norm(unit) @ across + shift) / STEP).astype(np.int64)
                buckets.append((steps.reshape(tables, width) * mix).sum(1) + size)
            yield pd.DataFrame({"node": frame["node"], "buckets": buckets})

    return hashed


def _linked(threshold: float):
    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for cell in runs(frames, CELL):
            units = np.stack([np.asarray(v, np.float64) for v in cell["vector"]])
            units /= np.abs(units).max(1, keepdims=True)
            units /= np.linalg.norm(units, axis=1, keepdims=True)
            close = units @ units.T >= threshold
            np.fill_diagonal(close, False)
            if cell["low"][0] != cell["high"][0]:
                close &= cell["chunk"][:, None] != cell["chunk"][None, :]
            if not close.any():
                continue
            some = np.flatnonzero(close.any(1))
            close = close[np.ix_(some, some)]
            roots, before = np.arange(len(some)), None
            while before is None or (roots != before).any():
                before = roots
                roots = np.minimum(roots, np.where(close, roots[None, :], len(some)).min(1))
            # a pair counts in the first table whose bucket it shares
            buckets = np.stack(cell["buckets"][some])
            for table in range(cell["table"][0]):
                close &= buckets[:, table][:, None] != buckets[:, table][None, :]
            nodes = cell["node"][some]
            yield pd.DataFrame({"node": nodes, "links": close @ cell["copies"][some], "other": nodes[roots]})

    return compare


def near_duplicates(vectors: DataFrame, threshold: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding", seed: int = 5) -> DataFrame:
    """One row per row of ``vectors``: vec_id, n_links and component_id.

    Two vectors are linked when they share a bucket and their cosine is ``threshold`` or more. ``n_links``
    counts the other rows linked directly, ``component_id`` is the smallest id reachable by links, the row's
    own included. Vectors that are null, empty, zero or hold a null, a NaN or an infinity link with nothing,
    nor do vectors of different lengths. Equal vectors are compared once. A null id is never a component's
    unless all its ids are null. Other columns play no part.
    """
    vector = F.col(vector_col)
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.when(F.coalesce(usable, F.lit(False)), vector).alias("vector"))
    rows = rows.withColumn("node", F.when(F.col("vector").isNotNull(), content_id(F.col("vector"))))
    found = rows.where("node is not null")
    distinct = stored(found.groupBy("node").agg(F.first("vector").alias("vector"), F.min("vec_id").alias("least"), F.count("*").alias("copies")), "vectors")
    width, tables = table_sizes(distinct.count(), threshold)
    hashed = stored(distinct.mapInPandas(_buckets(width, tables, seed), "node binary, buckets array<long>"), "vector_buckets")
    members = hashed.select("node", F.posexplode("buckets").alias("table", "bucket")).select("node", F.struct("table", "bucket").alias("list"))
    cells = in_cells(members, CHUNK_ROWS).withColumn("table", F.col("list.table")).withColumn("list", F.xxhash64("list"))
    full = cells.join(distinct.join(hashed, "node").select("node", "vector", "copies", "buckets"), "node")
    links = stored(by_cell(full).mapInPandas(_linked(threshold), "node binary, links long, other binary"), "vector_links")
    components = component_ids(distinct.select("node", "least"), links.select(F.col("node").alias("a"), F.col("other").alias("b")))
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    known = distinct.select("node", "copies").join(counts, "node", "left").join(components, "node")
    known = known.select("node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    joined = rows.select("vec_id", "node").join(known, "node", "left")
    alone = F.col("node").isNull()
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.when(alone, F.col("vec_id")).otherwise(F.col("component_id")).alias("component_id"))
