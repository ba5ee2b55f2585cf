"""Comparing the members of large groups, and joining the links that are found into components.

Lists of rows to compare with one another can hold any share of all rows. They are cut into chunks of a
bounded size, and each pair of chunks is a cell that one task compares, so no list has to fit into a task
and no pairs are written out: a cell gives at most one row per member.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnguard.llm.tables import stored

CELL = ["list", "low", "high"]


def content_id(*columns: Column) -> Column:
    """A 128-bit id of the columns' values, as 16 bytes."""
    halves = (F.xxhash64(*columns), F.xxhash64(F.lit(1), *columns))
    return F.unhex(F.concat(*[F.lpad(F.hex(h), 16, "0") for h in halves]))


def in_cells(members: DataFrame, chunk_rows: int) -> DataFrame:
    """Deal (list, node) rows into the cells that compare them: adds ``chunk``, ``low`` and ``high``.

    A cell holds chunks ``low`` and ``high`` of its list; where they differ, only pairs across them are
    its own. Lists of one row are left out.
    """
    sizes = members.groupBy("list").agg(F.count("*").alias("rows")).where("rows > 1")
    chunks = F.ceil(F.col("rows") / chunk_rows).cast("int")
    dealt = members.join(sizes, "list").withColumn("chunk", F.pmod(F.xxhash64("node"), chunks).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), chunks - 1)))
    return dealt.select("list", "node", "chunk", F.least("chunk", "other").alias("low"), F.greatest("chunk", "other").alias("high"))


def by_cell(rows: DataFrame) -> DataFrame:
    """Rows of a cell together and in one task, for :func:`runs`."""
    return rows.repartition(*CELL).sortWithinPartitions(*CELL)


def runs(frames: Iterable[pd.DataFrame], keys: list[str]) -> Iterator[dict[str, np.ndarray]]:
    """The rows of each key, as arrays by column, from frames that are sorted by key."""
    rest: dict[str, np.ndarray] = {}
    for frame in frames:
        columns = {c: frame[c].to_numpy() for c in frame}
        if rest:
            columns = {c: np.concatenate([rest[c], v]) for c, v in columns.items()}
        n = len(columns[keys[0]])
        if not n:
            continue
        new = np.zeros(n, bool)
        new[0] = True
        for k in keys:
            new[1:] |= columns[k][1:] != columns[k][:-1]
        starts = np.flatnonzero(new)
        for a, b in zip(starts[:-1], starts[1:]):
            yield {c: v[a:b] for c, v in columns.items()}
        rest = {c: v[starts[-1] :] for c, v in columns.items()}
    if rest:
        yield rest


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); the component is its smallest node.

    Alternates two steps until nothing changes: every node links its larger neighbours, then its smaller
    ones, to the smallest node it knows. Each round is stored, so a lost executor repeats one round.
    """
    larger, smaller = F.greatest("a", "b"), F.least("a", "b")
    edges = stored(links.where("a <> b").select(larger.alias("a"), smaller.alias("b")).distinct(), "components")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("root"))
        outward = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        least = outward.groupBy("a").agg(F.min("b").alias("root"))
        inward = outward.join(least, "a")
        edges = stored(inward.select("a", F.col("root").alias("b")).union(inward.where("b <> root").select("b", "root")).distinct(), "components")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())


def component_ids(members: DataFrame, links: DataFrame) -> DataFrame:
    """(node, component_id): the smallest ``least`` of all nodes that links reach from each node.

    ``members`` holds each ``node`` once, with its own ``least``; nodes without links keep theirs.
    """
    known = members.join(connected_components(links), "node", "left").select("node", "least", F.coalesce("component", "node").alias("component"))
    smallest = known.groupBy("component").agg(F.min("least").alias("component_id"))
    return known.join(smallest, "component").select("node", "component_id")
