"""Mixing sources to target weights by balanced sampling with the cube method.

A source whose target is r times its size takes each document floor(r) times, and once more with a
probability of the fraction that remains. The cube method draws these extra documents so that their number and
their words add up to what the probabilities promise: it moves the probabilities of a few documents at a
time in a direction that changes neither total, until all but a few have become 0 or 1. Blocks of a
source are drawn side by side, and what they leave over is gathered into new blocks until one is left,
where the last few documents are settled by chance.
"""

from __future__ import annotations

from collections import deque

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from txnguard.llm.groups import content_id
from txnguard.llm.tables import stored, text_or_empty, word_count

#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: How often a source may be repeated at most.
MOST_REPEATS = 3
#: Documents of a block on average.
BLOCK_ROWS = 20_000
#: Share of a block's words that makes a document a large one.
LARGE = 0.001
#: Probabilities as near to 0 or 1 as this are settled.
SETTLED = 1e-9


def targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """``sizes`` (source, source_size) with ``target``: all sizes shared by weight, at most ``most`` times a source's size.

    Sources go by name, null last. What a source can't take is shared by weight among the others. A source is
    full when its limit lies below its share of what the fuller sources leave, so one pass in the order of
    limit over weight settles all of them.
    """
    named = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.row_number().over(named) - 1) % len(weights) + 1).cast("int"))
    weighted = sizes.withColumn("weight", weight).withColumn("most", F.col("source_size") * F.lit(float(most)))
    fullest = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").isNull(), "source")
    before = fullest.rowsBetween(Window.unboundedPreceding, -1)
    onward = fullest.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy())
    level = (total - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    levelled = weighted.withColumn("level", level).withColumn("open", F.col("level") * F.col("weight") < F.col("most"))
    shared = F.min(F.when(F.col("open"), F.struct(F.col("most") / F.col("weight"), F.col("source").isNull(), "source", "level"))).over(Window.partitionBy())
    return levelled.withColumn("target", F.when(F.col("open"), shared["level"] * F.col("weight")).otherwise(F.col("most"))).select("source", "source_size", "target")


def _moved(chances: np.ndarray, step: np.ndarray, draw: np.random.Generator) -> np.ndarray:
    """Chances moved along a step, forwards or backwards, until one of them is 0 or 1; on average they stay."""
    with np.errstate(divide="ignore", invalid="ignore"):
        up = np.where(step > 0, (1 - chances) / step, np.where(step < 0, -chances / step, np.inf)).min()
        down = np.where(step > 0, chances / step, np.where(step < 0, (chances - 1) / step, np.inf)).min()
    return np.clip(chances + (up if draw.random() * (up + down) < down else -down) * step, 0, 1)


def flight(chances: np.ndarray, balance: np.ndarray, draw: np.random.Generator) -> np.ndarray:
    """Move chances to 0 or 1 while both totals of ``balance`` (2, n), weighted by them, stay the same.

    Documents that hold much of the second total are settled first, while all others can make up for them. Then
    three chances at a time are moved. Two at most are left between 0 and 1.
    """
    chances = chances.copy()
    largest_first = np.argsort(-balance[1], kind="stable")
    for k in largest_first:
        while SETTLED < chances[k] < 1 - SETTLED:
            others = np.flatnonzero((chances > SETTLED) & (chances < 1 - SETTLED))
            totals = balance[:, others]
            if len(others) < 4 or balance[1, k] < LARGE * totals[1].sum():
                break
            step = (others == k) - totals.T @ (np.linalg.pinv(totals @ totals.T) @ balance[:, k])
            if np.abs(step).max() < 1e-6:  # the others can't make up for this one
                break
            step[np.abs(step) < SETTLED * np.abs(step).max()] = 0
            chances[others] = _moved(chances[others], step, draw)
        else:
            continue
        break

    # plain numbers, as there are only three at a time
    left = chances.tolist()
    rows, words = balance.tolist()
    waiting = deque(k for k in largest_first.tolist() if SETTLED < left[k] < 1 - SETTLED)
    held: list[int] = []
    while True:
        while len(held) < 3 and waiting:
            held.append(waiting.popleft() if len(held) < 2 else waiting.pop())
        if len(held) < 2:
            break
        a, b, c = (held + held[:1])[:3]
        step = [rows[b] * words[c] - rows[c] * words[b], rows[c] * words[a] - rows[a] * words[c], rows[a] * words[b] - rows[b] * words[a]]
        if len(held) == 2 or not any(step):
            if rows[a] * words[b] != rows[b] * words[a]:
                break
            step = [rows[b], -rows[a]]
        moves = [(k, s) for k, s in zip(held, step) if s]
        up = min((1 - left[k]) / s if s > 0 else -left[k] / s for k, s in moves)
        down = min(left[k] / s if s > 0 else (left[k] - 1) / s for k, s in moves)
        by = up if draw.random() * (up + down) < down else -down
        for k, s in moves:
            left[k] = min(1.0, max(0.0, left[k] + by * s))
        held = [k for k in held if SETTLED < left[k] < 1 - SETTLED]
    return np.array(left)


def _drawn(seed: int):
    def draw_block(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("unit", ignore_index=True)
        draw = np.random.default_rng([seed, *block["unit"].iloc[0]])
        chances = flight(block["chance"].to_numpy(), np.stack([block["rows"], block["rows"] * block["size"]]).astype(float), draw)
        if block["last"].iloc[0]:
            left = (chances > SETTLED) & (chances < 1 - SETTLED)
            chances[left] = draw.random(left.sum()) < chances[left]
        return block.assign(chance=chances)

    return draw_block


def plan_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", seed: int = 11) -> DataFrame:
    """How often the mix takes each document: doc_id, unit, size, source_size, target, rows and copies.

    ``size`` is the text's number of words, 0 for null. There is one row for each distinct document, that is id,
    text and source; ``rows`` tells how often it occurs in ``docs``, and each of its rows is taken ``copies``
    times. A null source is one of its own. Reruns take the same documents, whatever the partitions.
    """
    unit = content_id(F.col(id_col), text_or_empty(F.col(text_col)), F.col(source_col))
    documents = docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), unit.alias("unit"), word_count(F.col(text_col)).alias("size"))
    units = stored(documents.groupBy("unit", "doc_id", "source", "size").agg(F.count("*").alias("rows")), "mix_units")
    sizes = stored(targets(units.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")).alias("source_size"))), "mix_targets")
    sizes = sizes.withColumnRenamed("source", "name")
    repeats = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    planned = units.join(sizes, units["source"].eqNullSafe(sizes["name"])).drop("name")
    planned = planned.withColumn("whole", F.floor(repeats)).withColumn("chance", repeats - F.floor(repeats))

    between = (F.col("chance") > SETTLED) & (F.col("chance") < 1 - SETTLED)
    columns = ["unit", "source", "size", "rows", "chance"]
    open_units, settled = planned.where(between).select(columns), planned.where(~between).select("unit", "chance")
    while True:
        blocks = open_units.groupBy(F.col("source").alias("name")).agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
        dealt = open_units.join(blocks, open_units["source"].eqNullSafe(blocks["name"]))
        dealt = dealt.withColumn("block", F.pmod(F.xxhash64("unit"), "blocks")).withColumn("last", F.col("blocks") == 1)
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in dealt.select(*columns, "last").schema)
        drawn = stored(dealt.select(*columns, "last", "block").groupBy("source", "block").applyInPandas(lambda key, block: _drawn(seed)(key, block).drop(columns="block"), schema), "mix_draws")
        settled = settled.union(drawn.where(~between).select("unit", "chance"))
        open_units = drawn.where(between).select(columns)
        if open_units.isEmpty():
            break
    taken = settled.select("unit", F.round("chance").cast("long").alias("extra"))
    return planned.join(taken, "unit").select("doc_id", "unit", "size", "source_size", "target", "rows", (F.col("whole") + F.col("extra")).alias("copies"))


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", seed: int = 11) -> DataFrame:
    """``docs`` as the mix takes them: rows that :func:`plan_mix` doesn't take are left out, others may come repeatedly."""
    plan = plan_mix(docs, id_col, text_col, source_col, seed).where("copies > 0").select("unit", "copies")
    plan = plan.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).drop("copies")
    unit = content_id(docs[id_col], text_or_empty(docs[text_col]), docs[source_col])
    return docs.join(plan, unit == plan["unit"]).select(*[docs[c] for c in docs.columns])
