"""Chat logs as training texts: snapshots of growing conversations collapse into the longest, then are rendered.

Loggers often save a conversation after every turn. Each turn gets a hash of the conversation up to it; a
conversation whose last hash is that of an earlier turn of another one is only a snapshot of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

#: Marks around each turn, and how the same marks inside a text are written.
START, END = "<|im_start|>", "<|im_end|>"
#: The role of turns that have none.
NO_ROLE = "unknown"


def _plain(text: Column) -> Column:
    text = F.coalesce(text, F.lit(""))
    for mark in (START, END):
        text = F.replace(text, F.lit(mark), F.lit(mark.replace("|", " | ")))
    return text


def with_prefix_hashes(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text) with ``place``, from 1, and ``prefix``, a 128-bit hash of all turns up to it."""
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").isNull(), "turn", "role", "text")
    placed = turns.withColumn("place", F.row_number().over(in_order))
    so_far = Window.partitionBy("conv_id").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    turn = [F.xxhash64(F.lit(half), "place", F.coalesce("role", F.lit(NO_ROLE)), F.coalesce("text", F.lit(""))) for half in (1, 2)]
    return placed.withColumn("prefix", F.struct(*[F.bit_xor(h).over(so_far).alias(f"h{i}") for i, h in enumerate(turn)]))


def render_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation that no other one continues: conv_id, n_turns, n_logged and text.

    ``turns`` holds conv_id, turn, role and text; other columns play no part. Turns go by number, null last, and
    turns that repeat number, role and text count once. Of equal conversations the one with the smallest id
    stays; ``n_logged`` is the number of equal ones. A null role reads ``unknown``, a null text is empty, and
    turns without a conversation's id are left out. Marks of turns that occur in a text are spaced out, so a text
    can't open a turn of its own.
    """
    turns = turns.where("conv_id is not null").select("conv_id", "turn", "role", "text").distinct()
    hashed = with_prefix_hashes(turns)
    whole = hashed.groupBy("conv_id").agg(F.max(F.struct("place", "prefix")).alias("last")).select("conv_id", F.col("last.place").alias("n_turns"), F.col("last.prefix").alias("prefix"))
    distinct = whole.groupBy("prefix", "n_turns").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_logged"))
    # hashes of all turns but each conversation's last
    next_turn = F.lead("place").over(Window.partitionBy("conv_id").orderBy("place"))
    continued = hashed.withColumn("next", next_turn).where("next is not null").select("prefix").distinct()
    longest = distinct.join(continued, "prefix", "left_anti").drop("prefix")
    rendered = F.concat(F.lit(START), F.coalesce("role", F.lit(NO_ROLE)), F.lit("\n"), _plain(F.col("text")), F.lit(END + "\n"))
    kept = hashed.join(longest, "conv_id").select("conv_id", "n_turns", "n_logged", "place", rendered.alias("turn"))
    texts = kept.groupBy("conv_id", "n_turns", "n_logged").agg(F.sort_array(F.collect_list(F.struct("place", "turn"))).alias("turns"))
    return texts.select("conv_id", "n_turns", "n_logged", F.array_join("turns.turn", "").alias("text"))
