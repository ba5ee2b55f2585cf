"""Exact de-duplication by two passes over text hashes with a Bloom filter between them.

The first pass counts how often each filter position is hit and keeps the positions hit at least twice as
bitmaps of a fixed total size. In the second pass a text whose positions are all in the bitmaps may have
a copy, and only those rows are shuffled and grouped; every other row passes straight through. With more
texts the filter fills up and lets more rows through to the grouping, which decides exactly, so its size
changes the cost and never the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnguard.llm.tables import WHITE_SPACE, stored, text_or_empty

#: Bits of the Bloom filter: 8 MiB, the most that is ever broadcast.
FILTER_BITS = 1 << 26
#: Positions that each text has in the filter.
POSITIONS = 2


def text_digest(text: Column) -> Column:
    """SHA-256 of the text without its white space, as 32 bytes; null counts as empty."""
    return F.unhex(F.sha2(F.translate(text_or_empty(text), WHITE_SPACE, ""), 256))


def _position(digest: Column, seed: int, bits: int) -> Column:
    return F.pmod(F.xxhash64(digest, F.lit(seed)), F.lit(bits)) + 1


def repeated_positions(digests: DataFrame, bits: int = FILTER_BITS) -> DataFrame:
    """First pass: bitmaps (bucket, bitmap) of the positions that more than one row hits."""
    hits = digests.select(F.explode(F.array(*[_position(F.col("digest"), i, bits) for i in range(POSITIONS)])).alias("position"))
    return (
        hits.groupBy("position")
        .count()
        .where("count > 1")
        .groupBy(F.bitmap_bucket_number("position").alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("position")).alias("bitmap"))
    )


def with_may_repeat(rows: DataFrame, bitmaps: DataFrame, bits: int = FILTER_BITS) -> DataFrame:
    """Second pass: ``rows`` with ``may_repeat``, false only where no other row has the same digest."""
    hit = F.lit(True)
    for i in range(POSITIONS):
        position = _position(F.col("digest"), i, bits)
        bitmap = bitmaps.select(F.col("bucket").alias(f"bucket_{i}"), F.col("bitmap").alias(f"bitmap_{i}"))
        rows = rows.join(F.broadcast(bitmap), F.bitmap_bucket_number(position) == F.col(f"bucket_{i}"), "left")
        bit = F.bitmap_bit_position(position)
        byte = F.conv(F.hex(F.substring(f"bitmap_{i}", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        hit = hit & F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))
    added = [f"{name}_{i}" for i in range(POSITIONS) for name in ("bucket", "bitmap")]
    return rows.withColumn("may_repeat", hit).drop(*added)


def _best_first() -> Column:
    """Sorts the row that stays first: most code points, then smallest id, a null id last."""
    return F.struct(-F.col("length"), F.col("doc_id").isNull(), F.col("doc_id"))


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, digest, keep_id, group_size and kept.

    Texts are equal when identical without their white space; a null text counts as empty. Of equal
    texts the one with the most code points stays, then the smallest id; an id that is null comes last.
    Of rows that repeat both id and text one stays. Other columns of ``docs`` play no part.
    """
    text = text_or_empty(F.col(text_col))
    rows = stored(
        docs.select(F.col(id_col).alias("doc_id"), text_digest(F.col(text_col)).alias("digest"), F.length(text).cast("long").alias("length")),
        "text_digests",
    )
    rows = with_may_repeat(rows, repeated_positions(rows))
    alone = rows.where("not may_repeat").select("doc_id", "digest", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"))
    # copies of one row are counted before the group is formed, and each group is summed up in every task
    copies = rows.where("may_repeat").groupBy("digest", "doc_id", "length").agg(F.count("*").alias("copies"))
    groups = copies.groupBy("digest").agg(F.sum("copies").alias("group_size"), F.min(_best_first()).alias("best"))
    members = copies.join(groups, "digest").withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
    return alone.union(members.select("doc_id", "digest", F.col("best.doc_id"), "group_size", (_best_first() == F.col("best")) & (F.col("copy") == 1)))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, chosen as in :func:`duplicate_groups`."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    text = text_or_empty(F.col(text_col))
    digests = stored(docs.select(text_digest(F.col(text_col)).alias("digest")), "text_digests")
    keyed = docs.select(row.alias("row"), text_digest(F.col(text_col)).alias("digest"), (-F.length(text)).alias("rank"), F.col(id_col).alias("doc_id"))
    keyed = with_may_repeat(keyed, repeated_positions(digests))
    best = keyed.where("may_repeat").groupBy("digest").agg(F.min_by("row", F.struct("rank", F.col("doc_id").isNull(), "doc_id")).alias("row"))
    return keyed.where("not may_repeat").select("row.*").union(best.select("row.*"))
