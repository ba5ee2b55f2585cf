"""Texts rearranged for fill-in-the-middle training, and put back together.

A text is cut into prefix, middle and suffix at two drawn code points; the model then learns to write the middle last.
Positions count code points, but texts are UTF-8 bytes. The cuts are found eight bytes at a time: a batch of texts is
viewed as 64-bit words, arithmetic marks each byte that ends a code point, the marks of each word are counted, and a
search in the running counts finds the word, then the byte, where a given code point ends. No text is decoded.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Of 100 texts, those that stay as they are; of 100 others, those whose suffix comes first.
PLAIN_SHARE, SUFFIX_FIRST_SHARE = 10, 20

_TOPS = np.uint64(0x8080808080808080)
_ONE = np.uint64(1)


def ending_bytes(data: np.ndarray) -> np.ndarray:
    """64-bit words over UTF-8 ``data`` whose top bit of a byte is set where that byte ends a code point."""
    padded = np.zeros(len(data) // 8 * 8 + 16, np.uint8)
    padded[: len(data)] = data
    words = padded.view("<u8")
    # a code point goes on in bytes 10xxxxxx; every other byte begins one, so the byte before it ends one
    begins = ~(words & ~(words << _ONE)) & _TOPS
    return (begins[:-1] >> np.uint64(8)) | (begins[1:] << np.uint64(56))


def _before(ends: np.ndarray, total: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Code points that end before byte ``at``."""
    below = (_ONE << (np.uint64(8) * (at & 7).astype(np.uint64))) - _ONE
    return total[at >> 3] + np.bitwise_count(ends[at >> 3] & below)


def _byte_after(ends: np.ndarray, total: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The byte after the one that ends the ``count``-th code point, from 1."""
    word = np.searchsorted(total, count, side="left") - 1
    left, marks = count - total[word], ends[word]
    for i in range(1, 8):
        marks = np.where(left > i, marks & (marks - _ONE), marks)
    lowest = marks & (~marks + _ONE)
    return word * 8 + (np.bitwise_count(lowest - _ONE) >> 3) + 1


def cut_points(text: pa.Array, draw_1: np.ndarray, draw_2: np.ndarray) -> dict[str, np.ndarray]:
    """Code points of each text, and the two cuts that the draws give, in code points and in bytes.

    A draw is taken modulo the number of places to cut; the smaller cut comes first.
    """
    text = text.cast(pa.large_binary())
    start = np.frombuffer(text.buffers()[1], np.int64, len(text) + 1, text.offset * 8) if len(text) else np.zeros(1, np.int64)
    data = np.frombuffer(text.buffers()[2] or b"", np.uint8)[start[0] : start[-1]]
    start = start - start[0]
    ends = ending_bytes(data)
    total = np.concatenate([[0], np.cumsum(np.bitwise_count(ends), dtype=np.int64)])
    rank = _before(ends, total, start)
    n = np.diff(rank)
    cuts = np.sort(np.stack([draw_1 % (n + 1), draw_2 % (n + 1)]), axis=0)
    places = [np.where(c > 0, _byte_after(ends, total, np.maximum(rank[:-1] + c, 1)) - start[:-1], 0) for c in cuts]
    return {"n": n, "first": cuts[0], "second": cuts[1], "first_byte": places[0], "second_byte": places[1]}


@F.arrow_udf(T.StructType([T.StructField(c, T.LongType()) for c in ("n", "first", "second", "first_byte", "second_byte")]))
def _cuts(text: pa.Array, draw_1: pa.Array, draw_2: pa.Array) -> pa.Array:
    found = cut_points(text, draw_1.to_numpy(), draw_2.to_numpy())
    return pa.StructArray.from_arrays([pa.array(v, pa.int64()) for v in found.values()], names=list(found))


def draws(doc_id: Column, seed: int) -> list[Column]:
    """Four repeatable numbers below 2**32 for each document; documents without an id share theirs."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def rearrange(docs: DataFrame, seed: int = 1) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output) for each row of (doc_id, text); other columns are ignored.

    ``form`` is 'psm' (prefix, suffix, middle), 'spm' (suffix first) or 'plain': the text as it is, with null for the
    two lengths. Plain are a tenth of all texts, empty ones (null counts as empty) and those that contain a mark.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    h = draws(F.col("doc_id"), seed)
    marked = F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) | F.contains(text, F.lit(MIDDLE))
    form = (F.when((text == "") | marked | (h[2] % 100 >= 100 - PLAIN_SHARE), "plain")
            .when(h[3] % 100 < SUFFIX_FIRST_SHARE, "spm").otherwise("psm"))
    cut = docs.select("doc_id", text.alias("text"), form.alias("form"), _cuts(text, h[0], h[1]).alias("at"))

    def part(start: str, end: str | None = None) -> Column:
        length = f"at.{end} - {start}" if end else f"octet_length(text) - {start}"
        return F.expr(f"CAST(substring(CAST(text AS BINARY), int({start} + 1), int({length})) AS STRING)")

    prefix, middle, suffix = part("0", "first_byte"), part("at.first_byte", "second_byte"), part("at.second_byte")
    output = (F.when(F.col("form") == "plain", F.col("text"))
              .when(F.col("form") == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
              .otherwise(F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle)))
    moved = F.col("form") != "plain"
    return cut.select("doc_id", "at.n", "form", F.when(moved, F.col("at.first")).alias("prefix_chars"),
                      F.when(moved, F.col("at.second") - F.col("at.first")).alias("middle_chars"), output.alias("output"))


def restore(output: Column, form: Column) -> Column:
    """The text that :func:`rearrange` was given; no part of a rearranged text contains a mark."""
    before, middle = F.split_part(output, F.lit(MIDDLE), F.lit(1)), F.split_part(output, F.lit(MIDDLE), F.lit(2))
    psm = [F.split_part(F.substr(before, F.lit(len(PREFIX) + 1)), F.lit(SUFFIX), F.lit(i)) for i in (1, 2)]
    spm = [F.split_part(F.substr(before, F.lit(len(SUFFIX) + 1)), F.lit(PREFIX), F.lit(i)) for i in (2, 1)]
    return (F.when(form == "psm", F.concat(psm[0], middle, psm[1]))
            .when(form == "spm", F.concat(spm[0], middle, spm[1])).otherwise(output))
